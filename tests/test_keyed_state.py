"""The parts of keyed stream state that need no stream, against plain versions."""

import random

import numpy as np

from streamlens.streaming import keyed


class State:  # stands in for a state value and a state map
    def __init__(self):
        self.value, self.map, self.reads = None, {}, 0

    def getValueState(self, *_):
        return self

    def getMapState(self, *_):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getValue(self, key):
        self.reads += 1
        return self.map[key]

    def updateValue(self, key, value):
        self.map[key] = value

    def removeKey(self, key):
        del self.map[key]


def test_ranges_hold_exactly_the_offsets_seen():
    draw = random.Random(2)
    for _ in range(200):
        starts, ends, seen = np.empty(0, np.int64), np.empty(0, np.int64), set()
        for _ in range(6):
            offsets = [draw.randrange(40) for _ in range(draw.randrange(15))]
            place, starts, ends = keyed.without_seen(starts, ends, np.array(offsets, dtype=np.int64))
            new = [offsets[p] for p in place]
            assert sorted(new) == sorted(set(offsets) - seen)
            seen |= set(new)
            held = [o for s, e in zip(starts, ends) for o in range(s, e)]
            assert held == sorted(seen)
            assert (starts[1:] > ends[:-1]).all()
    assert len(keyed.without_seen(np.array([0]), np.array([10]), np.arange(10, 99))[1]) == 1


def test_entries_are_found_without_reading_the_whole_history():
    draw = random.Random(3)
    state = State()
    entries, whole = keyed.TimedEntries(state, span=10), []
    for _ in range(400):
        first = draw.randrange(3000)
        last = first + draw.randrange(25)
        reads = state.reads
        found = entries.near(first, last)
        assert state.reads - reads <= 5
        inside = [e for e in whole if first <= e[0] <= last]
        before = [e for e in whole if e[0] < first][-1:]
        assert [e for e in found if e in before + inside] == before + inside
        entries.replace(sorted(found + [[first, draw.random()]]))
        whole = sorted(whole + [e for e in entries.near(first, first) if e not in whole])
        if draw.random() < 0.2:
            found = entries.near(first, last)
            entries.replace([])
            whole = [e for e in whole if e not in found]


def test_sessions_join_in_any_order():
    draw = random.Random(4)
    for _ in range(200):
        times = sorted(draw.randrange(200) for _ in range(30))
        plain = []
        for t in times:
            if plain and t - plain[-1][1] <= 5:
                plain[-1][1:] = [t, plain[-1][2] + t]
            else:
                plain.append([t, t, t])
        draw.shuffle(times)
        sessions = []
        for at in range(0, 30, 7):
            sessions = keyed.joined_sessions(sessions + [[t, t, t] for t in times[at:at + 7]], 5)
        assert sessions == plain
