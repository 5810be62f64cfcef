"""State kept per key by streams: offsets already read, open windows and sessions, name versions, user filters.

Each processor holds the state of one key and is called with the key's new rows of a batch, and again
when a timer runs out, also while no input arrives.  Times are microseconds since 1970.  Rows of a hot
key are summed up where they are read, before they travel to the task that holds its state.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from streamlens.operators.bloom import EXPECTED_USERS, FALSE_POSITIVE_RATE, filter_shape, user_hashes

STRIPES = 16  # tasks that share the records of one partition
STRIPE = 1024  # neighbouring offsets that go to the same one
SPAN = 6 * 3600 * 1_000_000  # entries of so long a time are read and written together


class _Processor(StatefulProcessor):
    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return iter(())

    def close(self) -> None:
        pass


# Records delivered more than once


def without_seen(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the offsets that lie in no range yet, each offset once, and the ranges with them.

    Ranges hold their start but not their end, are in order and do not touch.
    """
    found, place = np.unique(offsets, return_index=True)
    at = np.searchsorted(starts, found, "right") - 1
    new = at < 0
    new[~new] = found[~new] >= ends[at[~new]]
    found, place = found[new], place[new]
    starts, ends = np.sort(np.concatenate([starts, found])), np.sort(np.concatenate([ends, found + 1]))
    apart = starts[1:] > ends[:-1]
    return np.sort(place), starts[np.append(True, apart)[:len(starts)]], ends[np.append(apart, True)[:len(ends)]]


class _SeenOffsets(_Processor):
    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "starts array<bigint>, ends array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(r, dtype=np.int64) for r in (self.ranges.get() if self.ranges.exists() else ([], [])))
        for part in rows:
            # offsets are counted within the stripe, so one without gaps is one range
            offset = part["kafka_offset"].to_numpy(dtype=np.int64)
            place, starts, ends = without_seen(starts, ends, offset // (STRIPE * STRIPES) * STRIPE + offset % STRIPE)
            if len(place):
                yield part.iloc[place][self.columns]
        self.ranges.update((starts.tolist(), ends.tolist()))


def each_record_once(stream: DataFrame, *more: str) -> DataFrame:
    """The records of a topic stream, each once, however late a copy or the record itself arrives.

    The state holds ranges of offsets for every partition (and ``more`` columns, such as the topic), cut
    into ``STRIPES`` parts that are read in parallel: one range each where no offset is missing.
    """
    stripe = F.pmod(F.floor(F.col("kafka_offset") / STRIPE), F.lit(STRIPES)).cast("int")
    return (stream.withColumn("_stripe", stripe).groupBy(*more, "kafka_partition", "_stripe")
            .transformWithStateInPandas(_SeenOffsets(stream.columns), stream.schema, "Append", "None"))


# Windows that close by the clock


def _sums_where_read(rows: DataFrame, by: list[str]) -> DataFrame:
    """``total`` summed by ``by`` within each batch of a task, so a hot key sends few rows."""
    return rows.mapInPandas(lambda parts: (p.groupby(by, as_index=False, sort=False)["total"].sum() for p in parts), rows.schema)


class _WindowTotals(_Processor):
    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getMapState("totals", "start bigint", "total bigint")

    def _row(self, key, start: int, total: int, closed: bool) -> tuple:
        return key[0], start, start + self.size, total, closed

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now, new = timerValues.getCurrentProcessingTimeInMs(), {}
        for part in rows:
            for start, total in part.groupby("start")["total"].sum().items():
                new[start] = new.get(start, 0) + int(total)
        for start, total in new.items():
            if self.totals.containsKey((start,)):
                new[start] = total = total + self.totals.getValue((start,))[0]
            self.totals.updateValue((start,), (total,))
            if now * 1000 < start + self.size:
                self.handle.registerTimer(-(-(start + self.size) // 1000))
        yield _published(self._row(key, s, t, now * 1000 >= s + self.size) for s, t in new.items())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start = expiredTimerInfo.getExpiryTimeInMs() * 1000 - self.size
        if self.totals.containsKey((start,)):
            yield _published([self._row(key, start, self.totals.getValue((start,))[0], True)])


PUBLISHED = "key string, start bigint, end bigint, total bigint, closed boolean, gone boolean"


def _published(rows: Iterable[tuple]) -> pd.DataFrame:
    """Rows (key, start, end, total, closed) and perhaps whether the row no longer holds."""
    return pd.DataFrame([(*r, False)[:6] for r in rows], columns=["key", "start", "end", "total", "closed", "gone"]).astype(
        {"start": "int64", "end": "int64", "total": "int64", "closed": bool, "gone": bool})


def _with_times(rows: DataFrame) -> DataFrame:
    return rows.select("key", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"),
                       "total", "closed", "gone")


def window_totals(measures: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Sums of ``value`` per ``key`` and window of ``arrival_ts``, given anew whenever they change.

    ``closed`` turns true when the clock reaches a window's end, whether or not input arrives then.  A
    record that comes later still corrects its window.
    """
    window = F.window("arrival_ts", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    parts = (measures.select("key", window.alias("w"), F.col("value").cast("bigint").alias("total"))
             .select("key", F.unix_micros("w.start").alias("start"), "total"))
    return _with_times(_sums_where_read(parts, ["key", "start"]).groupBy("key").transformWithStateInPandas(
        _WindowTotals(size_seconds * 1_000_000), PUBLISHED, "Update", "ProcessingTime"))


class TimedEntries:
    """Entries of a key that start with a time, in order, stored by spans of time.

    A batch reads only the spans that its own times touch, and the one before, not the key's history.
    """

    def __init__(self, handle: StatefulProcessorHandle, span: int = SPAN):
        self.span = span
        self.index = handle.getValueState("spans", "spans array<bigint>")
        self.entries = handle.getMapState("entries", "span bigint", "entries string")

    def near(self, first: int, last: int) -> list[list]:
        """Entries from ``first`` to ``last`` and their neighbours: at least the last one before ``first``, if there is any."""
        self.spans = [int(s) for s in self.index.get()[0]] if self.index.exists() else []
        low = max(0, bisect_right(self.spans, first // self.span - 1) - 1)
        self.read = self.spans[low:bisect_right(self.spans, last // self.span)]
        return [e for s in self.read for e in json.loads(self.entries.getValue((s,))[0])]

    def replace(self, entries: list[list]) -> None:
        """Put ``entries`` in the place of those that ``near`` gave last."""
        spans: dict[int, list] = {}
        for e in entries:
            spans.setdefault(e[0] // self.span, []).append(e)
        for s in self.read:
            if s not in spans:
                self.entries.removeKey((s,))
        for s, own in spans.items():
            self.entries.updateValue((s,), (json.dumps(own),))
        known = sorted({*self.spans, *spans} - ({*self.read} - spans.keys()))
        if known != self.spans:
            self.index.update((known,))


def joined_sessions(sessions: Iterable, gap: int) -> list[list[int]]:
    """Sessions (first record, last record, total) in order; those at most ``gap`` apart become one."""
    out: list[list[int]] = []
    for first, last, total in sorted(map(list, sessions)):
        if out and first - out[-1][1] <= gap:
            out[-1] = [out[-1][0], max(last, out[-1][1]), out[-1][2] + total]
        else:
            out.append([first, last, total])
    return out


def _sessions_where_read(gap: int):
    def joined(parts):
        for part in parts:
            part = part.sort_values(["key", "first"], kind="stable")
            key, first = part["key"].to_numpy(), part["first"].to_numpy()
            starts = np.ones(len(part), dtype=bool)
            starts[1:] = (key[1:] != key[:-1]) | (first[1:] - first[:-1] > gap)
            yield part.groupby(np.cumsum(starts)).agg({"key": "first", "first": "min", "last": "max", "total": "sum"})

    return joined


class _Sessions(_Processor):
    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sessions = TimedEntries(handle)

    def _closes(self, last: int) -> int:
        """The first millisecond at which no record can join any more."""
        return (last + self.gap) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now, changed = timerValues.getCurrentProcessingTimeInMs(), {}
        new = joined_sessions((s for part in rows for s in part[["first", "last", "total"]].to_numpy().tolist()), self.gap)
        at = 0
        while at < len(new):  # those of one span at a time, so that a late record does not make the whole history be read
            end = at + 1
            while end < len(new) and new[end][0] // SPAN == new[at][0] // SPAN:
                end += 1
            own = new[at:end]
            before = self.sessions.near(own[0][0] - self.gap, max(s[1] for s in own) + self.gap)
            after = joined_sessions(before + own, self.gap)
            self.sessions.replace(after)
            known, left = {s[0]: s for s in before}, {s[0] for s in after}
            changed |= {s: None for s in known if s not in left}
            changed |= {s[0]: s for s in after if known.get(s[0]) != s}
            at = end
        for s in changed.values():
            if s and self._closes(s[1]) > now:
                self.handle.registerTimer(self._closes(s[1]))
        yield _published((key[0], s[0], s[1] + self.gap, s[2], self._closes(s[1]) <= now) if s else (key[0], first, first, 0, True, True)
                         for first, s in changed.items())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        last = at * 1000 - self.gap  # the last record lies up to a millisecond before
        yield _published((key[0], s[0], s[1] + self.gap, s[2], True) for s in self.sessions.near(last - 1000, last) if self._closes(s[1]) == at)


def session_totals(measures: DataFrame, gap_seconds: int) -> DataFrame:
    """Sums of ``value`` per ``key`` over sessions that end after ``gap_seconds`` without a record.

    Records may come in any order: one joins a session, extends it or makes two into one, of which the
    later is then ``gone``.  ``closed`` turns true by the clock, as in ``window_totals``.
    """
    gap, at = gap_seconds * 1_000_000, F.unix_micros("arrival_ts")
    parts = measures.select("key", at.alias("first"), at.alias("last"), F.col("value").cast("bigint").alias("total"))
    return _with_times(parts.mapInPandas(_sessions_where_read(gap), parts.schema).groupBy("key").transformWithStateInPandas(
        _Sessions(gap), PUBLISHED, "Update", "ProcessingTime"))


# Names as known when an event arrived


class _KnownNames(_Processor):
    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = TimedEntries(handle)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changes, events = {}, []
        for part in rows:
            is_event = part["pos"] < 0
            events.append(part[is_event])
            new = part[~is_event]
            order = new[["at", "kafka_partition", "kafka_offset", "pos"]].to_numpy().tolist()
            changes |= {tuple(o): name if known else None for o, known, name in zip(order, new["known"], new["aname"])}
        if changes:  # all of the batch count before its events
            known = self.versions.near(min(changes)[0], max(changes)[0])
            changes |= {tuple(e[:4]): e[4] for e in known}
            self.versions.replace([[*o, changes[o]] for o in sorted(changes)])
        events = pd.concat(events)
        if len(events):
            known = self.versions.near(int(events["at"].min()), int(events["at"].max()))
            place = np.searchsorted(np.array([e[0] for e in known], dtype=np.int64), events["at"].to_numpy(), "right")
            names = np.array([None] + [e[4] for e in known], dtype=object)
            yield events.assign(aname=names[place])[self.columns]


def named_events(events: DataFrame, changes: DataFrame, key: str = "aid") -> DataFrame:
    """Each event of a stream with ``aname``, the name of its ``key`` as known when it arrived; one row per event.

    ``changes`` is a stream of flattened changes.  Those read in the same batch or earlier are known to
    an event if they arrived no later than it.  The state holds each key's versions by time, and a
    batch reads those of its own time only.  Events of one key are shared out among ``STRIPES`` tasks,
    each with all changes of the key.
    """
    own = [c for c in events.columns if c not in (key, "arrival_ts", "kafka_partition", "kafka_offset")]
    place = [F.col(key), F.unix_micros("arrival_ts").alias("at"), "kafka_partition", "kafka_offset"]
    asked = events.select(*place, F.lit(-1).alias("pos"), F.lit(False).alias("known"), F.lit(None).cast("string").alias("aname"), *own,
                          F.pmod("kafka_offset", F.lit(STRIPES)).cast("int").alias("_stripe"))
    told = changes.where(F.col("aid").isNotNull()).select(
        F.col("aid").alias(key), *place[1:], "pos", (F.lower("op") != "delete").alias("known"), "aname",
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in own], F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))).alias("_stripe"))
    columns = ["kafka_partition", "kafka_offset", key, "aname", *own]
    schema = ", ".join(f"{c} {asked.schema[c].dataType.simpleString()}" for c in columns)
    return (asked.unionByName(told).groupBy(key, "_stripe")
            .transformWithStateInPandas(_KnownNames(columns), schema, "Append", "None"))


# Users seen before


class _FirstVisits(_Processor):
    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.users = handle.getMapState("users", "uid string", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows)).sort_values(["arrival_ts", "kafka_partition", "kafka_offset"], ignore_index=True)
        first = ~rows["uid"].duplicated()
        first[first] = [not self.users.containsKey((uid,)) for uid in rows["uid"][first]]
        for uid in rows["uid"][first]:
            self.users.updateValue((uid,), (True,))
        yield rows.assign(is_new=first)[self.columns]


def with_first_visits(events: DataFrame) -> DataFrame:
    """Events of a stream with ``is_new``: whether ``uid`` comes to this ``aid`` and ``type`` for the first time.

    The state is the set of users of each key, in ``STRIPES`` parts, so a hot activity is shared out too.
    """
    stripe = F.pmod(F.xxhash64("uid"), F.lit(STRIPES)).cast("int")
    schema = events.withColumn("is_new", F.lit(True)).schema
    return (events.withColumn("_stripe", stripe).groupBy("aid", "type", "_stripe")
            .transformWithStateInPandas(_FirstVisits(schema.names), schema, "Append", "None"))


# Users counted by a Bloom filter


def first_to_set(bits: np.ndarray, positions: np.ndarray) -> int:
    """How many rows of ``positions``, one after another, set a bit that was not set before; sets them all."""
    row = np.repeat(np.arange(len(positions)), positions.shape[1])
    flat = positions.ravel()
    unset = ~bits[flat]
    _, first = np.unique(flat[unset], return_index=True)
    bits[flat] = True
    return len(np.unique(row[unset][first]))


class _BloomUsers(_Processor):
    def __init__(self, bits: int, hashes: int):
        self.bits, self.hashes = bits, hashes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.filter = handle.getValueState("filter", "bits binary, users bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bits, users = np.zeros(self.bits, dtype=bool), 0
        if self.filter.exists():
            packed, users = self.filter.get()
            bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=self.bits).astype(bool)
        new = pd.concat(list(rows)).sort_values(["at", "kafka_partition", "kafka_offset"])
        steps = new["h1"].to_numpy()[:, None] + np.arange(self.hashes) * new["h2"].to_numpy()[:, None]
        users = int(users) + first_to_set(bits, steps % self.bits)
        self.filter.update((np.packbits(bits).tobytes(), users))
        yield pd.DataFrame({"aid": [key[0]], "type": [key[1]], "users": [users]})


def bloom_users(events: DataFrame, expected: int = EXPECTED_USERS, fpp: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """The live form of ``bloom_distinct_users`` for ``aid`` and ``type``: one filter of fixed size per key.

    Counts are those of a walk through the records in arrival order, if batches arrive in that order.
    """
    bits, hashes = filter_shape(expected, fpp)
    h1, h2 = user_hashes(F.col("uid"), bits)
    rows = events.select("aid", "type", F.unix_micros("arrival_ts").alias("at"), "kafka_partition", "kafka_offset", h1.alias("h1"), h2.alias("h2"))
    first = lambda parts: (p.sort_values(["at", "kafka_partition", "kafka_offset"]).drop_duplicates(["aid", "type", "h1", "h2"]) for p in parts)
    return (rows.mapInPandas(first, rows.schema).groupBy("aid", "type")
            .transformWithStateInPandas(_BloomUsers(bits, hashes), "aid string, type int, users bigint", "Update", "None"))
