import math
import random

import numpy as np

from streamlens.llm import simhash, spherical
from streamlens.llm.components import components, forest


def reachable(n, links):
    """Smallest index reachable from each index, by repeated passes over all links."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 260)] + [(5, 5), (7, 3), (3, 7), (7, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 200 for i in range(200, 260)}, 3: 3, 7: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    draw = random.Random(1)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(40)]
    node, low = forest(*map(np.array, zip(*links)))
    assert reachable(60, zip(node.tolist(), low.tolist())) == reachable(60, links)


def test_anchors_meet_every_close_pair():
    draw = random.Random(2)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 5):
            b ^= 1 << bit
        places = {}
        for anchor, visit, who in zip(*(x.tolist() for x in simhash.anchor_places(np.array([a, b], dtype=np.uint64)))):
            places.setdefault((who, visit), set()).add(anchor)
        assert places[a, 0] & places[b, 1] and places[b, 0] & places[a, 1]


def test_simhash_groups_equal_brute_force(make_docs, odd_texts, monkeypatch):
    texts = odd_texts + [t.replace("a", "b", 1) for t in odd_texts[5:30]] + ["A b\vC\xa0d e", "a b c\xa0d e"]
    prints = [simhash.simhash(t, 4) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    for crowd in (simhash.CROWD, 2):  # crowds split into cells lose no link
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = sorted(simhash.simhash_components(make_docs(texts), "doc_id", "text", 4, 4).collect())
        assert [r.fingerprint % 2**64 for r in found] == prints
        assert [r.component_id for r in found] == reachable(len(texts), links)
    assert prints[0] == prints[1] == prints[2] == 0 and prints[-1] == prints[-2]
    assert simhash.simhash_components(make_docs([]), "doc_id", "text", 4, 4).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    base = random_.standard_normal((25, 16))
    vectors = [v for b in base for v in (b, b * 3, b + 0.1 * random_.standard_normal(16), b + 0.3 * random_.standard_normal(16))]
    rows = [(i, v.tolist(), i // 4 % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1e-200] * 16, [1e200] * 16]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)]
    rows += [(len(rows), vectors[0].tolist(), None), (len(rows) + 1, vectors[0].tolist(), 0), (len(rows) + 2, vectors[0][:8].tolist(), 0)]

    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        return np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v)))

    units = [unit(v) for _, v, _ in rows]
    linked = lambda i, j: (units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
                           and rows[i][2] is not None and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93)
    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(i, j)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for crowd in (spherical.CROWD, 3):
        monkeypatch.setattr(spherical, "CROWD", crowd)
        found = sorted(spherical.vector_components(table, "vec_id", "embedding", "label", 0.93).collect())
        assert [r.n_links for r in found] == [sum(i in pair for pair in links) for i in range(len(rows))]
        assert [r.component_id for r in found] == reachable(len(rows), links)
    assert spherical.vector_components(table.limit(0), "vec_id", "embedding", "label", 0.93).count() == 0
