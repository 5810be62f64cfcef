import numpy as np
import pytest

from streamlens.llm import vector_search


def brute_force(rows, queries, k):
    out = []
    for q, v in {(q, tuple(v)) for q, v in queries if v and None not in v}:
        scores = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in rows if i is not None and i != q and w and None not in w and len(w) == len(v))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(65_536, (1024, 4096)), (70, (8, 16))])
def test_finds_what_all_products_give(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "TILE", blocks[1])
    draw = np.random.default_rng(3)
    centres = draw.integers(-200, 200, (6, 20))
    vectors = [(int(i), (centres[i % 6] + draw.integers(-30 * (i % 3), 30 * (i % 3) + 1, 20)).tolist()) for i in range(600)]
    rows = vectors + [(900 + i, centres[0].tolist()) for i in range(80)]  # copies tie
    rows += [(1000, None), (1001, []), (1002, [None] * 20), (1003, [5, -5]), (1004, [4, 4]), (None, [1] * 20), (1005, [0] * 20), rows[7], rows[7]]
    queries = [r for r in rows if r[0] is not None and r[0] % 25 == 0] + [rows[25], (1003, [5, -5])]
    table = lambda data: spark.createDataFrame([(i, v, "own") for i, v in data], "vec_id long, vector array<long>, query string")
    found = vector_search.top_products(table(rows).repartition(3), table(queries), "vec_id", "vector", 5)
    assert found.columns == ["query_id", "rank", "vec_id", "product"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, queries, 5)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2 ** 30 + i, 2 ** 30 - 3 * i, -(2 ** 29)]) for i in range(40)]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = vector_search.top_products(table, table.where("id % 10 = 0"), "id", "v", 3)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, rows[::10], 3)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, v array<long>")
    assert vector_search.top_products(table.limit(0), table, "id", "v", 5).count() == 0
    assert vector_search.top_products(table, table.limit(0), "id", "v", 5).count() == 0


def test_summaries_bound_products():
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(50, 13)), draw.normal(size=(60, 13)) + 1
    finer = None
    for segments in (1, 3, 13):
        bound = vector_search.summaries(a, segments) @ vector_search.summaries(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()
        assert finer is None or (bound <= finer + 1e-9).mean() > 0.9
        finer = bound
