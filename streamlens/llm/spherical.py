"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; a vector passes those with which its cosine exceeds a bound, set just below
its best.  Directions come from a product code: after a seeded rotation, each half of a vector is
compared with a small code book, and the pairs of code words whose sum exceeds the bound are listed
without going through all products.  Several rotations make up for unlucky ones.  Similar vectors
share a filter almost surely, others rarely, and every pair that shares one is verified.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components, forest
from streamlens.llm.storage import stored

ROTATIONS = 8
MARGIN = 0.16  # the bound lies so far below the best direction, over the root of the dimensions; a vector then passes about 24 filters
CROWD = 1500  # vectors of one filter in one cell of the comparison


@functools.lru_cache(maxsize=64)
def _books(dims: int, words: int, rotation: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A seeded rotation and a code book of unit vectors for each half of the dimensions."""
    random = np.random.default_rng([dims, words, rotation])
    turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    books = [random.standard_normal((words, n)) for n in (dims - dims // 2, dims // 2)]
    return turn, *(b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9) for b in books)


def passed_filters(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for each direction whose cap holds the unit vector in a row; `words`² directions a rotation."""
    dims = vectors.shape[1]
    margin, rows, filters = MARGIN * math.sqrt(2 / dims), [], []
    for rotation in range(ROTATIONS):
        turn, left, right = _books(dims, words, rotation)
        turned = vectors @ turn
        a, b = turned[:, : len(left[0])] @ left.T, turned[:, len(left[0]):] @ right.T
        a, b = a - a.max(axis=1, keepdims=True), b - b.max(axis=1, keepdims=True)
        (i, x), (j, y) = np.nonzero(a >= -margin), np.nonzero(b >= -margin)
        n = np.bincount(j, minlength=len(a))[i]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.searchsorted(j, i), n)
        i, x, y = np.repeat(i, n), np.repeat(x, n), y[at]
        over = a[i, x] + b[i, y] >= -margin
        rows.append(i[over])
        filters.append((rotation * words + x[over]) * words + y[over])
    rows, filters = np.concatenate(rows), np.concatenate(filters)
    order = np.argsort(rows, kind="stable")
    return rows[order], filters[order]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe from overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filtered(words: int):
    """A row for each filter that a vector passes, with all its filters."""

    def rows(batches):
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                sizes = np.array([len(v) for v in batch.column("vector")])
                for dims in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == dims))
                    vectors = _unit(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
                    row, code = passed_filters(vectors, words)
                    own = np.split(code, np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])
                    out = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [out.column("label"), pa.array(code), out.column("id"), out.column("copies"), out.column("vector"),
                         pa.array([own[r] for r in row], pa.list_(pa.int64()))],
                        names=["label", "filter", "id", "copies", "vector", "filters"])

    return rows


FILTERED = "label string, filter long, id long, copies long, vector array<double>, filters array<long>"


def _met_before(lists: list[np.ndarray], here: int, n: int) -> np.ndarray:
    """Whether rows i < n and j >= n of `lists` share a filter of a lower number than `here`."""
    lower = [fs[fs < here] for fs in lists]
    known, code = np.unique(np.concatenate(lower), return_inverse=True)
    row = np.repeat(np.arange(len(lower)), [len(fs) for fs in lower])
    met = np.zeros((n, len(lists) - n), dtype=np.float32)
    for at in range(0, len(known), 4096):
        some = (code >= at) & (code < at + 4096)
        has = np.zeros((len(lower), min(4096, len(known) - at)), dtype=np.float32)
        has[row[some], code[some] - at] = 1
        met += has[:n] @ has[n:].T
    return met > 0


def _linked_in_cell(label, here, side, ids, copies, vectors, filters, min_cosine: float):
    """Verify one cell's pairs: (id, smallest id linked to it here, number of links first met here)."""
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    near = vectors[left] @ vectors[right].T >= min_cosine
    near &= (ids[left][:, None] != ids[right]) & (label[left][:, None] == label[right])
    if not near.any():
        return
    x, y = near.any(axis=1), near.any(axis=0)
    left, right, near = left[x], right[y], near[np.ix_(x, y)]
    new = near & ~_met_before([filters[k] for k in (*left, *right)], here, len(left))
    yield ids[left], ids[left], new @ copies[right]
    if side[0] != 2:
        yield ids[right], ids[right], copies[left] @ new
    i, j = np.nonzero(near)
    node, lowest = forest(ids[left][i], ids[right][j])
    yield node, lowest, np.zeros(len(node), np.int64)


def _compared(min_cosine: float):
    """Go through cells, whose rows come one after another, and verify the pairs in each."""

    def cells(table: pa.Table, last: bool):
        place = table.column("place").to_numpy()
        cuts = np.flatnonzero(np.diff(place, prepend=place[0] - 1, append=place[-1] + 1))
        if not last:
            cuts = cuts[:-1]
        column = lambda name: table.column(name).to_numpy()
        flat = lambda name: (table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False),
                             np.append(0, np.cumsum(table.column(name).combine_chunks().value_lengths().to_numpy(zero_copy_only=False))))
        (vectors, at), (filters, f_at) = flat("vector"), flat("filters")
        label, here, side, ids, copies = map(column, ("label", "filter", "side", "id", "copies"))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                out += _linked_in_cell(label[a:b], here[a], side[a:b], ids[a:b], copies[a:b],
                                       _unit(vectors[at[a]:at[b]].reshape(b - a, -1)),
                                       [filters[f_at[k]:f_at[k + 1]] for k in range(a, b)], min_cosine)
        return out, table.slice(cuts[-1]) if not last else None

    def rows(batches):
        held = None
        for batch in batches:
            if len(batch):
                new = pa.Table.from_batches([batch])
                out, held = cells(pa.concat_tables([held, new]) if held is not None else new, False)
                if out:
                    yield _links(out)
        if held is not None:
            out, _ = cells(held, True)
            if out:
                yield _links(out)

    return rows


def _links(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["id", "peer", "links"])


def vector_components(rows: DataFrame, id: str, vector: str, label: str, min_cosine: float) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least `min_cosine`: (id, n_links, component_id).

    `n_links` counts the other vectors linked directly, `component_id` is the smallest id reachable.
    Vectors without a label, null, of length zero or with null or non-finite components link with
    nothing, nor do vectors of different dimensions.  Equal vectors are compared once and counted by
    their number.  The number of filters follows the number of distinct vectors, so a filter's share
    stays level as a table grows; filters that still hold many vectors are compared in square cells.
    """
    sound = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                   " and exists(vector, x -> x <> 0)")
    given = rows.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.col(label).cast("string").alias("label"))
    usable = given.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    words = math.ceil(math.sqrt(max(1024, distinct.count() / 4)))
    filtered = distinct.mapInArrow(_filtered(words), FILTERED)
    crowds = stored(filtered.groupBy("label", "filter").count().where("count > 1")
                    .select("label", "filter", F.ceil(F.col("count") / CROWD).cast("int").alias("cells")), "filters")
    own = F.pmod(F.xxhash64("id"), F.col("cells")).cast("int")
    # own cell i meets every cell j: on the left where i < j, on the right where i > j, as both where i = j
    cells = (filtered.join(crowds, ["label", "filter"])
             .select("*", own.alias("own"), F.explode(F.expr("sequence(0, cells - 1)")).alias("other"))
             .select(F.xxhash64("label", "filter", F.size("vector"), F.least("own", "other"), F.greatest("own", "other")).alias("place"),
                     F.expr("case when own < other then 0 when own > other then 1 else 2 end").alias("side"),
                     "label", "filter", "id", "copies", "vector", "filters"))
    met = stored(cells.repartition("place").sortWithinPartitions("place")
                 .mapInArrow(_compared(min_cosine), "id long, peer long, links long"), "met")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(met.select(F.col("id").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "id")
    known = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (given.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
