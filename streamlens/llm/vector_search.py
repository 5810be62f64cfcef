"""Exact search for the vectors with the highest inner products.

Cut into segments, a vector is summed up by each segment's mean and deviation.  The distance between
the summaries of two vectors is never above their own, so their inner product has an upper bound
that costs a few multiplications.  Pairs are bounded by coarse segments first, then by finer ones,
and only pairs that may still be among the best of their query are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storage import open_folder, stored_in

SEGMENTS = (4, 16)  # coarse to fine
FIRST = 16  # one row in so many sets the first bound of each query
BLOCK = 65_536  # rows that meet the queries at once
TILE = 1024, 4096  # queries and rows of one matrix of products
FEW = 1 / 16  # share of pairs below which they are multiplied one by one
LOWEST = -(1 << 63)


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that two rows' product bounds that of the vectors.

    The squared distance of two rows of summaries is at most that of their vectors, and both have the
    same length, so their inner product is at least that of the vectors.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.column_stack([p.mean(axis=1), p.std(axis=1)]) * np.sqrt(p.shape[1]) for p in parts])


class Block:
    """Vectors of one length, in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray | None = None):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.bounds = None if bounds is None else bounds[order]
        self.real = self.vectors.astype(float)
        self.lengths = np.linalg.norm(self.real, axis=1)
        self.levels = [summaries(self.real, n) for n in SEGMENTS]

    def tile(self, at: int, size: int) -> Block:
        part = object.__new__(Block)
        for name, value in vars(self).items():
            setattr(part, name, [v[at:at + size] for v in value] if name == "levels" else value if value is None else value[at:at + size])
        return part


def _products(queries: Block, rows: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, product) of the pairs whose product may reach the query's bound."""
    possible = np.ones((len(queries.ids), len(rows.ids)), dtype=bool)
    slack = 1e-9 * queries.lengths[:, None] * rows.lengths + 1
    for q, r in zip(queries.levels, rows.levels):
        possible &= q @ r.T + slack >= queries.bounds[:, None]
    for i in np.flatnonzero(np.isin(queries.ids, rows.ids)):  # a vector is no result of its own search
        possible[i, np.searchsorted(rows.ids, queries.ids[i]):np.searchsorted(rows.ids, queries.ids[i], "right")] = False
    i, j = np.nonzero(possible)
    if not len(i):
        return i, j, i
    exact = queries.lengths.max() * rows.lengths.max() < 2 ** 52  # such sums of products are whole in double precision
    if len(i) < FEW * possible.size:
        parts = np.array_split(np.arange(len(i)), len(i) // 100_000 + 1)
        return i, j, np.concatenate([np.einsum("ij,ij->i", queries.vectors[i[p]], rows.vectors[j[p]]) for p in parts])
    whole = queries.real @ rows.real.T if exact else queries.vectors @ rows.vectors.T
    return i, j, whole[i, j].astype(np.int64)


def _best(queries: Block, rows: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, product) of the k best rows of each query; raises the bounds of the queries."""
    found = [np.empty(0, np.int64)] * 3
    for at in range(0, len(rows.ids), TILE[1]):
        part = rows.tile(at, TILE[1])
        i, j, product = _products(queries, part)
        over = product >= queries.bounds[i]
        i, j, product = (np.concatenate(c) for c in zip(found, (i[over], part.ids[j[over]], product[over])))
        order = np.lexsort((j, -product, i))
        i, j, product = i[order], j[order], product[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        last = place == k - 1
        queries.bounds[i[last]] = product[last]
        found = [c[place < k] for c in (i, j, product)]
    return queries.ids[found[0]], found[1], found[2]


def _blocks(batches, size: int):
    """Blocks of vectors of equal length, from batches with columns id, vector and perhaps bound."""

    def cut(batches):
        table = pa.Table.from_batches(batches)
        dims = pc.list_value_length(table["vector"])
        for n in pc.unique(dims).to_pylist():
            part = table.filter(pc.equal(dims, n)).combine_chunks()
            vectors = pc.list_flatten(part["vector"]).to_numpy().reshape(-1, n)
            yield Block(part["id"].to_numpy(), vectors, part["bound"].to_numpy().copy() if "bound" in part.column_names else None)

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= size:
            yield from cut(held)
            held, n = [], 0
    if n:
        yield from cut(held)


def _searched(folder: str, k: int):
    """Each task reads the queries from their shared folder, some thousand at a time, for each of its blocks."""

    def rows(batches):
        system, path = open_folder(folder)
        for block in _blocks(batches, BLOCK):
            for file in sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")):
                with system.open_input_file(file) as source:
                    for queries in _blocks(pq.ParquetFile(source).iter_batches(TILE[0], columns=["id", "vector", "bound"]), TILE[0]):
                        if queries.vectors.shape[1] == block.vectors.shape[1]:
                            query, row, product = _best(queries, block, k)
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, row, product)], names=["query", "row", "product"])

    return rows


def top_products(rows: DataFrame, queries: DataFrame, id: str, vector: str, k: int) -> DataFrame:
    """The k rows with the highest inner products for each query: (query_id, rank, id, product).

    Both tables hold vectors of whole numbers, whose products must fit into 64 bits.  Equal products
    go by the smaller id.  A query never finds rows of its own id, nor vectors of another length.
    Vectors that are null or empty or hold a null, and rows without an id, take no part; a repeated
    query counts once, a repeated row each time.

    A sixteenth of the rows is searched first.  The k-th best product found there is a bound that
    only some dozens of all rows reach, so the second search, of all rows, returns few.
    """
    sound = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    named = lambda df: df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector")).where(sound)
    rows, asked = named(rows), named(queries).distinct()
    best = Window.partitionBy("query").orderBy(F.desc("product"), "row")

    def search(some: DataFrame, asked: DataFrame) -> DataFrame:
        folder = stored_in(asked, "queries")
        return (some.mapInArrow(_searched(folder, k), "query long, row long, product long")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    first = rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST)) == 0)
    bounds = (search(first, asked.withColumn("bound", F.lit(LOWEST))).where(F.col("rank") == k)
              .select(F.col("query").alias("id"), F.col("product").alias("bound")))
    found = search(rows, asked.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(LOWEST))))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("row").alias(id), "product")
