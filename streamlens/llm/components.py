"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `edges` (a, b: long), as (node, component).

    Every round gives each node its neighbour of the lowest random rank, or itself, and contracts
    the graph onto the nodes so chosen; ranks are drawn anew per round, so long chains halve too.
    Rounds go on until no edge is left.  Loops, repeated and one-way edges are fine; an empty table
    gives an empty result.  A node with very many links is one key of map-side aggregates and of
    joins whose large partitions adaptive execution splits.
    """
    pairs = edges.select("a", "b").where("a <> b")
    graph = stored(pairs.union(pairs.select("b", "a")).distinct(), "graph")
    roots = graph.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    turn = 0
    while not graph.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to"))
        step = stored(graph.groupBy("a").agg(F.min(rank("b")).alias("best"))
                      .select(F.col("a").alias("at"), F.least(rank("a"), "best")["to"].alias("to")), "step")
        graph = stored(
            graph.join(step, F.col("a") == step["at"]).select(F.col("to").alias("x"), "b")
            .join(step, F.col("b") == step["at"]).select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct(), "graph")
        roots = step.select(F.col("at").alias("node"), F.col("to").alias("root")) if turn == 0 else (
            roots.join(step, F.col("root") == step["at"], "left")
            .select("node", F.coalesce("to", "root").alias("root")))
        roots = stored(roots, "roots")
        turn += 1
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links within one block by as few that connect the same nodes: (node, its smallest peer)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (x, y, label[x], label[y]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]
