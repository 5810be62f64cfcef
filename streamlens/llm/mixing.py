"""Mix sources to target weights: how often each document is read, so that sources get their share.

Targets come from capped water-filling: every source gets words in proportion to its weight, none
more than `epochs` times what it has, and what a capped source cannot take goes to the others by
weight until none is above its cap.  A target is whole readings of the source plus a fraction; the
fraction goes to documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storage import stored

SLICES = 4096  # of a source's random order; only the slice where its fraction ends is sorted


def word_count(text: Column) -> Column:
    """Number of words, which ASCII white space separates; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_filling(sizes: DataFrame, share: float, epochs: float) -> DataFrame:
    """Targets in words for sources (source, size: long, weight: double); adds `target`.

    Sources are sorted by the words per weight at which they hit their cap.  Those before some place
    are capped and those after it share the rest by weight, so running sums find the level without
    iterating.  Sources of no size or weight get 0; where all are capped, less than `share` is taken.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    left = F.lit(share) * F.sum("size").over(whole) - sum_before("cap")
    filled = (sizes.where("size > 0 and weight > 0").withColumn("cap", F.lit(float(epochs)) * F.col("size"))
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("level", left / (F.sum("weight").over(whole) - sum_before("weight")))
              .withColumn("level", F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True).over(whole))
              .select(F.col("source").alias("s"), F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))
    return (sizes.join(filled, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "size", "weight", F.coalesce("target", F.lit(0.0)).alias("target")))


def mix(docs: DataFrame, id: str, text: str, source: str, weights: list[float], share: float, epochs: float, seed: int) -> DataFrame:
    """How many words of each document a mix takes: (id, size, source, source_size, target, taken).

    Sources take `weights` in turn, ordered by code point with null last.  `taken` counts repeated
    readings: the whole ones of its source for every document, and one more for those that come
    first in the seeded order.  One document of each source, where the fraction ends, is read in
    part, so a source's sum is its target to the word.  Documents without words take nothing;
    repeated rows count as documents of their own; an empty table gives an empty one.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(id))
    sized = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                               drawn.alias("rank"), F.pmod(drawn, F.lit(SLICES)).cast("int").alias("slice")), "sizes")
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("size")).withColumn("weight", weight)
    times = F.floor(F.col("target") / F.greatest("size", F.lit(1)))
    targets = water_filling(sizes, share, epochs).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", times.alias("times"),
        F.round(F.col("target") - times * F.col("size")).cast("long").alias("more"))
    passed = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    ends = (slices.withColumn("passed", passed).join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("of", F.col("slice").alias("part"), "source_size", "target", "times", (F.col("more") - F.col("passed")).alias("left")))
    before = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("rank", "id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    more = F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("before")))
    return (sized.withColumn("before", before)
            .join(stored(ends, "ends"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .select(F.col("id").alias(id), "size", F.col("source").alias(source), "source_size", "target",
                    (F.col("times") * F.col("size") + more).cast("long").alias("taken")))


def repeated(docs: DataFrame, id: str, taken: DataFrame) -> DataFrame:
    """The rows of `docs` as often as `taken`, a result of `mix`, reads them, to the nearest whole time."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    often = taken.groupBy(F.col(id).alias("__id")).agg(F.max(times).alias("__times")).where("__times > 0")
    return (docs.join(often, F.col(id) == F.col("__id"))
            .withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(*(F.col(f"`{c}`") for c in docs.columns)))
