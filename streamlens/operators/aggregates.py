"""Keyed counts and sums: whole-line counts, word counts, grouped sums and distinct users.

All are hash aggregates with a map-side partial step, so a hot key (one activity, one common line,
one frequent word) is reduced inside each task before anything crosses the network.  Distinct
counts first collapse ``(key, user)`` pairs, which spreads a hot key over its users, and then count
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import span_start

# Sketch size for fixed-memory distinct counts: 2^14 registers, relative standard error about
# 0.8%, at most 16 KiB of state per key.
HLL_LG_K = 14


def line_count(records: DataFrame) -> DataFrame:
    """How often each whole line occurs: ``line, count`` (null lines skipped, no trimming)."""
    return (records.where(F.col("line").isNotNull())
            .groupBy("line").agg(F.count(F.lit(1)).alias("count")))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences of each token: ``word, count``."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rising_words(tokens: DataFrame, top: int = 10) -> DataFrame:
    """Each hour's ``top`` words that rose most over the hour before: ``hour, rank, word, count, rise``.

    ``tokens`` has ``word`` and ``arrival_ts``.  Ties go by the word.  Ranks are cut off in each task
    before an hour's words meet.
    """
    counts = tokens.groupBy("word", span_start(F.col("arrival_ts"), 3600).alias("hour")).agg(F.count("*").alias("count"))
    hours = Window.partitionBy("word").orderBy("hour")
    follows = F.unix_micros("hour") - F.unix_micros(F.lag("hour").over(hours)) == 3600 * 1_000_000
    rise = F.col("count") - F.coalesce(F.when(follows, F.lag("count").over(hours)), F.lit(0))
    best = Window.partitionBy("hour").orderBy(F.desc("rise"), "word")
    return (counts.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("hour", "rank", "word", "count", "rise"))


def group_sum(df: DataFrame, key: str = "word", value: str = "cnt",
              out: str = "counts") -> DataFrame:
    """Sum of ``value`` per ``key`` as a 64-bit integer (zero and negative totals kept)."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def user_pairs(events: DataFrame, keys: tuple[str, ...] = ("aid", "type"),
               user: str = "uid") -> DataFrame:
    """Distinct ``(keys, user)`` combinations: repeat visits and redelivered copies collapse."""
    return events.select(*keys, user).distinct()


def distinct_users(events: DataFrame, keys: tuple[str, ...] = ("aid", "type"),
                   user: str = "uid") -> DataFrame:
    """Exact number of distinct users per key: ``keys..., users``."""
    return (user_pairs(events, keys, user)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("users")))


def approx_distinct_users(events: DataFrame, keys: tuple[str, ...] = ("aid", "type"),
                          user: str = "uid", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per key from a fixed-size HyperLogLog sketch per key.

    State per key is at most ``2^lg_k`` registers whatever the number of users; the sketch is
    mergeable, so partial sketches are built map-side and only sketches are shuffled.  Small
    counts are exact (the sketch keeps a list of hashes until it fills).
    """
    return (events.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), lg_k)).alias("users")))


def users_with_estimate(events: DataFrame, keys: tuple[str, ...] = ("aid", "type"),
                        user: str = "uid", lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact and estimated distinct users per key side by side, with the relative error.

    One pass: pairs are made distinct once, then counted and sketched in the same aggregate.
    """
    return (user_pairs(events, keys, user)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("exact_users"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), lg_k)).alias("approx_users"))
            .withColumn("rel_error",
                        F.abs(F.col("approx_users") - F.col("exact_users")).cast("double")
                        / F.col("exact_users")))
