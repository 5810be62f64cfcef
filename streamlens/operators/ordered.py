"""Ordered scans per key (running sums, running maxima, next values, last-seen values) at scale.

Many results depend on the order in which records arrive: running totals, first-seen flags,
watermarks, count windows, session starts and as-of lookups.  ``Window.partitionBy(key)
.orderBy(...)`` puts a whole key in one task, and a hot key may hold a third of all rows; without a
key, everything lands in a single task.  ``ordered_scan`` instead cuts the order into *time
buckets* (contiguous ranges of ``arrival_ts``):

1. rows are hash-partitioned once by ``(key, bucket)``;
2. each ``(key, bucket)`` is summarised (sum, max, min, last) - a small table;
3. a window over that summary carries the totals of all earlier (or later) buckets per key;
4. the carry is joined back and a window *inside* each ``(key, bucket)`` finishes the scan.

The only large exchange is step 1 (the summary and join reuse it); the summary has at most one row
per occupied ``(key, bucket)``.  ``plan_time_buckets`` sizes buckets from the data so a bucket holds
about ``rows_per_bucket`` rows, whatever the scale, and ``TimeBuckets`` sets the number of tasks from
the row count, so what a task sorts does not grow with the input.  The scan's order must be a total order
(unique per row) that sorts rows of an earlier bucket first, e.g. ``(arrival_ts, partition,
offset)`` with buckets cut from ``arrival_ts``.  Keys must not be null.

Where most keys have few rows, the summary is nearly as large as the data.  ``split_busy`` leaves such
keys in one piece, so that nothing is carried for them, and has only busy ones cut.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Most rows of one key that are sorted together.
DEFAULT_ROWS_PER_BUCKET = 250_000
# Rows dealt to each task of a scan.  Adaptive execution merges tasks by their compressed size, and 64 MB
# of well compressed records are millions of rows, which take gigabytes once they are sorted.
ROWS_PER_TASK = 125_000

_KINDS = {"sum", "sum_before", "max", "max_before", "min_after", "last"}


@dataclass(frozen=True)
class Scan:
    """One output of an ordered scan.

    ``kind``:
      * ``sum``        - running sum including the current row (``null`` values count as 0)
      * ``sum_before`` - running sum of the rows strictly before the current one
      * ``max``        - running maximum including the current row
      * ``max_before`` - maximum over the rows strictly before (null for the first row)
      * ``min_after``  - minimum over the rows strictly after (null for the last row)
      * ``last``       - last non-null value up to and including the current row
    """

    name: str
    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


@dataclass(frozen=True)
class TimeBuckets:
    """A bucket column, the number of ``tasks`` that its scans are dealt to (None: as the session decides)
    and about how many ``rows`` a bucket holds.  With None for a column, keys are not cut at all."""

    column: Column | None
    tasks: int | None = None
    rows: int | None = None


def tasks_for(rows: int) -> int | None:
    """How many tasks share ``rows``; None if they are few enough to leave it to the session."""
    return math.ceil(rows / ROWS_PER_TASK) if rows > DEFAULT_ROWS_PER_BUCKET else None


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over ``tasks`` (see ``tasks_for``)."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def is_cut(bucket: Column | str | TimeBuckets) -> bool:
    """Whether scans with ``bucket`` cut the rows of a key."""
    return not isinstance(bucket, TimeBuckets) or bucket.column is not None


def pieces(keys: list[str], bucket: Column | str | TimeBuckets) -> list[str]:
    """The columns that tell apart what scans with ``bucket`` sort in one piece."""
    return [*keys, BUCKET] if is_cut(bucket) else list(keys)


def split_busy(df: DataFrame, key: str, bucket: Column | str | TimeBuckets) -> list[tuple[DataFrame, Column | str | TimeBuckets]]:
    """``df`` in parts, each with the buckets for its scans: first keys left in one piece, then busy ones, cut at ``bucket``.

    A key is busy if its rows would fill a quarter of a task.  The sketch that finds such keys tracks a
    few for each task of the scan and cannot miss one that would fill a whole task.  Rows without a key or an
    ``arrival_ts`` are left out.  If ``bucket`` does not say how many rows it holds, all keys are cut.
    """
    if not isinstance(bucket, TimeBuckets) or not bucket.rows:
        return [(df, bucket)]
    tracked = min(1_000_000, 1_000 + 10 * (bucket.tasks or 0))
    top = F.call_function("approx_top_k", F.col(key), F.lit(tracked), F.lit(tracked))
    found = df.where(F.col(key).isNotNull()).agg(F.filter(top, lambda k: k["count"] > bucket.rows // 8)["item"].alias("keys")).first()["keys"]
    rows, whole = df.where(F.col("arrival_ts").isNotNull()), TimeBuckets(None, bucket.tasks)
    if not found:
        return [(rows.where(F.col(key).isNotNull()), whole)]
    is_busy = F.col(key).isin(found)
    return [(rows.where(~is_busy), whole), (rows.where(is_busy), bucket)]


def plan_time_buckets(df: DataFrame, ts_col: str = "arrival_ts", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      split_ties: bool = False) -> Column:
    """A bucket-number column that cuts ``ts_col`` where about ``rows_per_bucket`` rows have gone by.

    Cuts lie at quantiles, so bursts are cut finer than quiet times and buckets stay task-sized at any
    scale.  Rows of one time stay together, unless ``split_ties`` says that the scan orders them by
    ``kafka_partition`` and ``kafka_offset``: a time with more rows than a bucket is then cut by these.
    Only row counts and cuts come to the driver, a few for each bucket.
    """
    at = F.unix_micros(F.col(ts_col))
    buckets = math.ceil(df.where(F.col(ts_col).isNotNull()).count() / max(1, rows_per_bucket))
    if buckets <= 1:
        return F.when(at.isNotNull(), 0).cast("bigint")
    shares = [n / buckets for n in range(1, buckets)]
    times = df.agg(F.percentile_approx(at, shares, 10 * buckets)).first()[0]
    cuts = {(t, -1, -1) for t in times}
    full = {t for t, n in Counter(times).items() if n > 1}
    if split_ties and full:
        most = 2 * max(Counter(times).values()) + 2
        groups = (df.where(at.isin(*full)).groupBy(at.alias("at"), "kafka_partition")
                  .agg(F.count("*").alias("n"), F.percentile_approx("kafka_offset", [n / most for n in range(most)], 10 * most).alias("offsets")))
        held = 0
        for time, partition, n, offsets in sorted(groups.collect()):
            if held + n > rows_per_bucket:
                pieces = math.ceil(n / rows_per_bucket)
                cuts |= {(time, partition, offsets[i * most // pieces] if i else -1) for i in range(pieces)}
                held = 0
            held += n
        cuts |= {(t + 1, -1, -1) for t in full}
    ties = ["kafka_partition", "kafka_offset"] if split_ties else [F.lit(0), F.lit(0)]
    return _place(sorted(cuts), at, F.struct(at, *ties))


def _place(cuts: list[tuple[int, int, int]], at: Column, row: Column) -> Column:
    """How many of the sorted ``cuts`` lie at or before a ``row``, whose time is ``at``.

    A table of equal time slices answers for rows in a slice without a cut; the others need a search.
    """
    low, high = cuts[0][0], cuts[-1][0]
    width = max(1, (high - low) // (8 * len(cuts)))
    table = []
    for start in range(low, high + 1, width):
        before = bisect_right(cuts, (start, -1, -1))
        table.append(before if before == bisect_left(cuts, (start + width, -1, -1)) else None)
    quick = F.get(F.from_json(F.lit(json.dumps(table)), "array<int>"), F.floor((at - low) / width).cast("int"))
    return F.when(at.isNull(), None).when(at < low, 0).when(at > high, len(cuts)).otherwise(F.coalesce(quick, _searched(cuts, row))).cast("bigint")


def _searched(cuts: list[tuple[int, int, int]], row: Column) -> Column:
    known = F.from_json(F.lit(json.dumps([{"a": a, "b": b, "c": c} for a, b, c in cuts])), "array<struct<a:bigint,b:int,c:bigint>>")
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(cuts).bit_length()))])
    row = row.cast("struct<a:bigint,b:int,c:bigint>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= row, at + step).otherwise(at))


def place(df: DataFrame, keys: list[str], bucket: Column | str | TimeBuckets, repartition: bool = True) -> DataFrame:
    """``df`` with its time bucket, hash-partitioned by ``keys`` and, if these are cut, the bucket."""
    column, tasks = (bucket.column, bucket.tasks) if isinstance(bucket, TimeBuckets) else (bucket, None)
    if column is None:
        column = F.lit(0).cast("bigint")
    if isinstance(column, str):
        d = df if column == BUCKET else df.withColumn(BUCKET, F.col(column))
    else:
        d = df.withColumn(BUCKET, column)
    # The join of a scan would infer these not-null filters and push them into one branch only;
    # stating them up front keeps both branches identical, so the exchange is computed once and
    # reused by the summary.
    d = d.where(F.col(BUCKET).isNotNull())
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    return deal(d, tasks, *pieces(keys, bucket)) if repartition else d


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column], bucket: Column | str | TimeBuckets,
                 scans: list[Scan], dedupe_on: list[str] | None = None,
                 repartition: bool = True) -> DataFrame:
    """``df`` plus one column per ``Scan``, computed per ``keys`` in ``order``.

    ``bucket`` is a bucket expression (see ``plan_time_buckets``), alone or with a number of tasks
    (``TimeBuckets``, which may also leave keys in one piece), or the name of a column that already holds one.  ``dedupe_on`` lists columns that, with the keys and bucket, identify a
    record whose copies are identical rows: copies are dropped right after the exchange, without a
    shuffle of their own.  Pass
    ``repartition=False`` when ``df`` is already hash-partitioned by ``keys`` and the bucket column
    (for example the output of an earlier scan with the same keys).
    """
    part = pieces(keys, bucket)
    d = place(df, keys, bucket, repartition)
    if dedupe_on:
        # Copies are identical rows: a hash distinct, clustered by the exchange above.
        d = d.distinct()

    # Values are materialised as columns once, so summary and finishing window share them.
    vals = {s.name: f"_v_{i}" for i, s in enumerate(scans)}
    d = d.select("*", *[s.value.alias(vals[s.name]) for s in scans])
    if is_cut(bucket):
        tasks = bucket.tasks if isinstance(bucket, TimeBuckets) else None
        j = d.join(_carry(d, keys, order, scans, vals, tasks), on=part, how="inner")
    else:
        j = d.select("*", *[F.lit(None).alias("_c" + v) for v in vals.values()])
    inside = Window.partitionBy(*part).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy(*part).orderBy(*[(F.col(o) if isinstance(o, str) else o).desc() for o in order])
             .rowsBetween(Window.unboundedPreceding, -1))
    outs = []
    for s in scans:
        v = F.col(vals[s.name])
        c = F.col("_c" + vals[s.name])
        if s.kind == "sum":
            o = F.coalesce(c, F.lit(0)) + F.coalesce(F.sum(v).over(upto), F.lit(0))
        elif s.kind == "sum_before":
            o = F.coalesce(c, F.lit(0)) + F.coalesce(F.sum(v).over(prior), F.lit(0))
        elif s.kind == "max":
            o = F.greatest(c, F.max(v).over(upto))
        elif s.kind == "max_before":
            o = F.greatest(c, F.max(v).over(prior))
        elif s.kind == "min_after":
            o = F.least(c, F.min(v).over(later))
        else:
            o = F.coalesce(F.last(v, ignorenulls=True).over(upto), c)
        outs.append(o.alias(s.name))
    keep = [c for c in df.columns if c not in {s.name for s in scans}]
    if BUCKET not in keep:
        keep.append(BUCKET)
    return j.select(*keep, *outs)


def _carry(d: DataFrame, keys: list[str], order: list[Column], scans: list[Scan], vals: dict[str, str], tasks: int | None) -> DataFrame:
    """Per ``keys`` and bucket, what all earlier (or later) buckets of the key add up to for each scan."""
    part = [*keys, BUCKET]
    order_struct = F.struct(*order)

    summary_aggs = []
    for s in scans:
        v = F.col(vals[s.name])
        if s.kind in ("sum", "sum_before"):
            summary_aggs.append(F.sum(v).alias(vals[s.name]))
        elif s.kind in ("max", "max_before"):
            summary_aggs.append(F.max(v).alias(vals[s.name]))
        elif s.kind == "min_after":
            summary_aggs.append(F.min(v).alias(vals[s.name]))
        else:
            summary_aggs.append(
                F.max_by(v, F.when(v.isNotNull(), order_struct)).alias(vals[s.name]))
    summary = d.groupBy(*part).agg(*summary_aggs)
    if tasks and keys:
        # With many rare keys the summary has nearly as many rows as the data.
        summary = deal(summary, tasks, *keys)

    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    over_buckets = by_key.orderBy(BUCKET)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    # What follows a row is read backwards: a frame that runs to the end from each row is quadratic.
    after = by_key.orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        v = F.col(vals[s.name])
        if s.kind in ("sum", "sum_before"):
            c = F.sum(v).over(before)
        elif s.kind in ("max", "max_before"):
            c = F.max(v).over(before)
        elif s.kind == "min_after":
            c = F.min(v).over(after)
        else:
            c = F.last(v, ignorenulls=True).over(before)
        carry_cols.append(c.alias("_c" + vals[s.name]))
    return summary.select(*part, *carry_cols)
