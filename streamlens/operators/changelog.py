"""Per-record running results: running sums and counts, first-seen counts, retract changelogs.

Each record emits the state of its key right after it, in arrival order, as a keyed stream
processor does.  All are built on ``ordered_scan``, so a hot key is split over time buckets
instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import Scan, TimeBuckets, ordered_scan

RECORD = ["kafka_partition", "kafka_offset"]


def _order(extra: list[str] | None = None) -> list[Column]:
    return [F.col(c) for c in ["arrival_ts", *RECORD, *(extra or [])]]


def running_sum(df: DataFrame, bucket: Column | str | TimeBuckets, key: str = "key", value: str = "value",
                out: str = "total", order_extra: list[str] | None = None,
                dedupe: bool = True) -> DataFrame:
    """Each row with its key's cumulative sum of ``value`` up to and including it (64-bit).

    ``df`` holds arrival metadata (``arrival_ts, kafka_partition, kafka_offset``); copies of a
    record are dropped right after the exchange when ``dedupe`` is set.
    """
    return ordered_scan(df, [key], _order(order_extra), bucket,
                        [Scan(out, "sum", F.col(value).cast("bigint"))],
                        dedupe_on=(RECORD + (order_extra or [])) if dedupe else None)


def running_count(df: DataFrame, bucket: Column | str | TimeBuckets, key: str, out: str = "count",
                  order_extra: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Each row with the number of rows of its key up to and including it."""
    return ordered_scan(df, [key], _order(order_extra), bucket,
                        [Scan(out, "sum", F.lit(1).cast("bigint"))],
                        dedupe_on=(RECORD + (order_extra or [])) if dedupe else None)


def running_distinct_count(events: DataFrame, bucket: Column | str | TimeBuckets,
                           keys: tuple[str, ...] = ("aid", "type"), user: str = "uid",
                           out: str = "users") -> DataFrame:
    """Each event with the number of distinct users of its key up to and including it.

    The first-seen record of every ``(key, user)`` comes from one hash aggregate (map-side
    combined); those markers are merged into the event stream just before their own event, and
    one ordered scan counts markers.  No event is joined against a user set.
    """
    keys = list(keys)
    order = ["arrival_ts", *RECORD]
    markers = (events.groupBy(*keys, user)
               .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
               .select(*keys, *[F.col("_first." + c).alias(c) for c in order],
                       F.lit(0).alias("_is_event")))
    rows = (events.select(*keys, *order, F.lit(1).alias("_is_event"))
            .unionByName(markers))
    scanned = ordered_scan(
        rows, keys, [F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset"),
                     F.col("_is_event")],
        bucket, [Scan(out, "sum", (1 - F.col("_is_event")).cast("bigint"))],
        dedupe_on=RECORD + ["_is_event"])
    return scanned.where(F.col("_is_event") == 1).drop("_is_event")


def key_sum_changes(df: DataFrame, bucket: Column | str | TimeBuckets, key: str, value: str) -> DataFrame:
    """Rows with ``_total`` (sum so far) and ``_n`` (records so far) of their key."""
    return ordered_scan(df, [key], _order(), bucket,
                        [Scan("_total", "sum", F.col(value).cast("bigint")),
                         Scan("_n", "sum", F.lit(1).cast("bigint"))],
                        dedupe_on=RECORD)


def retract_changelog(df: DataFrame, bucket: Column | str | TimeBuckets, key: str = "word",
                      value: str = "cnt", out: str = "counts") -> DataFrame:
    """The grouped sum published as changes: ``kafka_partition, kafka_offset, is_add, key, out``.

    A key's first record adds its row; a later record that changes the sum retracts the old row
    and adds the new one; a record that leaves the sum unchanged emits nothing.
    """
    return sum_changes(key_sum_changes(df, bucket, key, value), key, value, out)


def sum_changes(s: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """The retractions and additions of rows that have their key's sum ``_total`` and number ``_n`` of records so far."""
    first = F.col("_n") == 1
    changes = F.when(first, F.array(F.struct(F.lit(True).alias("is_add"),
                                             F.col("_total").alias(out)))) \
        .when(F.col(value) != 0, F.array(
            F.struct(F.lit(False).alias("is_add"),
                     (F.col("_total") - F.col(value).cast("bigint")).alias(out)),
            F.struct(F.lit(True).alias("is_add"), F.col("_total").alias(out))))
    return (s.where(first | (F.col(value) != 0))
            .select(*RECORD, F.col(key), F.explode(changes).alias("_c"))
            .select(*RECORD, "_c.is_add", key, "_c." + out))


def upserts(df: DataFrame, bucket: Column | str | TimeBuckets, key: str, value: str,
            out: str = "total") -> DataFrame:
    """The additions of the retract changelog: a key's first record and every record that
    changes its sum, with the new sum (``kafka_partition, kafka_offset, key, out``)."""
    s = key_sum_changes(df, bucket, key, value)
    return (s.where((F.col("_n") == 1) | (F.col(value) != 0))
            .select(*RECORD, key, F.col("_total").alias(out)))


def additions(changelog: DataFrame) -> DataFrame:
    """An upsert feed from a retract changelog: the retractions are dropped."""
    return changelog.where(F.col("is_add")).drop("is_add")
