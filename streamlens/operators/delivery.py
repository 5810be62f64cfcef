"""Audit of what a message queue delivered, before totals are built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import BUCKET, Scan, deal, ordered_scan, tasks_for


def audit_deliveries(rows: DataFrame, offsets_per_bucket: int) -> DataFrame:
    """One row per topic and partition with its offsets, copies, gaps, null values and clock jumps.

    ``rows`` holds every delivered row as ``topic, kafka_partition, kafka_offset, arrival_ts,
    is_null``.  A record is a distinct offset and further rows of it are copies.  A clock jump is a
    record that arrived before the one at the next lower offset present.  Partitions are cut into
    ranges of offsets, so a hot one is read by many tasks,
    whose number follows that of the rows.
    """
    partition = ["topic", "kafka_partition"]
    ranges = rows.withColumn(BUCKET, F.floor(F.col("kafka_offset") / offsets_per_bucket))
    records = (deal(ranges, tasks_for(rows.count()), *partition, BUCKET)
               .groupBy(*partition, BUCKET, "kafka_offset", "arrival_ts", "is_null").agg(F.count("*").alias("rows")))
    # the largest (offset, time) before a record is that of the next lower offset
    before = Scan("before", "max_before", F.struct("kafka_offset", "arrival_ts"))
    scanned = ordered_scan(records, partition, [F.col("kafka_offset")], BUCKET, [before], repartition=False)
    first, last, n = F.min("kafka_offset"), F.max("kafka_offset"), F.count("*")
    return scanned.groupBy(*partition).agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("records"), (F.sum("rows") - n).alias("copies"),
        (last - first + 1 - n).alias("missing"), F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("arrival_ts") < F.col("before.arrival_ts"), 1)).alias("clock_jumps"))
