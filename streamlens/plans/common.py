"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.ordered import DEFAULT_ROWS_PER_BUCKET, TimeBuckets, plan_time_buckets, tasks_for
from streamlens.sources.topics import read_table


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Session setting that overrides the rows per time bucket of ordered scans.
ROWS_PER_BUCKET_CONF = "streamlens.rowsPerBucket"


def rows_per_time_bucket(spark: SparkSession) -> int:
    conf = spark.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BUCKET


def arrival_buckets(raw: DataFrame, rows_per_bucket: int | None = None, split_ties: bool = True,
                    rows_each: Column | None = None) -> TimeBuckets:
    """Time buckets of ``arrival_ts`` sized to the raw topic (see ``ordered_scan``).

    ``rows_each`` says how many rows of the scan a record gives, if not one.

    The size comes from the argument, else the session setting ``streamlens.rowsPerBucket``,
    else ``DEFAULT_ROWS_PER_BUCKET``.  Scans that do not order records of one time by partition and
    offset must not ``split_ties``.
    """
    if rows_per_bucket is None:
        rows_per_bucket = rows_per_time_bucket(raw.sparkSession)
    records, rows = raw.agg(F.count("*"), F.count("*") if rows_each is None else F.sum(rows_each)).first()
    if rows and rows > records:
        rows_per_bucket = max(1, rows_per_bucket * records // rows)
    return TimeBuckets(plan_time_buckets(raw, "arrival_ts", rows_per_bucket, split_ties), tasks_for(rows or 0), rows_per_bucket)
