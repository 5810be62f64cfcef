"""Data-quality monitoring across the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import cdc, records
from streamlens.operators.delivery import audit_deliveries
from streamlens.plans.activity import ACTIVITY_REJECTS_SQL
from streamlens.plans.cdc import CHANGE_REJECTS_SQL
from streamlens.plans.common import rows_per_time_bucket, topic
from streamlens.plans.measures import LINE_REJECTS_SQL


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and reason: how many distinct records its parser rejects, and the share of the
    feed's records that is (``source, reason, rejected, records, share``).

    One pass per feed: records are classified and counted by reason in the same aggregate that
    counts the feed, so the summary costs one scan of each topic.
    """
    feeds = [("activity_log", topic(spark, data_dir, "activity_log"), records.classify_activity),
             ("activity_cdc", topic(spark, data_dir, "activity_cdc"), cdc.classify_changes),
             ("measure_lines", topic(spark, data_dir, "measure_lines"),
              lambda d: records.classify_pair(d, ",")),
             ("timed_lines", topic(spark, data_dir, "timed_lines"), records.classify_timed),
             ("tally_lines", topic(spark, data_dir, "tally_lines"),
              lambda d: records.classify_pair(d, " "))]
    parts = []
    for name, raw, classify in feeds:
        c = (classify(raw).select("kafka_partition", "kafka_offset", "reason").distinct()
             .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
        parts.append(c.select(F.lit(name).alias("source"), "reason", "n"))
    counts = reduce(DataFrame.unionByName, parts)
    totals = counts.groupBy("source").agg(F.sum("n").alias("records"))
    return (counts.where(F.col("reason").isNotNull()).join(totals, "source")
            .select("source", "reason", F.col("n").alias("rejected"), "records",
                    (F.col("n") / F.col("records")).alias("share")))


VALUES = {"activity_log": "line", "activity_cdc": "payload", "word_lines": "line", "measure_lines": "line",
          "timed_lines": "line", "number_lines": "line", "tally_lines": "line", "burst_lines": "line"}


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each partition of each topic delivered: lost offsets, copies, null values, clock jumps."""
    rows = [topic(spark, data_dir, name).select(F.lit(name).alias("topic"), "kafka_partition", "kafka_offset",
                                                "arrival_ts", F.col(value).isNull().alias("is_null"))
            for name, value in VALUES.items()]
    # ranges smaller than a task's share even out over the tasks
    return audit_deliveries(reduce(DataFrame.unionByName, rows), max(1, rows_per_time_bucket(spark) // 5))


_REJECTS = " UNION ALL ".join([
    f"SELECT 'activity_log' AS source, reason FROM ({ACTIVITY_REJECTS_SQL})",
    f"SELECT 'activity_cdc' AS source, reason FROM ({CHANGE_REJECTS_SQL})",
    f"SELECT source, reason FROM ({LINE_REJECTS_SQL})"])

_TOTALS = " UNION ALL ".join(
    f"SELECT '{t}' AS source, count(*) AS records FROM "
    f"(SELECT DISTINCT kafka_partition, kafka_offset FROM {t})"
    for t in ("activity_log", "activity_cdc", "measure_lines", "timed_lines", "tally_lines"))

REJECT_SUMMARY_SQL = f"""
SELECT r.source, r.reason, count(*) AS rejected, t.records,
       count(*) / t.records AS share
FROM ({_REJECTS}) r JOIN ({_TOTALS}) t ON r.source = t.source
GROUP BY r.source, r.reason, t.records"""

TOPIC_DELIVERY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE is_null) AS null_values, count(*) FILTER (WHERE jumped) AS clock_jumps
FROM (SELECT *, arrival_ts < lag(arrival_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS jumped
      FROM (SELECT kafka_partition, kafka_offset, arrival_ts, {value} IS NULL AS is_null, count(*) AS n
            FROM {name} GROUP BY ALL))
GROUP BY kafka_partition""" for name, value in VALUES.items())
