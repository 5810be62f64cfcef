"""Jobs over the activity log: typed events, quarantine, distinct users and their hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import aggregates, audience, bloom, cdc, changelog, hash_sink, records
from streamlens.plans.common import arrival_buckets, topic
from streamlens.plans.cdc import CURRENT_DIMENSION_SQL
from streamlens.plans.sqltext import parsed_activity_sql, records_sql, split_sql, int_sql

ACTIVITY_HASH = "ACTIVITY_UID"


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity events, one row per record; lines that do not parse are left out."""
    return records.parse_activity(topic(spark, data_dir, "activity_log"))


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records that do not parse, with the reason."""
    return records.activity_quarantine(topic(spark, data_dir, "activity_log"))


def _events_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts and latest-write folds are unchanged by redelivered copies, so these jobs
    # skip the record de-duplication shuffle.
    return records.parse_activity(topic(spark, data_dir, "activity_log"), dedupe=False)


def users_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per (aid, type)."""
    return aggregates.distinct_users(_events_with_copies(spark, data_dir))


def users_per_activity_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every event, the distinct users so far of its (aid, type)."""
    raw = topic(spark, data_dir, "activity_log")
    events = records.parse_activity(raw, dedupe=False)
    out = changelog.running_distinct_count(events, arrival_buckets(raw))
    return out.select("kafka_partition", "kafka_offset", "aid", "type", "users")


def approx_users_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per (aid, type) from fixed-size sketches."""
    return aggregates.approx_distinct_users(_events_with_copies(spark, data_dir))


def approx_users_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and estimated distinct users per (aid, type), with the relative error."""
    return aggregates.users_with_estimate(_events_with_copies(spark, data_dir))


def bloom_users_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per (aid, type) as a 100,000-user Bloom-filter counter reports them."""
    return bloom.bloom_distinct_users(_events_with_copies(spark, data_dir))


def _as_hash(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.lit(ACTIVITY_HASH).alias("hash_key"),
        hash_sink.composite_field(F.col("aid"), F.col("type")).alias("field"),
        F.col("users").cast("string").alias("value"))


def activity_users_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of hash ACTIVITY_UID: field ``aid_type``, value the distinct users as text."""
    return _as_hash(users_per_activity(spark, data_dir))


def approx_activity_users_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash ACTIVITY_UID filled from fixed-memory estimates instead of exact counts."""
    return _as_hash(approx_users_per_activity(spark, data_dir))


def activity_province_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash ACTIVITY_UID with field ``aid_province`` holding the latest user written to it."""
    events = _events_with_copies(spark, data_dir)
    writes = hash_sink.hash_writes(
        events, ACTIVITY_HASH,
        hash_sink.composite_field(F.col("aid"), F.col("province")), F.col("uid"),
        order=[F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")])
    return hash_sink.latest_per_field(writes)


def activity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly audience of each activity under its current name: events, users and users new to it."""
    names = cdc.cdc_dimension(cdc.cdc_flatten(topic(spark, data_dir, "activity_cdc"), dedupe=False))
    return (audience.hourly_audience(activity_events(spark, data_dir)).join(names, "aid", "left")
            .select("aid", "hour", "aname", "events", "users", "new_users"))


def activity_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which action type follows which in each activity, and where users enter and stop."""
    raw = topic(spark, data_dir, "activity_log")
    return audience.action_steps(records.parse_activity(raw, dedupe=False), arrival_buckets(raw))


def user_peak_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most events within any 10 seconds, to spot automated users."""
    raw = topic(spark, data_dir, "activity_log")
    return audience.peak_pace(records.parse_activity(raw, dedupe=False), arrival_buckets(raw, split_ties=False))


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

ACTIVITY_EVENTS_SQL = parsed_activity_sql()

ACTIVITY_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, line,
       CASE WHEN line IS NULL THEN 'null' WHEN len(f) < 5 THEN 'fields' ELSE 'type' END AS reason
FROM (SELECT *, {split_sql('line', ',')} AS f FROM ({records_sql('activity_log')}))
WHERE line IS NULL OR len(f) < 5 OR {int_sql('f[4]')} IS NULL"""

USERS_PER_ACTIVITY_SQL = f"""
SELECT aid, type, count(DISTINCT uid) AS users FROM ({parsed_activity_sql()}) GROUP BY aid, type"""

USERS_PER_ACTIVITY_EACH_SQL = f"""
SELECT kafka_partition, kafka_offset, aid, type,
       CAST(sum(first_seen) OVER (PARTITION BY aid, type
                                  ORDER BY arrival_ts, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS users
FROM (SELECT *, CASE WHEN row_number() OVER (PARTITION BY aid, type, uid
                     ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1
                     THEN 1 ELSE 0 END AS first_seen
      FROM ({parsed_activity_sql()}))"""

ACTIVITY_USERS_HASH_SQL = f"""
SELECT 'ACTIVITY_UID' AS hash_key, aid || '_' || CAST(type AS VARCHAR) AS field,
       CAST(count(DISTINCT uid) AS VARCHAR) AS value
FROM ({parsed_activity_sql()}) GROUP BY aid, type"""

ACTIVITY_PROVINCE_HASH_SQL = f"""
SELECT 'ACTIVITY_UID' AS hash_key, aid || '_' || province AS field,
       arg_max({{'v': uid}}, (arrival_ts, kafka_partition, kafka_offset)).v AS value
FROM ({parsed_activity_sql()}) GROUP BY aid || '_' || province"""

ACTIVITY_GROWTH_SQL = f"""
SELECT e.aid, make_timestamp(h * 3600000000) AS hour, any_value(d.aname) AS aname, count(*) AS events,
       count(DISTINCT uid) AS users, count(DISTINCT uid) FILTER (WHERE h = first_h) AS new_users
FROM (SELECT *, min(h) OVER (PARTITION BY aid, uid) AS first_h
      FROM (SELECT *, epoch_us(arrival_ts) // 3600000000 AS h FROM ({parsed_activity_sql()}))) e
LEFT JOIN ({CURRENT_DIMENSION_SQL}) d ON e.aid = d.aid
GROUP BY e.aid, h"""

ACTIVITY_ACTION_PATHS_SQL = f"""
WITH e AS (SELECT aid, uid, type, lag(type) OVER w AS before, lead(type) OVER w AS after
           FROM ({parsed_activity_sql()})
           WINDOW w AS (PARTITION BY aid, uid ORDER BY arrival_ts, kafka_partition, kafka_offset))
SELECT aid, from_type, to_type, count(*) AS steps, count(DISTINCT uid) AS users
FROM (SELECT aid, uid, before AS from_type, type AS to_type FROM e
      UNION ALL SELECT aid, uid, type, NULL FROM e WHERE after IS NULL)
GROUP BY aid, from_type, to_type"""

USER_PEAK_PACE_SQL = f"""
SELECT uid, count(*) AS events, count(DISTINCT aid) AS activities, max(held) AS peak_events,
       arg_min(arrival_ts, (-held, arrival_ts)) AS peak_start
FROM (SELECT *, count(*) OVER (PARTITION BY uid ORDER BY epoch_us(arrival_ts)
                               RANGE BETWEEN CURRENT ROW AND 9999999 FOLLOWING) AS held
      FROM ({parsed_activity_sql()}))
GROUP BY uid"""
