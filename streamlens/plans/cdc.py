"""Jobs over the activity change feed: changes, quarantine, dimension, versions, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import cdc, records
from streamlens.operators.ordered import TimeBuckets
from streamlens.plans.common import arrival_buckets, topic
from streamlens.plans.sqltext import changes_sql, parsed_activity_sql, records_sql


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every insert, update and delete message."""
    return cdc.cdc_flatten(topic(spark, data_dir, "activity_cdc"))


def change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that cannot be processed (null, invalid JSON, kept type without data)."""
    return cdc.cdc_quarantine(topic(spark, data_dir, "activity_cdc"))


def _changes_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    # A fold keeps the last change per id; copies of a change sort together and agree.
    return cdc.cdc_flatten(topic(spark, data_dir, "activity_cdc"), dedupe=False)


def current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity id to name after the whole feed."""
    return cdc.cdc_dimension(_changes_with_copies(spark, data_dir))


def name_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of activity names with validity ranges."""
    raw = topic(spark, data_dir, "activity_cdc")
    return cdc.name_versions(cdc.cdc_flatten(raw, dedupe=False), arrival_buckets(raw))


def change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts of ids that are there and updates or deletes of ids that are not: signs of lost or reordered changes."""
    raw = topic(spark, data_dir, "activity_cdc")
    return cdc.change_conflicts(cdc.cdc_flatten(raw, dedupe=False), arrival_buckets(raw))


def feed_midpoint(raw: DataFrame):
    """The middle of the feed's arrival span (one small aggregate)."""
    us = F.unix_micros("arrival_ts")
    row = raw.agg(((F.min(us) + F.max(us)) / 2).cast("bigint").alias("mid")).first()
    return None if row is None or row["mid"] is None else row["mid"]


def dimension_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The activity dimension as it stood at ``as_of`` (default: the middle of the feed)."""
    raw = topic(spark, data_dir, "activity_cdc")
    if as_of is None:
        mid = feed_midpoint(raw)
        cutoff = F.timestamp_micros(F.lit(mid if mid is not None else 0))
    else:
        cutoff = F.lit(as_of).cast("timestamp")
    flat = cdc.cdc_flatten(raw, dedupe=False)
    return cdc.cdc_dimension(flat.where(F.col("arrival_ts") <= cutoff))


EVENT_FIELDS = ("kafka_partition", "kafka_offset", "uid", "type", "time", "province")


def enriched_events(spark: SparkSession, data_dir: str, look_ahead: bool = False, bucket: TimeBuckets | None = None,
                    fields: tuple[str, ...] = EVENT_FIELDS) -> DataFrame:
    """Every activity event with the activity name known when it arrived, plus its aid, time of arrival and ``fields``."""
    raw_events = topic(spark, data_dir, "activity_log")
    events = records.parse_activity(raw_events, dedupe=False).select("aid", "arrival_ts", *fields)
    flat = _changes_with_copies(spark, data_dir)
    return cdc.enrich_as_of(events, flat, bucket or arrival_buckets(raw_events, split_ties=False), look_ahead=look_ahead)


def activity_name_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kafka_partition, kafka_offset, uid, aname, time, province`` for every event."""
    return enriched_events(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "uid", "aname", "time", "province")


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs for events that found no name at arrival: the name their activity got next, and when."""
    unnamed = enriched_events(spark, data_dir, look_ahead=True).where("aname is null and next_named is not null")
    return unnamed.select("kafka_partition", "kafka_offset", "uid", "aid", "next_named.aname",
                          F.col("next_named.arrival_ts").alias("named_at"))


def enrich_miss_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aid: events and how many of them found no name at arrival."""
    return (enriched_events(spark, data_dir).groupBy("aid")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("aname").isNull(), 1)).alias("missed")))


def named_activity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per (name known at arrival, type); unnamed events form the null group."""
    bucket = arrival_buckets(topic(spark, data_dir, "activity_log"), split_ties=False)
    # Users count once however often they come, so records need not be told apart.
    return cdc.users_per_name(enriched_events(spark, data_dir, bucket=bucket, fields=("uid", "type")), bucket.tasks)


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

CHANGES_SQL = changes_sql()

CHANGE_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, payload,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'json'
            ELSE 'data' END AS reason
FROM ({records_sql('activity_cdc', 'payload')})
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
   OR (lower(json_extract_string(payload, '$.type')) IN ('insert', 'update', 'delete')
       AND coalesce(json_type(json_extract(payload, '$.data')), 'NULL') = 'NULL')"""

_LAST_CHANGE = f"""
SELECT aid, arg_max({{'n': aname}}, (arrival_ts, kafka_partition, kafka_offset, pos)).n AS aname,
       arg_max(lower(op) <> 'delete', (arrival_ts, kafka_partition, kafka_offset, pos)) AS present
FROM ({changes_sql()}) WHERE aid IS NOT NULL __CUTOFF__ GROUP BY aid"""

CURRENT_DIMENSION_SQL = f"""
SELECT aid, aname FROM ({_LAST_CHANGE.replace('__CUTOFF__', '')}) WHERE present"""

DIMENSION_AS_OF_SQL = f"""
SELECT aid, aname FROM ({_LAST_CHANGE.replace('__CUTOFF__', '''AND epoch_us(arrival_ts) <= (
    SELECT (min(epoch_us(arrival_ts)) + max(epoch_us(arrival_ts))) // 2 FROM activity_cdc)''')})
WHERE present"""

NAME_VERSIONS_SQL = f"""
SELECT aid,
       row_number() OVER w AS version,
       lower(op) <> 'delete' AS present,
       CASE WHEN lower(op) <> 'delete' THEN aname END AS aname,
       arrival_ts AS valid_from,
       lead(arrival_ts) OVER w AS valid_to
FROM ({changes_sql()}) WHERE aid IS NOT NULL
WINDOW w AS (PARTITION BY aid ORDER BY arrival_ts, kafka_partition, kafka_offset, pos)"""

CHANGE_CONFLICTS_SQL = f"""
SELECT kafka_partition, kafka_offset, pos, aid, op, CASE WHEN held THEN 'present' ELSE 'absent' END AS conflict,
       CASE WHEN held THEN name_before END AS held_name, aname
FROM (SELECT *, coalesce(lag(lower(op)) OVER w <> 'delete', false) AS held, lag(aname) OVER w AS name_before
      FROM ({changes_sql()}) WHERE aid IS NOT NULL
      WINDOW w AS (PARTITION BY aid ORDER BY arrival_ts, kafka_partition, kafka_offset, pos))
WHERE held = (lower(op) = 'insert')"""

_ENRICHED = f"""
SELECT e.kafka_partition, e.kafka_offset, e.arrival_ts, e.uid, e.aid, e.type, e.time, e.province,
       CASE WHEN c.present THEN c.aname END AS aname
FROM ({parsed_activity_sql()}) e
ASOF LEFT JOIN (
    SELECT aid, arrival_ts,
           arg_max({{'n': aname}}, (kafka_partition, kafka_offset, pos)).n AS aname,
           arg_max(lower(op) <> 'delete', (kafka_partition, kafka_offset, pos)) AS present
    FROM ({changes_sql()}) WHERE aid IS NOT NULL GROUP BY aid, arrival_ts) c
ON e.aid = c.aid AND e.arrival_ts >= c.arrival_ts"""

ENRICHED_EVENTS_SQL = f"""
SELECT kafka_partition, kafka_offset, uid, aname, time, province FROM ({_ENRICHED})"""

ENRICH_BACKFILL_SQL = f"""
SELECT e.kafka_partition, e.kafka_offset, e.uid, e.aid, c.aname, c.arrival_ts AS named_at
FROM (SELECT * FROM ({_ENRICHED}) WHERE aname IS NULL) e
ASOF JOIN (
    SELECT aid, arrival_ts, arg_min(aname, (kafka_partition, kafka_offset, pos)) AS aname
    FROM ({changes_sql()}) WHERE lower(op) <> 'delete' AND aname IS NOT NULL GROUP BY aid, arrival_ts) c
ON e.aid = c.aid AND e.arrival_ts < c.arrival_ts"""

ENRICH_MISS_COUNT_SQL = f"""
SELECT aid, count(*) AS events, count(*) FILTER (WHERE aname IS NULL) AS missed
FROM ({_ENRICHED}) GROUP BY aid"""

NAMED_ACTIVITY_USERS_SQL = f"""
SELECT aname, type, count(DISTINCT uid) AS users FROM ({_ENRICHED}) GROUP BY aname, type"""
