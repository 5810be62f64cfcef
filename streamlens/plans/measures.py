"""Jobs over the measure, timed and numeric feeds: typed tables, running sums, windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import changelog, hash_sink, records, windows
from streamlens.plans.common import arrival_buckets, topic
from streamlens.plans.sqltext import (int_sql, parsed_pair_sql, parsed_timed_sql, records_sql,
                                      split_sql)

LAST_READING_HASH = "meter_last"


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``key,value`` measures with arrival time."""
    return records.parse_key_value(topic(spark, data_dir, "measure_lines"))


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``epoch_ms,key,value`` events with their own event time."""
    return records.parse_timed_key_value(topic(spark, data_dir, "timed_lines"))


def numbers_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric feed with every bad line read as 0."""
    return records.parse_int_or_zero(topic(spark, data_dir, "number_lines"))


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of the measure, timed and tally feeds, with the reason."""
    return records.line_quarantine(topic(spark, data_dir, "measure_lines"),
                                   topic(spark, data_dir, "timed_lines"),
                                   topic(spark, data_dir, "tally_lines"))


def measure_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure with its key's cumulative sum."""
    raw = topic(spark, data_dir, "measure_lines")
    m = records.parse_key_value(raw, dedupe=False)
    return changelog.running_sum(m, arrival_buckets(raw)).select(
        "kafka_partition", "kafka_offset", "key", "total")


def measure_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed of each key's running sum (the additions of its retract changelog)."""
    raw = topic(spark, data_dir, "measure_lines")
    m = records.parse_key_value(raw, dedupe=False)
    return changelog.upserts(m, arrival_buckets(raw), "key", "value", "total")


def last_reading_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash meter_last: the latest value written per key."""
    m = records.parse_key_value(topic(spark, data_dir, "measure_lines"), dedupe=False)
    writes = hash_sink.hash_writes(
        m, LAST_READING_HASH, F.col("key"), F.col("value"),
        order=[F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")])
    return hash_sink.latest_per_field(writes)


def tumbling_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per key over 5 s arrival-time windows."""
    return windows.tumbling_sum(measures(spark, data_dir), "5 seconds")


def sliding_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per key over 10 s arrival-time windows every 5 s."""
    return windows.sliding_sum(measures(spark, data_dir), "10 seconds", "5 seconds")


def session_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per key over arrival-time sessions closed by 10 s of silence."""
    raw = topic(spark, data_dir, "measure_lines")
    m = records.parse_key_value(raw, dedupe=False)
    return windows.session_sum(m, arrival_buckets(raw), gap_seconds=10)


def _timed_with_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    raw = topic(spark, data_dir, "timed_lines")
    t = records.parse_timed_key_value(raw, dedupe=False)
    return windows.with_watermark_before(t, arrival_buckets(raw), delay_ms)


def on_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (timed event, 10 s / 5 s window) pair that the 1 s watermark still lets in."""
    rows = windows.late_windows(_timed_with_watermark(spark, data_dir), 10_000, 5_000)
    return rows.where("on_time").select("kafka_partition", "kafka_offset", "key", "value",
                                        "window_start", "window_end")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timed event: the watermark it met and how many of its two windows it missed."""
    return _timed_with_watermark(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "key", "event_ts", "watermark",
        windows.windows_missed(10_000, 5_000).alias("windows_missed"))


def event_sliding_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per key over 10 s / 5 s event-time windows, late records left out per window."""
    return windows.event_window_sum(on_time_windows(spark, data_dir))


def event_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time windows that left out late records, with their published and their complete sums."""
    return windows.window_corrections(windows.late_windows(_timed_with_watermark(spark, data_dir), 10_000, 5_000))


def watermark_tolerance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What event-time windows would leave out as late at each whole second of tolerated disorder."""
    return windows.tolerance_curve(windows.late_windows(_timed_with_watermark(spark, data_dir, delay_ms=0), 10_000, 5_000))


def meter_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a meter sent nothing for over 10 s, when it came back, and whether the whole feed was silent."""
    raw = topic(spark, data_dir, "burst_lines")
    return windows.silences(records.parse_key_value(raw, dedupe=False), raw, arrival_buckets(raw, split_ties=False))


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each arrival-time window of the measure and burst feeds waits for a record that could close it."""
    feeds = []
    for name in ("measure_lines", "burst_lines"):
        raw = topic(spark, data_dir, name)
        bucket = arrival_buckets(raw, split_ties=False)
        m = records.parse_key_value(raw)
        kinds = {"tumbling": windows.tumbling_sum(m, "5 seconds"),
                 "sliding": windows.sliding_sum(m, "10 seconds", "5 seconds"),
                 "session": windows.session_sum(records.parse_key_value(raw, dedupe=False), bucket, gap_seconds=10)}
        wins = reduce(DataFrame.unionByName, [
            w.select(F.lit(name).alias("source"), F.lit(kind).alias("kind"), "key", "window_start", "window_end")
            for kind, w in kinds.items()])
        feeds.append(windows.with_next_arrival(wins, raw, bucket))
    return reduce(DataFrame.unionByName, feeds)


def count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every 5 consecutive numbers of the whole feed (bad lines count as 0)."""
    raw = topic(spark, data_dir, "number_lines")
    n = records.parse_int_or_zero(raw, dedupe=False)
    return windows.count_window_sum(n, arrival_buckets(raw), size=5)


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

MEASURES_SQL = parsed_pair_sql("measure_lines", ",", "key", "value")

TIMED_EVENTS_SQL = f"""
SELECT kafka_partition, kafka_offset, arrival_ts, event_ts, key, value FROM ({parsed_timed_sql()})"""

NUMBERS_OR_ZERO_SQL = f"""
SELECT kafka_partition, kafka_offset, arrival_ts, coalesce({int_sql('line')}, 0) AS value
FROM ({records_sql('number_lines')})"""


def _rejects(table: str, sep: str, min_fields: int, time_check: bool) -> str:
    time_reason = (f"WHEN {int_sql('f[1]', 'BIGINT')} IS NULL THEN 'time' " if time_check else "")
    value_field = "f[3]" if time_check else "f[2]"
    return f"""
    SELECT '{table}' AS source, kafka_partition, kafka_offset, line,
           CASE WHEN len(f) < {min_fields} THEN 'fields' {time_reason}ELSE 'value' END AS reason
    FROM (SELECT *, {split_sql('line', sep)} AS f FROM ({records_sql(table)}))
    WHERE len(f) < {min_fields} {f"OR {int_sql('f[1]', 'BIGINT')} IS NULL" if time_check else ""}
       OR {int_sql(value_field)} IS NULL"""


LINE_REJECTS_SQL = " UNION ALL ".join([
    _rejects("measure_lines", ",", 2, False),
    _rejects("timed_lines", ",", 3, True),
    _rejects("tally_lines", " ", 2, False)])

_ARRIVAL = "arrival_ts, kafka_partition, kafka_offset"

MEASURE_RUNNING_SUM_SQL = f"""
SELECT kafka_partition, kafka_offset, key,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY {_ARRIVAL}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM ({MEASURES_SQL})"""

MEASURE_UPSERTS_SQL = f"""
SELECT kafka_partition, kafka_offset, key, total FROM (
    SELECT *, CAST(sum(value) OVER w AS BIGINT) AS total, row_number() OVER w AS n
    FROM ({MEASURES_SQL})
    WINDOW w AS (PARTITION BY key ORDER BY {_ARRIVAL}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE n = 1 OR value <> 0"""

LAST_READING_HASH_SQL = f"""
SELECT 'meter_last' AS hash_key, key AS field,
       CAST(arg_max({{'v': value}}, ({_ARRIVAL})).v AS VARCHAR) AS value
FROM ({MEASURES_SQL}) GROUP BY key"""

TUMBLING_WINDOW_SUM_SQL = f"""
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, (epoch_us(arrival_ts) // 5000000) * 5000000 AS s FROM ({MEASURES_SQL}))
GROUP BY key, s"""

SLIDING_WINDOW_SUM_SQL = f"""
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, (epoch_us(arrival_ts) // 5000000) * 5000000 - d AS s
      FROM ({MEASURES_SQL}), (VALUES (0), (5000000)) AS t(d))
GROUP BY key, s"""

SESSION_WINDOW_SUM_SQL = f"""
SELECT key, min(arrival_ts) AS window_start,
       make_timestamp(max(epoch_us(arrival_ts)) + 10000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY {_ARRIVAL}
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, CASE WHEN epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER
                                (PARTITION BY key ORDER BY {_ARRIVAL}) <= 10000000
                           THEN 0 ELSE 1 END AS new_session
            FROM ({MEASURES_SQL})))
GROUP BY key, sid"""

_WATERMARKED = f"""
SELECT *, max(ms) OVER (ORDER BY {_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - 1000 AS wm_ms
FROM ({parsed_timed_sql()})"""

_PAIRS = f"""
SELECT *, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       coalesce(wm_ms >= s + 10000 - 1, false) AS late
FROM (SELECT *, ms - ((ms % 5000) + 5000) % 5000 - d AS s
      FROM ({_WATERMARKED}), (VALUES (0), (5000)) AS t(d))"""

ON_TIME_WINDOWS_SQL = f"""
SELECT kafka_partition, kafka_offset, key, value, window_start, window_end
FROM ({_PAIRS}) WHERE NOT late"""

LATE_EVENT_REPORT_SQL = f"""
SELECT kafka_partition, kafka_offset, key, any_value(event_ts) AS event_ts,
       any_value(make_timestamp(wm_ms * 1000)) AS watermark,
       CAST(count(*) FILTER (WHERE late) AS INTEGER) AS windows_missed
FROM ({_PAIRS}) GROUP BY kafka_partition, kafka_offset, key"""

EVENT_SLIDING_WINDOW_SUM_SQL = f"""
SELECT key, window_start, window_end, CAST(sum(value) AS BIGINT) AS total
FROM ({_PAIRS}) WHERE NOT late GROUP BY key, window_start, window_end"""

EVENT_WINDOW_CORRECTIONS_SQL = f"""
SELECT key, window_start, window_end, CAST(sum(value) FILTER (WHERE NOT late) AS BIGINT) AS published,
       count(*) FILTER (WHERE late) AS late_records, CAST(sum(value) AS BIGINT) AS corrected
FROM ({_PAIRS}) GROUP BY key, window_start, window_end HAVING bool_or(late)"""


WATERMARK_TOLERANCE_CURVE_SQL = f"""
WITH late AS (SELECT key, s, (wm_ms + 1000 - (s + 10000 - 1)) // 1000 + 1 AS admitted
              FROM ({_PAIRS}) WHERE wm_ms + 1000 >= s + 10000 - 1)
SELECT t AS tolerance_s, count(admitted) AS late_pairs,
       count(DISTINCT CASE WHEN admitted IS NOT NULL THEN (key, s) END) AS short_totals
FROM (SELECT 0::BIGINT AS t UNION SELECT admitted FROM late) LEFT JOIN late ON admitted > t
GROUP BY t"""

METER_SILENCE_ALERTS_SQL = f"""
SELECT key, last_seen, make_timestamp(epoch_us(last_seen) + 10000000) AS alert_at, back_at,
       a.arrival_ts IS NULL OR epoch_us(a.arrival_ts) > epoch_us(last_seen) + 10000000 AS feed_silent
FROM (SELECT key, arrival_ts AS last_seen, lead(arrival_ts) OVER (PARTITION BY key ORDER BY {_ARRIVAL}) AS back_at
      FROM ({parsed_pair_sql("burst_lines", ",", "key", "value")})) m
ASOF LEFT JOIN (SELECT DISTINCT arrival_ts FROM burst_lines) a ON m.last_seen < a.arrival_ts
WHERE back_at IS NULL OR epoch_us(back_at) - epoch_us(last_seen) > 10000000"""


def _close_latency(feed: str) -> str:
    kinds = " UNION ALL ".join(
        f"SELECT '{feed}' AS source, '{kind}' AS kind, key, window_start, window_end FROM ({sql})"
        for kind, sql in (("tumbling", TUMBLING_WINDOW_SUM_SQL), ("sliding", SLIDING_WINDOW_SUM_SQL),
                          ("session", SESSION_WINDOW_SUM_SQL))).replace("FROM measure_lines", f"FROM {feed}")
    return f"""
    SELECT w.*, a.arrival_ts AS next_arrival, epoch_us(a.arrival_ts) - epoch_us(w.window_end) AS gap_us
    FROM ({kinds}) w ASOF LEFT JOIN (SELECT DISTINCT arrival_ts FROM {feed}) a ON w.window_end <= a.arrival_ts"""


WINDOW_CLOSE_LATENCY_SQL = " UNION ALL ".join(map(_close_latency, ("measure_lines", "burst_lines")))

COUNT_WINDOW_SUM_SQL = f"""
SELECT (rn - 1) // 5 AS window_id, CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, row_number() OVER (ORDER BY {_ARRIVAL}) AS rn FROM ({NUMBERS_OR_ZERO_SQL}))
GROUP BY (rn - 1) // 5 HAVING count(*) = 5"""
