"""Every job compared with the DuckDB SQL that states its result, on the sf0.01 and odd tables.

The ordered jobs run a second time with tiny time buckets, so the carry across buckets (the path
large inputs take) is checked on real data too.
"""

import glob
import os

import duckdb
import pandas as pd
import pytest

from streamlens.plans import activity, cdc, logs, measures, quality, words
from streamlens.plans.common import ROWS_PER_BUCKET_CONF
from streamlens.streaming import jobs

JOBS = [
    (activity.activity_events, activity.ACTIVITY_EVENTS_SQL),
    (activity.activity_rejects, activity.ACTIVITY_REJECTS_SQL),
    (activity.users_per_activity, activity.USERS_PER_ACTIVITY_SQL),
    (activity.users_per_activity_each, activity.USERS_PER_ACTIVITY_EACH_SQL),
    (activity.activity_users_hash, activity.ACTIVITY_USERS_HASH_SQL),
    (activity.activity_province_hash, activity.ACTIVITY_PROVINCE_HASH_SQL),
    (activity.activity_growth, activity.ACTIVITY_GROWTH_SQL),
    (activity.activity_action_paths, activity.ACTIVITY_ACTION_PATHS_SQL),
    (activity.user_peak_pace, activity.USER_PEAK_PACE_SQL),
    (cdc.changes, cdc.CHANGES_SQL),
    (cdc.change_rejects, cdc.CHANGE_REJECTS_SQL),
    (cdc.current_dimension, cdc.CURRENT_DIMENSION_SQL),
    (cdc.name_versions, cdc.NAME_VERSIONS_SQL),
    (cdc.dimension_as_of, cdc.DIMENSION_AS_OF_SQL),
    (cdc.activity_name_enrich, cdc.ENRICHED_EVENTS_SQL),
    (cdc.enrich_miss_count, cdc.ENRICH_MISS_COUNT_SQL),
    (cdc.enrich_backfill, cdc.ENRICH_BACKFILL_SQL),
    (cdc.named_activity_users, cdc.NAMED_ACTIVITY_USERS_SQL),
    (cdc.change_conflicts, cdc.CHANGE_CONFLICTS_SQL),
    (measures.measures, measures.MEASURES_SQL),
    (measures.timed_events, measures.TIMED_EVENTS_SQL),
    (measures.numbers_or_zero, measures.NUMBERS_OR_ZERO_SQL),
    (measures.line_rejects, measures.LINE_REJECTS_SQL),
    (measures.measure_running_sum, measures.MEASURE_RUNNING_SUM_SQL),
    (measures.measure_upserts, measures.MEASURE_UPSERTS_SQL),
    (measures.last_reading_hash, measures.LAST_READING_HASH_SQL),
    (measures.tumbling_window_sum, measures.TUMBLING_WINDOW_SUM_SQL),
    (measures.sliding_window_sum, measures.SLIDING_WINDOW_SUM_SQL),
    (measures.session_window_sum, measures.SESSION_WINDOW_SUM_SQL),
    (measures.event_sliding_window_sum, measures.EVENT_SLIDING_WINDOW_SUM_SQL),
    (measures.on_time_windows, measures.ON_TIME_WINDOWS_SQL),
    (measures.late_event_report, measures.LATE_EVENT_REPORT_SQL),
    (measures.count_window_sum, measures.COUNT_WINDOW_SUM_SQL),
    (measures.event_window_corrections, measures.EVENT_WINDOW_CORRECTIONS_SQL),
    (measures.window_close_latency, measures.WINDOW_CLOSE_LATENCY_SQL),
    (measures.watermark_tolerance_curve, measures.WATERMARK_TOLERANCE_CURVE_SQL),
    (measures.meter_silence_alerts, measures.METER_SILENCE_ALERTS_SQL),
    (words.tokens, words.TOKENS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_hash, words.WORD_COUNT_HASH_SQL),
    (words.line_count, words.LINE_COUNT_SQL),
    (jobs.checkpointed_line_totals, words.LINE_COUNT_SQL),
    (words.keyed_line_count, words.KEYED_LINE_COUNT_SQL),
    (words.stream_word_count, words.STREAM_WORD_COUNT_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
    (words.tallies, words.TALLIES_SQL),
    (words.tally_group_sum, words.TALLY_GROUP_SUM_SQL),
    (words.tally_changelog, words.TALLY_CHANGELOG_SQL),
    (words.tally_upserts, words.TALLY_UPSERTS_SQL),
    (logs.tailed_lines, logs.TAILED_LINES_SQL),
    (logs.landed_lines, logs.LANDED_LINES_SQL),
    (logs.log_word_count, logs.LOG_WORD_COUNT_SQL),
    (logs.component_health, logs.COMPONENT_HEALTH_SQL),
    (logs.topics_once, logs.TOPICS_ONCE_SQL),
    (quality.reject_summary, quality.REJECT_SUMMARY_SQL),
    (quality.topic_delivery_audit, quality.TOPIC_DELIVERY_AUDIT_SQL),
]

ORDERED = {activity.activity_action_paths, activity.user_peak_pace, cdc.change_conflicts,
           measures.watermark_tolerance_curve, measures.meter_silence_alerts,
           activity.users_per_activity_each, cdc.name_versions, cdc.activity_name_enrich,
           cdc.enrich_miss_count, cdc.enrich_backfill, quality.topic_delivery_audit,
           measures.event_window_corrections, measures.window_close_latency, measures.measure_running_sum, measures.measure_upserts,
           measures.session_window_sum, measures.on_time_windows, measures.late_event_report,
           measures.count_window_sum, words.keyed_line_count, words.stream_word_count,
           words.tally_changelog, words.tally_upserts}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(df: pd.DataFrame):
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == float and s.isna().any() and (s.dropna() % 1 == 0).all():
            df[c] = s.astype("Int64")  # pandas turns whole numbers with nulls into floats
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple("\0null" if v is None else str(v) for v in r)
                  for r in df.itertuples(index=False))


def _check(spark, folder, job, sql):
    expected = _duck(folder).execute(sql).df()
    got = job(spark, folder).toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    got = got[list(expected.columns)]
    assert _norm(got) == _norm(expected)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql):
    _check(spark, os.path.join(data_root, "sf0.01"), job, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    _check(spark, os.path.join(data_root, "odd"), job, sql)


@pytest.mark.parametrize("job,sql", [(j, s) for j, s in JOBS if j in ORDERED],
                         ids=[j.__name__ for j, _ in JOBS if j in ORDERED])
def test_ordered_job_with_small_buckets(spark, data_root, job, sql):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    try:
        _check(spark, os.path.join(data_root, "sf0.001"), job, sql)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
