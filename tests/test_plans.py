"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from streamlens.operators.delivery import audit_deliveries
from streamlens.plans import activity, cdc, measures, words

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(spark, job, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [activity.activity_events, activity.activity_rejects,
                                 measures.measures, measures.timed_events, words.tallies,
                                 cdc.changes, cdc.change_rejects, cdc.activity_name_enrich])
def test_parsers_and_cdc_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(spark, job, sf001)
    assert not any(p in plan for p in PYTHON_EVAL)


@pytest.mark.parametrize("job", [measures.count_window_sum, measures.on_time_windows])
def test_global_order_never_gathers_raw_rows(spark, sf001, job):
    lines = _plan(spark, job, sf001).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        # Only the per-bucket summary (one row per time bucket) meets in a single task.
        assert "HashAggregate(keys=[_bucket" in lines[i + 1]


@pytest.mark.parametrize("job", [measures.measure_running_sum, words.stream_word_count,
                                 activity.users_per_activity_each, cdc.activity_name_enrich])
def test_ordered_scans_shuffle_the_data_once(spark, sf001, job):
    plan = _plan(spark, job, sf001)
    assert "ReusedExchange" in plan
    exchanges = [line for line in plan.splitlines()
                 if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(exchanges) == 1


def test_audit_tasks_follow_the_rows(spark):
    rows = spark.range(600_000).select(F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
                                       F.timestamp_micros("id").alias("arrival_ts"), F.lit(False).alias("is_null"))
    audit = audit_deliveries(rows, 50_000)
    assert "REPARTITION_BY_NUM" in (plan := audit._jdf.queryExecution().executedPlan().toString()) and "_bucket" in plan
    assert [tuple(r) for r in audit.collect()] == [("t", 0, 0, 599_999, 600_000, 0, 0, 0, 0)]


@pytest.fixture(scope="module")
def large_topics(spark, tmp_path_factory):
    """Made-up topics whose scans have just too many rows to leave the number of tasks to the session."""
    folder = str(tmp_path_factory.mktemp("topics"))
    records = lambda n, value: spark.range(n).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
                                                     F.timestamp_micros("id").alias("arrival_ts"), value)
    records(260_000, F.format_string("u%d,a,t,1,p", "id").alias("line")).write.parquet(f"{folder}/activity_log.parquet")
    records(1, F.lit('{"type":"insert","data":[{"a_id":"a","a_name":"n"}]}').alias("payload")).write.parquet(f"{folder}/activity_cdc.parquet")
    records(26_000, F.repeat(F.lit("w "), 10).alias("line")).write.parquet(f"{folder}/word_lines.parquet")
    return folder


@pytest.mark.parametrize("job", [
    activity.users_per_activity_each,
    activity.activity_action_paths,
    cdc.enrich_backfill,
    cdc.enrich_miss_count,
    cdc.activity_name_enrich,
    cdc.named_activity_users,
    words.stream_word_count,
])
def test_scan_tasks_follow_the_rows(spark, large_topics, job):
    assert "REPARTITION_BY_NUM" in _plan(spark, job, large_topics)


def _exchanges(spark, job, folder):
    return re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", _plan(spark, job, folder))


@pytest.mark.parametrize("job", [
    cdc.enrich_backfill,
    cdc.activity_name_enrich,
    cdc.enrich_miss_count,
])
def test_totals_carried_by_a_scan_are_dealt_like_its_rows(spark, large_topics, job):
    # the session has 8 shuffle partitions
    assert any(re.fullmatch(r"aid#\d+", keys) and tasks == "3" for keys, tasks in _exchanges(spark, job, large_topics))


@pytest.mark.parametrize("job", [
    cdc.named_activity_users,
    activity.activity_action_paths,
])
def test_users_are_dealt_like_the_rows_of_the_scan(spark, large_topics, job):
    assert {tasks for keys, tasks in _exchanges(spark, job, large_topics) if "uid#" in keys} == {"3"}


@pytest.mark.parametrize("job, dealt_by", [(activity.user_peak_pace, r"uid#\d+"), (activity.activity_action_paths, r"aid#\d+, uid#\d+")])
def test_events_of_users_are_dealt_out_once(spark, large_topics, job, dealt_by):
    (keys, tasks), = [found for found in _exchanges(spark, job, large_topics) if "uid#" in found[0]]
    assert re.fullmatch(dealt_by, keys) and tasks == "3"


def test_users_per_name_shuffle_only_the_fields_in_use(spark, large_topics):
    plan = _plan(spark, cdc.named_activity_users, large_topics)
    assert "uid#" in plan and "province#" not in plan and "ReusedExchange" in plan
