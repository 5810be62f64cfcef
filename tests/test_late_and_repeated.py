"""Streams count every record once: late ones too, and copies in later batches only the first time."""

import pytest
from pyspark.sql import functions as F

from streamlens.operators import records
from streamlens.operators.ordered import Scan, ordered_scan
from streamlens.streaming import jobs
from streamlens.streaming.tables import UpsertTable

TOPIC = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, line string"


def run(start, spark, scratch, landing, name):
    settings = {"source": {"format": "parquet", "path": landing, "max_files_per_trigger": 1},
                "output": f"{scratch}/out", "checkpoint": f"{scratch}/checkpoint", "trigger": "available_now"}
    query = start(spark, settings)
    query.awaitTermination()
    return f"{scratch}/out/{name}"


def test_old_records_that_arrive_last_are_counted(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/word_lines.parquet")
    cut = lines.agg(F.percentile_approx(F.unix_micros("arrival_ts"), [0.33, 0.66]).alias("c")).first().c
    part = lambda low, high: lines.where(F.unix_micros("arrival_ts").between(low, high - 1)).coalesce(1)
    for low, high in ((cut[1], 2**62), (cut[0], cut[1]), (0, cut[0])):
        part(low, high).write.mode("append").parquet(f"{scratch}/landing")
    table = run(jobs.start_line_count, spark, scratch, f"{scratch}/landing", "line_count")
    expected = lines.distinct().where("line is not null").groupBy("line").count()
    got = UpsertTable(spark, table, ["line"]).read().select("line", F.col("count"))
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_redelivered_file_adds_nothing_to_the_quarantine(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/activity_log.parquet")
    log.coalesce(1).write.parquet(f"{scratch}/landing")
    log.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    table = run(jobs.start_quarantine, spark, scratch, f"{scratch}/landing", "quarantine")
    assert spark.read.parquet(table).count() == records.activity_quarantine(log).count() > 0


def test_extreme_times_do_not_stop_the_query(spark):
    lines = ["-9223372036854775808,k,1", "9223372036854770,k,1", "9223372036854775807,k,1", "5,k,1"]
    rows = spark.createDataFrame([(0, i, None, x) for i, x in enumerate(lines)], TOPIC)
    assert [r.value for r in records.parse_timed_key_value(rows).collect()] == [1]
    assert {r.reason for r in records.classify_timed(rows).collect()} == {"time", None}


def test_bad_lines_raise_where_asked(spark):
    rows = spark.createDataFrame([(0, 0, None, "a,1"), (0, 1, None, "a,x")], TOPIC)
    assert records.parse_key_value(rows).count() == 1
    with pytest.raises(Exception, match="bad measure record at 0/1: value"):
        records.parse_key_value(rows, on_error="fail").collect()


def test_next_value_of_a_hot_key_takes_linear_time(spark):
    rows = spark.range(300_000).select(F.lit("hot").alias("k"), "id")
    found = ordered_scan(rows, ["k"], [F.col("id")], F.lit(0), [Scan("next", "min_after", F.col("id"))])
    assert found.where("next = id + 1").count() == 299_999
