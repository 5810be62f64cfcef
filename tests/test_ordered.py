"""The bucketed ordered scan against a plain per-key replay, with a hot key and many buckets."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from streamlens.operators.ordered import Scan, TimeBuckets, ordered_scan, plan_time_buckets


def test_scan_matches_replay(spark):
    rnd = random.Random(7)
    t0 = datetime(2024, 1, 1)
    data = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        ts = t0 + timedelta(milliseconds=rnd.randint(0, 600_000))
        val = rnd.choice([None, rnd.randint(-50, 50)])
        data.append((key, ts, rnd.randint(0, 3), i, val))
    data += data[:50]  # redelivered copies
    df = spark.createDataFrame(data, "key string, arrival_ts timestamp, kafka_partition int, "
                                     "kafka_offset bigint, v int")
    bucket = plan_time_buckets(df, "arrival_ts", rows_per_bucket=100)
    order = [F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    out = ordered_scan(df, ["key"], order, bucket, [
        Scan("s", "sum", F.col("v")), Scan("sb", "sum_before", F.lit(1)),
        Scan("mx", "max_before", F.col("v")), Scan("mn", "min_after", F.col("v")),
        Scan("last", "last", F.col("v"))], dedupe_on=["kafka_partition", "kafka_offset"])
    got = out.toPandas().sort_values("kafka_offset").reset_index(drop=True)
    assert got["_bucket"].nunique() > 10

    ref = (pd.DataFrame(data[:3000], columns=["key", "arrival_ts", "kafka_partition",
                                              "kafka_offset", "v"])
           .sort_values(["arrival_ts", "kafka_partition", "kafka_offset"]))
    expect = {}
    for key, g in ref.groupby("key"):
        vals = g["v"].tolist()
        running, seen_max = 0, None
        for j, (off, v) in enumerate(zip(g["kafka_offset"], vals)):
            running += 0 if pd.isna(v) else int(v)
            later = [x for x in vals[j + 1:] if not pd.isna(x)]
            prior_last = next((x for x in reversed(vals[:j + 1]) if not pd.isna(x)), None)
            expect[off] = (running, j, seen_max, min(later) if later else None, prior_last)
            if not pd.isna(v):
                seen_max = v if seen_max is None else max(seen_max, v)
    assert len(got) == 3000
    for r in got.itertuples():
        s, sb, mx, mn, last = expect[r.kafka_offset]
        norm = (lambda x: None if x is None or pd.isna(x) else int(x))
        assert (int(r.s), int(r.sb), norm(r.mx), norm(r.mn), norm(r.last)) == \
            (s, sb, norm(mx), norm(mn), norm(last)), r


def test_global_scan_uses_buckets(spark):
    t0 = datetime(2024, 1, 1)
    df = spark.createDataFrame([(t0 + timedelta(seconds=i), 0, i, 1) for i in range(1000)],
                               "arrival_ts timestamp, kafka_partition int, kafka_offset bigint, v int")
    out = ordered_scan(df, [], [F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")],
                       plan_time_buckets(df, "arrival_ts", 50), [Scan("rn", "sum", F.col("v"))])
    got = sorted((r.kafka_offset, r.rn) for r in out.collect())
    assert got == [(i, i + 1) for i in range(1000)]


def test_buckets_stay_level_in_bursts(spark):
    t0 = datetime(2024, 1, 1)
    burst = [(t0 + timedelta(seconds=5), n % 3 if n % 2 else 0, n, 1) for n in range(6000)]  # most of them at one instant
    around = [(t0 + timedelta(milliseconds=9 * n), 1, 6000 + n, 1) for n in range(2000)]
    df = spark.createDataFrame(burst + around, "arrival_ts timestamp, kafka_partition int, kafka_offset bigint, v int").repartition(5)
    order = [F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    bucket = plan_time_buckets(df, "arrival_ts", 200, split_ties=True)
    found = ordered_scan(df, [], order, bucket, [Scan("rn", "sum", F.col("v"))]).select("_bucket", "rn", *order).collect()
    assert [r.rn for r in sorted(found, key=lambda r: r[2:])] == list(range(1, 8001))
    sizes = Counter(r[0] for r in found)
    assert max(sizes.values()) <= 400 and len(sizes) < 100
    whole = df.groupBy(plan_time_buckets(df, "arrival_ts", 200).alias("b"), "arrival_ts").count()
    assert whole.groupBy("arrival_ts").count().where("count > 1").isEmpty()  # without it, rows of one time stay together


def test_number_of_tasks_leaves_results_alone(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("key"), F.timestamp_micros("id").alias("arrival_ts"), F.col("id").alias("v"))
    bucket = plan_time_buckets(df, "arrival_ts", 100)
    found = ordered_scan(df, ["key"], [F.col("arrival_ts")], TimeBuckets(bucket, 5), [Scan("before", "max_before", F.col("v")), Scan("after", "min_after", F.col("v"))])
    assert found.rdd.getNumPartitions() == 5
    assert sorted(found.select("v", "before", "after").collect()) == [
        (n, n - 7 if n >= 7 else None, n + 7 if n + 7 < 2000 else None) for n in range(2000)]
