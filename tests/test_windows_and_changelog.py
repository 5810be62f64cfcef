from datetime import datetime, timedelta

from streamlens.operators import changelog, windows
from streamlens.operators.ordered import plan_time_buckets
from tests.conftest import rows

EPOCH = datetime(1970, 1, 1)


def _at(ms):
    return EPOCH + timedelta(milliseconds=ms)


def _measures(spark):
    data = [(0, "a", 1), (4999, "a", 2), (5000, "a", 4), (6000, "b", 8), (15000, "a", 16),
            (25001, "a", 32)]
    return spark.createDataFrame(
        [(0, i, _at(ms), k, v) for i, (ms, k, v) in enumerate(data)],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, key string, value int")


def _sec(ts):
    return (ts - EPOCH).total_seconds()


def test_tumbling_sliding_session(spark):
    m = _measures(spark)
    tumble = {(k, _sec(s)): t for k, s, _, t in rows(windows.tumbling_sum(m))}
    assert tumble == {("a", 0): 3, ("a", 5): 4, ("a", 15): 16, ("a", 25): 32, ("b", 5): 8}
    slide = {(k, _sec(s)): t for k, s, _, t in rows(windows.sliding_sum(m))}
    assert slide == {("a", -5): 3, ("a", 0): 7, ("a", 5): 4, ("a", 10): 16, ("a", 15): 16,
                     ("a", 20): 32, ("a", 25): 32, ("b", 0): 8, ("b", 5): 8}
    bucket = plan_time_buckets(m, "arrival_ts", rows_per_bucket=2)
    sess = {(k, _sec(s), _sec(e)): t for k, s, e, t in rows(windows.session_sum(m, bucket, 10))}
    assert sess == {("a", 0, 25): 23, ("a", 25.001, 35.001): 32, ("b", 6, 16): 8}


def test_running_sum_and_changelog(spark):
    m = _measures(spark)
    bucket = plan_time_buckets(m, "arrival_ts", rows_per_bucket=2)
    got = rows(changelog.running_sum(m, bucket), ["kafka_offset", "total"])
    assert [t for _, t in got] == [1, 3, 7, 8, 23, 55]
    tallies = spark.createDataFrame(
        [(0, i, _at(i * 1000), w, c) for i, (w, c) in
         enumerate([("pen", 2), ("ink", 1), ("pen", 3), ("pen", 0), ("pen", -5)])],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, word string, cnt int")
    b2 = plan_time_buckets(tallies, "arrival_ts", rows_per_bucket=2)
    log = rows(changelog.retract_changelog(tallies, b2), ["kafka_offset", "is_add", "word", "counts"])
    assert log == [(0, True, "pen", 2), (1, True, "ink", 1), (2, False, "pen", 2),
                   (2, True, "pen", 5), (4, False, "pen", 5), (4, True, "pen", 0)]
    ups = rows(changelog.upserts(tallies, b2, "word", "cnt", "counts"), ["kafka_offset", "counts"])
    assert ups == [(0, 2), (1, 1), (2, 5), (4, 0)]


def test_watermark_and_late_windows(spark):
    feed = [(1000, "a", 1), (6000, "a", 2), (5500, "b", 16), (4000, "a", 4), (11000, "a", 8),
            (10500, "b", 32), (2000, "a", 64), (60000, "z", 0)]
    df = spark.createDataFrame(
        [(0, i, _at(i * 1000), _at(ms), k, v) for i, (ms, k, v) in enumerate(feed)],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, event_ts timestamp, "
        "key string, value int")
    wm = windows.with_watermark_before(df, plan_time_buckets(df, "arrival_ts", 3))
    pairs = windows.late_windows(wm, 10_000, 5_000)
    sums = {(k, _sec(s)): t for k, s, _, t in
            rows(windows.event_window_sum(pairs.where("on_time")))}
    assert sums == {("a", -5): 1, ("a", 0): 7, ("a", 5): 10, ("a", 10): 8, ("b", 0): 16,
                    ("b", 5): 48, ("b", 10): 32, ("z", 55): 0, ("z", 60): 0}
    missed = dict((o, n) for o, n in wm.select(
        "kafka_offset", windows.windows_missed().alias("n")).collect())
    assert missed == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 2, 7: 0}


def test_count_window_keeps_complete_groups(spark):
    vals = [1, 2, 0, 4, 0, -1, 7, 0, 0, 10, 3, 3]
    df = spark.createDataFrame([(0, i, _at(i), v) for i, v in enumerate(vals)],
                               "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value int")
    got = rows(windows.count_window_sum(df, plan_time_buckets(df, "arrival_ts", 4), size=5))
    assert got == [(0, 7), (1, 16)]
