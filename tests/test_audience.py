"""Paces, paths, silences and log entries on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from streamlens.operators import audience, windows
from streamlens.operators.log_entries import component_health
from streamlens.operators.ordered import TimeBuckets, is_cut, split_busy
from tests.conftest import rows

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def _bucket():
    return F.floor(F.unix_micros("arrival_ts") / 1_000_000)  # one for each second


def _events(spark, events):
    found = [(0, n, START + timedelta(seconds=at), uid, aid, kind) for n, (at, uid, aid, kind) in enumerate(events)]
    return spark.createDataFrame(found, "kafka_partition int, kafka_offset long, arrival_ts timestamp, uid string, aid string, type int")


def _seconds(df, *times):
    return df.select(*[((F.unix_micros(c) - int(START.timestamp()) * 1_000_000) / 1e6).alias(c) if c in times else c for c in df.columns])


def test_pace_counts_half_open_spans_and_equal_times(spark):
    events = _events(spark, [(0, "a", "x", 1), (10, "a", "x", 1), (10, "a", "y", 1), (19.5, "a", "x", 2), (20, "a", "x", 1),
                             (40, "a", "x", 1), (41, "a", "x", 1), (49.999999, "a", "x", 1), (3, "", "x", 1)])
    got = _seconds(audience.peak_pace(events, _bucket()), "peak_start")
    assert rows(got) == [("", 1, 1, 1, 3.0), ("a", 8, 2, 3, 10.0)]


def test_pace_is_the_same_for_users_in_one_piece_and_busy_ones(spark):
    events = [(at, uid, "x" if at % 3 else None, 1) for uid in ("busy", "b") for at in (0, 4, 8, 11, 13, 30, 39.999999, 40)]
    events = _events(spark, [*events, *[(60 + at, "busy", "y", 1) for at in range(12)], (1, None, "x", 1), (2, "", "", 1)])
    cut = TimeBuckets(_bucket(), None, rows=80)  # users with more than 10 events are busy; copies count
    for copies in (events, events.union(events.where("uid = 'busy'"))):
        assert [(part.select("uid").distinct().count(), is_cut(b)) for part, b in split_busy(copies, "uid", cut)] == [(2, False), (1, True)]
        assert rows(_seconds(audience.peak_pace(copies, cut), "peak_start")) == [("", 1, 1, 1, 2.0), ("b", 8, 2, 4, 4.0), ("busy", 20, 3, 10, 60.0)]
    assert rows(audience.peak_pace(events.where("false"), cut)) == []


def test_paths_begin_and_end_with_null(spark):
    events = _events(spark, [(0, "a", "x", 1), (1, "a", "x", 1), (2, "a", "x", 3), (2, "b", "x", 3)])
    assert rows(audience.action_steps(events.union(events), _bucket())) == [
        ("x", 1, 1, 1, 1), ("x", 1, 3, 1, 1), ("x", 3, None, 2, 2), ("x", None, 1, 1, 1), ("x", None, 3, 1, 1)]


def test_paths_are_the_same_for_users_in_one_piece_and_busy_ones(spark):
    walks = [(at, uid, "x", kind) for uid in ("busy", "b") for at, kind in enumerate((1, 1, 2, 1, 2))]
    events = _events(spark, [*walks, *[(60 + at, "busy", "y", 1) for at in range(12)], (1, None, "x", 1), (1, "b", None, 1)])
    cut = TimeBuckets(_bucket(), None, rows=80)  # users with more than 10 events are busy
    assert rows(audience.action_steps(events.union(events.where("uid = 'busy'")), cut)) == [
        ("x", 1, 1, 2, 2), ("x", 1, 2, 4, 2), ("x", 2, 1, 2, 2), ("x", 2, None, 2, 2), ("x", None, 1, 2, 2),
        ("y", 1, 1, 11, 1), ("y", 1, None, 1, 1), ("y", None, 1, 1, 1)]
    assert rows(audience.action_steps(events.where("false"), cut)) == []


def test_silence_is_more_than_the_limit(spark):
    events = _events(spark, [(0, "a", "", 0), (10, "a", "", 0), (20.000001, "a", "", 0), (15, "b", "", 0)])
    keyed = events.withColumnRenamed("uid", "key")
    got = _seconds(windows.silences(keyed, events.where("uid <> 'b'"), _bucket()), "last_seen", "alert_at", "back_at")
    assert rows(got) == [("a", 10.0, 20.0, 20.000001, True), ("a", 20.000001, 30.000001, None, True), ("b", 15.0, 25.0, None, False)]


def test_lines_without_a_valid_head_continue_the_entry_before(spark):
    lines = ["  lost", "2026-05-04T01:02:03.456Z ERROR api boom", "  at one", "2026-02-30T01:02:03.456Z INFO api no such day",
             "2026-05-04T01:02:59.000Z INFO api", "2026-05-04T01:02:59.000Z  api no level", "2026-05-04T01:03:00.000Z error db x"]
    table = spark.createDataFrame([("a.log", n * (40 << 20), line) for n, line in enumerate(lines)], "file_name string, offset long, line string")
    got = component_health(table).select("component", F.date_format("minute", "HH:mm"), "entries", "errors", "traces", "trace_lines")
    assert rows(got) == [("api", "01:02", 2, 1, 2, 3), ("db", "01:03", 1, 0, 0, 0)]
