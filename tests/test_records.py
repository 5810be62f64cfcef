from datetime import datetime

from streamlens.operators import records
from tests.conftest import rows

T0 = datetime(2024, 1, 1)


def _topic(spark, lines):
    return spark.createDataFrame(
        [(0, i, T0, s) for i, s in enumerate(lines)],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, line string")


def test_activity_lines_parse_or_quarantine(spark):
    lines = ["u1,A1,2024-01-01 10:00:00,1,北京", "u1,A2,2024-01-02 10:06:00,1,北京,extra",
             "u1,A1", "u1,A1,t,x,p", "u1,A1,t, 1,p", "u1,A1,t,1,", ",,,,", None,
             "u2,A1,t,+2,p\r", " u3,ACT,t,007,"]
    df = _topic(spark, lines)
    good = rows(records.parse_activity(df), ["kafka_offset", "uid", "aid", "type", "province"])
    assert good == [(0, "u1", "A1", 1, "北京"), (1, "u1", "A2", 1, "北京"), (8, "u2", "A1", 2, "p\r")]
    bad = rows(records.activity_quarantine(df), ["kafka_offset", "reason"])
    assert bad == [(2, "fields"), (3, "type"), (4, "type"), (5, "fields"), (6, "fields"),
                   (7, "null"), (9, "fields")]


def test_copies_count_once(spark):
    df = _topic(spark, ["u1,A1,t,1,p"]).unionByName(_topic(spark, ["u1,A1,t,1,p"]))
    assert records.parse_activity(df).count() == 1


def test_key_value_and_tally(spark):
    kv = _topic(spark, ["a,1", "a, 7", "b,-0", "c", "d,7.5", "E ,+15,x", ",3", "f,99999999999"])
    assert rows(records.parse_key_value(kv), ["key", "value"]) == [
        ("", 3), ("E ", 15), ("a", 1), ("b", 0)]
    tally = _topic(spark, ["pen 2", "pen  3", "ink\t1 2", "x", "Pen -5"])
    assert rows(records.parse_tally(tally), ["word", "cnt"]) == [("Pen", -5), ("ink\t1", 2), ("pen", 2)]
    rejected = records.line_quarantine(measure=kv, tally=tally)
    assert rows(rejected, ["source", "kafka_offset", "reason"]) == [
        ("measure_lines", 1, "value"), ("measure_lines", 3, "fields"), ("measure_lines", 4, "value"),
        ("measure_lines", 7, "value"), ("tally_lines", 1, "value"), ("tally_lines", 3, "fields")]


def test_timed_lines(spark):
    df = _topic(spark, ["1000,a,1", "-1000,b,2", "1000.5,a,1", "1000,a", "x,a,1", "1000,a,1,extra"])
    got = rows(records.parse_timed_key_value(df), ["kafka_offset", "event_ts", "key", "value"])
    assert [(o, k, v) for o, _, k, v in got] == [(0, "a", 1), (1, "b", 2), (5, "a", 1)]
    assert got[1][1] == datetime(1969, 12, 31, 23, 59, 59)
    rejected = records.line_quarantine(timed=_topic(spark, ["1000.5,a,1", "1000,a", "1,a,x"]))
    assert rows(rejected, ["kafka_offset", "reason"]) == [(0, "time"), (1, "fields"), (2, "value")]


def test_int_or_zero_keeps_every_line(spark):
    lines = ["1", "2", "x", "+4", " 5", "-1", "007", "5.0", "2147483648", "10"]
    got = rows(records.parse_int_or_zero(_topic(spark, lines)), ["kafka_offset", "value"])
    assert [v for _, v in got] == [1, 2, 0, 4, 0, -1, 7, 0, 0, 10]


def test_tokenize_words(spark):
    df = _topic(spark, ["a b a", " a  B ", "", "  ", None])
    got = rows(records.tokenize_words(df), ["kafka_offset", "pos", "word"])
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "a"), (1, 0, ""), (1, 1, "a"), (1, 2, ""),
                   (1, 3, "B"), (2, 0, "")]
