from datetime import datetime, timedelta

from streamlens.operators import cdc
from streamlens.operators.ordered import plan_time_buckets
from tests.conftest import rows

T0 = datetime(2024, 1, 1)

MESSAGES = [  # made-up change messages for the test
    (10, '{"type":"INSERT","data":[{"a_id":"A1","a_name":"Launch"},{"a_id":2,"a_name":"Two"}]}'),
    (20, '{"type":"update","data":[{"a_id":"A1","a_name":"Draft"},{"a_id":"A1","a_name":"Sale"}]}'),
    (30, '{"type":"ALTER","data":null}'),
    (40, '{"type":"Delete","data":[{"a_id":"A1","a_name":"Sale"}]}'),
    (50, '{"type":"UPDATE","data":[{"a_id":"A1","a_name":"Back"}]}'),
    (60, '{bad'),
    (70, '{"type":"INSERT","data":null}'),
    (80, None),
]


def _feed(spark):
    return spark.createDataFrame(
        [(0, seq, T0 + timedelta(seconds=seq), p) for seq, p in MESSAGES],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, payload string")


def test_flatten_and_quarantine(spark):
    feed = _feed(spark)
    flat = rows(cdc.cdc_flatten(feed), ["kafka_offset", "pos", "aid", "aname", "op"])
    assert flat == [(10, 0, "A1", "Launch", "INSERT"), (10, 1, "2", "Two", "INSERT"),
                    (20, 0, "A1", "Draft", "update"), (20, 1, "A1", "Sale", "update"),
                    (40, 0, "A1", "Sale", "Delete"), (50, 0, "A1", "Back", "UPDATE")]
    bad = rows(cdc.cdc_quarantine(feed), ["kafka_offset", "reason"])
    assert bad == [(60, "json"), (70, "data"), (80, "null")]


def test_numbers_as_ids_keep_their_digits(spark):
    # made-up messages
    ids = ["2.50", "7", "-0.10", "12345678901234567890123", '"3.40"', r'"\"a_id\": 1.50}"']
    payloads = [(0, n, T0, f'{{"type":"INSERT","data":[{{"a_id" : {i} ,"a_name":1.0}}]}}') for n, i in enumerate(ids)]
    feed = spark.createDataFrame(payloads, "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, payload string")
    got = rows(cdc.cdc_flatten(feed), ["kafka_offset", "aid", "aname"])
    assert [r[1] for r in got] == ["2.50", "7", "-0.10", "12345678901234567890123", "3.40", '"a_id": 1.50}']
    assert {r[2] for r in got} == {"1.0"}


def test_payloads_that_break_the_json_standard_are_rejected(spark):
    # made-up messages, broken on purpose
    good = '{"type":"INSERT","data":[{"a_id":"A","a_name":"N"}]}'
    payloads = [good, f" \n{good}\t", good.replace("N", "N\tM"), good.replace('"', "'"), good + " x", good + "}", good + good,
                f"[{good}]", good + ',"check":1}', "", "7", "null", '"{}"', "{}", good.replace('"N"', "NaN"),
                '{"type":"update","data":[1,{"a_id":25,"a_name":"é\\n"},null,"x",{"a_id":null}]}',
                '{"type":"delete","data":[]}', '{"type":"delete"}', '{"type":"delete","data":[{"a_id":2.5}]}']
    feed = spark.createDataFrame([(0, n, T0, p) for n, p in enumerate(payloads)],
                                 "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, payload string")
    bad = rows(cdc.cdc_quarantine(feed), ["kafka_offset", "reason"])
    assert bad == [(n, "json") for n in (*range(2, 13), 14)] + [(17, "data")]
    flat = cdc.cdc_flatten(feed).orderBy("kafka_offset", "pos").select("kafka_offset", "pos", "aid", "aname").collect()
    assert [tuple(r) for r in flat] == [(0, 0, "A", "N"), (1, 0, "A", "N"), (15, 0, None, None), (15, 1, "25", "é\n"),
                                        (15, 2, None, None), (15, 3, None, None), (15, 4, None, None),
                                        (18, 0, "2.5", None)]


def test_dimension_versions_and_enrichment(spark):
    changes = cdc.cdc_flatten(_feed(spark))
    assert rows(cdc.cdc_dimension(changes)) == [("2", "Two"), ("A1", "Back")]
    assert rows(cdc.cdc_dimension_as_of(changes, T0 + timedelta(seconds=45))) == [("2", "Two")]
    bucket = plan_time_buckets(changes, "arrival_ts", 2)
    versions = rows(cdc.name_versions(changes, bucket), ["aid", "version", "present", "aname"])
    assert versions == [("2", 1, True, "Two"), ("A1", 1, True, "Launch"), ("A1", 2, True, "Draft"),
                        ("A1", 3, True, "Sale"), ("A1", 4, False, None), ("A1", 5, True, "Back")]
    events = spark.createDataFrame(
        [(0, seq, T0 + timedelta(seconds=seq), "A1", f"u{seq}") for seq in (5, 10, 25, 35, 45, 55)]
        + [(0, 99, T0 + timedelta(seconds=99), "a1", "u99")],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, aid string, uid string")
    out = cdc.enrich_as_of(events, changes, plan_time_buckets(events, "arrival_ts", 2))
    assert rows(out, ["kafka_offset", "aname"]) == [
        (5, None), (10, "Launch"), (25, "Sale"), (35, "Sale"), (45, None), (55, "Back"), (99, None)]


def test_users_per_name_need_no_record_ids(spark):
    changes = cdc.cdc_flatten(_feed(spark))
    visits = [(5, "A1", "u1"), (10, "A1", "u1"), (10, "A1", "u1"), (11, "A1", "u1"), (11, "A1", "u2"), (25, "A1", "u1"), (55, "A1", ""), (15, "2", "u1"), (16, None, "u1"), (17, "2", None)]
    events = spark.createDataFrame([(0, n, T0 + timedelta(seconds=at), aid, uid, 1) for n, (at, aid, uid) in enumerate(visits)],
                                   "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, aid string, uid string, type int")
    bucket = plan_time_buckets(events, "arrival_ts", 2)
    for given in (events, events.union(events), events.drop("kafka_partition", "kafka_offset")):
        named = cdc.enrich_as_of(given, changes, bucket)
        assert ("kafka_offset" in named.columns) == ("kafka_offset" in given.columns)
        assert rows(cdc.users_per_name(named)) == [("Back", 1, 1), ("Launch", 1, 2), ("Sale", 1, 1), ("Two", 1, 2), (None, 1, 1)]
