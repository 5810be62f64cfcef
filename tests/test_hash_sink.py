from pyspark.sql import functions as F

from streamlens.operators import hash_sink
from streamlens.streaming import tables
from streamlens.streaming.tables import UpsertTable
from tests.conftest import rows


def test_latest_write_wins_in_any_order_of_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGED", 2)
    writes = [("h", "a", "9", 1), ("h", "a", "10", 2), ("g", "a", "1", 3), ("h", "a", "11", 9), ("h", "a", "0", 5), ("g", "b", "7", 4)]
    rows_of = lambda part: spark.createDataFrame(part, "hash_key string, field string, value string, seq int").select(
        "hash_key", "field", "value", F.struct("seq").alias("_order"))
    table = UpsertTable(spark, f"{scratch}/hash", ["hash_key", "field"], order="_order")
    for batch_id, part in enumerate([writes[3:4], writes[:3], writes[:3], writes[4:]]):  # the latest write first, one batch twice
        table.write(hash_sink.latest_per_field(rows_of(part), keep_order=True), batch_id)
    assert rows(table.read()) == [("g", "a", "1"), ("g", "b", "7"), ("h", "a", "11")]
    table.write(hash_sink.latest_per_field(rows_of(writes[4:]), keep_order=True), 3)
    assert rows(table.read()) == rows(hash_sink.latest_per_field(rows_of(writes)))


def test_composite_field_is_not_escaped(spark):
    df = spark.createDataFrame([("a_b", "c", 1), ("a", "b_c", 2)], "k1 string, k2 string, v int")
    writes = hash_sink.hash_writes(df, "ACTIVITY_UID", hash_sink.composite_field(F.col("k1"), F.col("k2")),
                                   F.col("v"), order=[F.col("v")])
    assert rows(hash_sink.latest_per_field(writes)) == [("ACTIVITY_UID", "a_b_c", "2")]


def test_redis_writer_pipelines_per_partition(spark):
    calls = []

    class FakeClient:  # stands in for a Redis connection in this test
        def pipeline(self, transaction=False):
            return self

        def hset(self, h, f, v):
            calls.append((h, f, v))

        def execute(self):
            pass

    writer = hash_sink.redis_writer("localhost", client_factory=lambda *a: FakeClient())
    writer(iter([{"hash_key": "h", "field": "f", "value": "1"}]))
    assert calls == [("h", "f", "1")]


def test_upsert_table_keeps_latest_batch(spark, scratch):
    t = UpsertTable(spark, f"{scratch}/t", ["line"])
    t.write(spark.createDataFrame([("x", 1), ("y", 2)], "line string, count long"), 0)
    t.write(spark.createDataFrame([("x", 3)], "line string, count long"), 1)
    t.write(spark.createDataFrame([("x", 3)], "line string, count long"), 1)
    assert rows(t.read()) == [("x", 3), ("y", 2)]


def test_merged_runs_hold_the_state_of_every_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGED", 2)
    table = UpsertTable(spark, f"{scratch}/c", ["k"], gone="gone")
    batches = [[("a", 1, False), ("b", 1, False)], [("a", 2, False)], [("b", 0, True)], [("c", 3, False)], [("b", 5, False)], [("a", 0, True)],
               [("c", 4, False)]]
    state, states = {}, []
    for n, batch in enumerate(batches):
        if n != 3:  # a batch without rows may leave no folder
            table.write(spark.createDataFrame(batch, "k string, v long, gone boolean"), n)
            state = {k: v for k, v in (state | {k: None if gone else v for k, v, gone in batch}).items() if v is not None}
        states.append(sorted(state.items()))
    assert [rows(table.read(upto=n)) for n in range(7)] == states
    assert rows(table.read()) == states[-1]
    assert len({f.rsplit("/", 1)[0] for f in table.read().inputFiles()}) == 3  # batches 0 to 3, 4 and 5, and 6
