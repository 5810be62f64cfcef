"""Streaming jobs stopped and restarted on their checkpoint give the batch results."""

import json
import os
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from streamlens.operators import records
from streamlens.operators.bloom import bloom_distinct_users
from streamlens.plans import activity, logs, measures, words
from streamlens.streaming import jobs, keyed, tables
from streamlens.streaming.tables import AppendTable, UpsertTable
from tests.conftest import rows


def _land(table_path, landing, parts, which):
    """Copy slices of a topic dump into a landing folder, one file per slice, in arrival order."""
    t = pq.read_table(table_path).sort_by([("arrival_ts", "ascending"),
                                           ("kafka_partition", "ascending"),
                                           ("kafka_offset", "ascending")])
    n = t.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in which:
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        # Files land in arrival order; the file source picks them up oldest first.
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _settings(scratch, landing, name):
    s = {"source": {"format": "parquet", "path": landing, "max_files_per_trigger": 1},
         "output": f"{scratch}/out", "checkpoint": f"{scratch}/ckpt-{name}",
         "trigger": "available_now"}
    path = f"{scratch}/{name}.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(s, fh)
    return s, path


def _drain(queries):
    for q in queries:
        q.awaitTermination(600)
        assert q.exception() is None


def test_activity_users_job_resumes(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    _, path = _settings(scratch, landing, "activity")
    _land(f"{src}/activity_log.parquet", landing, 4, [0, 1])
    _drain(jobs.run_activity_users_job(spark, path))
    _land(f"{src}/activity_log.parquet", landing, 4, [2, 3])
    _drain(jobs.run_activity_users_job(spark, path))
    _drain(jobs.run_activity_users_job(spark, path))  # a restart with nothing new changes nothing
    got = UpsertTable(spark, f"{scratch}/out/activity_uid", ["hash_key", "field"]).read()
    assert rows(got) == rows(activity.activity_users_hash(spark, src))
    quarantined = AppendTable(spark, f"{scratch}/out/quarantine").read()
    assert rows(quarantined) == rows(activity.activity_rejects(spark, src))


def test_line_and_word_totals_resume(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "lines")
    _land(f"{src}/word_lines.parquet", landing, 3, [0])
    _drain([jobs.start_line_count(spark, settings), jobs.start_word_count(spark, settings)])
    _land(f"{src}/word_lines.parquet", landing, 3, [1, 2])
    _drain([jobs.start_line_count(spark, settings), jobs.start_word_count(spark, settings)])
    lines = UpsertTable(spark, f"{scratch}/out/line_count", ["line"]).read()
    assert rows(lines) == rows(words.line_count(spark, src))
    counts = UpsertTable(spark, f"{scratch}/out/world_count", ["hash_key", "field"]).read()
    assert rows(counts) == rows(words.word_count_hash(spark, src))


def test_count_windows_carry_across_batches(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "numbers")
    _land(f"{src}/number_lines.parquet", landing, 7, [0, 1, 2])
    _drain([jobs.start_count_windows(spark, settings, rows_per_bucket=50)])
    _land(f"{src}/number_lines.parquet", landing, 7, [3, 4, 5, 6])
    _drain([jobs.start_count_windows(spark, settings, rows_per_bucket=50)])
    got = AppendTable(spark, f"{scratch}/out/count_windows").read()
    assert rows(got) == rows(measures.count_window_sum(spark, src))


def test_kafka_source_needs_servers_and_group(spark):
    with pytest.raises(ValueError):
        jobs.topic_stream(spark, {"format": "kafka", "servers": "", "topics": "t", "group": "g"})
    with pytest.raises(ValueError):
        jobs.topic_stream(spark, {"format": "kafka", "servers": "h:9092", "topics": "t", "group": ""})


def test_enrichment_job_matches_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    events, changes = f"{scratch}/events", f"{scratch}/changes"
    _land(f"{src}/activity_log.parquet", events, 3, [0, 1, 2])
    _land(f"{src}/activity_cdc.parquet", changes, 1, [0])
    settings = {"source": {"format": "parquet", "path": events, "max_files_per_trigger": 1},
                "change_source": {"format": "parquet", "path": changes},
                "output": f"{scratch}/out", "checkpoint": f"{scratch}/ckpt",
                "trigger": "available_now"}
    path = f"{scratch}/enrich.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(settings, fh)
    _drain(jobs.run_enrichment_job(spark, path))
    got = AppendTable(spark, f"{scratch}/out/enriched").read()
    from streamlens.plans import cdc as cdc_plans
    assert rows(got) == rows(cdc_plans.activity_name_enrich(spark, src))
    assert rows(jobs.dimension_table(spark, settings).read()) == rows(cdc_plans.current_dimension(spark, src))


def test_windows_match_the_batch_jobs_whatever_order_files_land_in(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "windows")
    starts = {"tumbling_windows": lambda: jobs.start_window_sums(spark, settings, "tumbling", 5),
              "sliding_windows": lambda: jobs.start_window_sums(spark, settings, "sliding", 10, 5),
              "session_windows": lambda: jobs.start_session_sums(spark, settings, 10)}
    for parts in ([3, 1], [0, 2]):  # newest first; the second run fills the gaps
        _land(f"{src}/measure_lines.parquet", landing, 4, parts)
        _drain([start() for start in starts.values()])
    wanted = {"tumbling_windows": measures.tumbling_window_sum, "sliding_windows": measures.sliding_window_sum,
              "session_windows": measures.session_window_sum}
    for name, batch_job in wanted.items():
        got = jobs.window_table(spark, settings, name).read()
        assert got.where("not closed").isEmpty()
        assert rows(got.drop("closed")) == rows(batch_job(spark, src)), name


def test_silence_alerts_match_the_batch_job_and_clear_when_a_key_returns(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "silences")
    _land(f"{src}/burst_lines.parquet", landing, 2, [0])
    _drain([jobs.start_silence_alerts(spark, settings)])
    alerts = lambda which: {(r.key, r.last_seen) for r in jobs.silence_alerts(spark, settings).where(which).collect()}
    raised = alerts("back_at is null")
    _land(f"{src}/burst_lines.parquet", landing, 2, [1])
    _drain([jobs.start_silence_alerts(spark, settings)])
    got = jobs.silence_alerts(spark, settings)
    assert rows(got) == rows(measures.meter_silence_alerts(spark, src))
    assert raised & alerts("back_at is not null")


def test_windows_close_while_no_input_arrives_and_after_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "idle")
    settings["trigger"] = "1 second"
    soon = time.time() + 25
    lines = [(0, n, datetime.fromtimestamp(soon, timezone.utc), f"k{n % 2},{n}") for n in range(6)]
    spark.createDataFrame(lines, jobs.TOPIC_SCHEMA).coalesce(1).write.parquet(landing)
    start = lambda: jobs.start_session_sums(spark, settings, 2)

    def published(closed):
        table = jobs.window_table(spark, settings, "session_windows")
        for _ in range(240):
            found = sorted((r.key, r.total) for r in table.read().collect() if r.closed == closed) if table.exists() else []
            if found:
                return found
            time.sleep(0.5)

    query = start()
    assert published(closed=False) == [("k0", 6), ("k1", 9)]
    query.stop()
    query = start()
    assert published(closed=True) == [("k0", 6), ("k1", 9)]
    query.stop()


def test_topic_ingest_delivers_each_record_once(spark, data_root, scratch):
    from streamlens.plans import logs as log_plans
    src = os.path.join(data_root, "sf0.001")
    folders = {"activity_log": f"{scratch}/activity", "word_lines": f"{scratch}/words"}
    settings = {"source": {"format": "parquet", "topics": folders}, "output": f"{scratch}/out",
                "checkpoint": f"{scratch}/ckpt", "trigger": "available_now"}
    _land(f"{src}/activity_log.parquet", folders["activity_log"], 2, [0])
    _land(f"{src}/word_lines.parquet", folders["word_lines"], 2, [0])
    _drain([jobs.start_topic_ingest(spark, settings)])
    _land(f"{src}/activity_log.parquet", folders["activity_log"], 2, [1])
    _land(f"{src}/word_lines.parquet", folders["word_lines"], 2, [1])
    _drain([jobs.start_topic_ingest(spark, settings)])
    got = AppendTable(spark, f"{scratch}/out/topics").read()
    assert got.count() == got.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    assert rows(got) == rows(log_plans.topics_once(spark, src))


@pytest.mark.parametrize("start,table,name,batch_job", [
    (jobs.start_running_sums, "measure_lines", "running_sums", measures.measure_running_sum),
    (jobs.start_running_users, "activity_log", "running_users", activity.users_per_activity_each),
    (jobs.start_running_line_counts, "word_lines", "running_lines", words.keyed_line_count),
    (jobs.start_running_word_counts, "word_lines", "running_words", words.stream_word_count),
    (jobs.start_tally_upserts, "tally_lines", "tally_upserts", words.tally_upserts),
    (jobs.start_tally_changes, "tally_lines", "tally_changes", words.tally_changelog),
], ids=["sums", "users", "lines", "words", "tallies", "changes"])
def test_per_record_totals_continue_after_a_restart(spark, data_root, scratch, monkeypatch, start, table, name, batch_job):
    monkeypatch.setattr(tables, "MERGED", 2)
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "running")
    _land(f"{src}/{table}.parquet", landing, 4, [0, 1])
    _drain([start(spark, settings, rows_per_bucket=100)])
    _land(f"{src}/{table}.parquet", landing, 4, [2, 3])
    _drain([start(spark, settings, rows_per_bucket=100)])
    got = AppendTable(spark, f"{scratch}/out/{name}").read()
    assert rows(got) == rows(batch_job(spark, src))


def test_event_windows_do_not_depend_on_batches(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGED", 2)
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "timed")
    _land(f"{src}/timed_lines.parquet", landing, 5, [0, 1])
    _drain([jobs.start_event_window_sums(spark, settings, rows_per_bucket=100)])
    _land(f"{src}/timed_lines.parquet", landing, 5, [2, 3, 4])
    _drain([jobs.start_event_window_sums(spark, settings, rows_per_bucket=100)])
    got = UpsertTable(spark, f"{scratch}/out/event_windows", ["key", "window_start"]).read()
    assert rows(got) == rows(measures.event_sliding_window_sum(spark, src))


def test_word_totals_are_published_to_redis(spark, data_root, scratch):
    class FileClient:  # stands in for a Redis connection: appends what it is told to a file of its own
        def __init__(self, *address):
            self.path, self.told = f"{scratch}/told-{id(self)}-{os.getpid()}", []

        def pipeline(self, transaction=False):
            return self

        def hset(self, *entry):
            self.told.append(entry)

        def execute(self):
            with open(self.path, "a", encoding="utf-8") as file:
                file.writelines(json.dumps(entry) + "\n" for entry in self.told)
            self.told = []

    src = os.path.join(data_root, "sf0.001")
    settings, _ = _settings(scratch, f"{scratch}/landing", "redis")
    _land(f"{src}/word_lines.parquet", f"{scratch}/landing", 1, [0])
    _drain([jobs.start_word_count(spark, settings | {"redis": {"host": "example", "client_factory": FileClient}})])
    told = []
    for file in os.listdir(scratch):
        if file.startswith("told-"):
            with open(f"{scratch}/{file}", encoding="utf-8") as lines:
                told += [tuple(json.loads(line)) for line in lines]
    assert sorted(told) == sorted(tuple(r) for r in words.word_count_hash(spark, src).collect())


def test_fixed_memory_activity_users_stream(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/landing"
    settings, _ = _settings(scratch, landing, "approx")
    _land(f"{src}/activity_log.parquet", landing, 3, [0, 1])
    _drain([jobs.start_activity_users(spark, settings, approx=True)])
    _land(f"{src}/activity_log.parquet", landing, 3, [2])
    _drain([jobs.start_activity_users(spark, settings, approx=True)])
    got = {r.field: int(r.value) for r in
           UpsertTable(spark, f"{scratch}/out/activity_uid_approx", ["hash_key", "field"]).read()
           .collect()}
    exact = {r.field: int(r.value) for r in activity.activity_users_hash(spark, src).collect()}
    assert got.keys() == exact.keys()
    for field, n in exact.items():
        assert abs(got[field] - n) <= max(2, 0.08 * n)


def test_last_readings_match_the_batch_job_whatever_order_files_land_in(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    settings, _ = _settings(scratch, f"{scratch}/landing", "readings")
    for parts in ([2, 0], [1]):
        _land(f"{src}/measure_lines.parquet", f"{scratch}/landing", 3, parts)
        _drain([jobs.start_last_readings(spark, settings)])
    assert rows(jobs.last_readings_table(spark, settings).read()) == rows(measures.last_reading_hash(spark, src))


def test_live_bloom_filters_count_as_a_walk_in_order_does(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(keyed.bloom_users, "__defaults__", (60, 0.2))  # small filters, so that users are missed
    src = os.path.join(data_root, "sf0.001")
    settings, _ = _settings(scratch, f"{scratch}/landing", "bloom")
    for parts in ([0, 1], [2]):
        _land(f"{src}/activity_log.parquet", f"{scratch}/landing", 3, parts)
        _drain([jobs.start_bloom_users(spark, settings)])
    got = UpsertTable(spark, f"{scratch}/out/bloom_users", ["aid", "type"]).read()
    events = records.parse_activity(spark.read.parquet(f"{src}/activity_log.parquet"))
    assert rows(got) == rows(bloom_distinct_users(events, expected=60, fpp=0.2))


def test_words_of_growing_logs_are_counted_across_restarts(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    os.makedirs(f"{scratch}/logs")
    settings = {"source": {"path": f"{scratch}/logs"}, "output": f"{scratch}/out", "checkpoint": f"{scratch}/ckpt", "trigger": "available_now"}
    writes = sorted({(r["file_name"], r["chunk_no"], r["data"]) for r in pq.read_table(f"{src}/log_chunks.parquet").to_pylist()})
    for odd in (0, 1):  # each file grows twice
        for name in {w[0] for w in writes}:
            own = [w[2] for w in writes if w[0] == name]
            half = len(own) // 2
            with open(f"{scratch}/logs/{name}", "ab") as file:
                file.writelines(own[half:] if odd else own[:half])
        _drain([jobs.start_log_word_count(spark, settings)])
    got = UpsertTable(spark, f"{scratch}/out/log_words", ["word"]).read()
    assert rows(got) == rows(logs.log_word_count(spark, src))
