"""Streaming jobs: distinct users to a hash, word and line totals, count windows, quarantine.

Sources are either Kafka (``source.format = "kafka"``, needs the Spark Kafka connector) or a
landing folder of topic-dump Parquet files (``kafka_partition, kafka_offset, arrival_ts, line``),
which Spark's file source picks up once each.  Settings come from a JSON file so one job binary
serves every environment; see ``load_settings``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions import space_tokens
from streamlens.operators import cdc, records, windows
from streamlens.operators.changelog import sum_changes
from streamlens.operators.hash_sink import hash_writes, latest_per_field, redis_writer
from streamlens.operators.ordered import Scan, ordered_scan, plan_time_buckets
from streamlens.session import RECOMMENDED_CONF, checkpoint_root
from streamlens.sources.tail import TailFilesSource
from streamlens.sources.topics import ARRIVAL_ORDER, RECORD_KEY, arrival_order, kafka_topics
from streamlens.streaming.keyed import bloom_users, each_record_once, named_events, session_totals, window_totals, with_first_visits
from streamlens.streaming.tables import AppendTable, UpsertTable

TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, line string")

# Default processing-time trigger, the checkpoint interval of the jobs' shipped configuration.
DEFAULT_TRIGGER = "10 seconds"
LAST_READING_HASH = "meter_last"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def load_settings(path: str) -> dict:
    """Job settings from a JSON file.

    Keys: ``source`` (``{"format": "kafka", "servers", "topics", "group"}`` or
    ``{"format": "parquet", "path"}``), ``output`` (folder of the result tables),
    optional ``checkpoint`` (root of the queries' checkpoint folders; defaults to a folder under
    ``spark.checkpoint.dir``), and
    ``trigger`` (``"available_now"`` or an interval such as ``"10 seconds"``).
    With ``redis`` (``{"host", "port", "db"}``), jobs that publish a hash also set it there.
    """
    with open(path, encoding="utf-8") as fh:
        settings = json.load(fh)
    if "source" not in settings or "output" not in settings:
        raise ValueError("settings need 'source' and 'output'")
    return settings


def topic_stream(spark: SparkSession, source: dict) -> DataFrame:
    """A stream of topic records ``kafka_partition, kafka_offset, arrival_ts, line``."""
    fmt = source.get("format", "parquet")
    if fmt == "kafka":
        raw = kafka_topics(spark, source.get("servers"), source.get("topics"), source.get("group"),
                           source.get("starting_offsets", "earliest"))
        return raw.select("kafka_partition", "kafka_offset", "arrival_ts",
                          F.col("value").alias("line"))
    reader = spark.readStream.schema(source.get("schema", TOPIC_SCHEMA))
    if source.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", int(source["max_files_per_trigger"]))
    path = source["path"].rstrip("/")
    if path.endswith(".parquet"):
        # A single topic-dump file: the file source lists folders or globs, so the file is
        # named by a glob that matches only itself.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _checkpoint(spark: SparkSession, settings: dict, name: str) -> str:
    """Each query of a job keeps its own checkpoint folder below the job's checkpoint root."""
    root = settings.get("checkpoint") or f"{checkpoint_root(spark)}/streamlens"
    return f"{root.rstrip('/')}/{name}"


def _start(writer, settings: dict, timers: bool = False):
    """Start a query with the state store that keyed state needs; the session keeps its own setting.

    A query with ``timers`` always has a next batch, so to end it must read all there is in one.
    """
    trigger = settings.get("trigger", DEFAULT_TRIGGER)
    if trigger == "available_now" and timers:
        writer = writer.trigger(once=True)
    elif trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def _in_batches(stream: DataFrame, process):
    """A writer that calls ``process`` with each batch, worked out once however often it is read."""

    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            process(held, batch_id)
        finally:
            held.unpersist()

    return stream.writeStream.outputMode("update").foreachBatch(run)


def _hash_publisher(spark: SparkSession, settings: dict, name: str):
    """A function that writes a batch of hash fields to the table ``name`` and, if set, to Redis.

    Values are absolute, so a repeated batch does no harm.  Redis gets what the table stored.
    """
    table = UpsertTable(spark, f"{settings['output']}/{name}", ["hash_key", "field"])
    to_redis = redis_writer(**settings["redis"]) if settings.get("redis") else None

    def publish(fields: DataFrame, batch_id: int) -> None:
        table.write(fields, batch_id)
        if to_redis:
            spark.read.schema(fields.schema).parquet(f"{table.path}/batch_id={batch_id}").foreachPartition(to_redis)

    return publish


def start_quarantine(spark: SparkSession, settings: dict, classify=records.classify_activity,
                     name: str = "quarantine"):
    """Stream the records a parser rejects into ``<output>/<name>`` (one folder per batch)."""
    source = dict(settings["source"])
    if source.get("group"):  # queries that share a group would each get a part of the topic
        source["group"] = f"{source['group']}-{name}"
    stream = each_record_once(topic_stream(spark, source))
    table = AppendTable(spark, f"{settings['output']}/{name}")
    bad = (classify(stream).where(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", "line", "reason"))
    writer = (bad.writeStream.foreachBatch(table.write)
              .option("checkpointLocation", _checkpoint(spark, settings, name)))
    return _start(writer, settings)


def start_activity_users(spark: SparkSession, settings: dict, approx: bool = False,
                         lg_k: int = 14):
    """Distinct users per (aid, type), upserted as absolute counts into hash ACTIVITY_UID.

    Exact: the state is the set of distinct ``(aid, type, uid)`` triples plus one counter per key.
    ``approx=True``: the state is one HyperLogLog sketch per key (``2^lg_k`` registers, 16 KiB at
    the default), whatever the number of users, and the published value is its estimate.
    Each micro-batch publishes the keys it changed.
    """
    stream = topic_stream(spark, settings["source"])
    events = records.parse_activity(stream, dedupe=False)
    if approx:
        counts = (events.groupBy("aid", "type")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("uid"), lg_k)).alias("users")))
    else:
        counts = (events.dropDuplicates(["aid", "type", "uid"])
                  .groupBy("aid", "type").agg(F.count(F.lit(1)).alias("users")))
    name = "activity_uid_approx" if approx else "activity_uid"
    write = _hash_publisher(spark, settings, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch.select(
            F.lit("ACTIVITY_UID").alias("hash_key"),
            F.concat(F.col("aid"), F.lit("_"), F.col("type").cast("string")).alias("field"),
            F.col("users").cast("string").alias("value")), batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", _checkpoint(spark, settings, name)))
    return _start(writer, settings)


def start_bloom_users(spark: SparkSession, settings: dict):
    """Users per (aid, type) as one Bloom filter of fixed size per key counts them, in ``<output>/bloom_users``."""
    events = records.parse_activity(topic_stream(spark, settings["source"]), dedupe=False)
    table = UpsertTable(spark, f"{settings['output']}/bloom_users", ["aid", "type"])
    writer = (bloom_users(events).writeStream.outputMode("update").foreachBatch(table.write)
              .option("checkpointLocation", _checkpoint(spark, settings, "bloom_users")))
    return _start(writer, settings)


def last_readings_table(spark: SparkSession, settings: dict) -> UpsertTable:
    """The stored hash ``meter_last``: each key's newest reading by arrival, whatever batch brought it."""
    return UpsertTable(spark, f"{settings['output']}/{LAST_READING_HASH}", ["hash_key", "field"], order="_order")


def start_last_readings(spark: SparkSession, settings: dict):
    """Keep the latest reading of each key in hash ``meter_last``.

    Values are stored with their arrival order, so batches may come late, in any order or twice.
    """
    table = last_readings_table(spark, settings)

    def process(batch: DataFrame, batch_id: int) -> None:
        readings = records.parse_key_value(batch, dedupe=False)
        writes = hash_writes(readings, LAST_READING_HASH, F.col("key"), F.col("value"), order=arrival_order())
        table.write(latest_per_field(writes, keep_order=True), batch_id)

    writer = (topic_stream(spark, settings["source"]).writeStream.foreachBatch(process)
              .option("checkpointLocation", _checkpoint(spark, settings, LAST_READING_HASH)))
    return _start(writer, settings)


def run_activity_users_job(spark: SparkSession, settings_path: str) -> list:
    """Entry point of the distinct-users job: counts to the hash, rejected lines to quarantine.

    ``"approx": true`` in the settings keeps a fixed-size sketch per key instead of the user set.
    """
    settings = load_settings(settings_path)
    return [start_quarantine(spark, settings),
            start_activity_users(spark, settings, approx=bool(settings.get("approx", False)))]


def start_word_count(spark: SparkSession, settings: dict):
    """Word totals upserted into hash ``world_count`` (field = word, value = total as text)."""
    stream = each_record_once(topic_stream(spark, settings["source"]))
    counts = (stream.select(F.explode(space_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    write = _hash_publisher(spark, settings, "world_count")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch.select(F.lit("world_count").alias("hash_key"), F.col("word").alias("field"),
                           F.col("count").cast("string").alias("value")), batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", _checkpoint(spark, settings, "word_count")))
    return _start(writer, settings)


def start_log_word_count(spark: SparkSession, settings: dict):
    """Word totals over the lines of growing log files, kept across restarts in ``<output>/log_words`` (``word, count``).

    ``source`` has the ``path`` of the folder and perhaps a file ``pattern``.
    """
    spark.dataSource.register(TailFilesSource)
    reader = spark.readStream.format("tail_lines").options(**{k: v for k, v in settings["source"].items() if k != "format"})
    counts = (reader.load().select(F.explode(space_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    table = UpsertTable(spark, f"{settings['output']}/log_words", ["word"])
    writer = (counts.writeStream.outputMode("update").foreachBatch(table.write)
              .option("checkpointLocation", _checkpoint(spark, settings, "log_words")))
    return _start(writer, settings)


def start_line_count(spark: SparkSession, settings: dict):
    """Totals of each whole line, checkpointed and published idempotently (``line, count``)."""
    stream = each_record_once(topic_stream(spark, settings["source"]))
    counts = (stream.where(F.col("line").isNotNull())
              .groupBy("line").agg(F.count(F.lit(1)).alias("count")))
    table = UpsertTable(spark, f"{settings['output']}/line_count", ["line"])
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(table.write)
              .option("checkpointLocation", _checkpoint(spark, settings, "line_count")))
    return _start(writer, settings)


def start_count_windows(spark: SparkSession, settings: dict, size: int = 5,
                        rows_per_bucket: int | None = None):
    """Sums of every ``size`` consecutive numbers of the whole stream, carried across batches.

    Each micro-batch numbers its records in arrival order with a bucketed scan, continues the
    numbering of the previous batch and prepends the (at most ``size - 1``) numbers left over from
    it.  Complete windows go to ``<output>/count_windows``; the leftover is saved under the batch
    id, so a retried batch reads the same carry and a restart resumes it.
    """
    stream = each_record_once(topic_stream(spark, settings["source"]))
    out = AppendTable(spark, f"{settings['output']}/count_windows")
    carry = UpsertTable(spark, f"{settings['output']}/count_window_carry", ["slot"])

    def process(batch: DataFrame, batch_id: int) -> None:
        nums = records.parse_int_or_zero(batch, dedupe=False)
        rows_before, pending = 0, []
        if carry.exists():
            prev = (spark.read.parquet(carry.path).where(F.col("batch_id") < batch_id))
            last = prev.agg(F.max("batch_id")).first()[0]
            if last is not None:
                saved = prev.where(F.col("batch_id") == last).collect()  # at most size rows
                for r in saved:
                    if r["slot"] == -1:
                        rows_before = r["value"]
                    else:
                        pending.append((r["slot"], r["value"]))
        bucket = plan_time_buckets(nums, "arrival_ts", rows_per_bucket or 2_000_000, split_ties=True)
        numbered = ordered_scan(
            nums, [], [F.col("arrival_ts"), F.col("kafka_partition"), F.col("kafka_offset")],
            bucket, [Scan("_rn", "sum", F.lit(1).cast("bigint"))])
        rows = numbered.select((F.col("_rn") + F.lit(rows_before)).alias("rn"),
                               F.col("value").cast("bigint").alias("value"))
        if pending:
            rows = rows.unionByName(spark.createDataFrame(
                [(int(rn), int(v)) for rn, v in pending], "rn bigint, value bigint"))
        grouped = (rows.groupBy(F.floor((F.col("rn") - 1) / size).cast("bigint").alias("window_id"))
                   .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("_n"),
                        F.collect_list(F.struct("rn", "value")).alias("_rows")))
        grouped = grouped.persist()
        out.write(grouped.where(F.col("_n") == size).select("window_id", "total"), batch_id)
        tail = grouped.where(F.col("_n") < size).select(F.explode("_rows").alias("r"))
        total_rows = rows_before + nums.count()
        carry.write(tail.select(F.col("r.rn").alias("slot"), F.col("r.value").alias("value"))
                    .unionByName(spark.createDataFrame([(-1, total_rows)],
                                                       "slot bigint, value bigint")), batch_id)
        grouped.unpersist()

    writer = (_in_batches(stream, process)
              .option("checkpointLocation", _checkpoint(spark, settings, "count_windows")))
    return _start(writer, settings)


def checkpointed_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checkpointed line-count job over the word_lines topic table and return its
    published totals (``line, count``).

    The table is read through the streaming file source with a checkpoint in a new folder below
    ``spark.checkpoint.dir``; totals go through the replay-safe upsert table, exactly as a live
    job publishes them.
    """
    import uuid

    run = f"{checkpoint_root(spark)}/streamlens-runs/{uuid.uuid4().hex}"
    settings = {"source": {"format": "parquet", "path": f"{data_dir.rstrip('/')}/word_lines.parquet"},
                "output": f"{run}/out", "checkpoint": f"{run}/checkpoint",
                "trigger": "available_now"}
    query = start_line_count(spark, settings)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return UpsertTable(spark, f"{run}/out/line_count", ["line"]).read()


CHANGE_TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, "
                       "payload string")


def _change_stream(spark: SparkSession, settings: dict, name: str) -> DataFrame:
    """Records of the change topic, each once; each query that reads it has a consumer group of its own."""
    source = dict(settings["change_source"])
    source.setdefault("schema", CHANGE_TOPIC_SCHEMA)
    if source.get("format") != "kafka":
        return each_record_once(topic_stream(spark, source))
    source["group"] = f"{source['group']}-{name}"
    return each_record_once(topic_stream(spark, source).withColumnRenamed("line", "payload"))


def dimension_table(spark: SparkSession, settings: dict) -> UpsertTable:
    """The stored dimension ``aid, aname``: each id's last change in change order, whatever batch brought it."""
    return UpsertTable(spark, f"{settings['output']}/dimension", ["aid"], order="changed", gone="gone")


def start_dimension(spark: SparkSession, settings: dict):
    """Upsert the change topic into the stored dimension ``<output>/dimension``; deleted ids leave it.

    A batch writes only the ids it changes.  Rejected change records go to ``<output>/change_quarantine``.
    """
    dimension = dimension_table(spark, settings)
    rejects = AppendTable(spark, f"{settings['output']}/change_quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        dimension.write(cdc.last_changes(cdc.cdc_flatten(batch, dedupe=False)), batch_id)
        rejects.write(cdc.cdc_quarantine(batch, dedupe=False), batch_id)

    writer = (_in_batches(_change_stream(spark, settings, "dimension"), process)
              .option("checkpointLocation", _checkpoint(spark, settings, "dimension")))
    return _start(writer, settings)


def start_enrichment(spark: SparkSession, settings: dict):
    """Each activity event with the name visible at its arrival, one row per event in ``<output>/enriched``.

    The change topic and the events are joined in state, by id and time, so a batch costs the same
    however long the change history is.  The first batch reads the whole change topic before any event
    is named, so ``change_source`` must not limit what a trigger reads.
    """
    changes = cdc.cdc_flatten(_change_stream(spark, settings, "names"), dedupe=False)
    events = records.parse_activity(each_record_once(topic_stream(spark, settings["source"])), dedupe=False)
    named = named_events(events.select("aid", "arrival_ts", "kafka_partition", "kafka_offset", "uid", "time", "province"), changes)
    out = AppendTable(spark, f"{settings['output']}/enriched")
    writer = (named.select("kafka_partition", "kafka_offset", "uid", "aname", "time", "province").writeStream.foreachBatch(out.write)
              .option("checkpointLocation", _checkpoint(spark, settings, "enrichment")))
    return _start(writer, settings)


def run_enrichment_job(spark: SparkSession, settings_path: str) -> list:
    """Entry point of the enrichment job: keep the stored dimension, and name events as they arrive.

    ``change_source`` in the settings names the change topic.
    """
    settings = load_settings(settings_path)
    return [start_dimension(spark, settings), start_enrichment(spark, settings)]


def _start_closing_windows(spark: SparkSession, settings: dict, name: str, totals,
                           parse=lambda stream: records.parse_key_value(stream, dedupe=False)):
    """Publish window totals of the measures to ``<output>/<name>``, with whether each window is ``closed``."""
    measures = parse(each_record_once(topic_stream(spark, settings["source"])))
    table = window_table(spark, settings, name)
    writer = (totals(measures).writeStream.outputMode("update").foreachBatch(table.write)
              .option("checkpointLocation", _checkpoint(spark, settings, name)))
    return _start(writer, settings, timers=True)


def window_table(spark: SparkSession, settings: dict, name: str) -> UpsertTable:
    """The published windows of a job: ``key, window_start, window_end, total, closed``."""
    return UpsertTable(spark, f"{settings['output']}/{name}", ["key", "window_start"], gone="gone")


def start_window_sums(spark: SparkSession, settings: dict, kind: str = "tumbling", size_seconds: int = 5, slide_seconds: int = 5):
    """Per-key sums over arrival-time windows, published to ``<output>/<kind>_windows``.

    Every trigger publishes the windows it changed, and those that the clock has closed since, also
    while no input arrives and after a restart.  A late record still corrects its window.
    """
    if kind not in ("tumbling", "sliding"):
        raise ValueError(f"unknown window kind {kind!r}")
    slide = size_seconds if kind == "tumbling" else slide_seconds
    return _start_closing_windows(spark, settings, f"{kind}_windows", lambda m: window_totals(m, size_seconds, slide))


def start_session_sums(spark: SparkSession, settings: dict, gap_seconds: int = 10):
    """Per-key sums over sessions, published to ``<output>/session_windows`` like other windows.

    Records may arrive in any order; one that joins two sessions removes the row of the later.
    """
    return _start_closing_windows(spark, settings, "session_windows", lambda m: session_totals(m, gap_seconds))


SILENCES = "silences"
OF_FEED, OF_KEY = "feed", "key:"


def start_silence_alerts(spark: SparkSession, settings: dict, seconds: int = 10):
    """Follow which keys of a measure feed fall silent for more than ``seconds``; ``silence_alerts`` reads them.

    A key is silent between its sessions, and the clock closes a session also while no input arrives.
    The whole feed, with lines that do not parse, has sessions of its own.
    """
    def parse(stream: DataFrame) -> DataFrame:
        own = F.when(F.col("reason").isNull(), F.concat(F.lit(OF_KEY), F.get("_f", F.lit(0))))
        return (records.classify_pair(stream, ",")
                .select(F.explode(F.array_compact(F.array(F.lit(OF_FEED), own))).alias("key"), "arrival_ts", F.lit(0).alias("value")))

    return _start_closing_windows(spark, settings, SILENCES, lambda m: session_totals(m, seconds), parse)


def silence_alerts(spark: SparkSession, settings: dict, seconds: int = 10) -> DataFrame:
    """The alerts raised so far: ``key, last_seen, alert_at, back_at, feed_silent``; ``back_at`` is null until the key returns."""
    sessions = (window_table(spark, settings, SILENCES).read()
                .withColumn("last_seen", F.timestamp_micros(F.unix_micros("window_end") - seconds * 1_000_000)))
    feed = sessions.where(F.col("key") == OF_FEED).select("last_seen", F.lit(True).alias("feed_silent"))
    back = F.lead("window_start").over(Window.partitionBy("key").orderBy("window_start"))
    own = sessions.where(F.col("key").startswith(OF_KEY)).withColumn("back_at", back).where("closed")
    return own.join(feed, "last_seen", "left").select(
        F.substring("key", len(OF_KEY) + 1, 1 << 30).alias("key"), "last_seen", F.col("window_end").alias("alert_at"), "back_at",
        F.coalesce("feed_silent", F.lit(False)).alias("feed_silent"))


def start_event_window_sums(spark: SparkSession, settings: dict, size_ms: int = 10_000, slide_ms: int = 5_000,
                            delay_ms: int = 1000, rows_per_bucket: int | None = None):
    """Per-key sums over event-time windows, late records left out per window, in ``<output>/event_windows``.

    A record meets the watermark set by every record before it, also by those of earlier batches, so
    the sums do not depend on how the input is cut into batches.  Each trigger publishes the totals it
    changed; only windows that the watermark had not closed are read back.  The newest event time is
    kept under the batch id, so a repeated batch gives the same rows.  Batches must arrive in arrival
    order.
    """
    published = UpsertTable(spark, f"{settings['output']}/event_windows", ["key", "window_start"])
    newest = UpsertTable(spark, f"{settings['output']}/event_windows_newest", ["slot"])

    def process(batch: DataFrame, batch_id: int) -> None:
        timed = records.parse_timed_key_value(batch, dedupe=False)
        bucket = plan_time_buckets(timed, "arrival_ts", rows_per_bucket or 2_000_000, split_ties=True)
        met = windows.with_watermark_before(timed, bucket, delay_ms, dedupe=False)
        resumed = batch_id > 0 and newest.exists()
        before = newest.read(upto=batch_id - 1).first() if resumed else None
        seen = before["event_us"] if before else None
        if seen is not None:
            met = met.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(seen - delay_ms * 1000))))
        sums = windows.event_window_sum(windows.late_windows(met, size_ms, slide_ms).where("on_time"))
        if resumed:
            earlier = published.read(upto=batch_id - 1).select("key", "window_start", F.col("total").alias("_before"))
            if seen is not None:
                earlier = earlier.where(F.col("window_start") > F.timestamp_micros(F.lit(seen - (delay_ms + size_ms) * 1000)))
            sums = (sums.join(earlier, ["key", "window_start"], "left")
                    .select("key", "window_start", "window_end", (F.col("total") + F.coalesce("_before", F.lit(0))).alias("total")))
        published.write(sums, batch_id)
        latest = F.greatest(F.max(F.unix_micros("event_ts")), F.lit(seen).cast("bigint"))
        newest.write(timed.agg(latest.alias("event_us")).select(F.lit(0).alias("slot"), "event_us"), batch_id)

    writer = (_in_batches(each_record_once(topic_stream(spark, settings["source"])), process)
              .option("checkpointLocation", _checkpoint(spark, settings, "event_windows")))
    return _start(writer, settings)


def start_topic_ingest(spark: SparkSession, settings: dict):
    """Records of several topics, each delivered once, appended to ``<output>/topics``.

    ``source`` is either Kafka (``topics`` as a comma-separated list; servers and group required,
    ``earliest`` on a first start, offsets kept only in the checkpoint) or ``{"format":
    "parquet", "topics": {name: landing folder}}``.  Redelivered copies are dropped; the checkpoint keeps the source position, so a restart resumes where the last
    committed batch ended.  Columns: ``topic, kafka_partition, kafka_offset, arrival_ts, value``.
    """
    source = settings["source"]
    if source.get("format") == "kafka":
        raw = kafka_topics(spark, source.get("servers"), source.get("topics"), source.get("group"),
                           source.get("starting_offsets", "earliest"))
    else:
        parts = []
        for name, path in sorted(source["topics"].items()):
            s = topic_stream(spark, {"format": "parquet", "path": path})
            parts.append(s.select(F.lit(name).alias("topic"), "kafka_partition", "kafka_offset",
                                  "arrival_ts", F.col("line").alias("value")))
        raw = parts[0]
        for p in parts[1:]:
            raw = raw.unionByName(p)
    once = each_record_once(raw, "topic")
    table = AppendTable(spark, f"{settings['output']}/topics")
    writer = (once.writeStream.foreachBatch(lambda df, bid: table.write(df, bid))
              .option("checkpointLocation", _checkpoint(spark, settings, "topic_ingest")))
    return _start(writer, settings)


def _start_running(spark: SparkSession, settings: dict, name: str, parse, key: str | list[str], value: Column, finish,
                   order: tuple[str, ...] = (), rows_per_bucket: int | None = None, prepare=lambda stream: stream):
    """Append a row per record to ``<output>/<name>``, with its key's total right after it.

    Each micro-batch is scanned in arrival order, a hot key in pieces, and starts from the totals that
    earlier batches left in ``<output>/<name>_state`` under their batch ids, so a repeated batch gives
    the same rows.  ``parse`` reads a batch; ``finish`` picks the published rows and columns from it,
    with ``_total`` (sum of ``value``) and ``_n`` (records so far).  ``prepare`` works on the stream
    itself, before it is cut into batches.  Batches must arrive in arrival order.
    """
    keys = [key] if isinstance(key, str) else key
    out = AppendTable(spark, f"{settings['output']}/{name}")
    state = UpsertTable(spark, f"{settings['output']}/{name}_state", keys)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = parse(batch)
        bucket = plan_time_buckets(rows, "arrival_ts", rows_per_bucket or 2_000_000, split_ties=True)
        scanned = ordered_scan(rows, keys, arrival_order(*order), bucket,
                               [Scan("_total", "sum", value.cast("bigint")), Scan("_n", "sum", F.lit(1).cast("bigint"))])
        if batch_id and state.exists():
            before = state.read(upto=batch_id - 1).withColumnsRenamed({"total": "_total_before", "n": "_n_before"})
            scanned = scanned.join(before, keys, "left").withColumns(
                {c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("_total", "_n")})
        scanned = scanned.persist()
        out.write(finish(scanned), batch_id)
        last = F.max_by(F.struct(F.col("_total").alias("total"), F.col("_n").alias("n")), "_n")
        state.write(scanned.groupBy(*keys).agg(last.alias("last")).select(*keys, "last.*"), batch_id)
        scanned.unpersist()

    writer = (_in_batches(prepare(each_record_once(topic_stream(spark, settings["source"]))), process)
              .option("checkpointLocation", _checkpoint(spark, settings, name)))
    return _start(writer, settings)


def start_running_sums(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """Each measure with its key's cumulative sum, in ``<output>/running_sums``."""
    return _start_running(spark, settings, "running_sums", lambda b: records.parse_key_value(b, dedupe=False),
                          "key", F.col("value"), rows_per_bucket=rows_per_bucket,
                          finish=lambda d: d.select(*RECORD_KEY, "key", F.col("_total").alias("total")))


def start_running_users(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """After every activity event, the distinct users so far of its (aid, type), in ``<output>/running_users``."""
    return _start_running(spark, settings, "running_users", lambda b: b, ["aid", "type"], F.col("is_new").cast("int"), rows_per_bucket=rows_per_bucket,
                          prepare=lambda s: with_first_visits(records.parse_activity(s, dedupe=False).drop("time", "province")),
                          finish=lambda d: d.select(*RECORD_KEY, "aid", "type", F.col("_total").alias("users")))


def start_running_line_counts(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """After every record, the running count of its whole line, in ``<output>/running_lines``."""
    return _start_running(spark, settings, "running_lines", lambda b: b.where(F.col("line").isNotNull()),
                          "line", F.lit(1), rows_per_bucket=rows_per_bucket,
                          finish=lambda d: d.select(*RECORD_KEY, "line", F.col("_n").alias("count")))


def start_running_word_counts(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """After every token, the running count of its word, in ``<output>/running_words``."""
    def tokens(batch: DataFrame) -> DataFrame:
        return batch.select(*ARRIVAL_ORDER, F.posexplode(space_tokens(F.col("line"))).alias("pos", "word"))

    return _start_running(spark, settings, "running_words", tokens, "word", F.lit(1), order=("pos",),
                          rows_per_bucket=rows_per_bucket,
                          finish=lambda d: d.select(*RECORD_KEY, "pos", "word", F.col("_n").alias("count")))


def start_tally_upserts(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """The new sum of a word after each tally that adds the word or changes it, in ``<output>/tally_upserts``."""
    return _start_running(spark, settings, "tally_upserts", lambda b: records.parse_tally(b, dedupe=False),
                          "word", F.col("cnt"), rows_per_bucket=rows_per_bucket,
                          finish=lambda d: (d.where("_n = 1 or cnt <> 0")
                                            .select(*RECORD_KEY, "word", F.col("_total").alias("counts"))))


def start_tally_changes(spark: SparkSession, settings: dict, rows_per_bucket: int | None = None):
    """Retractions and additions of each word's sum, as tallies change it, in ``<output>/tally_changes``."""
    return _start_running(spark, settings, "tally_changes", lambda b: records.parse_tally(b, dedupe=False),
                          "word", F.col("cnt"), rows_per_bucket=rows_per_bucket,
                          finish=lambda d: sum_changes(d, "word", "cnt", "counts"))
