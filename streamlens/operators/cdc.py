"""Change-data-capture: flatten change messages, fold them into a dimension, enrich events as of
their arrival.

A change message is a JSON object ``{"type": ..., "data": [{"a_id": ..., "a_name": ...}, ...]}``.
Insert, update and delete (any letter case) are kept; other types (DDL) are not errors and give
nothing.  Change order is ``(arrival_ts, kafka_partition, kafka_offset, pos)``.

Folding: a delete removes the id; insert and update both set its name (also to null, also for an
unknown id).  The current dimension is therefore the *last* change per id, which is one hash
aggregate (``max_by`` over the change order) with map-side combining - no ordered replay.

Enrichment must see the dimension as it stood when each event arrived; joining to the final
dimension is wrong.  Changes and events are merged into one ordered scan per id, where each event
picks the last visible change; see ``enrich_as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import BUCKET, Scan, TimeBuckets, deal, ordered_scan
from streamlens.sources.topics import RECORD_KEY, distinct_records

KEPT_TYPES = ("insert", "update", "delete")
ELEMENT_SCHEMA = "struct<a_id:string,a_name:string>"
MESSAGE_SCHEMA = f"struct<type:string,data:array<{ELEMENT_SCHEMA}>>"
# a number as an id or a name; a text cannot hold this, as its quotes would be escaped
NUMBER_FIELD = r'("a_(?:id|name)"[ \t\r\n]*:[ \t\r\n]*)(-?[0-9]+\.[0-9]+)(?=[ \t\r\n]*[,}])'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CHANGE_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset", "pos"]


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object by the letter of the standard, with nothing behind it.

    The parser stops at the end of a value and skips over faults inside strings.  So the text is read
    as a field of a larger object: it comes back null if it holds a fault, and the checksum in the
    field after it is only reached if the text ends where its object does.
    """
    around = F.concat(F.lit('{"value":'), text, F.lit(',"check":'), F.crc32(text).cast("string"), F.lit("}"))
    read = F.from_json(around, "struct<value:string,check:bigint>", STRICT_JSON)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & read["value"].isNotNull() & (read["check"] == F.crc32(text)), F.lit(False))


def _message(payload: Column) -> Column:
    """``type`` and ``data`` of a change message; elements of data that are no objects have null fields.

    Decimals keep the digits they are written with, which the parser would shorten.
    """
    payload = F.regexp_replace(payload, NUMBER_FIELD, '$1"$2"')
    message = F.from_json(payload, MESSAGE_SCHEMA)
    # one element that is no object makes the whole array null, so those arrays are read element by element
    elements = F.from_json(payload, "struct<data:array<string>>")["data"]
    data = F.coalesce(message["data"], F.transform(elements, lambda e: F.from_json(e, ELEMENT_SCHEMA)))
    return F.struct(message["type"].alias("type"), data.alias("data"))


def classify_changes(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Change records with the parsed message ``_m`` and ``reason``.

    ``reason`` is 'null' for a null payload, 'json' when the payload is not a valid JSON object,
    'data' for a kept type whose data is null or missing, else null.  The check runs before the
    type filter, so broken messages are never silently skipped.
    """
    p = F.col(payload)
    parsed = records.select(*records.columns,
                            _message(p).alias("_m"),
                            is_json_object(p).alias("_is_object"))
    kept = F.lower(F.col("_m.type")).isin(*KEPT_TYPES)
    return parsed.withColumn("_kept", F.coalesce(kept, F.lit(False))).withColumn(
        "reason",
        F.when(p.isNull(), F.lit("null"))
        .when(~F.col("_is_object"), F.lit("json"))
        .when(F.col("_kept") & F.col("_m.data").isNull(), F.lit("data")))


def cdc_flatten(records: DataFrame, payload: str = "payload", dedupe: bool = True) -> DataFrame:
    """One change per element of a kept message's data array:
    ``kafka_partition, kafka_offset, arrival_ts, pos, aid, aname, op`` (``op`` as written)."""
    c = classify_changes(records, payload)
    good = c.where(F.col("reason").isNull() & F.col("_kept"))
    if dedupe:
        good = distinct_records(good.select("kafka_partition", "kafka_offset", "arrival_ts", "_m"))
    return good.select(
        "kafka_partition", "kafka_offset", "arrival_ts",
        F.posexplode("_m.data").alias("pos", "_e"),
        F.col("_m.type").alias("op"),
    ).select("kafka_partition", "kafka_offset", "arrival_ts", "pos",
             F.col("_e.a_id").alias("aid"), F.col("_e.a_name").alias("aname"), "op")


def cdc_quarantine(records: DataFrame, payload: str = "payload", dedupe: bool = True) -> DataFrame:
    """Change records that cannot be processed: ``kafka_partition, kafka_offset, payload, reason``."""
    out = (classify_changes(records, payload).where(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", payload, "reason"))
    return distinct_records(out) if dedupe else out


def _present(op: Column) -> Column:
    return F.lower(op) != "delete"


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each id: ``aid, aname``, whether it is ``gone``, and the order in which it was ``changed``."""
    order = F.struct(*CHANGE_ORDER)
    last = F.max_by(F.struct("aname", (~_present(F.col("op"))).alias("gone"), order.alias("changed")), order)
    return changes.where(F.col("aid").isNotNull()).groupBy("aid").agg(last.alias("last")).select("aid", "last.*")


def cdc_dimension(changes: DataFrame) -> DataFrame:
    """The dimension after the last change: ``aid, aname`` for every id still present."""
    return last_changes(changes).where(~F.col("gone")).select("aid", "aname")


def cdc_dimension_as_of(changes: DataFrame, as_of) -> DataFrame:
    """The dimension as it stood at ``as_of``: the changes that arrived by then, folded."""
    return cdc_dimension(changes.where(F.col("arrival_ts") <= F.lit(as_of).cast("timestamp")))


def name_versions(changes: DataFrame, bucket: Column | str | TimeBuckets) -> DataFrame:
    """Version history per id: ``aid, version, present, aname, valid_from, valid_to``.

    ``version`` numbers an id's changes in change order; a version is valid from its arrival until
    the id's next change (null for the last).  Copies of a change record count once.  Replaying
    ``present``/``aname`` in version order gives the dimension; the version valid at T gives the
    dimension as of T.
    """
    rows = changes.where(F.col("aid").isNotNull())
    scanned = ordered_scan(
        rows, ["aid"], [F.col(c) for c in CHANGE_ORDER], bucket,
        [Scan("version", "sum", F.lit(1).cast("bigint")),
         Scan("valid_to", "min_after", F.col("arrival_ts"))],
        dedupe_on=["kafka_partition", "kafka_offset", "pos"])
    present = _present(F.col("op"))
    return scanned.select(
        "aid", "version", present.alias("present"),
        F.when(present, F.col("aname")).alias("aname"),
        F.col("arrival_ts").alias("valid_from"), "valid_to")


def change_conflicts(changes: DataFrame, bucket: Column | str | TimeBuckets) -> DataFrame:
    """Changes that do not fit what they meet: inserts of an id that is 'present', updates and deletes
    of one that is 'absent' (``conflict``), with the name held just before (``held_name``).

    Every change takes effect, so each is compared with the one before it of its id, also within a message.
    """
    state = F.struct(*CHANGE_ORDER, _present(F.col("op")).alias("present"), "aname")
    scanned = ordered_scan(changes.where(F.col("aid").isNotNull()), ["aid"], [F.col(c) for c in CHANGE_ORDER], bucket,
                           [Scan("_before", "max_before", state)], dedupe_on=["kafka_partition", "kafka_offset", "pos"])
    present = F.coalesce("_before.present", F.lit(False))
    return (scanned.where((F.lower("op") == "insert") == present)
            .select("kafka_partition", "kafka_offset", "pos", "aid", "op", F.when(present, "present").otherwise("absent").alias("conflict"),
                    F.when(present, F.col("_before.aname")).alias("held_name"), "aname"))


def enrich_as_of(events: DataFrame, changes: DataFrame, bucket: Column | str | TimeBuckets,
                 key: str = "aid", look_ahead: bool = False) -> DataFrame:
    """Every event with ``aname``: the name of exactly its id as known when it arrived.

    A change is visible to an event when it arrived at or before the event.  Events and changes
    are merged into one stream per id, changes first at equal arrival time, and an ordered scan
    carries the last change (a delete carries "absent") forward to each event.  Hot ids are split
    over time buckets; events are shuffled once, and copies of an event are dropped right after
    that exchange.  Later changes never revise earlier events.  ``events`` may lack partition and offset
    where only their other columns matter; events that agree in these then count as one.

    With ``look_ahead``, ``next_named`` holds the first change after the event that gives its id a
    name (``arrival_ts`` and ``aname``, among others), null if none does.  The scan's time bucket comes last.
    """
    ch = (changes.where(F.col("aid").isNotNull())
          .select(F.col("aid").alias(key), "arrival_ts", "kafka_partition", "kafka_offset", "pos",
                  F.lit(0).alias("_is_event"),
                  F.struct(_present(F.col("op")).alias("present"),
                           F.col("aname")).alias("_change")))
    ev_cols = [c for c in events.columns if c not in (key, "arrival_ts", "kafka_partition",
                                                      "kafka_offset")]
    ids = [c for c in RECORD_KEY if c in events.columns]
    ev = events.select(key, "arrival_ts", *[F.col(c) if c in ids else F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in RECORD_KEY],
                       F.lit(0).alias("pos"), F.lit(1).alias("_is_event"),
                       F.lit(None).cast("struct<present:boolean,aname:string>").alias("_change"),
                       *ev_cols)
    ch = ch.select(*ch.columns, *[F.lit(None).cast(events.schema[c].dataType).alias(c)
                                  for c in ev_cols])
    merged = ev.unionByName(ch)
    scans = [Scan("_seen", "last", F.col("_change"))]
    if look_ahead:
        names = F.col("_change.present") & F.col("_change.aname").isNotNull()
        scans.append(Scan("next_named", "min_after",
                          F.when(names, F.struct(*CHANGE_ORDER, F.col("_change.aname").alias("aname")))))
    scanned = ordered_scan(
        merged, [key],
        [F.col("arrival_ts"), F.col("_is_event"), F.col("kafka_partition"),
         F.col("kafka_offset"), F.col("pos")],
        bucket, scans,
        dedupe_on=["_is_event", "kafka_partition", "kafka_offset", "pos"])
    return (scanned.where(F.col("_is_event") == 1)
            .select(key, "arrival_ts", *ids, *ev_cols,
                    F.when(F.col("_seen.present"), F.col("_seen.aname")).alias("aname"),
                    *(["next_named"] if look_ahead else []), BUCKET))


def users_per_name(enriched: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct users per name known at arrival and action type: ``aname, type, users``.

    ``enriched`` comes from ``enrich_as_of``, ``tasks`` from the time buckets it was given.  Repeated visits
    collapse where the scan left them, before users are dealt out by name.
    """
    visits = enriched.select("aid", BUCKET, "aname", "type", "uid").distinct()
    return (deal(visits.select("aname", "type", "uid"), tasks, "aname", "type", "uid").distinct()
            .groupBy("aname", "type").agg(F.count(F.lit(1)).alias("users")))
