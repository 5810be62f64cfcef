"""Parsers that turn raw topic lines into typed tables, with validation side outputs.

Every parser splits a line exactly like Java's ``String.split`` (see ``functions.text``) and reads
integers strictly (see ``functions.numbers``).  Each has a *classify* step that attaches a
``reason`` (null for a good line) so the accepted rows and the quarantine are two filters of one
projection: every record lands in exactly one of them.  All work is built-in expressions, so the
parse runs map-side inside whole-stage code generation, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import java_split, space_tokens, strict_int, strict_long
from streamlens.sources.topics import distinct_records

META = ["kafka_partition", "kafka_offset", "arrival_ts"]
# Largest epoch-millisecond magnitude that fits a microsecond timestamp, with a day to spare for the
# bounds of windows around it.
MAX_EPOCH_MS = (2**63 - 1) // 1000 - 86_400_000


def _accepted(df: DataFrame, what: str, on_error: str) -> DataFrame:
    """Rows without a reason; with ``on_error='fail'`` the first row that has one raises."""
    if on_error != "fail":
        return df.where(F.col("reason").isNull())
    raised = F.raise_error(F.concat(
        F.lit(f"bad {what} record at "), F.col("kafka_partition").cast("string"), F.lit("/"),
        F.col("kafka_offset").cast("string"), F.lit(": "), F.col("reason")))
    return df.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(raised.cast("boolean")))


def _with_fields(records: DataFrame, fields: Column) -> DataFrame:
    """``records`` plus ``_f``, the split fields, computed exactly once per row.

    The split is produced by a one-row ``inline`` generator: the optimizer cannot push the
    accept/reject filter below a generator, so it never copies the split expression into the
    filter condition (which would re-run it for every check).
    """
    return records.select("*", F.inline(F.array(F.struct(fields.alias("_f")))))


def _reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, name in checks:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


# ---------------------------------------------------------------- activity log: uid,aid,time,type,province

def classify_activity(records: DataFrame, line: str = "line") -> DataFrame:
    """Activity records with their parsed fields and ``reason`` (null, 'null', 'fields' or 'type')."""
    typed = _with_fields(records, java_split(F.col(line), ","))
    typ = strict_int(F.get("_f", 3))
    typed = typed.select(*records.columns, "_f", typ.alias("_type"))
    return typed.withColumn("reason", _reason([
        (F.col(line).isNull(), "null"),
        (F.size("_f") < 5, "fields"),
        (F.col("_type").isNull(), "type"),
    ]))


def parse_activity(records: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    """Typed activity events: ``uid, aid, time, type, province`` plus the record's metadata.

    Fields are text exactly as written (case, spaces and carriage returns kept; ``time`` is never
    interpreted); ``type`` is field 4 as a strict 32-bit integer; extra fields are ignored.
    ``on_error='fail'`` raises on the first bad line instead of leaving it out.
    """
    c = classify_activity(records)
    out = _accepted(c, "activity", on_error).select(
        *META,
        F.get("_f", 0).alias("uid"),
        F.get("_f", 1).alias("aid"),
        F.get("_f", 2).alias("time"),
        F.col("_type").alias("type"),
        F.get("_f", 4).alias("province"),
    )
    return distinct_records(out) if dedupe else out


def activity_quarantine(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Activity records that do not parse: ``kafka_partition, kafka_offset, line, reason``."""
    out = (classify_activity(records).where(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", "line", "reason"))
    return distinct_records(out) if dedupe else out


# ---------------------------------------------------------------- key,value and word cnt lines

def classify_pair(records: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Two-field records (``key<sep>value``) with ``_f``, ``_value`` and ``reason``."""
    typed = _with_fields(records, java_split(F.col(line), sep))
    typed = typed.select(*records.columns, "_f", strict_int(F.get("_f", 1)).alias("_value"))
    return typed.withColumn("reason", _reason([
        (F.col(line).isNull(), "null"),
        (F.size("_f") < 2, "fields"),
        (F.col("_value").isNull(), "value"),
    ]))


def parse_key_value(records: DataFrame, sep: str = ",", key: str = "key", value: str = "value",
                    dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    """Typed measures from ``key,value`` lines: the key exactly as written and a strict int value."""
    c = classify_pair(records, sep)
    out = _accepted(c, "measure", on_error).select(
        *META, F.get("_f", 0).alias(key), F.col("_value").alias(value))
    return distinct_records(out) if dedupe else out


def parse_tally(records: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    """Typed ``word cnt`` lines (one space between the fields; a tab is ordinary text)."""
    return parse_key_value(records, sep=" ", key="word", value="cnt", dedupe=dedupe,
                           on_error=on_error)


# ---------------------------------------------------------------- epoch_ms,key,value lines

def classify_timed(records: DataFrame, line: str = "line") -> DataFrame:
    """Timed records with ``_f``, ``_ms``, ``_value`` and ``reason`` ('fields', 'time', 'value')."""
    typed = _with_fields(records, java_split(F.col(line), ","))
    typed = typed.select(*records.columns, "_f",
                         strict_long(F.get("_f", 0)).alias("_ms"),
                         strict_int(F.get("_f", 2)).alias("_value"))
    return typed.withColumn("reason", _reason([
        (F.col(line).isNull(), "null"),
        (F.size("_f") < 3, "fields"),
        # Also rejected: 64-bit values whose microseconds overflow a timestamp.
        (F.col("_ms").isNull() | ~F.col("_ms").between(-MAX_EPOCH_MS, MAX_EPOCH_MS), "time"),
        (F.col("_value").isNull(), "value"),
    ]))


def parse_timed_key_value(records: DataFrame, dedupe: bool = True,
                          on_error: str = "drop") -> DataFrame:
    """Events carrying their own time: ``event_ts`` (epoch milliseconds, UTC), ``key``, ``value``."""
    c = classify_timed(records)
    out = _accepted(c, "timed", on_error).select(
        *META,
        F.timestamp_millis(F.col("_ms")).alias("event_ts"),
        F.get("_f", 1).alias("key"),
        F.col("_value").alias("value"),
    )
    return distinct_records(out) if dedupe else out


# ---------------------------------------------------------------- numeric feed

def parse_int_or_zero(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each line as its strict 32-bit integer; anything else becomes 0 and is kept."""
    out = records.select(*META, F.coalesce(strict_int(F.col("line")), F.lit(0)).alias("value"))
    return distinct_records(out) if dedupe else out


# ---------------------------------------------------------------- words

def tokenize_words(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per space-separated token: ``kafka_partition, kafka_offset, pos, word``.

    Records are deduplicated before exploding, so the exchange carries lines, not tokens.
    """
    lines = records.select("kafka_partition", "kafka_offset", "line")
    if dedupe:
        lines = distinct_records(lines)
    return lines.select(
        "kafka_partition", "kafka_offset",
        F.posexplode(space_tokens(F.col("line"))).alias("pos", "word"))


# ---------------------------------------------------------------- quarantine of line feeds

def line_quarantine(measure: DataFrame | None = None, timed: DataFrame | None = None,
                    tally: DataFrame | None = None, dedupe: bool = True) -> DataFrame:
    """Rejected records of the measure, timed and tally feeds, tagged with their source table."""
    parts = []
    for source, df, classify in (("measure_lines", measure, lambda d: classify_pair(d, ",")),
                                 ("timed_lines", timed, classify_timed),
                                 ("tally_lines", tally, lambda d: classify_pair(d, " "))):
        if df is None:
            continue
        bad = (classify(df).where(F.col("reason").isNotNull())
               .select(F.lit(source).alias("source"), "kafka_partition", "kafka_offset", "line",
                       "reason"))
        parts.append(distinct_records(bad) if dedupe else bad)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Persist rejected records to a quarantine table (Parquet) for inspection and replay."""
    rejected.write.mode(mode).parquet(path)
