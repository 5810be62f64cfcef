"""Jobs over log-file writes and multi-topic ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import space_tokens
from streamlens.operators import aggregates, log_entries
from streamlens.sources import logs
from streamlens.sources.topics import distinct_records
from streamlens.plans.common import topic
from streamlens.plans.sqltext import tokens_sql


def tailed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank, terminated lines of the log files, tagged with file stem and byte offset."""
    return logs.tail_lines(topic(spark, data_dir, "log_chunks"))


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the log files read as finished files, numbered within each file."""
    return logs.file_lines(topic(spark, data_dir, "log_chunks"))


def log_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the tailed log lines."""
    lines = tailed_lines(spark, data_dir)
    return aggregates.word_count(lines.select(F.explode(space_tokens(F.col("line"))).alias("word")))


def component_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, errors and stack traces of each service component by minute."""
    return log_entries.component_health(logs.complete_lines(topic(spark, data_dir, "log_chunks")))


def topics_once(spark: SparkSession, data_dir: str,
                topics: str = "activity_log,word_lines") -> DataFrame:
    """Records of several topics (comma-separated table names), each delivered once."""
    parts = []
    for name in [t.strip() for t in topics.split(",") if t.strip()]:
        raw = topic(spark, data_dir, name)
        value = "payload" if "payload" in raw.columns else "line"
        parts.append(distinct_records(raw.select(
            F.lit(name).alias("topic"), "kafka_partition", "kafka_offset", "arrival_ts",
            F.col(value).alias("value"))))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- SQL stating each result (DuckDB)
# Whole files are assembled and cut in one pass here; fine for checking small inputs.

_FILE_PIECES = r"""
SELECT file_name, i AS piece_no, piece,
       CAST(sum(strlen(piece)) OVER (PARTITION BY file_name ORDER BY i
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS end_offset,
       regexp_matches(piece, '[\r\n]$') AS terminated,
       regexp_matches(piece, '\r$') AND i = max(i) OVER (PARTITION BY file_name) AS open
FROM (SELECT file_name, pieces[i] AS piece, i
      FROM (SELECT file_name, pieces, unnest(range(1, len(pieces) + 1)) AS i
            FROM (SELECT file_name,
                         regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+$') AS pieces
                  FROM (SELECT file_name,
                               decode(unhex(string_agg(hex(data), '' ORDER BY chunk_no))) AS content
                        FROM (SELECT DISTINCT file_name, chunk_no, data FROM log_chunks)
                        GROUP BY file_name))))"""

_FILE_LINES = rf"""
SELECT file_name, piece_no AS line_no, end_offset, terminated, open,
       regexp_replace(piece, '(\r\n|\r|\n)$', '') AS line
FROM ({_FILE_PIECES})"""

TAILED_LINES_SQL = rf"""
SELECT regexp_replace(file_name, '\.[^.]*$', '') AS source_id, end_offset AS "offset", line
FROM ({_FILE_LINES}) WHERE terminated AND NOT open AND regexp_matches(line, '[^\s]')"""

LANDED_LINES_SQL = f"""
SELECT file_name, line_no, line FROM ({_FILE_LINES}) WHERE terminated OR line <> ''"""

LOG_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM ({tokens_sql("SELECT 0 AS kafka_partition, 0 AS kafka_offset, NULL AS arrival_ts, line "
                  "FROM (" + TAILED_LINES_SQL + ")")})
GROUP BY word"""

COMPONENT_HEALTH_SQL = rf"""
WITH lines AS (
    SELECT file_name, end_offset, string_split(line, ' ') AS f
    FROM ({_FILE_LINES}) WHERE terminated AND NOT open AND regexp_matches(line, '[^\s]')),
entries AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}Z')
                    AND f[2] <> '' AND f[3] <> '' THEN TRY_CAST(rtrim(f[1], 'Z') AS TIMESTAMP) END AS started
    FROM lines),
numbered AS (
    SELECT *, count(started) OVER (PARTITION BY file_name ORDER BY end_offset ROWS UNBOUNDED PRECEDING) AS entry FROM entries),
whole AS (
    SELECT any_value(f[3]) FILTER (WHERE started IS NOT NULL) AS component, any_value(f[2]) FILTER (WHERE started IS NOT NULL) AS level,
           max(started) AS started, count(*) - 1 AS more
    FROM numbered WHERE entry > 0 GROUP BY file_name, entry)
SELECT component, date_trunc('minute', started) AS minute, count(*) AS entries, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE more > 0) AS traces, CAST(sum(more) AS BIGINT) AS trace_lines
FROM whole GROUP BY ALL"""

TOPICS_ONCE_SQL = """
SELECT DISTINCT 'activity_log' AS topic, kafka_partition, kafka_offset, arrival_ts, line AS value
FROM activity_log
UNION ALL
SELECT DISTINCT 'word_lines' AS topic, kafka_partition, kafka_offset, arrival_ts, line AS value
FROM word_lines"""
