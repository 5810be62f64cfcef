"""Jobs over text lines and tallies: tokens, word and line counts, grouped sums, changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import space_tokens
from streamlens.operators import aggregates, changelog, records
from streamlens.plans.common import arrival_buckets, topic
from streamlens.plans.sqltext import parsed_pair_sql, records_sql, tokens_sql

WORD_COUNT_HASH = "world_count"


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every line."""
    return records.tokenize_words(topic(spark, data_dir, "word_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token."""
    return aggregates.word_count(tokens(spark, data_dir))


def word_count_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash world_count: one field per word, value its total as text."""
    return word_count(spark, data_dir).select(
        F.lit(WORD_COUNT_HASH).alias("hash_key"), F.col("word").alias("field"),
        F.col("count").cast("string").alias("value"))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each whole line occurs."""
    lines = records.distinct_records(
        topic(spark, data_dir, "word_lines").select("kafka_partition", "kafka_offset", "line"))
    return aggregates.line_count(lines)


def keyed_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the running count of its whole line."""
    raw = topic(spark, data_dir, "word_lines")
    lines = raw.where(F.col("line").isNotNull())
    out = changelog.running_count(lines, arrival_buckets(raw), key="line", out="count")
    return out.select("kafka_partition", "kafka_offset", "line", "count")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every token, the running count of its word."""
    raw = topic(spark, data_dir, "word_lines")
    words = space_tokens(F.col("line"))
    toks = raw.select("arrival_ts", "kafka_partition", "kafka_offset", F.posexplode(words).alias("pos", "word"))
    out = changelog.running_count(toks, arrival_buckets(raw, rows_each=F.array_size(words)), key="word", out="count",
                                  order_extra=["pos"])
    return out.select("kafka_partition", "kafka_offset", "pos", "word", "count")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's ten words that rose most over the hour before."""
    lines = records.distinct_records(topic(spark, data_dir, "word_lines").select("kafka_partition", "kafka_offset", "arrival_ts", "line"))
    toks = lines.select("arrival_ts", F.explode(space_tokens(F.col("line"))).alias("word"))
    return aggregates.rising_words(toks.where("word <> ''"))


def tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``word cnt`` tallies."""
    return records.parse_tally(topic(spark, data_dir, "tally_lines"))


def tally_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of counts per word."""
    return aggregates.group_sum(tallies(spark, data_dir), "word", "cnt", "counts")


def tally_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-word sum as a retract changelog, in arrival order."""
    raw = topic(spark, data_dir, "tally_lines")
    t = records.parse_tally(raw, dedupe=False)
    return changelog.retract_changelog(t, arrival_buckets(raw), "word", "cnt", "counts")


def tally_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additions of the per-word changelog: the new sum after each change."""
    raw = topic(spark, data_dir, "tally_lines")
    t = records.parse_tally(raw, dedupe=False)
    return changelog.upserts(t, arrival_buckets(raw), "word", "cnt", "counts")


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

_LINES = records_sql("word_lines")
_ARRIVAL = "arrival_ts, kafka_partition, kafka_offset"

TOKENS_SQL = f"SELECT kafka_partition, kafka_offset, pos, word FROM ({tokens_sql(_LINES)})"

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({tokens_sql(_LINES)}) GROUP BY word"

WORD_COUNT_HASH_SQL = f"""
SELECT 'world_count' AS hash_key, word AS field, CAST(count(*) AS VARCHAR) AS value
FROM ({tokens_sql(_LINES)}) GROUP BY word"""

LINE_COUNT_SQL = f"""
SELECT line, count(*) AS count FROM ({_LINES}) WHERE line IS NOT NULL GROUP BY line"""

KEYED_LINE_COUNT_SQL = f"""
SELECT kafka_partition, kafka_offset, line,
       row_number() OVER (PARTITION BY line ORDER BY {_ARRIVAL}) AS count
FROM ({_LINES}) WHERE line IS NOT NULL"""

STREAM_WORD_COUNT_SQL = f"""
SELECT kafka_partition, kafka_offset, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY {_ARRIVAL}, pos) AS count
FROM ({tokens_sql(_LINES)})"""

TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT word, epoch_us(arrival_ts) // 3600000000 AS h, count(*) AS n
           FROM ({tokens_sql(_LINES)}) WHERE word <> '' GROUP BY ALL)
SELECT make_timestamp(h * 3600000000) AS hour, rank::INTEGER AS rank, word, n AS count, rise
FROM (SELECT c.*, c.n - coalesce(b.n, 0) AS rise, row_number() OVER (PARTITION BY c.h ORDER BY c.n - coalesce(b.n, 0) DESC, c.word) AS rank
      FROM c LEFT JOIN c b ON b.word = c.word AND b.h = c.h - 1)
WHERE rise > 0 AND rank <= 10"""

TALLIES_SQL = parsed_pair_sql("tally_lines", " ", "word", "cnt")

TALLY_GROUP_SUM_SQL = f"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS counts FROM ({TALLIES_SQL}) GROUP BY word"""

_TALLY_STEPS = f"""
SELECT *, CAST(sum(cnt) OVER w AS BIGINT) AS total, row_number() OVER w AS n
FROM ({TALLIES_SQL})
WINDOW w AS (PARTITION BY word ORDER BY {_ARRIVAL}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TALLY_CHANGELOG_SQL = f"""
SELECT kafka_partition, kafka_offset, true AS is_add, word, total AS counts
FROM ({_TALLY_STEPS}) WHERE n = 1 OR cnt <> 0
UNION ALL
SELECT kafka_partition, kafka_offset, false AS is_add, word, total - cnt AS counts
FROM ({_TALLY_STEPS}) WHERE n > 1 AND cnt <> 0"""

TALLY_UPSERTS_SQL = f"""
SELECT kafka_partition, kafka_offset, word, total AS counts
FROM ({_TALLY_STEPS}) WHERE n = 1 OR cnt <> 0"""
