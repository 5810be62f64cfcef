"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table; `run` writes it to the shared folder
before the next stage reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import language, mixing, packing, queries, simhash
from streamlens.llm.storage import stored

LOST = 1e-4  # probability that the draw leaves out a document as likely good as not


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a draw towards good text leaves out; it is wide enough to keep the good ones."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))  # columns of any name come through unchanged
    return queries.with_quality(whole, queries.table(spark, data_dir, "labels"), LOST).where("kept").select("row.*")


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language; unlabelled ones get the language found.

    If no document has a label, no language is known, and only those without a letter are dropped.
    """
    models = language.fit_languages(docs, "text", "lang")
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = stored(language.with_language(docs, "text", models, "__is"), "languages")
    known = found.where(language.accepted(F.col("__is"), language.calibrate(found, "text", "lang", "__is")))
    return known.withColumn("lang", F.coalesce("lang", "__is.lang")).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: of the lowest id, null last, and any one of those that share it."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = simhash.simhash_components(rows.withColumn("__order", order), "__order", "text", width=4, max_bits=4)
    first = groups.select(F.col("component_id.row").alias("__row")).distinct()
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares.

    Id and text together tell documents apart, so those with a null or repeated id are drawn one by one.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    return mixing.repeated(keyed, "__key", mixing.mix(keyed, "__key", "text", "source", **queries.MIX)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids."""
    return packing.pack(docs, "doc_id", "text", queries.tokenizer_file(), queries.WINDOW, queries.END_ID)


STAGES = [
    ("quality", keep_good),
    ("language", keep_readable),
    ("near_duplicates", keep_distinct),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` of a data folder."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
