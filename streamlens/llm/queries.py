"""Corpus jobs over the tables `documents`, `labels`, `embeddings` and `pages` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (attribution, language, mixing, packing, quality, revisions, simhash, spherical, term_search, token_alignment, token_files,
                            vector_search, warc)
from streamlens.llm.storage import new_folder, read_documents_in_small_batches

END_ID = 2  # closes each document
WINDOW = 4096
SECTION = r"\n|[^\n]{255}(?:\n|.)"  # a line or 256 characters of one
LABELLED = 200_000  # good documents, at most, from which the target model is learnt
MIX = {"weights": [3, 1, 2], "share": 1.5, "epochs": 2, "seed": 17}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    read_documents_in_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with `of_target`: whether a document is in a bounded sample of those labelled good."""
    good = (labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
            .orderBy(F.xxhash64("good_id")).limit(LABELLED))
    return docs.join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left").withColumn("of_target", F.col("good_id").isNotNull())


def with_quality(docs: DataFrame, labels: DataFrame, lost: float | None = None) -> DataFrame:
    """Importance resampling of `docs` towards the documents labelled good; adds its columns."""
    ratios = quality.fit_importance(good_documents(docs, labels), "text", F.col("of_target"))
    share = labels.agg(F.avg("quality")).first()[0]
    return quality.resample(docs, "doc_id", "text", ratios, 1.0 if share is None else share, seed=17, lost=lost)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a draw towards good text keeps: (doc_id, log_weight, good_chance, kept)."""
    scored = with_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", "log_weight", "good_chance", "kept")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, long lines in blocks of fixed length, from one encoding of the whole document.

    A token that a block's end cuts counts for the block in which it begins.
    """
    return attribution.section_tokens(table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file(), end=SECTION)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document over 4-word shingles, and its group of near-duplicates within 4 bits."""
    found = simhash.simhash_components(table(spark, data_dir, "documents"), "doc_id", "text", width=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file(), WINDOW, END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and which one stands for each group."""
    found = spherical.vector_components(table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(table(spark, data_dir, "documents"), "doc_id", "text", "source", **MIX)


def document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a version whose second half comes from the next document."""
    return revisions.edited_versions(table(spark, data_dir, "documents"), "doc_id", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back and report each page's payload."""
    archives = warc.write_archives(table(spark, data_dir, "pages"), "page_id", "url", "html", new_folder(spark, "warc"))
    read = warc.read_pages(archives)
    size = F.coalesce(F.octet_length("payload"), "http_length").cast("long")
    digest = F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1))
    return read.select(warc.named_page(F.col("record_id")).alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"),
                       F.col("type").alias("record_type"), warc.named_page(F.col("refers_to")).alias("refers_to"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to token files, read the files back and report each document."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file(),
                                          new_folder(spark, "tokens"), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from the language models, to measure them."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from models that never saw a fifth of them."""
    docs = table(spark, data_dir, "documents")
    models = language.fit_languages(docs.where(~held_out()), "text", "lang")
    found = language.with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), "text", models, "is")
    return found.select("doc_id", "held_out", F.col("is.lang").alias("lang_pred"), F.col("is.score").alias("score"), F.col("is.nats").alias("nats"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document, and how common its linked pairs are."""
    aligned = token_alignment.align_tokens(table(spark, data_dir, "documents"), "doc_id", "text",
                                           tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth one, over components in 256ths."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = table(spark, data_dir, "embeddings").where(sound).select("vec_id", steps.alias("steps"))
    found = vector_search.top_products(rows, rows.where("vec_id % 50 = 0"), "vec_id", "steps", 5)
    return found.withColumnRenamed("product", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return term_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), "doc_id", "text", "item_id", "text", 10)
