"""Intermediate tables and files in the folder that every executor shares.

Each call uses a new folder, so a repeated or a parallel run never meets another run's files.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from streamlens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet created, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored_in(df: DataFrame, name: str) -> str:
    """Write a table to a new folder, and give its path."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor."""
    return df.sparkSession.read.schema(df.schema).parquet(stored_in(df, name))


def spread(files: DataFrame) -> DataFrame:
    """A list of files dealt out over as many tasks; left to itself, so small a table ends up in a single one."""
    return files.repartition(max(1, files.count()))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path; creates the folder."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path


def open_input(uri: str):
    """A seekable file object for a file given as a URI or an absolute path."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def read_documents_in_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a thousand at a time, so a batch of whole documents stays small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
