"""Newline-delimited text files dropped into a landing folder, read as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      streaming: bool = True) -> DataFrame:
    """Lines of the files in ``folder``: ``file_name, line``.

    The file source records every file it has read in the query checkpoint, so each file is picked
    up once as it lands.  Lines end at ``\\n``, ``\\r\\n`` or ``\\r`` and keep their white space;
    blank lines are kept.  ``streaming=False`` reads the folder once as a batch.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.format("text").load(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("line"))
