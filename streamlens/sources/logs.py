"""Lines of text log files that grow by appended writes.

Input rows are writes: ``file_name, chunk_no, written_ts, data`` (bytes), where a file is its
writes in ``chunk_no`` order.  Writes cut anywhere - inside a line, inside a ``\\r\\n`` pair or a
multi-byte UTF-8 character - so lines are found on bytes and decoded per line, never per write.

Nothing is assembled per file: each write is decoded byte-for-char (ISO-8859-1, a bijection), cut
after every terminator (``\\n``, ``\\r\\n`` or a lone ``\\r``) with a built-in split, and only the
fragments that cross a write boundary (at most two per write) are grouped and stitched.  Byte
offsets and line numbers come from per-file prefix sums over write metadata, a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import non_blank

# Cut after \n, and after \r unless \n follows: every piece keeps its own terminator.
_CUT = "(?<=\\n)|(?<=\\r)(?!\\n)"
_TERMINATOR = "(?:\\r\\n|\\r|\\n)\\z"


def distinct_writes(chunks: DataFrame) -> DataFrame:
    """One row per write: repeated ``(file_name, chunk_no)`` rows (identical copies) collapse.

    Partitioned by ``(file_name, chunk_no)`` first, so the de-duplication and the later joins with
    per-write metadata share one exchange of the data.
    """
    return chunks.repartition("file_name", "chunk_no").distinct()


def assemble_lines(chunks: DataFrame) -> DataFrame:
    """All lines of all files: ``file_name, line_no, end_offset, terminated, open, line``.

    ``end_offset`` is the byte just after the line's terminator (for the unterminated last line,
    the end of the file).  ``terminated`` is false only for a last line still being written.  ``open``
    marks a line whose ``\\r`` is the file's last byte: a ``\\n`` may still follow.
    """
    writes = distinct_writes(chunks).select(
        "file_name", "chunk_no",
        F.decode("data", "ISO-8859-1").alias("_s"),
        F.octet_length("data").cast("bigint").alias("_len")).where(F.col("_len") > 0)

    by_file = Window.partitionBy("file_name").orderBy("chunk_no")
    backwards = Window.partitionBy("file_name").orderBy(F.col("chunk_no").desc())
    # Only lengths and edge characters are gathered by file, never the text.
    edges = writes.select("file_name", "chunk_no", "_len", F.substring("_s", 1, 1).alias("_first"),
                          F.substring("_s", -1, 1).alias("_last"))
    meta = edges.select(
        "file_name", "chunk_no", "_len",
        F.coalesce(F.sum("_len").over(by_file.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.coalesce((F.col("_last") == "\r") & (F.lead("_first").over(by_file) == "\n"),
                   F.lit(False)).alias("_cr_open"),
        F.sum("_len").over(Window.partitionBy("file_name")).alias("_size"))

    pieces = (writes.join(meta.drop("_len"), ["file_name", "chunk_no"])
              .select("file_name", "chunk_no", "_start", "_len", "_cr_open", "_size",
                      F.posexplode(F.split("_s", _CUT, -1)).alias("pos", "piece")))
    in_write = Window.partitionBy("file_name", "chunk_no").orderBy("pos")
    pieces = pieces.withColumn("_local_end", F.sum(F.length("piece")).over(in_write))
    ends_cr_open = F.col("_cr_open") & (F.col("_local_end") == F.col("_len"))
    pieces = pieces.select(
        "file_name", "chunk_no", "pos", "piece",
        (F.col("_start") + F.col("_local_end")).alias("end_offset"),
        (F.col("piece").rlike("[\\r\\n]\\z") & ~ends_cr_open).alias("terminated"),
        (F.col("piece").endswith("\r") & (F.col("_start") + F.col("_local_end") == F.col("_size"))).alias("open"))

    per_write = pieces.groupBy("file_name", "chunk_no").agg(
        F.min(F.when(F.col("terminated"), F.col("end_offset"))).alias("_first_end"),
        F.count(F.when(F.col("terminated"), 1)).alias("_n_term"))
    per_write = per_write.select(
        "file_name", "chunk_no",
        F.min("_first_end").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_end"),
        F.coalesce(F.sum("_n_term").over(by_file.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_terms_before"),
        F.sum("_n_term").over(Window.partitionBy("file_name")).alias("_terms_total"),
        F.max("chunk_no").over(Window.partitionBy("file_name")).alias("_last_chunk"))

    tagged = pieces.join(per_write, ["file_name", "chunk_no"])
    # A terminated piece that is not first in its write is a whole line by itself.
    whole = tagged.where(F.col("terminated") & (F.col("pos") > 0)).select(
        "file_name", (F.col("_terms_before") + F.col("pos") + 1).alias("line_no"),
        "end_offset", F.lit(True).alias("terminated"), "open", F.col("piece").alias("_text"))
    # The first piece of a write and unterminated pieces are stitched per line end.
    frag = tagged.where((F.col("terminated") & (F.col("pos") == 0))
                        | (~F.col("terminated") & (F.col("piece") != "")))
    frag = frag.select(
        "file_name", "chunk_no", "piece", "terminated", "open",
        F.when(F.col("terminated"), F.col("end_offset")).otherwise(F.col("_next_end"))
        .alias("_line_end"),
        F.when(F.col("terminated"), F.col("_terms_before") + 1)
        .otherwise(F.col("_terms_total") + 1).alias("_line_no"),
        (F.col("end_offset") - F.length("piece")).alias("_piece_start"))
    stitched = (frag.groupBy("file_name", "_line_end")
                .agg(F.array_sort(F.collect_list(F.struct("_piece_start", "piece"))).alias("_parts"),
                     F.max(F.col("terminated").cast("int")).alias("_t"),
                     F.max("open").alias("open"), F.min("_line_no").alias("line_no"),
                     F.max(F.col("_piece_start") + F.length("piece")).alias("_tail_end")))
    stitched = stitched.select(
        "file_name", "line_no",
        F.coalesce(F.col("_line_end"), F.col("_tail_end")).alias("end_offset"),
        (F.col("_t") == 1).alias("terminated"), "open",
        F.array_join(F.transform("_parts", lambda p: p["piece"]), "").alias("_text"))
    lines = whole.unionByName(stitched)
    return lines.select(
        "file_name", "line_no", "end_offset", "terminated", "open",
        F.decode(F.encode(F.regexp_replace("_text", _TERMINATOR, ""), "ISO-8859-1"), "UTF-8")
        .alias("line"))


def source_id(file_name_col: str = "file_name"):
    """The file name without its final extension (``node0003.log`` gives ``node0003``)."""
    return F.regexp_replace(F.col(file_name_col), "\\.[^.]*\\z", "")


def complete_lines(chunks: DataFrame) -> DataFrame:
    """The lines of ``tail_lines`` with the whole ``file_name``."""
    lines = assemble_lines(chunks)
    return (lines.where(F.col("terminated") & ~F.col("open") & non_blank(F.col("line")))
            .select("file_name", F.col("end_offset").alias("offset"), "line"))


def tail_lines(chunks: DataFrame) -> DataFrame:
    """Lines a tailing reader emits: ``source_id, offset, line``.

    Blank lines (empty or only white space) are dropped.  A last line is held back until its
    terminator arrives, and after a ``\\r`` until the next byte shows whether a ``\\n`` belongs to it;
    ``offset`` is the byte just after the terminator.
    """
    return complete_lines(chunks).select(source_id().alias("source_id"), "offset", "line")


def file_lines(chunks: DataFrame) -> DataFrame:
    """Lines of finished files: ``file_name, line_no, line`` (blank lines kept; a last piece
    without terminator is a line when it is not empty)."""
    lines = assemble_lines(chunks)
    return (lines.where(F.col("terminated") | (F.col("line") != ""))
            .select("file_name", "line_no", "line"))
