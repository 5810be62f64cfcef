"""Entries of service logs: a first line ``time level component ...`` and the lines that continue it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions import span_start
from streamlens.operators.ordered import Scan, ordered_scan

ENTRY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
PIECE = 64 << 20  # bytes of a log file that one task reads in order


def component_health(lines: DataFrame) -> DataFrame:
    """Per component and UTC minute: ``entries``, ``errors``, entries with a stack trace (``traces``) and their ``trace_lines``.

    ``lines`` has ``file_name, offset, line``.  A line that starts no entry continues the latest one
    before it in its file; before a file's first entry it counts nowhere.  A large file is read in
    pieces, each of which starts from the last entry of the pieces before it.
    """
    field = lambda n: F.get(F.split("line", " ", 4), n)
    time = F.when(field(0).rlike(ENTRY_TIME), field(0).try_cast("timestamp"))
    entry = F.when(time.isNotNull() & (field(1) != "") & (field(2) != ""),
                   F.struct(field(2).alias("component"), span_start(time, 60).alias("minute"), (field(1) == "ERROR").alias("is_error")))
    rows = lines.select("file_name", "offset", entry.alias("entry"))
    scanned = ordered_scan(rows, ["file_name"], [F.col("offset")], F.floor(F.col("offset") / PIECE),
                           [Scan("latest", "last", F.col("entry")),
                            Scan("before", "max_before", F.struct("offset", F.col("entry").isNotNull().alias("is_entry")))])
    continues = F.col("entry").isNull()
    return (scanned.where("latest is not null").groupBy("latest.component", "latest.minute")
            .agg(F.count("entry").alias("entries"), F.count_if("entry.is_error").alias("errors"),
                 F.count_if(continues & F.col("before.is_entry")).alias("traces"), F.count_if(continues).alias("trace_lines")))
