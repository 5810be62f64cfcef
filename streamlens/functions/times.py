"""Times cut into equal spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_start(time: Column, seconds: int) -> Column:
    """The start of the span of ``seconds`` that holds ``time``, counted in UTC whatever the session's time zone."""
    at = F.unix_micros(time)
    return F.timestamp_micros(at - F.pmod(at, F.lit(seconds * 1_000_000)))
