"""Strict integer parsing, as Java's ``Integer.parseInt`` / ``Long.parseLong`` accept input.

Spark's cast trims white space and accepts decimals such as ``"5.0"``; the parsers here must reject
those.  A value parses when the whole text is an optional sign followed by ASCII digits and the
number fits the target type; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, anchored at both ends of the text (\z, not $,
# so a trailing line break does not slip through).
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """``text`` as a 32-bit integer, or null when it is not a plain in-range integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it is not a plain in-range integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))
