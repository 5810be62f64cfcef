"""String splitting with the semantics of Java's ``String.split(sep)``.

Java's split keeps leading and inner empty fields and drops trailing ones; a non-empty string made
only of separators gives no fields, while the empty string gives one empty field.  Spark's ``split``
keeps every field, so trailing separators are stripped first.  Everything here is a built-in
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(line: Column, sep: str = ",") -> Column:
    """Fields of ``line`` split at every ``sep`` (one character); null stays null.

    ``"a,,b,,"`` gives ``["a", "", "b"]``, ``""`` gives ``[""]`` and ``",,"`` gives ``[]``.  No quoting
    and no trimming: spaces and carriage returns stay part of their field.  Trailing separators are
    cut with ``rtrim`` and the split itself is a plain one-character split (no regular expression
    work), so the parse costs about as much as reading the column.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    stripped = F.rtrim(line, F.lit(sep))
    pattern = sep if sep not in ".$|()[]{}^?*+\\" else "\\" + sep
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def space_tokens(line: Column) -> Column:
    """Words of a text line split at single U+0020 spaces, as Java's ``split(" ")`` cuts them.

    Tabs and other white space stay inside tokens; ``" a  B "`` gives ``["", "a", "", "B"]``.
    """
    return java_split(line, " ")


def non_blank(text: Column) -> Column:
    """True when ``text`` holds a character that is not white space (Java's definition)."""
    return text.rlike("\\P{javaWhitespace}")
