"""Column expressions shared by the parsers and jobs."""

from streamlens.functions.text import java_split, space_tokens, non_blank
from streamlens.functions.numbers import strict_int, strict_long, INT_PATTERN
from streamlens.functions.times import span_start

__all__ = ["java_split", "space_tokens", "non_blank", "strict_int", "strict_long", "INT_PATTERN", "span_start"]
