"""Lenient number parsing: text that does not spell a plain decimal number is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one '.', optional exponent; outer white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def coerce_numeric(c: Column) -> Column:
    """Read text as a double; decimal commas, grouping, words and empty text give null. The cast ignores outer white space."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
