"""ISO weekday number and Spanish weekday name of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetflow.config import WEEKDAY_NAMES


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday; null stays null."""
    return (F.weekday(d) + F.lit(1)).cast("int")


def weekday_name(iso_dow: Column) -> Column:
    """Spanish name of an ISO weekday number; null outside 1..7."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), iso_dow - F.lit(1))
