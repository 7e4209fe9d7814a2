"""Excel day fractions to HH:MM:SS text, and the hour-based dispensing features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetflow.functions.numbers import coerce_numeric

# Hours below this many seconds fit a long; beyond it they are written as a decimal.
_LONG_SECONDS = 3.0e22


def normalize_time(c: Column, rounding: str = "floor") -> Column:
    """Excel day fraction text to 'H:MM:SS' text, with hours not wrapped at midnight.

    ``s = (x * 24) * 3600`` in binary64; with ``rounding="floor"`` the parts are
    truncated, so some whole seconds land one second early (the default, which
    keeps published times stable). ``rounding="nearest"`` rounds ``s`` half away from zero
    first, which recovers every whole second. Non-numeric or non-finite text is null.
    """
    return _clock(_seconds(c, rounding))


def normalize_times(texts: Column, rounding: str = "floor") -> Column:
    """``normalize_time`` of every text of an array."""
    return F.transform(F.transform(texts, lambda c: _seconds(c, rounding)), lambda s: _clock(s))


def _seconds(c: Column, rounding: str) -> Column:
    """Seconds of an Excel day fraction."""
    s = (coerce_numeric(c) * F.lit(24.0)) * F.lit(3600.0)
    if rounding == "nearest":
        return F.round(s, 0)
    if rounding != "floor":
        raise ValueError(f"rounding must be 'floor' or 'nearest', not {rounding!r}")
    return s


def _two_digits(n: Column) -> Column:
    """A whole number as text, with a leading zero below ten."""
    text = n.cast("string")
    return F.when(n.between(0, 9), F.concat(F.lit("0"), text)).otherwise(text)


def _clock(s: Column) -> Column:
    """Seconds as 'H:MM:SS' text."""
    finite = F.abs(s) < F.lit(float("inf"))  # NaN counts as greater than infinity
    h = F.floor(s / F.lit(3600.0))
    m = F.pmod(s, F.lit(3600.0))
    mi, se = (F.lpad(F.floor(x).cast("string"), 2, "0") for x in (m / F.lit(60.0), F.pmod(m, F.lit(60.0))))
    hours = F.when(F.abs(s) < F.lit(_LONG_SECONDS), _two_digits(h)).otherwise(
        (s / F.lit(3600.0)).try_cast("decimal(38,0)").cast("string"))
    return F.when(finite, F.concat(hours, F.lit(":"), mi, F.lit(":"), se))


def hour_of(t: Column) -> Column:
    """The integer before the first ':' of a time text."""
    return F.substring_index(t, ":", 1).try_cast("int")


def after_hours_flag(hour: Column, from_hour: int = 17) -> Column:
    """'SI' when the hour is at least ``from_hour``, otherwise 'NO' (also for a missing hour)."""
    return F.when(hour >= F.lit(from_hour), F.lit("SI")).otherwise(F.lit("NO"))


def hour_band(hour: Column) -> Column:
    """Hour band label such as '08:00-08:59'; null when the hour is null."""
    return F.when(hour.isNotNull(), F.concat(_two_digits(hour), F.lit(":00-"), _two_digits(hour), F.lit(":59")))


NA_TIME = "NA:NA:NA"
NA_BAND = "NA:00-NA:59"
