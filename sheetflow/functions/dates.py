"""Day-month-year date parsing with flexible separators, as found in spreadsheet exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and three-letter abbreviations accepted in place of a month number.
MONTH_WORD = r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec|january|february|march|april|june|july|august|september|october|november|december)"

_DMY_NUMERIC = r"^\d{1,2}-\d{1,2}-\d{4}$"
_DMY_WORD = r"(?i)^\d{1,2}-" + MONTH_WORD + r"-\d{4}$"
EXCEL_EPOCH = "1899-12-30"


def _canonical_dmy(c: Column) -> Column:
    """Rewrite text towards d-m-yyyy: unify separators, split bare digits, widen 2-digit years.

    Text that already is d-m-yyyy, as most is, skips the rewriting.
    """
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    t = F.regexp_replace(t, r"[-/. ]+", "-")
    t = F.regexp_replace(t, r"^(\d{2})(\d{2})(\d{2}|\d{4})$", "$1-$2-$3")
    t = F.regexp_replace(t, r"-(69|[7-9]\d)$", "-19$1")
    return F.when(c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}\z"), c).otherwise(F.regexp_replace(t, r"-(\d{2})$", "-20$1"))


def _by_pattern(t: Column) -> Column:
    """The date of a d-m-yyyy text."""
    return F.try_to_date(t, "d-M-yyyy")


def _reordered(t: Column) -> Column:
    """``_by_pattern`` by a cast of the text as yyyy-m-d, which is faster but names ``t`` three times."""
    day_month = F.substring_index(t, "-", 2)
    year, month, day = F.substring_index(t, "-", -1), F.substring_index(day_month, "-", -1), F.substring_index(day_month, "-", 1)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def _parse_dmy(t: Column, numeric: Callable[[Column], Column] = _by_pattern) -> Column:
    """The date of a text rewritten by ``_canonical_dmy``."""
    return F.coalesce(
        F.when(t.rlike(_DMY_NUMERIC), numeric(t)),
        F.when(t.rlike(_DMY_WORD), F.coalesce(F.try_to_date(t, "d-MMM-yyyy"), F.try_to_date(t, "d-MMMM-yyyy"))),
    )


def _from_serial(c: Column) -> Column:
    """The date of an Excel day serial."""
    serial = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(serial.rlike(r"^\d{1,5}$"), F.date_add(F.lit(EXCEL_EPOCH).cast("date"), serial.cast("int")))


def normalize_date(c: Column, excel_serials: bool = False) -> Column:
    """Parse day-month-year text; anything that is not a real calendar date is null.

    Separators '-', '/', '.' and spaces are interchangeable, ddmmyy and ddmmyyyy
    digits are split, two-digit years 69-99 mean 19xx and 00-68 mean 20xx, and the
    month may be an English name or abbreviation. With ``excel_serials`` a whole
    number of one to five digits that is not otherwise a date counts days from
    1899-12-30.
    """
    parsed = _parse_dmy(_canonical_dmy(c))
    return F.coalesce(parsed, _from_serial(c)) if excel_serials else parsed


def normalize_dates(texts: Column, excel_serials: bool = False) -> Column:
    """``normalize_date`` of every text of an array."""
    parsed = F.transform(F.transform(texts, _canonical_dmy), lambda t: _parse_dmy(t, _reordered))
    return F.zip_with(parsed, texts, lambda d, c: F.coalesce(d, _from_serial(c))) if excel_serials else parsed


def parse_date_fixed(c: Column) -> Column:
    """Single-format fallback: the whole text must be d-m-yyyy joined by hyphens."""
    return F.when(c.rlike(_DMY_NUMERIC), F.try_to_date(c, "d-M-yyyy"))


def parse_period(c: Column) -> Column:
    """Split a 'dd-mm-yyyy al dd-mm-yyyy' period text into a struct of start and end dates."""
    m = r"^\s*(\S+)\s+al\s+(\S+)\s*$"
    start = parse_date_fixed(F.regexp_extract(c, m, 1))
    end = parse_date_fixed(F.regexp_extract(c, m, 2))
    ok = c.rlike(m) & start.isNotNull() & end.isNotNull()
    return F.struct(F.when(ok, start).alias("start"), F.when(ok, end).alias("end"))
