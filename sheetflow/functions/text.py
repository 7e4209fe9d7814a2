"""Text cleaning expressions: cell trimming, matching keys and white-space squashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetflow.config import ACCENTED, UNACCENTED

_OUTER_UNICODE_SPACE = r"(?U)^\s+|\s+$"
_INNER_UNICODE_SPACE = r"(?U)\s+"


def trim_cell(c: Column) -> Column:
    """A spreadsheet cell as read: spaces and tabs trimmed, empty text as null."""
    return F.nullif(F.btrim(c, F.lit(" \t")), F.lit(""))


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space, tab, newline)."""
    return F.regexp_replace(c, _OUTER_UNICODE_SPACE, "")


def normalize_key(c: Column) -> Column:
    """Matching key of an article or branch name: outer white space removed, upper case.

    Accents and inner spacing are kept, so spelling variants stay distinct.
    """
    return F.upper(strip_unicode_space(c))


def squish(c: Column) -> Column:
    """Trim outer Unicode white space and collapse every inner run into one space."""
    return F.regexp_replace(strip_unicode_space(c), _INNER_UNICODE_SPACE, " ")


def fold_accents(c: Column) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(c, ACCENTED, UNACCENTED)


def patient_id(c: Column) -> Column:
    """Patient identifier from a RUT: '.', '-' and spaces removed, upper case."""
    return F.upper(F.regexp_replace(c, r"[.\- ]", ""))


def patient_key(c: Column) -> Column:
    """A RUT without '.', '-' and Unicode white space, in upper case; null when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, r"(?U)[.\-\s]", "")), F.lit(""))


def is_blank_row(cells: Column) -> Column:
    """True when no cell of the row holds text after trimming spaces and tabs.

    The search ends at the first cell with text, in most rows the first of all.
    """
    return ~F.coalesce(F.exists(cells, lambda c: trim_cell(c).isNotNull()), F.lit(False))
