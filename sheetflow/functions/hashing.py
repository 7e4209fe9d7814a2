"""Order-sensitive fingerprints built from per-row XXH64 values combined by XOR."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "\u001f"  # unit separator between payload fields
NULL_MARK = "\u001e"  # record separator standing for a null value


def payload(*parts: Column) -> Column:
    """Join text parts with the unit separator, writing null as the record separator."""
    return F.concat_ws(FIELD_SEP, *[F.coalesce(p.cast("string"), F.lit(NULL_MARK)) for p in parts])


def row_hash(p: Column) -> Column:
    """XXH64 (seed 42) of the payload's UTF-8 bytes, as a signed 64-bit integer."""
    return F.xxhash64(p)


def fold_hashes(h: Column) -> Column:
    """Aggregate: XOR of row hashes printed as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(F.bit_xor(h)), 16, "0"))


def double_text(c: Column) -> Column:
    """A double as text with exactly six fraction digits (1.0 as '1.000000'); from 1e32 on, as Spark prints it."""
    whole = (F.abs(c) < F.lit(1e15)) & (F.floor(c) == c)
    # Most numbers are whole, and a long is printed much faster than a decimal.
    return F.when(whole, F.concat(c.try_cast("long").cast("string"), F.lit(".000000"))).otherwise(
        F.coalesce(c.try_cast("decimal(38,6)").cast("string"), c.cast("string")))


def content_digest(values: list[tuple[Column, str]]) -> Column:
    """SHA-256 of typed values, given as (column, type name); null when every value is null.

    Each value is written with its length, so no text can pass for two.
    """
    if not values:
        return F.lit(None).cast("binary")
    # Adding zero turns -0.0, which equals 0.0, into it.
    texts = [(c + F.lit(0.0) if kind == "double" else c).cast("string") for c, kind in values]
    marked = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.when(F.coalesce(*texts).isNotNull(), F.unhex(F.sha2(F.concat(*marked), 256)))
