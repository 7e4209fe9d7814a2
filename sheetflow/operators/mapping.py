"""Article code mapping ("homologation") through the article dictionary.

The dictionary is keyed by the normalized article name; each key keeps the first
non-null code in dictionary order. Dispensing rows get their code by a left
join, broadcast when the de-duplicated dictionary is small enough (it normally
has a few thousand keys and does not grow with the dispensing data).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.config import UNMAPPED_LABEL
from sheetflow.functions.text import normalize_key, trim_cell
from sheetflow.sources.workbooks import size_checked_broadcast

log = logging.getLogger(__name__)


def load_dictionary(raw: DataFrame) -> DataFrame:
    """entry_row, articulo_original, codigo_iglobal: the first two value columns by position.

    Whatever their headers, the column after ``entry_row`` is the article name and
    the next one the code; both are trimmed of spaces and tabs, empty text is
    null, and codes stay text.
    """
    cols = [c for c in raw.columns if c != "entry_row"]
    if len(cols) < 2:
        raise ValueError("the article dictionary needs at least two value columns")
    out = raw.select(
        F.col("entry_row").cast("long").alias("entry_row"),
        trim_cell(F.col(f"`{cols[0]}`").cast("string")).alias("articulo_original"),
        trim_cell(F.col(f"`{cols[1]}`").cast("string")).alias("codigo_iglobal"),
    )
    return out


def dedup_dictionary(dictionary: DataFrame) -> DataFrame:
    """articulo_norm, codigo_iglobal: one row per key with its first non-null code by entry_row."""
    code = F.col("codigo_iglobal")
    return (
        dictionary.where(F.col("articulo_original").isNotNull())
        .withColumn("articulo_norm", normalize_key(F.col("articulo_original")))
        .groupBy("articulo_norm")
        .agg(F.min_by(code, F.when(code.isNotNull(), F.col("entry_row"))).alias("codigo_iglobal"))
    )


def dictionary_collapse_stats(dictionary: DataFrame) -> DataFrame:
    """n_rows, n_keys, n_collapsed: entries, distinct non-null keys and the difference."""
    key = F.when(F.col("articulo_original").isNotNull(), normalize_key(F.col("articulo_original")))
    out = dictionary.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")
    ).withColumn("n_collapsed", F.col("n_rows") - F.col("n_keys"))
    return out.select(F.col("n_rows").cast("long"), F.col("n_keys").cast("long"), F.col("n_collapsed").cast("long"))


def attach_codes(frame: DataFrame, dictionary: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Left-join ``codigo_iglobal`` onto ``frame`` by ``articulo_norm``; no row is gained or lost."""
    if "codigo_iglobal" in frame.columns:
        raise ValueError("the input already holds a codigo_iglobal column")
    dim = dictionary.select("articulo_norm", "codigo_iglobal").persist()
    n = dim.count()
    return frame.join(size_checked_broadcast(dim, n, max_broadcast_rows), "articulo_norm", "left")


def mapping_coverage(mapped: DataFrame) -> DataFrame:
    """n_rows, n_mapped, n_unmapped, pct_mapped over rows carrying codigo_iglobal."""
    out = mapped.agg(F.count(F.lit(1)).alias("n_rows"), F.count("codigo_iglobal").alias("n_mapped"))
    return out.select(
        F.col("n_rows").cast("long"),
        F.col("n_mapped").cast("long"),
        (F.col("n_rows") - F.col("n_mapped")).cast("long").alias("n_unmapped"),
        F.try_divide(F.col("n_mapped") * F.lit(100.0), F.col("n_rows")).alias("pct_mapped"),
    )


def label_unmapped(mapped: DataFrame, label: str = UNMAPPED_LABEL) -> DataFrame:
    """Replace a null code by a fixed label; apply after coverage has been measured."""
    return mapped.withColumn("codigo_iglobal", F.coalesce(F.col("codigo_iglobal"), F.lit(label)))


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Keys with two or more distinct non-null codes, their entry count and the winning code."""
    keyed = dictionary.where(F.col("articulo_original").isNotNull()).withColumn(
        "articulo_norm", normalize_key(F.col("articulo_original"))
    )
    code = F.col("codigo_iglobal")
    agg = keyed.groupBy("articulo_norm").agg(
        F.count(F.lit(1)).cast("long").alias("n_entries"),
        F.count_distinct(code).cast("long").alias("n_codes"),
        F.min_by(code, F.when(code.isNotNull(), F.col("entry_row"))).alias("chosen_code"),
        F.sort_array(F.collect_set(code)).alias("codes"),
    )
    return agg.where(F.col("n_codes") >= 2)


def unused_dictionary_keys(dedup: DataFrame, mapped: DataFrame) -> DataFrame:
    """Dictionary keys no dispensing row matched, with their code (may be null)."""
    used = mapped.where(F.col("articulo_norm").isNotNull()).select("articulo_norm").distinct()
    return dedup.join(used, "articulo_norm", "left_anti").select("articulo_norm", "codigo_iglobal")


def warn_collapsed(stats_row) -> None:
    if stats_row["n_collapsed"] > 0:
        log.warning("dictionary: %d entries collapse into %d keys (%d collapsed)",
                    stats_row["n_rows"], stats_row["n_keys"], stats_row["n_collapsed"])
