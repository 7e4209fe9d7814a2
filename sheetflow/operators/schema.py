"""Schema operators: the unified column list, standard names and the article column."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.config import NAME_OVERRIDES, RunConfig
from sheetflow.functions.text import fold_accents
from sheetflow.sources.workbooks import WorkbookScan

log = logging.getLogger(__name__)

LINEAGE_COLUMN = "archivo_origen"
#: Standard name of a header that holds neither letters nor digits.
UNNAMED = "columna"


def consolidated_columns(scan: WorkbookScan) -> DataFrame:
    """position, column_name, first_archivo: the by-name union of all read headers.

    Files are taken in byte order of their names and columns by header position;
    each distinct (case-sensitive) name appears once, where it is first seen.
    ``archivo_origen`` follows the last column of the first file. The result has
    one row per distinct column name, so it is bounded by the header vocabulary.
    """
    hdr = scan.header_cells().where(F.col("column_name") != F.lit(LINEAGE_COLUMN))
    first_seen = hdr.groupBy("column_name").agg(
        F.min(F.struct(F.col("archivo"), F.col("position").cast("double").alias("pos"))).alias("f")
    )
    first_file = scan.read_meta.agg(
        F.min_by(F.struct("archivo", "width"), F.col("archivo")).alias("ff")
    ).select(
        F.lit(LINEAGE_COLUMN).alias("column_name"),
        F.struct(
            F.col("ff.archivo").alias("archivo"),
            (F.coalesce(F.col("ff.width"), F.lit(0)) + F.lit(0.5)).cast("double").alias("pos"),
        ).alias("f"),
    ).where(F.col("f.archivo").isNotNull())
    order = Window.orderBy(F.col("f.archivo"), F.col("f.pos"))
    return first_seen.unionByName(first_file).select(
        F.row_number().over(order).cast("int").alias("position"),
        "column_name",
        F.col("f.archivo").alias("first_archivo"),
    )


def _snake(c):
    s = F.lower(c)
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def _dedupe_names(df: DataFrame, col: str) -> DataFrame:
    """Suffix later repeats of a name with '_2', '_3', ... in position order, until every name is unique.

    A suffixed name can meet a column that already has it, so the names are gone through again. The lineage column keeps its
    name whatever the headers say, and a header without letters or digits gets a name too. Names are as few as
    the distinct headers of all files.
    """
    rows = sorted(df.collect(), key=lambda r: (r["column_name"] != LINEAGE_COLUMN, r["position"]))
    names = [r[col] or UNNAMED for r in rows]
    while len(set(names)) < len(names):
        seen: Counter = Counter()
        for i, name in enumerate(names):
            seen[name] += 1
            if seen[name] > 1:
                names[i] = f"{name}_{seen[name]}"
    return df.sparkSession.createDataFrame([tuple((r.asDict() | {col: name}).values()) for r, name in zip(rows, names, strict=True)], df.schema)


def standardize_names(columns: DataFrame, fold: bool = False, both: bool = False) -> DataFrame:
    """column_name, standard_name (plus position): snake_case names with fixed overrides.

    ``fold`` also replaces accented letters by their base letter, as used for the
    published dataset; ``both`` returns the plain name as ``standard_name`` and
    the folded one as ``published_name``.
    """
    override = F.lit(None).cast("string")
    for src, dst in NAME_OVERRIDES.items():
        override = F.when(F.col("column_name") == F.lit(src), F.lit(dst)).otherwise(override)
    std = F.coalesce(override, _snake(F.col("column_name")))
    out = columns.withColumn("standard_name", std)
    out = _dedupe_names(out, "standard_name")
    if both:
        folded = out.withColumn("published_name", fold_accents(F.col("standard_name")))
        return _dedupe_names(folded, "published_name")
    if fold:
        out = _dedupe_names(out.withColumn("standard_name", fold_accents(F.col("standard_name"))), "standard_name")
    return out


@dataclass(frozen=True)
class ArticleColumn:
    column_name: str
    rule: str


def select_article_column(columns: list[str], cfg: RunConfig = RunConfig()) -> ArticleColumn | None:
    """The column holding article names: first prefix match, else first substring match.

    ``columns`` are consolidated column names in position order; comparison is on
    upper-cased names. Returns None, with a warning listing names containing
    'ART', when nothing matches.
    """
    if cfg.article_column is not None:
        if cfg.article_column not in columns:
            raise ValueError(f"article column {cfg.article_column!r} is not among the consolidated columns")
        return ArticleColumn(cfg.article_column, "explicit")
    for pattern in cfg.article_patterns:
        for c in columns:
            if c.upper().startswith(pattern):
                return ArticleColumn(c, "prefix")
    for pattern in cfg.article_patterns:
        for c in columns:
            if pattern in c.upper():
                return ArticleColumn(c, "substring")
    log.warning("no article column found; code mapping skipped. Columns containing 'ART': %s",
                [c for c in columns if "ART" in c.upper()])
    return None


def schema_drift_report(scan: WorkbookScan, columns: DataFrame) -> DataFrame:
    """column_name, n_files_with, n_files_without for every consolidated input column.

    Counts come from the per-file headers, so the work grows with the number of
    files, never with the number of rows.
    """
    n_read = scan.read_meta.select(F.count(F.lit(1))).scalar()
    have = scan.header_cells().groupBy("column_name").agg(F.count_distinct("archivo").alias("n_files_with"))
    cols = columns.where(F.col("column_name") != F.lit(LINEAGE_COLUMN)).select("column_name")
    return cols.join(have, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_files_with"), F.lit(0)).cast("long").alias("n_files_with"),
        (n_read - F.coalesce(F.col("n_files_with"), F.lit(0))).cast("long").alias("n_files_without"),
    )
