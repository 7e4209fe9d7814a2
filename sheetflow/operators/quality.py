"""Data-quality reports on dispensing rows: period checks, expired lots, late and missing deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def out_of_period_rows(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """archivo, period_start, period_end, n_rows, n_before, n_after, n_no_date per file with data rows.

    ``rows`` carries archivo_origen and fecha_despacho; ``periods`` one row per
    file (archivo, period_start, period_end).
    """
    d = F.col("fecha_despacho")
    bounds = periods.select(F.col("archivo").alias("archivo_origen"), "period_start", "period_end")
    return (
        rows.join(bounds, "archivo_origen")
        .groupBy("archivo_origen", "period_start", "period_end")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_if(d < F.col("period_start")).cast("long").alias("n_before"),
            F.count_if(d > F.col("period_end")).cast("long").alias("n_after"),
            F.count_if(d.isNull()).cast("long").alias("n_no_date"),
        )
        .withColumnRenamed("archivo_origen", "archivo")
    )


def expired_lot_dispenses(rows: DataFrame) -> DataFrame:
    """Rows whose expiry date precedes the dispensing date, with the days elapsed since expiry."""
    days = F.datediff(F.col("fecha_despacho"), F.col("fecha_vencimiento"))
    return rows.where(
        F.col("fecha_despacho").isNotNull() & F.col("fecha_vencimiento").isNotNull()
        & (F.col("fecha_vencimiento") < F.col("fecha_despacho"))
    ).select(
        "archivo_origen", F.col("_row").cast("long"), "lote", "fecha_despacho", "fecha_vencimiento",
        days.cast("int").alias("days_expired"),
    )


def late_exports(meta: DataFrame, grace_days: int = 10) -> DataFrame:
    """archivo, period_end, modified_at, days_late for read files delivered over ``grace_days`` late."""
    modified = F.col("modified_at").cast("timestamp_ntz")
    days = F.datediff(F.to_date(modified), F.col("period_end"))
    return (
        meta.where(F.col("period_end").isNotNull())
        .select("archivo", "period_end", modified.alias("modified_at"), days.cast("int").alias("days_late"))
        .where(F.col("days_late") > F.lit(grace_days))
    )


def missing_exports(periods: DataFrame) -> DataFrame:
    """establecimiento, desde, hasta, n_dias: each unbroken run of days that no workbook of an establishment covers.

    ``periods`` holds establecimiento, period_start and period_end of the delivered workbooks. Days are
    looked at from an establishment's own first covered day to the last one that anybody covers.
    Overlapping and copied workbooks change nothing. The windows hold one row per distinct period.
    """
    spans = periods.where(
        (F.length("establecimiento") > 0) & (F.col("period_start") <= F.col("period_end"))
    ).select("establecimiento", "period_start", "period_end").distinct()
    last = spans.select(F.max("period_end")).scalar()
    ordered = Window.partitionBy("establecimiento").orderBy("period_start", "period_end")
    covered = F.max("period_end").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    following = F.lead("period_start").over(ordered)
    return (
        spans.select("establecimiento", F.date_add(covered, 1).alias("desde"), following.alias("next"))
        .withColumn("hasta", F.coalesce(F.date_sub("next", 1), last))
        .where(F.col("desde") <= F.col("hasta"))
        .select("establecimiento", "desde", "hasta", (F.datediff("hasta", "desde") + 1).cast("int").alias("n_dias"))
    )
