"""Dispensing reports: weekday and hour-band distributions, branch load and approximate summaries.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot key (one article or branch holding a large share of rows) is combined in
each task before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.functions.weekday import iso_weekday, weekday_name

SI_TEXT = "SI"


def _pct(n, total):
    return F.try_divide(n * F.lit(100.0), total)


def weekday_hour_coverage(frame: DataFrame) -> DataFrame:
    """iso_dow, grupo_horas, extension_17, n_rows, n_mapped; null values form their own groups."""
    return frame.groupBy("iso_dow", "grupo_horas", "extension_17").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("codigo_iglobal").alias("n_mapped")
    )


def after_hours_share(frame: DataFrame) -> DataFrame:
    """n_rows, n_after_hours, pct_after_hours (null for an empty table)."""
    out = frame.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("extension_17") == F.lit(SI_TEXT)).alias("n_after_hours"))
    return out.select(
        F.col("n_rows").cast("long"),
        F.col("n_after_hours").cast("long"),
        _pct(F.col("n_after_hours"), F.col("n_rows")).alias("pct_after_hours"),
    )


def distinct_hour_bands(frame: DataFrame) -> DataFrame:
    """n_bands: exact number of distinct non-null hour bands."""
    return frame.agg(F.count_distinct("grupo_horas").cast("long").alias("n_bands"))


def weekday_distribution(frame: DataFrame) -> DataFrame:
    """iso_dow, dia_nombre, n, pct; the denominator counts rows without a date too."""
    per_day = frame.groupBy("iso_dow").agg(F.count(F.lit(1)).alias("n"))
    # At most eight groups (seven days and null), so a global window is bounded.
    total = F.sum("n").over(Window.partitionBy())
    return (
        per_day.withColumn("pct", _pct(F.col("n"), total))
        .where(F.col("iso_dow").isNotNull())
        .select("iso_dow", weekday_name(F.col("iso_dow")).alias("dia_nombre"), F.col("n").cast("long"), "pct")
        .orderBy("iso_dow")
    )


def count_by_weekday_name(frame: DataFrame) -> DataFrame:
    """iso_dow, dia_nombre, total_despachos, keeping the group without a date."""
    return frame.groupBy("iso_dow").agg(F.count(F.lit(1)).alias("total_despachos")).select(
        "iso_dow", weekday_name(F.col("iso_dow")).alias("dia_nombre"), "total_despachos"
    )


def count_by_hour_band(frame: DataFrame) -> DataFrame:
    """grupo_horas, total_despachos, ordered by band with null last."""
    return (
        frame.groupBy("grupo_horas")
        .agg(F.count(F.lit(1)).alias("total_despachos"))
        .orderBy(F.col("grupo_horas").asc_nulls_last())
    )


def branch_weekday_hour_counts(frame: DataFrame) -> DataFrame:
    """Load per (sucursal_norm, iso_dow, grupo_horas): rows, after-hours rows and mapped rows."""
    return frame.groupBy("sucursal_norm", "iso_dow", "grupo_horas").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("extension_17") == F.lit(SI_TEXT)).alias("n_after_hours"),
        F.count("codigo_iglobal").alias("n_mapped"),
    )


def daily_branch_counts(frame: DataFrame) -> DataFrame:
    """Rows, distinct prescriptions and mapped rows per (fecha_despacho, sucursal_norm)."""
    return frame.groupBy("fecha_despacho", "sucursal_norm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("numero_receta").alias("n_prescriptions"),
        F.count("codigo_iglobal").alias("n_mapped"),
    )


def after_hours_by_branch(frame: DataFrame) -> DataFrame:
    """n_rows, n_after_hours and pct_after_hours per sucursal_norm (null branch as a group)."""
    return frame.groupBy("sucursal_norm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("extension_17") == F.lit(SI_TEXT)).alias("n_after_hours")
    ).withColumn("pct_after_hours", _pct(F.col("n_after_hours"), F.col("n_rows")))


def monthly_article_quantity(frame: DataFrame) -> DataFrame:
    """Rows and summed numeric quantity per (month, codigo_iglobal)."""
    return frame.groupBy(F.trunc("fecha_despacho", "month").alias("month"), "codigo_iglobal").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("cantidad").alias("total_quantity")
    )


def prescription_item_counts(frame: DataFrame) -> DataFrame:
    """Items, distinct articles, summed quantity and distinct files per prescription number."""
    return (
        frame.where(F.col("numero_receta").isNotNull())
        .groupBy("numero_receta")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("articulo_norm").alias("n_articles"),
            F.sum("cantidad").alias("total_dispensed"),
            F.count_distinct("archivo_origen").alias("n_files"),
        )
    )


def dispense_delay_distribution(frame: DataFrame) -> DataFrame:
    """Rows per whole-day delay between prescription issue and dispensing (negatives kept)."""
    delay = F.datediff(F.col("fecha_despacho"), F.col("fecha_generacion"))
    return (
        frame.where(F.col("fecha_despacho").isNotNull() & F.col("fecha_generacion").isNotNull())
        .groupBy(delay.cast("int").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def age_band_distribution(frame: DataFrame) -> DataFrame:
    """Rows and distinct patients per ten-year age band (null band included)."""
    band = (F.floor(F.col("edad") / F.lit(10.0)) * F.lit(10)).try_cast("int")
    return frame.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    )


def approx_distinct_patients_by_month(frame: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct-patient estimate per dispensing month."""
    return (
        frame.where(F.col("fecha_despacho").isNotNull())
        .groupBy(F.trunc("fecha_despacho", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("patient_id", rsd).cast("long").alias("n_patients_est"),
        )
    )


def approx_dispense_time_quantiles(frame: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per branch: rows with a time, and approximate median and 90th percentile in seconds of day."""
    parts = F.split(F.col("hora_despacho"), ":")
    v = (
        F.get(parts, 0).try_cast("long") * F.lit(3600)
        + F.get(parts, 1).try_cast("long") * F.lit(60)
        + F.get(parts, 2).try_cast("long")
    )
    q = F.percentile_approx(F.col("v"), [0.5, 0.9], accuracy)
    return (
        frame.where(F.col("hora_despacho").isNotNull())
        .withColumn("v", v)
        .groupBy("sucursal_norm")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("sucursal_norm", "n_rows", F.get("q", 0).alias("p50_s"), F.get("q", 1).alias("p90_s"))
    )


def approx_top_articles(frame: DataFrame, share: float = 0.01) -> DataFrame:
    """Article keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact (partial aggregation per task, then one row per key), so the
    estimate error is zero; the threshold uses a scalar subquery for the total.
    """
    total = frame.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = frame.where(F.col("articulo_norm").isNotNull()).groupBy("articulo_norm").agg(
        F.count(F.lit(1)).alias("n_rows_est")
    )
    return counts.where(F.col("n_rows_est") >= total * F.lit(share))


def branch_daily_anomalies(frame: DataFrame, threshold: float = 3.0, min_baseline_days: int = 3) -> DataFrame:
    """Days on which a branch's row count departs from its own weekday baseline.

    The frame needs ``fecha_despacho`` and ``sucursal_norm``. Rows are first
    counted per (day, branch) with map-side partial aggregation, so the window
    that follows sees at most one row per branch and calendar day whatever the
    row volume. The baseline of a day is the mean and sample standard deviation
    of the same branch's other days with the same ISO weekday (leave-one-out, so
    a spike does not raise its own baseline). A day is flagged when it has at
    least ``min_baseline_days`` baseline days and either ``|z| >= threshold`` or
    the baseline is constant and the day differs from it. Undated rows are left
    out; a null branch is its own group.
    """
    daily = (
        frame.where(F.col("fecha_despacho").isNotNull())
        .groupBy("sucursal_norm", "fecha_despacho")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("iso_dow", iso_weekday(F.col("fecha_despacho")))
    )
    w = Window.partitionBy("sucursal_norm", "iso_dow")
    n = F.col("n_rows")
    k = F.count(F.lit(1)).over(w) - F.lit(1)
    s = F.sum(n).over(w) - n
    ss = F.sum(n * n).over(w) - n * n
    stats = daily.select(
        "fecha_despacho", "sucursal_norm", "iso_dow", "n_rows",
        k.cast("long").alias("n_baseline_days"), s.alias("_s"), ss.alias("_ss"),
    )
    kd = F.col("n_baseline_days").cast("double")
    mean = F.try_divide(F.col("_s").cast("double"), kd)
    var = F.try_divide(F.col("_ss").cast("double") - F.col("_s").cast("double") * mean, kd - F.lit(1.0))
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    out = stats.select(
        "fecha_despacho", "sucursal_norm", "iso_dow", F.col("n_rows").cast("long").alias("n_rows"), "n_baseline_days",
        mean.alias("baseline_mean"), std.alias("baseline_std"),
    ).withColumn(
        "z_score",
        F.when(F.col("baseline_std") > 0, (F.col("n_rows") - F.col("baseline_mean")) / F.col("baseline_std")),
    )
    flagged = (F.col("n_baseline_days") >= min_baseline_days) & (
        (F.abs(F.col("z_score")) >= threshold)
        | ((F.col("baseline_std") == 0) & (F.col("n_rows").cast("double") != F.col("baseline_mean")))
    )
    return out.where(flagged)
