"""Catalog of runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the run's input tables (``workbook_files``, ``sheet_rows``,
``article_dictionary``, ``audit_history``, ``column_roles``) from ``tables_dir``
and returns a DataFrame; jobs that write output place it under a fresh folder
inside the session's checkpoint directory (see ``sheetflow.sinks.storage.scratch``).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.config import RunConfig
from sheetflow.functions.dates import normalize_date, parse_date_fixed
from sheetflow.functions.numbers import coerce_numeric as coerce_number
from sheetflow.functions.text import normalize_key, patient_id, squish
from sheetflow.functions.times import normalize_time
from sheetflow.functions.weekday import iso_weekday as weekday_number, weekday_name
from sheetflow.operators import audit, forecast, mapping, patients, quality, reports, schema, typing
from sheetflow.operators.candidates import dictionary_candidates
from sheetflow.operators.ranking import ordinal
from sheetflow.operators.variants import article_variant_clusters as variant_clusters
from sheetflow.operators.suggest import suggest_codes
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import quarantine, storage
from sheetflow.sinks.distinct import dispensing_digest, publish_distinct
from sheetflow.sinks.publish import MONTH_COLUMN, PublishResult, publish, read_audit_csv, row_balance
from sheetflow.sources.tables import load_inputs
from sheetflow.sources.workbooks import require_workbooks

log = logging.getLogger(__name__)


def consolidation(spark: SparkSession, tables_dir: str, cfg: RunConfig = RunConfig()) -> Consolidation:
    """The consolidation of the tables in ``tables_dir`` under ``cfg``."""
    return Consolidation(load_inputs(spark, tables_dir), cfg)


# ---- listing and ingest ---------------------------------------------------------------------

def list_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_path, archivo of every workbook the run would open; fails when there is none."""
    c = consolidation(spark, tables_dir)
    require_workbooks(c.scan.listing, c.cfg)
    return c.scan.listing.select("file_path", "archivo")


def file_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, status, n_rows, reason for every listed workbook; fails when none is read."""
    c = consolidation(spark, tables_dir)
    c.scan.require_read()
    return c.scan.status_report()


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, registros: data rows of each read workbook as the reader counted them."""
    c = consolidation(spark, tables_dir)
    return c.scan.read_meta.select("archivo", F.col("n_rows").cast("long").alias("registros"))


def repair_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, position, header, column_name: unique names for every header cell."""
    return consolidation(spark, tables_dir).scan.header_cells()


def ingest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, _row, column_name, value: one row per non-empty data cell of read workbooks."""
    return consolidation(spark, tables_dir).scan.cells_long()


def consolidated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """position, column_name, first_archivo of the by-name union of all read headers."""
    return consolidation(spark, tables_dir).columns_df


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, n_files_with, n_files_without for each consolidated input column."""
    c = consolidation(spark, tables_dir)
    return schema.schema_drift_report(c.scan, c.columns_df)


def standardize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, standard_name: snake_case names with the three fixed overrides."""
    c = consolidation(spark, tables_dir)
    return schema.standardize_names(c.columns_df).select("column_name", "standard_name")


def select_article_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, rule of the column mapped to standard codes; empty when none matches."""
    c = consolidation(spark, tables_dir)
    rows = [(c.article.column_name, c.article.rule)] if c.article else []
    return spark.createDataFrame(rows, "column_name string, rule string")


# ---- dictionary and code mapping --------------------------------------------------------------

def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """entry_row, articulo_original, codigo_iglobal of every dictionary entry, as text."""
    d = mapping.load_dictionary(load_inputs(spark, tables_dir).article_dictionary)
    log.info("dictionary entries: %d", d.count())
    return d


def dedup_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """articulo_norm, codigo_iglobal: first non-null code per normalized article key."""
    return mapping.dedup_dictionary(mapping.load_dictionary(load_inputs(spark, tables_dir).article_dictionary))


def dictionary_collapse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_rows, n_keys, n_collapsed of the dictionary; warns when entries collapse."""
    out = mapping.dictionary_collapse_stats(mapping.load_dictionary(load_inputs(spark, tables_dir).article_dictionary))
    mapping.warn_collapsed(out.first())
    return out


def dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying two or more distinct codes, with the winning code."""
    return mapping.dictionary_conflicts(mapping.load_dictionary(load_inputs(spark, tables_dir).article_dictionary))


def normalize_article_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """articulo, articulo_norm for each distinct ARTICULO text among the data rows."""
    c = consolidation(spark, tables_dir)
    art = c.raw.select(c.text("ARTICULO").alias("articulo")).where(F.col("articulo").isNotNull()).distinct()
    return art.select("articulo", normalize_key(F.col("articulo")).alias("articulo_norm"))


def map_article_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, articulo, articulo_norm, codigo_iglobal for every data row."""
    m = consolidation(spark, tables_dir).mapped()
    return m.select("archivo_origen", "_row", F.col("_articulo").alias("articulo"), "articulo_norm", "codigo_iglobal")


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_rows, n_mapped, n_unmapped, pct_mapped over all data rows."""
    return mapping.mapping_coverage(consolidation(spark, tables_dir).mapped().select("codigo_iglobal"))


def label_unmapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, codigo_iglobal with SIN_HOMOLOGAR for rows without a code."""
    m = consolidation(spark, tables_dir).mapped().select("archivo_origen", "_row", "codigo_iglobal")
    return mapping.label_unmapped(m)


def unmapped_article_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped article keys ranked by their number of dispensing rows."""
    c = consolidation(spark, tables_dir)
    unmapped = c.mapped().where(F.col("codigo_iglobal").isNull())
    counts = unmapped.groupBy("articulo_norm").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_distinct("archivo_origen").cast("long").alias("n_files")
    )
    null_coded = c.dictionary.where(F.col("codigo_iglobal").isNull()).select("articulo_norm", F.lit(True).alias("_d"))
    ranked = counts.join(null_coded, "articulo_norm", "left").withColumn(
        "in_dictionary", F.coalesce(F.col("_d"), F.lit(False))
    )
    order = [F.col("n_rows").desc(), F.col("articulo_norm").asc_nulls_last()]
    return ordinal(ranked, order, "rank").select("articulo_norm", "n_rows", "n_files", "in_dictionary", "rank")


def unused_dictionary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary keys that no dispensing row matched, with their code."""
    c = consolidation(spark, tables_dir)
    return mapping.unused_dictionary_keys(c.dictionary, c.mapped())


def squish_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, articulo, sucursal with white space trimmed and collapsed."""
    c = consolidation(spark, tables_dir)
    return c.raw.select(
        "archivo_origen", "_row", squish(c.text("ARTICULO")).alias("articulo"), squish(c.text("SUCURSAL")).alias("sucursal")
    )


def article_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article keys linked by one-character edits, grouped into connected clusters."""
    c = consolidation(spark, tables_dir)
    fact_keys = c.mapped().select("articulo_norm")
    return variant_clusters(fact_keys, c.dictionary)


def suggest_codes_for_unmapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed standard codes for unmapped article keys, learned from mapped keys."""
    c = consolidation(spark, tables_dir)
    return suggest_codes(c.mapped().select("articulo_norm", "codigo_iglobal"))


def dictionary_candidates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suggested code, the unmapped article keys and dispensing rows it would cover."""
    c = consolidation(spark, tables_dir)
    return dictionary_candidates(c.mapped().select("articulo_norm", "codigo_iglobal"), c.dictionary)


# ---- typing -----------------------------------------------------------------------------------

def _role_columns(c: Consolidation, role: str) -> list[tuple[str, str]]:
    return [(s.name, s.published) for s in c.input_specs if s.role == role]


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, column_name, raw, value for every non-null text of a date column."""
    c = consolidation(spark, tables_dir)
    return typing.long_values(c.raw, _role_columns(c, "date"), lambda x, _: normalize_date(x), "date")


def excel_serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As normalize_dates, with whole numbers of one to five digits read as Excel day serials."""
    c = consolidation(spark, tables_dir)
    return typing.long_values(c.raw, _role_columns(c, "date"), lambda x, _: normalize_date(x, True), "date")


def parse_dates_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, raw, value of FECHA DESPACHO read only as d-m-yyyy."""
    c = consolidation(spark, tables_dir)
    raw = c.text(c.cfg.date_column)
    return c.raw.where(raw.isNotNull()).select(
        "archivo_origen", F.col("_row").cast("long"), raw.alias("raw"), parse_date_fixed(raw).alias("value")
    )


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, column_name, raw, value: Excel day fractions as truncated H:MM:SS."""
    c = consolidation(spark, tables_dir)
    return typing.long_values(c.raw, _role_columns(c, "time"), lambda x, _: normalize_time(x, "floor"), "string")


def normalize_times_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As normalize_times, with seconds rounded to the nearest whole second."""
    c = consolidation(spark, tables_dir)
    return typing.long_values(c.raw, _role_columns(c, "time"), lambda x, _: normalize_time(x, "nearest"), "string")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, column_name, raw, value for every non-null text of a numeric column."""
    c = consolidation(spark, tables_dir)
    return typing.long_values(c.raw, _role_columns(c, "numeric"), lambda x, _: coerce_number(x), "double")


def unparsed_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, role, n_text, n_parsed, n_unparsed for every typed column."""
    c = consolidation(spark, tables_dir)
    cols = [(s.name, s.published, s.role) for s in c.input_specs if s.role in ("date", "time", "numeric")]

    def parse(x: Column, _name: str, role: str) -> Column:
        if role == "date":
            return normalize_date(x)
        if role == "time":
            return normalize_time(x)
        return coerce_number(x)

    return typing.unparsed_values_report(c.raw, cols, parse)


# ---- derived features -------------------------------------------------------------------------

def _time_features(spark: SparkSession, tables_dir: str, na_text: bool) -> DataFrame:
    c = consolidation(spark, tables_dir)
    f = c.time_features(na_text=na_text)
    return c.raw.select(
        "archivo_origen",
        F.col("_row").cast("long"),
        f["hora_despacho"].alias("hora_despacho"),
        f["hour"].alias("hour"),
        f["extension_17"].alias("extension_17"),
        f["grupo_horas"].alias("grupo_horas"),
    )


def dispatch_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, hora_despacho, hour, extension_17, grupo_horas per data row."""
    return _time_features(spark, tables_dir, na_text=False)


def dispatch_time_features_na_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time features with 'NA:NA:NA' and 'NA:00-NA:59' where a present time column has no time."""
    return _time_features(spark, tables_dir, na_text=True)


def iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo_origen, _row, fecha_despacho, iso_dow, dia_nombre per data row."""
    c = consolidation(spark, tables_dir)
    f = c.raw.select("archivo_origen", F.col("_row").cast("long"), c.dispatch_date().alias("fecha_despacho"))
    dow = weekday_number(F.col("fecha_despacho"))
    return f.withColumn("iso_dow", dow).withColumn("dia_nombre", weekday_name(F.col("iso_dow")))


def _features(c: Consolidation, mapped: bool = False) -> DataFrame:
    """Per-row analysis frame: time features, dispensing date, weekday, branch and, if asked, codes."""
    f = c.time_features()
    frame = c.mapped() if mapped else c.raw
    return frame.select(
        "archivo_origen",
        "_row",
        *(["articulo_norm", "codigo_iglobal"] if mapped else []),
        f["hora_despacho"].alias("hora_despacho"),
        f["extension_17"].alias("extension_17"),
        f["grupo_horas"].alias("grupo_horas"),
        c.dispatch_date().alias("fecha_despacho"),
        normalize_key(c.text(c.cfg.branch_column)).alias("sucursal_norm"),
    ).withColumn("iso_dow", weekday_number(F.col("fecha_despacho")))


def weekday_hour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mapped rows per weekday, hour band and after-hours flag."""
    c = consolidation(spark, tables_dir)
    return reports.weekday_hour_coverage(_features(c, mapped=True))


def after_hours_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_rows, n_after_hours, pct_after_hours over all data rows."""
    return reports.after_hours_share(_features(consolidation(spark, tables_dir)))


def distinct_hour_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_bands: distinct non-null hour bands."""
    return reports.distinct_hour_bands(_features(consolidation(spark, tables_dir)))


def weekday_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """iso_dow, dia_nombre, n, pct with rows lacking a date in the denominator."""
    return reports.weekday_distribution(_features(consolidation(spark, tables_dir)))


def count_by_weekday_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """iso_dow, dia_nombre, total_despachos, the undated group included."""
    return reports.count_by_weekday_name(_features(consolidation(spark, tables_dir)))


def count_by_hour_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """grupo_horas, total_despachos ordered by band, null last."""
    return reports.count_by_hour_band(_features(consolidation(spark, tables_dir)))


def branch_weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, after-hours rows and mapped rows per branch, weekday and hour band."""
    return reports.branch_weekday_hour_counts(_features(consolidation(spark, tables_dir), mapped=True))


def after_hours_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After-hours share per branch."""
    return reports.after_hours_by_branch(_features(consolidation(spark, tables_dir)))


def daily_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct prescriptions and mapped rows per day and branch."""
    c = consolidation(spark, tables_dir)
    m = c.mapped().select(
        c.dispatch_date().alias("fecha_despacho"),
        normalize_key(c.text(c.cfg.branch_column)).alias("sucursal_norm"),
        coerce_number(c.text(c.cfg.prescription_column)).alias("numero_receta"),
        "codigo_iglobal",
    )
    return reports.daily_branch_counts(m).select(
        "fecha_despacho", "sucursal_norm", F.col("n_rows").cast("long"),
        F.col("n_prescriptions").cast("long"), F.col("n_mapped").cast("long"),
    )


def branch_daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch days whose row count departs from that branch's same-weekday baseline (|z| >= 3)."""
    c = consolidation(spark, tables_dir)
    frame = c.raw.select(
        c.dispatch_date().alias("fecha_despacho"),
        normalize_key(c.text(c.cfg.branch_column)).alias("sucursal_norm"),
    )
    return reports.branch_daily_anomalies(frame)


def monthly_article_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed numeric quantity per month and standard code."""
    c = consolidation(spark, tables_dir)
    m = c.mapped().select(
        c.dispatch_date().alias("fecha_despacho"),
        "codigo_iglobal",
        coerce_number(c.text(c.cfg.quantity_column)).alias("cantidad"),
    )
    return reports.monthly_article_quantity(m)


def forecast_article_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next month's quantity per branch and standard code, with the rule used and its past error.

    Copies of a dispensing count once; a unit after a quantity is passed over.
    """
    c = consolidation(spark, tables_dir)
    branch = F.nullif(normalize_key(c.text(c.cfg.branch_column)), F.lit(""))
    quantity = coerce_number(F.regexp_replace(c.text(c.cfg.quantity_column).cast("string"), r"(?U)\s*\p{L}+\.?\s*$", ""))
    once = c.typed.select(
        dispensing_digest(c).alias("digest"), branch.alias("sucursal"), "codigo_iglobal", quantity.alias("cantidad"),
        F.trunc(c.text(c.cfg.date_column), "month").alias("mes")).dropDuplicates(["digest"])
    demand = once.where("sucursal is not null and codigo_iglobal is not null and mes is not null and cantidad > 0")
    periods = c.scan.read_meta.select(F.col("archivo").alias("archivo_origen"), "period_start", "period_end")
    files = c.typed.select("archivo_origen", branch.alias("sucursal")).distinct().join(periods, "archivo_origen")
    return forecast.forecast_demand(forecast.monthly_series(demand, forecast.covered_months(files)))


def prescription_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, articles, quantity and files per prescription number."""
    c = consolidation(spark, tables_dir)
    m = c.mapped().select(
        "archivo_origen",
        "articulo_norm",
        coerce_number(c.text(c.cfg.prescription_column)).alias("numero_receta"),
        coerce_number(c.text(c.cfg.quantity_column)).alias("cantidad"),
    )
    return reports.prescription_item_counts(m).select(
        "numero_receta",
        F.col("n_items").cast("long"),
        F.col("n_articles").cast("long"),
        "total_dispensed",
        F.col("n_files").cast("long"),
    )


def dispense_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """delay_days, n_rows: days from prescription issue to dispensing."""
    c = consolidation(spark, tables_dir)
    f = c.raw.select(
        c.dispatch_date().alias("fecha_despacho"),
        normalize_date(c.text(c.cfg.issue_column)).alias("fecha_generacion"),
    )
    return reports.dispense_delay_distribution(f).select("delay_days", F.col("n_rows").cast("long"))


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """age_band, n_rows, n_patients per ten-year band of EDAD AÑOS."""
    c = consolidation(spark, tables_dir)
    f = c.raw.select(
        coerce_number(c.text(c.cfg.age_column)).alias("edad"), patient_id(c.text(c.cfg.patient_column)).alias("patient_id")
    )
    return reports.age_band_distribution(f).select("age_band", F.col("n_rows").cast("long"), F.col("n_patients").cast("long"))


def approx_distinct_patients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """month, n_rows, n_patients_est (HyperLogLog++) per dispensing month."""
    c = consolidation(spark, tables_dir)
    f = c.raw.select(c.dispatch_date().alias("fecha_despacho"), patient_id(c.text(c.cfg.patient_column)).alias("patient_id"))
    return reports.approx_distinct_patients_by_month(f).select("month", F.col("n_rows").cast("long"), "n_patients_est")


def approx_dispense_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sucursal_norm, n_rows, p50_s, p90_s of the dispensing time of day."""
    out = reports.approx_dispense_time_quantiles(_features(consolidation(spark, tables_dir)))
    return out.select("sucursal_norm", F.col("n_rows").cast("long"), F.col("p50_s").cast("long"), F.col("p90_s").cast("long"))


def approx_top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article keys holding at least 1% of the dispensing rows."""
    c = consolidation(spark, tables_dir)
    out = reports.approx_top_articles(c.mapped().select("articulo_norm"))
    return out.select("articulo_norm", F.col("n_rows_est").cast("long"))


# ---- patients -----------------------------------------------------------------------------------

def patient_repeat_dispenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients who got an article again before the next date of an earlier dispensing, across files and branches."""
    return patients.repeat_dispenses(patients.dispensings(consolidation(spark, tables_dir)))


def overdue_refills(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Patients who haven't come back for an article by its next date.

    ``as_of`` defaults to the day on which the latest workbook was changed.
    """
    c = consolidation(spark, tables_dir)
    day = as_of or c.scan.read_meta.select(F.max("modified_at").cast("date")).first()[0]
    return patients.overdue_refills(patients.dispensings(c), F.lit(day).cast("date"))


def lot_recall_trace(spark: SparkSession, tables_dir: str, lots: list[str] | None = None) -> DataFrame:
    """The patients who received each recalled lot (by default every lot), with dates and branches.

    Dispensings without a lot can't be traced. They are counted per article in a table whose path is logged.
    """
    rows = patients.lot_rows(consolidation(spark, tables_dir))
    report = f"{storage.scratch(spark, 'recall')}/untraceable"
    patients.untraceable_dispenses(rows).write.parquet(report)
    log.warning("dispensings without a lot, per article: %s", report)
    return patients.lot_recall_trace(rows, lots)


# ---- data quality and audit -------------------------------------------------------------------

def out_of_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read workbook: rows dated before or after the period its preamble states."""
    c = consolidation(spark, tables_dir)
    rows = c.raw.select("archivo_origen", c.dispatch_date().alias("fecha_despacho"))
    periods = c.scan.read_meta.select("archivo", "period_start", "period_end")
    return quality.out_of_period_rows(rows, c.scan.broadcastable(periods))


def expired_lot_dispenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensings whose lot expired before the dispensing date."""
    c = consolidation(spark, tables_dir)
    rows = c.raw.select(
        "archivo_origen",
        "_row",
        c.text(c.cfg.lot_column).alias("lote"),
        c.dispatch_date().alias("fecha_despacho"),
        normalize_date(c.text(c.cfg.expiry_column)).alias("fecha_vencimiento"),
    )
    return quality.expired_lot_dispenses(rows)


def late_exports(spark: SparkSession, tables_dir: str, grace_days: int = 10) -> DataFrame:
    """Read workbooks modified more than ``grace_days`` after the end of their period."""
    return quality.late_exports(consolidation(spark, tables_dir).scan.read_meta, grace_days)


def missing_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days for which an establishment has delivered no readable workbook.

    Read workbooks that don't say whose or of which period they are can't count; a warning names each.
    """
    c = consolidation(spark, tables_dir)
    stated = c.scan.with_preamble_value(c.cfg.establishment_label, "establecimiento").select(
        "archivo", normalize_key(F.col("establecimiento")).alias("establecimiento"), "period_start", "period_end")
    usable = (F.length("establecimiento") > 0) & (F.col("period_start") <= F.col("period_end"))
    for r in stated.where(~F.coalesce(usable, F.lit(False))).toLocalIterator():
        log.warning("no establishment or period can be read from %s", r.archivo)
    return quality.missing_exports(stated)


def file_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, hash over the first three columns of every read workbook with data rows."""
    return audit.file_fingerprint(consolidation(spark, tables_dir).scan)


def audit_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """archivo, hash, registros for every read workbook."""
    c = consolidation(spark, tables_dir)
    return audit.audit_manifest(c.scan, audit.file_fingerprint(c.scan))


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hash, n_rows of the typed consolidated table."""
    c = consolidation(spark, tables_dir)
    return audit.dataset_fingerprint(c.typed, c.scan.broadcastable(audit.file_rank(c.scan.read_meta)), first_columns(c))


def first_columns(c: Consolidation, n: int = 3) -> list[tuple[str, str]]:
    """(published name, type name) of the first ``n`` consolidated columns."""
    types = {f.name: f.dataType.typeName() for f in c.typed.schema.fields}
    return [(s.published, types[s.published]) for s in c.specs[:n]]


def manifest_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added, removed, changed or unchanged between the two latest audit runs."""
    current, previous = audit.latest_runs(load_inputs(spark, tables_dir).audit_history)
    return audit.manifest_diff(previous, current)


def repeated_dispense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal data rows inside one workbook."""
    return audit.repeated_rows(consolidation(spark, tables_dir).scan)


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of workbooks sharing dispensing rows, with the number of shared contents."""
    c = consolidation(spark, tables_dir)
    return audit.cross_file_duplicates(c.aligned)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, n_rows, n_null, n_distinct for every published column."""
    return typing.column_profile(consolidation(spark, tables_dir).published())


# ---- publication --------------------------------------------------------------------------------

PUBLISHED_ANALYSIS_COLUMNS = (
    "fecha_despacho", "articulo_original", "cantidad_despachada", "extension_17", "grupo_horas", "iso_dow", "codigo_iglobal",
)


def publish_to_scratch(
    spark: SparkSession, tables_dir: str, cfg: RunConfig = RunConfig(), **options
) -> tuple[Consolidation, PublishResult]:
    """Run a verified publish of ``tables_dir`` into a new folder under the checkpoint directory."""
    c = consolidation(spark, tables_dir, cfg)
    root = storage.scratch(spark, "publish")
    return c, publish(c, f"{root}/dataset", f"{root}/audit", **options)


def publish_dispensing_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run: consolidate, type, derive, map, verify and publish; returns the published rows."""
    _, res = publish_to_scratch(spark, tables_dir)
    return spark.read.parquet(res.output)


#: Days from prescription to dispensing, and whether both fall on one day.
WAITING_COLUMNS = (
    ("dias_espera", "datediff(fecha_despacho, fecha_generacion_receta)"),
    ("mismo_dia", "CASE WHEN dias_espera = 0 THEN 'SI' ELSE 'NO' END"),
)


def publish_with_added_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run with the waiting time of each dispensing as two more columns."""
    _, res = publish_to_scratch(spark, tables_dir, RunConfig(added_columns=WAITING_COLUMNS))
    return spark.read.parquet(res.output)


def publish_distinct_dispensings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every dispensing once, however often exports repeat it; returns the published rows."""
    res = publish_distinct(consolidation(spark, tables_dir), f"{storage.scratch(spark, 'distinct')}/dataset")
    return spark.read.parquet(res.output)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish sound and faulty rows apart; returns archivo_origen, _row, motivo for every fault."""
    res = quarantine.publish_with_quarantine(consolidation(spark, tables_dir), f"{storage.scratch(spark, 'checked')}/dataset")
    return quarantine.reasons_by_row(spark.read.parquet(f"{res.output}/{quarantine.QUARANTINED}"))


def publish_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish as exactly one Parquet file ordered by source file and row; returns its rows."""
    _, res = publish_to_scratch(spark, tables_dir, single_file=True)
    parts = storage.list_files(spark, res.output, ".parquet")
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file, found {len(parts)}")
    return spark.read.parquet(f"{res.output}/{parts[0]}")


def publish_partitioned_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish partitioned by despacho_mes (first day of the dispensing month); returns the rows read back."""
    _, res = publish_to_scratch(spark, tables_dir, by_month=True)
    return spark.read.parquet(res.output)


def write_and_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_rows, n_cols of the published dataset as read back from Parquet."""
    _, res = publish_to_scratch(spark, tables_dir)
    back = spark.read.parquet(res.output)
    return back.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(len(back.columns)).cast("int").alias("n_cols")
    )


def write_audit_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit manifest CSV of a verified publish, read back with hash as text."""
    _, res = publish_to_scratch(spark, tables_dir)
    return read_audit_csv(spark, res.audit_csv)


def check_row_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_in, n_consolidated, ok: reader counts against the consolidated table, before any write."""
    return row_balance(consolidation(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: files listed, read, failed and skipped; rows in and out; columns; output size."""
    c, res = publish_to_scratch(spark, tables_dir)
    status = c.scan.meta.agg(
        F.count(F.lit(1)).cast("long").alias("files_listed"),
        F.count_if(F.col("status") == F.lit("read")).cast("long").alias("files_read"),
        F.count_if(F.col("status") == F.lit("failed")).cast("long").alias("files_failed"),
        F.count_if(F.col("status") == F.lit("skipped")).cast("long").alias("files_skipped"),
    )
    return status.select(
        "*",
        F.lit(res.n_in).cast("long").alias("rows_in"),
        F.lit(res.n_out).cast("long").alias("rows_out"),
        F.lit(res.n_cols).cast("int").alias("n_cols"),
        F.lit(res.output_bytes).cast("long").alias("output_bytes"),
        F.try_divide(F.lit(res.n_out * res.n_cols * 50.0), F.lit(res.output_bytes)).alias("cells_per_byte"),
    )


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_name, expected, actual, ok for each configured column present in the published output."""
    c, res = publish_to_scratch(spark, tables_dir)
    actual = {f.name: f.dataType.simpleString() for f in spark.read.parquet(res.output).schema.fields}
    published = {s.name: s.published for s in c.specs}
    rows = []
    for r in c.inputs.column_roles.select("column_name", "spark_type").collect():
        name = published.get(r["column_name"], r["column_name"])
        if name in actual:
            rows.append((r["column_name"], r["spark_type"], actual[name], r["spark_type"] == actual[name]))
    return spark.createDataFrame(rows, "column_name string, expected string, actual string, ok boolean")


def read_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven analysis columns of a freshly published dataset (only they are read)."""
    _, res = publish_to_scratch(spark, tables_dir)
    return read_published_columns(spark, res.output)


def read_since(spark: SparkSession, tables_dir: str, since: str = "2025-01-01") -> DataFrame:
    """Published rows dispensed on or after ``since``; the filter reaches the Parquet scan."""
    _, res = publish_to_scratch(spark, tables_dir)
    return read_published_since(spark, res.output, since)


def read_published_columns(spark: SparkSession, path: str, columns=PUBLISHED_ANALYSIS_COLUMNS) -> DataFrame:
    """Selected columns of a published dataset."""
    return spark.read.parquet(path).select(*columns)


def read_published_since(spark: SparkSession, path: str, since: str, columns=PUBLISHED_ANALYSIS_COLUMNS) -> DataFrame:
    """archivo_origen plus ``columns`` of rows with fecha_despacho on or after ``since``.

    Of a dataset partitioned by month, only the partitions that can hold such rows are read.
    """
    df, day = spark.read.parquet(path), F.lit(since).cast("date")
    if MONTH_COLUMN in df.columns:
        df = df.where(F.col(MONTH_COLUMN) >= F.trunc(day, "month"))
    return df.where(F.col("fecha_despacho") >= day).select("archivo_origen", *columns)
