"""Workbook ingest as a Structured Streaming job over file arrivals.

The stream's source is a folder where listing entries of newly arrived
workbooks land as Parquet files (same columns as ``workbook_files``); each
micro-batch takes the arrived entries, decodes them with the batch consolidation
against the cell table, and appends to four tables below ``root``:

* ``rows``: dispensing rows, one folder per micro-batch (read them with ``published_rows``);
* ``manifest``: one audit record (archivo, hash, registros) per read workbook;
* ``status``: one record per arrived entry (read, failed or skipped);
* ``hour_bands``: partial counts per (fecha_despacho, grupo_horas).

Exactly-once: the checkpoint records which arrival files each batch consumed;
every table is written to a hidden staging folder and renamed to ``b<batch_id>``
only when complete, and a replayed batch skips the folders that exist. A
workbook already recorded by an earlier batch is not ingested again. Nothing is
dropped for lateness: there is no watermark, files are ingested when they
arrive whatever period they cover.

Which files have arrived must not change what a column is called, so rows are stored under
names that a header keeps from when it was first seen, and ``columns`` records where each
header stands. ``published_rows`` then names and orders the columns as a batch publication of
the same files does, and computes the added columns. Codes come from one article column for
the whole stream.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetflow.config import RunConfig
from sheetflow.operators.audit import audit_manifest, file_fingerprint
from sheetflow.operators.schema import standardize_names
from sheetflow.plans.consolidate import DERIVED, Consolidation, with_added_columns
from sheetflow.sinks import storage
from sheetflow.sinks.publish import LOGGED_FILES, writer
from sheetflow.sources.tables import Inputs
from sheetflow.sources.workbooks import READ

log = logging.getLogger(__name__)

COLUMNS = "column_name string, stored_name string, first_archivo string, position int"
#: Up to so many arrived files are named in a filter, which keeps the scan to their rows.
NAMED_FILES = 1_000


def arrivals(spark: SparkSession, arrivals_dir: str, listing_schema, files_per_batch: int = 1) -> DataFrame:
    """Stream of arrived listing entries, oldest arrival file first."""
    return (
        spark.readStream.schema(listing_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All committed batches of one output table, columns merged by name; None before the first."""
    path = f"{root.rstrip('/')}/{name}"
    if not storage.exists(spark, path) or not storage.list_dirs(spark, path, "b"):
        return None
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)


def published_rows(spark: SparkSession, root: str, cfg: RunConfig = RunConfig()) -> DataFrame | None:
    """All ingested rows, with the columns that a batch publication of the same files has; None before the first."""
    rows, columns = read_table(spark, root, "rows"), read_table(spark, root, "columns")
    if rows is None:
        return None
    first = columns.groupBy("column_name", "stored_name").agg(F.min(F.struct("first_archivo", "position")).alias("seen"))
    # One row per distinct header.
    ordered = first.withColumn("position", F.row_number().over(Window.orderBy("seen")))
    named = standardize_names(ordered, both=True).orderBy("position").collect()
    headers = {r["column_name"] for r in named}
    derived = [c for c in DERIVED if c in rows.columns and (c not in ("extension_17", "grupo_horas") or cfg.time_column in headers)]
    frame = rows.select(
        *[F.col(f"`{r['stored_name']}`").alias(r["published_name"], metadata={"header": r["column_name"]}) for r in named], *derived)
    return with_added_columns(frame, cfg.added_columns)


class WorkbookIngest:
    """foreachBatch handler that ingests each micro-batch of arrived workbooks."""

    def __init__(self, sheet_rows: DataFrame, article_dictionary: DataFrame, column_roles: DataFrame, root: str,
                 cfg: RunConfig = RunConfig()):
        self.sheet_rows = sheet_rows
        self.article_dictionary = article_dictionary
        self.column_roles = column_roles
        self.root = root.rstrip("/")
        self.cfg = replace(cfg, added_columns=(), article_column=cfg.article_column or cfg.article_patterns[0])
        self.spark = sheet_rows.sparkSession

    def _commit(self, df: DataFrame, name: str, batch_id: int, parquet_opts: bool = False) -> None:
        final = f"{self.root}/{name}/b{batch_id:08d}"
        if storage.exists(self.spark, final):
            return
        staging = f"{self.root}/{name}/_staging_b{batch_id:08d}_{storage.uuid.uuid4().hex[:8]}"
        w = writer(df, self.cfg.writer) if parquet_opts else df.write
        w.mode("errorifexists").parquet(staging)
        storage.rename(self.spark, staging, final)

    def _committed(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self.root}/status/b{batch_id:08d}")

    def _names(self, cons: Consolidation, batch_id: int) -> dict[str, str]:
        """Names under which this batch's columns are stored; a new one that is taken gets the next free suffix."""
        before = read_table(self.spark, self.root, "columns")
        rows = before.select("column_name", "stored_name").distinct().collect() if before is not None else []
        known = {r["column_name"]: r["stored_name"] for r in rows}
        used = set(known.values())
        for s in cons.specs:
            if s.name in known:
                continue
            name, k = s.published, 1
            while name in used:
                k += 1
                name = f"{s.published}_{k}"
            used.add(name)
            known[s.name] = name
        here = [(r["column_name"], known[r["column_name"]], r["first_archivo"], r["position"]) for r in cons.columns_df.collect()]
        self._commit(self.spark.createDataFrame(here, COLUMNS), "columns", batch_id)
        return known

    def _cells_of(self, listing: DataFrame) -> DataFrame:
        """The cell table's rows of the listed files."""
        paths = [r["file_path"] for r in listing.select("file_path").take(NAMED_FILES + 1)]
        if len(paths) <= NAMED_FILES:
            return self.sheet_rows.where(F.col("file_path").isin(paths))
        return self.sheet_rows.join(listing.select("file_path"), "file_path", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._committed(batch_id):
            log.info("batch %d already committed; skipped", batch_id)
            return
        seen = read_table(self.spark, self.root, "status")
        listing = batch.dropDuplicates(["file_path"])
        if seen is not None:
            listing = listing.join(seen.select("file_path"), "file_path", "left_anti")
        listing = listing.persist()
        inputs = Inputs(listing, self._cells_of(listing), self.article_dictionary, None, self.column_roles)
        cons = Consolidation(inputs, self.cfg)
        status = cons.scan.meta.select("file_path", "archivo", "status", "n_rows", "reason")
        n_read = cons.scan.read_meta.count()
        if n_read:
            has_article = self.cfg.article_column in cons.names
            cfg = self.cfg if has_article else replace(self.cfg, article_column=None, article_patterns=())
            scan, names = cons.scan, self._names(cons, batch_id)
            cons = Consolidation(inputs, cfg, names)
            cons.scan = scan
            rows = cons.typed.drop("_row")
            # Files without a dispensing time count too, as they do in a batch with others that have it.
            for name, value in (("extension_17", F.lit("NO")), ("grupo_horas", F.lit(None).cast("string"))):
                if name not in rows.columns:
                    rows = rows.withColumn(name, value)
            self._commit(rows, "rows", batch_id, parquet_opts=True)
            # What follows counts the rows as stored, so they are read and typed only once.
            rows = self.spark.read.parquet(f"{self.root}/rows/b{batch_id:08d}")
            manifest = audit_manifest(cons.scan, file_fingerprint(cons.scan, self.cfg.hash_columns))
            self._commit(manifest, "manifest", batch_id)
            stored = cons.published_name(self.cfg.date_column)
            day = F.col(f"`{stored}`") if stored else F.lit(None).cast("date")
            bands = rows.groupBy(day.alias("fecha_despacho"), "grupo_horas").agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.count_if(F.col("extension_17") == F.lit("SI")).cast("long").alias("n_after_hours"),
            )
            self._commit(bands, "hour_bands", batch_id)
        for r in status.where(F.col("status") != F.lit(READ)).take(LOGGED_FILES):
            log.warning("arrival %s %s: %s", r["archivo"], r["status"], r["reason"])
        # The status table is written last: its folder marks the batch as committed.
        self._commit(status, "status", batch_id)
        listing.unpersist()


def start_ingest(
    spark: SparkSession,
    arrivals_dir: str,
    listing_schema,
    handler: WorkbookIngest,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes every arrival so far and stops."""
    stream = arrivals(spark, arrivals_dir, listing_schema).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")
    return stream.start()


def hour_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts per (fecha_despacho, grupo_horas) over every committed batch."""
    parts = read_table(spark, root, "hour_bands")
    if parts is None:
        return spark.createDataFrame([], "fecha_despacho date, grupo_horas string, n_rows bigint, n_after_hours bigint")
    return parts.groupBy("fecha_despacho", "grupo_horas").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_after_hours").cast("long").alias("n_after_hours")
    )
