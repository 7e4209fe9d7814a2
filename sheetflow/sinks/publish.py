"""Verified publication of the consolidated dataset.

Order of a run: check that the reader's per-file counts add up to the
consolidated row count (before anything is written); write Parquet to a
staging folder next to the output; read the staging folder back and require
input = consolidated = written rows; only then move the previous output aside
and the staging folder into place; finally write the audit manifest CSV named
with the run time. A failed check removes the staging folder and leaves the
previous output untouched.

The dataset fingerprint is gathered by ``observe`` during the staging write
itself. The run's summary figures (after-hours rows, mapped rows, hour bands,
weekday counts) come with the count of the rows read back, which reads only
the four columns they need.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sheetflow.config import WriterOptions
from sheetflow.functions.hashing import double_text, payload, row_hash
from sheetflow.operators import mapping
from sheetflow.operators.audit import audit_manifest, file_fingerprint, file_rank
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import storage

log = logging.getLogger(__name__)

MONTH_COLUMN = "despacho_mes"
#: Failed and skipped files that a run names in its log; the status report lists all of them.
LOGGED_FILES = 100
#: Rows that a task sorts at a time for a single file.
ROWS_PER_SORT = 100_000
AUDIT_SCHEMA = "archivo string, hash string, registros bigint"


class RowBalanceError(RuntimeError):
    """Rows were gained or lost between reading, consolidation and writing."""


@dataclass
class PublishResult:
    output: str
    run_id: str
    n_in: int
    n_consolidated: int
    n_out: int
    n_cols: int
    output_bytes: int
    audit_csv: str | None
    figures: dict = field(default_factory=dict)


def run_id_of(now: dt.datetime | None = None) -> str:
    """Run id ``YYYYMMDD_HHMMSS``."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def row_balance(cons: Consolidation) -> DataFrame:
    """n_in, n_consolidated, ok: reader counts against the consolidated, typed and mapped table."""
    n_in = cons.scan.read_meta.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_in"))
    n_cons = cons.typed.agg(F.count(F.lit(1)).cast("long").alias("n_consolidated"))
    return n_in.crossJoin(n_cons).withColumn("ok", F.col("n_in") == F.col("n_consolidated"))


def require_balance(cons: Consolidation) -> tuple[int, int]:
    row = row_balance(cons).first()
    if not row["ok"]:
        raise RowBalanceError(f"input rows {row['n_in']} != consolidated rows {row['n_consolidated']}")
    return row["n_in"], row["n_consolidated"]


def writer(df: DataFrame, opts: WriterOptions):
    """A DataFrameWriter with the dataset's Parquet options."""
    return (
        df.write.option("compression", opts.compression)
        .option("parquet.block.row.count.limit", str(opts.row_group_rows))
        .option("parquet.page.size", str(opts.page_size_bytes))
        .option("parquet.enable.dictionary", str(opts.dictionary).lower())
        .option("parquet.column.statistics.enabled", str(opts.statistics).lower())
    )


def _observations(cons: Consolidation, frame: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach one observation gathering row count and fingerprint during the write.

    ``frame`` must already carry ``_file_rank`` (see ``file_rank``). Rows are hashed in a column
    of their own, since Spark compiles columns but interprets what is observed.
    """
    obs = Observation("publish")
    types = {f.name: f.dataType.typeName() for f in frame.schema.fields}
    parts = [F.col("_file_rank"), F.col("_row")]
    for s in cons.specs[: cons.cfg.hash_columns]:
        c = F.col(f"`{s.published}`")
        parts.append(double_text(c) if types.get(s.published) == "double" else c.cast("string"))
    hashed = frame.withColumn("_hash", row_hash(payload(*parts)))
    return hashed.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.bit_xor("_hash").alias("fingerprint")), obs


def _summary(back: DataFrame) -> dict:
    """``n_out`` and the summary figures of the rows read back."""
    metrics = [F.count(F.lit(1)).alias("n_out")]
    cols = set(back.columns)
    if "extension_17" in cols:
        metrics.append(F.count_if(F.col("extension_17") == F.lit("SI")).alias("n_after_hours"))
    if "grupo_horas" in cols:
        metrics.append(F.count_distinct("grupo_horas").alias("n_bands"))
    if "codigo_iglobal" in cols:
        metrics.append(F.count("codigo_iglobal").alias("n_mapped"))
    if "iso_dow" in cols:
        metrics += [F.count_if(F.col("iso_dow") == F.lit(d)).alias(f"dow_{d}") for d in range(1, 8)]
    return back.agg(*metrics).first().asDict()


def file_places(read_meta: DataFrame) -> DataFrame:
    """archivo_origen, _file_rank and ``_before``: the number of data rows in all files of a lower rank."""
    ranks = file_rank(read_meta).join(read_meta.select(F.col("archivo").alias("archivo_origen"), "n_rows"), "archivo_origen")
    # One row per file.
    lower = Window.orderBy("_file_rank").rowsBetween(Window.unboundedPreceding, -1)
    return ranks.withColumn("_before", F.coalesce(F.sum("n_rows").over(lower), F.lit(0))).drop("n_rows")


def in_file_order(frame: DataFrame, n_rows: int) -> DataFrame:
    """``frame`` sorted by file and row, in partitions that one task can copy one after the other.

    The files' row counts tell each row's place in the whole, and so its partition, without a look at the rows.
    All tasks sort, and keep the result, so that the one that writes the file only copies.
    """
    place = F.col("_before") + F.col("_row") - F.lit(1)
    n = -(-n_rows // ROWS_PER_SORT) or 1
    part = F.least(F.floor(place / ROWS_PER_SORT), F.lit(n - 1)).cast("int")
    return frame.withColumn("_place", place).repartitionById(n, part).sortWithinPartitions("_place").checkpoint()


def publish(
    cons: Consolidation,
    output: str,
    audit_dir: str | None = None,
    *,
    single_file: bool = False,
    by_month: bool = False,
    now: dt.datetime | None = None,
) -> PublishResult:
    """Run the whole consolidation and publish it to ``output`` after verification."""
    spark = cons.inputs.sheet_rows.sparkSession
    cfg = cons.cfg
    run_id = run_id_of(now)
    cons.scan.require_read()
    status = {r["status"]: r["n"] for r in cons.scan.meta.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("files: %s", status)
    for r in cons.scan.meta.where(F.col("status") != F.lit("read")).select("archivo", "status", "reason").take(LOGGED_FILES):
        log.warning("%s %s: %s", r["status"], r["archivo"], r["reason"])
    stats = mapping.dictionary_collapse_stats(mapping.load_dictionary(cons.inputs.article_dictionary)).first()
    mapping.warn_collapsed(stats)

    n_in, n_cons = require_balance(cons)

    frame = cons.typed
    if by_month:
        frame = frame.withColumn(MONTH_COLUMN, F.trunc(F.col("fecha_despacho"), "month").cast("date"))
    out_cols = [c for c in frame.columns if c != "_row"]
    observed, obs = _observations(cons, frame.join(cons.scan.broadcastable(file_places(cons.scan.read_meta)), "archivo_origen"))
    to_write = in_file_order(observed, n_cons).select(*out_cols).coalesce(1) if single_file else observed.select(*out_cols)
    if by_month:
        # Months are brought together in partitions of even size: a large one is split, small ones share a task.
        to_write = to_write.hint("rebalance", F.col(MONTH_COLUMN)).sortWithinPartitions(MONTH_COLUMN)

    staging = f"{output.rstrip('/')}.staging-{run_id}-{storage.uuid.uuid4().hex[:8]}"
    w = writer(to_write, cfg.writer).mode("errorifexists")
    if by_month:
        w = w.partitionBy(MONTH_COLUMN)
    w.parquet(staging)
    figures = obs.get
    back = spark.read.parquet(staging)
    figures |= _summary(back)
    n_out = figures.pop("n_out")
    n_cols = len(back.columns)
    if not (n_in == n_cons == n_out == figures.get("n_rows")):
        storage.delete_own(spark, staging)
        raise RowBalanceError(f"input {n_in}, consolidated {n_cons}, written {n_out}: output not published")

    promote(spark, staging, output, run_id)
    out_bytes = storage.size_bytes(spark, output)

    fp = figures.get("fingerprint")
    figures["dataset_fingerprint"] = None if fp is None else format(fp & (2**64 - 1), "016x")
    _log_figures(figures, n_out)

    csv = None
    if audit_dir is not None:
        manifest = audit_manifest(cons.scan, file_fingerprint(cons.scan, cfg.hash_columns))
        csv = write_audit_csv(manifest, audit_dir, run_id)
    return PublishResult(output, run_id, n_in, n_cons, n_out, n_cols, out_bytes, csv, figures)


def promote(spark, staging: str, output: str, run_id: str) -> None:
    """Move the previous output aside (kept as ``<output>.previous-<run_id>``) and the staging folder in.

    If the second move fails, the previous output is put back.
    """
    previous = f"{output.rstrip('/')}.previous-{run_id}"
    replaces = storage.exists(spark, output)
    if replaces:
        storage.rename(spark, output, previous)
    try:
        storage.rename(spark, staging, output)
    except Exception:
        if replaces:
            storage.rename(spark, previous, output)
        raise


def write_verified(df: DataFrame, output: str, opts: WriterOptions, expected_rows: int, run_id: str) -> int:
    """Write ``df`` to staging, require ``expected_rows`` rows read back, then promote; returns the count."""
    spark = df.sparkSession
    staging = f"{output.rstrip('/')}.staging-{run_id}-{storage.uuid.uuid4().hex[:8]}"
    writer(df, opts).mode("errorifexists").parquet(staging)
    n_out = spark.read.parquet(staging).count()
    if n_out != expected_rows:
        storage.delete_own(spark, staging)
        raise RowBalanceError(f"expected {expected_rows} rows, wrote {n_out}: output not replaced")
    promote(spark, staging, output, run_id)
    return n_out


def _log_figures(fig: dict, n: int) -> None:
    def pct(k):
        return None if not n or fig.get(k) is None else round(100.0 * fig[k] / n, 2)

    log.info("dataset fingerprint %s over %d rows", fig.get("dataset_fingerprint"), n)
    log.info("mapped rows: %s (%s%%)", fig.get("n_mapped"), pct("n_mapped"))
    log.info("after-hours rows: %s (%s%%)", fig.get("n_after_hours"), pct("n_after_hours"))
    log.info("distinct hour bands: %s", fig.get("n_bands"))
    log.info("weekday counts: %s", {d: fig.get(f"dow_{d}") for d in range(1, 8)})


def write_audit_csv(manifest: DataFrame, audit_dir: str, run_id: str) -> str:
    """Write the manifest as ``<audit_dir>/hash_audit_<run_id>.csv`` with a header; return its path.

    The manifest has one row per workbook, so it is written by one task.
    """
    spark = manifest.sparkSession
    tmp = f"{audit_dir.rstrip('/')}/_tmp_hash_audit_{run_id}_{storage.uuid.uuid4().hex[:8]}"
    manifest.select("archivo", "hash", "registros").coalesce(1).write.option("header", True).csv(tmp)
    part = [n for n in storage.list_files(spark, tmp, ".csv")]
    if len(part) != 1:
        storage.delete_own(spark, tmp)
        raise OSError(f"expected one CSV part in {tmp}, found {part}")
    target = f"{audit_dir.rstrip('/')}/hash_audit_{run_id}.csv"
    storage.rename(spark, f"{tmp}/{part[0]}", target)
    storage.delete_own(spark, tmp)
    return target


def read_audit_csv(spark, path: str) -> DataFrame:
    """Read an audit CSV back with ``hash`` kept as text."""
    return spark.read.option("header", True).schema(AUDIT_SCHEMA).csv(path)
