"""Incremental maintenance of a published dataset: per-file replacement and code remapping.

Both jobs build the complete new version of the dataset in a staging folder and
promote it in one step, so readers see either the old or the new version and
never a half-replaced file. Rows of untouched workbooks are copied from the
published Parquet (a columnar scan), not recomputed from the workbooks.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.config import RunConfig
from sheetflow.functions.text import normalize_key
from sheetflow.operators import mapping
from sheetflow.operators.audit import ADDED, CHANGED, REMOVED, audit_manifest, file_fingerprint, manifest_diff
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks.publish import RowBalanceError, run_id_of, write_audit_csv, write_verified

log = logging.getLogger(__name__)


@dataclass
class RefreshResult:
    output: str
    run_id: str
    n_replaced_files: int
    n_removed_files: int
    n_rows: int
    audit_csv: str | None


def _renamed(published: DataFrame, current: Consolidation) -> DataFrame:
    """Rows of an earlier version under the names that ``current`` gives to the same headers.

    Names that differ only in case get suffixes in file order, so new files can change them.
    """
    names = {s.name: s.published for s in current.specs}
    columns = {names.get(f.metadata["header"]) if "header" in f.metadata else f.name: F.col(f"`{f.name}`") for f in published.schema}
    if "extension_17" not in columns:
        # No earlier file had a dispensing time; such rows don't count as after hours.
        columns["extension_17"] = F.lit("NO")
    wanted = current.published().columns
    return published.select(*[c.alias(name) for name, c in columns.items() if name in wanted])


def replace_changed_files(
    published: str,
    previous_manifest: DataFrame,
    current: Consolidation,
    audit_dir: str | None = None,
    now: dt.datetime | None = None,
) -> RefreshResult:
    """Bring ``published`` up to date with the current folder, file by file.

    ``previous_manifest`` (archivo, hash, registros) describes the published
    version, with fingerprints over all columns (``file_fingerprint(scan, None)``). Files the manifest diff calls added or changed get all their rows
    recomputed; removed files lose their rows; every other row is kept as is.
    """
    spark = current.inputs.sheet_rows.sparkSession
    run_id = run_id_of(now)
    # All columns count here: an edit anywhere in a file must reach the published rows.
    manifest = audit_manifest(current.scan, file_fingerprint(current.scan, None)).persist()
    diff = manifest_diff(previous_manifest, manifest)
    touched = diff.where(F.col("status").isin(ADDED, CHANGED, REMOVED)).select(
        F.col("archivo").alias("archivo_origen"), "status"
    ).persist()
    counts = {r["status"]: r["n"] for r in touched.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    replaced = touched.where(F.col("status") != F.lit(REMOVED)).select("archivo_origen")
    fresh = current.typed.join(replaced, "archivo_origen", "left_semi")
    expected_fresh = (
        manifest.join(replaced.withColumnRenamed("archivo_origen", "archivo"), "archivo", "left_semi")
        .agg(F.coalesce(F.sum("registros"), F.lit(0)).alias("n"))
        .first()["n"]
    )
    n_fresh = fresh.count()
    if n_fresh != expected_fresh:
        raise RowBalanceError(f"replaced files: read {expected_fresh} rows, consolidated {n_fresh}")
    kept = _renamed(spark.read.parquet(published), current).join(touched.select("archivo_origen"), "archivo_origen", "left_anti")
    n_kept = kept.count()
    new = kept.unionByName(fresh.drop("_row"), allowMissingColumns=True)
    new = new.select(*[F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata) for f in current.published().schema])
    n = write_verified(new, published, current.cfg.writer, n_kept + n_fresh, run_id)
    audited = audit_manifest(current.scan, file_fingerprint(current.scan, current.cfg.hash_columns))
    csv = write_audit_csv(audited, audit_dir, run_id) if audit_dir else None
    manifest.unpersist()
    touched.unpersist()
    return RefreshResult(published, run_id, counts.get(ADDED, 0) + counts.get(CHANGED, 0), counts.get(REMOVED, 0), n, csv)


def remap_codes(
    published: str,
    dictionary_raw: DataFrame,
    article_column: str = "articulo_original",
    cfg: RunConfig = RunConfig(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Recompute ``codigo_iglobal`` of a published dataset from the current dictionary.

    Every other column and the row count stay unchanged; the new version
    replaces the old one only once it is completely written. Returns the
    coverage of the new codes (see ``mapping_coverage``).
    """
    spark = dictionary_raw.sparkSession
    run_id = run_id_of(now)
    old = spark.read.parquet(published)
    if article_column not in old.columns:
        raise ValueError(f"published dataset has no article column {article_column!r}")
    columns = old.columns if "codigo_iglobal" in old.columns else [*old.columns, "codigo_iglobal"]
    dictionary = mapping.dedup_dictionary(mapping.load_dictionary(dictionary_raw))
    # A published column may have the key's name; it is set aside and comes back as it was.
    own = {"articulo_norm": "_own_articulo_norm"}
    keyed = old.drop("codigo_iglobal").withColumnsRenamed(own).withColumn(
        "articulo_norm", normalize_key(F.col(f"`{own.get(article_column, article_column)}`")))
    remapped = mapping.attach_codes(keyed, dictionary, cfg.broadcast_max_rows).select(
        *[F.col(f"`{own.get(c, c)}`").alias(c, metadata=old.schema[c].metadata if c in old.columns else {}) for c in columns])
    n_old = old.count()
    write_verified(remapped, published, cfg.writer, n_old, run_id)
    coverage = mapping.mapping_coverage(spark.read.parquet(published).select("codigo_iglobal"))
    row = coverage.first()
    log.info("coverage after remap: %s of %s rows (%s%%)", row["n_mapped"], row["n_rows"], row["pct_mapped"])
    return coverage
