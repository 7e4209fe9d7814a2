"""Publication with every dispensing once, although exports overlap, repeat rows or are copied whole.

Rows are compared by a digest of their typed values, so the search for copies shuffles digests and positions only. Equal rows
of one file are brought together first and then those of all files, which keeps a row that occurs everywhere from
gathering in one task. The chosen positions then pick their rows: by a broadcast as long as there are few enough of them,
else by a join on file and row, whose keys are all different.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.hashing import content_digest
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import storage
from sheetflow.sinks.publish import RowBalanceError, run_id_of, write_verified
from sheetflow.sources.workbooks import size_checked_broadcast

log = logging.getLogger(__name__)

#: Header of the running number that an export gives its rows; it says nothing about the dispensing.
ROW_NUMBER = "N°"
POSITION = ["archivo_origen", "_row"]


@dataclass
class DistinctResult:
    output: str
    report: str  # table of archivo, n_leidas, n_publicadas, n_copias, n_vacias
    n_rows: int


def dispensing_digest(cons: Consolidation) -> Column:
    """Digest of the values of a typed row that make a dispensing; null for rows without any."""
    types = {f.name: f.dataType.typeName() for f in cons.typed.schema}
    return content_digest([(F.col(f"`{s.published}`"), types[s.published]) for s in cons.input_specs if s.name != ROW_NUMBER])


def file_report(cons: Consolidation, in_files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per read file: rows read, published, removed as copies and left out as empty."""
    found = in_files.groupBy("archivo_origen").agg(
        F.sum(F.when(F.col("digest").isNotNull(), F.col("n"))).alias("filled"), F.sum(F.when(F.col("digest").isNull(), F.col("n"))).alias("n_vacias"))
    kept = chosen.groupBy("archivo_origen").agg(F.count(F.lit(1)).alias("n_publicadas"))
    files = cons.scan.read_meta.select(F.col("archivo").alias("archivo_origen"), F.col("n_rows").alias("n_leidas"))
    joined = files.join(found, "archivo_origen", "full").join(kept, "archivo_origen", "full").na.fill(0)
    return joined.select(F.col("archivo_origen").alias("archivo"), "n_leidas", "n_publicadas",
                         (F.col("filled") - F.col("n_publicadas")).alias("n_copias"), "n_vacias")


def publish_distinct(cons: Consolidation, output: str, now: dt.datetime | None = None) -> DistinctResult:
    """Publish one row per set of copies to ``output``, with ``n_copias`` rows in ``n_archivos`` files behind it.

    The row comes from the first file by name, and there from the first place. The counts of every file must add up to the
    rows that its reader saw, and those of the sets to all rows that hold a dispensing; else nothing is published.
    """
    spark, run_id = cons.inputs.sheet_rows.sparkSession, run_id_of(now)
    cons.scan.require_read()
    digests = cons.typed.select(*POSITION, dispensing_digest(cons).alias("digest"))
    in_files = storage.materialize(digests.groupBy("digest", "archivo_origen").agg(
        F.min("_row").alias("_row"), F.count(F.lit(1)).alias("n")))
    sets = in_files.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct(*POSITION)).alias("first"), F.sum("n").alias("n_copias"), F.count(F.lit(1)).alias("n_archivos"))
    chosen = storage.materialize(sets.select("first.*", "n_copias", "n_archivos"))

    report = f"{output.rstrip('/')}.report-{run_id}"
    file_report(cons, in_files, chosen).write.parquet(report)
    counts = spark.read.parquet(report).agg(
        F.count_if(F.col("n_leidas") != F.col("n_publicadas") + F.col("n_copias") + F.col("n_vacias")).alias("wrong"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_leidas", "n_publicadas", "n_copias", "n_vacias")]).first()
    n_sets = chosen.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_copias"), F.lit(0)).alias("copies")).first()
    log.info("rows read, published, removed as copies, empty: %s; by file: %s", counts[1:], report)
    if counts["wrong"] or n_sets["copies"] != counts["n_publicadas"] + counts["n_copias"]:
        raise RowBalanceError(f"the rows of {counts['wrong']} files don't add up, see {report}: output not published")

    columns = [F.col(f"`{c}`") for c in cons.published().columns]
    rows = cons.typed.join(size_checked_broadcast(chosen, n_sets["n"], cons.cfg.broadcast_max_rows), POSITION)
    write_verified(rows.select(*columns, "n_copias", "n_archivos"), output, cons.cfg.writer, n_sets["n"], run_id)
    return DistinctResult(output, report, n_sets["n"])
