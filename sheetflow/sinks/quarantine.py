"""Publication in two parts: rows that hold together, and rows with missing or impossible values and the reasons.

Both parts are written below one staging folder and go into place by one rename. Readers so see both parts of the old run
or both of the new one, whatever fails in between.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.dates import normalize_date
from sheetflow.functions.numbers import coerce_numeric
from sheetflow.functions.text import normalize_key, patient_key
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import storage
from sheetflow.sinks.publish import RowBalanceError, promote, require_balance, run_id_of, writer

CLEAN, QUARANTINED, REPORT = "clean", "quarantined", "report"


@dataclass
class QuarantineResult:
    """Counts of a run; ``output`` holds the folders ``clean``, ``quarantined`` and ``report`` (rows per file and reason)."""

    output: str
    n_clean: int
    n_quarantined: int


def has_check_character(rut: Column) -> Column:
    """Whether a normalized RUT is a number followed by its modulo-11 check character."""
    digits = F.reverse(F.regexp_extract_all(rut, F.lit("[0-9](?=.)"), F.lit(0)))
    # From the right the digits count 2, 3, 4, 5, 6, 7 times, and then from 2 again.
    weighted = F.transform(digits, lambda d, i: d.cast("int") * (i % 6 + 2))
    check = 11 - F.aggregate(weighted, F.lit(0), lambda total, x: total + x) % 11
    expected = F.when(check == 10, "K").when(check == 11, "0").otherwise(check.cast("string"))
    return F.coalesce(rut.rlike("^[0-9]+[0-9K]$") & (F.substring(rut, -1, 1) == expected), F.lit(False))


def faults(cons: Consolidation) -> Column:
    """The reasons against a row of the typed table, as an array of names."""

    def date(name: str) -> Column:
        spec = next((s for s in cons.input_specs if s.name == name), None)
        if spec is None or spec.role == "date":
            return cons.text(name).cast("date")
        return normalize_date(cons.text(name).cast("string"))

    cfg = cons.cfg
    dispensed, article = date(cfg.date_column), cons.text(cons.article.column_name) if cons.article else F.lit(None).cast("string")
    reasons = {
        "sin_fecha": dispensed.isNull(),
        "sin_articulo": F.coalesce(normalize_key(article), F.lit("")) == "",
        "rut_invalido": ~has_check_character(patient_key(cons.text(cfg.patient_column))),
        "cantidad_invalida": F.coalesce(coerce_numeric(cons.text(cfg.quantity_column).cast("string")), F.lit(0.0)) <= 0,
        "antes_de_receta": dispensed < date(cfg.issue_column),
        "lote_vencido": date(cfg.expiry_column) < dispensed,
    }
    return F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in reasons.items()]))


def publish_with_quarantine(cons: Consolidation, output: str, now: dt.datetime | None = None) -> QuarantineResult:
    """Write sound rows with the published columns, and the others with their place and ``motivos``, below ``output``.

    The parts must add up to the rows read, or the previous output stays.
    """
    spark, run_id = cons.inputs.sheet_rows.sparkSession, run_id_of(now)
    cons.scan.require_read()
    n_in, _ = require_balance(cons)
    # Kept, so that every row is typed and checked once for both parts.
    checked = storage.materialize(cons.typed.withColumn("motivos", faults(cons)))
    staging = f"{output.rstrip('/')}.staging-{run_id}-{storage.uuid.uuid4().hex[:8]}"

    def write(part: DataFrame, name: str) -> DataFrame:
        writer(part, cons.cfg.writer).parquet(f"{staging}/{name}")
        return spark.read.parquet(f"{staging}/{name}")

    clean = write(checked.where(F.size("motivos") == 0).drop("_row", "motivos"), CLEAN).count()
    held = write(checked.where(F.size("motivos") > 0), QUARANTINED)
    quarantined = held.count()
    if clean + quarantined != n_in:
        storage.delete_own(spark, staging)
        raise RowBalanceError(f"read {n_in} rows, wrote {clean} clean and {quarantined} quarantined ones: output not replaced")
    write(reasons_by_row(held).groupBy("archivo_origen", "motivo").agg(F.count(F.lit(1)).alias("n_rows")), REPORT)
    promote(spark, staging, output, run_id)
    return QuarantineResult(output, clean, quarantined)


def reasons_by_row(quarantined: DataFrame) -> DataFrame:
    """archivo_origen, _row, motivo: one row for each reason."""
    return quarantined.select("archivo_origen", F.col("_row").cast("long").alias("_row"), F.explode("motivos").alias("motivo"))
