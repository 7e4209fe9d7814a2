"""A copy of the dataset for sharing: no direct patient identifiers, but each patient's records stay linked.

Patients and prescriptions get keyed pseudonyms (HMAC-SHA256), which nobody without the key can find by trying all
numbers. The key travels inside the function that Python workers run. It is no part of a query plan, so neither
plans, logs nor event logs show it, and neither the key nor a table of pseudonyms is written anywhere.
"""

from __future__ import annotations

import datetime as dt
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetflow.functions.text import patient_key
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks.publish import require_balance, run_id_of, write_verified

#: The published columns that may be shared; every other column stays behind.
SHARED_COLUMNS = (
    "fecha_generacion_receta date, hora_generacion_receta string, fecha_vigencia_receta date, tipo_receta string, estado string, "
    "sexo string, edad_anos double, pueblo_originario string, articulo_original string, id_articulo_hijo double, "
    "forma_farmaceutica string, concentracion string, total_recetado double, cant_por_periodicidad double, "
    "total_prescripciones_por_receta double, fecha_proximo_despacho date, fecha_despacho date, hora_despacho string, "
    "cantidad_despachada string, lote string, fecha_vencimiento date, sucursal string, tipo_despacho string, "
    "fecha_despacho_domicilio date, hora_despacho_domicilio string, archivo_origen string, extension_17 string, grupo_horas string, "
    "iso_dow int, codigo_iglobal string")


def pseudonyms(key: bytes, kind: str) -> Callable[[Column], Column]:
    """A function from texts to their pseudonyms as ``kind``, 64 hex digits; null stays null.

    The kind is part of what is signed, so a patient and a prescription with the same number differ.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    prefix = f"{kind}:".encode()

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else hmac.digest(key, prefix + v.encode(), "sha256").hex() for v in values], dtype=object)

    return pseudonym


def publish_deidentified(cons: Consolidation, output: str, key: bytes, now: dt.datetime | None = None) -> int:
    """Publish the shareable columns of every row to ``output`` after the usual row checks; return the row count.

    Fails when ``key`` is empty. A column that no workbook has is null.
    """
    patient, prescription = pseudonyms(key, "patient"), pseudonyms(key, "prescription")
    cons.scan.require_read()
    _, n_rows = require_balance(cons)
    held = cons.published()
    shared = [(F.col(name) if name in held.columns else F.lit(None)).cast(kind).alias(name)
              for name, kind in (c.split() for c in SHARED_COLUMNS.split(", "))]
    # Adding zero turns -0.0, which equals 0.0, into it.
    receta = (cons.text("ID RECETA").cast("double") + F.lit(0.0)).cast("string")
    safe = held.select(patient(patient_key(cons.text(cons.cfg.patient_column).cast("string"))).alias("paciente_id"),
                       prescription(receta).alias("receta_id"), *shared)
    return write_verified(safe, output, cons.cfg.writer, n_rows, run_id_of(now))
