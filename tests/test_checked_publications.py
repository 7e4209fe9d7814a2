"""Publications that remove copies, set faulty rows apart or hide patients, over small made-up workbooks."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.text import patient_key
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import quarantine, storage
from sheetflow.sinks.distinct import publish_distinct
from sheetflow.sinks.publish import RowBalanceError
from sheetflow.sinks.sharing import publish_deidentified
from tests.workbooks import rows, tables

HEADER = ["N°", "ID RECETA", "RUT", "NOMBRE", "ARTICULO", "FECHA DESPACHO", "CANTIDAD DESPACHADA", "FECHA VENCIMIENTO", "FECHA GENERACION RECETA"]
GOOD = ["1", "7", "12.345.678-5", "Ana", "aspirina", "02-01-2024", "3", "01-01-2025", "01-01-2024"]


def changed(**values: str | None) -> list:
    """The good record with other values in the columns named by their first word."""
    places = {"n": 0, "receta": 1, "rut": 2, "nombre": 3, "articulo": 4, "despacho": 5, "cantidad": 6, "vence": 7, "generada": 8}
    record = list(GOOD)
    for name, value in values.items():
        record[places[name]] = value
    return record


def test_copies_are_published_once(spark):
    other, blank = changed(nombre="Eva"), [None] * 9
    b = [HEADER, changed(n="9", receta="7.0", despacho="2/1/2024"), other, other, ["5", *blank[1:]], blank, changed(nombre="")]
    books = {"b.xlsx": b, "a.xlsx": [HEADER, changed(nombre="Leo"), GOOD]}
    root = storage.scratch(spark, "distinct-test")
    columns = ["numero_fila", "nombre", "archivo_origen", "n_copias", "n_archivos"]
    result = publish_distinct(Consolidation(tables(spark, books)), f"{root}/data")
    once = rows(spark.read.parquet(result.output).select(*columns))
    assert once == [(1.0, "Ana", "a.xlsx", 2, 2), (1.0, "Eva", "b.xlsx", 2, 1), (1.0, "Leo", "a.xlsx", 1, 1), (1.0, None, "b.xlsx", 1, 1)]
    assert rows(spark.read.parquet(result.report)) == [("a.xlsx", 2, 2, 0, 0), ("b.xlsx", 6, 2, 2, 2)]

    again = publish_distinct(Consolidation(tables(spark, books | {"z.xlsx": b})), f"{root}/data")
    assert [r[:3] for r in rows(spark.read.parquet(again.output).select(*columns))] == [r[:3] for r in once]


def test_check_characters(spark):
    """Numbers whose check character is a digit, K and 0, and others that only look like it."""

    def check(number: int) -> str:
        total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(str(number))))
        return "0123456789K0"[11 - total % 11]

    texts = {f"{n}-{c}": c == check(n) for n in [*range(1, 60), 30686957, 12345678901234] for c in "0123456789K"}
    texts |= {"": False, "k": False, "5": False, "12.345.678-5 ": True, "1a-9": False, "1 - 9": True}
    table = spark.createDataFrame(list(texts.items()), "rut string, valid boolean")
    found = table.withColumn("found", quarantine.has_check_character(patient_key(F.col("rut"))))
    assert rows(found.where("found <> valid or found is null")) == []


FAULTY = {
    2: (changed(despacho="31-02-2024"), ["sin_fecha"]), 3: (changed(articulo=" "), ["sin_articulo"]),
    4: (changed(rut="12.345.678-6", cantidad="3 COMP"), ["cantidad_invalida", "rut_invalido"]), 5: (changed(cantidad="0"), ["cantidad_invalida"]),
    6: (changed(generada="03-01-2024"), ["antes_de_receta"]), 7: (changed(vence="01-01-2024", generada=None), ["lote_vencido"]),
    8: ([None] * 8 + ["x"], ["cantidad_invalida", "rut_invalido", "sin_articulo", "sin_fecha"])}


def test_faulty_rows_are_set_apart(spark, monkeypatch):
    first, second = ({"a.xlsx": [HEADER, record, *[r for r, _ in FAULTY.values()]]} for record in (GOOD, changed(nombre="Eva")))
    output = f"{storage.scratch(spark, 'quarantine-test')}/data"
    result = quarantine.publish_with_quarantine(Consolidation(tables(spark, first)), output)
    assert (result.n_clean, result.n_quarantined) == (1, 7)
    held = quarantine.reasons_by_row(spark.read.parquet(f"{output}/quarantined"))
    assert rows(held) == [("a.xlsx", n, reason) for n, (_, reasons) in FAULTY.items() for reason in reasons]
    assert ("a.xlsx", "cantidad_invalida", 3) in rows(spark.read.parquet(f"{output}/report"))

    rename = storage.rename

    def failing(session, source, target):
        if ".staging-" in source:
            raise OSError("store is away")
        rename(session, source, target)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(storage, "rename", failing)
        quarantine.publish_with_quarantine(Consolidation(tables(spark, second)), output)
    assert [r.nombre for r in spark.read.parquet(f"{output}/clean").collect()] == ["Ana"]
    assert spark.read.parquet(f"{output}/quarantined").count() == 7
    monkeypatch.setattr(quarantine, "require_balance", lambda cons: (9, 9))
    with pytest.raises(RowBalanceError):
        quarantine.publish_with_quarantine(Consolidation(tables(spark, second)), output)
    assert [r.nombre for r in spark.read.parquet(f"{output}/clean").collect()] == ["Ana"]


def test_shared_copy_hides_patients(spark):
    key = b"made up for this test"
    books = {"a.xlsx": [HEADER, GOOD, changed(rut="123456785", receta="8"), changed(rut=" - ", receta="x")], "b.xlsx": [HEADER, changed(rut="7")]}
    cons, root = Consolidation(tables(spark, books)), storage.scratch(spark, "sharing-test")
    assert publish_deidentified(cons, f"{root}/data", key) == 4
    shared = spark.read.parquet(f"{root}/data")

    def signed(text: str) -> str:
        return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    ana, seven, eight = signed("patient:123456785"), signed("prescription:7.0"), signed("prescription:8.0")
    assert rows(shared.select("paciente_id", "receta_id")) == sorted(
        [(ana, seven), (ana, eight), (None, None), (signed("patient:7"), seven)], key=repr)
    assert len(shared.columns) == 32 and not {"rut", "nombre", "id_receta", "numero_fila"} & set(shared.columns)
    for absent in (b"", None):
        with pytest.raises(ValueError, match="secret key"):
            publish_deidentified(cons, f"{root}/none", absent)
