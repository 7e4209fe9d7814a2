"""Workbooks whose headers meet the names that a run gives out or uses itself."""

from __future__ import annotations

from sheetflow.operators.schema import standardize_names
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import storage
from sheetflow.sinks.publish import publish
from sheetflow.sinks.refresh import remap_codes
from tests.workbooks import rows, tables

HEADER = ["ARCHIVO ORIGEN", "ARTICULO", "ARTICULO NORM", "%", "A", "a", "a 2", "a 2 2", "a 2 2 2", "FECHA DESPACHO", "Ñ", "N"]
RECORD = ["own text", "aspirina", "my text", "x", "1", "2", "3", "4", "5", "01-01-2024", "6", "7"]


def test_every_header_is_published_under_a_name_of_its_own(spark):
    cons = Consolidation(tables(spark, {"f.xlsx": [HEADER, RECORD]}))
    names = {r.column_name: r.standard_name for r in standardize_names(cons.columns_df).collect()}
    assert len(set(names.values())) == len(HEADER) + 1 and "" not in names.values()
    assert (names["archivo_origen"], names["ARCHIVO ORIGEN"], names["%"], names["a"]) == ("archivo_origen", "archivo_origen_2", "columna", "a_2")

    output = f"{storage.scratch(spark, 'header-test')}/data"
    publish(cons, output)
    before = spark.read.parquet(output)
    row = before.first().asDict()
    assert (row["archivo_origen"], row["archivo_origen_2"], row["articulo_norm"], row["columna"]) == ("f.xlsx", "own text", "my text", "x")
    assert row["codigo_iglobal"] == "A1" and sorted(v for v in row.values() if v in set("1234567")) == list("1234567")

    expected = [tuple("B2" if c == "codigo_iglobal" else v for c, v in row.items())]
    remap_codes(output, tables(spark, {"f.xlsx": [HEADER]}, [("Aspirina", "B2")]).article_dictionary)
    assert rows(spark.read.parquet(output)) == expected
