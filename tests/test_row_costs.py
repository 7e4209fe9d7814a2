"""Short cuts for the usual cell give what the full rules give, and plans use them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.dates import normalize_date, normalize_dates
from sheetflow.functions.hashing import double_text
from sheetflow.functions.text import is_blank_row
from sheetflow.operators.audit import file_rank
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import publish, storage
from tests.workbooks import tables

HEADER = ["ID RECETA", "FECHA DESPACHO", "HORA DESPACHO", "ARTICULO", "LOTE"]


@pytest.fixture(scope="module")
def cons(spark):
    # Records made up for this test: outer tabs and spaces, an empty cell, a date that doesn't exist.
    return Consolidation(tables(spark, {"a.xlsx": [
        HEADER,
        ["1", "5-1-2024", "0.75", "aspirina", " L1 "],
        ["2", "\t31-02-2024 ", " 0.25\t", "\tASPIRINA ", " \t"],
        [None, None, None, "otro", "L 2"],
    ]}))


def test_cells_lose_outer_spaces_and_tabs(cons):
    rows = cons.typed.orderBy("_row").select("id_receta", "fecha_despacho", "hora_despacho", "articulo_original", "lote", "codigo_iglobal").collect()
    assert [tuple(r) for r in rows] == [
        (1.0, dt.date(2024, 1, 5), "18:00:00", "aspirina", "L1", "A1"),
        (2.0, None, "06:00:00", "ASPIRINA", None, "A1"),
        (None, None, None, "otro", "L 2", None),
    ]


def test_dates_of_an_array_are_those_of_its_texts(spark):
    texts = ["5-1-2024", "31-02-2024", "29-2-2024", "1/2/70", "010223", "3 jan 2020", "0-0-0000", "1-1-0000", "31-12-9999", "2024-01-05", "1-1-2024\n", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    pairs = frame.select(normalize_date(F.col("t")).cast("string"), normalize_dates(F.array("t"))[0].cast("string")).collect()
    assert [a for a, _ in pairs] == [b for _, b in pairs] and pairs[0][1] == "2024-01-05" and pairs[1][1] is None


def test_doubles_print_six_digits_whole_or_not(spark):
    frame = spark.createDataFrame([(x,) for x in (-0.0, -5.0, 2.5, 1e15, 1e14, float("nan"))], "x double")
    assert [r[0] for r in frame.select(double_text(F.col("x"))).collect()] == [
        "0.000000", "-5.000000", "2.500000", "1000000000000000.000000", "100000000000000.000000", "NaN"]


def test_rows_without_text_are_blank(spark):
    frame = spark.createDataFrame([(c,) for c in (None, [], [None, " \t"], [None, "\n"], [" ", "a"])], "c array<string>")
    assert [r[0] for r in frame.select(is_blank_row(F.col("c"))).collect()] == [True, True, True, False, False]


def test_rows_are_hashed_before_they_are_observed(cons):
    """Observed expressions are interpreted, so they only combine what a column has computed."""
    observed, _ = publish._observations(cons, cons.typed.join(file_rank(cons.scan.read_meta), "archivo_origen"))
    plan = observed._jdf.queryExecution().analyzed().toString()
    assert "xxhash64" in plan and "xxhash64" not in next(line for line in plan.splitlines() if "CollectMetrics" in line)


def test_plain_dates_are_read_without_a_pattern(spark):
    dates = spark.createDataFrame([(["5-1-2024"],)], "t array<string>").select(normalize_dates(F.col("t")))
    assert "d-M-yyyy" not in dates._jdf.queryExecution().analyzed().toString()


def test_summary_figures_describe_the_published_rows(spark, cons):
    figures = publish.publish(cons, f"{storage.scratch(spark, 'figures')}/dataset").figures
    assert (figures["n_rows"], figures["n_after_hours"], figures["n_bands"], figures["n_mapped"], figures["dow_5"]) == (3, 1, 2, 2, 1)
