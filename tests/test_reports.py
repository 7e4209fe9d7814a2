"""Every report over three small workbooks, with the expected rows written down."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sheetflow import jobs
from tests.workbooks import rows, tables

HEADER = ["N°", "RUT", "ARTICULO", "FECHA DESPACHO", "HORA DESPACHO", "SUCURSAL", "CANTIDAD DESPACHADA", "NUMERO RCETA", "LOTE",
          "FECHA VENCIMIENTO", "FECHA GENERACION RECETA", "EDAD AÑOS"]
# Made-up dispensings. 1 April 2024 is a Monday; 0.5 and 0.75 of a day are noon and 18:00.
NORTH = [
    ["1", "1.1-k", "aspirina ", "01-04-2024", "0.5", "Norte", "2", "1001", "L1", "01-03-2024", "31-03-2024", "34"],
    ["2", "11K", "Otra", "01-04-2024", "0.75", "norte ", "3", "1001.0", "L2", "01-01-2025", "02-04-2024", "39"],
    [],
    ["3", "2-7", "Vacia", "02-04-2024", None, "Sur", "30 COMP", "1002", "L1", "02-04-2024", "30-03-2024", "8"],
    ["3", "2-7", "Vacia", "02-04-2024", None, "Sur", "30 COMP", "1002", "L1", "02-04-2024", "30-03-2024", "8"],
    [" ", None]]
SOUTH = [["1", "2-7", "ASPIRINA", "nunca", "Sur", "1002"]]
DICTIONARY = [("ASPIRINA", None), (" aspirina", "A1 "), ("Aspirina", "A0"), ("Vacia", None), (None, "Z"), ("sobra", "S1"), ("sobra", "S1")]

A, B, C = "a.xlsx", "b.xlsx", "c.xlsx"
APRIL, FIRST, SECOND = dt.date(2024, 4, 1), dt.date(2024, 4, 1), dt.date(2024, 4, 2)
NOON, EVENING = "12:00-12:59", "18:00-18:59"

EXPECTED = {
    jobs.list_workbooks: [(f"datos_entrada/{f}", f) for f in (A, B, C, "_d.xlsx")],
    jobs.file_row_counts: [(A, 5), (B, 1), (C, 0)],
    jobs.consolidated_columns: [*[(i + 1, name, A) for i, name in enumerate([*HEADER, "archivo_origen"])], (14, "Extra", C)],
    jobs.schema_drift_report: [*[(h, 1 + (h in ("N°", "RUT", "ARTICULO", "FECHA DESPACHO", "SUCURSAL", "NUMERO RCETA")) + (h == "N°"),
                                  1 + (h not in ("N°", "RUT", "ARTICULO", "FECHA DESPACHO", "SUCURSAL", "NUMERO RCETA")) - (h == "N°"))
                                 for h in HEADER], ("Extra", 1, 2)],
    jobs.select_article_column: [("ARTICULO", "prefix")],
    jobs.load_dictionary: [(0, "ASPIRINA", None), (1, "aspirina", "A1"), (2, "Aspirina", "A0"), (3, "Vacia", None), (4, None, "Z"),
                           (5, "sobra", "S1"), (6, "sobra", "S1")],
    jobs.dedup_dictionary: [("ASPIRINA", "A1"), ("SOBRA", "S1"), ("VACIA", None)],
    jobs.dictionary_collapse_stats: [(7, 3, 4)],
    jobs.dictionary_conflicts: [("ASPIRINA", 3, 2, "A1", ["A0", "A1"])],
    jobs.mapping_coverage: [(6, 2, 4, 200 / 6)],
    jobs.label_unmapped: [(A, 1, "A1"), *[(A, i, "SIN_HOMOLOGAR") for i in (2, 3, 4, 5)], (B, 1, "A1")],
    jobs.unmapped_article_ranking: [("VACIA", 2, 1, True, 1), ("OTRA", 1, 1, False, 2), (None, 1, 1, False, 3)],
    jobs.unused_dictionary_keys: [("SOBRA", "S1")],
    jobs.repeated_dispense_rows: [(A, 4, 2)],
    jobs.after_hours_share: [(6, 1, 100 / 6)],
    jobs.distinct_hour_bands: [(2,)],
    jobs.weekday_distribution: [(1, "Lunes", 2, 200 / 6), (2, "Martes", 2, 200 / 6)],
    jobs.count_by_weekday_name: [(1, "Lunes", 2), (2, "Martes", 2), (None, None, 2)],
    jobs.count_by_hour_band: [(NOON, 1), (EVENING, 1), (None, 4)],
    jobs.branch_weekday_hour_counts: [("NORTE", 1, NOON, 1, 0, 1), ("NORTE", 1, EVENING, 1, 1, 0), ("SUR", 2, None, 2, 0, 0),
                                      ("SUR", None, None, 1, 0, 1), (None, None, None, 1, 0, 0)],
    jobs.daily_branch_counts: [(FIRST, "NORTE", 2, 1, 1), (SECOND, "SUR", 2, 1, 0), (None, "SUR", 1, 1, 1), (None, None, 1, 0, 0)],
    jobs.after_hours_by_branch: [("NORTE", 2, 1, 50.0), ("SUR", 3, 0, 0.0), (None, 1, 0, 0.0)],
    jobs.monthly_article_quantity: [(APRIL, "A1", 1, 2.0), (APRIL, None, 3, 3.0), (None, "A1", 1, None), (None, None, 1, None)],
    jobs.prescription_item_counts: [(1001.0, 2, 2, 5.0, 1), (1002.0, 3, 2, None, 2)],
    jobs.dispense_delay_distribution: [(1, 1), (-1, 1), (3, 2)],
    jobs.age_band_distribution: [(30, 2, 1), (0, 2, 1), (None, 2, 1)],
    jobs.approx_distinct_patients_by_month: [(APRIL, 4, 2)],
    jobs.approx_dispense_time_quantiles: [("NORTE", 2, 43_200, 64_800)],
    jobs.approx_top_articles: [("ASPIRINA", 2), ("OTRA", 1), ("VACIA", 2)],
    jobs.expired_lot_dispenses: [(A, 1, "L1", FIRST, dt.date(2024, 3, 1), 31)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    south = ["N°", "RUT", "ARTICULO", "FECHA DESPACHO", "SUCURSAL", "NUMERO RCETA"]
    made = tables(spark, {A: [HEADER, *NORTH], B: [south, *SOUTH], C: [["N°", "Extra"]], "_d.xlsx": [["N°"], ["1"]]}, DICTIONARY)
    out = str(tmp_path_factory.mktemp("tables"))
    made.workbook_files.write.parquet(f"{out}/workbook_files.parquet")
    made.sheet_rows.write.parquet(f"{out}/sheet_rows.parquet")
    made.article_dictionary.write.parquet(f"{out}/article_dictionary.parquet")
    made.column_roles.write.parquet(f"{out}/column_roles.parquet")
    spark.createDataFrame([], "run_id string, run_at timestamp, archivo string, hash string, registros long").write.parquet(
        f"{out}/audit_history.parquet")
    return out


def comparable(found: list[tuple]) -> list[tuple]:
    return sorted((tuple(round(float(v), 9) if isinstance(v, float | Decimal) else v for v in r) for r in found), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_rows(spark, folder, job):
    assert comparable(rows(job(spark, folder))) == comparable(EXPECTED[job])


def test_status_of_every_listed_workbook(spark, folder):
    found = {r.archivo: (r.status, r.n_rows, r.reason is None) for r in jobs.file_status_report(spark, folder).collect()}
    assert found == {A: ("read", 5, True), B: ("read", 1, True), C: ("read", 0, True), "_d.xlsx": ("skipped", None, False)}


def test_ordered_reports_keep_their_order(spark, folder):
    assert [r.grupo_horas for r in jobs.count_by_hour_band(spark, folder).collect()] == [NOON, EVENING, None]
    assert [r.iso_dow for r in jobs.weekday_distribution(spark, folder).collect()] == [1, 2]


def test_cells_of_data_rows(spark, folder):
    found = rows(jobs.ingest_cells(spark, folder).where("column_name IN ('ARTICULO', 'HORA DESPACHO')"))
    assert found == sorted([(A, 1, "ARTICULO", "aspirina"), (A, 1, "HORA DESPACHO", "0.5"), (A, 2, "ARTICULO", "Otra"), (A, 2, "HORA DESPACHO", "0.75"),
                            (A, 4, "ARTICULO", "Vacia"), (A, 5, "ARTICULO", "Vacia"), (B, 1, "ARTICULO", "ASPIRINA")], key=repr)
