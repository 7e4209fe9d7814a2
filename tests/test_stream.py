"""Workbooks that arrive one by one against a publication of all of them at once."""

from __future__ import annotations

import pytest

from sheetflow.config import RunConfig
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks import storage
from sheetflow.streaming.ingest import WorkbookIngest, hour_band_counts, published_rows, read_table
from tests.test_publication import HEADER, inputs, record, rows

#: Made up: the earliest name arrives last and spells a header in its own way; one file has no dispensing time.
WORKBOOKS = {
    "c.xlsx": [[*HEADER, "Lote"], record(1, "x"), record(2, "y", "no date")],
    "b.xlsx": [HEADER[:4], record(3, "")[:4]],
    "a.xlsx": [[*HEADER, "LOTE"], record(4, "z")],
}
ADDED = RunConfig(added_columns=(("lot", "coalesce(lote, 'none')"),))


def ingest(spark, tables, root: str) -> WorkbookIngest:
    return WorkbookIngest(tables.sheet_rows, tables.article_dictionary, tables.column_roles, root)


def arrive(handler: WorkbookIngest, tables, number: int) -> None:
    name = list(WORKBOOKS)[number]
    handler(tables.workbook_files.where(f"file_name = '{name}'"), number)


def test_arrivals_equal_a_publication_even_after_a_crash(spark, monkeypatch):
    tables, root = inputs(spark, WORKBOOKS), storage.scratch(spark, "stream-test")
    handler = ingest(spark, tables, root)
    arrive(handler, tables, 0)
    commit = WorkbookIngest._commit

    def failing(self, df, name, *args, **kwargs):
        if name == "manifest":
            raise OSError("no space left")
        commit(self, df, name, *args, **kwargs)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(WorkbookIngest, "_commit", failing)
        arrive(handler, tables, 1)
    for number in (1, 2, 2):
        arrive(handler, tables, number)

    whole = Consolidation(tables, ADDED).published()
    streamed = published_rows(spark, root, ADDED)
    assert streamed.columns == whole.columns and {"lote", "lote_2", "lot"} <= set(whole.columns)
    assert rows(streamed) == rows(whole)
    assert read_table(spark, root, "manifest").count() == 3
    # A missing time counts in the group without a band, and so does a missing date.
    assert sorted((str(r.fecha_despacho), r.grupo_horas, r.n_rows) for r in hour_band_counts(spark, root).collect() if r.grupo_horas) == [
        ("2024-01-03", "18:00-18:59", 2), ("None", "18:00-18:59", 1)]
    assert sum(r.n_rows for r in hour_band_counts(spark, root).collect()) == 4


def test_hour_bands_count_the_stored_rows(spark, monkeypatch):
    """A batch is run again after a crash, when its made-up workbook has one more record: both tables keep the first state."""
    early, root = inputs(spark, {"c.xlsx": WORKBOOKS["c.xlsx"]}), storage.scratch(spark, "stream-test")
    late = inputs(spark, {"c.xlsx": [*WORKBOOKS["c.xlsx"], record(3, "z")]})
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr("sheetflow.streaming.ingest.audit_manifest", lambda *_: (_ for _ in ()).throw(OSError("no space left")))
        arrive(ingest(spark, early, root), early, 0)
    arrive(ingest(spark, late, root), late, 0)
    assert published_rows(spark, root).count() == sum(r.n_rows for r in hour_band_counts(spark, root).collect()) == 2


def test_a_batch_reads_only_its_own_files(spark, small_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_rows.parquet")
    files = spark.read.parquet(f"{small_dir}/workbook_files.parquet").limit(1)
    path = files.first().file_path
    plan = WorkbookIngest(cells, None, None, "unused")._cells_of(files)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(file_path,{path})" in plan or f"In(file_path, [{path}])" in plan
