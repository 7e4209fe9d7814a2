"""Publishing, refreshing and extending a dataset made of small hand-made workbooks."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from dataclasses import replace

import pytest

from sheetflow.config import RunConfig
from sheetflow.jobs import read_published_since
from sheetflow.operators import audit
from sheetflow.operators.audit import audit_manifest, file_fingerprint
from sheetflow.operators.typing import column_profile
from sheetflow.plans.consolidate import Consolidation, SchemaConflictError
from sheetflow.sinks import storage
from sheetflow.sinks.publish import publish
from sheetflow.sinks.refresh import replace_changed_files
from sheetflow.sources.tables import Inputs

HEADER = ["N°", "RUT", "ARTICULO", "FECHA DESPACHO", "HORA DESPACHO"]


def inputs(spark, workbooks: dict[str, list[list[str]]]) -> Inputs:
    """Tables that hold the given workbooks, each a header and its records (all made up for the tests)."""
    files = [(f"datos_entrada/{name}", name, "datos_entrada", 100, dt.datetime(2024, 1, 1), ["a"], None) for name in workbooks]
    cells = [(f"datos_entrada/{name}", 1, 9 + i, row) for name, rows in workbooks.items() for i, row in enumerate(rows)]
    return Inputs(
        spark.createDataFrame(files, "file_path string, file_name string, folder string, size_bytes long, modified_at timestamp, "
                                     "sheet_names array<string>, decode_error string"),
        spark.createDataFrame(cells, "file_path string, sheet_no int, row_num int, cells array<string>"),
        spark.createDataFrame([(1, "ASPIRINA", "A1", None)], "entry_row long, articulo string, codigo string, observacion string"),
        None,
        spark.createDataFrame([("N°", "numeric", "double"), ("FECHA DESPACHO", "date", "date"), ("HORA DESPACHO", "time", "string")],
                              "column_name string, role string, spark_type string"))


def record(number: int, lot: str, day: str = "03-01-2024") -> list[str]:
    return [str(number), "r", " aspirina", day, "0.75", lot]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_equals_a_fresh_publish(spark):
    before = inputs(spark, {"b.xlsx": [[*HEADER, "Lote"], record(1, "x")], "c.xlsx": [[*HEADER, "Lote"], record(2, "y")],
                            "d.xlsx": [[*HEADER, "Lote"], record(3, "z")]})
    # An earlier-named file brings LOTE, one file changes in its fourth column only, one is gone.
    after = inputs(spark, {"a.xlsx": [[*HEADER, "LOTE"], record(9, "new")], "b.xlsx": [[*HEADER, "Lote"], record(1, "x")],
                           "c.xlsx": [[*HEADER, "Lote"], record(2, "y", "04-01-2024")]})
    root = storage.scratch(spark, "refresh-test")
    first = Consolidation(before)
    publish(first, f"{root}/refreshed")
    manifest = audit_manifest(first.scan, file_fingerprint(first.scan, None)).collect()
    previous = spark.createDataFrame(manifest, "archivo string, hash string, registros long")
    result = replace_changed_files(f"{root}/refreshed", previous, Consolidation(after))
    publish(Consolidation(after), f"{root}/fresh")
    refreshed, fresh = spark.read.parquet(f"{root}/refreshed"), spark.read.parquet(f"{root}/fresh")
    assert (result.n_replaced_files, result.n_removed_files) == (2, 1)
    assert refreshed.columns == fresh.columns and {"lote", "lote_2"} <= set(fresh.columns)
    assert rows(refreshed) == rows(fresh)


def test_added_columns(spark):
    tables = inputs(spark, {"a.xlsx": [HEADER, record(1, "x")[:5]]})
    added = (("doble", "numero_fila * 2"), ("lejos", "no_such_column + 1"), ("triple", "doble * 1.5"), ("cerca", "lejos"))
    frame = Consolidation(tables, RunConfig(added_columns=added)).published()
    assert frame.columns[-3:] == ["codigo_iglobal", "doble", "triple"]
    row = frame.first()
    assert (row.doble, row.triple, row.codigo_iglobal, row.extension_17, row.grupo_horas) == (2.0, 3.0, "A1", "SI", "18:00-18:59")
    with pytest.raises(SchemaConflictError):
        Consolidation(tables, RunConfig(added_columns=(("RUT", "1"),))).published()


def test_monthly_and_single_file_publications(spark):
    days = ["03-01-2024", "04-02-2024", "05-02-2024", "no date"]
    tables = inputs(spark, {f"{name}.xlsx": [HEADER, *[record(i, "x", day)[:5] for i, day in enumerate(days)]] for name in "ba"})
    root = storage.scratch(spark, "layout-test")
    publish(Consolidation(tables), f"{root}/months", by_month=True)
    since = read_published_since(spark, f"{root}/months", "2024-02-05", ("fecha_despacho", "numero_fila"))
    assert rows(since) == [("a.xlsx", dt.date(2024, 2, 5), 2.0), ("b.xlsx", dt.date(2024, 2, 5), 2.0)]
    scan = since._jdf.queryExecution().executedPlan().toString()
    assert "despacho_mes" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert len(storage.list_files(spark, f"{root}/months/despacho_mes=2024-02-01", ".parquet")) == 1

    publish(Consolidation(tables), f"{root}/single", single_file=True)
    assert len(storage.list_files(spark, f"{root}/single", ".parquet")) == 1
    got = [(r.archivo_origen, r.numero_fila) for r in spark.read.parquet(f"{root}/single").collect()]
    assert got == [(f"{name}.xlsx", float(i)) for name in "ab" for i in range(4)]


def test_a_single_file_sorted_in_parts(spark, monkeypatch):
    """Files whose rows share parts or fill several, with a blank record and a file without any."""
    monkeypatch.setattr("sheetflow.sinks.publish.ROWS_PER_SORT", 3)
    tables = inputs(spark, {f"{name}.xlsx": [HEADER, *[record(i, "x")[:5] if i != 1 else [None] for i in range(n)]]
                            for name, n in (("d", 4), ("c", 0), ("b", 8), ("a", 1))})
    output = f"{storage.scratch(spark, 'single-test')}/data"
    publish(Consolidation(tables), output, single_file=True)
    got = [(r.archivo_origen, r.numero_fila) for r in spark.read.parquet(output).collect()]
    assert got == [(f"{name}.xlsx", None if i == 1 else float(i)) for name, n in (("a", 1), ("b", 8), ("d", 4)) for i in range(n)]


def test_typing_wide_workbooks_stays_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times as long."""
    header = [*HEADER, *[f"{role} {i}" for role in ("FECHA", "HORA", "TOTAL", "TEXTO") for i in range(9)]]
    tables = inputs(spark, {"a.xlsx": [header, [*record(1, "x")[:5], *["1"] * 36]]})
    kinds = {"FECHA": ("date", "date"), "HORA": ("time", "string"), "TOTAL": ("numeric", "double")}
    roles = [(name, *kinds[name.split()[0]]) for name in header[5:] if name.split()[0] in kinds]
    more = spark.createDataFrame(roles, "column_name string, role string, spark_type string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        Consolidation(replace(tables, column_roles=tables.column_roles.union(more))).typed.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)]
    # A method that is too long even for Spark has the size -1.
    assert sizes and all(0 < n <= 8_000 for n in sizes)


def test_failures_leave_the_old_output(spark, monkeypatch):
    old, new = inputs(spark, {"a.xlsx": [HEADER, record(1, "x")[:5]]}), inputs(spark, {"a.xlsx": [HEADER, record(2, "x")[:5]]})
    root = storage.scratch(spark, "failure-test")
    publish(Consolidation(old), f"{root}/data")
    rename = storage.rename

    def failing(session, source, target):
        if ".staging-" in source:
            raise OSError("store is away")
        rename(session, source, target)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(storage, "rename", failing)
        publish(Consolidation(new), f"{root}/data")
    assert [r.numero_fila for r in spark.read.parquet(f"{root}/data").collect()] == [1.0]


def test_shared_rows_of_many_files(spark, monkeypatch):
    monkeypatch.setattr(audit, "PAIR_BLOCK", 2)
    contents = {1: "abcde", 2: "abcde", 3: "ae", 4: "b"}
    held = [(name, [str(c), None]) for c, names in contents.items() for name in names] + [("a", ["1", None]), ("a", [None]), ("b", [None])]
    got = audit.cross_file_duplicates(spark.createDataFrame(held, "archivo_origen string, vals array<string>"))
    expected = {(a, b): 2 for a, b in itertools.combinations("abcde", 2)} | {("a", "e"): 3}
    assert {(r.archivo_a, r.archivo_b): r.n_shared for r in got.collect()} == expected


def test_file_ranks_and_profile(spark):
    ranks = audit.file_rank(spark.createDataFrame([("b",), ("ñ",), ("B",), ("a",)], "archivo string"))
    assert rows(ranks) == [("B", 1), ("a", 2), ("b", 3), ("ñ", 4)]
    long = "x" * 5_000
    values = spark.createDataFrame([(long, 0.0), (long, -0.0), (long + "y", None), (None, 1.5)], "t string, d double")
    assert rows(column_profile(values)) == [("d", 4, 1, 2), ("t", 4, 1, 2)]
