"""Properties of the distributed operators: partition independence, brute-force agreement, failure safety."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheetflow import jobs
from sheetflow.operators.audit import file_fingerprint
from sheetflow.operators.suggest import suggest_codes
from sheetflow.operators.variants import article_variant_clusters
from sheetflow.plans.consolidate import Consolidation
from sheetflow.sinks.publish import RowBalanceError, publish
from sheetflow.sources.tables import Inputs, load_inputs
from sheetflow.sources.workbooks import WorkbookScan


def test_file_fingerprint_ignores_partitioning(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    hashes = []
    for n in (1, 3, 7):
        scan = WorkbookScan(inputs.workbook_files, inputs.sheet_rows.repartition(n))
        hashes.append(sorted(map(tuple, file_fingerprint(scan).collect())))
    assert hashes[0] == hashes[1] == hashes[2]


def test_file_fingerprint_sees_hashed_cells_and_order(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    base = dict(map(tuple, file_fingerprint(WorkbookScan(inputs.workbook_files, inputs.sheet_rows)).collect()))
    target = sorted(base)[0]
    path = inputs.workbook_files.where(F.col("file_name") == target).first()["file_path"]
    header = WorkbookScan(inputs.workbook_files, inputs.sheet_rows).meta.where(F.col("archivo") == target).first()["header_row"]
    row = F.col("row_num") == F.lit(header + 1)
    in_file = F.col("file_path") == F.lit(path)
    changed_first = inputs.sheet_rows.withColumn(
        "cells", F.when(in_file & row, F.array_insert("cells", 1, F.lit("changed"))).otherwise(F.col("cells"))
    )
    changed_far = inputs.sheet_rows.withColumn(
        "cells", F.when(in_file & row, F.array_append("cells", F.lit("beyond the header"))).otherwise(F.col("cells"))
    )
    h_first = dict(map(tuple, file_fingerprint(WorkbookScan(inputs.workbook_files, changed_first)).collect()))
    h_far = dict(map(tuple, file_fingerprint(WorkbookScan(inputs.workbook_files, changed_far)).collect()))
    assert h_first[target] != base[target]
    assert h_far[target] == base[target]
    assert all(h_first[k] == v for k, v in base.items() if k != target)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_variant_clusters_match_brute_force(spark):
    # Made-up article keys with accent, spacing and one-letter variants, and unrelated keys.
    keys = ["PARACETAMOL 500", "PARACETAMÓL 500", "PARACETAMOL  500", "PARACETAMOL 50", "PARACETAMOL 5",
            "IBUPROFENO", "IBUPROFEN", "IBUPROFENOS", "AB", "BA", "ABC", "XYZ", "ÁB"]
    codes = {"IBUPROFENO": "C2", "PARACETAMOL 5": None}
    facts = spark.createDataFrame([(k,) for k in keys] + [(None,), ("",)], "articulo_norm string")
    dictionary = spark.createDataFrame(list(codes.items()), "articulo_norm string, codigo_iglobal string")
    got = {r["articulo_norm"]: (r["cluster_id"], r["cluster_size"], r["has_code"])
           for r in article_variant_clusters(facts, dictionary).collect()}

    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in keys:
        for b in keys:
            if a < b and _levenshtein(a, b) == 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            has = any(codes.get(m) is not None for m in members)
            for m in members:
                expected[m] = (min(members), len(members), has)
    assert got == expected


def test_variant_clusters_follow_long_chains(spark):
    # Made-up keys forming one chain of 150 single-insertion steps, plus a far-away pair.
    chain = ["X" + "A" * i for i in range(150)]
    facts = spark.createDataFrame([(k,) for k in chain + ["QQQQ", "QQQR"]], "articulo_norm string")
    dictionary = spark.createDataFrame([("X" + "A" * 149, "C9")], "articulo_norm string, codigo_iglobal string")
    got = {r["articulo_norm"]: (r["cluster_id"], r["cluster_size"], r["has_code"])
           for r in article_variant_clusters(facts, dictionary).collect()}
    expected = {k: ("X", 150, True) for k in chain}
    expected.update({"QQQQ": ("QQQQ", 2, False), "QQQR": ("QQQQ", 2, False)})
    assert got == expected


def test_code_suggestions_recover_held_out_codes(spark):
    # Made-up dispensing rows: mapped names teach codes; held-out spellings should get them back.
    rows = [("PARACETAMOL 500 MG", "C1")] * 5 + [("IBUPROFENO 400 MG", "C2")] * 3 + [
        ("PARACETAMÓL 500 MG", None), ("IBUPROFENO 40 MG", None), ("OMEPRAZOL", None), ("", None), (None, None),
    ]
    mapped = spark.createDataFrame(rows, "articulo_norm string, codigo_iglobal string")
    got = {r["articulo_norm"]: (r["suggested_code"], r["method"], r["n_rows"]) for r in suggest_codes(mapped).collect()}
    assert got == {
        "PARACETAMÓL 500 MG": ("C1", "folded", 1),
        "IBUPROFENO 40 MG": ("C2", "one_edit", 1),
        "OMEPRAZOL": (None, None, 1),
    }


class _LosesARow(Consolidation):
    """A consolidation that drops one data row, to check that an imbalance never publishes."""

    @property
    def typed(self):
        return super().typed.where(~((F.col("_row") == 1) & (F.col("archivo_origen") == F.lit(self._first))))


def test_imbalance_keeps_previous_output(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sheetflow-publish-")
    out = os.path.join(root, "dataset")
    good = publish(Consolidation(load_inputs(spark, small_dir)), out)
    before = spark.read.parquet(out).count()
    bad = _LosesARow(load_inputs(spark, small_dir))
    bad._first = bad.scan.read_meta.where(F.col("n_rows") > 0).agg(F.min("archivo")).first()[0]
    with pytest.raises(RowBalanceError):
        publish(bad, out)
    assert spark.read.parquet(out).count() == before == good.n_out
    assert not glob.glob(out + ".staging-*")


def test_writer_options_reach_the_footers(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sheetflow-publish-")
    res = publish(Consolidation(load_inputs(spark, small_dir)), os.path.join(root, "dataset"), os.path.join(root, "audit"))
    files = glob.glob(os.path.join(res.output, "*.parquet"))
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            assert rg.num_rows <= 10_000
            assert rg.column(0).compression == "SNAPPY"
            assert rg.column(0).statistics is not None
    assert os.path.basename(res.audit_csv).startswith("hash_audit_") and res.audit_csv.endswith(".csv")
    with open(res.audit_csv) as fh:
        assert fh.readline().strip() == "archivo,hash,registros"


def test_code_join_is_broadcast_and_keeps_rows(spark, small_dir):
    c = jobs.consolidation(spark, small_dir)
    mapped = c.mapped()
    plan = mapped._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert mapped.count() == c.raw.count()


def test_read_since_pushes_the_date_filter(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sheetflow-publish-")
    res = publish(Consolidation(load_inputs(spark, small_dir)), os.path.join(root, "dataset"))
    df = jobs.read_published_since(spark, res.output, "2025-01-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fecha_despacho), GreaterThanOrEqual(fecha_despacho" in plan
    assert df.where(F.col("fecha_despacho") < F.lit("2025-01-01").cast("date")).count() == 0
