"""Dictionary candidates against brute force, and demand forecasts on held-out months."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sheetflow.operators import forecast
from sheetflow.operators.candidates import dictionary_candidates
from sheetflow.operators.suggest import suggest_codes
from tests.workbooks import rows


def fold(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_candidates_equal_brute_force(spark):
    """Short made-up keys, so that many are alike; several codes fit some of them."""
    rng = random.Random(2)
    keys = sorted({"".join(rng.choices("AÁBÑNỘO😀", k=rng.randrange(1, 4))) for _ in range(150)})
    codes = {k: f"C{i % 7}" if i % 3 else None for i, k in enumerate(keys[::2])}
    held = [(k, codes.get(k)) for k in rng.choices(keys, k=400)] + [("", None), (None, None)]
    expected = defaultdict(set)
    for key in {k for k, code in held if k and code is None}:
        alike = {code for k, code in codes.items() if code and fold(k) == fold(key)}
        for code in alike or {code for k, code in codes.items() if code and one_edit(k, key)}:
            expected[code].add(key)
    found = dictionary_candidates(spark.createDataFrame(held, "articulo_norm string, codigo_iglobal string"),
                                  spark.createDataFrame([*codes.items(), ("", "C9")], "articulo_norm string, codigo_iglobal string"))
    unmapped = [k for k, code in held if code is None]
    assert rows(found) == [(c, len(ks), sum(unmapped.count(k) for k in ks), sorted(ks)) for c, ks in sorted(expected.items())]


def month(n: int) -> dt.date:
    return dt.date(2023 + n // 12, n % 12 + 1, 1)


def test_forecast_beats_last_month_on_held_out_months(spark):
    """Made-up demand: noise around a level in one branch, steady growth in the other."""
    rng = random.Random(3)
    demand = [("NOISY", f"A{a}", month(m), float(rng.randrange(50, 150))) for a in range(30) for m in range(20)]
    demand += [("GROWING", f"A{a}", month(m), 100.0 + 10 * m) for a in range(5) for m in range(20)]
    table = spark.createDataFrame(demand, "sucursal string, codigo_iglobal string, mes date, cantidad double").cache()
    actual = {r[:3]: r[3] for r in demand}
    ours = naive = 0.0
    for held_out in (16, 17, 18, 19):
        past = table.where(F.col("mes") < F.lit(month(held_out)))
        found = forecast.forecast_demand(forecast.monthly_series(past, past.select("sucursal", "mes").distinct())).collect()
        assert len(found) == 35 and {(r.sucursal, r.metodo) for r in found if r.sucursal == "GROWING"} == {("GROWING", "ultimo_mes")}
        for r in found:
            ours += abs(r.cantidad_prevista - actual[r.sucursal, r.codigo_iglobal, r.mes])
            naive += abs(actual[r.sucursal, r.codigo_iglobal, month(held_out - 1)] - actual[r.sucursal, r.codigo_iglobal, r.mes])
    assert ours < 0.85 * naive


def test_short_and_patchy_series(spark):
    files = spark.createDataFrame([("S", month(0), dt.date(2023, 2, 28)), ("S", month(4), dt.date(2023, 5, 31)), ("S", None, None), ("N", month(3), month(3))],
                                  "sucursal string, period_start date, period_end date")
    # A new article, one that is missing from a covered month, and a late record of a month without a workbook.
    demand = [("S", "new", month(4), 8.0), ("S", "old", month(0), 6.0), ("S", "old", month(4), 3.0), ("S", "old", month(2), 99.0), ("N", "old", month(3), 1.0)]
    table = spark.createDataFrame(demand, "sucursal string, codigo_iglobal string, mes date, cantidad double")
    found = {r[:2]: r for r in forecast.forecast_demand(forecast.monthly_series(table, forecast.covered_months(files))).collect()}
    assert found["S", "new"][2:4] == (month(5), 8.0) and found["S", "new"].error_medio is None
    assert found["N", "old"][2:4] == (month(4), 1.0) and found["N", "old"].n_meses == 1
    old = found["S", "old"]
    assert (old.metodo, old.cantidad_prevista, old.n_meses) == ("ultimo_mes", 3.0, 3) or old.cantidad_prevista == pytest.approx(3.0)


def test_forecast_reads_dispensings_once(spark, tmp_path):
    """Made-up demand in a table of its own; the forecast works on sums per month, not on its rows."""
    demand = [("S1", f"A{a}", month(m), 5.0) for a in range(3) for m in range(4) for _ in range(2)]
    spark.createDataFrame(demand, "sucursal string, codigo_iglobal string, mes date, cantidad double").write.parquet(f"{tmp_path}/demand")
    table = spark.read.parquet(f"{tmp_path}/demand")
    found = forecast.forecast_demand(forecast.monthly_series(table, table.select("sucursal", "mes").distinct()))
    assert not set(found.inputFiles()) & set(table.inputFiles())
    assert sorted((r.codigo_iglobal, r.mes, r.cantidad_prevista) for r in found.collect()) == [(f"A{a}", month(4), 10.0) for a in range(3)]


def test_code_suggestions_read_dispensings_once(spark, tmp_path):
    """Made-up keys in a table of their own; the suggestions work on counts per key, not on its rows."""
    held = [("ABCD", "C1"), ("ABCD", "C1"), ("ABCE", None), ("XYZ", None)]
    spark.createDataFrame(held, "articulo_norm string, codigo_iglobal string").write.parquet(f"{tmp_path}/mapped")
    table = spark.read.parquet(f"{tmp_path}/mapped")
    found = suggest_codes(table)
    assert not set(found.inputFiles()) & set(table.inputFiles())
    assert rows(found) == [("ABCE", 1, "C1", "one_edit", 2), ("XYZ", 1, None, None, None)]
