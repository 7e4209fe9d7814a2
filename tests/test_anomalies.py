"""Branch daily anomalies against a brute-force leave-one-out baseline in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from sheetflow.operators.reports import branch_daily_anomalies


def brute_force(rows, threshold, min_days):
    daily = {}
    for day, branch in rows:
        if day is not None:
            daily[(branch, day)] = daily.get((branch, day), 0) + 1
    out = set()
    for (branch, day), n in daily.items():
        dow = day.isoweekday()
        others = [m for (b, d), m in daily.items() if b == branch and d.isoweekday() == dow and d != day]
        if len(others) < min_days:
            continue
        mean = statistics.fmean(others)
        std = statistics.stdev(others) if len(others) > 1 else 0.0
        if std > 0:
            if abs((n - mean) / std) >= threshold:
                out.add((day, branch, n))
        elif n != mean:
            out.add((day, branch, n))
    return out


def make_rows():
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for branch in ["centro", "norte", None]:
        for i in range(70):
            day = start + dt.timedelta(days=i)
            rows += [(day, branch)] * rng.randint(8, 12)
    # Spikes and dips on chosen days, a branch with a constant Monday baseline, and undated rows.
    rows += [(dt.date(2024, 1, 15), "centro")] * 40
    rows += [(dt.date(2024, 2, 7), None)] * 30
    for i in range(5):
        rows += [(dt.date(2024, 1, 1) + dt.timedelta(weeks=i), "sur")] * 4
    rows += [(dt.date(2024, 2, 5), "sur")] * 9
    rows += [(None, "centro")] * 25
    return rows


def test_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "fecha_despacho date, sucursal_norm string")
    for threshold, min_days in [(3.0, 3), (2.0, 3), (1.5, 5)]:
        got = branch_daily_anomalies(df, threshold, min_days).collect()
        assert {(r.fecha_despacho, r.sucursal_norm, r.n_rows) for r in got} == brute_force(rows, threshold, min_days)
    flagged = {(r.fecha_despacho, r.sucursal_norm): r for r in branch_daily_anomalies(df).collect()}
    assert (dt.date(2024, 1, 15), "centro") in flagged
    assert (dt.date(2024, 2, 7), None) in flagged
    sur = flagged[(dt.date(2024, 2, 5), "sur")]
    assert sur.baseline_std == 0.0 and sur.z_score is None and sur.n_baseline_days == 5
    centro = flagged[(dt.date(2024, 1, 15), "centro")]
    others = [r for r in rows if r[1] == "centro" and r[0] is not None and r[0].isoweekday() == 1 and r[0] != centro.fecha_despacho]
    assert centro.n_baseline_days == 9
    assert math.isclose(centro.baseline_mean, len(others) / 9)
