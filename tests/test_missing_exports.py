"""Days that no workbook covers, against a day-by-day count and from the workbooks' own preambles."""

from __future__ import annotations

import datetime as dt
import random

from sheetflow import jobs
from sheetflow.operators import quality
from tests.workbooks import rows, tables

START = dt.date(2024, 1, 1)
SCHEMA = "establecimiento string, period_start date, period_end date"


def day_by_day(periods: list[tuple]) -> list[tuple]:
    counted = [p for p in periods if p[0] and p[1] and p[2] and p[1] <= p[2]]
    last, out = max(p[2] for p in counted), []
    for name in {p[0] for p in counted}:
        own = [p for p in counted if p[0] == name]
        day, run = min(p[1] for p in own), []
        while day <= last + dt.timedelta(1):
            if day > last or any(p[1] <= day <= p[2] for p in own):
                if run:
                    out.append((name, run[0], run[-1], len(run)))
                run = []
            else:
                run.append(day)
            day += dt.timedelta(1)
    return sorted(out, key=repr)


def test_runs_equal_a_day_by_day_count(spark):
    # Made-up periods that touch, overlap, repeat, contain each other or end before they start.
    draw = random.Random(4)
    periods = []
    for _ in range(120):
        begin = START + dt.timedelta(draw.randrange(300))
        periods.append((draw.choice([*"ABCDEFGH", "", None]), begin, begin + dt.timedelta(draw.randrange(-2, 25)) if draw.random() < 0.9 else None))
    periods += periods[:10]
    assert rows(quality.missing_exports(spark.createDataFrame(periods, SCHEMA))) == day_by_day(periods)
    assert quality.missing_exports(spark.createDataFrame([], SCHEMA)).count() == 0


def test_preambles_say_whose_days_are_covered(spark, tmp_path, caplog):
    stated = {"a.xlsx": (" norte", "01-01-2024 al 31-01-2024"), "b.xlsx": ("Norte ", "01-03-2024 al 31-03-2024"), "c.xlsx": ("Sur", "01-02-2024 al 29-02-2024"),
              "d.xlsx": (None, "01-02-2024 al 29-02-2024"), "e.xlsx": ("Norte", "febrero")}
    made = tables(spark, {name: [["N°"], ["Establecimiento:", "x"]] for name in stated})
    preambles = [(f"datos_entrada/{name}", 1, i, [label, value]) for name, values in stated.items()
                 for i, (label, value) in enumerate(zip(("Establecimiento:", "Periodo:"), values, strict=True), 2)]
    made.sheet_rows.union(spark.createDataFrame(preambles, made.sheet_rows.schema)).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    for name in ("workbook_files", "article_dictionary", "column_roles"):
        getattr(made, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "archivo string").write.parquet(f"{tmp_path}/audit_history.parquet")
    assert rows(jobs.missing_exports(spark, str(tmp_path))) == [
        ("NORTE", dt.date(2024, 2, 1), dt.date(2024, 2, 29), 29), ("SUR", dt.date(2024, 3, 1), dt.date(2024, 3, 31), 31)]
    assert sorted(r.args[0] for r in caplog.records if "establishment" in r.msg) == ["d.xlsx", "e.xlsx"]
