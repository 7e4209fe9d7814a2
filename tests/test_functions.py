"""Value cases of the column functions: dates, times, numbers, keys, weekdays and header names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.dates import normalize_date, parse_date_fixed
from sheetflow.functions.numbers import coerce_numeric
from sheetflow.functions.text import normalize_key, squish
from sheetflow.functions.times import hour_band, hour_of, normalize_time
from sheetflow.functions.weekday import iso_weekday, weekday_name
from sheetflow.sources.workbooks import _repaired_names


def values(spark, texts, fn, kind="string"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"i int, t {kind}")
    return [r["v"] for r in df.select("i", fn(F.col("t")).alias("v")).orderBy("i").collect()]


def test_times_truncate_like_the_exports(spark):
    texts = ["0.70833333333333337", "0.708333333333333", "0.33402777777777776", "1.5", "-0.25", "14:30:00", "sin hora", None]
    assert values(spark, texts, normalize_time) == [
        "17:00:00", "16:59:59", "08:00:59", "36:00:00", "-6:00:00", None, None, None,
    ]


def test_times_nearest_recovers_every_second(spark):
    assert values(spark, ["0.708333333333333", "0.33402777777777776"], lambda c: normalize_time(c, "nearest")) == [
        "17:00:00", "08:01:00",
    ]
    texts = [repr(k / 86400) for k in range(86400)]
    expected = [f"{k // 3600:02d}:{k % 3600 // 60:02d}:{k % 60:02d}" for k in range(86400)]
    assert values(spark, texts, lambda c: normalize_time(c, "nearest")) == expected


def test_hour_features(spark):
    got = values(spark, ["08:00:59", "24:10:00", None], lambda c: hour_band(hour_of(c)))
    assert got == ["08:00-08:59", "24:00-24:59", None]


def test_dates_day_month_year(spark):
    texts = ["5 Jan 2025", "05.01.2025", "050125", "05012025", "5/1/2025", "05-01-68", "05-01-69",
             "2025-01-05", "05-01-2025 10:00", "31-02-2024", "45662", "ayer", None]
    d = dt.date
    assert values(spark, texts, normalize_date) == [
        d(2025, 1, 5), d(2025, 1, 5), d(2025, 1, 5), d(2025, 1, 5), d(2025, 1, 5), d(2068, 1, 5), d(1969, 1, 5),
        None, None, None, None, None, None,
    ]


def test_excel_serials_are_opt_in(spark):
    assert values(spark, ["45662", "05-01-2025", "123456"], lambda c: normalize_date(c, True)) == [
        dt.date(2025, 1, 5), dt.date(2025, 1, 5), None,
    ]


def test_fixed_date_format(spark):
    assert values(spark, ["5-1-2025", "5/1/2025", "050125", "5 Jan 2025"], parse_date_fixed) == [
        dt.date(2025, 1, 5), None, None, None,
    ]


def test_numbers(spark):
    texts = ["1e3", "8.33E-2", " 12 ", "-3.5", ".5", "1,5", "1.000,5", "S/N", "S/I", "NA", "30 COMP", ""]
    assert values(spark, texts, coerce_numeric) == [1000.0, 0.0833, 12.0, -3.5, 0.5, None, None, None, None, None, None, None]


def test_article_key_laws(spark):
    texts = [" losartán 50 mg\t", "LOSARTÁN 50 MG", "LOSARTAN  50 MG", "  \t", None]
    keys = values(spark, texts, normalize_key)
    assert keys == ["LOSARTÁN 50 MG", "LOSARTÁN 50 MG", "LOSARTAN  50 MG", "", None]
    assert values(spark, keys, normalize_key) == keys


def test_squish_laws(spark):
    texts = ["  a  b\t c  ", "x", None]
    once = values(spark, texts, squish)
    assert once == ["a b c", "x", None]
    assert values(spark, once, squish) == once


def test_weekdays(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),), (None,)], "d date")
    rows = df.select(iso_weekday(F.col("d")).alias("n")).select("n", weekday_name(F.col("n")).alias("name")).collect()
    assert [(r["n"], r["name"]) for r in rows] == [(7, "Domingo"), (1, "Lunes"), (None, None)]


@pytest.mark.parametrize(
    "header, names",
    [
        (["A", None, "A", "B"], ["A...1", "...2", "A...3", "B"]),
        (["LOTE", "Lote"], ["LOTE", "Lote"]),
        (["X"], ["X"]),
    ],
)
def test_repaired_header_names(spark, header, names):
    df = spark.createDataFrame([(header,)], "h array<string>")
    assert df.select(_repaired_names(F.col("h")).alias("n")).first()["n"] == names
