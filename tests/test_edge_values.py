"""Values and names at the edges: very large numbers, names that meet after suffixing, ranks over many ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.hashing import double_text
from sheetflow.functions.times import normalize_time
from sheetflow.operators.ranking import ordinal
from sheetflow.operators.schema import standardize_names
from sheetflow.sinks import publish, storage


def test_large_finite_times_keep_their_value(spark):
    texts = spark.createDataFrame([("1000000000000",), ("0.5",), ("1e400",)], "t string")
    assert [r[0] for r in texts.select(normalize_time(F.col("t"))).collect()] == ["24000000000000:00:00", "12:00:00", None]


def test_large_doubles_hash_unlike_null(spark):
    rows = spark.createDataFrame([(1e33,), (None,), (1.0,)], "x double").select(double_text(F.col("x"))).collect()
    assert rows[0][0] is not None and rows[1][0] is None and rows[2][0] == "1.000000"


def test_standard_names_are_unique(spark):
    columns = spark.createDataFrame([(1, "LOTE"), (2, "Lote"), (3, "LOTE 2")], "position int, column_name string")
    names = [r.standard_name for r in standardize_names(columns).orderBy("position").collect()]
    assert names[:2] == ["lote", "lote_2"] and len(set(names)) == 3


def test_ordinals_are_gapless_over_ties(spark):
    rows = spark.range(400_000).select((F.col("id") % 7).alias("k"), "id", F.lit("x").alias("extra"))
    ranked = ordinal(rows, [F.desc("k")], "rank", partitions=16)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (400_000, 1, 400_000)


def test_failed_promotion_puts_the_old_output_back(spark):
    root = storage.scratch(spark, "promotion")
    spark.range(3).write.parquet(f"{root}/out")
    with pytest.raises(Exception):
        publish.promote(spark, f"{root}/missing", f"{root}/out", "run")
    assert spark.read.parquet(f"{root}/out").count() == 3
