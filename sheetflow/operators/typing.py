"""Typed views of role columns in long form: one row per data row and column holding text.

The long form serves inspection of the typing rules (dates, times, numbers)
column by column. It is built with one ``explode`` over an array of structs,
so every role column is handled in the same scan and projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_values(frame: DataFrame, columns: list[tuple[str, str]], parse: Callable[[Column, str], Column],
                value_type: str) -> DataFrame:
    """archivo_origen, _row, column_name, raw, value for every non-null raw text.

    ``columns`` lists (header name, column name in ``frame``); ``parse`` maps a
    raw text column and its header name to the typed value.
    """
    if not columns:
        schema = f"archivo_origen string, _row bigint, column_name string, raw string, value {value_type}"
        return frame.sparkSession.createDataFrame([], schema)
    items = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"`{col}`").alias("raw"),
                     parse(F.col(f"`{col}`"), name).cast(value_type).alias("value"))
            for name, col in columns
        ]
    )
    return (
        frame.select("archivo_origen", "_row", F.explode(items).alias("t"))
        .where(F.col("t.raw").isNotNull())
        .select("archivo_origen", F.col("_row").cast("long"), "t.column_name", "t.raw", "t.value")
    )


def unparsed_values_report(frame: DataFrame, columns: list[tuple[str, str, str]],
                           parse: Callable[[Column, str, str], Column]) -> DataFrame:
    """column_name, role, n_text, n_parsed, n_unparsed for (header, frame column, role) triples.

    One aggregate pass computes every column's counts; the result is then
    unpivoted to one row per column.
    """
    aggs = []
    for i, (name, col, role) in enumerate(columns):
        c = F.col(f"`{col}`")
        aggs += [F.count(c).alias(f"t{i}"), F.count(parse(c, name, role)).alias(f"p{i}")]
    if not aggs:
        schema = "column_name string, role string, n_text bigint, n_parsed bigint, n_unparsed bigint"
        return frame.sparkSession.createDataFrame([], schema)
    totals = frame.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.lit(role).alias("role"),
                     F.col(f"t{i}").alias("n_text"), F.col(f"p{i}").alias("n_parsed"))
            for i, (name, _, role) in enumerate(columns)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select(
        "r.column_name", "r.role", F.col("r.n_text").cast("long").alias("n_text"), F.col("r.n_parsed").cast("long").alias("n_parsed"),
        (F.col("r.n_text") - F.col("r.n_parsed")).cast("long").alias("n_unparsed"),
    )


def column_profile(frame: DataFrame) -> DataFrame:
    """column_name, n_rows, n_null, n_distinct for every column of ``frame``, exact.

    Values are unpivoted to (column, value text) and counted in two grouped
    stages, so one shuffle serves all columns instead of one distinct
    aggregation per column. Doubles compare by value: -0.0 and 0.0 are one value. Long texts
    are shuffled as digests.
    """
    parts = []
    for f in frame.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            text = F.when(c == F.lit(0.0), F.lit("0.0")).otherwise(c.cast("string"))
        else:
            text = c.cast("string")
            # A digest with its mark is longer than any text that stands for itself.
            text = F.when(F.length(text) > 64, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)
        parts.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("v")))
    per_value = (
        frame.select(F.explode(F.array(*parts)).alias("p"))
        .groupBy("p.column_name", "p.v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("v").cast("long").alias("n_distinct"),
    )
