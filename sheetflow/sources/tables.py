"""Load the input tables of a consolidation run from one folder of Parquet files.

The folder holds ``workbook_files`` (the input folder listing), ``sheet_rows``
(decoded cells of every sheet row), ``article_dictionary``, ``audit_history``
and ``column_roles``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORKBOOK_FILES = "workbook_files"
SHEET_ROWS = "sheet_rows"
ARTICLE_DICTIONARY = "article_dictionary"
AUDIT_HISTORY = "audit_history"
COLUMN_ROLES = "column_roles"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The input tables of a run as DataFrames."""

    workbook_files: DataFrame
    sheet_rows: DataFrame
    article_dictionary: DataFrame
    audit_history: DataFrame
    column_roles: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Lazily open every input table of ``tables_dir``."""
    return Inputs(
        workbook_files=read_table(spark, tables_dir, WORKBOOK_FILES),
        sheet_rows=read_table(spark, tables_dir, SHEET_ROWS),
        article_dictionary=read_table(spark, tables_dir, ARTICLE_DICTIONARY),
        audit_history=read_table(spark, tables_dir, AUDIT_HISTORY),
        column_roles=read_table(spark, tables_dir, COLUMN_ROLES),
    )
