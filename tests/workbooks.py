"""Input tables made of small workbooks that a test writes down."""

from __future__ import annotations

import datetime as dt

from sheetflow.sources.tables import Inputs

ROLES = [("N°", "numeric", "double"), ("ID RECETA", "numeric", "double"), ("HORA DESPACHO", "time", "string")] + [
    (name, "date", "date") for name in ("FECHA DESPACHO", "FECHA PROXIMO DESPACHO", "FECHA GENERACION RECETA", "FECHA VENCIMIENTO")]


def tables(spark, workbooks: dict[str, list[list]], dictionary: list[tuple] = (("ASPIRINA", "A1"),)) -> Inputs:
    """Tables that hold ``workbooks`` (name -> header and records) and a dictionary of (article, code)."""
    files = [(f"datos_entrada/{name}", name, "datos_entrada", 100, dt.datetime(2024, 6, 1), ["a"], None) for name in workbooks]
    cells = [(f"datos_entrada/{name}", 1, 9 + i, row) for name, rows in workbooks.items() for i, row in enumerate(rows)]
    return Inputs(
        spark.createDataFrame(files, "file_path string, file_name string, folder string, size_bytes long, modified_at timestamp, "
                                     "sheet_names array<string>, decode_error string"),
        spark.createDataFrame(cells, "file_path string, sheet_no int, row_num int, cells array<string>"),
        spark.createDataFrame([(i, *entry, None) for i, entry in enumerate(dictionary)],
                              "entry_row long, articulo string, codigo string, observacion string"),
        None,
        spark.createDataFrame(ROLES, "column_name string, role string, spark_type string"))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
