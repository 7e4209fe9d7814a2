"""Workbook ingest: which files a run opens, their status, headers and data rows.

The input is the folder listing (``workbook_files``) plus the decoded cells of
every sheet row (``sheet_rows``). Each workbook's first sheet has a preamble, a
header row and one row per dispensing record. This module finds, for every
file, its header and the extent of its data with a single grouped aggregation,
keeps that per-file table cached (it has one row per file), and joins it back to
the rows so that no data row is ever shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.config import RunConfig
from sheetflow.functions.text import is_blank_row, trim_cell
from sheetflow.functions.dates import parse_period

READ, FAILED, SKIPPED = "read", "failed", "skipped"


class NoWorkbooksError(RuntimeError):
    """The input folder is missing, lists no workbook, or none of them could be read."""


def size_checked_broadcast(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its known row count is within ``max_rows``.

    Beyond that the join stays a shuffle join, which adaptive execution can still
    turn into a broadcast or split for skew at run time.
    """
    return F.broadcast(df) if n_rows <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan's rows round-robin over the cluster's cores when it has fewer splits than cores.

    The cell table may arrive as a single large row group, which Spark reads
    as one split; without spreading, all per-row parsing would run in one task.
    Inputs that already have enough splits are returned unchanged (no shuffle).
    Counting the splits of a scan starts no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def list_workbooks(files: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Entries of the input folder a run would open: ``file_path``, ``archivo`` and file facts.

    Only entries directly inside the folder whose name ends with the workbook
    suffix (case-sensitive) and does not start with '.' are listed. Lock files,
    names starting with '_' and empty files are listed and classified later.
    """
    name = F.col("file_name")
    return files.where(
        (F.col("folder") == F.lit(cfg.input_folder))
        & name.endswith(cfg.workbook_suffix)
        & ~name.startswith(".")
    ).select(
        "file_path",
        name.alias("archivo"),
        "size_bytes",
        "modified_at",
        "decode_error",
    )


def require_workbooks(listing: DataFrame, cfg: RunConfig = RunConfig()) -> None:
    """Fail when the folder has no entries or no workbook matches."""
    if listing.isEmpty():
        raise NoWorkbooksError(
            f"no '*{cfg.workbook_suffix}' workbook found in input folder '{cfg.input_folder}'"
        )


def _repaired_names(header: Column) -> Column:
    """Unique column names of a header: '...j' for blanks, 'text...j' for every repeated text."""
    return F.transform(
        header,
        lambda x, i: F.when(x.isNull(), F.concat(F.lit("..."), (i + 1).cast("string")))
        .when(
            F.size(F.filter(header, lambda y: y == x)) > 1,
            F.concat(x, F.lit("..."), (i + 1).cast("string")),
        )
        .otherwise(x),
    )


class WorkbookScan:
    """Per-file facts and data rows of one input folder.

    ``meta`` holds one row per listed file: status, reason, header, data extent
    and preamble period. It is computed once and cached; its size grows with
    the number of files, never with the number of rows.
    """

    def __init__(self, files: DataFrame, rows: DataFrame, cfg: RunConfig = RunConfig()):
        self.cfg = cfg
        self.files = files
        self.rows = rows
        self.listing = list_workbooks(files, cfg)

    @cached_property
    def sheet(self) -> DataFrame:
        """Rows of the data sheet only; the filter reaches the Parquet scan."""
        return self.rows.where(F.col("sheet_no") == F.lit(self.cfg.data_sheet))

    def _file_facts(self) -> DataFrame:
        """Per file: header_row, last_row, header_raw, period_row and period_text.

        Row numbers come from one hash aggregation over integers; the header and
        period rows are then fetched together in a second scan, by an equi-join
        on (file, row) with the broadcast list of target rows, and folded into one row per file; the folding
        aggregation sees at most two rows per file, so it stays small whatever
        the number of data rows. The cells are read twice in all.
        """
        cfg = self.cfg
        rn = F.col("row_num")
        is_header_candidate = (rn > F.lit(cfg.preamble_rows)) & ~is_blank_row(F.col("cells"))
        is_period = trim_cell(F.get(F.col("cells"), 0)) == F.lit(cfg.period_label)
        filled = self.sheet.select(
            "file_path", F.when(is_header_candidate, rn).alias("_filled"), F.when(is_period, rn).alias("_period"))
        bounds = filled.groupBy("file_path").agg(
            F.min("_filled").alias("header_row"),
            F.max("_filled").alias("last_row"),
            F.min("_period").alias("period_row"),
        ).persist()
        n = bounds.count()
        targets = bounds.select(
            "file_path", F.col("header_row").alias("row_num"), F.lit(True).alias("_is_h")
        ).unionByName(
            bounds.select("file_path", F.col("period_row").alias("row_num"), F.lit(False).alias("_is_h"))
        ).where(rn.isNotNull())
        fetched = (
            self.sheet.select("file_path", "row_num", "cells")
            .join(size_checked_broadcast(targets, 2 * n, cfg.broadcast_max_rows), ["file_path", "row_num"])
            .groupBy("file_path")
            .agg(
                F.first(F.when(F.col("_is_h"), F.col("cells")), ignorenulls=True).alias("header_raw"),
                F.first(F.when(~F.col("_is_h"), F.get(F.col("cells"), 1)), ignorenulls=True).alias("period_text"),
            )
        )
        self._kept = [bounds]
        return bounds.join(fetched, "file_path", "left")

    def with_preamble_value(self, label: str, name: str) -> DataFrame:
        """``read_meta`` with ``name``: the cell after the first ``label`` above the header, null without one."""
        labelled = self.sheet.where(trim_cell(F.get("cells", F.lit(0))) == F.lit(label)).groupBy("file_path").agg(
            F.min(F.struct("row_num", F.get("cells", F.lit(1)).alias("value"))).alias("_labelled"))
        above = F.col("header_row").isNull() | (F.col("_labelled.row_num") < F.col("header_row"))
        return self.read_meta.join(labelled, "file_path", "left").withColumn(name, F.when(above, F.col("_labelled.value"))).drop("_labelled")

    @cached_property
    def meta(self) -> DataFrame:
        """One cached row per listed file with its status and layout."""
        name = F.col("archivo")
        status = (
            F.when(name.startswith("_") | (F.col("size_bytes") == 0), F.lit(SKIPPED))
            .when(F.col("decode_error").isNotNull(), F.lit(FAILED))
            .otherwise(F.lit(READ))
        )
        reason = (
            F.when(name.startswith("_"), F.lit("name starts with '_'"))
            .when(F.col("size_bytes") == 0, F.lit("zero-byte file"))
            .when(F.col("decode_error").isNotNull(), F.concat(F.lit("decode failed: "), F.col("decode_error")))
        )
        trimmed = F.transform(F.col("header_raw"), trim_cell)
        last_text = F.array_position(F.reverse(F.transform(trimmed, lambda x: x.isNotNull())), True)
        width = F.when(
            F.col("header_raw").isNull(), F.lit(0)
        ).otherwise(F.size(trimmed) - last_text + F.lit(1)).cast("int")
        base = (
            self.listing.join(self._file_facts(), "file_path", "left")
            .withColumn("status", status)
            .withColumn("reason", F.when(status != F.lit(READ), reason))
            .withColumn("width", F.when(status == F.lit(READ), width))
            .withColumn("header", F.when(status == F.lit(READ), F.slice(trimmed, 1, F.coalesce(F.col("width"), F.lit(0)))))
            .withColumn("names", _repaired_names(F.col("header")))
            .withColumn(
                "n_rows",
                F.when(
                    status == F.lit(READ),
                    F.coalesce(F.col("last_row") - F.col("header_row"), F.lit(0)).cast("long"),
                ),
            )
            .withColumn(
                "period",
                F.when(
                    F.col("period_row") < F.coalesce(F.col("header_row"), F.lit(2**31 - 1)),
                    parse_period(F.col("period_text")),
                ),
            )
            .withColumn("period_start", F.col("period.start"))
            .withColumn("period_end", F.col("period.end"))
            .drop("header_raw", "period", "period_text", "period_row")
        )
        n_base = base.persist().count()
        read = base.where(F.col("status") == F.lit(READ)).select("file_path", "header_row", "last_row")
        rn = F.col("row_num")
        present = (
            self.sheet.select("file_path", "row_num")
            .join(size_checked_broadcast(read, n_base, self.cfg.broadcast_max_rows), "file_path")
            .where((rn > F.col("header_row")) & (rn <= F.col("last_row")))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_present"))
        )
        meta = base.join(present, "file_path", "left").withColumn(
            "has_gaps", F.coalesce(F.col("n_present"), F.lit(0)) < F.col("n_rows")
        )
        meta = meta.persist()
        layout_bytes = F.octet_length(F.array_join("names", "")) + 16 * F.size("names")
        facts = meta.agg(
            F.count_if(F.col("has_gaps")).alias("gaps"), F.sum(F.coalesce(layout_bytes, F.lit(0)) + 200).alias("bytes")).first()
        self._n_gap_files, self._n_bytes = facts["gaps"], facts["bytes"] or 0
        base.unpersist()
        for df in self._kept:
            df.unpersist()
        return meta

    def broadcastable(self, df: DataFrame) -> DataFrame:
        """A table of one row per file, broadcast when the layouts of all files are small enough for that."""
        self.meta
        return F.broadcast(df) if self._n_bytes <= self.cfg.broadcast_max_bytes else df

    @cached_property
    def read_meta(self) -> DataFrame:
        return self.meta.where(F.col("status") == F.lit(READ))

    def require_read(self) -> None:
        """Fail when the folder lists no workbook or none of them was read."""
        require_workbooks(self.listing, self.cfg)
        if self.read_meta.isEmpty():
            raise NoWorkbooksError("no listed workbook could be read")

    def status_report(self) -> DataFrame:
        """archivo, status ('read', 'failed', 'skipped'), n_rows of read files, reason."""
        return self.meta.select("archivo", "status", "n_rows", "reason")

    def header_cells(self) -> DataFrame:
        """archivo, position, header text (null when blank) and repaired column name."""
        return self.read_meta.select(
            "archivo", F.posexplode(F.arrays_zip("header", "names")).alias("p", "h")
        ).select(
            "archivo",
            (F.col("p") + 1).cast("int").alias("position"),
            F.col("h.header").alias("header"),
            F.col("h.names").alias("column_name"),
        )

    def data_rows(self, **meta_columns: Column) -> DataFrame:
        """Data rows of read files: file_path, archivo, _row, cells, plus per-file extras.

        ``_row`` is the row number below the header. Blank rows between records
        are data rows, including rows absent from the decoded cells, which come
        back with null ``cells``; trailing blank rows are not data rows.
        """
        side = self.read_meta.select(
            "file_path", "archivo", "header_row", "last_row", "has_gaps", *[c.alias(k) for k, c in meta_columns.items()]
        )
        rn = F.col("row_num")
        present = (
            spread(self.sheet.select("file_path", "row_num", "cells"))
            .join(self.broadcastable(side), "file_path")
            .where((rn > F.col("header_row")) & (rn <= F.col("last_row")))
            .withColumn("_row", (rn - F.col("header_row")).cast("long"))
            .drop("row_num", "header_row", "last_row")
        )
        rows = present.drop("has_gaps")
        if self._n_gap_files == 0:
            return rows
        gaps = self.read_meta.where(F.col("has_gaps"))
        expected = (
            gaps.select(
                "file_path",
                "archivo",
                F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))).alias("_row"),
                *[c.alias(k) for k, c in meta_columns.items()],
            )
        )
        # Only files with gaps send the places of their rows through a shuffle.
        stored = present.where("has_gaps").select("file_path", "_row")
        missing = expected.join(stored, ["file_path", "_row"], "left_anti").withColumn(
            "cells", F.lit(None).cast(T.ArrayType(T.StringType()))
        )
        return rows.unionByName(missing)

    def cells_long(self) -> DataFrame:
        """One row per non-empty data cell: archivo, _row, column_name, value (trimmed text)."""
        rows = self.data_rows(names=F.col("names"))
        return (
            rows.select("archivo", "_row", F.posexplode(F.slice("cells", 1, F.size("names"))).alias("p", "raw"), "names")
            .select(
                "archivo",
                "_row",
                F.get(F.col("names"), F.col("p")).alias("column_name"),
                trim_cell(F.col("raw")).alias("value"),
            )
            .where(F.col("value").isNotNull() & F.col("column_name").isNotNull())
        )
