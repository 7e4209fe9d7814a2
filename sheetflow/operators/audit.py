"""Audit operators: per-file and dataset fingerprints, manifests, manifest diffs and duplicates.

Fingerprints are order-sensitive yet partition-independent: each row hashes a
payload that starts with its position, and rows combine by XOR, which is
associative and commutative, so Spark can pre-aggregate in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.functions.hashing import NULL_MARK, double_text, fold_hashes, payload, row_hash
from sheetflow.functions.text import trim_cell
from sheetflow.operators.ranking import ordinal
from sheetflow.sinks.storage import materialize
from sheetflow.sources.workbooks import WorkbookScan

ADDED, REMOVED, CHANGED, UNCHANGED = "added", "removed", "changed", "unchanged"
#: Files of one set that a task pairs with as many others.
PAIR_BLOCK = 1_000


def header_values(cells: Column, width: Column) -> Column:
    """The trimmed values at header positions 1..width (cells beyond the stored row are null)."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
        lambda i: F.when(i <= width, trim_cell(F.get(cells, i - F.lit(1)))),
    )


def file_fingerprint(scan: WorkbookScan, n_cols: int | None = 3) -> DataFrame:
    """archivo, hash: XOR of XXH64 row hashes over ``_row`` and the file's first ``n_cols`` columns.

    ``n_cols=None`` hashes every header column. Only files with data rows appear.
    """
    rows = scan.data_rows(width=F.col("width"))
    k = F.col("width") if n_cols is None else F.least(F.col("width"), F.lit(n_cols))
    vals = header_values(F.col("cells"), k)
    text = F.concat_ws(
        "\u001f",
        F.col("_row").cast("string"),
        F.array_join(F.transform(F.slice(vals, 1, F.greatest(k, F.lit(0))), lambda v: F.coalesce(v, F.lit(NULL_MARK))), "\u001f"),
    )
    # A zero-width header contributes only the row number.
    text = F.when(k > 0, text).otherwise(F.col("_row").cast("string"))
    return rows.groupBy("archivo").agg(fold_hashes(row_hash(text)).alias("hash"))


def audit_manifest(scan: WorkbookScan, fingerprints: DataFrame) -> DataFrame:
    """archivo, hash, registros for every read file; hash is null for a file without data rows."""
    return (
        scan.read_meta.select("archivo", F.col("n_rows").alias("registros"))
        .join(fingerprints, "archivo", "left")
        .select("archivo", "hash", F.col("registros").cast("long"))
    )


def dataset_fingerprint(typed: DataFrame, file_rank: DataFrame, first_columns: list[tuple[str, str]]) -> DataFrame:
    """hash, n_rows over the typed table.

    ``file_rank`` maps archivo_origen to its 1-based rank among read files;
    ``first_columns`` lists (name, spark type) of the first three consolidated
    columns. Doubles print with six fraction digits, dates as yyyy-MM-dd.
    """
    parts = [F.col("_file_rank"), F.col("_row")]
    for name, kind in first_columns:
        c = F.col(f"`{name}`")
        parts.append(double_text(c) if kind == "double" else c.cast("string"))
    joined = typed.join(file_rank, "archivo_origen")
    return joined.agg(fold_hashes(row_hash(payload(*parts))).alias("hash"), F.count(F.lit(1)).alias("n_rows"))


def file_rank(read_meta: DataFrame) -> DataFrame:
    """archivo_origen, _file_rank: 1-based rank of each read file by byte order of its name."""
    names = read_meta.select(F.col("archivo").alias("archivo_origen"))
    return ordinal(names, [F.col("archivo_origen")], "_file_rank", kind="long")


def latest_runs(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The manifests of the latest run and of the run before it, repeated rows removed."""
    runs = history.groupBy("run_id").agg(F.max("run_at").alias("run_at"))
    ranked = runs.withColumn("_k", F.row_number().over(Window.orderBy(F.col("run_at").desc(), F.col("run_id").desc())))
    cur = ranked.where(F.col("_k") == 1).select("run_id")
    prev = ranked.where(F.col("_k") == 2).select("run_id")
    rows = history.select("run_id", "archivo", "hash", "registros").distinct()
    return rows.join(F.broadcast(cur), "run_id").drop("run_id"), rows.join(F.broadcast(prev), "run_id").drop("run_id")


def manifest_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """archivo, status (added, removed, changed, unchanged), prev_hash, prev_registros, hash, registros."""
    p = previous.select("archivo", F.col("hash").alias("prev_hash"), F.col("registros").alias("prev_registros"), F.lit(True).alias("_p"))
    c = current.select("archivo", "hash", "registros", F.lit(True).alias("_c"))
    j = p.join(c, "archivo", "full_outer")
    same = F.col("prev_hash").eqNullSafe(F.col("hash")) & F.col("prev_registros").eqNullSafe(F.col("registros"))
    status = (
        F.when(F.col("_p").isNull(), F.lit(ADDED))
        .when(F.col("_c").isNull(), F.lit(REMOVED))
        .when(same, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return j.select(
        "archivo", status.alias("status"), "prev_hash", F.col("prev_registros").cast("long"), "hash", F.col("registros").cast("long")
    )


def repeated_rows(scan: WorkbookScan) -> DataFrame:
    """archivo, first_row, n_copies: groups of two or more equal non-blank data rows of one file.

    Rows compare on every header position, null equal to null. Grouping keys are
    the file and a 256-bit digest of the row, so only digests are shuffled and
    partial aggregation folds repeats of a hot row inside each task.
    """
    rows = scan.data_rows(width=F.col("width"))
    vals = header_values(F.col("cells"), F.col("width"))
    digest = F.sha2(F.concat_ws("\u001f", F.transform(vals, lambda v: F.coalesce(v, F.lit(NULL_MARK)))), 256)
    return (
        rows.where(F.exists(vals, lambda v: v.isNotNull()))
        .groupBy("archivo", digest.alias("_d"))
        .agg(F.min("_row").alias("first_row"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("archivo", F.col("first_row").cast("long"), F.col("n_copies").cast("long"))
    )


def cross_file_duplicates(aligned: DataFrame) -> DataFrame:
    """archivo_a, archivo_b, n_shared: pairs of files sharing at least one non-blank row content.

    ``aligned`` carries archivo_origen and ``vals``, the row's values in
    consolidated column order. Steps: one digest per row content; distinct
    (digest, file); the sorted file set of each digest; the number of digests
    per distinct file set; and only then the pairs of each file set, weighted by
    that number. Pairs are emitted once per distinct file set, not once per
    shared row. A join makes them, block by block, so a set of many files is
    spread over many tasks.
    """
    vals = F.col("vals")
    content = F.concat_ws("\u001f", F.transform(vals, lambda v: F.coalesce(v, F.lit(NULL_MARK))))
    per_file = (
        aligned.where(F.exists(vals, lambda v: v.isNotNull()))
        .select(F.sha2(content, 256).alias("_d"), F.col("archivo_origen").alias("f"))
        .distinct()
    )
    sets = per_file.groupBy("_d").agg(F.sort_array(F.collect_list("f")).alias("files")).where(F.size("files") >= 2)
    weighted = materialize(sets.groupBy("files").agg(F.count(F.lit(1)).alias("w")).withColumn("set", F.monotonically_increasing_id()))
    members = weighted.select("set", "w", F.size("files").alias("n"), F.posexplode("files").alias("i", "file"))
    block, last = F.floor(F.col("i") / PAIR_BLOCK), F.floor((F.col("n") - 1) / PAIR_BLOCK)
    first = members.select("set", "w", F.col("i").alias("i_a"), F.col("file").alias("archivo_a"), block.alias("block_a"),
                           F.explode(F.sequence(block, last)).alias("block_b"))
    second = members.select("set", F.col("i").alias("i_b"), F.col("file").alias("archivo_b"), block.alias("block_b"),
                            F.explode(F.sequence(F.lit(0).cast("long"), block)).alias("block_a"))
    pairs = first.join(second, ["set", "block_a", "block_b"]).where(F.col("i_a") < F.col("i_b"))
    return pairs.groupBy("archivo_a", "archivo_b").agg(F.sum("w").cast("long").alias("n_shared"))
