"""Cut a table into files along a Hilbert curve, so that filters on several columns skip most files.

Each chosen column is quantised into cells that hold about equally many rows. The cells of a
row are a point in a grid; its index along the Hilbert curve keeps rows that are close in all
columns together. Rows sorted by the index are cut into shards whose row counts differ by one
at most, so every shard covers a small box of the grid and its column statistics prune well.

Null values take the lowest cell. Rows with equal cells are ordered by a tie-break column, and
repeated rows get places of their own. An empty table gives an empty result. All rows
are placed by a distributed sort; no task sees more than its range.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetflow.operators.ranking import ordinal
from sheetflow.sinks.storage import materialize

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (n points of k coordinates below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    k = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(k):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, k):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[k - 1] & q) != 0, q - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(k):
            index = index << 1 | (x[i] >> b & 1)
    return index


def _text_cuts(df: DataFrame, column: str, cells: int) -> list[str]:
    """The smallest string of each cell, when the rows in string order are cut into ``cells`` equal parts.

    Only distinct strings with their counts are sorted, so a string that many rows share is one row here.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(F.col(f"`{column}`").alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("held"))
    placed = materialize(counts.repartitionByRange(tasks, "value")).withColumn("part", F.spark_partition_id())
    parts = placed.groupBy("part").agg(F.sum("held").alias("rows"))
    everything, earlier = Window.partitionBy(F.lit(0)), (Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("rows").over(everything.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("offset"),
                           F.sum("rows").over(everything).alias("total"))
    within = F.coalesce(F.sum("held").over(Window.partitionBy("part").orderBy("value").rowsBetween(*earlier)), F.lit(0))
    # One row per range: the broadcast is bounded by the number of partitions.
    cell = F.floor((F.col("offset") + F.col("within")) * cells / F.col("total"))
    found = placed.withColumn("within", within).join(F.broadcast(offsets), "part").groupBy(cell.alias("cell")).agg(F.min("value").alias("value"))
    return sorted(r.value for r in found.collect())


def curve_index(df: DataFrame, by: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row over the columns ``by``, at most 63 // bits of them.

    Strings are compared whole, all other values as doubles. The cut points, at most ``2**bits``
    values a column, are found over all rows.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    texts = [c for c in by if isinstance(df.schema[c].dataType, StringType)]
    numbers = [c for c in by if c not in texts]
    bounds = {c: np.array(_text_cuts(df, c, 2**bits), dtype=object) for c in texts}
    if numbers:
        found = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), shares, 10_000) for c in numbers]).first()
        bounds |= {c: np.unique(np.array(b or [], dtype=float)) for c, b in zip(numbers, found, strict=True)}
    ordered = [bounds[c] for c in by]

    def cells(values: pd.Series, cuts: np.ndarray) -> np.ndarray:
        if cuts.dtype != object:
            v = values.to_numpy(dtype=float, na_value=np.nan)
            return np.where(np.isnan(v), 0, np.searchsorted(cuts, v, side="left"))
        codes, distinct = pd.factorize(values)
        places = np.array([max(0, bisect_right(cuts, v) - 1) for v in distinct] + [0], dtype=np.int64)
        return places[codes]

    @F.pandas_udf("long")
    def index(values: pd.DataFrame) -> pd.Series:
        columns = [cells(values[c], cuts) for c, cuts in zip(values, ordered, strict=True)]
        return pd.Series(hilbert_index(np.stack(columns, axis=1), bits))

    return index(F.struct(*[F.col(f"`{c}`").cast("string" if c in texts else "double").alias(f"c{i}") for i, c in enumerate(by)]))


def shard(df: DataFrame, by: list[str], tie: str, shards: int = 40, bits: int = BITS) -> DataFrame:
    """Return ``row`` (a struct of all input columns), ``curve``, ``shard`` and ``slot``.

    Shards count from 0 and slots, the places within a shard, too.
    """
    curved = df.select(F.struct("*").alias("row"), curve_index(df, by, bits).alias("curve"))
    placed = ordinal(curved, [F.col("curve"), F.col(f"row.`{tie}`")], "place", kind="long")
    rows = placed.count()
    place = F.col("place") - 1
    # Integer division: shard s holds the places from ceil(s * rows / shards) on.
    sharded = placed.withColumn("shard", F.call_function("div", place * shards, F.lit(max(rows, 1))).cast("int"))
    first = F.call_function("div", F.col("shard") * F.lit(rows) + shards - 1, F.lit(shards))
    return sharded.select("row", "curve", "shard", (place - first).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of ``shard`` as one folder per shard, in slot order."""
    n = max(1, sharded.agg(F.max("shard")).first()[0] or 0) + 1
    sharded.repartitionByRange(n, "shard").sortWithinPartitions("shard", "slot").select("row.*", F.col("shard").alias(
        "shard_number")).write.partitionBy("shard_number").parquet(path)
