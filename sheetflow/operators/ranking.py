"""Distributed ordinals over a total order, without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.sinks.storage import materialize

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row below them.
ROW_BITS = 33


def ordinal(df: DataFrame, order: list[Column], name: str, partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    Rows are range-partitioned, sorted and checkpointed, since a second evaluation of the
    range partitioning could sample other boundaries. Each range then counts its rows, and a
    running sum over the counts (one row per range) gives every range its offset. Rows that
    tie get distinct positions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    placed = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)).withColumn("__place", place)
    part = F.shiftright("__place", ROW_BITS)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(F.lit(0)).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    row = F.col("__place") - F.shiftleft("__part", ROW_BITS)
    # One row per range: the broadcast is bounded by the number of partitions.
    return (
        placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
        .withColumn(name, (row + F.col("__offset") + 1).cast(kind))
        .drop("__part", "__place", "__offset")
    )
