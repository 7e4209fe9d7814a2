"""Hard negatives for contrastive training: rows of another label that score close to, but below, an anchor's positives.

An anchor's positives are the rows of its own label with the highest scores. Each positive opens a window of scores for
its negatives, from a low to a high share of its own score. The windows' upper limits split the range of scores into
disjoint slots. Every block of rows keeps the best few rows of each slot, and so do the merges after it. As a window
ends where its slot begins, its best rows lie in that slot and those below, so reading the slots downward answers
all overlapping windows of an anchor at once.

Rows are dealt by hash to blocks of bounded size, and anchors to groups. Each block meets each group, first to find
positives and then, with their scores known, to fill the slots. No more than a few rows for each block and slot are shuffled.

Components are scaled and floored to integers, and scores are exact inner products; one that doesn't fit a long is held
at the end of its range. Vectors are compared with others of the same length only. Rows without a label or a vector,
and those with null or non-finite components, take no part. Rows that share an id count once, with their smallest label and
then their smallest vector. Ties go to the smaller id. An anchor without positives, and an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.sinks.storage import materialize

BLOCK_ROWS, GROUP_ANCHORS = 16_384, 4_096
#: Anchors whose scores with a block are held at a time.
HELD_ANCHORS = 128
LONGEST = 2**63 - 1


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles, as longs."""
    # Below this size every sum on the way is a whole number that a double holds exactly.
    exact = np.sqrt(2.0**53 / max(1, rows.shape[1]))
    large_query, large_row = (np.abs(x).max(axis=1, initial=0) >= exact for x in (queries, rows))
    scores = (np.where(large_query[:, None], 0, queries) @ np.where(large_row[:, None], 0, rows).T).astype(np.int64)

    def counted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(a).astype(object) @ whole(b).astype(object).T, -LONGEST - 1, LONGEST).astype(np.int64)

    if large_query.any():
        scores[large_query] = counted(queries[large_query], rows)
    if large_row.any():
        scores[:, large_row] = counted(queries, rows[large_row])
    return scores


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` positions of ``among`` with the highest scores, in order; ties go to the earlier position."""
    if len(among) > k:
        among = among[scores[among] >= np.partition(scores[among], len(among) - k)[len(among) - k]]
    return among[np.argsort(-scores[among], kind="stable")][:k]


def slots(limits: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The slot of each score: how many of the descending ``limits`` lie at or above it, less one."""
    return len(limits) - 1 - np.searchsorted(limits[::-1], scores, side="left")


def usable_rows(vectors: DataFrame, anchors: Column, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label``, ``cells``, ``size`` and ``anchor`` of the rows that take part."""

    def usable(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf"))

    cells = F.transform(vector, lambda x: x.cast("double") * scale)
    rows = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, usable)).select(
        F.col(id).alias("id"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.struct(F.col(label).cast("long").alias("label"), cells.alias("cells")).alias("row"))
    one = rows.where("id is not null").groupBy("id").agg(F.max("anchor").alias("anchor"), F.min("row").alias("row"))
    return one.select("id", "anchor", "row.*", F.size("row.cells").alias("size"))


def meet(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int,
         found: Callable[[np.ndarray, pd.DataFrame, dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``anchor_id``, ``slot``, ``id`` and ``score`` of the rows that ``found`` picks for each anchor in each block."""

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        picked = []
        if len(block) and len(asked):
            block = block.sort_values("id")
            held = {"id": block["id"].to_numpy(), "label": block["label"].to_numpy()}
            cells = np.floor(np.stack(block["cells"]))
            for start in range(0, len(asked), HELD_ANCHORS):
                part = asked.iloc[start : start + HELD_ANCHORS]
                for anchor, scores in zip(part.itertuples(index=False), products(np.floor(np.stack(part["cells"])), cells), strict=True):
                    places, slot = found(scores, anchor, held)
                    picked.append(pd.DataFrame({
                        "anchor_id": anchor.id, "slot": slot, "id": held["id"][places], "score": scores[places]}))
        return pd.concat(picked) if picked else pd.DataFrame({"anchor_id": [], "slot": [], "id": [], "score": []}, dtype="int64")

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    keys = ["size", "block", "group"]
    # A block's rows go to every group and a group's anchors to every block: that is the search itself, in pieces.
    dealt = rows.select("id", "label", "cells", "size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                        F.explode(numbers(groups)).alias("group"))
    # Both sides come from one table, so the anchors' columns need identities of their own.
    asked = anchors.select([F.col(c).alias(c) for c in anchors.columns]).withColumn("group", F.pmod(F.xxhash64("id", F.lit("group")), F.lit(groups))).withColumn(
        "block", F.explode(numbers(blocks)))
    tasks = blocks * groups
    pairs = dealt.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys))
    return pairs.applyInPandas(search, "anchor_id long, slot int, id long, score long")


def top(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """The best ``negatives`` rows for each of the ``positives`` of every row for which ``anchors`` holds.

    A negative's score lies between ``low`` and ``high`` per cent of the positive's. Return ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = materialize(usable_rows(vectors, anchors, id, vector, label, scale))
    asked = rows.where("anchor").drop("anchor")
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks = max(counts["rows"] // BLOCK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)
    groups = counts["anchors"] // GROUP_ANCHORS + 1

    def same_label(scores, anchor, held):
        places = best(scores, np.flatnonzero((held["label"] == anchor.label) & (held["id"] != anchor.id)), positives)
        return places, np.zeros(len(places), dtype=int)

    chosen = top(meet(rows, asked, blocks, groups, same_label), positives, "anchor_id")

    def share(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(20,0)") * percent / 100

    downward = Window.partitionBy("anchor_id").orderBy(F.desc("highest"))
    windows = materialize(chosen.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).withColumns({
        "highest": F.floor(share(high)).cast("long"), "lowest": F.ceil(share(low)).cast("long")}).withColumn(
        "first_slot", F.dense_rank().over(downward) - 1))
    limits = windows.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("highest"), asc=False).alias("limits"), F.min("lowest").alias("lowest"))

    def other_labels(scores, anchor, held):
        ends = np.asarray(anchor.limits, dtype=np.int64)
        fit = np.flatnonzero((held["label"] != anchor.label) & (scores <= ends[0]) & (scores >= anchor.lowest))
        slot = slots(ends, scores[fit])
        places = [best(scores, fit[slot == s], negatives) for s in range(len(ends))]
        return np.concatenate(places), np.repeat(np.arange(len(ends)), [len(p) for p in places])

    kept = top(meet(rows, asked.join(limits, "id"), blocks, groups, other_labels), negatives, "anchor_id", "slot").drop("rank")
    # A window reads its own slot and all below it.
    inside = kept.join(windows, "anchor_id").where("slot >= first_slot and score >= lowest")
    return top(inside, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
