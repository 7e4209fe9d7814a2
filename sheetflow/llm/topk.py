"""Exact top-k inner products over a bit-sliced index.

Vectors are scaled and floored to integers. The index stores the components of a block of
rows as bit slices: bitmaps with one bit a row, one slice for each binary place. A query's
score is a sum of slices, which full adders of bitmap operations add up for all rows at once.
The sum uses rounded components and rounded query weights, so each block also keeps a
bound on the error. The search then walks the slices of the sums from the most significant
one down to find the k-th best, keeps every row that the error bound doesn't rule out, and
computes the scores of these rows exactly. Nothing is lost to the rounding.

Rows are dealt by hash to blocks of a fixed size, and each block meets the queries in groups, so no
task holds more than one block and one group. Only the k best rows of each block and
query go on to the final ranking.

Vectors that are null or hold null or non-finite components take no part. Vectors are compared
with others of the same length only. Scores are exact as long as they fit a long and are held at its
limits beyond, scaled components at 2**62 either way. Repeated rows are candidates of their own; a query's
own id never is one. A query id that several rows hold is asked once, with the smallest of its vectors. Ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
GROUP_QUERIES = 128
#: The largest double below 2**62, so that the spread of held components fits a long.
HELD = 2.0**62 - 2.0**9
#: Binary places of a component that take part in the first, rounded sum, and signed digits of a query weight.
PLACES, DIGITS = 8, 2
LONG = np.iinfo(np.int64)


def signed_digits(weight: int, most: int = DIGITS) -> list[tuple[int, int]]:
    """The leading terms (place, sign) of ``weight`` as a sum of signed powers of two."""
    digits = []
    while weight and len(digits) < most:
        place = abs(weight).bit_length() - 1
        if abs(weight) - 2**place > 2 ** (place + 1) - abs(weight):
            place += 1
        sign = 1 if weight > 0 else -1
        digits.append((place, sign))
        weight -= sign * 2**place
    return digits


class BitSlicedIndex:
    """Bit slices of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        self.low = vectors.min(axis=0)
        spread = int((vectors.max(axis=0) - self.low).max(initial=0))
        self.dropped = max(0, spread.bit_length() - PLACES)
        cells = (vectors - self.low) >> self.dropped
        self.middle = (2**self.dropped - 1) / 2
        self.norm = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))
        width = -self.rows % 64
        self.slices = [[self._bitmap((cells[:, d] >> p & 1).astype(bool), width) for p in range(PLACES)]
                       for d in range(vectors.shape[1])]
        self.present = self._bitmap(np.ones(self.rows, dtype=bool), width)

    @staticmethod
    def _bitmap(bits: np.ndarray, padding: int) -> np.ndarray:
        return np.packbits(np.pad(bits, (0, padding)), bitorder="little").view(np.uint64)

    def _sum(self, query: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Bit slices of a rounded score that is off by a constant, and a bound on its error."""
        columns: list[list[np.ndarray]] = []
        rounded = np.zeros(len(query))
        for d, weight in enumerate(query.tolist()):
            for place, sign in signed_digits(weight):
                rounded[d] += sign * 2.0**place
                while len(columns) < place + PLACES:
                    columns.append([])
                for p, bitmap in enumerate(self.slices[d]):
                    # Taking a number away is adding its complement, up to a constant.
                    columns[place + p].append(bitmap if sign > 0 else ~bitmap)
        result, place = [], 0
        while place < len(columns):
            column = columns[place]
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                both, either = a & b, a ^ b
                if column:
                    c = column.pop()
                    both |= either & c
                    either ^= c
                    column.insert(0, either)
                else:
                    column.append(either)
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1].append(both)
            result.append(column[0] if column else np.zeros_like(self.present))
            place += 1
        off = float(np.sqrt(((query - rounded) ** 2).sum())) * self.norm + float(np.abs(rounded).sum()) * self.middle
        return result, off / 2**self.dropped

    def _at_least(self, slices: list[np.ndarray], bound: int) -> np.ndarray:
        """Rows whose sum is ``bound`` or more."""
        if bound <= 0:
            return self.present
        above, equal = np.zeros_like(self.present), self.present.copy()
        for place in range(len(slices) - 1, -1, -1):
            if bound >> place & 1:
                equal &= slices[place]
            else:
                above |= equal & slices[place]
                equal &= ~slices[place]
        return above | equal

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all rows that can be among the ``k`` best scores."""
        slices, error = self._sum(query)
        kth, equal, missing = 0, self.present, k
        for place in range(len(slices) - 1, -1, -1):
            high = equal & slices[place]
            count = int(np.bitwise_count(high).sum())
            if count >= missing:
                equal, kth = high, kth + (1 << place)
            else:
                equal, missing = equal & ~slices[place], missing - count
        chosen = self._at_least(slices, kth - int(np.ceil(2 * error)) - 1)
        return np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))

    def top(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows but the query's own, ties to the smaller id."""
        if self.norm * float(np.sqrt((query.astype(float) ** 2).sum())) < LONG.max / 2:
            # The query's own rows may take places, so as many more are asked for.
            found = self.candidates(query, min(self.rows, k + int((ids == own).sum())))
            found = found[ids[found] != own]
            scores = self.vectors[found] @ query
        else:
            # Scores may leave the range of a long: rows held at its limits tie, so none can be ruled out before.
            found = np.flatnonzero(ids != own)
            scores = np.clip(self.vectors[found].astype(object) @ query.astype(object), LONG.min, LONG.max).astype(np.int64)
        best = np.lexsort((ids[found], ~scores))[:k]
        return ids[found][best], scores[best]


def quantised(vectors: DataFrame, id: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``cells`` (scaled integer components) and ``size`` of the vectors that take part."""
    def number(x):
        return x.cast("double")

    def usable(x):
        return x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) != float("inf"))

    cells = F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(number(x) * scale, F.lit(HELD)), F.lit(-HELD))))
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, usable)).select(
        F.col(id).alias("id"), cells.alias("cells"), F.size(vector).alias("size"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Return ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = quantised(vectors, id, vector, scale)
    asked = quantised(queries, id, vector, scale).groupBy("id").agg(F.min(F.struct("cells", "size")).alias("one")).select("id", "one.*")
    blocks = rows.count() // BLOCK_ROWS + 1
    groups = asked.count() // GROUP_QUERIES + 1
    # Every group of queries goes to every block: that is the search itself, in pieces of bounded size.
    held = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)))
    sent = asked.withColumn("group", F.pmod(F.xxhash64("id", F.lit("group")), F.lit(groups)))

    def packed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "size").agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("cells")).alias("cells"))

    # A block goes to its task once, ahead of all groups of queries that search it.
    parts = packed(held, "block").withColumn("group", F.lit(-1).cast("long"))
    batches = packed(sent, "group").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    columns = ["block", "size", "group", "ids", "cells"]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streams = parts.select(columns).union(batches.select(columns)).repartition(tasks, "block", "size").sortWithinPartitions("block", "size", "group")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, built, row_ids = None, None, None
        for frame in frames:
            for part in frame.itertuples(index=False):
                ids = np.asarray(part.ids, dtype=np.int64)
                cells = np.asarray(part.cells, dtype=np.int64).reshape(len(ids), part.size)
                if part.group < 0:
                    last, built, row_ids = (part.block, part.size), BitSlicedIndex(cells), ids
                elif last == (part.block, part.size):
                    for own, query in zip(ids.tolist(), cells, strict=True):
                        best, scores = built.top(query, row_ids, own, k)
                        yield pd.DataFrame({"query_id": own, "vec_id": best, "score": scores})

    found = streams.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
