"""How far each source of a language departs in its vocabulary from the language's other sources and from all of them.

A group is a source within a language. The terms of a language are those found in enough of its documents. Every group
gives each of them a smoothed share of its words, in billionths. Two groups differ by the sum of squared differences of their
shares, each over the second group's share; the terms that a group favours most over its whole language explain the difference.

Most groups lack most terms, so their counts form a matrix that is largely zero. It is cut into blocks of terms and tiles of
groups. In each block a quadtree halves groups and terms as long as a quadrant holds a count. The trees of two tiles are walked
together: where both quadrants are empty, every term has the same price for a pair of groups, which is worked out once and
multiplied. Only leaves that hold counts are read term by term. All sums are whole numbers and exact.

Every row counts as a document of its own. Null text, language and source are read as empty; a group without terms takes part
with a count of zero. Texts of any length are read whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.sinks.storage import materialize

#: What each byte of a UTF-8 text counts as: ASCII letters in lower case, the rest of ASCII as white space between terms.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Counts that a task gathers before it passes them on.
HELD_COUNTS = 500_000
#: Groups of a tile, and counts that a block of terms holds at most.
TILE_GROUPS, BLOCK_COUNTS = 256, 2**20
#: Groups and terms of a quadtree's leaf.
LEAF_GROUPS, LEAF_TERMS = 16, 256
TOP_TERMS = 200


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each group's terms, summed over as many texts as are held at a time."""
    counts: defaultdict[tuple, Counter] = defaultdict(Counter)
    documents: defaultdict[tuple, Counter] = defaultdict(Counter)

    def summed() -> Iterator[pa.RecordBatch]:
        for group, found in counts.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            lang, source = (pa.array([name] * len(found), pa.string()) for name in group)
            held = [documents[group][t] for t in found]
            yield pa.record_batch([lang, source, terms, pa.array(list(found.values()), pa.int64()), pa.array(held, pa.int64())],
                                  ["lang", "source", "term", "count", "documents"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = text.encode().translate(TERM_BYTES).split()
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_COUNTS:
            yield from summed()
    yield from summed()


def share(count: Column) -> Column:
    """The smoothed share of ``count`` in a group of ``total`` words over ``kept`` terms, in billionths and at least 1."""
    parts = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000)
    return F.floor(parts / F.greatest(F.col("total") + F.col("kept"), F.lit(1))).cast("long") + 1


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``lang_count`` of the terms in ``least_documents`` of a language or more."""
    counts = docs.select("lang", "source", "text").mapInArrow(
        count_texts, "lang string, source string, term string, count long, documents long").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    return counts.withColumn("in_documents", F.sum("documents").over(everywhere)).withColumn(
        "lang_count", F.sum("count").over(everywhere)).where(F.col("in_documents") >= least_documents).drop("documents", "in_documents")


class TermTile:
    """The shares of a tile of groups for a block of terms, with a quadtree over the places that hold a count."""

    def __init__(self, absent: np.ndarray, groups: np.ndarray, columns: np.ndarray, shares: np.ndarray, n_terms: int):
        self.absent = absent
        self.shares = np.repeat(absent[:, None], n_terms, axis=1)
        self.shares[groups, columns] = shares
        held = np.zeros(self.shares.shape, dtype=bool)
        held[groups, columns] = True
        self.levels = [merged(held, LEAF_GROUPS, LEAF_TERMS)]

    def grow(self, depth: int) -> None:
        """Add levels up to ``depth``, each with half the quadrants of the one below either way."""
        while len(self.levels) < depth:
            self.levels.append(merged(self.levels[-1], 2, 2))


def merged(held: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Whether each rectangle of ``rows`` by ``columns`` holds anything."""
    padded = np.pad(held, [(0, -held.shape[0] % rows), (0, -held.shape[1] % columns)])
    return padded.reshape(padded.shape[0] // rows, rows, padded.shape[1] // columns, columns).any(axis=(1, 3))


def price(shares: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (shares - others) ** 2 // others


def divergence(left: TermTile, right: TermTile) -> np.ndarray:
    """The summed price of all terms for each group of ``left`` against each of ``right``."""
    n_terms = left.shares.shape[1]
    widest = max(*left.levels[0].shape, *right.levels[0].shape, 1)
    depth = int(widest - 1).bit_length() + 1
    left.grow(depth)
    right.grow(depth)
    sums = np.zeros((len(left.absent), len(right.absent)), dtype=np.int64)
    empty = np.zeros_like(sums)
    quadrants = [(depth - 1, 0, 0, 0)] if n_terms else []
    while quadrants:
        level, i, k, j = quadrants.pop()
        a, b = left.levels[level], right.levels[level]
        if i >= a.shape[0] or k >= b.shape[0] or j >= a.shape[1]:
            continue
        rows, others = (slice(n * LEAF_GROUPS << level, (n + 1) * LEAF_GROUPS << level) for n in (i, k))
        columns = slice(j * LEAF_TERMS << level, min((j + 1) * LEAF_TERMS << level, n_terms))
        if not a[i, j] and not b[k, j]:
            empty[rows, others] += columns.stop - columns.start
        elif level:
            quadrants += [(level - 1, 2 * i + x, 2 * k + y, 2 * j + z) for x in (0, 1) for y in (0, 1) for z in (0, 1)]
        else:
            sums[rows, others] += price(left.shares[rows, None, columns], right.shares[None, others, columns]).sum(axis=2)
    return sums + empty * price(left.absent[:, None], right.absent[None, :])


def block_divergence(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every pair of groups of two tiles, over the terms of one block that they hold.

    ``seen`` counts these terms; ``unseen_price`` is the price of each other term, and ``kept`` the number of all.
    """
    lang, _, low, high = key
    groups, counts = frame[frame["term"].isna()], frame[frame["term"].notna()]
    codes, _ = pd.factorize(counts["term"])
    n_terms = int(codes.max(initial=-1)) + 1
    # Terms of the same few groups come together, which leaves large quadrants empty for the others.
    spread = np.bincount(codes, minlength=n_terms)
    names = pd.Index(groups.sort_values(["tile", "source"])["source"])
    first = np.full(n_terms, len(names))
    np.minimum.at(first, codes, names.get_indexer(counts["source"]))
    column = np.empty(n_terms, dtype=int)
    column[np.lexsort((first, -spread))] = np.arange(n_terms)

    def tile(number: int) -> tuple[np.ndarray, TermTile]:
        own, held = groups[groups["tile"] == number].sort_values("source"), counts["tile"] == number
        sources = pd.Index(own["source"])
        places = sources.get_indexer(counts["source"][held])
        return sources.to_numpy(), TermTile(own["share"].to_numpy(), places, column[codes[held]], counts["share"][held].to_numpy(), n_terms)

    tiles = {number: tile(number) for number in {low, high}}
    out = []
    for a, b in {(low, high), (high, low)}:
        (sources, left), (items, right) = tiles[a], tiles[b]
        out.append(pd.DataFrame({
            "lang": lang, "source": np.repeat(sources, len(items)), "item": np.tile(items, len(sources)),
            "value": divergence(left, right).ravel(), "seen": n_terms,
            "unseen_price": price(left.absent[:, None], right.absent[None, :]).ravel(), "kept": groups["kept"].max()}))
    every = pd.concat(out)
    return every[every["source"] != every["item"]]


def compare_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_documents: int = 3,
                    top_terms: int = TOP_TERMS) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds the divergence of each source from every other of its language; part ``term`` the ``top_terms``
    terms that a source favours most over its language. Ranks start at 1 with the highest value; ties go by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = materialize(term_counts(docs, least_documents))
    vocabulary = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.na.fill(0, ["total", "kept", "lang_total"]).withColumn("groups", F.count(F.lit(1)).over(Window.partitionBy("lang")))
    tiles = F.floor(F.col("groups") / TILE_GROUPS) + 1
    held = F.least(F.col("groups"), F.lit(2 * TILE_GROUPS))
    groups = materialize(groups.withColumns({
        "tiles": tiles, "tile": F.pmod(F.xxhash64("source"), tiles), "blocks": F.floor(F.col("kept") * held / BLOCK_COUNTS) + 1}))

    priced = counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count")))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    columns = ["lang", "source", "term", "share", "kept", "tile", "tiles", "block"]
    absent = groups.withColumn("share", share(F.lit(0))).withColumn("term", F.lit(None).cast("string")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = priced.withColumn("block", block).select(*columns).unionByName(absent.select(*columns))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    met = met.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    pairs = met.drop("tiles", "other").groupBy("lang", "block", "low", "high").applyInPandas(
        block_divergence, "lang string, source string, item string, value long, seen long, unseen_price long, kept long")
    unseen = F.max("kept") - F.sum("seen")
    pairs = pairs.groupBy("lang", "source", "item").agg((F.sum("value") + unseen * F.max("unseen_price")).alias("value"))

    usual = priced.withColumn("total", F.col("lang_total")).withColumn("usual", share(F.col("lang_count")))
    favoured = usual.where("count > 0 and share > usual").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: DataFrame, name: str) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return ranked(pairs, "pair").unionByName(ranked(favoured, "term").where(F.col("rank") <= top_terms))
