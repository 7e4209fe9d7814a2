"""Count the word pieces of texts in linear time, without building the pieces.

Words split greedily into the longest vocabulary pieces. The vocabulary is a trie whose nodes
carry a failure link and the number of pieces that following it completes. Reading a word
follows one trie edge per byte and adds those numbers, so no byte is read twice.

The automaton is built once from the vocabulary and broadcast; its size is bounded by that of
the vocabulary file. Texts are counted where they lie, without a shuffle. Null, empty and
blank texts have no words and no pieces. A word with a byte that no piece holds counts as one
piece. Repeated rows are counted alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import dataclasses
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 500_000


@dataclass(frozen=True)
class PieceAutomaton:
    """Edges by ``node << 8 | byte``; for each node, where it falls back to and how many pieces that completes."""

    edges: dict[int, int]
    fallback: list[int]
    completed: list[int]

    def pieces(self, word: bytes) -> int:
        """Number of longest-match pieces of ``word``."""
        edges, fallback, completed = self.edges, self.fallback, self.completed
        node = count = 0
        for byte in word:
            while (after := edges.get(node << 8 | byte)) is None:
                if node == 0:
                    return 1
                count += completed[node]
                node = fallback[node]
            node = after
        while node:
            count += completed[node]
            node = fallback[node]
        return count


def build_automaton(vocabulary: Iterable[bytes]) -> PieceAutomaton:
    """The automaton of a vocabulary that holds every single byte its longer pieces use."""
    edges: dict[int, int] = {}
    parents, last, ends = [0], [0], [False]
    for piece in vocabulary:
        node = 0
        for byte in piece:
            key = node << 8 | byte
            if key not in edges:
                edges[key] = len(parents)
                parents.append(node)
                last.append(byte)
                ends.append(False)
            node = edges[key]
        ends[node] = node != 0
    depth = [0] * len(parents)
    for node in range(1, len(parents)):
        depth[node] = depth[parents[node]] + 1
    fallback, completed = [0] * len(parents), [0] * len(parents)
    for node in sorted(range(1, len(parents)), key=depth.__getitem__):
        if ends[node]:
            completed[node] = 1
            continue
        # The longest piece inside this node's string ends earlier; what it leaves is read on from its own fallback.
        back, count = fallback[parents[node]], completed[parents[node]]
        while (after := edges.get(back << 8 | last[node])) is None:
            if back == 0:
                raise ValueError("a byte of a longer piece is missing from the vocabulary")
            count += completed[back]
            back = fallback[back]
        fallback[node], completed[node] = after, count
    return PieceAutomaton(edges, fallback, completed)


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class _Counts(dict):
    """Piece counts by word, computed when first asked for."""

    def __init__(self, automaton: PieceAutomaton, prefix: bytes):
        super().__init__()
        self.automaton, self.prefix = automaton, prefix

    def __missing__(self, word: bytes) -> int:
        count = self[word] = self.automaton.pieces(self.prefix + word)
        return count


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text", prefix: bytes = b" ") -> DataFrame:
    """Return ``doc`` (a struct of all input columns), ``n_words`` and ``n_pieces``.

    ``prefix`` marks the start of a word in the vocabulary.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(dataclasses.astuple(build_automaton(vocabulary)))

    @F.pandas_udf("n_words long, n_pieces long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _Counts(PieceAutomaton(*automaton.value), prefix)
        for texts in batches:
            words = [(t or "").encode().split() for t in texts]
            yield pd.DataFrame({
                "n_words": [len(w) for w in words], "n_pieces": [sum(map(counts.__getitem__, w)) for w in words]})
            if len(counts) > CACHED_WORDS:
                counts.clear()

    counted = docs.select(F.struct("*").alias("doc")).withColumn("counts", count(F.col(f"doc.{text}")))
    return counted.select("doc", "counts.n_words", "counts.n_pieces")
