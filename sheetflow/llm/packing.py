"""Pack documents into fixed token windows, filling each window with documents that resemble its first.

Documents are dealt by hash to shards of a bounded number of bytes. Each shard builds an inverted index
of its documents' tokens and packs them on its own: a window opens with what is left of the
last document, or the next unused one, and takes the unused documents with the highest BM25
score for it until it is full. The last one is cut and its rest opens the next window, so only
a shard's last window is short.

Shards are sized by the total length of all texts, so their number grows with the data and
a task's memory doesn't; a hot source or many equal texts spread over all shards.

Null and empty texts are documents of one token, the end token. Repeated rows are packed as
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
#: Texts encoded together, and words whose ids a worker remembers; both bound what it holds beside its shard.
TOGETHER_BYTES = 1 << 20
CACHED_WORDS = 500_000
K1, B = 1.2, 0.75
#: Tokens found in a larger share of a shard's documents have their scores in a dense table, which is faster to add up.
DENSE_SHARE = 0.05


#: Runs that many word tokenizers split plain lower-case words into.
PARTS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
PROBE = "ab12.-c#"


class TextEncoder:
    """Token ids of texts, as unsigned 32-bit numbers, encoding each distinct word once.

    Holds for tokenizers that lower-case texts, drop white space and never join pieces across it. Texts
    that hold one of the tokenizer's control strings are encoded whole, since these match across words and by case.
    ``held`` has the tokenizer's ``definition`` and gets the tokenizer and the words met so far; a
    broadcast dictionary lives as long as its Python worker, and so do they.
    """

    def __init__(self, held: dict):
        self.held = held
        if "tokenizer" not in held:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            held["tokenizer"], held["words"], held["parts"] = Tokenizer.from_str(held["definition"]), {}, {}
            controls = [re.escape(t.content) for t in held["tokenizer"].get_added_tokens_decoder().values()]
            held["controls"] = "|".join(controls)
            held["model"] = held["tokenizer"].model
            held["plain"] = self._from_parts(PROBE) == self._whole([PROBE])[0]

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.held["tokenizer"].encode_batch_fast(words, add_special_tokens=False)
        return [np.array(f.ids, dtype="<u4").tobytes() for f in found]

    def _from_parts(self, word: str) -> bytes:
        """The ids of a plain word, straight from the tokenizer's model."""
        parts, ids = self.held["parts"], []
        for part in PARTS.findall(word):
            if part not in parts:
                parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.held["model"].tokenize(part)])
            ids.append(parts[part])
        return b"".join(ids)

    def _pieces(self, words: list[str]) -> list[bytes]:
        known = self.held["words"]
        if len(known) > CACHED_WORDS:
            known.clear()
            self.held["parts"].clear()
        found, others = list(map(known.get, words)), []
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                if self.held["plain"] and word.isascii() and word.isprintable() and "'" not in word:
                    found[i] = known[word] = self._from_parts(word)
                else:
                    others.append(i)
        for i in range(0, len(others), 10_000):
            batch = others[i : i + 10_000]
            for at, ids in zip(batch, self._whole([words[j] for j in batch]), strict=True):
                found[at] = known[words[at]] = ids
        return found

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; a null text has none."""
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // TOGETHER_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for a, b in itertools.pairwise([*starts, len(texts)]):
            yield from self._encode_part(texts.slice(a, b - a))

    def _encode_part(self, texts: pa.Array) -> list[np.ndarray]:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        offsets, coded = lists.offsets.to_numpy(), lists.values.dictionary_encode()
        pieces = self._pieces(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy(zero_copy_only=False)
        table, sizes = np.frombuffer(b"".join(pieces), dtype="<u4"), np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        # Each word's ids lie together in the table; all words' ids are gathered at once.
        each = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        begins = (np.cumsum(sizes) - sizes)[codes]
        ids = table[np.repeat(begins - ends[:-1], each) + np.arange(ends[-1])]
        found = [ids[a:b] for a, b in itertools.pairwise(ends[offsets].tolist())]
        if self.held["controls"]:
            special = pc.fill_null(pc.match_substring_regex(texts, self.held["controls"], ignore_case=True), False)
            for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
                found[i] = np.frombuffer(self._whole([texts[i].as_py()])[0], dtype="<u4")
        return found


class LexicalIndex:
    """Inverted index over token ids with BM25 weights.

    Frequent tokens stay in: they weigh little, but may be all that the documents of a large group share.
    """

    def __init__(self, documents: list[np.ndarray]):
        counts = [np.unique(d, return_counts=True) for d in documents]
        terms = np.concatenate([t for t, _ in counts]).astype(np.int64)
        frequency = np.concatenate([c for _, c in counts]).astype(np.float32)
        owner = np.repeat(np.arange(len(documents), dtype=np.int32), [len(t) for t, _ in counts])
        length = np.array([len(d) for d in documents], dtype=np.float32)
        found_in = np.bincount(terms)
        weight = np.log1p((len(documents) - found_in + 0.5) / (found_in + 0.5)).astype(np.float32)
        damped = frequency + K1 * (1 - B + B * length[owner] / length.mean())
        score = weight[terms] * frequency * (K1 + 1) / damped
        frequent = found_in > DENSE_SHARE * len(documents)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.dense = np.zeros((frequent.sum(), len(documents)), dtype=np.float32)
        rows, listed = self.row[terms], ~frequent[terms]
        self.dense[rows[~listed], owner[~listed]] = score[~listed]
        terms, owner, score = terms[listed], owner[listed], score[listed]
        order = np.argsort(terms, kind="stable")
        self.owner, self.score = owner[order], score[order]
        self.first = np.searchsorted(terms[order], np.arange(len(found_in) + 1))
        self.terms = [t for t, _ in counts]

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the distinct terms of one of them."""
        terms = self.terms[document]
        rows = self.row[terms]
        total = self.dense[rows[rows >= 0]].sum(axis=0)
        terms = terms[rows < 0]
        for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist(), strict=True):
            total[self.owner[a:b]] += self.score[a:b]
        return total


def fill_windows(documents: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, window number, offset) of each piece; every token lies in one piece."""
    index = LexicalIndex(documents)
    unused = np.ones(len(documents), dtype=bool)
    number = upcoming = 0
    current, start = None, 0
    while True:
        if current is None:
            while upcoming < len(documents) and not unused[upcoming]:
                upcoming += 1
            if upcoming == len(documents):
                return
            current, start = upcoming, 0
            unused[current] = False
        offset, scores = 0, None
        seed = current
        while offset < window:
            if current is None:
                if scores is None:
                    scores = np.where(unused, index.scores(seed), -1.0)
                current, start = int(scores.argmax()), 0
                if scores[current] < 0:
                    current = None
                    break
                scores[current] = -1.0
                unused[current] = False
            length = min(len(documents[current]) - start, window - offset)
            yield current, start, length, number, offset
            offset, start = offset + length, start + length
            if start == len(documents[current]):
                current = None
        number += 1


def pack(docs: DataFrame, tokenizer_path: str, end_token: int, window: int = 4096, id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document.

    Return the document's ``id``, ``start`` (its tokens before the piece), ``length``, ``ids``
    (the piece's token ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, and the
    ``sequence_id`` and ``offset`` where the piece lies. Each document ends with ``end_token``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"definition": Path(tokenizer_path).read_text(encoding="utf-8")})
    held = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = held // SHARD_BYTES + 1
    end = np.array([end_token], dtype="<u4")

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        documents = [np.concatenate([ids, end]) for ids in TextEncoder(shared.value).encode(rows["text"].combine_chunks())]
        pieces = np.array(list(fill_windows(documents, window)), dtype=np.int64)
        which, start, length, number, offset = pieces.T
        return pa.table({
            "id": rows["id"].take(pa.array(which)), "start": start, "length": length,
            "ids": pa.array([documents[d][s : s + n].tobytes() for d, s, n in pieces[:, :3].tolist()], pa.binary()),
            "doc_tokens": np.array([len(d) for d in documents])[which],
            "sequence_id": (key[0].as_py() << 32) + number, "offset": offset})

    kind = docs.schema[id].dataType.simpleString()
    dealt = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        pack_shard, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
