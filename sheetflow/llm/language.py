"""Identify the languages of texts, mixed ones included.

A word's script, taken from its first letter, narrows the languages it can belong to; hashed
letter trigrams then score the word for each of them. Viterbi decoding over the word scores, with a
penalty for each switch, labels every word, so a text falls into spans of one language. The
language that holds most letters is the text's language.

The model is fitted on labelled texts: at most about ``sample`` of each language, picked by hash, which
bounds the training work and leaves no rare language out. It has a fixed number of weights per language and is broadcast.
Predicting needs no shuffle and reads whole texts.

Null texts and texts without letters are ``und`` with score 0. Texts in a script that no
learned language uses get the language that the other words suggest, or else the first one. Repeated rows are
labelled alike; an empty table gives an empty result. Without any labelled text every text is ``und``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.words import words

BUCKETS = 2**15
#: Documents decoded side by side.
TOGETHER = 2_500
#: First and last code point of the main letter ranges by script.
SCRIPTS = {
    "latin": (0x41, 0x24F), "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x6FF), "devanagari": (0x900, 0x97F), "thai": (0xE00, 0xE7F), "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7AF),
}
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams by language, and which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]


def script_of(word: str) -> str | None:
    """Script of the first letter; None for a word without letters."""
    for c in word:
        if c.isalpha():
            return next((s for s, (a, b) in SCRIPTS.items() if a <= ord(c) <= b), "other")
    return None


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = 2_500) -> LanguageModel:
    """Fit a model on about ``sample`` rows of each language, or on all if there are fewer. Equal texts count once."""
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text"))
    # One row a language, of which the model holds far more.
    shares = F.broadcast(rows.groupBy("language").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share")))
    # Copies of a text are picked together, so without this a frequent text could bring any number of rows.
    picked = rows.join(shares, "language").where(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < F.col("share") * 2**40).select("language", "text").distinct()
    counted = picked.select("language", F.explode(words(F.lower("text"))).alias("word")).groupBy(
        "language", "word").agg(F.count(F.lit(1)).alias("n"))
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.pmod(
        F.crc32(F.substring(padded, i, F.lit(3))), F.lit(BUCKETS)))
    found = counted.select("language", "n", F.explode(grams).alias("bucket")).groupBy("language", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    first = F.substring(F.regexp_extract("word", r"\p{L}", 0), 1, 1)
    letters = counted.withColumn("first", first).where("first <> ''").groupBy("language", "first").agg(
        F.sum("n").alias("n")).toPandas()
    if found.empty:
        return LanguageModel([], np.zeros((0, BUCKETS), dtype=np.float32), {})
    languages = sorted(found["language"].unique())
    place = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["language"].map(place), found["bucket"]] = found["n"]
    weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    letters["script"] = letters["first"].map(script_of)
    shares = letters.pivot_table("n", "language", "script", "sum", fill_value=0).reindex(languages, fill_value=0)
    used = shares.div(shares.sum(axis=1).clip(lower=1), axis=0) >= 0.01
    return LanguageModel(languages, (weights - weights.mean(axis=0)).astype(np.float32), {s: used[s].to_numpy() for s in used})


def read_words(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Relative log-likelihood by language of lower-case words, one row a word, and their numbers of letters.

    A word without letters says nothing: its row is zero. All words are read at once, as code points.
    """
    text = np.frombuffer(f" {' '.join([w or '0' for w in words])} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    inside = text[1:-1] != ord(" ")
    sizes = np.array([len(w) or 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    # Each character is the middle of one trigram, which fits a long.
    grams = pa.array((text[:-2] << 42 | text[1:-1] << 21 | text[2:])[inside]).dictionary_encode()
    buckets = [zlib.crc32("".join(chr(g >> shift & 0x1FFFFF) for shift in (42, 21, 0)).encode()) % BUCKETS for g in grams.dictionary.to_pylist()]
    scores = np.add.reduceat(model.weights.T[buckets][grams.indices.to_numpy()], starts, axis=0)

    names = [None, *SCRIPTS, "other"]
    characters = pa.array(text[1:-1][inside]).dictionary_encode()
    scripts = np.array([names.index(script_of(chr(c))) for c in characters.dictionary.to_pylist()])[characters.indices.to_numpy()]
    letters = np.add.reduceat((scripts > 0).astype(np.int64), starts)
    first = np.minimum.reduceat(np.where(scripts > 0, np.arange(len(scripts)), len(scripts) - 1), starts)
    for number, name in enumerate(names):
        used, rows = model.scripts.get(name), scripts[first] == number
        if used is not None and used.any() and rows.any():
            scores[rows] = np.where(used, scores[rows], scores[rows].min(axis=1, keepdims=True) - 20)
    scores[letters == 0] = 0
    return scores, letters


def decode(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many documents.

    Document i has the words ``offsets[i]`` to ``offsets[i + 1]``. All documents advance together,
    word by word; those that have ended drop out.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    came = np.zeros(scores.shape, dtype=np.int8 if scores.shape[1] < 128 else np.int32)
    languages = np.arange(scores.shape[1])
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    for t, n in enumerate(alive):
        now, at = total[:n], starts[:n] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best] - penalty
        stays = now >= switched[:, None]
        came[at] = np.where(stays, languages, best[:, None])
        total[:n] = np.where(stays, now, switched[:, None]) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int32)
    current = total.argmax(axis=1)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = starts[:n] + t
        labels[at] = current[:n]
        current[:n] = came[at, current[:n]]
    return labels


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0, spans: bool = False) -> DataFrame:
    """Return ``doc`` (a struct of all input columns), ``language``, ``score`` and, if asked for, ``spans``.

    ``score`` is the share of the text's letters that lie in words of its language. ``spans`` are
    (first_word, end_word, language) runs over the words split at white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast({
        "languages": model.languages, "weights": model.weights, "scripts": model.scripts})
    kind = "language string, score double" + ", spans array<struct<first_word:int,end_word:int,language:string>>" * spans

    def label(texts: pa.Array, held: LanguageModel) -> pd.DataFrame:
        if not held.languages:
            unknown = pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": 0.0})
            return unknown.assign(spans=[[] for _ in range(len(texts))]) if spans else unknown
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
        coded, offsets = lists.values.dictionary_encode(), lists.offsets.to_numpy().astype(np.int64)
        table, letters = read_words(held, coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy(zero_copy_only=False)
        scores, size = table[codes], letters[codes]
        labels = decode(scores, offsets, penalty)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        held_by = np.bincount(owner * len(held.languages) + labels, size, len(texts) * len(held.languages)).reshape(len(texts), -1)
        everything, best = held_by.sum(axis=1), held_by.argmax(axis=1)
        out = pd.DataFrame({
            "language": np.where(everything > 0, np.array(held.languages, dtype=object)[best], UNDETERMINED),
            "score": held_by.max(axis=1) / np.maximum(everything, 1)})
        if spans:
            out["spans"] = [_runs(labels[a:b], held.languages) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return out

    @F.pandas_udf(kind)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = LanguageModel(**shared.value)
        for batch in batches:
            texts = pa.array(batch, pa.large_string())
            parts = [label(texts[i : i + TOGETHER], held) for i in range(0, len(texts), TOGETHER)]
            yield pd.concat(parts, ignore_index=True)

    found = docs.select(F.struct("*").alias("doc")).withColumn("found", identify(F.col(f"doc.{text}")))
    return found.select("doc", "found.*")


def _runs(labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Runs of equal labels."""
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [{"first_word": a, "end_word": b, "language": languages[labels[a]]} for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]
