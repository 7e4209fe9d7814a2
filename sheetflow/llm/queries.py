"""Runnable queries of the text operators: each takes a SparkSession and a folder of tables.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding, label), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Every query covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm import (
    chat, hard_negatives, language, main_text, mixing, near_duplicates, packing, pii, quality, sharding, source_divergence, token_counts, topk)
from sheetflow.sources.tables import read_table

#: Files that the queries take from the tokenizer folder.
PACKING_TOKENIZER, PIECE_RANKS = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
END_TOKEN = 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` digests the spans that need no context; ``spans`` lists all of them.
    """
    found = pii.find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [d.kind for d in pii.DETECTORS]

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(pii.describe(F.col("base")), 256).alias("base_sha256"), pii.describe(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken", "slots")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy longest-match word pieces of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = token_counts.read_ranks(tokenizer_file(PIECE_RANKS))
    return token_counts.count_pieces(docs, ranks).select("doc.doc_id", "n_words", "n_pieces")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, divergence from running text, and the verdict on every document."""
    judged = quality.assess(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc.doc_id", "quality.*")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates.find_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of equal row counts along a Hilbert curve over source, language and length."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.shard(docs, ["source", "lang", "size"], "doc_id", shards=40)
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(PACKING_TOKENIZER), END_TOKEN)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, read back from its formatted form."""
    formatted = chat.format_conversations(conversations)
    read = formatted.select(
        F.col("conv").alias("conv_id"), "formatted", "unexpected_turn", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("segments")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "unexpected_turn")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out & F.col("lang").isNotNull()))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "language", "score").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the five positives of every hundredth vector."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's vocabulary departs from that of its language's other sources, and the terms it favours."""
    return source_divergence.compare_sources(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
