"""Prepare a corpus for training: filter, de-duplicate, mask, mix and pack documents.

Each stage takes the documents that the stage before it kept and returns documents with the
same columns; the last one returns packed pieces with their token ids. Every stage's result is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.llm import mixing, near_duplicates, packing, pii, quality
from sheetflow.llm.queries import END_TOKEN, PACKING_TOKENIZER, tokenizer_file
from sheetflow.sinks.storage import scratch
from sheetflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike running text."""
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole texts and pieces of texts until every source has its share."""
    return mixing.mixed_documents(docs, block_words=1024)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill sequences of 4096 tokens with documents that resemble each other."""
    return packing.pack(docs, tokenizer_file(PACKING_TOKENIZER), END_TOKEN)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
