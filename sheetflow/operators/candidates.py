"""Dictionary upkeep: which standard codes would cover the article keys that have none.

A key without a code is suggested the code of every key that reads the same without accents. Only if there is none,
it is suggested the codes of all keys one character edit away. Keys are few next to dispensing rows, which are
counted per key first. Pairs of keys meet only where they share a folded form or a deletion signature.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.operators.variants import deletion_signatures
from sheetflow.sinks.storage import materialize


def with_folded(keys: DataFrame) -> DataFrame:
    """``keys`` and ``folded``: articulo_norm in canonical decomposition, without its combining marks."""

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        parts = (unicodedata.normalize("NFD", t) for t in texts)
        return pd.Series(["".join(c for c in p if not unicodedata.category(c).startswith("M")) for p in parts], dtype=object)

    return keys.withColumn("folded", folded("articulo_norm"))


def one_edit_pairs(keys: DataFrame, others: DataFrame) -> DataFrame:
    """k, other: each key of ``keys`` with every key of ``others`` exactly one insertion, deletion or replacement away."""
    signed = deletion_signatures(keys, "articulo_norm").select("k", "sig").distinct()
    sought = deletion_signatures(others, "articulo_norm").select(F.col("k").alias("other"), "sig").distinct()
    return signed.join(sought, "sig").where(F.levenshtein("k", "other") == 1).select("k", "other").distinct()


def dictionary_candidates(mapped: DataFrame, dictionary: DataFrame) -> DataFrame:
    """codigo_iglobal, n_keys, n_rows, articulos: what each suggested code would cover.

    ``mapped`` has one row per dispensing row with articulo_norm and codigo_iglobal; ``dictionary`` one per key. A key with several
    suggested codes counts in full for each.
    """
    unmapped = materialize(with_folded(mapped.where("codigo_iglobal is null and articulo_norm <> ''").groupBy("articulo_norm").agg(
        F.count(F.lit(1)).alias("n_rows"))))
    coded = materialize(with_folded(dictionary.where("codigo_iglobal is not null and articulo_norm <> ''").select(
        "articulo_norm", "codigo_iglobal")))
    alike = unmapped.join(coded.select("folded", "codigo_iglobal"), "folded").select("articulo_norm", "codigo_iglobal")
    rest = unmapped.join(alike, "articulo_norm", "left_anti")
    codes = coded.select(F.col("articulo_norm").alias("other"), "codigo_iglobal")
    near = one_edit_pairs(rest, coded).join(codes, "other").select(F.col("k").alias("articulo_norm"), "codigo_iglobal")
    suggested = alike.unionByName(near).distinct().join(unmapped.select("articulo_norm", "n_rows"), "articulo_norm")
    return suggested.groupBy("codigo_iglobal").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_rows").alias("n_rows"), F.sort_array(F.collect_list("articulo_norm")).alias("articulos"))
