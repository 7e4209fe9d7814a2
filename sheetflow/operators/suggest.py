"""Code suggestions for article keys the dictionary does not map, learned from keys that do.

Two evidence tiers, both computed with joins and grouped aggregates only:

1. ``folded``: the key with accents folded, punctuation dropped and spaces
   squashed equals the folded form of mapped keys; the code with most rows among
   those keys wins.
2. ``one_edit``: the key is one character edit from mapped keys (shared
   deletion signature, see ``variants``); again the code with most rows wins.

A key with evidence from tier 1 takes it; otherwise tier 2. Keys without any
evidence are returned with a null suggestion so the result covers every
unmapped key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.text import fold_accents
from sheetflow.operators.variants import one_edit_groups
from sheetflow.sinks.storage import materialize


def folded_key(c: Column) -> Column:
    """Accent-free upper-case key with every run of non-alphanumerics as one space, trimmed."""
    s = F.regexp_replace(fold_accents(c), r"[^\p{L}\p{N}]+", " ")
    return F.upper(F.btrim(s))


def _best(evidence: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the code with most supporting rows, ties going to the smaller code."""
    per_code = evidence.groupBy(key, "codigo").agg(F.sum("support").alias("support"))
    return per_code.groupBy(key).agg(
        F.min_by("codigo", F.struct(-F.col("support"), F.col("codigo"))).alias("codigo"),
        F.max("support").alias("support"),
    )


def suggest_codes(mapped: DataFrame) -> DataFrame:
    """articulo_norm, n_rows, suggested_code, method, support for every unmapped non-empty key.

    ``mapped`` has one row per dispensing row with ``articulo_norm`` and
    ``codigo_iglobal``. ``support`` is the number of dispensing rows behind the
    suggested code. The rows are counted once per key, and all evidence comes from these counts.
    """
    keyed = mapped.where(F.col("articulo_norm").isNotNull() & (F.col("articulo_norm") != F.lit("")))
    per_key = materialize(keyed.groupBy("articulo_norm").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.max("codigo_iglobal").alias("codigo")
    ))
    known = per_key.where(F.col("codigo").isNotNull())
    unknown = per_key.where(F.col("codigo").isNull()).select("articulo_norm", "n_rows")

    folded_known = _best(
        known.select(folded_key(F.col("articulo_norm")).alias("f"), "codigo", F.col("n_rows").alias("support")), "f"
    )
    tier1 = (
        unknown.select("articulo_norm", folded_key(F.col("articulo_norm")).alias("f"))
        .join(folded_known, "f")
        .select("articulo_norm", "codigo", "support", F.lit("folded").alias("method"))
    )

    groups = one_edit_groups(per_key.select(F.col("articulo_norm").alias("k")))
    members = groups.join(per_key.withColumnRenamed("articulo_norm", "k"), "k")
    group_best = _best(
        members.where(F.col("codigo").isNotNull()).select("gid", "codigo", F.col("n_rows").alias("support")), "gid"
    )
    uncoded = members.where(F.col("codigo").isNull()).select("gid", F.col("k").alias("articulo_norm"))
    tier2 = _best(uncoded.join(group_best, "gid").select("articulo_norm", "codigo", "support"), "articulo_norm").withColumn(
        "method", F.lit("one_edit")
    )

    chosen = tier1.unionByName(tier2.join(tier1.select("articulo_norm"), "articulo_norm", "left_anti"))
    return unknown.join(chosen, "articulo_norm", "left").select(
        "articulo_norm", "n_rows", F.col("codigo").alias("suggested_code"), "method", F.col("support").cast("long")
    )
