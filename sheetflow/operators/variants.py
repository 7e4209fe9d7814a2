"""Spelling-variant clusters of article keys: keys one character edit apart, grouped transitively.

No pair of keys is ever compared directly. Each key emits its deletion
signatures (the key with one character removed, tagged with the position);
two keys are one edit apart exactly when

* they share a signature at the same position (one character replaced), or
* one key equals a signature of the other (one character inserted).

Keys sharing a signature form a group; the group is linked as a star around its
smallest key, which keeps connectivity without emitting every pair in the
group. Connected components then come from min-label propagation with
pointer jumping, with the label table checkpointed each round so lineage stays
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.sinks.storage import materialize

def deletion_signatures(keys: DataFrame, key: str = "k") -> DataFrame:
    """k, sig, pos: every key with the character at 1-based ``pos`` removed, plus (k, k, 0)."""
    k = F.col("_key")
    n = F.length(k)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    sigs = F.transform(
        positions,
        lambda i: F.struct(
            F.concat(F.substring(k, 1, i - 1), F.substring(k, i + 1, 1 << 30)).alias("sig"), i.alias("pos")
        ),
    )
    own = F.array(F.struct(k.alias("sig"), F.lit(0).alias("pos")))
    renamed = keys.select(F.col(key).alias("_key"))
    return renamed.select(k.alias("k"), F.explode(F.concat(own, sigs)).alias("s")).select("k", "s.sig", "s.pos")


def one_edit_groups(keys: DataFrame) -> DataFrame:
    """gid, k: groups of two or more keys in which every member is one edit from the group's hub.

    Replacement groups share (sig, pos) and all members are mutually one edit
    apart; insertion groups are the keys whose signature equals an existing key
    (the hub, which is a member too).
    """
    sigs = deletion_signatures(keys)
    replaced = (
        sigs.where(F.col("pos") > 0)
        .select(F.concat(F.lit("r"), F.col("pos").cast("string"), F.lit("\u001f"), F.col("sig")).alias("gid"), "k")
    )
    hubs = sigs.where(F.col("pos") == 0).select(F.col("sig").alias("hub"))
    inserted = (
        sigs.where(F.col("pos") > 0)
        .join(hubs, F.col("sig") == F.col("hub"))
        .select(F.concat(F.lit("i\u001f"), F.col("hub")).alias("gid"), "k")
    )
    hub_rows = inserted.select("gid", F.substring(F.col("gid"), 3, 1 << 30).alias("k"))
    groups = replaced.unionByName(inserted).unionByName(hub_rows).distinct()
    sizes = groups.groupBy("gid").agg(F.count(F.lit(1)).alias("_n"))
    return groups.join(sizes.where(F.col("_n") >= 2), "gid").select("gid", "k")


def _star_edges(groups: DataFrame) -> DataFrame:
    """Undirected edges (a, b) linking each group member to the group's smallest key."""
    hub = groups.groupBy("gid").agg(F.min("k").alias("h"))
    star = groups.join(hub, "gid").where(F.col("k") != F.col("h")).select(F.col("h").alias("a"), F.col("k").alias("b"))
    return star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """k, label: the smallest vertex of each vertex's component.

    Each round offers every vertex the labels of its neighbours and keeps the
    minimum, then lets each vertex take the label of its label (pointer
    jumping), so a chain of length d settles in about log2(d) rounds rather than
    d. Labels only ever decrease and stay inside the component, so the loop ends
    once a round changes nothing. Labels are checkpointed every round to keep
    lineage short.
    """
    labels = materialize(vertices.select("k", F.col("k").alias("label")))
    while True:
        offered = edges.join(labels, edges["a"] == labels["k"]).select(F.col("b").alias("k"), "label")
        spread = labels.unionByName(offered).groupBy("k").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("k").alias("_p"), F.col("label").alias("_pl"))
        jumped = (
            spread.join(parent, F.col("label") == F.col("_p"), "left")
            .select("k", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"))
        )
        new = materialize(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "k").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels


def article_variant_clusters(fact_keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """articulo_norm, cluster_id, cluster_size, has_code for keys in clusters of two or more.

    ``fact_keys`` holds ``articulo_norm`` of dispensing rows; ``dictionary`` the
    de-duplicated dictionary (articulo_norm, codigo_iglobal).
    """
    keys = (
        fact_keys.select(F.col("articulo_norm").alias("k"))
        .unionByName(dictionary.select(F.col("articulo_norm").alias("k")))
        .where(F.col("k").isNotNull() & (F.col("k") != F.lit("")))
        .distinct()
    )
    edges = materialize(_star_edges(one_edit_groups(materialize(keys))))
    linked = edges.select(F.col("a").alias("k")).distinct()
    labels = connected_components(linked, edges)
    coded = dictionary.where(F.col("codigo_iglobal").isNotNull()).select(F.col("articulo_norm").alias("k"), F.lit(True).alias("_c"))
    per_cluster = (
        labels.join(coded, "k", "left")
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("long").alias("cluster_size"), F.coalesce(F.max("_c"), F.lit(False)).alias("has_code"))
    )
    return (
        labels.join(per_cluster, "label")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("k").alias("articulo_norm"), F.col("label").alias("cluster_id"), "cluster_size", "has_code")
    )
