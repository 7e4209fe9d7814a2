"""Near-duplicate documents: candidates from an LSH forest over MinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets become one class first, so thousands of copies cost no more than
one text. The class's signature is cut into the keys of many trees, and a tree's leaf holds the classes
with one whole key. Within each leaf all classes are compared by their signatures, and those that agree in
enough places are connected, by one pair for each class that is reached. Many leaves repeat what others have connected,
so each class keeps a pair with one other only. What the pairs of all leaves connect is a cluster: no text resembles one outside its own. Within each cluster all texts are then compared on their full
sets, again up to one confirmed link for each text that is reached, and these links make the groups.

No leaf and no cluster is cut short. One too large for a task is dealt into parts, and every two parts
meet in a task. A text that has been reached is not compared with the group's other ones again, so large groups of near
copies take few comparisons, and the rows written grow with the number of classes, never with the square of a group.
Only texts that share leaves but no link at all, among many such, need all their comparisons.

Two classes at the threshold share none of the leaves once in 200,000 times, and more rarely the more alike they are.

Null, empty and blank texts have no shingles and are linked with nothing. Texts shorter than a
shingle count as one. Repeated rows belong to one group. An empty table gives an empty result.
Groups are told by ids, so ``find_groups`` needs ids that name one text each; ``drop_near_duplicates``
takes null ids and ids that several texts share, too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.shingles import STEP, mixed, shingle_sets, signatures
from sheetflow.operators.variants import connected_components
from sheetflow.sinks.storage import materialize, scratch

TREES, DEPTH = 32, 4
#: Bytes of signatures or texts in a part of a leaf or cluster; a task compares two parts at a time.
PART_BYTES = 4 << 20
#: Texts hashed together by a task.
TOGETHER = 1_000
#: Bits of the filter that keeps texts without candidates out of the shuffle (8 MB at most).
FILTER_BITS = 2**26


SKETCH = ["id", "n_shingles", "digest", "leaves", "marks"]


def leaves(values: np.ndarray) -> np.ndarray:
    """The leaf of each tree that holds a signature, one row per signature."""
    keys = values.reshape(-1, TREES, DEPTH).astype(np.uint64)
    total = np.tile(np.arange(TREES, dtype=np.uint64), (len(keys), 1))
    for i in range(DEPTH):
        total = mixed(total + keys[:, :, i] + STEP)
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, n_shingles, a digest of the shingle set, its leaves and the last bytes of its signature, for (id, text) rows."""
    for batch in batches:
        for i in range(0, len(batch), TOGETHER):
            part = batch.slice(i, TOGETHER)
            sets = shingle_sets(part.column(1))
            values = signatures(sets, TREES * DEPTH)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(list(leaves(values)), pa.list_(pa.int64())),
                pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary())], SKETCH)


def spanning_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (first, other) from the first member of each group to all others that resemblance reaches, among ``n`` members.

    ``alike(i, rest)`` tells which of the members ``rest`` resemble member ``i``.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        first, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            found = alike(queue.pop(), rest)
            reached, rest = rest[found], rest[~found]
            queue.extend(reached)
            links.extend((first, i) for i in reached)
    return links


def _agreeing(least: int) -> Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]:
    """Compares signatures: two resemble each other when ``least`` places agree."""
    def among(marks: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        places = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), -1)
        return lambda i, rest: (places[rest] == places[i]).sum(axis=1) >= least

    return among


def _sharing(threshold: float) -> Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]:
    """Compares texts: two resemble each other when their full shingle sets have a similarity of ``threshold``."""
    def among(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.zeros(len(shingles), np.int32)

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            mine = codes[ends[i] - sizes[i] : ends[i]]
            own[mine] = 1
            shared = np.add.reduceat(own[codes], ends - sizes)[rest]
            own[mine] = 0
            return (shared > 0) & (100 * shared >= 100 * threshold * (sizes[i] + sizes[rest] - shared))

        return alike

    return among


def _links(compare: Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (a, b) that connect the members (id, value) of each row's list, which are in the order of their ids."""
        for batch in batches:
            for i in range(len(batch)):
                ids, values = batch.column(0)[i].values.flatten()
                found = np.array(spanning_links(len(ids), compare(values)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(found[:, k])) for k in (0, 1)], ["a", "b"])

    return links


def to_smallest(links: DataFrame) -> DataFrame:
    """Distinct links (a, b) that connect the same ids as ``links``, whose ``a`` is the smaller id.

    An id with many smaller partners keeps the smallest, and the others are linked with that one instead. Groups meet in
    many places, but their smallest ids there are few, so about one link is left for each id.
    """
    partners = links.groupBy("b").agg(F.array_sort(F.collect_set("a")).alias("smaller"))
    others = F.slice("smaller", 2, F.size("smaller"))
    return partners.select(F.get("smaller", F.lit(0)).alias("a"), F.explode(F.concat(F.array("b"), others)).alias("b")).distinct()


def compared(members: DataFrame, values: DataFrame, compare: Callable) -> DataFrame:
    """Distinct links (a, b), from smaller to larger ids, that connect the members of each group.

    ``members`` holds (id, group, bytes), with the bytes of the whole group, and ``values`` (id, value) what is compared.
    """
    parts = F.greatest(F.ceil(F.col("bytes") / PART_BYTES), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("id"), parts)
    # Every two parts of a group meet once.
    placed = members.select("id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")).select(
        "id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    together = placed.join(values, "id").groupBy("group", "low", "high").agg(
        F.sort_array(F.collect_list(F.struct("id", "value"))).alias("members"))
    kind = members.schema["id"].dataType.simpleString()
    return materialize(to_smallest(together.select("members").mapInArrow(_links(compare), f"a {kind}, b {kind}")))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once to the checkpoint folder as compressed Parquet."""
    path = scratch(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _possibly_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and few others, without shuffling ``rows``.

    The ids set bits of a bitmap of fixed size, which is broadcast. With more ids than bits it lets more rows through.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "bucket").where(
        F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)


def _grouped(links: DataFrame) -> DataFrame:
    """k, label: the smallest id that links reach from each linked id."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return connected_components(both.select(F.col("a").alias("k")).distinct(), both)


def find_groups(docs: DataFrame, threshold: float = 0.75, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id``, ``n_shingles`` and ``component``, the smallest id of the document's group.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    ``threshold`` or more; a group is everything that links reach.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    sketches = _written(texts.mapInArrow(_sketch, f"id {kind}, n_shingles long, digest binary, leaves array<long>, marks binary"), "sketches")
    classes = _written(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "leaves", "marks")]), "classes")

    # Signatures that agree in fewer places belong to pairs far below the threshold.
    least = int((threshold - 0.15) * TREES * DEPTH)
    held = F.count(F.lit(1)).over(Window.partitionBy("group"))
    shared = classes.select("id", F.explode("leaves").alias("group")).withColumn("bytes", held * TREES * DEPTH).where(
        F.col("bytes") > TREES * DEPTH)
    near = compared(shared, classes.select("id", F.col("marks").alias("value")), _agreeing(least))

    clusters = _grouped(near).select(F.col("k").alias("id"), F.col("label").alias("group"))
    # A shingle takes eight bytes, more than its share of the text.
    size = F.sum("n_shingles").over(Window.partitionBy("group")) * 8
    members = materialize(clusters.join(classes.select("id", "n_shingles"), "id").select("id", "group", size.alias("bytes")))
    # Not a semi-join, which Spark would move below the filter.
    chosen = _possibly_in(texts, members).join(members.select("id"), "id").dropDuplicates(["id"])
    labels = _grouped(compared(members, chosen.select("id", F.col("text").alias("value")), _sharing(threshold)))

    groups = classes.select("digest", "id").join(labels, F.col("id") == F.col("k"), "left").select(
        "digest", F.coalesce("label", "id").alias("group"))
    return sketches.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "id", "n_shingles", F.coalesce("group", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id. Its columns stay as they are.

    Where ids are null or repeated, rows that are equal in all columns count as one document, and all
    others are told apart by a number of their own; a null id comes after all others.
    """
    unclear = docs.groupBy(F.col(id).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null")
    if unclear.isEmpty():
        groups = find_groups(docs, threshold, id, text)
        return docs.join(groups.where(F.col("id") == F.col("component")).select(F.col("id").alias(id)), id, "left_semi").select(docs.columns)
    numbered = _written(docs.distinct().select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = find_groups(numbered.select("row", F.col(f"doc.{text}").alias("text")), threshold, "row", "text")
    own = numbered.select(F.col("row").alias("id"), F.col(f"doc.{id}").alias("own"))
    kept = groups.join(own, "id").groupBy("component").agg(
        F.min(F.struct(F.col("own").isNull().alias("unnamed"), "own", "id")).alias("first")).select(F.col("first.id").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")
