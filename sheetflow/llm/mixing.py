"""Mix sources of documents to target weights.

The words of each source, its documents laid end to end in hashed order, form blocks of a
fixed length. A source owes the mix as many words as its target says: some full passes over
its blocks and part of one more pass, each pass in its own pseudorandom order. Every block
so owed fills one slot of an output shard. Which source a slot gets is drawn by permuting
all slots, so the source counts of the shards are multinomial draws without replacement,
and the totals still meet the targets exactly. Slots and blocks then meet in a join on the
block's index.

Only DataFrame expressions run on the executors. A hot source is spread by the hash of its
rows and by block index: prefix sums first run within 4096 hashed buckets of a source, then
over the buckets' totals. The only global windows are over one row per source.

Null and blank texts have size 0 and are never taken. Repeated rows count as documents of
their own. Input columns of any name are safe. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.words import word_count
from sheetflow.sinks.storage import scratch

BUCKETS = 4096
ROUNDS = 24
CHUNK = 65536
#: Neighbouring slots of a shard that a task puts in order together.
RUN = 64


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """The image of ``index`` under a pseudorandom permutation of 0 .. size-1 (swap-or-not rounds).

    Each round pairs x with (key - x) mod size and swaps the pair or not by a hash of the two.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *seed), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, partner), *seed) % 2 == 0, partner).otherwise(x)

    rounds = F.array(*[F.lit(r) for r in range(ROUNDS)])
    return F.when(size > 1, F.aggregate(rounds, index.cast("long"), swap)).otherwise(index.cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the sum of all
    sizes by weight. A target stops at ``max_passes`` times its source's size; the excess is
    shared again by weight. With sources ordered by size per weight, the common level per unit
    of weight is the highest that any prefix of capped sources leaves for the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(cycle, place % len(weights)))
    cap = F.col("source_size") * max_passes
    earlier = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    target = F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add ``begin``, the number of words that earlier documents of the same source hold."""
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("id", "size"), F.lit(BUCKETS)))
    totals = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("begin", F.col("before") + F.col("within"))
        .drop("of_source", "of_bucket", "bucket", "before", "within")
    )


def plan_slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``slot`` (its place there), ``source``, ``pass``, ``block`` and ``take``, its words.

    The blocks of a pass come in permuted order, its short last block at the end, so that the
    words still owed in the last pass end inside one slot.
    """
    everything = Window.partitionBy(F.lit(0))
    owed = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = targets.where(F.col("source_size") > 0).select(
        "source", "source_size", blocks.alias("blocks"), owed.alias("owed"),
        (F.floor(owed / F.col("source_size")) * blocks
         + F.ceil(F.pmod(owed, F.col("source_size")) / block_words)).alias("slots"))
    earlier = everything.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    placed = sources.withColumns({
        "first": F.coalesce(F.sum("slots").over(earlier), F.lit(0)), "all_slots": F.sum("slots").over(everything)})
    # Sources are cut into chunks of slots first, so that a large one is spread over all tasks.
    chunks = placed.where("slots > 0").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(CHUNK).cast("long"))))
    # The explicit count keeps the few chunks, small as they still are, from being put into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source", "chunk").withColumn(
        "nth", F.explode(F.sequence("chunk", F.least(F.col("chunk") + CHUNK, F.col("slots")) - 1)))
    nth, turn = F.pmod("nth", "blocks"), F.floor(F.col("nth") / F.col("blocks"))
    block = F.when(nth == F.col("blocks") - 1, nth).otherwise(
        permuted(nth, F.col("blocks") - 1, F.lit(seed), F.col("source"), turn))
    place = permuted(F.col("first") + F.col("nth"), F.col("all_slots"), F.lit(seed))
    return slots.select(
        F.floor(place / shard_blocks).alias("shard"), F.pmod(place, F.lit(shard_blocks)).alias("slot"), "source", turn.alias("pass"), block.alias("block"),
        F.least(F.col("owed") - turn * F.col("source_size") - nth * block_words, F.lit(block_words)).alias("take"))


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", keep_text: bool = False,
        weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3, block_words: int = 256,
        shard_blocks: int = 4096, seed: int = 17) -> DataFrame:
    """Say how much of every document the mix takes.

    Return one row per document: ``doc`` (a struct of its columns; without the text unless
    ``keep_text``), ``size`` in words, its source's ``source_size`` and ``target``, ``taken``
    (the words the mix takes from it, repeats counted), ``copies`` (full passes over it),
    ``ranges`` (the word ranges taken in each pass, with the ``shard`` and ``slot`` they lie in)
    and ``slots``, the number of slots that hold words of it. The documents' sizes are counted once and written to the
    checkpoint folder with a row number, which keeps repeated rows apart.
    """
    spark = docs.sparkSession
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if keep_text or c != text])
    path = scratch(spark, "mix")
    docs.select(doc.alias("doc"), F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                F.monotonically_increasing_id().alias("row")).write.parquet(path)
    written = spark.read.parquet(path)
    rows = written.select("id", "source", "size", "row")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    slots = plan_slots(targets, block_words, shard_blocks, seed)

    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    parts = _with_offsets(rows.where("size > 0")).withColumn(
        "block", F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))))
    low = F.greatest(begin, F.col("p.block") * block_words)
    high = F.least(end, F.col("p.block") * block_words + F.col("take"))
    # Slots grow with the corpus, so both sides are shuffled by block.
    joined = parts.alias("p").join(
        slots.hint("merge").alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.block") == F.col("s.block"))
    ).select("row", "pass", (low - begin).alias("from"), (high - begin).alias("to"), "shard", "slot").where(F.col("from") < F.col("to"))
    taken = joined.groupBy("row").agg(
        F.sum(F.col("to") - F.col("from")).alias("taken"), F.count(F.lit(1)).alias("slots"),
        F.sort_array(F.collect_list(F.struct("pass", "from", "to", "shard", "slot"))).alias("ranges"))
    full = F.floor(F.round("target") / F.col("source_size"))
    return (
        written.alias("d").join(taken, "row", "left")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                F.when(F.col("size") > 0, full).otherwise(0).cast("int").alias("copies"),
                "ranges", F.coalesce("slots", F.lit(0)).alias("slots"))
    )


def mixed_blocks(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The texts of the mix where they were dealt: ``shard``, ``slot`` and ``doc``, a struct of the document's columns.

    A document taken several times appears several times, each copy in the slot that its first
    word was dealt to. Where a pass takes only part of a text, ``doc`` holds the words of that
    piece with the white space between them. Each task holds runs of slots in their order.
    """
    chosen = mix(docs, text=text, keep_text=True, **options)
    whole = F.col(f"doc.{text}")
    tokens = F.regexp_extract_all(whole, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    begun = F.filter("ranges", lambda r: (r["pass"] >= F.col("copies")) | (r["from"] == 0))
    words = F.col("r.to") - F.col("r.from")
    taken = F.when((F.col("r.pass") < F.col("copies")) | (words == F.col("size")), whole).otherwise(
        F.array_join(F.slice(tokens, (F.col("r.from") + 1).cast("int"), words.cast("int")), ""))
    fields = [taken.alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return (
        chosen.where("taken > 0").select("doc", "size", "copies", F.explode(begun).alias("r"))
        .select("r.shard", "r.slot", F.struct(*fields).alias("doc"))
        .repartition("shard", F.floor(F.col("slot") / RUN)).sortWithinPartitions("shard", "slot")
    )


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of ``mixed_blocks`` in their order there, with the columns of ``docs``."""
    return mixed_blocks(docs, text, **options).select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
