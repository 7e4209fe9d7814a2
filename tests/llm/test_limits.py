"""Text operators at their limits: very long texts, huge components, strings that start alike."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sheetflow.llm import pii, sharding, topk


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number) if d.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text: str) -> list[str]:
    """E-mail addresses, IP addresses, cards and phone numbers by plain scans with the unanchored patterns."""
    def n_digits(v: str) -> int:
        return sum(c.isdigit() for c in v)

    scans = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(?:\.[0-9]+){3}", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9](?:[\x20-]?[0-9])+", lambda v: 14 <= n_digits(v) <= 19 and luhn(v)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= n_digits(v) <= 15)]
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, good) in enumerate(scans)
             for m in re.finditer(pattern, text) if good(m.group())]
    return [s for _, _, s in sorted(found)]


def test_personal_data_equals_plain_scans(spark):
    # Made-up fragments, joined at random so that matches touch, overlap and fail.
    fragments = ["a@b.co", "x.y@", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (625) 555-7196",
                 "+", "7", "12", "-", " ", " ", "\n", "é", "\U0001F600", "word", "_"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(fragments, k=draw.randrange(1, 400 if i % 50 == 0 else 12))) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_spans(docs).select("doc.text", pii.describe(F.col("base")).alias("spans")).collect():
        assert r.spans == ",".join(plain_spans(r.text)), r.text


def test_texts_full_of_personal_data(spark):
    # A made-up text with 60,000 spans; the second kind needs its context word.
    docs = spark.range(1).select(F.repeat(F.lit("me@example.com tel 555-123-4567, "), 30_000).alias("text"))
    assert pii.find_spans(docs).select(F.size("base"), F.size("spans")).first() == (30_000, 60_000)
    assert pii.mask(docs).first().text == "[EMAIL] tel [LOCAL_PHONE], " * 30_000


def test_scores_of_huge_components(spark):
    rows = [(0, [1.0, 0.0]), (1, [70000.0, 1.0]), (2, [80000.0, 1.0]), (3, [-(2.0**40), 0.0]), (4, [2.0**40, 5.0]), (5, [1e300, 0.0]), (6, [1e301, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_products(vectors, vectors.where("vec_id IN (0, 5)"), k=6).orderBy("query_id", "rank").collect()
    held, top = int(topk.HELD), np.iinfo(np.int64)
    limited = [min(max(1024 * min(int(1024 * x), held), top.min), top.max) for x in (1e300, 1e301, 2.0**40, 80000.0, 70000.0, -(2.0**40))]
    assert [(r.vec_id, r.score) for r in got[:6]] == list(zip((5, 6, 4, 2, 1, 3), limited, strict=True))
    assert [(r.vec_id, r.score) for r in got[6:]] == [(0, top.max if 1024 * held > top.max else 1024 * held), (1, top.max), (2, top.max), (4, top.max),
                                                      (6, top.max), (3, top.min)]


def test_whole_strings_decide_the_curve(spark):
    # Made-up sources with a long common start; one of them holds a third of the rows.
    rows = [(i, f"https://example.org/{0 if i % 3 == 0 else i % 16:02d}" if i % 10 else None) for i in range(960)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    placed = sharding.shard(docs, ["source"], "doc_id", shards=8).select("row.source", "curve", "shard").toPandas()
    by_source = placed.dropna().groupby("source").curve
    assert (by_source.nunique() == 1).all() and by_source.first().is_monotonic_increasing and by_source.first().nunique() == 16
    assert placed[placed.source.isna()].curve.max() == 0
    assert sharding.shard(docs.limit(0), ["source"], "doc_id").count() == 0
