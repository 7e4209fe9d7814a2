"""Hard negatives, source divergence and page texts against brute-force versions and hand-made odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetflow.llm import hard_negatives, main_text, source_divergence


def expected_negatives(rows: list[tuple[int, int, list[float]]]) -> list[tuple]:
    """Every anchor's windows filled by sorting all scores."""
    cells = [(i, label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows]
    out = []
    for anchor, own, query in (r for r in cells if r[0] % 100 == 0):
        scored = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i, label)
                        for i, label, v in cells if i != anchor and len(v) == len(query))
        for positive in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 30 * -positive[0] <= 100 * -s[0] <= 90 * -positive[0]]
            out += [(anchor, positive[1], n + 1, s[1], -positive[0], -s[0]) for n, s in enumerate(fit[:10])]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_equal_brute_force(spark, scale):
    """The larger scale gives scores that doubles can't hold; a few equal vectors give ties."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)) * scale
    vectors[50:60] = vectors[40]
    rows = [(i, int(i % 4), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 6), (1000, 1, None), (1100, 1, [float("nan")] * 6), (1200, 1, [None] * 6), (1300, 2, [1.0]), (1400, 3, [])]
    table = spark.createDataFrame([*rows, *odd, rows[0], rows[7]], "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    found = hard_negatives.mine(table, F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(rows)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def expected_divergence(rows: list[tuple], least: int = 3, top: int = 200) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count: Counter, kept=kept) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        usual, held = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, own in held.items():
            pairs = [(-sum((own[t] - p[t]) ** 2 // p[t] for t in kept), s) for s, p in held.items() if s != source]
            terms = [(-((own[t] - usual[t]) ** 2 // usual[t]), t) for t in kept if groups[source][t] and own[t] > usual[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, n + 1) for n, (value, item) in enumerate(values)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"TILE_GROUPS": 3, "BLOCK_COUNTS": 300, "LEAF_GROUPS": 2, "LEAF_TERMS": 4}])
def test_source_divergence_equals_brute_force(spark, monkeypatch, sizes):
    """Once with everything in one leaf, once over many tiles, blocks and levels."""
    for name, value in sizes.items():
        monkeypatch.setattr(source_divergence, name, value)
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "Xxyzñ" for b in "abcdefghijÉ"]
    rows = [(None if i % 11 == 0 else "es" if i % 3 else "en", f"s{i % 9}", "-".join(rng.choice(words[i % 9 * 4 :], i % 25)))
            for i in range(300)]
    rows += [("es", None, None), ("es", "bare", ""), ("fr", "a", "un"), ("fr", "b", "deux")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1))
    assert sorted(tuple(r) for r in source_divergence.compare_sources(docs).collect()) == expected_divergence(rows)
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


ARTICLE = "<h1>A &amp; B</h1><p>First<br>paragraph, with <b>some</b> <a href=x>links</a>.<p>Ok.</p><ul><li>One</li><li>Two</li></ul>"
TEXT = "A & B\nFirst paragraph, with some links.\nOk.\nOne\nTwo"
#: Made-up page furniture, some of it longer than the article.
FURNITURE = (
    "<header><h2>Site</h2></header><nav><a href=a>Home</a></nav><div class='cookie-notice'>" + "We use cookies. " * 30 + "</div>",
    "<div id=comments><p>" + "I liked this a lot, thanks. " * 30 + "</p></div><aside>More</aside><form><p>Subscribe</p></form><footer>(c)</footer>")


@pytest.mark.parametrize("frame", [
    "<html><head><title>T</title><style>p{}</style></head><body>%s<article>%s</article>%s</body></html>",
    "<body class='has-sidebar'>%s<main>%s</main>%s", "<div class=page>%s<div class='main-content'>%s</div>%s</div>",
    "%s<article><script>var t='</p>'</script>%s<div class='ad'>Buy</div></article>%s<!-- never closed <p>x", "<article class=post>%.0s%s%.0s"])
def test_pages_give_their_article(frame):
    assert main_text.main_text(frame % (FURNITURE[0], ARTICLE, FURNITURE[1])) == TEXT


def test_pages_of_any_shape(spark):
    """Null, empty, broken and very long pages, repeated rows and a column with the result's name."""
    many = "<div>word</div>" * 50_000
    sources = [None, "", " \n ", "just text", "a < b", "<p", "<script>x", many, many, "<form><p>All of it</p></form>", "<a href=x>only a link</a>"]
    pages = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sources)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract(pages).select("page.page_id", "text").collect()}
    long = "\n".join(["word"] * 50_000)
    assert [got[i] for i in range(len(sources))] == ["", "", "", "just text", "a < b", "", "", long, long, "All of it", "only a link"]
    assert main_text.extract(pages.limit(0)).count() == 0
