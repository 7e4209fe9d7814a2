"""Text operators against brute-force versions, round trips and hand-made odd rows."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetflow.llm import chat, language, mixing, near_duplicates, packing, pii, quality, sharding, shingles, token_counts, topk

LONG = "word" * 20_000
COLUMNS = "doc_id long, text string, lang string, source string, words string, size long"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    story = " ".join(f"the house of number{i} and a tree" for i in range(60))
    rows = [(1, None, None, None, "x", 1), (2, "", "en", "a", None, None), (3, LONG, "en", "a", "x", 1), (4, story, "en", "b", "x", 1),
            (5, story + " end", "en", "b", "x", 1), (6, story, "de", None, "x", 1), (7, " \t\n", "en", "a", "x", 1), (7, " \t\n", "en", "a", "x", 1)]
    return spark.createDataFrame(rows, COLUMNS)


def test_quality_counts_match_a_plain_count(spark):
    texts = ["a b c a b c a b c", "x y\n x y\nx y\n\n", "one # two $", "", None, "p q r s " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.assess(docs).select("doc.*", "quality.*").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        places: dict = {}
        for i in range(len(w) - 2):
            places.setdefault(tuple(w[i : i + 3]), []).append(i)
        repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(3)}
        lines = [x for x in (row.text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
    assert quality.keep_good(docs).count() == 0


def test_personal_data_spans_and_masks(spark):
    # All of these are made up for the test.
    text = "a@b.com_x@y.org ip 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 tel +1 (625) 555-7196 \U0001F600 iban GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r[0]: r[1] for r in pii.find_spans(docs).select("doc.doc_id", pii.describe(F.col("spans"))).collect()}
    kinds = {s.split(":")[0]: text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in found[1].split(",")}
    assert found[1].startswith("email:0:7,email:7:15") and kinds["ip"] == "1.2.3.4" and kinds["phone"] == "+1 (625) 555-7196"
    assert kinds["iban"] == "GB82 WEST 1234 5698 7654 32" and found[2] == found[3] == ""
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[1].startswith("[EMAIL][EMAIL] ip [IP] 999.1.1.1") and masked[2] is None and masked[3] == ""


def test_account_numbers_end_where_their_country_says(spark):
    # Specimen numbers from published examples; the texts around them are made up for the test.
    numbers = ["AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "PL61109010140000071219812874",
               "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"iban {n}{after}" for n in numbers for after in (" BIC: X", " The bank", " 2024 and", " 12", ".", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked == {i: t.replace(numbers[i // 6], "[IBAN]") for i, t in enumerate(texts)}


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * (i % 37)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs, block_words=16).toPandas()
    again = mixing.mix(docs, block_words=16).toPandas()
    key = got["doc"].map(lambda d: d.doc_id)
    assert dict(zip(key, got.taken)) == dict(zip(again["doc"].map(lambda d: d.doc_id), again.taken))
    assert len(got) == 400 and (got.taken <= 3 * got["size"]).all()
    for target, part in got.groupby("target"):
        assert abs(part.taken.sum() - target * part["doc"].map(lambda d: str(d.source)).nunique()) <= 2
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == got.taken.sum()


def test_every_shard_of_the_mix_has_the_target_shares(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "w " * 20) for i in range(600)], "doc_id long, source string, text string")
    options = {"block_words": 16, "shard_blocks": 128}
    order = [r.doc_id for r in mixing.mixed_documents(docs, **options).collect()]
    assert sum(a == b for a, b in itertools.pairwise(order)) < len(order) / 20
    blocks = mixing.mixed_blocks(docs, **options).select("shard", "doc.source", mixing.word_count(F.col("doc.text")).alias("n"))
    words = blocks.groupBy("shard").pivot("source").sum("n").toPandas().set_index("shard").sort_index()
    assert len(words) == 6 and words.to_numpy().sum() == 12_000
    shares = words.div(words.sum(axis=1), axis=0)
    assert (abs(shares.iloc[:-1] - [1 / 6, 1 / 3, 1 / 2]) < 0.15).all(axis=None)


def test_permutation_hits_every_index_once(spark):
    for n in (1, 2, 97, 1000):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5))).collect()
        assert sorted(r[0] for r in rows) == list(range(n))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 12)))]
    rows += [(700, rows[0][1]), (701, None), (702, [float("nan")] * 12), (703, [None] * 12), (704, [1.0, 2.0]), (705, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in topk.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    cells = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows[:701]}
    for q in range(0, 701, 100):
        scores = sorted((-int(cells[q] @ c), i) for i, c in cells.items() if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in scores]


def test_repeated_query_rows_are_asked_once(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), *[(i, [float(i), 1.0]) for i in range(1, 9)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_products(vectors, vectors.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]
    assert topk.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_rare_languages_are_learned(spark):
    # Made-up texts: one language has a single row among thousands.
    rows = [(f"the house number {i} and that tree", "en") for i in range(3000)] + [("ett hus och många träd som växer här", "sv")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample=50)
    assert model.languages == ["en", "sv"]


def test_control_strings_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    controls = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # Made-up texts around the tokenizer's own control strings.
    texts = [f"One {c}{c.upper()} two{c}." for c in controls] + ["plain Text", "", None]
    encoder = packing.TextEncoder({"definition": tokenizer.to_str()})
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_piece_counts_equal_greedy_matching():
    vocabulary = [b" ", b"a", b"b", b"c", b" a", b"ab", b"abc", b"bca", b"abcab", b"cc", b" ab"]
    automaton = token_counts.build_automaton(vocabulary)
    for n in range(1, 8):
        for letters in itertools.product(b"abc", repeat=n):
            word, at, pieces = b" " + bytes(letters), 0, 0
            while at < len(word):
                at += max(len(p) for p in vocabulary if word.startswith(p, at))
                pieces += 1
            assert automaton.pieces(word) == pieces
    assert automaton.pieces(b"axb") == 1


def test_duplicate_groups_equal_brute_force(spark, odd):
    rng = np.random.default_rng(1)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 120)] for _ in range(12)]
    texts = [" ".join(b[:k] + ["changed"] + b[k + 1 :]) for b in base for k in (3, 50, 90)] + ["A b", "a B", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = shingles.shingle_sets(pa.array(texts))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
            group = [group[i] if g == group[j] else g for g in group]
    got = {r.id: r.component for r in near_duplicates.find_groups(docs).collect()}
    assert got == dict(enumerate(group))
    kept = sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(odd).collect())
    assert kept == [1, 2, 3, 4, 7]


def test_edited_copies_stay_with_their_original(spark):
    # Made-up texts: each copy has nine words of its own, so it resembles the original but no other copy.
    rng = np.random.default_rng(2)
    original = [f"w{x}" for x in rng.integers(0, 5000, 400)]
    texts = [" ".join(original)]
    for i in range(1000):
        copy = list(original)
        for at in rng.choice(80, 9, replace=False) * 5:
            copy[at] = f"own{i}"
        texts.append(" ".join(copy))
    sets = shingles.shingle_sets(pa.array(texts))

    def alike(x: np.ndarray, y: np.ndarray) -> float:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared / (len(x) + len(y) - shared)

    assert all(alike(sets[0], s) >= 0.75 for s in sets[1:]) and alike(sets[1], sets[2]) < 0.75
    docs = spark.createDataFrame([((i * 379) % 1001, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component for r in near_duplicates.find_groups(docs).collect()} == {0}


def test_groups_that_overlap_leave_about_one_link_for_each_member(spark):
    # Made-up groups: each of 20 holds its own half of 400 equal members.
    rng = np.random.default_rng(4)
    held = [(int(i), group, 1) for group in range(20) for i in rng.permutation(400)[:200]]
    members = spark.createDataFrame(held, "id long, group long, bytes long")
    values = spark.range(400).select("id", F.lit(b"same").alias("value"))
    links = [tuple(r) for r in near_duplicates.compared(members, values, near_duplicates._agreeing(4)).collect()]
    group = list(range(400))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) == len(set(range(400)) - {i for i, _, _ in held}) + 1
    assert len(links) < 2 * 400


def test_few_pairs_are_found_among_many_similar_texts(spark, monkeypatch):
    # Leaves and clusters are dealt into many parts here.
    monkeypatch.setattr(near_duplicates, "PART_BYTES", 1 << 20)
    # Made-up texts: all share one long passage, but only the last five resemble another text enough.
    rng = np.random.default_rng(3)
    passage = [f"w{x}" for x in rng.integers(0, 5000, 300)]
    own = [[f"w{x}" for x in rng.integers(0, 5000, 100)] for _ in range(2000)]
    own += [o[:47] + [f"w{x}" for x in rng.integers(0, 5000, 53)] for o in own[:5]]
    texts = [" ".join(passage + o) for o in own]
    sets = shingles.shingle_sets(pa.array(texts))
    for a, b, linked in ((0, 2000, True), (0, 1, False), (1, 2000, False)):
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        assert (shared >= 0.75 * (len(sets[a]) + len(sets[b]) - shared)) == linked
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    found = {(r.component, r.id) for r in near_duplicates.find_groups(docs).where("id <> component").collect()}
    assert found == {tuple(sorted((ids[k], ids[2000 + k]))) for k in range(5)}


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = sharding.hilbert_index(cells, 3)
    walk = cells[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equal_counts(spark, odd):
    got = sharding.shard(odd, ["source", "lang", "size"], "doc_id", shards=3).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(p.slot) == list(range(len(p))) for _, p in got.groupby("shard"))


def test_packing_keeps_every_token(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(odd, path, 2, window=256).toPandas().sort_values(["id", "start"])
    texts = {r.doc_id: r.text or "" for r in odd.collect() if r.doc_id != 7}
    for doc, text in texts.items():
        ids = np.frombuffer(b"".join(got[got.id == doc].ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    used = got.groupby("sequence_id").length.sum()
    assert used.max() <= 256 and (used < 256).sum() <= 1


def test_windows_keep_large_groups_together():
    # Three made-up templates in turn, each the text of a third of the documents.
    documents = [np.arange(50, dtype="<u4") + 100 * (i % 3) for i in range(60)]
    windows: dict = {}
    for document, _, _, number, _ in packing.fill_windows(documents, 200):
        windows.setdefault(number, set()).add(document % 3)
    assert len(windows) == 15 and all(len(w) == 1 for w in windows.values())


def test_conversations_read_back(spark):
    # Made-up turns with control strings and escapes inside.
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nhi"), ("assistant", "\\<|<\\|< ok"), (None, None), ("sys\ntem\\", "x")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"), "unexpected_turn").first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in said]
    assert row.trained == said[1][1] and row.unexpected_turn == 2


def test_language_on_held_out_and_mixed_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    model = language.fit(docs.where("doc_id % 4 > 0"))
    found = language.predict(docs.where("doc_id % 4 = 0"), model).select((F.col("doc.lang") == F.col("language")).cast("int").alias("hit"))
    assert found.agg(F.avg("hit")).first()[0] > 0.9
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "the of and that with " * 5 + "der die und nicht sich " * 5)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict(odd, model, spans=True).select("doc.doc_id", "language", "score", "spans").collect()}
    assert got[1].language == got[2].language == "und" and got[1].score == 0
    assert [s.language for s in got[3].spans] == ["en", "de"]
    untaught = language.fit(docs.limit(0))
    assert [tuple(r) for r in language.predict(odd, untaught, spans=True).select("language", "score", "spans").collect()] == [("und", 0.0, [])] * 3
    assert language.predict(odd.limit(0), model).count() == 0


def test_empty_tables_and_clashing_names(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for docs, n in ((odd, 8), (odd.limit(0), 0)):
        assert quality.assess(docs).count() == n
        assert pii.mask(docs).count() == n
        assert mixing.mix(docs).count() == n
        assert near_duplicates.find_groups(docs).count() == n
        assert token_counts.count_pieces(docs, [bytes([b]) for b in range(256)]).count() == n
    assert packing.pack(odd.limit(0), path, 2).count() == 0


def test_documents_without_a_name_of_their_own_survive(spark):
    # Made-up texts: two of them are near copies, two share an id, two have none.
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "pqrs"]
    rows = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0] + " end"), (3, texts[1] + " end"), (5, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {rows[0], rows[2], rows[3], rows[5]}
