"""Quality rules: repetition counts and distribution divergence from reference languages.

A document passes when it is long enough, does not repeat itself, and does not diverge from
the reference languages in both its histogram of character classes and its histogram of
common words. Divergence is the Jensen-Shannon distance to the closest reference. Short
texts have noisy histograms, so the allowed distances widen with the inverse square root of
the number of words, and texts below ``min_words`` fail without being judged by divergence.

Everything is a per-row expression: one scan, no shuffle, no Python on the executors.

Null and empty texts have no words and fail the length rule. Repeated rows are judged
alike. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.words import words

#: Relative frequency of frequent words, in their lower-case spelling, in running text by language.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.032, "and": 0.026, "to": 0.022, "a": 0.018, "in": 0.016, "is": 0.011, "that": 0.009,
           "it": 0.008, "on": 0.007, "for": 0.007, "was": 0.006},
    "de": {"der": 0.045, "die": 0.032, "und": 0.025, "in": 0.017, "den": 0.013, "von": 0.010, "zu": 0.010,
           "das": 0.010, "mit": 0.008, "sich": 0.007, "des": 0.006, "auf": 0.006},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.022, "et": 0.020, "les": 0.016, "des": 0.013, "en": 0.011, "un": 0.010,
           "du": 0.009, "une": 0.008, "est": 0.007, "que": 0.007},
    "es": {"de": 0.055, "la": 0.033, "que": 0.024, "el": 0.019, "en": 0.019, "y": 0.016, "los": 0.012, "se": 0.010,
           "del": 0.009, "las": 0.008, "por": 0.007, "un": 0.007},
}

#: Classes looked for in what is left of a text without white space and lower-case letters, which
#: are the first two classes; all other characters form the last one.
CHARACTER_CLASSES = (r"\p{Lu}", r"[0-9]", r"[.,;:'\"?()-]")

#: Share of white space, lower-case letters and the classes above in running text.
CLASS_SHARES = {
    "en": (0.160, 0.785, 0.025, 0.005, 0.022),
    "de": (0.145, 0.780, 0.045, 0.005, 0.022),
    "fr": (0.160, 0.780, 0.025, 0.005, 0.027),
    "es": (0.160, 0.785, 0.025, 0.005, 0.022),
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    Distances are Jensen-Shannon distances in [0, 1]; each limit grows by its noise term
    divided by the square root of the number of words.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.10
    class_noise: float = 0.6
    max_word_distance: float = 0.16
    word_noise: float = 0.8


def js_distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) between two distributions, given as arrays of the same length."""
    def divergence(p: Column, q: Column) -> Column:
        m = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2

    summed = F.aggregate(F.zip_with(shares, reference, divergence), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(summed, F.lit(0.0)))


def _count_of(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` belong to the class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"(?:{char_class})+", ""))


def _array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def assess(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """Judge every document; return ``doc`` (a struct of all input columns) and ``quality``.

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words inside three-word windows that occur at least twice),
    base_failed, class_distance, word_distance (to the closest reference language) and kept.
    Input columns of any name are safe, since they stay inside ``doc``.
    """
    t = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    known = sorted({w for ref in COMMON_WORDS.values() for w in ref})
    split_up = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        words(t).alias("words"),
        F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(t).alias("chars"),
    ).withColumn("solid", F.array_join("words", "")).withColumn("rest", F.regexp_replace("solid", r"[a-z\p{Ll}]+", ""))
    # A window's hash and its position share one long, so that sorting brings equal windows together.
    w, bits = F.col("words"), F.length(F.bin(F.size("words")))
    windows = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), F.col("bits"))
        .bitwiseOR(i.cast("long")),
    )
    keyed = split_up.withColumn("bits", bits).withColumn("keys", F.sort_array(windows))
    k = F.col("keys")

    def window(key: Column) -> Column:
        return F.call_function("shiftright", key, F.col("bits"))

    def position(key: Column) -> Column:
        return key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        """Equal window hashes, confirmed on the words themselves."""
        return (window(a) == window(b)) & (F.slice(w, position(a) + 1, 3) == F.slice(w, position(b) + 1, 3))

    repeated = F.filter(k, lambda x, i: same(x, F.get(k, i - 1)) | same(x, F.get(k, i + 1)))
    located = keyed.withColumn("repeats", F.sort_array(F.transform(repeated, position)))
    r = F.col("repeats")
    covered = F.aggregate(
        F.transform(r, lambda p, i: F.least(F.coalesce(F.get(r, i + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0), lambda a, x: a + x)

    n_words = F.size(w)
    counted = located.withColumns({"n_repeats": covered, "common": F.filter(w, lambda x: x.isin(known))})

    # The histograms become columns of their own: an expression inside a lambda is computed for every element.
    def shares(counts: list[Column], total: Column) -> Column:
        of = F.greatest(total, F.lit(1)).cast("double")
        return F.array(*[c / of for c in counts], (total - sum(counts[1:], counts[0])) / of)

    solid, rest = F.length("solid"), F.col("rest")
    classes = [F.col("chars") - solid, solid - F.length(rest), *[_count_of(rest, c) for c in CHARACTER_CLASSES]]
    drawn = counted.withColumns({"of_classes": shares(classes, F.col("chars"))} | {
        f"of_words_{lang}": shares([F.size("common") - F.size(F.array_remove("common", x)) for x in ref], n_words)
        for lang, ref in COMMON_WORDS.items()})
    by_class = F.least(*[js_distance(F.col("of_classes"), _array([*s, 1 - sum(s)])) for s in CLASS_SHARES.values()])
    by_word = F.least(*[js_distance(F.col(f"of_words_{lang}"), _array([*ref.values(), 1 - sum(ref.values())]))
                        for lang, ref in COMMON_WORDS.items()])
    measured = drawn.select(
        "doc",
        n_words.cast("long").alias("n_words"),
        solid.cast("long").alias("word_chars"),
        _count_of(rest, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeats").cast("long").alias("n_repeat_words"),
        by_class.alias("class_distance"), by_word.alias("word_distance"),
        (1 / F.sqrt(F.greatest(n_words, F.lit(1)).cast("double"))).alias("noise"),
        F.monotonically_increasing_id().alias("row"),
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    diverges = (F.col("class_distance") > rules.max_class_distance + rules.class_noise * F.col("noise")) & (
        F.col("word_distance") > rules.max_word_distance + rules.word_noise * F.col("noise"))
    # The row number stops a filter on the verdict from being pushed below the columns it is made of,
    # where every use of a column would repeat its whole expression.
    kept = ~failed & ~diverges & (F.col("row") >= 0)
    return measured.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        "class_distance", "word_distance", kept.alias("kept")).alias("quality"))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """The documents that pass the rules, with their own columns unchanged."""
    return assess(docs, rules, text).where("quality.kept").select("doc.*")
