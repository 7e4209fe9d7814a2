"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Every detector's pattern is scanned once from left to right over the whole text. E-mail
addresses, IP addresses, payment cards (Luhn) and international phone numbers are reported
whatever stands around them. Account numbers (IBAN, mod-97), national phone numbers and
social security numbers are reported when checksum and context lift their score to
``threshold``, and only where they don't overlap one of the first four.

Everything is a per-row expression: one scan, no shuffle, no Python on the executors.

Null and empty texts hold no spans. The time a very long text takes grows with its length and
its matches, not with their square. Repeated rows give repeated results. Offsets count code
points from 0, ends exclusive. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int,value:string>"

# A match can begin where a run of its characters begins or where the match before it ended. Anchoring
# the patterns there and using possessive quantifiers keeps each scan linear in the text's length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers in groups of four, each as long as its country says, whatever words or digits follow."""
    def rest(length: int) -> str:
        groups, left = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    known = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}{rest(n)}" for n, codes in IBAN_LENGTHS.items())
    listed = "|".join(" ".join(IBAN_LENGTHS.values()).split())
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


IBAN = _iban_pattern()
LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-]\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
SSN = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"

IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Doubled digits of the Luhn checksum, with the two digits of a product summed.
LUHN_DOUBLES = "0246813579"


def luhn_valid(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn checksum; other characters are skipped."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.substring(F.lit(LUHN_DOUBLES), d.cast("int") + 1, F.lit(1)).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number passes the mod-97 checksum of ISO 7064."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.filter(F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    rest = F.aggregate(turned, F.lit(0), lambda a, c: F.when(
        F.ascii(c) >= 65, (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97))
    return rest == 1


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


@dataclass(frozen=True)
class Detector:
    """A kind of personal data.

    ``hint`` must occur in a text for its pattern to be tried. A detector without context
    words always reports what its check confirms; otherwise the score is ``prior``, plus
    ``bonus`` when one of the words stands within ``CONTEXT`` characters before the span.
    """

    kind: str
    pattern: str
    hint: str
    check: object = None
    context: tuple[str, ...] = ()
    prior: float = 1.0
    bonus: float = 0.4


CONTEXT = 40
#: Elements of an array that are reduced together, and characters of a text that are cut out together.
BLOCK, PAGE = 128, 256
#: A place behind the end of every text.
NEVER = 2**31 - 1

#: In the order that breaks ties between spans with the same start.
DETECTORS = (
    Detector("email", EMAIL, "@"),
    Detector("ip", IP, r"[0-9]\.[0-9]", lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
    Detector("card", CARD, "[0-9]", luhn_valid),
    Detector("phone", PHONE, r"\+[0-9]", lambda v: _digits(v).between(10, 15)),
    Detector("iban", IBAN, "[A-Z]{2}[0-9]{2}", mod97_valid, ("iban", "account", "konto", "compte", "cuenta"), 0.6),
    Detector("local_phone", LOCAL_PHONE, "[0-9]{3}[\\x20.-][0-9]{4}", None,
             ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"), 0.2),
    Detector("ssn", SSN, "[0-9]-[0-9]{2}-[0-9]", None, ("ssn", "social security"), 0.2),
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's own lambdas refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, first: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The values reduced up to each place of an array: ``first``, then one element more each time.

    ``merge`` is associative and ``first`` changes nothing. Blocks are reduced apart and then
    shifted, so a long array is never copied for each of its elements.
    """
    def scan(items: Column) -> Column:
        return F.aggregate(items, F.array(first), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        return bound(scan(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.concat(
            F.array(first), F.flatten(F.transform(blocks, lambda b, i: F.transform(
                F.slice(b, 2, F.size(b) - 1), lambda x: merge(F.get(before, i), x))))))

    return bound(values, lambda v: bound(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK)), lambda at: scan(F.slice(v, at, F.lit(BLOCK)))), joined))


def pages(text: Column) -> Column:
    """``text`` in pieces of ``PAGE`` characters, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def cut(paged: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a paged text, without a walk from its first one."""
    page = F.floor(start / PAGE).cast("int")
    held = F.slice(paged, page + 1, F.floor((end + PAGE - 1) / PAGE).cast("int") - page)
    return F.when(start < end, F.substring(F.array_join(held, ""), start - page * PAGE + 1, end - start)).otherwise("")


def _spans(text: Column, number: int, detector: Detector) -> Column:
    """Confirmed spans of one detector: matches and the gaps between them give the offsets."""
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0)), F.split(text, detector.pattern),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.length(value).alias("length")))

    def located(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + m["length"]), F.lit(0), lambda a, b: a + b)
        return bound(ends, lambda e: F.transform(matches, lambda m, i: F.struct(
            (F.get(e, i) + m["gap"]).alias("start"), F.lit(number).alias("kind"), F.get(e, i + 1).alias("end"), m["value"].alias("value"))))

    none = F.array().cast(f"array<{SPAN}>")
    found = bound(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none))
    if detector.check is not None:
        found = F.filter(found, lambda s: detector.check(s["value"]))
    return F.when(text.rlike(detector.hint), found).otherwise(none)


def _apart(candidates: Column, base: Column) -> Column:
    """The candidates that overlap no span of ``base``, by one walk over both from each side."""
    first_more = min(i for i, d in enumerate(DETECTORS) if d.context)

    def chosen(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(s["kind"] < first_more, s["end"]).otherwise(0)), F.lit(0), F.greatest)
        starts = running(F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < first_more, s["start"]).otherwise(NEVER)),
                         F.lit(NEVER), F.least)
        return bound(F.struct(ends.alias("ends"), starts.alias("starts")), lambda b: F.filter(spans, lambda s, i: (
            s["kind"] >= first_more) & (F.get(b["ends"], i) <= s["start"]) & (F.get(b["starts"], F.size(spans) - 1 - i) >= s["end"])))

    return bound(F.sort_array(F.concat(base, candidates)), chosen)


def find_spans(docs: DataFrame, text: str = "text", threshold: float = 0.6) -> DataFrame:
    """Return ``doc`` (a struct of all input columns), ``base`` and ``spans``.

    Both are arrays of (start, kind, end, value) ordered by start, then by kind, where kind
    is a position in ``DETECTORS``. ``base`` holds the spans of detectors without context
    words; ``spans`` holds these and the ones that checksum and context confirm.
    """
    t = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    base = [(i, d) for i, d in enumerate(DETECTORS) if not d.context]
    more = [(i, d) for i, d in enumerate(DETECTORS) if d.context]
    found = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.sort_array(F.concat(*[_spans(t, i, d) for i, d in base])).alias("base"),
        F.concat(*[_spans(t, i, d) for i, d in more]).alias("more"))

    def score(span: Column, paged: Column) -> Column:
        before = cut(paged, F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"])
        scores = [F.lit(d.prior) + F.when(before.rlike("(?i)(?<![a-z])(?:" + "|".join(d.context) + ")"), d.bonus).otherwise(0.0)
                  for _, d in more]
        return F.coalesce(*[F.when(span["kind"] == i, s) for (i, _), s in zip(more, scores, strict=True)])

    confirmed = bound(pages(t), lambda paged: F.filter("more", lambda s: score(s, paged) >= threshold))
    return found.select("doc", "base", F.when(F.size("more") == 0, F.col("base")).otherwise(
        F.sort_array(F.concat("base", _apart(confirmed, F.col("base"))))).alias("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(d.kind) for d in DETECTORS])
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def mask(docs: DataFrame, text: str = "text", threshold: float = 0.6) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced as one. All columns keep their names and order; texts
    without personal data, null ones included, stay as they are.
    """
    found = find_spans(docs, text, threshold)
    t = F.col(f"doc.{text}")
    tags = F.array(*[F.lit(f"[{d.kind.upper()}]") for d in DETECTORS])

    def replaced(spans: Column) -> Column:
        """Each span's tag after the text since the spans before it, then the rest of the text."""
        ends = running(F.transform(spans, lambda s: s["end"]), F.lit(0), F.greatest)
        return bound(F.struct(ends.alias("ends"), pages(t).alias("pages")), lambda b: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(b["ends"], i), F.concat(
                cut(b["pages"], F.get(b["ends"], i), s["start"]), F.get(tags, s["kind"]))).otherwise("")), ""),
            F.substr(t, F.element_at(b["ends"], -1) + 1)))

    masked = bound(F.col("spans"), replaced)
    return found.select(*[
        F.when(F.size("spans") > 0, masked).otherwise(t).alias(c) if c == text else F.col("doc").getField(c).alias(c)
        for c in docs.columns])
