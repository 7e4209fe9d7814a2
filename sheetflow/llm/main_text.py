"""The main text of web pages: the article without menus, notices, adverts, forms and reader comments.

The parser of the standard library streams a page's tags and texts. They give one line for each block of
text, with its text-to-tag ratio: characters outside links for each tag. Lines inside elements that their tag, role or
class calls page furniture get no say. A Gaussian smooths the ratios along the page, and the lines above
their standard deviation form the clusters that hold the content. Each cluster then grows to the element it stands in,
so that an article's short paragraphs and headings stay with it. Where a page marks its article or main part, only
lines inside it take part.

White space inside a block becomes one space, and blocks are joined by line feeds in page order. Table rows are blocks
of their own; a line break inside a paragraph counts as white space. Whole pages are read, whatever their length. Null and
empty pages, and those without text, give an empty text. Broken markup is read as far as it goes. Repeated rows each get their text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead "
    "tr ul".split())
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that set a region of a page apart.
REGIONS = frozenset("article body div html main section td".split())
#: Elements that never hold main text.
FURNITURE = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Last words of class names and ids of page furniture, ...
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion replies reply respond search share sharing sidebar signup social sponsor "
    "sponsors subscribe subscription toolbar topbar".split())
#: ... words that say so wherever they stand, ...
FURNITURE_KINDS = frozenset("promoted recommended related sponsored trending".split())
#: ... words that say nothing about what an element holds, ...
PLAIN_NAMES = frozenset(
    "area block body bottom box container content fixed group inner item items left list main outer panel right row section sticky text "
    "top widget wrap wrapper".split())
#: ... and words that tell of something else on the page.
QUALIFIERS = frozenset("has no not with without".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 2.0


@lru_cache(maxsize=4096)
def names_furniture(name: str) -> str | None:
    """The word that makes a class name or id one of page furniture; null for other names."""
    words = [w.lower() for w in WORDS.findall(name)]
    if QUALIFIERS.intersection(words):
        return None
    telling = [w for w in words if w not in PLAIN_NAMES]
    if telling and (telling[-1] in FURNITURE_NAMES or telling[-1] == "header"):
        return telling[-1]
    return next((w for w in telling if w in FURNITURE_KINDS), None)


@dataclass(slots=True)
class Element:
    """An open or closed element; numbers of elements count them in page order."""

    tag: str
    furniture: bool
    form: int | None  # outermost form around it
    article: int | None  # outermost article
    main: int | None
    region: int  # nearest element that sets a region apart
    paragraph: int | None  # open paragraph that a new block ends
    link: bool
    last: int = -1  # number of its last descendant, once closed


@dataclass(slots=True)
class Line:
    """A block of text, the element it ends in, its characters outside links and the tags since the line before."""

    text: str
    element: int
    plain: int
    tags: int


class PageLines(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", False, None, None, None, 0, None, False)]
        self.stack, self.open = [0], Counter()
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.plain = self.tags = 0

    # The whole page is fed at once, so a tag or comment that isn't finished goes on to the page's end, as browsers read it.
    def parse_comment(self, i: int, report: int = 1) -> int:
        return self.finished(super().parse_comment(i, report))

    def parse_endtag(self, i: int) -> int:
        return self.finished(super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self.finished(super().parse_pi(i))

    def parse_html_declaration(self, i: int) -> int:
        return self.finished(super().parse_html_declaration(i))

    def parse_starttag(self, i: int) -> int:
        after = super().parse_starttag(i)
        return after if after >= 0 else self.finished(self.rawdata.find(">", i) + 1 or -1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` are no HTML and count as comments."""
        return self.parse_bogus_comment(i)

    def finished(self, after: int) -> int:
        return after if after >= 0 else len(self.rawdata)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.stack[-1], self.plain, max(self.tags, 1)))
            self.tags = 0
        self.parts, self.plain = [], 0

    def close_to(self, number: int) -> None:
        """Close the open element ``number`` and all that are open inside it."""
        while self.stack[-1] >= number:
            closed = self.elements[self.stack.pop()]
            closed.last = len(self.elements) - 1
            self.open[closed.tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            paragraph = self.elements[self.stack[-1]].paragraph
            if paragraph is not None:
                self.close_to(paragraph)
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        inside, number = self.elements[self.stack[-1]], len(self.elements)
        given = {name: value or "" for name, value in attrs}
        within = inside.article is not None or inside.main is not None
        names = [*given.get("class", "").split(), given.get("id", "")] if given else []
        named = {names_furniture(n) for n in names} - {None}
        if tag in ("html", "body", "main"):
            named = set()
        elif tag == "article":
            named &= {"comment", "comments", "reply", *FURNITURE_KINDS}
        if within:
            named.discard("header")
        furniture = (inside.furniture or tag in FURNITURE or bool(named) or given.get("role", "").lower() in ROLES
                     or (tag == "header" and not within))
        self.elements.append(Element(
            tag, furniture,
            number if tag == "form" and inside.form is None else inside.form,
            number if tag == "article" and inside.article is None else inside.article,
            number if tag == "main" and inside.main is None else inside.main,
            number if tag in REGIONS else inside.region,
            number if tag == "p" else None if tag in BLOCKS or tag in REGIONS else inside.paragraph,
            inside.link or (tag == "a" and "href" in given)))
        self.stack.append(number)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash at the end of a tag means nothing in HTML."""
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if self.open[tag] > 0:
            while self.elements[self.stack[-1]].tag != tag:
                self.close_to(self.stack[-1])
            self.close_to(self.stack[-1])

    def handle_data(self, data: str) -> None:
        element = self.elements[self.stack[-1]]
        if not element.furniture:
            self.parts.append(data)
            self.plain += 0 if element.link else len(data.strip())

    def finish(self) -> list[Line]:
        self.close()
        self.end_line()
        self.close_to(1)
        return self.lines


def without_forms(lines: list[Line], elements: list[Element]) -> list[Line]:
    """The lines outside forms; a form around most of the page's text is its frame and doesn't count as one."""
    held = Counter()
    for line in lines:
        held[elements[line.element].form] += len(line.text)
    frames = {None, *(form for form, size in held.items() if 2 * size > held.total())}
    return [line for line in lines if elements[line.element].form in frames]


def smoothed(ratios: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """``ratios`` under a Gaussian; its weights at the ends of the page are those of the lines that exist."""
    reach = int(np.ceil(3 * deviation))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    centre = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[centre] / np.convolve(np.ones(len(ratios)), weights)[centre]


def main_text(html: str | None) -> str:
    """The main text of one page."""
    page = PageLines()
    page.feed(html or "")
    elements = page.elements
    lines = without_forms(page.finish(), elements)
    for part in ("article", "main"):
        marked = [line for line in lines if getattr(elements[line.element], part) is not None]
        if marked:
            lines = marked
            break
    if not lines:
        return ""
    # Links count a little, so that a page that is one link still has a text.
    ratios = smoothed(np.array([(line.plain + len(line.text) / 100) / line.tags for line in lines]))
    content = ratios >= ratios.std()
    # Elements are numbered in page order, so each region is a run of numbers; runs are summed as steps up and down.
    steps, frames = np.zeros(len(elements) + 1, dtype=int), set()
    for i in np.flatnonzero(content):
        element = elements[lines[i].element]
        region = next(r for r in (element.article, element.main, element.region) if r is not None)
        if elements[region].tag in ("", "html", "body"):
            frames.add(region)
        else:
            steps[region] += 1
            steps[elements[region].last + 1] -= 1
    places = np.array([line.element for line in lines])
    kept = content | (steps.cumsum() > 0)[places] | np.array([elements[p].region in frames for p in places])
    marked = np.array([elements[p].article is not None or elements[p].main is not None for p in places])
    menu = np.array([line.plain == 0 for line in lines]) & ~marked & ~content
    return "\n".join(lines[i].text for i in np.flatnonzero(kept & ~menu))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Return ``page`` (a struct of all input columns) and ``text``, the main text of its ``html``."""

    @F.pandas_udf("string")
    def texts(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s) for s in sources], dtype=object)

    return pages.select(F.struct("*").alias("page")).withColumn("text", texts(F.col(f"page.{html}")))
