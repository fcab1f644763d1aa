"""Extract the main text of web pages.

The standard library's streaming parser turns a page into lines, one per block
element.  Each line has a text-to-tag ratio: characters of text per tag.  Running
text has a high ratio, menus and link lists a low one.  The ratios are smoothed
with a Gaussian and split by a threshold; the lines above it form clusters, and
the cluster with the most text points at the element that holds the article.  An
``article`` or ``main`` element around the cluster settles where the text begins and
ends.  All of that element's text is kept, short paragraphs too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that are never part of the article, whatever they hold.
SKIPPED = frozenset(
    "aside audio button canvas dialog footer form head header iframe math menu nav noframes noscript object "
    "script select style svg template textarea title video".split()
)
#: Elements that may hold an article.
REGIONS = frozenset("article body center div main section table td".split())
#: Elements that begin a new line.
BLOCKS = REGIONS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li ol "
    "p pre summary tbody tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that mark an element as not part of the article, if its class, id or role says nothing else.
UNWANTED = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|sidebar|skip|social|"
    r"sponsor\w*|subscribe|toolbar|widget"
)
#: Words that add nothing to those: a "comment-list" holds comments, but a "share-price" is no share button.
NEUTRAL = re.compile(r"area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|inner|item|left|links?|list|main|outer|posts?|right|section|site|text|top|wrap|wrapper|\d*")
#: Of the unwanted words, those that tell only where an element stands; a whole page may stand in one.
PLACES = re.compile(r"masthead|modal|popup|sidebar|toolbar|widget")
SPACE = re.compile(r"\s+")
WINDOW = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def unwanted(name: str, places: bool = True) -> bool:
    """Whether a whole class name, id or role speaks of page furniture, such as ``ad-box`` but not ``no-sidebar``.

    Without ``places``, names that only tell a place do not count.
    """
    parts = [p for p in re.split(r"[_-]+", name.lower()) if places or not PLACES.fullmatch(p)]
    return any(map(UNWANTED.fullmatch, parts)) and all(UNWANTED.fullmatch(p) or NEUTRAL.fullmatch(p) for p in parts)


class Lines(HTMLParser):
    """Lines of text with their number of tags and the region elements around them.

    Elements with an :func:`unwanted` name are skipped.
    """

    def __init__(self, places: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.places = places
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool]] = []  # name, whether its text is skipped
        self.regions: list[int] = [0]
        self.names: list[str] = ["page"]
        self.skipping = 0
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append((text, self.tags, tuple(self.regions)))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self.skipping:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":  # an unclosed head ends here
            self.open, self.skipping = [x for x in self.open if x[0] == "html"], 0
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        skip = tag in SKIPPED or tag not in ("html", "body", "article", "main") and bool(hidden or marks and any(unwanted(m, self.places) for m in marks.split()))
        if tag == "main" and self.skipping:  # what holds the main part is no furniture, whatever its name
            self.open = [(name, held and name in SKIPPED) for name, held in self.open]
            self.skipping = sum(held for _, held in self.open)
        self.open.append((tag, skip))
        self.skipping += skip
        if tag in REGIONS:
            self.names.append(tag)
            self.regions.append(len(self.names) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if depth is None:
            return
        # An inline or paragraph end never closes a region that was opened inside it.
        if tag not in REGIONS and tag not in SKIPPED and any(x[0] in REGIONS for x in self.open[depth + 1 :]):
            return
        if not self.skipping and any(x[0] in BLOCKS for x in self.open[depth:]):
            self.end_line()
        for name, skip in self.open[depth:]:
            self.skipping -= skip
            if name in REGIONS and len(self.regions) > 1:
                self.regions.pop()
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)


def content_region(lines: list[tuple[str, int, tuple[int, ...]]], names: list[str]) -> int:
    """The element that holds the article, by clusters of text-dense lines."""
    size = np.array([len(t) for t, _, _ in lines], float)
    ratio = size / np.array([max(1, n) for _, n, _ in lines])
    weight = np.convolve(np.ones(len(lines)), WINDOW)[2:-2]
    smooth = np.convolve(ratio, WINDOW)[2:-2] / weight
    dense = smooth >= min(smooth.mean(), 0.5 * smooth.max()) if len(lines) > 1 else np.ones(1, bool)
    starts = np.flatnonzero(dense & ~np.append(False, dense[:-1]))
    ends = np.flatnonzero(dense & ~np.append(dense[1:], False)) + 1
    total = np.append(0, np.cumsum(size))
    best = int(np.argmax(total[ends] - total[starts]))
    cluster = range(int(starts[best]), int(ends[best]))
    # The innermost element with nearly all of the cluster's text; an article around it takes precedence.
    held: dict[int, float] = {}
    for i in cluster:
        for region in lines[i][2]:
            held[region] = held.get(region, 0.0) + size[i]
    most = max(held.values())
    inside = [r for r, s in held.items() if s >= 0.8 * most]
    marked = [r for r in inside if names[r] == "article"] or [r for r in inside if names[r] == "main"]
    return min(marked) if marked else max(inside)


def main_text(html: str | None) -> str:
    """The article of one page; empty if there is none."""
    if not html:
        return ""
    for places in (True, False):  # if no text is left, all of it stands in a "sidebar" or the like
        parser = Lines(places)
        parser.feed(html)
        parser.close()
        parser.end_line()
        lines = parser.lines
        if lines:
            break
    else:
        return ""
    region = content_region(lines, parser.names)
    return " ".join(text for text, _, path in lines if region in path)


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``page_id, url, html``: ``page_id, url, text, n_chars``.

    Character references are decoded; white space inside a block becomes one
    space; blocks are joined by one space, in page order.  Null or empty pages
    and pages without an article have an empty text.  Broken markup is read as
    far as it can be; no page is cut, dropped or skipped for its length.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
