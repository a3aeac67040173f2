"""The main text of web pages, from parser events and smoothed text-to-tag ratios.

``html.parser`` streams the page once and cuts it into blocks, the lines that a
reader sees. The text-to-tag ratio of every block, smoothed over its neighbours
with a Gaussian, is high where prose runs and low in lists of links. Blocks above a
threshold are prose, and they decide:

* which marks hold: menus, forms, notices and the like are marked by their element
  or name, but an element that holds nearly all prose and the article or its heading
  is a wrapper, whatever it is called;
* where the article is: in the smallest element of several blocks with nearly all
  prose, or in the ``article`` or ``main`` around it;
* which links are menus: a link on its own between paragraphs lies in prose and
  stays, a run of links does not.

All other unmarked blocks of the article count, short ones too. On a page without
``article`` and ``main``, headings and prose outside the region count as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown or never prose.
HIDDEN = frozenset("script style noscript template head title svg math canvas iframe object audio video select datalist textarea button".split())
#: Elements around the article.
AROUND = frozenset("nav footer aside form menu dialog".split())
#: Elements that flow within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that start where another of them ends, when the end tag is missing.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Roles and words in class or id that tell of menus, notices, adverts and comments.
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar toolbar".split())
AROUND_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|site-?header|social|sponsor\w*|subscribe|widget)(?:$|[^a-z])"
)
#: Spread of the Gaussian in blocks, and the part of the page's mean ratio that content exceeds.
SPREAD, THRESHOLD = 1.0, 0.5
#: Part of the prose that the article, or a wrapper around it, must hold.
COVER = 0.9
#: Part of a block's text inside links from which on it is a link.
LINKED = 0.9

_SPACE = re.compile(r"\s+")


class _Block(NamedTuple):
    text: str
    tags: int
    element: int
    link: bool


class _Blocks(HTMLParser):
    """Collects the blocks and the tree of elements, numbered as they open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.parents, self.tags, self.marked = [0], [""], [False]
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, number, in article, hidden
        self._names: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._linked = 0
        self._link = False

    def cut(self) -> None:
        """Ends the current block."""
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append(_Block(text, self._tags, self._open[-1][1], self._linked >= LINKED * len(text)))
            self._tags = 0
        self._text.clear()
        self._linked = 0

    def _close(self, depth: int) -> None:
        self._names.subtract(tag for tag, *_ in self._open[depth:])
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append("\n")
        if tag == "a":
            self._link = True
        if tag in INLINE and not (attrs and tag not in VOID and self._named_around(attrs)):
            return
        self.cut()
        if tag in VOID:
            return
        last = self._open[-1][0]
        if last == "p" or tag in CLOSED_BY_NEXT.get(last, ()):
            self._close(-1)
        _, parent, article, hidden = self._open[-1]
        own = tag in ("article", "main")
        named = tag not in ("html", "body") and not own and self._named_around(attrs)
        self.parents.append(parent)
        self.tags.append(tag)
        self.marked.append(tag in AROUND or named or (tag == "header" and not article))
        self._names[tag] += 1
        self._open.append((tag, len(self.parents) - 1, article or own, hidden or tag in HIDDEN))

    @staticmethod
    def _named_around(attrs: list[tuple[str, str | None]]) -> bool:
        """Whether attributes tell of something around the article, or of hidden text."""
        for name, value in attrs:
            value = (value or "").lower()
            if name in ("class", "id") and AROUND_NAMES.search(value):
                return True
            if name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._link = False
        if self._names[tag]:
            self.cut()
            self._close(next(k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] == tag))
        elif tag not in INLINE:
            self.cut()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][3]:
            self._text.append(data)
            if self._link:
                self._linked += len(data.strip())


def smoothed_ratios(lengths: np.ndarray, tags: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Characters per tag of each block, smoothed over its neighbours."""
    reach = int(np.ceil(3 * spread))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    ratios = lengths / np.maximum(1, tags)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach : reach + len(ratios)] / weight


def _within(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over every element and all that stand in it."""
    total = values.astype(float)
    for element in range(len(total) - 1, 0, -1):  # elements come after those they stand in
        total[parents[element]] += total[element]
    return total


def _inherited(parents: list[int], own: np.ndarray) -> np.ndarray:
    """Whether an element or one that it stands in has the property ``own``."""
    found = own.copy()
    for element in range(1, len(found)):
        found[element] |= found[parents[element]]
    return found


def _prose(blocks: list[_Block]) -> np.ndarray:
    """Characters of each block whose smoothed ratio is above the threshold, 0 for the others."""
    lengths = np.array([len(block.text) for block in blocks], float)
    ratios = smoothed_ratios(lengths, np.array([block.tags for block in blocks], float))
    return lengths * (ratios >= THRESHOLD * np.average(ratios, weights=lengths))


def main_text(html: str | None) -> str:
    """The article's blocks joined by an empty line; "" for null, empty and textless pages."""
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.cut()
    if not page.blocks:
        return ""
    parents, tags = page.parents, np.array(page.tags)

    def held(blocks: list[_Block], values: np.ndarray) -> np.ndarray:
        return _within(parents, np.bincount([block.element for block in blocks], values, len(parents)))

    prose = held(page.blocks, _prose(page.blocks))
    wrapper = (prose >= COVER * prose[0]) & (_within(parents, np.isin(tags, ["article", "main", "h1"])) > 0)
    around = _inherited(parents, np.array(page.marked) & ~wrapper)
    blocks = [block for block in page.blocks if not around[block.element]]
    if not blocks:
        return ""
    content = _prose(blocks)
    prose, several = held(blocks, content), held(blocks, np.ones(len(blocks))) > 1
    several[0] = True
    region = int(np.flatnonzero((prose >= COVER * prose[0]) & several)[-1])
    article = region
    while article and tags[article] not in ("article", "main"):
        article = parents[article]
    inside = _inherited(parents, np.arange(len(parents)) == (article or region))
    return "\n\n".join(
        block.text
        for block, dense in zip(blocks, content > 0, strict=True)
        if (dense or not block.link)
        and (inside[block.element] or not article and (dense or tags[block.element] in HEADINGS))
    )


def extract(html: Column) -> Column:
    """``main_text`` of a column."""

    @F.arrow_udf("string")
    def texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array((main_text(page.as_py()) for page in batch), pa.string())

    return texts(html)
