"""The main text of web pages, found by scoring the element tree.

Every paragraph gives points for its length and its commas to its parent, and
half of them to its grandparent.  An element's points are discounted by the
share of its text that is links.  The element with most points is the main
container, and the whole ``article`` or ``main`` element around it belongs to it,
as do articles beside it that have few links, and a title outside.
On pages without one, an article can be spread over several elements, its title
apart: everything around the container stays, however short, unless it is mostly
links.

Navigation, adverts, forms, comments and the like are left out before.  A name such
as ``sidebar`` or an enclosing form says what an element is only if it doesn't hold
the page itself.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: First or last parts of the names of elements around an article, and whole names.
_ASIDE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
_ASIDE_WHOLE = frozenset(("widget", "widgets"))
_SAYS_ELSE = frozenset("has with no without hide".split())
_OF_ARTICLE = frozenset("post entry article story content page".split())
_LEFT_OUT = frozenset("head nav footer aside button select dialog menu object audio video canvas".split())
_MAIN = frozenset(("article", "main"))
_WHOLE = frozenset(("html", "body", "article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
)
_ENDED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
MOST_LINKED = 0.5
MOST_LINKED_BESIDE = 0.2
#: An element with this share of the page's text is the page, whatever its name; with a title, this.
PAGE_SHARE, TITLED_SHARE = 0.9, 0.5


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role names something around an article."""
    for found in _NAMES.findall(attributes):
        for name in " ".join(found).lower().split():
            parts = name.replace("_", "-").split("-")
            if name in _ASIDE_WHOLE or parts[0] not in _SAYS_ELSE and (parts[0] in _ASIDE or parts[-1] in _ASIDE):
                return True
            if "header" in (parts[0], parts[-1]) and parts[0] not in _OF_ARTICLE:
                return True
    return False


class _Page:
    """Elements in page order with their parents, and the text blocks that are not left out."""

    def __init__(self, html: str):
        self.tags, self.parents, self.last = ["#page"], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self.asides: list[int] = []
        self._open = [(0, "#page", False)]
        self._n_open = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._links = 0
        at = 0
        for token in _TOKEN.finditer(html):
            self._add(html[at : token.start()])
            at = token.end()
            if token["tag"]:
                (self._end if token["close"] else self._start)(token["tag"].lower(), token["attributes"])
            elif token["raw"]:
                self._add(" ")
        self._add(html[at:])
        self._finish_block()
        for element in range(len(self.tags) - 1, 0, -1):
            self.last[self.parents[element]] = max(self.last[self.parents[element]], self.last[element])
        self._leave_out_asides()

    def _add(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = unescape(text) if "&" in text else text
            self._text.append(text)
            self._linked += len(text.strip()) if self._links else 0

    def _finish_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            holder = next(element for element, tag, _ in reversed(self._open) if tag not in _INLINE)
            self.blocks.append((holder, text, min(self._linked, len(text))))
        self._text.clear()
        self._linked = 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID:
            self._add(" ")
            if tag == "hr":
                self._finish_block()
            return
        if tag not in _INLINE:
            self._finish_block()
            self._end_implied(tag)
        outer = self._open[-1]
        aside = tag not in _WHOLE and (tag == "form" or self._is_header(tag) or bool(attributes) and _names_aside(attributes))
        if aside and tag not in _INLINE:
            self.asides.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(outer[0])
        self.last.append(len(self.tags) - 1)
        self._open.append((len(self.tags) - 1, tag, outer[2] or tag in _LEFT_OUT or aside and tag in _INLINE))
        self._n_open[tag] += 1
        self._links += tag == "a"

    def _is_header(self, tag: str) -> bool:
        return tag == "header" and not any(self._n_open[main] for main in _MAIN)

    def _leave_out_asides(self) -> None:
        """Drop the text of elements named as something else, unless one holds the page itself."""
        if not self.asides:
            return
        before, titles = [0] * (len(self.tags) + 1), [0] * (len(self.tags) + 1)
        for element, text, _ in self.blocks:
            before[element + 1] += len(text)
            titles[element + 1] += self.tags[element] == "h1"
        before, titles = list(accumulate(before)), list(accumulate(titles))
        dropped, upto = bytearray(len(self.tags)), 0
        for element in self.asides:
            end = self.last[element] + 1
            share = (before[end] - before[element]) / max(before[-1], 1)
            if element < upto or share >= (TITLED_SHARE if titles[end] > titles[element] else PAGE_SHARE):
                continue
            dropped[element:end] = b"\1" * (end - element)
            upto = end
        self.blocks = [block for block in self.blocks if not dropped[block[0]]]

    def _end_implied(self, tag: str) -> None:
        """A block ends an open paragraph, a list item the one before it, and so on."""
        ended = (*_ENDED_BY_NEXT.get(tag, ()), "p")
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][1] in ended:
                self._close_to(depth)
                break
            if self._open[depth][1] not in _INLINE:
                break

    def _end(self, tag: str, _: str) -> None:
        if tag not in _INLINE:
            self._finish_block()
        if not self._n_open[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][1] == tag:
                self._close_to(depth)
                break
            if tag in _INLINE and self._open[depth][1] not in _INLINE:
                break

    def _close_to(self, depth: int) -> None:
        self._n_open.subtract(tag for _, tag, _ in self._open[depth:])
        self._links = self._n_open["a"]
        del self._open[depth:]


def _points(page: _Page) -> tuple[list[float], list[float]]:
    """Each element's points, and the share of its text that is links."""
    n = len(page.tags)
    points, size, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, in_links in page.blocks:
        size[element] += len(text)
        linked[element] += in_links
        given = 1 + text.count(",") + min(len(text) / 100, 3)
        parent = page.parents[element] if page.tags[element] not in _WHOLE else element
        points[parent] += given
        points[page.parents[parent]] += given / 2
    for element in range(n - 1, 0, -1):
        size[page.parents[element]] += size[element]
        linked[page.parents[element]] += linked[element]
    shares = [part / whole if whole else 1.0 for part, whole in zip(linked, size, strict=True)]
    return [p * (1 - share) for p, share in zip(points, shares, strict=True)], shares


def _around(page: _Page, best: int, linked: list[float]) -> list[int]:
    """The container and the elements beside it and beside its ancestors that aren't mostly links."""
    ancestors, element = set(), best
    while element:
        element = page.parents[element]
        ancestors.add(element)
    return [best] + [
        element
        for element in range(1, len(page.tags))
        if page.parents[element] in ancestors
        and element not in ancestors
        and (linked[element] <= MOST_LINKED or page.tags[element] == "h1")
    ]


def _of_article(page: _Page, around: int, linked: list[float]) -> list[int]:
    """The article, those beside it that have few links, and the title before it if it has none."""
    beside = [
        element
        for element in range(1, len(page.tags))
        if page.tags[element] == page.tags[around] == "article"
        and page.parents[element] == page.parents[around]
        and linked[element] <= MOST_LINKED_BESIDE
    ]
    titles = [element for element, _, _ in page.blocks if page.tags[element] == "h1"]
    if not any(around <= title <= page.last[around] for title in titles):
        beside += [title for title in titles if title < around][-1:]
    return [around, *beside]


def main_text(html: str) -> str:
    """The text blocks of a page's main container in page order, one a line."""
    page = _Page(html)
    if not page.blocks:
        return ""
    points, linked = _points(page)
    best = max(range(len(points)), key=lambda element: (points[element], -element))
    around = best
    while around and page.tags[around] not in _MAIN:
        around = page.parents[around]
    inside = bytearray(len(points))
    for element in _of_article(page, around, linked) if around else _around(page, best, linked):
        inside[element : page.last[element] + 1] = b"\1" * (page.last[element] + 1 - element)
    return "\n".join(
        text
        for element, text, in_links in page.blocks
        if inside[element] or not around and page.last[element] >= best > element and in_links <= MOST_LINKED * len(text)
    )


def extracted(html: Column) -> Column:
    """Main text of each page; empty for NULL and for pages without text."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py() or "") for page in pages), pa.string())

    return of(html)
