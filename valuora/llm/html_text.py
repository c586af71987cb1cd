"""The main text of web pages, found by scoring the element tree.

Each paragraph passes points for its length and commas, less its share of
link text, to the containers around it: all of them to the nearest, half to the
next, a third to the one after. The container with the most points holds the
main text. An ``article`` or ``main`` element around it is taken whole; else its
siblings are kept where they are paragraphs or score well themselves.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand. They are told by their tag, their
role or the words of their class and id. Null and empty pages, and pages without
text, give the empty text. Pages are read whole, however long or badly nested;
equal pages give equal texts, and no row depends on another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end no block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold a page's main text.
CONTAINERS = frozenset("article body center div main section td".split())
#: Elements that a new block of their kind closes, and what stops the search for an open one.
CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                  "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BARRIERS = frozenset("article body div dl main ol section table ul".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())
NOT_TEXT = frozenset("aside button datalist dialog embed footer form head header iframe menu nav noscript "
                     "object script select style svg template textarea title".split())
NOT_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar "
                           "navigation search toolbar".split())
#: Words of a class or id that mark page furniture, unless the main text lies inside.
FURNITURE = frozenset("ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs "
                      "consent cookie cookies disclaimer footer gdpr header masthead menu modal nav navbar "
                      "navigation newsletter notice notification pager pagination popup promo promoted "
                      "promotion related recommended share sharing sidebar signup social sponsor sponsored "
                      "subscribe toolbar widget".split())
#: Words of a class or id that mark what readers wrote.
COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
WORDS = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
COMMAS = re.compile("[,،、，]")
SEMANTIC_POINTS = 10.0
PASSED_ON = (1.0, 1 / 2, 1 / 3)
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5


class _Page(HTMLParser):
    """A page as parallel lists of elements, and its blocks of text in order.

    Element 0 is the page itself. ``kind`` is 2 for what is never text, 1 for
    page furniture by name, else 0.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds = ["body"], [-1], [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of links
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._parts, self._linked = [], 0
        # An open comment runs to the end of the page.
        ending = "-->" if html.rfind("<!--") > html.rfind("-->") else ""
        self.feed(html + ending)
        self.close()
        if ending and self._parts:
            self._parts[-1] = self._parts[-1].removesuffix(ending)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _close_to(self, depth: int) -> None:
        self._open_tags.subtract(self.tags[element] for element in self._open[depth:])
        del self._open[depth:]

    def _close_last(self, tags: tuple[str, ...], barriers: frozenset[str]) -> None:
        if not any(map(self._open_tags.__getitem__, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                self._close_to(depth)
                return
            if tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS_PARAGRAPH:
                self._close_last(("p",), BARRIERS)
            if tag in CLOSED_BY_NEXT:
                self._close_last(CLOSED_BY_NEXT[tag], BARRIERS)
        elif tag == "a":
            self._close_last(("a",), BARRIERS)
        if tag in VOID or (tag in INLINE and tag != "a" and not attrs) or tag in ("html", "body"):
            return
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.kinds.append(_kind(tag, attrs))
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close_last((tag,), frozenset() if tag in BARRIERS else BARRIERS)

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if self._open_tags["a"]:
            self._linked += len(data)


def _kind(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    if tag in NOT_TEXT:
        return 2
    kind = 0
    for name, value in attrs:
        value = value or ""
        if name in ("class", "id"):
            words = set(WORDS.findall(CAMEL.sub(" ", value).lower()))
            if words & COMMENTS:
                return 2
            if words & FURNITURE and tag != "main":
                kind = 1
        elif (name == "hidden" or (name == "role" and value.lower() in NOT_TEXT_ROLES)
              or (name == "aria-hidden" and value == "true")
              or (name == "style" and "display:none" in value.replace(" ", "").lower())):
            return 2
    return kind


def _left_out(page: _Page) -> list[bool]:
    """Per element, whether it is or lies in something that is not main text."""
    holds_text = [False] * len(page.tags)
    hidden = [False] * len(page.tags)
    for element in range(1, len(page.tags)):
        hidden[element] = page.kinds[element] == 2 or hidden[page.parents[element]]
    for element in range(len(page.tags) - 1, 0, -1):
        if not hidden[element] and (holds_text[element] or (
                page.tags[element] in ("article", "main") and not page.kinds[element])):
            holds_text[page.parents[element]] = True
    out = [False] * len(page.tags)
    for element in range(1, len(page.tags)):
        out[element] = (hidden[element] or out[page.parents[element]]
                        or (page.kinds[element] == 1 and not holds_text[element]))
    return out


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by one space."""
    page = _Page(html or "")
    out, tags, parents = _left_out(page), page.tags, page.parents
    blocks = [block for block in page.blocks if not out[block[0]]]
    if not blocks:
        return ""
    points = [SEMANTIC_POINTS if tag in ("article", "main") else 0.0 for tag in tags]
    holder = [0] * len(tags)
    for element in range(1, len(tags)):
        holder[element] = element if tags[element] in CONTAINERS else holder[parents[element]]
    scored: set[int] = set()
    for element, text, linked in blocks:
        worth = (1 + len(COMMAS.findall(text)) + len(text) / 100) * (1 - linked / len(text))
        for share in PASSED_ON:
            element = holder[element]
            points[element] += worth * share
            scored.add(element)
            if element == 0:
                break
            element = parents[element]
    best = max(scored, key=lambda element: (points[element], -element))
    around = best
    while around > 0 and tags[around] != "article":
        around = parents[around]
    if around == 0:
        around = best
        while around > 0 and tags[around] != "main":
            around = parents[around]
    if around > 0:
        best = around
    kept = {best} | _siblings(page, blocks, points, best)
    # An element comes after its parent, so one pass settles the whole tree.
    inside = [False] * len(tags)
    for element in range(len(tags)):
        inside[element] = element in kept or (element > 0 and inside[parents[element]])
    beside = parents[best] if tags[best] not in ("article", "main") else -1
    return " ".join(text for element, text, linked in blocks
                    if inside[element] or (element == beside and linked <= MOST_LINKS * len(text)))


def _siblings(page: _Page, blocks: list[tuple[int, str, int]], points: list[float], best: int) -> set[int]:
    """Elements beside ``best`` that belong to the same text."""
    if best == 0:
        return set()
    length, linked = [0] * len(page.tags), [0] * len(page.tags)
    for element, text, links in blocks:
        length[element] += len(text)
        linked[element] += links
    for element in range(len(page.tags) - 1, 0, -1):
        length[page.parents[element]] += length[element]
        linked[page.parents[element]] += linked[element]
    enough = SIBLING_SHARE * points[best]
    whole = page.tags[best] in ("article", "main")
    return {element for element, parent in enumerate(page.parents)
            if parent == page.parents[best] and linked[element] <= MOST_LINKS * length[element]
            and (page.tags[element] == page.tags[best] and points[element] >= enough if whole
                 else page.tags[element] not in CONTAINERS or points[element] >= enough)}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars, its code points, of every page."""
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
