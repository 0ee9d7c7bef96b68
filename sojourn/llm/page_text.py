"""Main text of web pages by tag-path ratios.

Every text node belongs to the path of tags from the root to it. Main text puts
much text and punctuation on few paths; menus and footers put little text on
each of many nodes. Per path, text length and punctuation per node are summed,
smoothed in page order, multiplied and held against a threshold. The element
around all text above it is the content element, whose blocks make up the text.

Names such as "sidebar" in a class or id speak against an element only if the
page has main text outside it, since wrappers of the article carry them as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas select "
                   "textarea button".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
# Words in class and id names of elements that hold something other than the article.
NAMES = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
                  "comments cookie cookies consent disqus footer masthead menu modal nav navbar navigation "
                  "newsletter notice pagination popup promo related respond replies share sharing sidebar "
                  "social sponsor sponsored subscribe toolbar widget".split())
# Opening one of these ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main nav ol p pre section table ul".split())
LEAST_MAIN = 0.1            # share of the main text that must stand outside elements with such names
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
NAME_PARTS = re.compile(r"[A-Za-z]+")


class _Blocks(HTMLParser):
    """Text blocks of a page with the elements around each; boilerplate is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = []      # open elements: tag, number
        self.left_out = 0                           # depth of the outermost left-out element, or 0
        self.count = 0
        self.named: set[tuple[str, int]] = set()    # elements with a name from NAMES
        self.blocks: list[tuple[tuple[tuple[str, int], ...], str]] = []
        self.parts: list[str] = []
        self.around: tuple[tuple[str, int], ...] = ()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...`` as browsers do: as a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.around, text))
        self.parts = []

    def leave(self, depth: int) -> None:
        """Close all elements from ``depth`` (1 is the root) on."""
        if any(tag not in INLINE for tag, _ in self.stack[depth - 1:]):
            self.end_block()
        del self.stack[depth - 1:]
        if self.left_out >= depth:
            self.left_out = 0

    def open_at(self, tags: frozenset | set, stop: frozenset | set) -> int:
        for depth in range(len(self.stack), 0, -1):
            tag = self.stack[depth - 1][0]
            if tag in tags:
                return depth
            if tag in stop:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                if tag == "hr":
                    self.end_block()
                elif self.parts:
                    self.parts.append(" ")
            return
        if tag == "body" and self.open_at({"head"}, set()):
            self.leave(self.open_at({"head"}, set()))
        if tag in BLOCKS and (at := self.open_at({"p"}, BLOCKS - {"p"})):
            self.leave(at)
        elif tag in CLOSES and (at := self.open_at(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})):
            self.leave(at)
        if tag not in INLINE:
            self.end_block()
        self.count += 1
        self.stack.append((tag, self.count))
        if not self.left_out and self.is_boilerplate(tag, dict(attrs)):
            self.left_out = len(self.stack)
        names = f"{dict(attrs).get('class') or ''} {dict(attrs).get('id') or ''}"
        # Some pages stand in one form as a whole, so a form is only a hint, too.
        if tag == "form" or (tag not in ("html", "body", "article", "main", "header")
                             and any(part.lower() in NAMES for part in NAME_PARTS.findall(names))):
            self.named.add(self.stack[-1])

    def is_boilerplate(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header":
            return not any(t in ("article", "main") for t, _ in self.stack[:-1])
        if tag in HIDDEN or tag in BOILERPLATE or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        return (attrs.get("role") or "").lower() in ROLES

    def handle_endtag(self, tag: str) -> None:
        if at := self.open_at({tag}, set()):
            self.leave(at)

    def handle_data(self, data: str) -> None:
        if self.left_out:
            return
        if not self.parts:
            self.around = tuple(self.stack)
        self.parts.append(data)


def _above_threshold(blocks: list, threshold: float) -> list[int]:
    """Numbers of the blocks whose tag paths score as main text."""
    totals: dict[tuple[str, ...], list[float]] = {}
    paths = []
    for around, text in blocks:
        path = tuple(tag for tag, _ in around if tag not in INLINE)
        paths.append(path)
        t = totals.setdefault(path, [0.0, 0.0, 0.0])
        t[0] += len(text)
        t[1] += len(PUNCTUATION.findall(text))
        t[2] += 1
    ratio = [(1 + totals[p][0] / totals[p][2]) * (1 + totals[p][1] / totals[p][2]) for p in paths]
    smooth = [sum(ratio[max(0, i - 1):i + 2]) / len(ratio[max(0, i - 1):i + 2])
              for i in range(len(ratio))]
    fused = [a * b for a, b in zip(ratio, smooth, strict=True)]
    least = threshold * sum(fused) / len(fused)
    return [i for i, x in enumerate(fused) if x >= least]


def _without_named(blocks: list, named: set, threshold: float) -> list:
    """``blocks`` outside the ``named`` elements, except for those that hold the main text."""
    chosen = [blocks[i] for i in _above_threshold(blocks, threshold)]
    total = sum(len(text) for _, text in chosen)
    while sum(len(text) for around, text in chosen if named.isdisjoint(around)) < LEAST_MAIN * total:
        # The outermost named element around most of the main text is a wrapper.
        held: dict[tuple[str, int], int] = {}
        for around, text in chosen:
            if outermost := next((e for e in around if e in named), None):
                held[outermost] = held.get(outermost, 0) + len(text)
        named = named - {max(held, key=held.__getitem__)}
    return [(around, text) for around, text in blocks if named.isdisjoint(around)]


def content_blocks(html: str, threshold: float = 0.5) -> list[str]:
    """The blocks of the page's main text, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if not parser.blocks:
        return []
    blocks = _without_named(parser.blocks, parser.named, threshold)
    chosen = _above_threshold(blocks, threshold)
    # The content element: an article around most of the chosen text, or else such a
    # main element, or else the innermost element around all of it and the page's title.
    titles = [i for i, (around, _) in enumerate(blocks) if any(tag == "h1" for tag, _ in around)]
    total = sum(len(blocks[i][1]) for i in chosen)
    held: dict[tuple[str, int], int] = {}
    for i in chosen:
        for element in blocks[i][0]:
            held[element] = held.get(element, 0) + len(blocks[i][1])
    path = blocks[max(chosen, key=lambda i: len(blocks[i][1]))][0]
    whole = [e for e in path if e[0] not in INLINE and e[0] != "p" and held[e] == total
             and all(e in blocks[i][0] for i in titles)]
    most = {tag: e for e in reversed(path) if (tag := e[0]) in ("article", "main") and 2 * held[e] > total}
    root = most.get("article") or most.get("main") or (whole[-1] if whole else None)
    return [text for around, text in blocks if root is None or root in around]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by line feeds. Null or empty html and pages
    without main text give an empty text.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda x: "\n".join(content_blocks(x)) if x else "")

    text = F.pandas_udf(extract, "string")
    return (pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
