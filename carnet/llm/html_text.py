"""Main text of web pages by tag-path ratios.

All text blocks of a page that hang on the same path of tags are judged together: their
length, their punctuation and the share of text inside links are added up per path, and in the same
way per container that blocks stand in, so that a heading or a one-word paragraph shares the fate
of the article around it. Content is what comes near the strongest path or container in weight, or reads
like it: few links, and punctuation about as often. So a section stays however many others a page has.
Unlinked text between such parts, within the innermost element that holds them all, belongs to them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from carnet.llm.batches import with_text_columns

#: Elements whose text is never shown as text, or that hold menus, page margins or input fields.
HIDDEN = frozenset("script style noscript template iframe object svg canvas audio video head title".split())
MARGINS = frozenset("nav footer aside form button select textarea dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption header hgroup address details summary center hr".split()) | MARGINS
#: Elements that can stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
CONTAINERS = frozenset("body main article section div td".split())
#: Elements that an opening tag of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words of class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices alert "
    "popup modal newsletter subscribe signup login comment comments reply replies respond disqus sidebar widget widgets menu nav "
    "navbar navigation breadcrumb breadcrumbs footer masthead toolbar pagination pager related recommended recommendations share "
    "sharing search complementary contentinfo skip copyright".split())
#: "has-sidebar" says what stands beside an element, not what it is.
BESIDE = frozenset("has with without no show hide is".split())
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
LEAST_SHARE = 0.25


def _surrounds(name: str, tag: str) -> bool:
    """Whether a class, id or role is that of a page part around the article, by its first or last word."""
    words = _WORD.findall(name) or [""]
    if tag == "article":  # its classes also tell its state, such as "comments-open"
        return name in SURROUNDINGS
    return words[0] in SURROUNDINGS or words[-1] in SURROUNDINGS and words[0] not in BESIDE


class _Open(NamedTuple):
    """An open element, with what it takes over from those around it, so that none of them is looked at again."""

    tag: str
    number: int  # in page order
    out: bool  # left out of the text
    path: int  # number of the path of blocks that ends here
    block: int  # place of the innermost block among the open elements
    holder: int  # place of the innermost container
    container: int  # number of that container
    article: int | None  # number of the outermost article


class _Blocks(HTMLParser):
    """Collects (path, container, text, linked characters, in an article, innermost element) for each block, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open = [_Open("", 0, False, 0, 0, 0, 0, None)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.paths: dict[tuple[int, str], int] = {}
        self.parents = [0]
        self.text: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag in BLOCKS:
            self.end_block()
            if self.open[self.open[-1].block].tag in {"p"} | CLOSES.get(tag, set()):
                self._close(self.open[-1].block)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        above, number, place = self.open[-1], len(self.parents), len(self.open)
        self.parents.append(above.number)
        named = {k: v.lower().split() for k, v in attrs if k in ("class", "id", "role") and v}
        step = ".".join([tag, *sorted(name for names in named.values() for name in names)])
        out = (
            above.out or tag in HIDDEN or tag in MARGINS or tag == "header" and above.article is None
            or tag not in ("html", "body", "main") and any(self._surrounds(k, name, tag) for k, names in named.items() for name in names)
            or any(k == "hidden" for k, _ in attrs)
        )
        article = number if above.article is None and tag in ("article", "main") else above.article
        holds = tag in CONTAINERS
        self.open.append(_Open(
            tag, number, out, self.paths.setdefault((above.path, step), len(self.paths) + 1) if tag in BLOCKS else above.path,
            place if tag in BLOCKS else above.block, place if holds else above.holder, number if holds else above.container, article))
        self.places[tag].append(place)

    def _surrounds(self, attribute: str, name: str, tag: str) -> bool:
        """In an article an id names its part of the text, such as "related-work", unless it is just "comments" or the like."""
        if attribute == "id" and self.open[-1].article is not None:
            return name in SURROUNDINGS
        return _surrounds(name, tag)

    def _end_head(self, anywhere: bool = False) -> None:
        """Ends a head whose end tag is left out: at ``anywhere`` also if elements in it are still open."""
        if self.places["head"] and (anywhere or self.open[-1].tag == "head"):
            self._close(self.places["head"][-1])

    def _close(self, place: int) -> None:
        """Ends the open element at ``place`` and all in it."""
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag not in ("html", "body") and self.places[tag] and (tag in CONTAINERS or self.places[tag][-1] > self.open[-1].holder):
            self._close(self.places[tag][-1])

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.open[-1].out:
            self.text.append(data)
            if self.places["a"]:
                self.linked += len(data.strip())

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            inner = self.open[-1]
            self.blocks.append((f"path {inner.path}", inner.article or inner.container, text, self.linked, inner.article is not None, inner.number))
        self.text, self.linked = [], 0

    def around(self, elements: list[int]) -> list[bool]:
        """For each element of the page whether it lies in the innermost one that holds all ``elements``."""
        first, last = min(elements), max(elements)  # numbers follow page order, so these two are the farthest apart
        while first != last:
            first, last = sorted((first, self.parents[last]))
        within = [False] * len(self.parents)
        for number, parent in enumerate(self.parents):
            within[number] = number == first or within[parent]
        return within


@dataclass
class _Tally:
    """What the blocks of a path or container add up to."""

    weight: float = 0
    chars: int = 0
    linked: int = 0
    marks: int = 0
    article: bool = False

    def like(self, strongest: _Tally) -> bool:
        """Whether this is content too, by its weight or, unless only the other is an article, by its kind of text."""
        if self.weight >= LEAST_SHARE * strongest.weight:
            return True
        prose = 2 * self.linked < self.chars and self.marks * strongest.chars >= LEAST_SHARE * strongest.marks * self.chars
        return prose and self.article >= strongest.article


def main_text(html: str | None) -> str:
    """The article's text: white space in a block as one space, blocks joined by line breaks; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    tallies: dict[str | int, _Tally] = defaultdict(_Tally)
    for path, container, text, linked, article, _ in page.blocks:
        marks = len(_PUNCTUATION.findall(text))
        weight = max(0, len(text) - 2 * linked) * (1 + min(1.0, 20 * marks / len(text))) * (20 if article else 1)
        for tally in (tallies[path], tallies[container]):
            tally.weight += weight
            tally.chars += len(text)
            tally.linked += linked
            tally.marks += marks
            tally.article = article
    strongest = max(tallies.values(), key=lambda t: t.weight, default=_Tally())
    if not strongest.weight:
        return ""
    content = {key for key, tally in tallies.items() if tally.like(strongest)}
    around = page.around([x[5] for x in page.blocks if x[0] in content or x[1] in content])
    return "\n".join(
        text for path, container, text, linked, article, inner in page.blocks
        if path in content or container in content
        or article >= strongest.article and 2 * linked < len(text) and around[inner])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with text and n_chars (its code points). A null or empty page has an empty text."""
    def worker():
        def compute(sources: list[str | None]) -> list[list]:
            texts = [main_text(s) for s in sources]
            return [texts, [len(t) for t in texts]]

        return compute

    return with_text_columns(pages, html, "text string, n_chars long", worker)
