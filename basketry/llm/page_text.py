"""The main text of web pages, found by two passes of rules over their blocks.

A block is the text between two block-level tags. The first pass looks at each block by itself: many
links mean a menu, and enough words with a usual share of stop words mean prose. Blocks too short or
too odd to tell stay open. In the second pass each of them takes the label of the nearest decided
block, counted in block-level tags between the two, so that a heading goes with its paragraphs and a
stray line below a menu with the menu. The edges of an ``article`` or ``main`` element count as main
text for what lies inside, and the edges of the page don't, unless it has no prose at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks, texts_of, with_columns

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they this to was we were which with you
auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war wie zu zum
au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui sur un une vous
al como con del el ella los las lo más no para pero por se sin su sus una y
""".split())
FEW_WORDS = 20
STOP_SHARE = 0.15
LINK_SHARE = 0.5
# Elements that never hold the main text, and those that do.
FURNITURE = frozenset("nav footer aside form menu button select dialog noscript template svg canvas object head".split())
BODY = frozenset(("article", "main"))
# Elements whose content is no markup.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""
address article aside blockquote button center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hgroup hr legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul
""".split())
# An opening tag ends these elements, unless one of the second kind lies between. Every block ends a paragraph.
ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
}
# Words in a class, id or role that name such parts of a page.
FURNITURE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs
sidebar aside footer contentinfo masthead topbar complementary cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe
signup login search share sharing social related recommended pagination pager comment comments disqus respond replies
""".split())
# Beside these, such a word describes the layout around it, as in "has-sidebar".
LAYOUT_NAMES = frozenset("has with no without layout".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
_PARAGRAPH = frozenset({"p"})
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in RAW}


@dataclass(slots=True)
class Block:
    """A block's text, the share of it in links, its place in block-level tags, and the article around it (0: none).

    Text in page furniture leaves a block without text behind.
    """

    text: str
    links: float
    place: int
    body: int


def names_furniture(attributes: str) -> bool:
    """Whether a class, id or role in a tag's attributes names a part of the page beside its main text."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if words & FURNITURE_NAMES and not words & LAYOUT_NAMES:
                return True
    return False


class Page:
    """Reads a page's tags in order and collects its blocks."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.edges: list[list[int]] = [[0]]  # first and last place of the page and of each article
        self.place = 0
        self._open_tags: list[tuple[str, bool, int]] = [("", False, 0)]  # name, whether furniture, article
        self._counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._skipped = False
        self._link_depth: int | None = None
        self._read(html)
        self._end_block()
        self.place += sum(name in BLOCKS for name, *_ in self._open_tags) + 1
        for edge in self.edges:
            if len(edge) == 1:
                edge.append(self.place)

    def _read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            start = html.find("<", at)
            if start < 0:
                start = size
            self._text(html[at:start])
            at = start
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else size
            elif tag := _TAG.match(html, start) or _LOOSE_TAG.match(html, start):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._close(name)
                elif name in RAW:
                    end = _RAW_END[name].search(html, at)
                    at = end.start() if end else size
                else:
                    self._open(name, tag[3])
            elif html.startswith(("<!", "<?", "</"), start):
                end = html.find(">", start)
                at = end + 1 if end >= 0 else size
            elif start < size:
                self._text("<")
                at = start + 1

    def _text(self, text: str) -> None:
        if not text:
            return
        if self._open_tags[-1][1]:
            self._skipped = self._skipped or not text.isspace()
            return
        self._pieces.append(text)
        if self._link_depth is not None:
            self._linked += len(text)

    def _end_block(self) -> None:
        raw = "".join(self._pieces)
        text = " ".join(unescape(raw).split())
        if text or self._skipped:
            self.blocks.append(Block(text, self._linked / max(1, len(raw.strip())), self.place, self._open_tags[-1][2]))
        self._pieces.clear()
        self._linked, self._skipped = 0, False

    def _open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._end_block()
            self.place += 1
            self._cut(_PARAGRAPH)
            if name in ENDS:
                self._cut(*ENDS[name])
        elif name == "br":
            self._text(" ")
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            return
        _, furniture, body = self._open_tags[-1]
        if name == "main":
            furniture = False
        elif name not in ("html", "body") and (name != "article" or body):
            furniture = furniture or name in FURNITURE or names_furniture(attributes)
            # The header of an article holds its title; that of a page does not.
            furniture = furniture or not body and (name == "header" or "header" in attributes.lower())
        if name in BODY and not furniture and not body:
            body = len(self.edges)
            self.edges.append([self.place])
        if name == "a":
            self._link_depth = len(self._open_tags)
        self._open_tags.append((name, furniture, body))
        self._counts[name] += 1

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._end_block()
            self.place += 1
            self._cut(frozenset({name}))
        else:
            self._cut(frozenset({name}), BLOCKS)

    def _cut(self, names: frozenset[str], unless: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``names`` and all within it, if none of ``unless`` lies between."""
        if not any(self._counts[name] for name in names):
            return
        depth = len(self._open_tags) - 1
        while self._open_tags[depth][0] not in names:
            if self._open_tags[depth][0] in unless:
                return
            depth -= 1
        body = self._open_tags[depth][2]
        if body and not self._open_tags[depth - 1][2]:
            self.edges[body].append(self.place)
        self._counts.subtract(name for name, *_ in self._open_tags[depth:])
        del self._open_tags[depth:]
        if self._link_depth is not None and depth <= self._link_depth:
            self._link_depth = None


def first_label(block: Block, stop_words: frozenset[str] = STOP_WORDS) -> bool | None:
    """Whether a block is main text by its own looks; None if it is too short or too odd to tell."""
    if not block.text or block.links >= LINK_SHARE:
        return False
    words = _WORD.findall(block.text.lower())
    if len(words) < FEW_WORDS or sum(word in stop_words for word in words) < STOP_SHARE * len(words):
        return None
    return True


def _last_decided(blocks: list[Block], labels: list[bool | None], edges: list[int]) -> list[tuple[int, bool]]:
    """For each block, how far before it the last decided place lies, and what was decided there."""
    found, place, label, body = [], edges[0], not any(labels), 0
    for block, own in zip(blocks, labels, strict=True):
        if block.body not in (0, body):
            place, label = edges[block.body], True
        body = block.body
        found.append((abs(block.place - place), label))
        if own is not None:
            place, label = block.place, own
    return found


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The main text of a page, its blocks in order between line breaks; empty if it has none.

    Where an ``article`` or ``main`` element holds text, nothing outside such elements is main text.
    """
    page = Page(html)
    labels = [first_label(block, stop_words) for block in page.blocks]
    if any(label is not False and block.body for block, label in zip(page.blocks, labels, strict=True)):
        labels = [label if block.body else False for block, label in zip(page.blocks, labels, strict=True)]
    before = _last_decided(page.blocks, labels, [first for first, _ in page.edges])
    after = _last_decided(page.blocks[::-1], labels[::-1], [last for _, last in page.edges])[::-1]
    kept = []
    for block, label, (back, left), (ahead, right) in zip(page.blocks, labels, before, after, strict=True):
        if label is None:
            label = left if back < ahead else right if ahead < back else left and right
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",),
                  stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """``id_col``, the columns ``keep``, ``text`` (the main text of the page) and ``n_chars`` (its characters).

    The whole page is read; a null page is empty, and a page without main text has the text ''. Rows are
    independent of each other, repeated ones are read each, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_html"):
            texts = [main_text(html, stop_words) for html in texts_of(block, "_html")]
            yield with_columns(block, [id_col, *keep], text=pa.array(texts, pa.string()), n_chars=np.array(list(map(len, texts)), np.int64))

    source = pages.select(id_col, *keep, F.col(html_col).alias("_html"))
    kinds = ", ".join(f"`{name}` {source.schema[name].dataType.simpleString()}" for name in (id_col, *keep))
    return source.mapInArrow(extract, f"{kinds}, text string, n_chars bigint")
