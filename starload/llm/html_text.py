"""The main text of web pages, found by rules on their blocks in two passes.

A page is cut into blocks at its block elements. The first pass decides the
clear ones: text in menus, footers, adverts and the like and lists of links
are left out; blocks of some length with enough stop words are prose. The
second pass gives every block left open, such as a heading or a short line,
the label of its nearest decided neighbour in the same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
    aber als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von war wie zu
    au aux avec ce dans du elle en est et il la le les ne ou par pas pour que qui sur un une
    al como con del el ella las los más no para pero por se sin su sus una y
    """.split()
)
PROSE_WORDS = 10
PROSE_DENSITY = 0.15

# Elements that end a block; all others stand inside one.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav object ol option p pre search section select summary svg table tbody td "
    "template tfoot th thead tr ul".split()
)
# Block elements without content of their own, or whose end tag is often left out: they open no part of the page.
_LOOSE = frozenset("caption dd dt hr li option p tbody td tfoot th thead tr".split())
_LEFT_OUT = frozenset("aside button dialog footer form head menu nav object search select svg template".split())
# Words in the class, id or role of an element that is not part of the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_STATE_NAMES = frozenset("has is no not with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LETTERS = re.compile(r"[a-z]+")


@dataclass
class _Part:
    """A part of the page: an article, something left out, or the rest. ``words`` counts its prose."""

    article: bool = False
    left_out: bool = False
    words: int = 0


@dataclass
class _Block:
    part: _Part
    listed: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    keep: bool | None = None


def _named_left_out(attributes: str) -> bool:
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = _LETTERS.findall(name)
            if words and words[0] not in _STATE_NAMES and not _LEFT_OUT_NAMES.isdisjoint(words):
                return True
    return False


def _part_inside(outer: _Part, name: str, attributes: str) -> _Part:
    """The part of the page that an element with content opens, or goes on with."""
    if outer.left_out:
        return outer
    # The header of an article holds its title; other headers belong to the page.
    named = name not in ("html", "body", "main") and attributes and _named_left_out(attributes)
    if name in _LEFT_OUT or named or (name == "header" and not outer.article):
        return _Part(left_out=True)
    return _Part(article=True) if name in ("article", "main") else outer


def _blocks(html: str) -> list[_Block]:
    """The blocks with text, in page order."""
    page = _Part()
    open_elements: list[tuple[str, _Part]] = []
    opened: Counter[str] = Counter()
    found, block, links, at = [], _Block(page, False), 0, 0

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            if links:
                block.linked += len(text)

    for tag in _MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            links = 0 if tag["end"] else 1
        elif name == "br":
            block.pieces.append(" ")
        elif name in _BLOCKS:
            if name not in _LOOSE:
                if not tag["end"]:
                    outer = open_elements[-1][1] if open_elements else page
                    if name == "body":  # A head without an end tag ends here.
                        open_elements.clear()
                        opened.clear()
                        outer = page
                    if name != "svg" or not tag["attributes"].endswith("/"):
                        open_elements.append((name, _part_inside(outer, name, tag["attributes"])))
                        opened[name] += 1
                elif opened[name]:
                    ended = None
                    while ended != name:
                        ended = open_elements.pop()[0]
                        opened[ended] -= 1
            found.append(block)
            block = _Block(open_elements[-1][1] if open_elements else page, name == "li" and not tag["end"])
    add(html[at:])
    found.append(block)
    for b in found:
        b.text = " ".join(unescape("".join(b.pieces)).split())
    return [b for b in found if b.text]


def _decide(block: _Block, stop_words: frozenset[str]) -> None:
    """First pass: label a block that its place, links, length or stop words make clear."""
    if block.part.left_out:
        block.keep = False
        return
    words = block.text.lower().split()
    if 2 * block.linked > len(block.text):
        # A line of an article may be one link; a list of links is a menu.
        if block.listed or not block.part.article:
            block.keep = False
    elif len(words) >= PROSE_WORDS and sum(w.strip(".,;:!?\"'()") in stop_words for w in words) >= PROSE_DENSITY * len(words):
        block.keep = True
        block.part.words += len(words)


def _inherit(blocks: list[_Block]) -> None:
    """Second pass, on the blocks of one part: an open block follows its nearest decided neighbour, the next one if two are as near."""
    decided = [i for i, b in enumerate(blocks) if b.keep is not None]
    after = 0
    for i, b in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if b.keep is None and decided:
            near = decided[max(after - 1, 0) : after + 1]
            b.keep = blocks[min(near, key=lambda j: (abs(j - i), -j))].keep if near else None
    labels = [b.keep for b in blocks if b.keep is not None]
    for b in blocks:
        if b.keep is None:
            b.keep = not labels


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The main text of one page: its blocks joined by line ends, white space in them made single."""
    blocks = _blocks(html)
    parts: dict[int, list[_Block]] = {}
    for b in blocks:
        _decide(b, stop_words)
        parts.setdefault(id(b.part), []).append(b)
    for own in parts.values():
        if not own[0].part.left_out:
            _inherit(own)
    kept = [b for b in blocks if b.keep]
    # Beside an article, other text belongs to the page around it, unless most of the prose stands there.
    inside = sum(len(b.text.split()) for b in kept if b.part.article)
    if inside and sum(b.part.words for b in {id(b.part): b for b in kept if not b.part.article}.values()) <= 3 * inside:
        kept = [b for b in kept if b.part.article]
    return "\n".join(b.text for b in kept)


def extract(pages: DataFrame, id: str = "page_id", html: str = "html", keep: tuple[str, ...] = (), stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """One row per page: ``id``, the columns named in ``keep``, and ``text``, its main text.

    A null or empty page, and one with markup only, has the text ``''``. Rows
    may repeat and ids be null; each row is read on its own. An empty table
    gives an empty one. Other columns are ignored, whatever their names.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "", stop_words) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in (id, *keep)]).alias("row"), F.col(f"`{html}`").alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")
