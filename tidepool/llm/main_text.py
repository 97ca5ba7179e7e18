"""Extract the article of web pages: every block of text is labelled by a recurrent network."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.block_labeller import PATHS, WORDS, Block, chances, fit
from tidepool.llm.page_layouts import sample_pages

#: Made-up pages that the network learns from.
LESSONS = 1500
#: Tags that stand within a line; all others part blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What browsers don't show as text, and controls.
UNSEEN = set("script style template title noscript iframe svg object canvas textarea select button audio video".split())
#: Tags that end where the next of their kind, or one that holds it, begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_UNENDED = re.compile("<[a-zA-Z/!?]")
_NAME = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")


def _number(kind: str, name: str, size: int) -> int:
    return zlib.crc32(f"{kind}:{name}".encode("utf-8", "replace")) % size


class _Blocks(HTMLParser):
    """Gathers the blocks of a page in order, each with the names of the tags around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.labels: list[int] = []  # 1 between the marks of a made-up page
        self.marked = self.link = 0
        self.unseen: list[str] = []
        self.open: list[tuple[str, frozenset[int]]] = [("", frozenset())]
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.lower().split()
            self.blocks.append(Block(
                text, tuple(self.open[-1][1]), tuple(zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in words),
                (math.log1p(len(words)) / 4, min(1.0, self.linked / len(text)), float(text[-1] in ".!?。"),
                 float(self.blocks == []), 1.0),
            ))
            self.labels.append(self.marked)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "article-text":
            self.end_block()
            self.marked = 1
        elif self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
        elif tag in UNSEEN:
            self.unseen.append(tag)
        elif tag in INLINE:
            self.link += tag == "a"
        else:
            self.end_block()
            if tag in VOID:
                return
            if tag in OPEN_ENDED and self.open[-1][0] == tag or self.open[-1][0] == "p":
                self.open.pop()
            names = [n.lower() for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v)]
            own = {_number("tag", tag, PATHS), *(_number("name", n, PATHS) for n in names)}
            self.open.append((tag, self.open[-1][1] | own))

    def handle_endtag(self, tag: str) -> None:
        if tag == "article-text":
            self.end_block()
            self.marked = 0
        elif self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.link = max(0, self.link - 1)
        elif tag not in INLINE:
            self.end_block()
            self.link = 0
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break
                if self.open[at][0] not in OPEN_ENDED:
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.link > 0)


def read_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page, and for a made-up page which of them are its article."""
    parser = _Blocks()
    parser.feed(html)
    # As in a browser, a tag or comment that never ends takes the rest of the page.
    if _UNENDED.match(parser.rawdata):
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    return parser.blocks, parser.labels


def fit_labeller(lessons: int = LESSONS) -> dict[str, np.ndarray]:
    """Teach the network on made-up pages; the same weights come out each time."""
    pages, labels = zip(*(read_blocks(html) for html in sample_pages(lessons)))
    return fit(list(pages), list(labels))


def article_texts(pages: list[str], weights: dict[str, np.ndarray]) -> list[str]:
    blocks = [read_blocks(html)[0] for html in pages]
    return [
        " ".join(b.text for b, chance in zip(page, found) if chance >= 0.5)
        for page, found in zip(blocks, chances(blocks, weights))
    ]


def extract_articles(
    pages: DataFrame, html_column: str = "html", text_column: str = "text", batch_bytes: int = 1 << 22
) -> DataFrame:
    """`pages` with the text of each page's article in place of its html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments are left out. Character references are decoded; white space within a block becomes
    one space, and blocks are joined by one space in the order of the page. Null and empty pages,
    and pages without an article, give an empty text. All rows stay, repeated ones too, and so do
    the other columns; one called like `text_column` is replaced.
    """
    weights = pages.sparkSession.sparkContext.broadcast(fit_labeller())

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        found: list[str] = []
        for batch in _by_size(html, batch_bytes):
            found += article_texts(batch, weights.value)
        return pa.array(found, pa.string())

    text = extract(F.coalesce(pages[html_column], F.lit("")))
    kept = [pages[c] for c in pages.columns if c not in (html_column, text_column)]
    return pages.select(*kept, text.alias(text_column))


def _by_size(texts: pa.Array, most: int) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py())
        size += len(batch[-1])
        if size >= most:
            yield batch
            batch, size = [], 0
    yield batch
