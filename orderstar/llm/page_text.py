"""Main text of web pages, by a conditional random field over their blocks.

A page is cut into its leaf blocks: the text between the edges of paragraphs,
headings, list items, cells and other block elements. Each block is described
by the elements around it (tag names, words of class, id and role) and by its
text (length, links, punctuation). An element that holds most of the page's
text counts apart, since a form or sidebar layout around the whole page says
nothing about its parts. The field, learned from labelled pages,
tells main text from everything else; since neighbouring blocks mostly belong
together, Viterbi decoding judges all blocks of a page at once.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.chains import learn_field, viterbi
from orderstar.llm.labelled_pages import LABELLED_PAGES
from orderstar.llm.storage import sent

CELLS = 1 << 14
#: Elements whose edges do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text of their own.
SILENT = frozenset("script style head title noscript template iframe object svg canvas audio video select option datalist button textarea".split())
#: An element of the first kind ends an open one of the second kind, unless one of the third kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
END = "<!---->"
NAME_WORDS = re.compile("[a-z]+")


@dataclass(eq=False)
class Element:
    """An element: what it and those around it say about its text, which runs from ``begin`` to ``end``."""

    tag: str
    found: set[str] = field(default_factory=set)
    above: Element | None = None
    begin: int = 0
    end: int | None = None
    cells: frozenset[int] = frozenset()
    silent: bool = False
    linked: bool = False
    kept: bool = False


@dataclass
class Block:
    """A stretch of text with the features of its place."""

    text: str
    cells: list[int]
    place: Element
    kept: bool = False


def cell(feature: str) -> int:
    return zlib.crc32(feature.encode()) % CELLS


class BlockReader(HTMLParser):
    """Reads the blocks of one page; tolerates missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.elements: list[Element] = []
        self.length = 0
        self.depth: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.at = self.open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            targets, limits = ENDS.get(tag, ({"p"}, {"td", "th", "li", "div", "article", "section", "table", "button"}))
            self.end_element(targets, limits)
        if tag in VOID:
            return
        above = self.open[-1]
        found = {f"in {tag}"} if tag not in ("html", "body", "p") else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found |= {f"named {word}" for word in NAME_WORDS.findall(value.lower())}
        kept = above.kept or any(name == "keep" for name, _ in attrs)
        self.depth[tag] += 1
        silent, linked = above.silent or tag in SILENT, above.linked or tag == "a"
        self.open.append(Element(tag, found, above, self.length, silent=silent, linked=linked, kept=kept))
        self.elements.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash of <p/> means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_element({tag}, set() if tag not in INLINE else {"p", "div", "td", "li", "article", "section"})

    def end_element(self, tags: set[str], limits: set[str]) -> None:
        """Closes the innermost open element of ``tags`` and all within it, unless one of ``limits`` is met first."""
        if not any(self.depth[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                for element in self.open[place:]:
                    self.depth[element.tag] -= 1
                    element.end = self.length
                del self.open[place:]
                return
            if self.open[place].tag in limits:
                return

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if here.silent:
            return
        if not self.pieces or self.at.tag in INLINE:
            self.at = here
        self.pieces.append(data)
        self.length += len(data)
        if here.linked:
            self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take marked sections, such as <![if IE]>, for comments."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.describe(text), self.at, self.at.kept))
        self.pieces.clear()
        self.linked = 0

    def describe(self, text: str) -> list[int]:
        words = min(text.count(" ") + 1, 64).bit_length()
        links = round(2 * min(self.linked / len(text), 1))
        ended = text[-1] in ".!?:\"'”»…"
        about = [f"words {words}", f"links {links}", f"ended {ended}", f"long {words > 3} ended {ended} links {links}"]
        about += ["copyright"] if "©" in text else []
        return [*map(cell, about)]

    def finish(self) -> list[Block]:
        """All blocks, each with the features of the elements around it."""
        self.end_block()
        for element in self.elements:
            element.cells = element.above.cells
            if element.found:
                size = (self.length if element.end is None else element.end) - element.begin
                around = "most " if 2 * size > self.length else ""
                element.cells = element.cells.union(cell(around + feature) for feature in element.found)
        for block in self.blocks:
            block.cells += block.place.cells
        return self.blocks


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order."""
    reader = BlockReader()
    # The empty comment ends a tag or comment that the page leaves open; the parser would otherwise try each one up to the end.
    reader.feed((html or "") + END)
    reader.close()
    reader.pieces = [piece.removesuffix(END) for piece in reader.pieces]
    return reader.finish()


@dataclass
class PageModel:
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def choose(self, pages: list[list[Block]]) -> np.ndarray:
        """Whether each block of all pages is main text."""
        blocks = [block for page in pages for block in page]
        if not blocks:
            return np.zeros(0, bool)
        sizes = np.array([len(block.cells) for block in blocks])
        cells = np.concatenate([block.cells for block in blocks])
        scores = np.zeros((len(blocks), 2))
        scores[:, 1] = np.add.reduceat(self.weights[cells], np.cumsum(sizes) - sizes) + self.bias
        return viterbi(scores, np.concatenate([[0], np.cumsum([len(page) for page in pages])]), self.moves) == 1


def learn_pages(labelled: Iterable[str] = LABELLED_PAGES) -> PageModel:
    """The field that tells main text in pages whose main elements carry the attribute ``keep``."""
    pages = [page_blocks(html) for html in labelled]
    blocks = [block for page in pages for block in page]
    sizes = np.array([len(block.cells) for block in blocks])
    cells = np.concatenate([block.cells for block in blocks]).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum([len(page) for page in pages])])
    labels = np.array([block.kept for block in blocks])
    return PageModel(*learn_field(cells, np.cumsum(sizes) - sizes, labels, offsets, CELLS, steps=400, decay=0.02))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html, ...).

    ``text`` joins the main blocks by an empty line; it is empty for NULL html
    and for pages without main text. ``n_chars`` counts its characters.
    """
    shared = sent(pages, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                read = [page_blocks(html.as_py()) for html in part.column(2)]
                chosen = iter(model.choose(read).tolist())
                texts = ["\n\n".join([block.text for block in page if next(chosen)]) for page in read]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"), learn_pages())
