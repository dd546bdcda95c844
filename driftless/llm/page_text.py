"""Extract the main text of web pages by comparing each page with its nearest neighbour on the host.

Pages are sorted by host and URL path, so the page with the most similar URL is the one before or
after. The lines of both are aligned by their longest common subsequence. What both have is the
site's furniture and goes. Two checks against the markup follow, as a comparison alone errs both ways:
lines of an article stay though another page has them too (a copied article, a quotation), and menus,
notices and the like go though they differ from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from html.parser import HTMLParser
from itertools import accumulate, chain
from math import isqrt
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.url_rules import host_and_path

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "svg", "title", "iframe", "object", "canvas", "textarea", "select"}
# Elements and words in class or id attributes that mark what surrounds an article.
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
MAIN = {"article", "main"}
# Elements whose class and id words tell of the page's layout ("right-sidebar"), not of their content.
WHOLE = {"html", "body"} | MAIN
# Elements that do not end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Line(NamedTuple):
    """A block of text: where it stands, and whether the markup puts it in the article (True), in
    the surroundings (False) or nowhere in particular (None)."""

    path: str
    text: str
    main: bool | None


class _Element:
    """An element of a page. ``named`` tells that its class or id words mark surroundings; an article
    further inside can show that they only describe the layout. So ``main``, as in ``Line``, is settled
    once the whole page is read."""

    __slots__ = ("tag", "around", "hidden", "named", "main")

    def __init__(self, tag: str, around: _Element | None, hidden: bool, named: bool):
        self.tag, self.around, self.hidden, self.named = tag, around, hidden, named
        self.main: bool | None = None

    def settle(self) -> None:
        """Needs the element around it to be settled."""
        self.main = self.around.main
        if self.main is not False:
            if self.tag in FURNITURE or self.named or (self.tag == "header" and self.main is None):
                self.main = False
            elif self.tag in MAIN:
                self.main = True


class _Lines(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False, False)]
        self.elements: list[_Element] = []  # all but the first, in order
        self.found: list[tuple[str, str, _Element]] = []
        self.text: list[str] = []
        self.in_article = False  # whether some text of an article was found

    def parse_comment(self, i: int, report: bool = True) -> int:
        for empty in ("<!-->", "<!--->"):
            if self.rawdata.startswith(empty, i):
                return i + len(empty)
        return super().parse_comment(i, report)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)  # as browsers do, whatever the section's name

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append(("/".join(e.tag for e in self.open if e.tag not in INLINE), text, self.open[-1]))
            self.in_article = self.in_article or any(e.tag == "article" for e in self.open)
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        block = next(e.tag for e in reversed(self.open) if e.tag not in INLINE)
        if tag not in INLINE and (block == "p" or block == tag == "li"):
            self.handle_endtag(block)  # a paragraph or item without an end tag
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        named = bool(names & FURNITURE_NAMES)
        # Comments are often article elements too: inside the article, or after it and named as such.
        comment = tag == "article" and self.in_article and (named or any(e.tag == "article" for e in self.open))
        if tag in MAIN and not comment:
            for element in self.open:
                element.named = False
        self.open.append(_Element(tag, self.open[-1], self.open[-1].hidden or tag in HIDDEN, named and tag not in WHOLE))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.text.append(data)


def page_lines(html: str | None) -> list[Line]:
    """The blocks of shown text of a page, in order, character references decoded and white space
    turned into single blanks. Broken markup is read as far as it goes."""
    reader = _Lines()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    for element in reader.elements:
        element.settle()
    return [Line(path, text, element.main) for path, text, element in reader.found]


def shared_lines(a: list, b: list) -> set[int]:
    """The places in ``a`` of a longest common subsequence of both. Each row of the usual table is
    kept as the bits of one number: a 0 where the length grows. Only some rows are held, and those
    between them are worked out again on the way back."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    every = (1 << len(b)) - 1

    def next_row(row: int, x: object) -> int:
        hit = row & places.get(x, 0)
        return (row + hit | row - hit) & every

    step = isqrt(len(a)) + 1
    held = [every]
    for start in range(0, len(a), step):
        held.append(reduce(next_row, a[start : start + step], held[-1]))
    found, i, j, first = set(), len(a), len(b), len(a)
    while i and j:
        if i <= first:
            first = (i - 1) // step * step
            rows = list(accumulate(a[first : first + step], next_row, initial=held[first // step]))
        if rows[i - first] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1 - first] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The page's lines without those it shares with its neighbour, corrected by the markup, joined
    by blank lines."""
    shared = shared_lines([line[:2] for line in lines], [line[:2] for line in neighbour])
    return "\n\n".join(line.text for i, line in enumerate(lines) if line.main or (line.main is None and i not in shared))


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _with_neighbours(pages: Iterable[_Page]) -> Iterator[tuple[_Page, list[Line]]]:
    """Each page with the lines of the page before or after whose path on the same host begins most
    alike, or with none."""

    def likeness(page: _Page, other: _Page | None) -> int:
        return len(commonprefix([page.path, other.path])) if other and other.host == page.host else -1

    before = page = None
    for after in chain(pages, [None]):
        if page:
            nearest = max((before, after), key=lambda other: likeness(page, other))
            yield page, nearest.lines if likeness(page, nearest) >= 0 else []
        before, page = page, after


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row: the main text of ``html`` and its length in
    code points.

    Null or empty html, and pages that are all furniture, have an empty text. A page without another
    on its host is judged by markup alone. Repeated rows stay; other columns are ignored. The sort
    spreads a large host over many tasks; at a task's ends a page has one neighbour to choose from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (_Page(r["page_id"], r["url"], r["host"], r["path"], page_lines(r["html"])) for batch in batches for part in range(0, batch.num_rows, 256) for r in batch.slice(part, 256).to_pylist())
        rows: list[tuple] = []
        for page, neighbour in _with_neighbours(read):
            text = main_text(page.lines, neighbour)
            rows.append((page.page_id, page.url, text, len(text)))
            if len(rows) == 1000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        ids, urls, texts, sizes = zip(*rows)
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()), pa.array(sizes, pa.int64())], ["page_id", "url", "text", "n_chars"])

    host, path = host_and_path(F.col("url"))
    order = ["host", "path", "page_id"]
    placed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path")).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
