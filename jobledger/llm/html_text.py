"""The main text of web pages, by text-to-tag ratios over the events of a streaming HTML parser.

The parser's events become lines, one for each block of a page, with the length of their text and the number
of tags around it. Menus, headers, footers, forms, scripts and styles give no lines, nor do elements whose
names speak of sidebars, notices, adverts or comments, unless they hold the articles or most text of the page. The ratio of text to tags is smoothed along the page with
a Gaussian kernel, and lines above a threshold mark the regions (articles, or else containers) that are
content. Every line of such a region counts, so short paragraphs and headings of an article stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobledger.llm.tables import table
from jobledger.llm.words import pieces

SMOOTHING = 1.0
THRESHOLD = 0.25
#: An element with a name of side matter is content if it has this share of the page's text, and so many characters.
MOST_TEXT = 0.75
MUCH_TEXT = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li main ol p pre section summary table tbody td tfoot th thead tr ul html".split())
#: Elements whose end tag may be left out: what a start tag ends, up to the element around them all.
ENDS = {tag: (frozenset(own.split()), frozenset(around.split())) for tags, own, around in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("option optgroup", "option", "select datalist"), ("td th", "td th", "tr table"),
    ("tr", "tr td th", "table tbody thead tfoot"), ("tbody thead tfoot", "tbody thead tfoot tr td th", "table")) for tag in tags.split()}
REGIONS = frozenset("article main body div section td".split())
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|copyright|disqus|dropdown|footer|gdpr"
    r"|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|outbrain|overlay|pagination|paywall|popup|promos?|promoted|recommended|related|replies|respond"
    r"|search|share|sharing|sidebar|signup|social|sponsor(?:ed|s)?|subscribe|taboola|toolbar|widgets?)(?:$|[\s_-])"
)


@lru_cache(maxsize=10_000)
def _marked(names: str) -> bool:
    return bool(MARKS.search(names))


class Lines(HTMLParser):
    """Collects the text, the number of tags and the region of each line of one page.

    Whether an element with a name of side matter is left out is known only at the end of the page, so until then
    each part of a line keeps the numbers of such elements around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[tuple[int, str]] = []
        self._open: list[tuple[str, bool, tuple[int, str], frozenset[int]]] = [("", False, (0, "body"), frozenset())]
        self._parts: list[tuple[str, frozenset[int]]] = []
        self._lines: list[tuple[list[tuple[str, frozenset[int]]], int, tuple[int, str]]] = []
        self._articles: list[frozenset[int]] = []
        self._near = self._number = self._marks = 0

    def _end_line(self) -> None:
        if self._parts:
            self._lines.append((self._parts, self._near, self._open[-1][2]))
            self._parts, self._near = [], 0

    def _side_matter(self) -> set[int]:
        """The marked elements to leave out: not those around all articles, or around any if none is elsewhere."""
        sizes: Counter[int] = Counter()
        total = 0
        for parts, _, _ in self._lines:
            for text, marks in parts:
                n = len(text.strip())
                total += n
                for mark in marks:
                    sizes[mark] += n
        left = {m for m, n in sizes.items() if n < MUCH_TEXT or n < MOST_TEXT * total}
        if self._articles:
            left -= frozenset.intersection(*self._articles)
            if all(left & around for around in self._articles):
                left -= frozenset.union(*self._articles)
        return left

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._near += 1
        if tag == "br":
            self._parts.append((" ", frozenset()))
        if tag in BLOCKS or tag in LEFT_OUT:
            self._end_line()
        if tag in VOID:
            return
        if tag == "p" and self._open[-1][0] == "p":
            self._open.pop()
        elif tag in ENDS:
            own, around = ENDS[tag]
            inner = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] in around), 0)
            first = next((i for i in range(inner + 1, len(self._open)) if self._open[i][0] in own), len(self._open))
            del self._open[first:]
        _, out, region, marks = self._open[-1]
        if not out:
            known = dict(attrs)
            out = tag in LEFT_OUT or (known.get("role") or "").lower() in ROLES or tag == "header" and region[1] not in ("article", "main")
            if tag in ("article", "main"):
                self._articles += [] if out else [marks]
            elif tag not in ("body", "html") and _marked(f"{known.get('class') or ''} {known.get('id') or ''}".lower()):
                self._marks += 1
                marks = marks | {self._marks}
        if tag in REGIONS and region[1] != "article" and (tag == "article" or region[1] != "main"):
            self._number += 1
            region = (self._number, tag)
        self._open.append((tag, out, region, marks))

    def handle_endtag(self, tag: str) -> None:
        self._near += 1
        if tag in BLOCKS or tag in LEFT_OUT or tag == "header":
            self._end_line()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._parts.append((data, self._open[-1][3]))

    def close(self) -> None:
        super().close()
        self._end_line()
        left, near = self._side_matter() if self._marks else set(), 0
        for parts, tags, region in self._lines:
            near += tags
            text = " ".join("".join(t for t, marks in parts if not marks & left).split())
            if text:
                self.texts.append(text)
                self.tags.append(near)
                self.regions.append(region)
                near = 0


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Ratios under a normalised Gaussian kernel of three sigmas to each side."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return full(ratios) / full(np.ones(len(ratios)))


def main_text(html: str | None) -> str:
    """The text of the content regions, blocks in page order joined by one space; empty if there is none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    if not page.texts:
        return ""
    ratios = smoothed(np.array([len(t) / max(1, n) for t, n in zip(page.texts, page.tags)]))
    best: dict[tuple[int, str], float] = {}
    for region, ratio in zip(page.regions, ratios.tolist()):
        best[region] = max(best.get(region, 0.0), ratio)
    marked = {r: x for r, x in best.items() if r[1] in ("article", "main")} or best
    least = THRESHOLD * max(marked.values())
    return " ".join(t for t, r in zip(page.texts, page.regions) if marked.get(r, -1.0) >= least)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html; more columns are ignored): page_id, url, text, n_chars.

    A null or empty page, and one that is boilerplate alone, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the corpus."""
    return extract_pages(table(spark, folder, "pages"))
