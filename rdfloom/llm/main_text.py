"""Main text of web pages by the distribution of text over their lines.

The markup is stripped first: a page becomes a list of lines, one per block of text, with no
scripts, styles, forms or page furniture (menus, headers, footers, sidebars, notices, adverts,
comments by readers). Boxes without any content leave empty lines; nested tags and what was stripped do
not, as they also stand amid an article. A menu of links before the text is parted from it. The lengths of the lines are then summed
over a sliding window. The text surges where a sum rises from nothing and dives where it falls
back to nothing, and the lines between a surge and its dive form one stretch. A stretch counts when its
highest sum reaches a threshold, and the highest one counts when none does. Lower ones between those that
count, or close to one, are its headings and short paragraphs, and count as well.

Names of boxes can mislead, and some pages lie in one form. So when the rest of a page has no stretch that counts, the
longest box that was left out for its name, or as a form, is read after all, unless it is as short as a notice.

What the page marks as its article is parted from the rest and weighs a threshold more, so that short
articles count too. Several marked articles beside a longer text without a mark are cards that point
to other pages, and get no such weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches

WINDOW = 3
THRESHOLD = 86
NOTICE = 5 * THRESHOLD  # a box left out with more text than this may hold the article
FAR = 5  # empty lines that part a short stretch from the text

# Elements that never hold the article's text.
FURNITURE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split()
)
# Words in the class, id or role of an element that mark page furniture.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])"
)
STATE = re.compile(r"(?i)(?:no|has|have|with|without|hide|hides)[_-]")  # begins names that tell what a page has or lacks
# Elements whose end tag may be left out, and what then ends them; lists and tables inside have their own.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
NESTING = frozenset("ul ol dl table menu".split())
# Elements that stand within a line of text; all others end the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset(("td", "th"))  # may be empty within a table of the text
WORD = re.compile(r"\w")


class _Lines(HTMLParser):
    """Collects the lines of a page and which marked article each lies in."""

    def __init__(self, wanted: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted  # places of boxes that are read whatever their names say
        self.boxes: dict[tuple[int, int], int] = {}  # those left out for their names, and how much text they have
        self.box: tuple[int, int] | None = None
        self.nested = 0  # lists and tables open within the furniture
        self.lines: list[tuple[str, int]] = []
        self.line: list[str] = []
        self.skipped: str | None = None  # the furniture element we are in, and how many of its name are open
        self.depth = self.articles = 0
        self.number = 0  # of the outermost marked articles so far
        self.empty = False  # whether the last tag opened a box that has no content yet
        self.linked = False
        self.links: int | None = 0  # lines of nothing but links before the first other text, None after it

    def part(self) -> None:
        """Part what comes from the lines before."""
        self.lines += [("", 0)] * FAR

    def begin_text(self) -> None:
        """Part the text from the menu before it, when there is one."""
        if (self.links or 0) >= WINDOW:
            self.part()
        self.links = None

    def end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            self.lines.append((text, self.number if self.articles else 0))
            if self.links is not None:
                self.links += 1
        self.line = []

    def handle_starttag(self, tag, attrs):
        if self.skipped and tag in ARTICLE and self.skipped not in ARTICLE and not self.articles:
            self.skipped = None  # furniture that was never closed does not hide the article
        if self.skipped and not self.nested:
            if tag in CLOSED_BY.get(self.skipped, ()) or (self.skipped == "p" and tag not in INLINE and tag not in VOID):
                self.skipped = None  # its end tag was left out
        if self.skipped:
            self.depth += tag == self.skipped
            self.nested += tag in NESTING and tag != self.skipped
            return
        if tag not in INLINE:
            self.end_line()
            self.linked = False
            if tag in HEADINGS:
                self.begin_text()
        elif tag == "br":
            self.line.append(" ")
        marks = " ".join(name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split() if not STATE.match(name))
        fixed = (tag in FURNITURE and tag != "form") or (tag == "header" and not self.articles)
        named = tag == "form" or (tag not in VOID and tag not in ("html", "body") and marks and MARKED.search(marks))
        if fixed or (named and self.getpos() not in self.wanted):
            self.skipped, self.depth, self.nested, self.empty = tag, 1, 0, False
            self.box = None if fixed else self.getpos()
            return
        if tag == "a":
            self.linked = any(k == "href" for k, _ in attrs)
        if tag in VOID:
            self.empty = False
        elif tag not in INLINE:
            self.empty = tag not in CELLS
        if tag in ARTICLE:
            if not self.articles:
                self.part()
                self.number += 1
            self.articles += 1

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.skipped:
            self.depth -= tag == self.skipped
            self.nested -= tag in NESTING and tag != self.skipped and self.nested > 0
            if not self.depth:
                self.skipped = None
            return
        if tag == "a":
            self.linked = False
        if tag not in INLINE:
            self.end_line()
            if self.empty and not self.articles:
                self.lines.append(("", 0))
            self.empty = False
        if tag in ARTICLE and self.articles:
            self.articles -= 1
            if not self.articles:
                self.part()

    def handle_data(self, data):
        if self.skipped and self.box and not self.cdata_elem:
            self.boxes[self.box] = self.boxes.get(self.box, 0) + len(data.strip())
        if not self.skipped:
            self.line.append(data)
            if self.empty and not data.isspace():
                self.empty = False
            if self.links is not None and not self.linked and WORD.search(data):
                self.begin_text()


def stretches(lengths: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """``first, end, peak`` of each stretch of lines between a surge and a dive of the window sums."""
    total = np.concatenate(([0], np.cumsum(lengths), np.full(window, lengths.sum())))
    sums = total[window:] - total[:-window]  # of the lines from i on
    full = np.concatenate(([False], sums > 0, [False]))
    turns = np.flatnonzero(full[1:] != full[:-1])
    for surge, dive in zip(turns[::2], turns[1::2]):
        yield int(surge), int(dive), int(sums[surge:dive].max())


def page_lines(html: str, window: int = WINDOW, threshold: int = THRESHOLD) -> list[tuple[str, int]]:
    """The lines of a page without markup, each with the number of its marked article, or 0 outside."""
    wanted: frozenset = frozenset()
    while True:
        parser = _Lines(wanted)
        parser.feed(html)
        parser.close()
        parser.end_line()
        box = max(parser.boxes, key=parser.boxes.get, default=None)
        if box is None or parser.boxes[box] <= NOTICE:
            return parser.lines
        if any(peak >= threshold for *_, peak in stretches(np.array([len(text) for text, _ in parser.lines]), window)):
            return parser.lines
        wanted |= {box}


def main_text(html: str | None, window: int = WINDOW, threshold: int = THRESHOLD) -> str:
    """The main text of one page, one line per block; empty for a page without text."""
    lines = page_lines(html or "", window, threshold)
    found = list(stretches(np.array([len(text) for text, _ in lines]), window))
    article = [max(number for _, number in lines[first:end]) for first, end, _ in found]
    sizes = [sum(len(text) for text, _ in lines[first:end]) for first, end, _ in found]
    plain = max((size for size, number in zip(sizes, article) if not number), default=0)
    cards = len({*article} - {0}) > 1 and plain > sum(size for size, number in zip(sizes, article) if number)
    heights = [peak + threshold * (number > 0 and not cards) for (_, _, peak), number in zip(found, article)]
    least = min(threshold, max(heights, default=0))
    high = [i for i, height in enumerate(heights) if height >= least]
    kept = set(high)
    for group in {article[i] for i in high}:
        same = [i for i in high if article[i] == group]
        kept.update(i for i in range(same[0], same[-1]) if article[i] == group)
    # A stretch begins up to ``window - 1`` lines before its text.
    close = [i for i in range(1, len(found)) if found[i][0] + window - 1 - found[i - 1][1] < FAR]
    for i in close:
        if i - 1 in kept:
            kept.add(i)
    for i in reversed(close):
        if i in kept:
            kept.add(i - 1)
    return "\n".join(text for i in sorted(kept) for text, _ in lines[found[i][0] : found[i][1]] if text)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the column ``html``.

    A null or empty page, or one without text, has an empty text. Repeated rows are treated alike, an
    empty table gives an empty result, and other columns stay; an earlier column ``text`` is replaced.
    """
    others = pages.drop(html, "text")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    rows = pages.select(*[pages[c] for c in others.columns], pages[html].cast("string").alias("text"))
    return map_batches(rows, extracted, rows.schema)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
