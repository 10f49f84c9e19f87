"""Extracts the article of web pages by the ratios of their tag paths.

Every piece of text hangs on a path of tags from the root of the page.  Article text is long
and has punctuation, menus and lists of links have neither, and both repeat their own path.
So text length and punctuation are summed by path, smoothed with the other paths of the same
container and of the same article element, fused, and compared with the page's best.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import text_column

#: Paths below this share of the page's best fused ratio are not content.
THRESHOLD = 0.2
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
_APART = frozenset(
    "aside button canvas datalist dialog footer head iframe map menu nav noscript object script select style svg template "
    "textarea title".split()
)
_CONTAINERS = frozenset("article body div form html main section td".split())
#: What the ratio of a path is multiplied by for each marked element around it.
MARKED = 0.02
#: Words in classes, ids and roles that mark menus, notices, adverts, comments and the like.
_MARKS = re.compile(
    r"(?i)(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"header|masthead|cookies?|consent|notice|alert|newsletter|subscribe|signup|login|search|social|share|sharing|"
    r"related|recommended|comments?|commentlist|discussion|replies|respond|popup|modal|widget|toolbar|pagination|pager|"
    r"contentinfo|complementary|disclaimer|copyright)(?=$|[\s_-])"
)
#: Labels in forms that are no longer than this, in characters, belong to the controls.
LABEL_LENGTH = 80
_HEADING = re.compile("h[1-6]")
#: A tag that the end of the page cuts off.
_UNFINISHED = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_CLOSES = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class _Open:
    """An open element: its tag, path and container as numbers, whether it is set apart, marked elements around it, and its article (0: none)."""

    tag: str
    path: int
    container: int
    apart: bool
    marks: int
    article: int
    in_form: bool


@dataclass(slots=True)
class _Block:
    """A piece of text between two tags that break lines."""

    at: _Open
    text: str
    linked: int


class _Blocks(HTMLParser):
    """The text blocks of a page that aren't set apart."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, 0, False, 0, 0, False)]
        self.tags: Counter[str] = Counter()  # of the open elements
        self.paths: dict[tuple[int, str], int] = {}  # a path is its parent's number and its last label
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.links = self.linked = self.articles = 0

    def inline(self, tag: str) -> bool:
        return tag in _INLINE and not (tag == "label" and self.open[-1].in_form)

    def flush(self, before_control: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        at = self.open[-1]
        if text and not (at.apart or (len(text) <= LABEL_LENGTH and (before_control or at.tag in ("label", "legend")))):
            self.blocks.append(_Block(at, text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, since: int) -> None:
        self.tags.subtract(x.tag for x in self.open[since:])
        del self.open[since:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if self.inline(tag):
            return
        if tag in ("input", "select", "textarea") and self.open[-1].in_form and (dict(attrs).get("type") or "").lower() != "hidden":
            self.flush(before_control=True)
        if tag in _EMPTY:
            self.parts.append(" ")
            return
        self.flush()
        implied = _CLOSES.get(tag, frozenset())
        for i in range(len(self.open) - 1, 0, -1) if any(self.tags[t] > 0 for t in implied) else ():
            if self.open[i].tag in implied:
                self.leave(i)
                break
            if self.open[i].tag in _CONTAINERS or self.open[i].tag in ("ul", "ol", "table"):
                break
        above, given = self.open[-1], dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        marked = tag not in ("html", "body", "main") and (bool(_MARKS.search(names)) or (tag == "header" and not above.article))
        label = f"{tag}.{names.split()[0]}" if names.split() else tag
        path = self.paths.setdefault((above.path, label), len(self.paths) + 1)
        article = tag in ("article", "main")
        self.articles += article
        self.tags[tag] += 1
        self.open.append(_Open(
            tag, path, path if tag in _CONTAINERS else above.container, above.apart or tag in _APART or "hidden" in given,
            above.marks + marked, self.articles if article else above.article, above.in_form or tag == "form",
        ))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.inline(tag) or tag in _EMPTY:
            return
        self.flush()
        if self.tags[tag] > 0:
            self.leave(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """The article of one page: its blocks in page order, white space made one space, joined by one space."""
    parser = _Blocks()
    parser.feed(_UNFINISHED.sub("", html))
    parser.close()
    parser.flush()
    blocks = parser.blocks
    sums: dict[object, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    around: dict[object, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for b in blocks:
        at, marks = b.at, sum(map(b.text.count, ".,;:!?。，、"))
        for total in (sums[at.path, at.article], around[at.container, at.article], *([around[at.article]] if at.article else [])):
            for i, value in enumerate((1, max(0, len(b.text) - b.linked), marks, len(b.text))):
                total[i] += value
    fused = {}
    for at in {(b.at.path, b.at.article): b.at for b in blocks}.values():
        own = sums[at.path, at.article]
        means = [(size / n, marks / n) for n, size, marks, _ in (own, around[at.container, at.article], *([around[at.article]] if at.article else []))]
        length, punctuation = map(sum, zip(*means))
        # what is all links is a list of them, whatever stands around it
        fused[at.path, at.article] = (length * (1 + punctuation)) ** 0.5 * own[1] / own[3] * MARKED**at.marks
    least = threshold * max(fused.values(), default=0)
    kept = [fused[b.at.path, b.at.article] >= least for b in blocks]
    for i in range(len(blocks) - 2, -1, -1):  # a heading may be a link or in a marked part; it stays with the text below it
        if _HEADING.fullmatch(blocks[i].at.tag) and blocks[i].at.article == blocks[i + 1].at.article and blocks[i].at.marks <= blocks[i + 1].at.marks + (blocks[i].at.article > 0):
            kept[i] = kept[i] or kept[i + 1]
    return " ".join(b.text for b, stays in zip(blocks, kept) if stays)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Replaces the markup of every page by its main text, in column ``into``.

    Null, empty and textless pages give an empty text; broken markup is read as far as it goes.
    Repeated rows each keep their row.  No row leaves its partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = [main_text(page) for page in text_column(batch, html).to_pylist()]
            yield batch.drop_columns([html]).append_column(into, pa.array(texts, pa.string()))

    kept = pages.drop(html).schema.simpleString()[7:-1]
    return pages.mapInArrow(run, f"{kept},{into}:string" if kept else f"{into}:string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
