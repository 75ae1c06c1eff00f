"""Main text of web pages by removing the template of their site.

A site repeats its template on every page and its articles on one.  Pages are
cut into text blocks; every element that encloses blocks is hashed by its tags and text;
Spark counts, per host, how many different texts each such subtree appears
with; and subtrees that recur on a share of the host's texts are deleted.  Inside
articles that share is much higher, since articles also quote the same passages.
Copies of one page count once, so a text published under several addresses survives.  Elements
whose tag or class already declares them as page furniture go first, and never
reach the count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import text_batches, written
from sample_catalog.llm.urls import host_of
from sample_catalog.session import ship_package

# Elements whose content is never text, or is not markup.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)",
                 re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that hold page furniture wherever they stand.
FURNITURE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "select"))
# Words that mark an element as page furniture, if a name in its class, id or role has no others but layout words.
FURNITURE_WORDS = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"))
LAYOUT_WORDS = frozenset((
    "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "header", "icons", "inner", "item",
    "items", "left", "links", "list", "main", "page", "right", "section", "site", "top", "wrap", "wrapper"))
# Elements without content.
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
# Elements that start and end a block of text.
BLOCKS = frozenset((
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul"))
# Elements that group blocks, the subtrees that are counted.
GROUPS = frozenset(("div", "section", "ul", "ol", "dl", "table", "figure", "details", "header", "blockquote"))
SPACED = frozenset(("br", "td", "th", "img"))
# Elements that may lack an end tag, and the start tags that then end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}}
# Hashes of subtrees are polynomials modulo this prime, so each follows from sums over the page.
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E6F

PARTS_SCHEMA = ("row long, page_id long, url string, blocks array<string>, "
                "groups array<struct<subtree: long, first: int, last: int>>, in_article boolean, content long")


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element declares itself as something other than the page's text.

    An article inside an article is a reader's comment.
    """
    if tag in VOID:
        return False
    if tag in FURNITURE or tag == "header" and not in_article or tag == "article" and in_article:
        return True
    if not attributes or tag in ("body", "html", "main"):
        return False
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if len(word) > 1}
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | LAYOUT_WORDS:
            return True
    return False


class Skipped:
    """The open elements of a section that is left out, to find its end even where end tags are missing."""

    def __init__(self, tag: str):
        self.open = [tag]

    def ends_before(self, tag: str, closing: bool) -> bool:
        """Read the next tag; whether the section had ended before it."""
        if closing:
            if tag in self.open:
                while self.open.pop() != tag:
                    pass
                return False
            return tag in BLOCKS or tag in FURNITURE  # the end of an element around the section
        while self.open and tag in ENDED_BY.get(self.open[-1], ()):
            self.open.pop()
        if self.open and tag not in VOID and (tag in BLOCKS or tag in FURNITURE or tag == self.open[0]):
            self.open.append(tag)
        return not self.open


class Subtrees:
    """Hashes of parts of a page by their tags and text, whatever attributes the tags have."""

    def __init__(self) -> None:
        self.sums, self.powers = [0], [1]

    def add(self, token: str) -> None:
        self.sums.append((self.sums[-1] * BASE + xxhash.xxh64_intdigest(token.encode())) % PRIME)
        self.powers.append(self.powers[-1] * BASE % PRIME)

    def since(self, start: int) -> int:
        return (self.sums[-1] - self.sums[start] * self.powers[len(self.sums) - 1 - start]) % PRIME


def text_blocks(page: str) -> tuple[list[str], list[tuple[int, int, int]], bool]:
    """The text blocks of a page, (hash, first block, end block) of each element that groups some, and
    whether the blocks are those of article elements.

    Only blocks inside article elements count if they hold most of the text of main, or if there is no
    such text beside them; else those inside main; and all where there is neither.
    """
    page = RAW.sub("", page)
    blocks, places, groups, stack, parts = [], [], [], [], []
    subtrees, open_groups = Subtrees(), Counter()
    skipped: Skipped | None = None
    at = article = main = 0

    def end_block() -> None:
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append(text)
                places.append(2 if article else 1 if main else 0)
                subtrees.add(text)
            parts.clear()

    for match in TAG.finditer(page):
        start, stop = match.span()
        closing, tag, attributes = match.groups()
        if skipped is None and start > at:
            parts.append(page[at:start])
        at = stop
        if not tag:
            continue
        tag = tag.lower()
        if skipped:
            missing_end = tag in ("article", "main") and not closing and not is_furniture(tag, attributes, article > 0)
            if not skipped.ends_before(tag, bool(closing)) and not missing_end:
                if not skipped.open:
                    skipped = None
                continue
            skipped = None
        if not closing and not attributes.endswith("/") and is_furniture(tag, attributes, article > 0):
            if tag in BLOCKS or tag in FURNITURE:
                end_block()
            skipped = Skipped(tag)
            continue
        if tag in BLOCKS:
            end_block()
            if tag == "article":
                article = max(0, article + (-1 if closing else 1))
            elif tag == "main":
                main = max(0, main + (-1 if closing else 1))
            elif tag in GROUPS and not closing:
                stack.append((tag, len(subtrees.sums) - 1, len(blocks)))
                open_groups[tag] += 1
            elif tag in GROUPS and open_groups[tag]:
                opened = ""
                while opened != tag:
                    opened, first, block = stack.pop()
                    open_groups[opened] -= 1
                if block < len(blocks):
                    groups.append((subtrees.since(first), block, len(blocks)))
            subtrees.add(f"<{closing}{tag}>")
        elif tag in SPACED:
            parts.append(" ")
    if skipped is None and at < len(page):
        parts.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[at:]))
    end_block()
    amount = [sum(len(text) for text, place in zip(blocks, places) if place == level) for level in range(3)]
    level = 2 if amount[2] > amount[1] else 1 if amount[1] else 0
    if level:
        before = [0, *accumulate(int(place >= level) for place in places)]
        groups = [(subtree, before[first], before[last]) for subtree, first, last in groups if before[first] < before[last]]
        blocks = [text for text, place in zip(blocks, places) if place >= level]
    return blocks, groups, level == 2


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: xxhash.xxh64_intdigest(text.encode()) - (1 << 63)
    row = TaskContext.get().partitionId() << 40
    group = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    for rows, pages in text_batches(batches, "html"):
        found = [text_blocks(page) for page in pages.to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array(range(row, row + len(found)), pa.int64()), rows.column("page_id"), rows.column("url"),
            pa.array([blocks for blocks, _, _ in found], pa.list_(pa.string())),
            pa.array([[{"subtree": subtree, "first": first, "last": last} for subtree, first, last in groups]
                      for _, groups, _ in found], pa.list_(group)),
            pa.array([in_article for _, _, in_article in found], pa.bool_()),
            pa.array([number("\n".join(blocks)) for blocks, _, _ in found], pa.int64())],
            names=["row", "page_id", "url", "blocks", "groups", "in_article", "content"])
        row += len(found)


def main_text(pages: DataFrame, recurs: int = 5, share: float = 0.05, article_share: float = 0.5) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page (``page_id, url, html``).

    The text is its blocks in page order, joined by an empty line, with character
    references decoded and white space inside a block made one space.  Subtrees
    found with at least ``recurs`` different texts of the same host are left out, if
    these are also a ``share`` of all its different texts, or an ``article_share``
    where the page's text stands in article elements.

    A null or empty html, or one without text, gives an empty text.  Pages with
    a null or unusable url belong to no site, so nothing is counted for them.  Repeated rows are returned as often
    as they occur; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").alias("html"))
    parts = written(source.mapInArrow(_parts, PARTS_SCHEMA), "page-parts")
    sited = parts.withColumn("host", host_of(F.col("url"))).filter("host != ''")
    hosts = sited.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    held = sited.select("row", "host", "in_article", "content", F.explode("groups").alias("g"))
    template = (held.select("host", F.col("g.subtree").alias("subtree"), "content").distinct()
                .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("texts"))
                .filter(F.col("texts") >= recurs).join(hosts, "host")
                .filter(F.col("texts") >= share * F.col("host_texts"))
                .select("host", "subtree", (F.col("texts") >= article_share * F.col("host_texts")).alias("everywhere")))
    cut = written(held.select("row", "host", "in_article", F.col("g.subtree").alias("subtree"), "g.first", "g.last")
           .join(template, ["host", "subtree"]).filter(F.col("everywhere") | ~F.col("in_article"))
           .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("cuts")), "template-cuts")
    kept = F.filter("blocks", lambda block, i: ~F.exists(
        "cuts", lambda c: (c["first"] <= i) & (i < c["last"])))
    text = F.array_join(F.when(F.col("cuts").isNull(), F.col("blocks")).otherwise(kept), "\n\n")
    return (parts.join(cut, "row", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
