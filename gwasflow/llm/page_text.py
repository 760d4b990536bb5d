"""Main text of web pages, with a site style tree to find page furniture.

The pages of a host are merged into one tree: elements with the same path of
tags and classes are one node.  Every node's importance comes from how much it
varies over the host's pages, in presentation (which child elements follow each
other) and in content (its text), both measured as entropy.  Branches that
look and read the same on page after page (banners, link lists, legal lines)
have a low importance and are removed from each page.

Elements that say what they are (``nav``, ``footer``, ``class="ad"``, scripts,
forms, comments of readers) go in any case.  Where a page marks its article, the
article is the main text, less the branches that read the same in article after
article.  Many pages of a site may rightly carry the same story, so articles with
the same longest block count as one here, and headings always stay.

Names inside an article or main part often speak of its subject (``share-prices``,
``ad-free``).  There an element is furniture only if its whole name says so, and
ids of headings and sections, which are mostly targets of links, don't count.

Classes and ids also describe what an element contains (``has-sidebar``,
``content-with-menu``).  So they never make furniture of the whole page, nor of
what holds its main part or its article.  Articles in comments or teasers are
told from the page's own by being shorter than the text outside furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.sources.tables import load, store

LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.2
DECAY = 0.9  # how fast the weight of presentation grows with the number of styles

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTAINS = re.compile(r"(?<![A-Za-z])(?:has|no|with|without)[-_A-Z]\S*")  # rest of a name that tells what an element has or lacks
_HEADING = re.compile(r"h[1-6]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
FURNITURE_TAGS = frozenset("head nav footer aside form button select menu dialog object".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe sidebar menu nav"
    " navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies related share sharing social masthead pagination contentinfo complementary".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# Parts of names that tell the form of an element, not its subject.
FORM_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content form group icons inner item items left links list middle outer panel posts right section slot"
    " stories thread top unit widget wrap wrapper".split()
)


@dataclass
class _Element:
    tag: str
    path: str
    marks: tuple[int, ...]  # furniture at or above it: 0 by tag, else a number for each element that is it by name only
    area: int  # 2 in an article, 1 in the main part, 0 elsewhere
    first_block: int
    children: list[str] = field(default_factory=list)


class Page:
    """Text blocks of one page, each with its path and area, and its elements.

    The area of furniture is -1.  ``elements`` maps each path to its child tags
    and text, and ``article_paths`` holds those inside articles."""

    def __init__(self, source: str | None):
        self.blocks: list[tuple[str, str, int]] = []
        self.elements: dict[str, tuple[str, str]] = {}
        self.article_paths: set[str] = set()
        self._found: list[tuple[str, str, int, tuple[int, ...]]] = []
        self._parts: list[tuple[int, tuple[int, ...], int, int]] = []  # area, marks and block bounds of articles and main parts
        self._closed: list[tuple[_Element, int]] = []  # elements of the tree and the ends of their blocks
        self._named = 0
        self._open = [_Element("", "", (), 0, 0)]
        self._text: list[str] = []
        source, at = source or "", 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self._text.append(source[at : token.start()])
            at = token.end()
            end, tag, attributes = token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
            if tag and end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text.append(source[at:])
        while len(self._open) > 1:
            self._pop()
        self._flush()
        lifted = self._lifted()
        self.blocks = [(text, path, area if lifted.issuperset(marks) else -1) for text, path, area, marks in self._found]
        for element, last in self._closed:
            inside = element.area == 2
            text = " ".join(b[0] for b in self.blocks[element.first_block : last] if (b[2] == 2) == inside)
            if inside and text:
                self.article_paths.add(element.path)
            elif inside:
                continue
            style, before = self.elements.get(element.path, ("", ""))
            self.elements[element.path] = (f"{style} {' '.join(element.children)}", f"{before} {text}")

    def story(self) -> str:
        """The longest block in an article, by which copies of a story are told."""
        return max((b[0] for b in self.blocks if b[2] == 2), key=len, default="")

    def _lifted(self) -> frozenset[int]:
        """Marks by name that don't count, as they'd hide the page's main part or article."""
        lifted: frozenset[int] = frozenset()
        for area in (1, 2):
            parts = [part for part in self._parts if part[0] == area and part[1] and 0 not in part[1]]
            if not parts:
                continue
            shown = [(b[2], len(b[0])) for b in self._found if lifted.issuperset(b[3])]
            best = max((a for a, _ in shown), default=0)
            if best >= area:
                continue
            sizes = [(-len(set(marks) - lifted), sum(len(b[0]) for b in self._found[first:last] if b[3] == marks), marks) for _, marks, first, last in parts]
            _, size, marks = max((s for s in sizes if s[1]), default=(0, 0, ()))
            if size > sum(n for a, n in shown if a == best):
                lifted |= set(marks)
        return lifted

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._flush()
        if tag in CLOSES_PARAGRAPH:
            self._close("p", CLOSES_PARAGRAPH - {"p"})
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")))
        parent = self._open[-1]
        parent.children.append(tag)
        if tag in VOID or tag in INLINE and "=" not in attributes:
            if tag not in VOID:
                self._open.append(_Element(tag, parent.path, parent.marks, parent.area, len(self._found)))
            return
        named = [(found[0].lower(), next(filter(None, found[1:]), "")) for found in _NAMED.findall(attributes)]
        names = [name for _, name in named]
        area = 2 if tag == "article" else max(parent.area, int(tag == "main" or "main" in names))
        marks = parent.marks
        if tag in FURNITURE_TAGS or tag == "header" and area < 2:
            marks += (0,)
        elif tag not in ("html", "body") and _names_furniture(tag, named, parent.area, area):
            self._named += 1
            marks += (self._named,)
        if marks != parent.marks:
            self._flush()
        label = ".".join([tag, *sorted(w for name in names for w in name.split() if not re.search(r"\d", w))])
        self._open.append(_Element(tag, f"{parent.path}/{label}", marks, area, len(self._found)))

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._flush()
        self._close(tag, frozenset())

    def _close(self, tag: str, barriers: frozenset[str]) -> None:
        """Close the innermost open ``tag`` and all in it, unless a barrier comes first."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._pop()
                return
            if self._open[depth].tag in barriers:
                return

    def _pop(self) -> None:
        element, parent = self._open[-1], self._open[-2]
        if element.marks != parent.marks or element.tag not in INLINE:
            self._flush()
        self._open.pop()
        if element.area > parent.area:
            self._parts.append((element.area, element.marks, element.first_block, len(self._found)))
        if element.tag not in INLINE and not (element.area == 2 and (element.tag == "article" or _HEADING.fullmatch(element.tag))):
            self._closed.append((element, len(self._found)))

    def _flush(self) -> None:
        if self._text:
            element = self._open[-1]
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self._found.append((text, element.path, element.area, element.marks))
            self._text.clear()

    def main_text(self, unimportant: frozenset[str] = frozenset()) -> str:
        """Blocks of the article, or else of the main part or the page, less unimportant branches.

        A page that consists of unimportant branches only (all pages of the site
        are alike) keeps its text."""
        area = max(0, max((b[2] for b in self.blocks), default=0))
        blocks = [b for b in self.blocks if b[2] == area]
        important = [b for b in blocks if not _below(b[1], unimportant)]
        return " ".join(b[0] for b in important or blocks)


def _names_furniture(tag: str, named: list[tuple[str, str]], outer_area: int, area: int) -> bool:
    """Whether class, id or role (pairs of attribute and value) call an element furniture."""
    for attribute, value in named:
        anchor = attribute == "id" and (_HEADING.fullmatch(tag) or tag == "section")
        if not outer_area and not anchor:
            words = {w.lower() for w in _NAME_PART.findall(_CONTAINS.sub("", value))}
            if words & FURNITURE_NAMES or area < 2 and "header" in words:
                return True
            continue
        known = COMMENT_NAMES if anchor else FURNITURE_NAMES
        for name in value.split():
            words = {w.lower() for w in _NAME_PART.findall(name)}
            if words & known and words <= known | FORM_NAMES and not (anchor and tag != "section"):
                return True
    return False


def _below(path: str, branches: frozenset[str]) -> bool:
    while path:
        if path in branches:
            return True
        path = path.rpartition("/")[0]
    return False


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def node_importance(pages: DataFrame) -> DataFrame:
    """``host, path, pages, importance`` (0 to 1) of the nodes of each host's tree.

    ``pages`` has ``host`` and ``html``.  Counts are summed per style and per
    text first, so a host with very many pages is no single task's work.  Nodes
    inside articles count once for each story, however many pages carry it."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, source in zip(batch["host"], batch["html"]):
                page = Page(source)
                story = _digest(page.story())
                rows += [
                    (host, path, kind, _digest(value), path in page.article_paths, story if path in page.article_paths else 0)
                    for path, values in page.elements.items() for kind, value in enumerate(values)
                ]
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "value", "inside", "story"])

    found = pages.select("host", "html").mapInPandas(nodes, "host string, path string, kind int, value long, inside boolean, story long")
    by_story = found.groupBy("host", "path", "kind", "value", "inside", "story").count()
    counts = by_story.groupBy("host", "path", "kind", "value").agg(F.sum(F.when(F.col("inside"), 1).otherwise(F.col("count"))).alias("count"))
    spread = F.sum(F.col("count") * F.log("count"))
    kinds = counts.groupBy("host", "path", "kind").agg(F.sum("count").alias("pages"), F.count("*").alias("values"), spread.alias("spread"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("spread") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    both = kinds.withColumn("entropy", entropy).groupBy("host", "path").agg(
        F.max("pages").alias("pages"), F.max(F.when(F.col("kind") == 0, F.col("values"))).alias("styles"),
        F.max(F.when(F.col("kind") == 0, F.col("entropy"))).alias("style"), F.max(F.when(F.col("kind") == 1, F.col("entropy"))).alias("content"),
    )
    fixed = F.pow(F.lit(DECAY), F.col("styles"))
    return both.select("host", "path", "pages", ((1 - fixed) * F.col("style") + fixed * F.col("content")).alias("importance"))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``.

    Blocks (paragraphs, headings, list items) are joined by one space, blanks
    inside them become one space, and character references are decoded.  A null
    or empty page has an empty text.  The host comes from ``url``; pages without
    one form a site of their own."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    hosted = pages.withColumn("_host", host)
    nodes = node_importance(hosted.select(F.col("_host").alias("host"), "html"))
    dull = nodes.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE) & ~F.col("path").isin("/html", "/html/body"))
    branches = store(dull.groupBy("host").agg(F.collect_list("path").alias("_dull")), "page-branches")

    def main_text(sources: pd.Series, dull: pd.Series) -> pd.Series:
        return pd.Series([Page(s).main_text(frozenset(() if d is None else d)) for s, d in zip(sources, dull)], dtype=object)

    joined = hosted.join(branches.withColumnRenamed("host", "_of"), F.col("_host") == F.col("_of"), "left")
    return joined.withColumn("text", F.pandas_udf(main_text, "string")("html", "_dull")).drop("_host", "_of", "_dull")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(load(spark, data_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
