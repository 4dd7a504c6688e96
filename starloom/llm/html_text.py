"""Main text of web pages, found where the pages of a host agree that it stands.

The markup of one page may mislead: a long comment or a list of links can look
like the article. Pages of one host share a template, though. Every page first
scores its containers by the text they hold outside links and names the best
one by its path of tags and classes, without numbers and positions. The hosts'
pages vote on these paths in Spark, and each page's text is then taken from the
path that won on its host. A page without that path keeps its own best one.

Names such as comments or sidebar rule an element out, but templates also give
them to wrappers around the article. An element that holds most of a page's
text therefore stays, unless it is plainly named as something beside the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import work_area
from starloom.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")

#: Elements without an end tag, and elements whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements within a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that may hold a page's main text.
CONTAINERS = frozenset("article main section div td body".split())
#: Elements that are never part of it, and words in a class, id or role that say the same of an element without most of the text.
DROPPED = frozenset(
    "nav footer aside script style noscript template head title button select option textarea iframe object svg canvas "
    "audio video dialog menu noembed noframes xmp".split()
)
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|aside|banner|breadcrumbs?|captcha|comments?|complementary|consent|contentinfo|"
    r"cookies?|discussion|disqus|feedback|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|"
    r"popup|promo|recommended|related|replies|reply|respond|responses?|search|share|sharing|side-?bar|signup|social|sponsored|subscribe|toolbar|topbar|"
    r"widget)(?:$|[\s_-])",
    re.I,
)
#: Names that tell what else a page has, or that a page builder gives to all it places.
STATES = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)(?!\S)|elementor-widget(?:-(?:container|wrap))?(?![^\s-]))", re.I
)
#: Words that, beside dropped ones, leave a name's meaning as it is: a comments-area holds comments, a sidebar-layout may hold all.
_PLAIN = frozenset("area articles bar block body box container content form inner item items list main page post posts reader readers section site stories text thread user wrap wrapper".split())
#: Names of a page's own header, where no article is open yet.
PAGE_HEADER_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|global|top|main)[_-]?)?header(?:$|\s)", re.I)
#: An open element of the first kind ends where one of the second begins.
_ENDS = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}


class _Node:
    """An element while the page is read: its path, how much text stands in and outside links below it, and the length of its title.

    ``never``: it can't be part of the main text. ``doubt``: its name or tag speaks against it; ``beside``: plainly so.
    ``begun``: its text begins with a heading of a lower level.
    ``plain`` and ``every`` count its text outside links, without and with what stands in elements plainly beside the article.
    """

    __slots__ = ("tag", "path", "dropped", "first", "own", "linked", "title", "at", "never", "doubt", "beside", "headed", "plain", "every", "begun")

    def __init__(self, tag: str, path: str, dropped: bool, first: int, at: int = 0, never: bool = False, doubt: bool = False, beside: bool = False):
        self.tag, self.path, self.dropped, self.first = tag, path, dropped, first
        self.at, self.never, self.doubt, self.beside = at, never, doubt, beside
        self.own = self.linked = self.title = self.plain = self.every = 0
        self.headed, self.begun = tag == "h1", False


def _plainly_beside(name: str) -> bool:
    """Whether a class, id or role says nothing but that the element is beside the article. A widget can be anything."""
    parts = [p for p in re.split("[_-]+", re.sub("[0-9]+", "", name.lower()).replace("side-bar", "sidebar")) if p and p not in _PLAIN]
    return bool(parts) and all(p != "widget" and DROPPED_NAMES.search(p) for p in parts)


def _step(tag: str, attributes: str, in_page: bool) -> tuple[str, bool, bool]:
    """An element's step in a path (its tag and classes without numbers), whether its names speak against it, and whether plainly so.

    ``in_page``: the element stands directly in the page or in one wrapper, where a header is the page's own.
    """
    if not attributes:
        return tag, False, False
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}
    if not names:
        return tag, False, False
    classes = sorted({re.sub("[0-9]+", "", c) for c in names.get("class", "").split()} - {""})
    # siteFooter counts as site-Footer.
    words = [STATES.sub("", re.sub("(?<=[a-z])(?=[A-Z])", "-", n)) for n in names.values()]
    doubt = any(DROPPED_NAMES.search(n) or (in_page and PAGE_HEADER_NAMES.search(n)) for n in words)
    return ".".join([tag, *classes]), doubt, doubt and any(_plainly_beside(w) for n in words for w in n.split())


class Page:
    """The blocks of a page's text and its containers: for each, the path, the score, and the range of its blocks."""

    def __init__(self, html: str):
        self._read(html, frozenset())
        if held := self._holding_most():
            self._read(html, held)

    def _read(self, html: str, held: frozenset[int]) -> None:
        """Reads the page; elements that start at a position in ``held`` are not ruled out by name or as a form."""
        self._held = held
        self._doubts: list[_Node] = []
        self.blocks: list[str] = []
        self.containers: list[tuple[str, float, int, int]] = []
        self._line: list[str] = []
        self._open = [_Node("", "", False, 0)]
        self._links = 0
        at = 0
        while m := _TOKEN.search(html, at):
            self._text(html[at : m.start()])
            at = m.end()
            if tag := (m[2] or "").lower():
                if m[1]:
                    self._end(tag)
                else:
                    self._start(tag, m[3], m.start())
                    if tag in RAW:
                        end = re.compile(f"</{tag}", re.I).search(html, at)
                        at = end.start() if end else len(html)
        self._text(html[at:])
        while len(self._open) > 1:
            self._close()
        self._break()

    def _holding_most(self) -> frozenset[int]:
        """Where elements start that are ruled out by name or as a form, but hold most of the page's text outside links."""
        page = self._open[0]
        if page.plain:
            return frozenset(n.at for n in self._doubts if not n.beside and 2 * n.plain > page.plain)
        return frozenset(n.at for n in self._doubts if 2 * n.every > page.every)

    def _text(self, text: str) -> None:
        node = self._open[-1]
        if not text or node.never:
            return
        n = len(text) - text.count(" ")
        if not self._links and not text.isspace():
            node.plain += n
            node.every += n
        if not node.dropped:
            self._line.append(text)
            node.own += n
            node.linked += n if self._links else 0

    def _break(self) -> None:
        if self._line:
            block = _SPACE.sub(" ", unescape("".join(self._line))).strip(" ")
            self._line = []
            if block:
                self.blocks.append(block)

    def _start(self, tag: str, attributes: str, at: int) -> None:
        while tag in _ENDS.get(self._open[-1].tag, ()):
            self._close()
        if tag not in INLINE:
            # A block also ends a paragraph around it whose inline elements are still open.
            inner = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag not in INLINE), 0)
            if inner and tag in _ENDS.get(self._open[inner].tag, ()):
                while len(self._open) > inner:
                    self._close()
            self._break()
        elif tag == "br":
            self._line.append(" ")
        if tag in VOID:
            return
        above = self._open[-1]
        # A header inside an article may hold its title; one outside is the page's own.
        in_article = re.search(r"/(article|main)\b", above.path)
        page_header = tag == "header" and not in_article
        around = re.sub(r"^(/html)?(/body[^/]*)?", "", above.path)
        step, doubt, beside = _step(tag, attributes, tag == "div" and not in_article and around.count("/") < 2)
        doubt = tag == "form" or (doubt and tag not in ("html", "body"))
        never = above.never or tag in DROPPED or page_header
        dropped = above.dropped or never or (doubt and at not in self._held)
        path = above.path if tag in INLINE else f"{above.path}/{step}"
        self._open.append(_Node(tag, path, dropped, len(self.blocks), at, never, doubt, doubt and beside))
        self._links += tag == "a"

    def _end(self, tag: str) -> None:
        if tag == "p" and not any(n.tag == "p" for n in self._open):
            return self._break()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                while len(self._open) > i:
                    self._close()
                return
            if tag in INLINE and self._open[i].tag not in INLINE:
                return

    def _close(self) -> None:
        node = self._open.pop()
        if node.tag not in INLINE:
            self._break()
        self._links -= node.tag == "a"
        above = self._open[-1]
        if not node.never:
            # What holds the page's title is not beside the article.
            node.beside = node.beside and not node.headed
            above.headed = above.headed or node.headed
            above.plain += 0 if node.beside else node.plain
            above.every += node.every
            if node.doubt:
                self._doubts.append(node)
        if node.tag == "h1":
            # A title is no less a title for being a link.
            node.title, node.linked = node.own, 0
        elif node.tag in ("h2", "h3") and node.own and not above.own:
            # A container that begins with a lesser heading is whole with all that follows it, too.
            above.begun = True
        share = 0.5 if node.tag == "article" else 0.9
        if node.title and (node.tag == "header" or node.own <= 2 * node.title):
            # Little but the title so far: its text is still to come, beside this element.
            above.title = node.title
        elif node.title or node.begun:
            share = 0.5
        if node.tag in CONTAINERS and not node.dropped:
            self.containers.append((node.path, node.own - 2.0 * node.linked, node.first, len(self.blocks)))
            # What a container holds counts for those around it, but less, so that the innermost one with the whole text wins.
            # An article element and one that begins with the title are whole only with all they hold, and little around them counts.
            above.own += node.own if above.tag == "article" or above.title or above.begun else int(share * node.own)
        else:
            above.own += node.own
        above.linked += node.linked

    def best(self) -> str | None:
        """The path of the container with the highest score; the first of equals."""
        scored = [c for c in self.containers if c[1] > 0]
        return max(scored, key=lambda c: c[1])[0] if scored else None

    def text(self, path: str | None) -> str | None:
        """The blocks of all containers at a path, two line feeds between them; None if the page has no such text."""
        ranges = sorted((first, end) for p, _, first, end in self.containers if p == path)
        taken, at = [], 0
        for first, end in ranges:
            taken += self.blocks[max(at, first) : end]
            at = max(at, end)
        return "\n\n".join(taken) if taken else None


def host_of(url: str) -> Column:
    """The host that a URL names, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``(host, path)``: the container path that most pages of each host name as their best."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [Page(html.as_py()).best() if html.is_valid else None for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select(host_of(url_col).alias("host"), html_col).mapInArrow(vote, "host string, path string")
    counts = votes.where("host is not null and path is not null").groupBy("host", "path").count()
    return counts.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without its HTML and with the main text of each; all other columns pass through.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line feeds. A null or empty page, or
    one without text, gives an empty text. A page whose URL is null or names no
    host uses its own best container. An existing column ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    # Written, the paths have a known size: a small table goes to every task, and only a large one moves pages to their hosts.
    written = f"{work_area(pages.sparkSession, 'host-paths')}/paths"
    host_paths(pages, url_col, html_col).write.parquet(written)
    paths = pages.sparkSession.read.parquet(written).alias("won")
    free = next(name for name in map("path{}".format, count()) if name not in pages.columns)
    joined = pages.alias("page").join(paths, host_of(f"page.`{url_col}`") == F.col("won.host"), "left")
    joined = joined.select(*[F.col(f"page.`{c}`") for c in (*kept, html_col)], F.col("won.path").alias(free))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column(len(kept)), batch.column(len(kept) + 1), strict=True):
                page = Page(html.as_py() or "")
                texts.append(page.text(path.as_py()) or page.text(page.best()) or "")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*kept, text_col])

    fields = [pages.schema[c] for c in kept]
    return joined.mapInArrow(extract, T.StructType([*fields, T.StructField(text_col, T.StringType())]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables, "pages", ["page_id", "url", "html"])
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
