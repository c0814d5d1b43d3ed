"""Main text of web pages, found by a vote of the pages of each host.

Every page scores its containers by the running text they hold outside links and
proposes the innermost one with most of it, named by its path of tags and
classes with numbers generalised. The pages of a host vote on these paths, and
each page's text is then taken from its containers on the winning path, along
with the title and lead around them. Boxes beside them are left out, whatever
they are called. Within the article, an element whose class only hints at a menu
or the like is left out if it says the same on most pages of the host, or
little but links.

Pages are read in one pass, in time proportional to their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import texts, with_columns

MARKUP = re.compile(r"<(?:(!--)|(!\[CDATA\[)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
TAG_STOP = re.compile(r"""[>"']""")
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that start a new block of text; all others continue the text around them.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
                   "table tbody td tfoot th thead tr ul".split())
# Elements without text of the page, up to their end tags.
HIDDEN = frozenset("script style textarea title noscript template iframe svg object select xmp noembed noframes".split())
CONTAINERS = frozenset("body main article section div td table center".split())
# Elements whose end tag may be left out, and the starts that close them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}

# Parts of a page that are not its article: surely, by tag or class; or unless they wrap the article.
ASIDE_TAGS = frozenset("nav header footer aside button dialog menu search".split())
ASIDE_NAMES = re.compile(
    r"(?:ads?|advert(?:s|isements?|ising)?|comments?|disqus|replies|cookies?|consent|newsletter|nav|navbar|navigation|breadcrumbs?)"
    r"(?:[-_](?:list|area|section|thread|wrap|wrapper|container|box|block|slot|unit|banner|bar|form|signup|notice|#))*")
HINTS = frozenset("banner complementary contentinfo dialog footer header masthead menu modal notice notices notification popup promo recommended related "
                  "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ASIDE, LIKELY, POSSIBLE = "aside", "likely", "possible"

# Links within these belong to the article, as in a linked title or a list of sources.
ARTICLE_TAGS = frozenset("article main h1".split())
# A container with this share of the running text holds the article.
MOST = 0.6
# Texts that are the same on this share of a host's pages, and on at least this many, belong to the host.
REPEATED_SHARE, REPEATED_PAGES = 0.5, 3
BROADCAST_HOSTS = 100_000


@dataclass
class Element:
    """A container or an element that may be no part of the article, with its range of blocks."""

    tag: str
    path: int
    parent: int
    depth: int
    first: int
    kind: str | None = None
    last: int = -1


@dataclass
class Page:
    """The blocks of text of a page, their lengths outside links, the container of each, and the first-level headings."""

    blocks: list[str] = field(default_factory=list)
    weights: list[int] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    titles: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def aside_kind(tag: str, names: list[str], in_article: bool) -> str | None:
    """Whether an element is no part of the article: surely, likely or possibly, as far as its own tag tells."""
    if tag in ASIDE_TAGS and not (tag == "header" and in_article):
        return ASIDE
    if tag in ("html", "body", "main"):
        return None
    plain = [re.sub(r"\d+", "#", n.lower()) for n in names]
    if any(ASIDE_NAMES.fullmatch(n) for n in plain):
        return ASIDE
    if tag == "form" or any(n in HINTS for n in plain):
        return LIKELY
    return POSSIBLE if any(w.lower() in HINTS for n in names for w in WORD.findall(n)) else None


def step(above: int, tag: str, names: list[str]) -> int:
    """The path of an element: its own tag, classes and id, with numbers generalised, after the path above it."""
    own = ".".join([tag, *sorted({re.sub(r"\d+", "#", n.lower()) for n in names})])
    return xxhash.xxh64_intdigest(own, above) >> 1


class Reader:
    """Splits the source of a page into blocks of text."""

    def __init__(self, source: str):
        self.source = source
        self.page = Page(elements=[Element("", 0, -1, 0, 0)])
        self.open: list[tuple[str, int]] = []  # tags with their element, or -1
        self.tags: Counter[str] = Counter()
        self.within = [0]  # open elements
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False
        self.quotes = True  # until a quote turns out to have no end
        self.unclosed: set[str] = set()

    def tag_end(self, at: int) -> int:
        """Where the tag that goes on at ``at`` ends; -1 if the page ends within it."""
        source, begin = self.source, at
        while self.quotes:
            stop = TAG_STOP.search(source, at)
            if stop and stop[0] == ">":
                return stop.end()
            at = stop.end() if stop else 0
            # A quote opens a value only after an equals sign.
            if stop and source[max(begin, at - 9) : at - 1].rstrip().endswith("="):
                at = source.find(stop[0], at) + 1
            self.quotes = at > 0
        return source.find(">", begin) + 1 or -1

    def hidden_end(self, tag: str, at: int) -> int:
        """Where the element without text that starts before ``at`` ends; ``at`` itself if it is never closed."""
        if tag not in self.unclosed:
            following = re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(self.source, at)
            if following is None:
                self.unclosed.add(tag)
            elif following[1] or tag in ("script", "style", "textarea", "title"):
                return following.end()
        return at

    def add(self, piece: str) -> None:
        if piece:
            self.text.append(piece)
            if self.in_link and not any(self.tags[t] for t in ARTICLE_TAGS):
                self.linked += len(piece)

    def close_block(self) -> None:
        if self.text:
            block = " ".join(html.unescape("".join(self.text)).split())
            if block:
                page = self.page
                if self.tags["h1"]:
                    page.titles.append(len(page.blocks))
                page.blocks.append(block)
                page.weights.append(max(len(block) - self.linked, 0))
                page.owners.append(self.within[-1])
            self.text.clear()
        self.linked = 0

    def pop(self) -> None:
        tag, element = self.open.pop()
        self.tags[tag] -= 1
        if element >= 0:
            self.page.elements[element].last = len(self.page.blocks)
            self.within.pop()

    def start(self, tag: str, attributes: str) -> None:
        self.in_link = False
        while self.open and (self.open[-1][0] == "p" or tag in CLOSED_BY.get(self.open[-1][0], ())):
            self.pop()
        found = ATTRIBUTE.findall(attributes) if "=" in attributes else ()
        names = [n for _, a, b, c in found for n in (a or b or c).split()]
        kind = aside_kind(tag, names, any(self.tags[t] for t in ARTICLE_TAGS))
        element = -1
        if kind or tag in CONTAINERS:
            above = self.page.elements[self.within[-1]]
            element = len(self.page.elements)
            self.page.elements.append(
                Element(tag, step(above.path, tag, names), self.within[-1], above.depth + 1, len(self.page.blocks), kind))
            self.within.append(element)
        self.open.append((tag, element))
        self.tags[tag] += 1

    def read(self) -> Page:
        source, at = self.source, 0
        while match := MARKUP.search(source, at):
            self.add(source[at : match.start()])
            comment, cdata, closing, tag = match.groups()
            at = match.end()
            if cdata:
                continue
            end = source.find("-->", at) + 3 if comment else self.tag_end(at) if tag else source.find(">", at) + 1
            if end <= (2 if comment else 0):
                # Markup that the end of the page cuts short.
                at = len(source)
                break
            attributes, at = source[at:end], end
            tag = (tag or "").lower()
            if tag in HIDDEN:
                if not closing and not attributes.endswith("/>"):
                    at = self.hidden_end(tag, at)
            elif tag in ("br", "hr"):
                self.add(" ")
                if tag == "hr":
                    self.close_block()
            elif tag == "a":
                self.in_link = not closing
            elif tag in BLOCKS:
                self.close_block()
                if not closing:
                    self.start(tag, attributes)
                elif self.tags[tag]:
                    while self.open[-1][0] != tag:
                        self.pop()
                    self.pop()
        self.add(source[at:])
        self.close_block()
        while self.open:
            self.pop()
        self.page.elements[0].last = len(self.page.blocks)
        return self.page


def parse(source: str) -> Page:
    return Reader(source).read()


def outside(size: int, elements: list[Element]) -> list[bool]:
    """For each of ``size`` blocks, whether it lies in none of the elements."""
    steps = [0] * (size + 1)
    for e in elements:
        steps[e.first] += 1
        steps[e.last] -= 1
    return [depth == 0 for depth in accumulate(steps[:size])]


def article_blocks(page: Page, repeated: frozenset[int]) -> list[bool]:
    """For each block, whether it lies outside menus, notices, comments and the like.

    ``repeated`` names the paths whose text most pages of the host share.
    """
    size = len(page.blocks)
    sure = outside(size, [e for e in page.elements if e.kind == ASIDE])
    if not any(w and k for w, k in zip(page.weights, sure)):
        sure = [True] * size
    loose = [0, *accumulate(w * k for w, k in zip(page.weights, sure))]
    letters = [0, *accumulate(map(len, page.blocks))]
    titles = _counts(size, page.titles)

    def is_aside(e: Element) -> bool:
        if titles[e.last] > titles[e.first] or loose[e.last] - loose[e.first] >= MOST * loose[-1] > 0:
            return False
        links = 2 * (loose[e.last] - loose[e.first]) < letters[e.last] - letters[e.first]
        return e.kind == LIKELY or e.path in repeated or links

    soft = outside(size, [e for e in page.elements if e.kind in (LIKELY, POSSIBLE) and is_aside(e)])
    return [a and b for a, b in zip(sure, soft)]


def _counts(size: int, places: list[int]) -> list[int]:
    """How many of ``places`` come before each of 0 to ``size``."""
    marks = [0] * size
    for place in places:
        marks[place] += 1
    return [0, *accumulate(marks)]


def proposal(page: Page, kept: list[bool]) -> int | None:
    """The path of the innermost container with most of the running text; none if all text is in links."""
    before = [0, *accumulate(w * k for w, k in zip(page.weights, kept))]
    if not before[-1]:
        return None
    held: dict[tuple[int, int], int] = {}
    for e in page.elements:
        if e.tag in CONTAINERS or not e.tag:
            held[e.depth, e.path] = held.get((e.depth, e.path), 0) + before[e.last] - before[e.first]
    return max(((depth, weight, path) for (depth, path), weight in held.items() if weight >= MOST * before[-1]))[2]


def main_text(page: Page, winning: int | None, repeated: frozenset[int] = frozenset()) -> str:
    """The blocks of the article: those on the winning path, or on the page's own if it lacks that, and its title and lead."""
    kept = article_blocks(page, repeated)
    before = [0, *accumulate(w * k for w, k in zip(page.weights, kept))]
    on = lambda path: [i for i, e in enumerate(page.elements) if e.path == path and before[e.last] > before[e.first]]
    parts = on(winning) or on(proposal(page, kept))
    if not parts:
        return "\n".join(b for b, k in zip(page.blocks, kept) if k)
    # An article element around the text is the article; what stands directly in the containers around that belongs to it too.
    around: set[int] = set()
    whole: list[Element] = []
    for i in parts:
        chain = []
        while i >= 0 and i not in around:
            chain.append(i)
            i = page.elements[i].parent
        top = max((n for n, j in enumerate(chain) if page.elements[j].tag == "article"), default=0)
        whole += [page.elements[j] for j in chain[: top + 1][-1:]]
        around.update(chain[top + 1 :])
    inside = [not k for k in outside(len(page.blocks), whole)]
    if not any(inside[i] for i in page.titles):
        # The title may have a box of its own.
        around |= {page.owners[i] for i in page.titles if kept[i]}
    titles = set(page.titles)
    direct = lambda n: page.owners[n] in around and (n in titles or 2 * page.weights[n] >= len(page.blocks[n]))
    return "\n".join(b for n, b in enumerate(page.blocks) if kept[n] and (inside[n] or direct(n)))


def host(url: str) -> Column:
    """The host of a url in lower case, without user, port and leading www; empty if there is none."""
    name = F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)
    return name


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """(host, winning, repeated): the path most pages of each host propose, and paths whose text its pages share.

    Ties go to the lesser path. Only elements whose class hints at a menu or the
    like are compared between pages.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            best, hints = [], []
            for page in map(parse, texts(batch, "_html")):
                best.append(proposal(page, article_blocks(page, frozenset())))
                hints.append([{"path": e.path, "said": xxhash.xxh64_intdigest("\n".join(page.blocks[e.first : e.last])) >> 1}
                              for e in page.elements if e.kind == POSSIBLE])
            return [pa.array(best, pa.int64()), pa.array(hints, pa.list_(pa.struct([("path", pa.int64()), ("said", pa.int64())])))]

        return compute

    asked = pages.select(host(url).alias("host"), F.col(source).alias("_html"))
    hint = T.ArrayType(T.StructType([T.StructField("path", T.LongType()), T.StructField("said", T.LongType())]))
    seen = with_columns(asked, start, [T.StructField("path", T.LongType()), T.StructField("hints", hint)], ["host"]).checkpoint()
    votes = seen.filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    winners = votes.groupBy("host").agg(F.min(F.struct((-F.col("votes")).alias("v"), "path"))["path"].alias("winning"))
    texts_said = seen.select("host", F.explode("hints").alias("hint")).groupBy("host", "hint.path", "hint.said").agg(F.count("*").alias("n"))
    shared = (texts_said.groupBy("host", "path").agg(F.sum("n").alias("n"), F.max("n").alias("same"))
              .filter((F.col("same") >= REPEATED_PAGES) & (F.col("same") >= REPEATED_SHARE * F.col("n"))))
    return winners.join(shared.groupBy("host").agg(F.collect_set("path").alias("repeated")), "host", "left")


def extract(pages: DataFrame, url: str = "url", source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Append ``text``, the main text of each page, its blocks joined by line breaks.

    White space within a block becomes one blank. A null or empty page gets the
    empty text; one without running text keeps what is outside menus and the
    like. Pages without a host vote together. A column already named ``text`` is replaced.
    """
    winners = host_paths(pages, url, source).checkpoint()
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() != "text"]
    asked = (pages.select(*kept, host(url).alias("_host"), F.col(source).alias("_html"))
             .join(winners.withColumnRenamed("host", "_winner_of").withColumnsRenamed({"winning": "_winning", "repeated": "_repeated"}),
                   F.col("_host") == F.col("_winner_of"), "left"))

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            winning, repeated = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("_winning", "_repeated"))
            found = [main_text(parse(t), w, frozenset(r or ())) for t, w, r in zip(texts(batch, "_html"), winning, repeated)]
            return [pa.array(found, pa.string())]

        return compute

    return with_columns(asked, start, [T.StructField("text", T.StringType())], kept)
