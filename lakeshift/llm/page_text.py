"""The main text of web pages, by what the pages of a site have in common.

The pages of each host are merged into a style tree. An element is placed in it
by the way from the root: at each step, the sequence of the parent's child
elements and the place in it, neighbours of one kind counting as one. For each
place the tree tells how much its layout and its texts differ from page to
page, as entropies: near 0 where all pages have the same, 1 where no two do. A
branch of a page in which everything is of low importance is left out.

Markup weighs in, since some menus and adverts change with each page. Elements
that declare another purpose (such as ``nav`` or ``class="ad"``) are of no
importance. Where a page marks its article, only that counts, and the headings
and paragraphs directly in it always stay.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

#: Branches of lower importance are left out.
LEAST_IMPORTANCE = 0.2
#: Pages of a host, and their share, that have a place before its importance counts.
LEAST_PAGES = 10
LEAST_SHARE = 0.01
#: How much an element's importance rests on its children's; more children leave more to the layout.
FROM_CHILDREN = 0.9
#: Places of all hosts' trees that are sent to every executor; beyond, trees and pages are joined by host.
BROADCAST_PLACES = 500_000

#: Elements inside a line of text, and those without an end.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label link mark meta param "
    "q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr html head body".split()
)
SPACED = frozenset(["br", "img", "input"])
#: Elements that hold no part of an article.
OTHER_PURPOSE = frozenset("nav footer aside form menu dialog button select iframe object svg audio video canvas".split())
#: Words in class, id or role that say the same.
OTHER_PURPOSE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
#: What stays if it lies directly in an article.
OWN_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote hgroup header".split())
#: Elements that a new one of the given name ends, besides a paragraph.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead", "tbody"),
}

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(?:[!?][^>]*|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']*(?:"[^"]*"|'[^']*'))*[^>"']*|[^>]*))>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_NUMBER = re.compile(r"\d+")

PLACES = ArrayType(StructType().add("place", "long").add("is_text", "boolean").add("value", "long"))
PAGE = StructType().add("digest", "long").add("places", PLACES)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(100_000)
def _place(parent: int, layout: tuple[str, ...], i: int) -> int:
    return _hash(f"{parent} {layout} {i}")


@lru_cache(100_000)
def _has_other_purpose(names: str) -> bool:
    """Whether one of the names in class, id or role begins or ends with a word that says so.

    ``has-sidebar`` and ``content-with-comments`` are names of what surrounds it.
    """
    for name in names.split():
        words = re.split(r"[-_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if not {"has", "no", "with"} & {*words} and (words[0] in OTHER_PURPOSE_WORDS or words[-1] in OTHER_PURPOSE_WORDS):
            return True
    return False


class Page:
    """The elements of a page, in order, and its blocks of text.

    Element 0 is the page itself. ``blocks`` has pairs of an element and a
    text; elements of another purpose have none.
    """

    def __init__(self, source: str):
        self.parent, self.name, self.dropped, self.in_article = [-1], [""], [False], [False]
        self.blocks: list[tuple[int, str]] = []
        self._read(source)
        self.has_article = any(self.in_article)
        self._place_elements()

    def _read(self, source: str) -> None:
        source = _HIDDEN.sub("", source)
        end = source.rfind(">") + 1
        pieces = _TAG.split(source[:end])
        pieces[-1] += _UNFINISHED.split(source[end:], maxsplit=1)[0]
        stack, is_open, line = [0], Counter(), [pieces[0]]

        def end_block() -> None:
            if not self.dropped[stack[-1]] and (words := markup.unescape("".join(line)).split()):
                self.blocks.append((stack[-1], " ".join(words)))
            line.clear()

        def close() -> None:
            is_open[self.name[stack.pop()].partition(".")[0]] -= 1

        for i in range(1, len(pieces), 4):
            slash, tag, attributes, text = pieces[i : i + 4]
            if tag:
                tag = tag.lower()
                if tag in INLINE:
                    if tag in SPACED:
                        line.append(" ")
                else:
                    end_block()
                    if slash:
                        while is_open[tag]:
                            last = self.name[stack[-1]].partition(".")[0]
                            close()
                            if last == tag:
                                break
                    else:
                        while len(stack) > 1 and self.name[stack[-1]].partition(".")[0] in ("p", *ENDS.get(tag, ())):
                            close()
                        if tag != "hr":
                            self._add(stack[-1], tag, attributes)
                            stack.append(len(self.name) - 1)
                            is_open[tag] += 1
            line.append(text)
        end_block()

    def _add(self, parent: int, tag: str, attributes: str) -> None:
        names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if "=" in attributes else ""
        other = tag in OTHER_PURPOSE or (tag == "header" and not self.in_article[parent])
        self.parent.append(parent)
        self.name.append(f"{tag}.{_NUMBER.sub('0', names)}" if names else tag)
        self.dropped.append(self.dropped[parent] or other or (tag != "main" and bool(names) and _has_other_purpose(names)))
        self.in_article.append((self.in_article[parent] or tag in ARTICLE) and not self.dropped[-1])

    def _place_elements(self) -> None:
        self.layout: list[list[str]] = [[] for _ in self.name]
        position = [0] * len(self.name)
        for e in range(1, len(self.name)):
            if not self.dropped[e]:
                layout = self.layout[self.parent[e]]
                if not layout or layout[-1] != self.name[e]:
                    layout.append(self.name[e])
                position[e] = len(layout) - 1
        layouts = [tuple(layout) for layout in self.layout]
        self.place = [0] * len(self.name)
        for e in range(1, len(self.name)):
            if not self.dropped[e]:
                self.place[e] = _place(self.place[self.parent[e]], layouts[self.parent[e]], position[e])

    def observations(self) -> set[tuple[int, bool, int]]:
        """What the page adds to its site's tree: for each place, one layout and all its texts."""
        layouts: dict[int, set[str]] = {}
        for e, place in enumerate(self.place):
            if not self.dropped[e]:
                layouts.setdefault(place, set()).add(" ".join(self.layout[e]))
        seen = {(place, False, _hash("|".join(sorted(found)))) for place, found in layouts.items()}
        return seen | {(self.place[e], True, _hash(text)) for e, text in self.blocks}

    def text(self, tree: dict[int, tuple[float, float]]) -> str:
        """The blocks that count, two line feeds between them; ``tree`` has the importance of layout and texts by place."""
        count = len(self.name)
        texts = {e for e, _ in self.blocks}
        below, children, low = [0.0] * count, [0] * count, [True] * count
        for e in reversed(range(count)):
            if self.dropped[e] or not (children[e] or e in texts):
                continue  # without text it says nothing about the branch
            layout, content = tree.get(self.place[e], (1.0, 1.0))
            of_children = FROM_CHILDREN ** len(self.layout[e])
            parts = below[e] + (content if e in texts else 0)
            importance = (1 - of_children) * layout + of_children * parts / (children[e] + (e in texts))
            low[e] &= importance < LEAST_IMPORTANCE and not self._is_own_text(e)
            parent = self.parent[e]
            if e:
                below[parent] += importance
                children[parent] += 1
                low[parent] &= low[e]
        for e in range(1, count):
            low[e] |= low[self.parent[e]]
        return "\n\n".join(text for e, text in self.blocks if not low[e] and (self.in_article[e] or not self.has_article))

    def _is_own_text(self, e: int) -> bool:
        tag, parent = self.name[e].partition(".")[0], self.name[self.parent[e]].partition(".")[0]
        return tag in ARTICLE or (parent in ARTICLE and tag in OWN_TEXT)


def _observer():
    def observe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in batches:
            digests, ends, rows = [], [0], []
            for source in sources:
                page = Page(source.as_py() or "")
                digests.append(_hash("\n".join(text for _, text in page.blocks)))
                rows.extend(page.observations())
                ends.append(len(rows))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            fields = list(to_arrow_type(PLACES).value_type)
            values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values).cast(to_arrow_type(PLACES))
            yield pa.StructArray.from_arrays([pa.array(digests, pa.int64()), lists], fields=list(to_arrow_type(PAGE)))

    return F.arrow_udf(observe, PAGE)


def _extractor():
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, trees in batches:
            texts = []
            for source, tree in zip(sources, trees, strict=True):
                places = {p["place"]: (p["layout"], p["content"]) for p in tree.as_py() or ()}
                texts.append(Page(source.as_py() or "").text(places))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def style_trees(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The places of each host's tree that have low importance, by ``host``.

    Pages of a host with equal texts count once. A place counts if
    ``LEAST_PAGES`` pages and ``LEAST_SHARE`` of the host's pages have it; so
    a host has at most 1 / ``LEAST_SHARE`` times as many as its average page.
    """
    observed = pages.select(host_of(F.col(url)).alias("host"), _observer()(F.col(html)).alias("page"))
    distinct = observed.select("host", "page.*").dropDuplicates(["host", "digest"])
    seen = distinct.select("host", F.inline("places")).groupBy("host", "place", "is_text", "value").agg(F.count("*").alias("n"))
    is_text, n = F.col("is_text"), F.col("n")
    places = seen.groupBy("host", "place").agg(
        F.sum(F.when(~is_text, n)).alias("pages"),
        F.sum(F.when(~is_text, n * F.log(n))).alias("same_layout"),
        F.count(F.when(is_text, 1)).alias("texts"),
        F.sum(F.when(is_text, F.log(n))).alias("same_text"),
    ).where(F.col("pages") >= LEAST_PAGES).checkpoint()
    hosts = places.groupBy("host").agg(F.max("pages").alias("host_pages"))
    layout = 1 - F.col("same_layout") / (F.col("pages") * F.log("pages"))
    content = F.when(F.col("texts") > 0, 1 - F.col("same_text") / (F.col("texts") * F.log("pages"))).otherwise(1.0)
    common = places.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    place = F.struct("place", layout.alias("layout"), content.alias("content"))
    low = common.where((layout < LEAST_IMPORTANCE) | (content < LEAST_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list(place).alias("tree"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in page order, with an empty line between them.

    White space within a block becomes one space and character references are
    decoded. A page without main text, or without source, gets an empty text.
    Pages without a host form one site. A column named ``into`` is replaced.
    """
    host, tree = ("_".join([*pages.columns, name]) for name in ("host", "tree"))  # names that no column has
    trees = style_trees(pages, url, html).checkpoint().toDF(host, tree)
    places = trees.agg(F.sum(F.size(F.col(f"`{tree}`")))).first()[0] or 0
    trees = F.broadcast(trees) if places <= BROADCAST_PLACES else trees
    joined = pages.withColumn(host, host_of(F.col(url))).join(trees, host, "left")
    return joined.withColumn(into, _extractor()(F.col(html), F.col(f"`{tree}`"))).drop(host, tree)


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
