"""Extract the main text of web pages with a style tree for each site.

The pages of one host are laid over each other: elements that lie at the same path (names and
classes of the elements around them) become one node. A node matters if its content and its
form differ from page to page; menus, notices and footers are the same everywhere. Branches
of low importance are cut from each page.

What differs from page to page can still be no part of the article, such as adverts and
reader comments. These are told by what their elements are called.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.llm.url_rules import split_url
from sheetmend.runtime import lookup_join, materialized

_words = lambda text: frozenset(text.split())

#: Elements that begin and end a block of text.
_BLOCKS = _words("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    summary table caption colgroup tbody td tfoot th thead tr ul""")
#: Elements without an end tag.
_VOID = _words("area base br col embed hr img input link meta param source track wbr")
#: Elements whose content is not markup.
_RAW = _words("script style textarea title noscript iframe noembed noframes xmp")
#: Elements that are never part of an article.
_ASIDE = _words("aside button datalist dialog footer head menu nav noscript object search select svg template audio video canvas map")
#: The same by role.
_ASIDE_ROLES = _words("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar")
#: Words in a class or id that name what readers wrote.
_READERS = _words("comment comments commentlist disqus replies respond")
#: Words in a class or id that name other things beside an article.
_BESIDE = _words("""ad ads adsense advert advertisement advertising advertorial banner breadcrumb breadcrumbs consent cookie
    cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted
    related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""")

# In a tag, a quote only counts after an equals sign.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?)""", re.S)
_NAMES = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_CLEAR, _MAYBE, _NEVER = range(3)


def _names(attributes: str) -> dict[str, str]:
    """Class, id and role of a tag."""
    if "=" not in attributes:
        return {}
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in reversed(list(_NAMES.finditer(attributes)))}


def _standing(name: str, names: dict[str, str], around: int, in_article: bool) -> int:
    """Whether an element is part of an article: clearly, only if it has an article inside, or
    never."""
    words = {w.lower() for w in _WORD.findall(f"{names.get('class', '')} {names.get('id', '')}")} if names else ()
    if name in _ASIDE or names.get("role", "").lower() in _ASIDE_ROLES or not _READERS.isdisjoint(words):
        return _NEVER
    if name in ("article", "main"):
        return _NEVER if around == _NEVER else _CLEAR
    if name in ("html", "body"):
        return around
    if name == "form" or (name == "header" and not in_article) or not _BESIDE.isdisjoint(words):
        return max(around, _MAYBE)
    return around


class _Page:
    """The blocks of text of one page and the elements around them."""

    def __init__(self, source: str) -> None:
        self.blocks: list[str] = []
        self.in_article: list[bool] = []
        #: path, form, first block and last block (exclusive) of each element with text
        self.nodes: list[tuple[int, int, int, int]] = []
        self._text: list[str] = []
        # name, path, standing, whether in an article, first block, forms of the elements inside
        self._open: list[tuple] = [("", 0, _CLEAR, False, 0, [])]
        self._count: Counter = Counter()
        at, end = 0, len(source)
        while at < end:
            tag = _TAG.search(source, at)
            begin = tag.start() if tag else end
            if begin > at and self._open[-1][2] == _CLEAR:
                self._text.append(source[at:begin])
            if tag is None:
                break
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if tag[1]:
                    self._close(name)
                elif name in _RAW:
                    stop = re.compile(f"</{name}(?![^\\s/>])", re.I).search(source, at)
                    at = stop.start() if stop else end
                else:
                    self._begin(name, tag[3])
        self._leave(1)
        self._break()

    def _break(self) -> None:
        """End the current block of text."""
        if self._text:
            text = "".join(self._text)
            if words := (html.unescape(text) if "&" in text else text).split():
                self.blocks.append(" ".join(words))
                self.in_article.append(self._open[-1][3])
            self._text = []

    def _leave(self, depth: int) -> None:
        """Close all elements from this depth on."""
        while len(self._open) > depth:
            name = self._open[-1][0]
            if name in _BLOCKS:
                self._break()
            _, path, _, _, first, forms = self._open.pop()
            self._count[name] -= 1
            if name in _BLOCKS and first < len(self.blocks):
                self.nodes.append((path, xxhash.xxh64_intdigest(",".join(forms)), first, len(self.blocks)))

    def _top_block(self) -> int:
        """The depth of the innermost element that holds blocks."""
        depth = len(self._open) - 1
        while depth and self._open[depth][0] not in _BLOCKS:
            depth -= 1
        return depth

    def _close(self, name: str) -> None:
        if not self._count[name]:
            return
        depth = len(self._open) - 1
        while self._open[depth][0] != name:
            if name not in _BLOCKS and self._open[depth][0] in _BLOCKS:
                return  # it was opened outside this block
            depth -= 1
        self._leave(depth)

    def _begin(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            # these end where the next one begins
            for ended, by in ((("p",), _BLOCKS), (("li",), ("li",)), (("dt", "dd"), ("dt", "dd")), (("option",), ("option", "optgroup")),
                              (("td", "th"), ("td", "th", "tr", "tbody", "tfoot")), (("tr",), ("tr", "tbody", "tfoot"))):
                if name in by and self._open[depth := self._top_block()][0] in ended:
                    self._leave(depth)
            self._break()
        elif name == "br":
            self._text.append(" ")
        if name in _VOID:
            return
        names = _names(attributes)
        _, path, around, in_article, _, forms = self._open[-1]
        form = f"{name}.{' '.join(sorted(names.get('class', '').split()))}"
        if name in _BLOCKS:
            forms.append(form)
            path = xxhash.xxh64_intdigest(f"{path}/{form}")
        standing = _standing(name, names, around, in_article)
        self._open.append((name, path, standing, in_article or (name in ("article", "main") and standing == _CLEAR), len(self.blocks), [] if name in _BLOCKS else forms))
        self._count[name] += 1

    def article(self) -> tuple[list[str], list[tuple[int, int, int, int, int]], int]:
        """The blocks that can be main text, the elements around them (path, form, content,
        first and last block), and a hash of the whole. Where a page marks its article, only
        text in it counts."""
        kept = self.in_article if any(self.in_article) else [True] * len(self.blocks)
        place, content = [0], [0]
        for block, keep in zip(self.blocks, kept):
            place.append(place[-1] + keep)
            content.append((content[-1] * 31 + xxhash.xxh64_intdigest(block)) % (1 << 64) if keep else content[-1])
        blocks = [b for b, keep in zip(self.blocks, kept) if keep]
        inside = lambda i, j: (content[j] - content[i] * pow(31, place[j] - place[i], 1 << 64)) % (1 << 64)
        nodes = {(path, form, inside(i, j), place[i], place[j]) for path, form, i, j in self.nodes if place[i] < place[j]}
        return blocks, sorted(nodes), content[-1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_NODE = "struct<path:bigint,form:bigint,content:bigint,first:int,last:int>"


def _repeated(nodes: DataFrame, least_importance: float, least_pages: int, weight: float) -> DataFrame:
    """Nodes of low importance: ``host, path, content``.

    A content's importance is its share of the surprise that a page's own text would be:
    ``log(pages / pages with it) / log(pages)``. A form's is the entropy of all forms at the
    path over the greatest there could be. ``pages`` counts distinct main texts, so copies of
    one page never make its article look like a template."""
    on = ["host", "path"]
    times = lambda *by: nodes.select(*on, *by, "page").distinct().groupBy(*on, *by).count()
    common = times("content").where(F.col("count") >= least_pages).withColumnRenamed("count", "same")
    forms = times("form").groupBy(*on).agg(F.sum("count").alias("total"), F.sum(F.col("count") * F.log("count")).alias("known"))
    pages = times().withColumnRenamed("count", "pages")
    content = F.log(F.col("pages") / F.col("same"))
    form = F.log("total") - F.col("known") / F.col("total")
    importance = (weight * content + (1 - weight) * form) / F.log("pages")
    return common.join(pages, on).join(forms, on).where(importance < least_importance).select(*on, "content")


def extract_main_text(
    pages: DataFrame, least_importance: float = 0.15, least_pages: int = 10, content_weight: float = 0.9
) -> DataFrame:
    """The main text of each page: its article without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles, markup and reader comments.

    Takes ``page_id`` (any type), ``url`` and ``html``; other columns are ignored. Returns
    ``page_id, url, blocks``: paragraphs, headings, list items and the like in page order, with
    character references decoded and each run of white space made one space.

    An element is cut if its importance among the pages of its host is below
    ``least_importance`` and ``least_pages`` or more distinct pages of the host have it with
    the same text; its content weighs ``content_weight`` and its form the rest. A page without
    such company is judged by its own markup alone.

    A null page and one without text has no blocks; a null URL is a host of its own with all
    others that lack one. Repeated rows are returned each. An empty table gives an empty result.
    """
    def parse(batches):
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                found = [_Page(source or "").article() for source in part.column("html").to_pylist()]
                nodes = [[dict(path=_signed(p), form=_signed(f), content=_signed(c), first=a, last=z) for p, f, c, a, z in own]
                         for _, own, _ in found]
                columns = [part.column(name) for name in ("row", "page_id", "url", "host")]
                kind = pa.struct([("path", pa.int64()), ("form", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([blocks for blocks, _, _ in found], pa.list_(pa.string())), pa.array(nodes, pa.list_(kind)),
                     pa.array([_signed(page) for _, _, page in found], pa.int64())],
                    names=["row", "page_id", "url", "host", "blocks", "nodes", "page"])

    own = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", F.col("url").cast("string"), split_url()[0],
                       F.col("html").cast("string"))
    kinds = T.StructType([*(own.schema[c] for c in ("row", "page_id", "url", "host")), *T._parse_datatype_string(
        f"blocks array<string>, nodes array<{_NODE}>, page bigint").fields])
    held = materialized(own.mapInArrow(parse, kinds))
    nodes = held.select("row", "host", "page", F.inline("nodes"))
    low = materialized(_repeated(nodes, least_importance, least_pages, content_weight))
    cut = lookup_join(nodes, low, ["host", "path", "content"], "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("cut"))
    kept = F.filter("blocks", lambda block, i: ~F.exists("cut", lambda r: (i >= r["first"]) & (i < r["last"])))
    return lookup_join(held, materialized(cut), "row", "left").select(
        "page_id", "url", F.when(F.col("cut").isNull(), F.col("blocks")).otherwise(kept).alias("blocks"))
