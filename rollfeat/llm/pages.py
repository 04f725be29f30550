"""Main text of web pages, by removal of each site's template.

Every element of a page that can hold a part of the template is hashed with all it contains. Spark
counts on how many different pages of its host each subtree stands (copies of one page count once),
and subtrees that recur on ``MANY_PAGES`` or more are deleted, wherever on the page they are. What names
itself as something other than the article, by its tag, role, class or id, goes as well, even where it
occurs once. A single paragraph, heading or list item inside a marked article is never taken for
template, however many pages quote it.

What then remains is the text. Where a page marks its main part or its articles, and these hold most of
what remains, they are the text, all of them, and the remainder around them is dropped.

Only pages whose text holds a recurring subtree are matched with their site's template; the others are
read where they lie.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

MANY_PAGES = 5

#: Elements whose content is not markup and not text to read.
RAW = {"script", "style", "template", "noscript", "textarea", "iframe", "svg", "math", "title", "xmp", "noframes"}
#: Elements that never belong to an article's text.
OTHER = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Blocks of running text.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "tr", "caption", "figcaption", "address"}
#: Blocks that hold others.
CONTAINERS = {"div", "section", "header", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "figure", "details", "summary", "fieldset", "center",
              "nav", "footer", "aside", "form", "menu", "dialog"}
BLOCKS = PROSE | CONTAINERS | {"html", "head", "body", "main", "article", "br", "hr", "option"}
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "area", "base", "col", "embed", "track", "wbr", "param"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "menu", "menubar", "form"}
#: Words in a class or id that name something other than the article.
NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
         "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share",
         "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets"}
#: Words that only say where or in what shape such a thing stands. Any other word makes a name one of its own, such as "menu-card".
SHAPES = {"area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list", "main", "overlay", "page", "panel",
          "posts", "right", "section", "site", "slot", "top", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An element that ends when one of its kind, or for a paragraph any block, begins inside it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_AROUND_PROSE = CONTAINERS | {"article", "main", "td", "th", "li"}

_COMMENT, _TAG, _OTHER_MARKUP = r"<!--.*?(?:-->|\Z)", r"<(/?)([a-zA-Z][^\s/>]*+)", "<[!?/][^>]*+>"
#: The last group is empty where a tag's quotes leave it without an end.
_MARKUP = re.compile(rf"""{_COMMENT}|{_TAG}((?:[^'">]++|"[^"]*+"|'[^']*+')*+)(>?)|{_OTHER_MARKUP}""", re.DOTALL)
_MARKUP_WITHOUT_QUOTES = re.compile(f"{_COMMENT}|{_TAG}([^>]*+)(>)|{_OTHER_MARKUP}", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_other(name: str) -> bool:
    """Whether a class or id as a whole names something other than the article, as "share-bar" does."""
    words = {w.lower() for w in _NAME_WORD.findall(name) if len(w) > 1}
    return not NAMES.isdisjoint(words) and words <= NAMES | SHAPES


def _is_other(tag: str, attributes: str) -> bool:
    """Whether an element names itself as something other than the article."""
    if tag in OTHER:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in ROLES:
            return True
        # The id of a heading is mostly an anchor made from its words.
        if (name == "class" or name == "id" and tag not in HEADINGS) and any(map(_names_other, value.split())):
            return True
    return False


@dataclass(slots=True)
class Element:
    """An element as a span of its page's pieces of text."""

    tag: str
    start: int
    other: bool
    in_article: bool
    in_main: bool
    end: int = 0
    digest: int = 0


class Page:
    """A page's text in pieces, and those of its elements that matter for what is kept, in page order."""

    def __init__(self, source: str):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, Element | None, xxhash.xxh3_64]] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        # Behind the last > there is no tag, only text or an open comment.
        at, last, markup = 0, source.rfind(">") + 1, _MARKUP
        while found := markup.search(source, at, last):
            if found[2] and not found[4]:
                # Quotes that do not pair up: from here on, a tag ends at the next >.
                markup = _MARKUP_WITHOUT_QUOTES
                found = markup.search(source, found.start(), last)
            self._text(source[at:found.start()])
            at, (closing, tag, attributes, _) = found.end(), found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                self.pieces.append(" ")
            if closing:
                self._close({tag})
            else:
                self._start(tag, attributes)
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.IGNORECASE).search(source, at)
                    at = end.start() if end else len(source)
        self._text(source[at:last] + source[max(at, last):].partition("<!--")[0])
        self._close_to(0)
        self._article_marked = any(e.tag == "article" for e in self.elements)

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append(html.unescape(text) if "&" in text else text)
            if self._open:
                self._open[-1][2].update(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            return
        if tag in _ENDS:
            self._close(_ENDS[tag], within=CONTAINERS)
        elif tag in BLOCKS:
            self._close({"p"}, within=_AROUND_PROSE)
        other, element = _is_other(tag, attributes), None
        if other or tag in BLOCKS:
            element = Element(tag, len(self.pieces), other, bool(self._depths["article"]), bool(self._depths["main"]))
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, xxhash.xxh3_64(f"<{tag} {attributes.strip()}>")))

    def _innermost(self, tags: set[str]) -> int:
        """The depth of the innermost open element with one of the tags, or -1."""
        return max((self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=-1)

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost element with one of the tags, unless it lies outside the innermost of ``within``."""
        depth = self._innermost(tags)
        if depth >= 0 and depth >= self._innermost(within):
            self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, content = self._open.pop()
            self._depths[tag].pop()
            if element:
                element.end, element.digest = len(self.pieces), content.intdigest() - (1 << 63)
            if self._open:
                self._open[-1][2].update(content.digest())

    def template_parts(self) -> list[Element]:
        """The elements that can be part of the site's template."""
        return [e for e in self.elements if e.start < e.end and (
            e.tag in CONTAINERS or e.tag == "article"
            or e.tag in PROSE and not (e.in_article if self._article_marked else e.in_main))]

    def _kept(self, template: Set[int] = frozenset()) -> tuple[list[str], list[int]]:
        """The pieces, empty where deleted, and the length of the text before each, outer white space left out."""
        gone = {id(e) for e in self.template_parts() if e.digest in template} if template else ()
        pieces, at = self.pieces.copy(), 0
        for e in self.elements:
            if e.start >= at and (e.other or id(e) in gone):
                pieces[e.start:e.end] = [""] * (e.end - e.start)
                at = e.end
        return pieces, [0, *accumulate(len(piece.strip()) for piece in pieces)]

    def parts_in_text(self) -> set[int]:
        """Hashes of the template parts that hold text not deleted for another reason."""
        _, before = self._kept()
        return {e.digest for e in self.template_parts() if before[e.start] < before[e.end]}

    def text(self, template: Set[int] = frozenset()) -> str:
        """The main text, less the subtrees whose hashes are given."""
        pieces, before = self._kept(template)
        for tag in ("main", "article"):
            spans, at = [], 0
            for e in self.elements:
                if e.tag == tag and e.start >= at:
                    spans.append((e.start, e.end))
                    at = e.end
            if 2 * sum(before[end] - before[start] for start, end in spans) > before[-1]:
                pieces = [piece for start, end in spans for piece in pieces[start:end]]
                break
        return " ".join("".join(pieces).split())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, host, content, part, shown) for each subtree that can be part of the template, once per page."""
    for batch in batches:
        rows, parts, contents, shown = [], [], [], []
        for i, source in enumerate(batch.column(2).to_pylist()):
            page = Page(source or "")
            found = {e.digest for e in page.template_parts()}
            content = xxhash.xxh3_64(page.text()).intdigest() - (1 << 63)
            rows.extend([i] * len(found))
            contents.extend([content] * len(found))
            parts.extend(found)
            inside = page.parts_in_text()
            shown.extend(part in inside for part in found)
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(contents, pa.int64()),
                                          pa.array(parts, pa.int64()), pa.array(shown, pa.bool_())],
                                         ["page", "host", "content", "part", "shown"])


@F.arrow_udf(T.StringType())
def _main_text(sources: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([Page(source or "").text(frozenset(template or ())) for source, template in
                     zip(sources.to_pylist(), templates.to_pylist())], pa.string())


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", text: str = "text") -> DataFrame:
    """The pages, with their main text in column ``text`` instead of ``source``.

    A null page, and one without text, gives an empty string. Pages without a host in their address are
    taken for one site. Repeated rows stay. A column already named ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    keyed = pages.drop(*[text] if text != source else []).select(
        F.struct("*").alias("row"), F.xxhash64(host, F.col(f"`{source}`")).alias("page"), host.alias("host"))
    work = new_run_dir(pages.sparkSession, "page_parts")
    parts = write_parquet(keyed.select("page", "host", F.col("row")[source].alias("html")).mapInArrow(
        _parts, "page long, host string, content long, part long, shown boolean"), f"{work}/parts")
    recurring = (parts.groupBy("host", "part", "content").agg(F.count("*")).groupBy("host", "part").count()
                 .where(F.col("count") >= MANY_PAGES).select("host", "part"))
    templates = write_parquet(
        parts.where("shown").select("page", "host", "part").distinct().join(recurring, ["host", "part"])
        .groupBy("page").agg(F.collect_list("part").alias("template")), f"{work}/templates")
    # A table of at most 2^21 hash prefixes keeps pages without a template part out of the shuffle.
    prefix = F.shiftrightunsigned("page", 43)
    keyed, likely = keyed.withColumn("prefix", prefix), F.broadcast(templates.select(prefix.alias("prefix")).distinct())
    matched = keyed.join(likely, "prefix", "left_semi").join(templates, "page", "left").select("row", "template")
    plain = keyed.join(likely, "prefix", "left_anti").select("row", F.lit(None).cast("array<long>").alias("template"))
    read = plain.union(matched).select("row", _main_text(F.col("row")[source], F.col("template")).alias("text"))
    kept = [c for c in pages.columns if c not in (source, text)]
    return read.select(*[F.col("row")[c].alias(c) for c in kept], F.col("text").alias(text))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages table."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
