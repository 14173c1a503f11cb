"""The main text of web pages, without what a site repeats on all its pages.

Each page is parsed into elements, and every element's subtree gets a hash. Spark counts on how
many pages of a host each subtree occurs; those on at least half of them are the site's template
and are deleted. Menus, adverts and the like that change from page to page go by their element
or by their class and id names. Of what is left, the largest article is the main text, or else
the ``main`` element, or else the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.operators.joins import broadcast_if_small
from readerpulse.session import run_dir

LEAST_PAGES = 5  # of a host that must hold a subtree, so that small hosts have no template

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "legend", "li",
          "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
NOT_TEXT = {"audio", "canvas", "iframe", "map", "noscript", "object", "script", "style", "svg", "template", "title", "video"}
NOT_MAIN = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select", "textarea"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "td", "th", "dt", "dd", "figcaption"}
PARAGRAPH = ("p",)
# An element ends where one of these begins.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "option": ("option",)}
HOLDERS = {"dl", "menu", "ol", "select", "table", "ul"}  # in which new ones may begin
# Words in a class or id that name what surrounds an article.
SURROUNDINGS = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies", "respond",
                "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}


class Element:
    __slots__ = ("tag", "start", "end", "named", "inside", "holds_main", "parts", "chars", "linked", "links", "digest")

    def __init__(self, tag: str, start: int, named: bool, inside: bool):
        self.tag, self.start, self.end, self.named, self.inside = tag, start, start, named, inside
        self.holds_main, self.parts, self.chars, self.linked, self.links, self.digest = False, [], 0, 0, 0, 0


class Page(HTMLParser):
    """``pieces`` of text, with None between blocks, and the elements as ranges of them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self.open = [Element("", 0, False, False)]
        self.elements.append(self.open[0])
        self.depth: Counter[str] = Counter()
        self.silent = 0  # open elements whose content is no text
        self.feed(re.sub(r"<[/!A-Za-z][^<>]*\Z", "", html))  # a tag that was cut off is no text
        self.close()
        while self.open:
            self.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.end_last(PARAGRAPH, {"button", "object", "table"})
            if tag in SIBLINGS:
                self.end_last(SIBLINGS[tag], HOLDERS)
            self.pieces.append(None)
        if tag in VOID:
            return
        named = False
        for name, value in attrs:
            if name in ("class", "id"):
                named |= not SURROUNDINGS.isdisjoint(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value or "").lower()))
            elif name == "role":
                named |= (value or "").lower() in ROLES
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or ""):
                named = True
        element = Element(tag, len(self.pieces), named, self.depth["article"] > 0)
        if tag in ("article", "main"):
            for outer in reversed(self.open):
                if outer.holds_main:
                    break
                outer.holds_main = True
        self.elements.append(element)
        self.open.append(element)
        self.depth[tag] += 1
        self.silent += tag in NOT_TEXT

    def handle_endtag(self, tag: str) -> None:
        self.end_last((tag,), set() if tag in BLOCKS else BLOCKS)
        if tag in BLOCKS:
            self.pieces.append(None)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if not data.isspace():
                self.open[-1].parts.append(data)
                self.open[-1].chars += len(data)

    def end_last(self, tags: tuple[str, ...], limits: set[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``limits`` stands between."""
        if any(map(self.depth.__getitem__, tags)):
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place].tag in tags:
                    while len(self.open) > place:
                        self.end()
                    return
                if self.open[place].tag in limits:
                    return

    def end(self) -> None:
        element = self.open.pop()
        self.depth[element.tag] -= 1
        self.silent -= element.tag in NOT_TEXT
        element.end = len(self.pieces)
        if element.tag == "a":
            element.linked, element.links = element.chars, 1
        if element.parts:
            element.digest = xxhash.xxh64_intdigest("\0".join([element.tag, *element.parts])) >> 1
        element.parts, parts = [], element.parts
        if self.open:
            outer = self.open[-1]
            outer.chars, outer.linked, outer.links = outer.chars + element.chars, outer.linked + element.linked, outer.links + element.links
            if parts:
                outer.parts.append(f"<{element.digest:x}>")

    def subtrees(self) -> set[int]:
        return {e.digest for e in self.elements if e.digest and e.tag in BLOCKS}

    def surrounds(self, element: Element, template: set[int]) -> bool:
        """Whether an element is no part of the article, by its tag, its name, its recurrence or its many links."""
        tag = element.tag
        if element.holds_main or tag in ("", "html", "body", "main"):
            return False
        if tag in NOT_MAIN or tag == "article" and element.inside or tag == "header" and not element.inside:
            return True
        if tag == "article":
            return False
        if element.named or element.digest in template and not (element.inside and tag in TEXT_BLOCKS):
            return True
        return not element.inside and element.links > 2 and 2 * element.linked > element.chars

    def blocks(self, whole: Element | None, gone: bytearray) -> str:
        """The text of an element, or of the page, one line a block."""
        found, block = [], []
        start, end = (whole.start, whole.end) if whole else (0, len(self.pieces))
        for piece, left_out in zip([*self.pieces[start:end], None], [*gone[start:end], 0]):
            if piece is None:
                text = " ".join("".join(block).split())
                found += [text] if text else []
                block = []
            elif not left_out:
                block.append(piece)
        return "\n".join(found)

    def main_text(self, template: set[int]) -> str:
        gone = bytearray(len(self.pieces) + 1)
        for element in self.elements:
            if not gone[element.start] and self.surrounds(element, template):
                gone[element.start:element.end] = b"\1" * (element.end - element.start)
        for tag in ("article", "main"):
            found = [self.blocks(e, gone) for e in self.elements if e.tag == tag and not e.inside and not gone[e.start]]
            if any(found):
                return max(found, key=len)
        # A page that a host has mostly in copies would be all template.
        return self.blocks(None, gone) or (self.main_text(set()) if template else "")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the ``text`` of each page in place of its html, and ``n_chars``, its code points.

    White space within a block becomes one space, and blocks are joined by line feeds. A subtree counts once a
    page. Paragraphs, headings and list items of an article stay even if they recur, as articles quote each other.
    NULL and empty pages have an empty text, and pages without a URL count as one host. Input columns named like
    the results are replaced.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "page-templates")
    pages = pages.drop("text", "n_chars")
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host")

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, page in zip(*(column.to_pylist() for column in batch.columns)):
                found = [0, *Page(page or "").subtrees()]  # 0 counts the pages
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found, pa.int64())], names=["host", "subtree"])

    seen = pages.select(host, F.col(html).cast("string")).mapInArrow(subtrees, "host string, subtree long")
    seen.groupBy("host", "subtree").count().where(F.col("count") >= LEAST_PAGES).write.parquet(folder)
    seen = spark.read.parquet(folder)
    total = seen.where("subtree = 0").select("host", F.col("count").alias("pages"))
    # No more than twice the subtrees of an average page can be on half of the pages.
    template = seen.where("subtree != 0").join(broadcast_if_small(total), "host").where("2 * count >= pages").groupBy("host").agg(
        F.collect_list("subtree").alias("template"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(page or "").main_text(set(template or ())) for page, template in zip(*(c.to_pylist() for c in batch.columns[-2:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[0].flatten(), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                             names=[*kept, "text", "n_chars"])

    kept = [c for c in pages.columns if c != html]
    rows = pages.select(host, F.struct(*kept).alias("row"), F.col(html).cast("string").alias("html"))
    rows = rows.join(broadcast_if_small(template), "host", "left").select("row", "html", "template")
    return rows.mapInArrow(texts, pages.select(*kept).schema.add("text", "string").add("n_chars", "long"))
