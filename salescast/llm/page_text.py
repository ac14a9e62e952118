"""Main text of web pages without the parts that a site repeats on its pages.

Each page is parsed once into its elements. A hash of every element with all it
contains is counted per host; what recurs under many different titles is the
site's template and is deleted. Counting titles rather than pages spares
articles that a site carries in several copies.

Recurrence says nothing about sites with few pages or menus that change from
page to page, so elements that name their purpose (``nav``, ``footer``,
``class="ad"`` and so on) are left out as well, and a page that marks its
article is reduced to it. Plain paragraphs of a marked article are never taken
for a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.text import in_slices
from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

MANY_TITLES = 5  # different titles under which an element must recur on a host
SPREAD = 32  # tasks that share the pages with one recurring element

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                              "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                   "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())
# Elements and names of classes, ids and roles that are not part of an article.
_APART = frozenset("aside audio button canvas dialog footer form head iframe menu nav noscript object script search select style "
                   "svg template textarea title video".split())
_APART_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices overlay popup "
    "promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
_MAIN = frozenset(("article", "main"))
_MASK = (1 << 64) - 1
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "hash", "apart", "main", "named", "holds_main", "number")

    def __init__(self, tag: str, seal: int, apart: bool, main: bool, named: bool, number: int):
        self.tag, self.hash, self.apart, self.main, self.named, self.number = tag, seal, apart, main, named, number
        self.holds_main = False


class PageReader(HTMLParser):
    """Reads one page into blocks of text, each with the elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.open: list[_Element] = []
        self.blocks: list[tuple[str, tuple[_Element, ...]]] = []
        self.run: list[str] = []
        self.title: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run.clear()
        if text:
            self.blocks.append((text, tuple(self.open)))

    def _close(self, element: _Element) -> None:
        if element.tag not in _INLINE:
            self._end_block()
        while self.open:
            last = self.open.pop()
            if self.open:
                above = self.open[-1]
                above.hash = (above.hash * 0x9E3779B97F4A7C15 + last.hash + 1) & _MASK
                above.holds_main |= last.holds_main or (last.main and not last.apart)
            if last is element:
                break

    def handle_starttag(self, tag, attrs):
        if tag == "br" or (tag in _VOID and tag != "wbr"):
            self.run.append(" ")
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self._end_block()
            closed = _CLOSED_BY_NEXT.get(tag, ())
            for element in reversed(self.open):
                if element.tag in closed or (element.tag == "p" and tag in _CLOSES_PARAGRAPH):
                    self._close(element)
                    break
                if element.tag in _SCOPES:
                    break
        given = {name: value or "" for name, value in attrs}
        role = given.get("role", "").lower()
        names = {x.lower() for x in _NAME.findall(f"{given.get('class', '')} {given.get('id', '')} {role}")} if attrs else frozenset()
        inside = any(e.main for e in self.open)
        main = tag in _MAIN or role == "main" or given.get("itemprop") == "articleBody"
        apart = tag in _APART or "hidden" in given or given.get("aria-hidden") == "true" or (
            tag not in ("html", "body", "main") and not names.isdisjoint(_APART_NAMES)) or (
            not inside and (tag == "header" or "header" in names) and tag not in ("html", "body", "main"))
        element = _Element(tag, xxhash.xxh64_intdigest(f"{tag} {given.get('class')} {given.get('id')}"), apart, main,
                           bool(names), len(self.elements))
        self.elements.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if tag == "br":
            self.run.append(" ")
        for element in reversed(self.open):
            if element.tag == tag:
                self._close(element)
                break
            if tag in _INLINE and element.tag not in _INLINE and element.tag in _SCOPES:
                break

    def handle_data(self, data):
        if self.open:
            last = self.open[-1]
            last.hash = (last.hash * 0x9E3779B97F4A7C15 + xxhash.xxh64_intdigest(data)) & _MASK
            if last.tag == "title":
                self.title.append(data)
            if last.tag in ("script", "style"):
                return
        self.run.append(data)

    def finish(self) -> None:
        self.close()
        self._end_block()
        if self.open:
            self._close(self.open[0])


def read_page(html: str | None) -> tuple[int, list[tuple[str, list[int]]], list[int]]:
    """Hash of the title, the text parts that may belong to the article, and the hashes that tell a template.

    Each part comes with the hashes of the elements around it that a template may hold.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.finish()
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    apart = lambda e: e.apart and not e.holds_main
    shown = left = [(text, around) for text, around in reader.blocks if not any(map(apart, around))]
    for of_main in (lambda e: e.tag == "article", lambda e: e.main):
        marked = [block for block in shown if any(map(of_main, block[1]))]
        if marked:
            shown = marked
            break

    def candidates(around):
        inside = False
        for element in around:
            counted = element.tag not in _INLINE and element.tag not in ("html", "body") and not element.main and not element.holds_main
            if counted and (element.named or not inside):
                yield signed(element.hash)
            inside |= element.main

    parts: list[tuple[list[str], list[int]]] = []
    for text, around in shown:
        hashes = list(candidates(around))
        if parts and parts[-1][1] == hashes:
            parts[-1][0].append(text)
        else:
            parts.append(([text], hashes))
    title = " ".join("".join(reader.title).split()) or max((text for text, _ in shown), key=len, default="")
    recurring = {h for _, around in left for h in candidates(around)}
    return signed(xxhash.xxh64_intdigest(title)), [(" ".join(texts), hashes) for texts, hashes in parts], sorted(recurring)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts_type = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
    for batch in in_slices(batches, "html"):
        read = [read_page(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["html"]).columns, pa.array([title for title, _, _ in read], pa.int64()),
             pa.array([[{"text": text, "around": around} for text, around in parts] for _, parts, _ in read], parts_type),
             pa.array([hashes for _, _, hashes in read], pa.list_(pa.int64()))],
            ["page_id", "url", "row", "host", "title", "parts", "hashes"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` holds the article's blocks in page order, joined by one space, with
    character references decoded and white space inside a block turned into one
    space; it is empty for NULL and empty pages and for those without text.
    Pages without a host in their address are compared with no others. Repeated
    rows are handled one by one; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.nullif(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("row"), host.alias("host"), "html").mapInArrow(
        _read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, row long, host string, title long, "
               "parts array<struct<text: string, around: array<long>>>, hashes array<long>")
    # Elements that name their purpose are gone by now on every page alike, so few are left to count.
    elements = cut_lineage(read.where("host IS NOT NULL").select("row", "host", "title", F.explode("hashes").alias("hash")))
    template = (elements.select("host", "hash", "title").distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("titles"))
                .where(F.col("titles") >= MANY_TITLES)
                .select("host", "hash", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    deleted = (elements.select("row", "host", "hash", F.pmod("row", F.lit(SPREAD)).cast("int").alias("part"))
               .join(template, ["host", "hash", "part"]).groupBy("row").agg(F.collect_set("hash").alias("deleted")))
    kept = F.filter("parts", lambda part: ~F.arrays_overlap(part["around"], F.coalesce("deleted", F.array().cast("array<bigint>"))))
    return read.drop("hashes").join(deleted, "row", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda part: part["text"]), " ").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = main_texts(scan_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
