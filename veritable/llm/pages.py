"""Extracting the main text of web pages by comparing pages of the same host.

Pages of a host share a template. A page's element tree is aligned with those of a few other pages of
its host by simple tree matching: the largest set of matching elements that keeps order and descent. Text that
stays the same in several of them belongs to the template; slots whose text varies hold content. Elements
that declare themselves as navigation, adverts, comments and the like are left out as well, and where
a page marks its article, only that is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.session import materialize, read_table

#: Elements that never hold article text.
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "textarea", "script", "style", "noscript", "template", "iframe",
            "svg", "canvas", "object", "dialog", "menu", "head", "title", "datalist", "audio", "video"}
#: Elements that flow inside a block of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element that ends where the next of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
#: Words in an element's class, id or role that mark it as something other than the article.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|"
                   r"modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo|promoted|related|replies|"
                   r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names that say what an element holds or lacks, not what it is.
NO_MARKS = re.compile(r"(?:^|[_-])(?:has|have|is|no|with|without)[_-]", re.IGNORECASE)
#: Headers that belong to an article.
ARTICLE_HEADER = re.compile(r"(?:^|\s)(?:article|content|entry|post|story)[_-]+header(?:$|\s)", re.IGNORECASE)
#: Pages of each layout of a host that its pages are compared with; text that is the same in so many of them is the template's.
EXAMPLES, AGREEING = 4, 3
#: The names of classes and ids, which tell the layouts of a host apart.
LAYOUT_NAMES = r"""(?i)\s(?:class|id)\s*=\s*["']?([^"'>]*)"""
#: What deeper elements hold is attached at this depth.
DEEPEST = 150
#: Example pages are sent to every executor up to this many characters in all; beyond it they are joined by host.
SENT_CHARACTERS = 8 << 20


def is_marked(names: str) -> bool:
    """Whether one of the names in a class, id or role marks its element as something other than the article."""
    return any(MARKS.search(name) and not NO_MARKS.search(name) and not ARTICLE_HEADER.search(name) for name in names.split())


class Element:
    """An element of the page; ``parts`` holds child elements and blocks of text in page order."""

    __slots__ = ("tag", "parts", "article", "left_out")

    def __init__(self, tag: str, article: bool = False, left_out: bool = False) -> None:
        self.tag, self.article, self.left_out = tag, article, left_out
        self.parts: list[Element | Block] = []


class Block:
    """A stretch of text between two block elements."""

    __slots__ = ("text",)
    tag, parts = "#text", ()

    def __init__(self, text: str) -> None:
        self.text = text


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however its tags are nested or left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open: list[tuple[str, Element]] = [("#page", self.root)]
        self.words: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.open[-1][1].parts.append(Block(text))
        self.words = []

    def close(self) -> None:
        super().close()
        self.end_block()

    def end_to(self, place: int) -> None:
        """Close the open elements from a place on."""
        if any(tag not in INLINE for tag, _ in self.open[place:]) or any(
                element.left_out and not self.open[at][1].left_out for at, (_, element) in enumerate(self.open[place:], place - 1)):
            self.end_block()
        del self.open[place:]

    def last_open(self, tags: set[str], within: set[str]) -> int:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in tags:
                return place
            if self.open[place][0] in within:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.words.append(" ")
            return
        if tag not in INLINE and (place := self.last_open({"p"}, {"article", "section", "div", "td", "li", "table", "button"})):
            self.end_to(place)
        if tag in {name for names in ENDED_BY.values() for name in names}:
            ended = {name for name, by in ENDED_BY.items() if tag in by}
            if place := self.last_open(ended, {"ul", "ol", "dl", "table", "select"}):
                self.end_to(place)
        parent = self.open[-1][1]
        given = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden", "aria-hidden", "itemprop")}
        article = tag in ("article", "main") or given.get("role") in ("main", "article") or given.get("itemprop") == "articleBody"
        in_article = any(element.article for _, element in self.open)
        marked = not article and tag not in ("html", "body") and any(is_marked(given.get(name, "")) for name in ("class", "id", "role"))
        left_out = (tag in LEFT_OUT or marked or "hidden" in given or given.get("aria-hidden") == "true"
                    or (tag == "header" and not in_article and not ARTICLE_HEADER.search(given.get("class", ""))) or (article and is_marked(given.get("class", ""))))
        if tag in INLINE and not left_out:
            self.open.append((tag, parent))
            return
        self.end_block()
        element = Element(tag, article, left_out or parent.left_out)
        # Deeper down, only elements that decide what is kept have a place of their own.
        if len(self.open) < DEEPEST or (not parent.left_out and (left_out or (article and not in_article))):
            parent.parts.append(element)
            self.open.append((tag, element))
        else:
            self.open.append((tag, parent))

    def handle_endtag(self, tag: str) -> None:
        if place := self.last_open({tag}, {"td", "th"} if tag in INLINE else set()):
            self.end_to(place)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1].left_out:
            self.words.append(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@lru_cache(maxsize=256)
def example(html: str) -> tuple[Element, frozenset[str]]:
    """An example page's tree and the texts of its blocks."""
    page = parse(html)
    return page, frozenset(block.text for block in kept_blocks(page))


def all_texts(page: Element) -> Iterator[str]:
    left: list[Element | Block] = [page]
    while left:
        part = left.pop()
        if part.tag == "#text":
            yield part.text
        left += part.parts


class Matching:
    """Simple tree matching of two pages.

    Parts that match alike share a number: their tags are the same, and so are the texts that both pages have. Any
    other text matches alike, whatever it says. So each pair of numbers is matched once, however long the pages are.
    """

    def __init__(self, page: Element, other: Element) -> None:
        self.common = set(all_texts(page)).intersection(all_texts(other))
        self.numbers: dict[tuple, int] = {("#text", None): 0}
        self.kinds: list[tuple] = [("#text", None)]
        self.of: dict[int, int] = {}
        self.sizes: dict[tuple[int, int], int] = {}
        self.number(page)
        self.number(other)

    def number(self, part: Element | Block) -> int:
        if part.tag == "#text":
            kind = "#text", part.text if part.text in self.common else None
        else:
            kind = part.tag, tuple([self.number(child) for child in part.parts])
        if kind not in self.numbers:
            self.numbers[kind] = len(self.kinds)
            self.kinds.append(kind)
        self.of[id(part)] = self.numbers[kind]
        return self.numbers[kind]

    def size(self, one: int, other: int) -> int:
        """The number of matching nodes of two parts; equal texts count twice."""
        (tag, left), (other_tag, right) = self.kinds[one], self.kinds[other]
        if tag != other_tag:
            return 0
        if tag == "#text":
            return 1 + (one == other != 0)
        if (one, other) not in self.sizes:
            self.sizes[one, other] = 1 + (int(self.rows(left, right)[-1][-1]) if left and right else 0)
        return self.sizes[one, other]

    def rows(self, left: tuple[int, ...], right: tuple[int, ...], first: np.ndarray | None = None, every: int = 0) -> list[np.ndarray]:
        """The sizes of the best match of the first parts of two lists: the first row, each ``every``-th, and the last."""
        distinct = {number: at for at, number in enumerate(dict.fromkeys(right))}
        places = np.array([distinct[number] for number in right])
        sizes = {number: np.array([self.size(number, other) for other in distinct]) for number in set(left)}
        row = np.zeros(len(right) + 1, np.int64) if first is None else first
        kept = [row]
        for at, number in enumerate(left, 1):
            above, row = row, np.zeros(len(right) + 1, np.int64)
            np.maximum(above[1:], above[:-1] + sizes[number][places], out=row[1:])
            np.maximum.accumulate(row, out=row)
            if at == len(left) or (every and at % every == 0):
                kept.append(row)
        return kept

    def pairs(self, one: Element, other: Element) -> list[tuple[Element | Block, Element | Block]]:
        """The children that match. Few rows are held at once: those between two kept ones are made again."""
        left, right = [tuple([self.of[id(part)] for part in x.parts]) for x in (one, other)]
        if not left or not right:
            return []
        every = isqrt(len(left)) + 1
        kept, found, i, j = self.rows(left, right, every=every), [], len(left), len(right)
        while i and j:
            start = (i - 1) // every * every
            rows = self.rows(left[start:i], right, kept[start // every], every=1)
            while i > start and j:
                if rows[i - start][j] == rows[i - start - 1][j]:
                    i -= 1
                elif rows[i - start][j] == rows[i - start][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    found.append((one.parts[i], other.parts[j]))
        return found


def same_text(page: Element, other: Element) -> set[int]:
    """The blocks of a page (by identity) whose text is the same in the slot of another page they align with."""
    matching = Matching(page, other)
    same, left = set(), [(page, other)]
    while left:
        one, two = left.pop()
        if one.tag == "#text":
            if one.text == two.text:
                same.add(id(one))
        else:
            left += matching.pairs(one, two)
    return same


def text_blocks(page: Element) -> tuple[list[Block], list[Block]]:
    """The page's text blocks in order, inside and outside its articles; none that are left out."""
    inside, outside, left = [], [], [(page, False)]
    while left:
        part, in_article = left.pop()
        if part.tag == "#text":
            (inside if in_article else outside).append(part)
        elif not part.left_out:
            left += [(child, in_article or part.article) for child in reversed(part.parts)]
    return inside, outside


def kept_blocks(page: Element) -> list[Block]:
    """The blocks of the page's articles if it has any, else all."""
    inside, outside = text_blocks(page)
    return inside or outside


def main_text(html: str, examples: list[str]) -> str:
    """The main text of a page, given other pages of its host; blocks are joined by line ends.

    An example that shares most of the page's text is a copy of it and says nothing about the template, and one with
    another layout says nothing about text that only this layout has. Text that is the same in ``AGREEING`` examples is the
    template's; where fewer share any text with the page, all of them must agree, unless the page marks its article.
    """
    page = parse(html)
    marked, outside = text_blocks(page)
    blocks = marked or outside
    size, agreeing, telling = sum(len(block.text) for block in blocks), Counter(), 0
    for other, texts in map(example, set(examples) - {html}):
        # Without a text in common there is nothing that an alignment could find the same.
        same = set() if texts.isdisjoint([block.text for block in blocks]) else same_text(page, other)
        if 2 * sum(len(block.text) for block in blocks if id(block) in same) < size:
            agreeing.update(same)
            telling += bool(same)
    needed = AGREEING if marked else max(1, min(AGREEING, telling))
    return "\n".join([block.text for block in blocks if agreeing[id(block)] < needed])


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html"), batch.column("examples"), strict=True)
        texts = [main_text(html.as_py(), examples.as_py() or []) for html, examples in pages]
        yield pa.record_batch([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])


def layout_examples(rows: DataFrame) -> DataFrame:
    """``examples`` for each ``host`` and ``layout`` with several pages, and for each whole host (``layout`` is null)."""
    # The pages with the smallest hashes in as many classes: any two differ, and copies are rare.
    least = (rows.where("host != '' and html != ''").groupBy("host", "layout", F.pmod("hash", F.lit(EXAMPLES)).alias("class"))
             .agg(F.min("hash").alias("hash")))
    least = materialize(least, "page_examples")
    layouts = least.groupBy("host", "layout").agg(F.collect_list("hash").alias("hashes")).where(F.size("hashes") > 1)
    hosts = least.groupBy("host", "class").agg(F.min("hash").alias("hash")).select("host", F.lit(None).cast("long").alias("layout"), "hash")
    wanted = layouts.select("host", "layout", F.explode("hashes").alias("hash")).unionByName(hosts)
    pages = rows.select("host", "hash", "html").join(wanted, ["host", "hash"])
    return (pages.groupBy("host", "layout", "hash").agg(F.min("html").alias("html"))
            .groupBy("host", "layout").agg(F.sort_array(F.collect_list("html")).alias("examples")))


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and the main ``text``.

    Null and empty pages give an empty text. Pages without a host are taken as they are. A layout with few pages is
    compared with examples of its whole host too. ``pages`` is read three times.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"], host.alias("host"),
                        F.coalesce(pages["html"], F.lit("")).alias("html"))
    # Pages with nearly the same names mostly have the same least and greatest hash of a name.
    names = F.transform(F.regexp_extract_all("html", F.lit(LAYOUT_NAMES), F.lit(1)), lambda x: F.xxhash64(F.regexp_replace(x, "[0-9]+", "")))
    rows = rows.withColumn("names", names).withColumns({"layout": F.xxhash64(F.array_min("names"), F.array_max("names")),
                                                        "hash": F.xxhash64("page_id")}).drop("names")
    picked = materialize(layout_examples(rows), "page_examples")
    size = picked.agg(F.sum(F.aggregate("examples", F.lit(0).cast("long"), lambda n, x: n + F.length(x))).alias("n")).first().n or 0
    layouts = picked.where("layout is not null").withColumnRenamed("examples", "alike")
    hosts = picked.where("layout is null").select("host", F.col("examples").alias("others"))
    if size <= SENT_CHARACTERS:
        layouts, hosts = F.broadcast(layouts), F.broadcast(hosts)
    joined = rows.join(layouts, ["host", "layout"], "left").join(hosts, "host", "left")
    examples = F.when(F.size("alike") == EXAMPLES, F.col("alike")).otherwise(
        F.array_union(F.coalesce("alike", F.array().cast("array<string>")), "others"))
    return joined.select("page_id", "url", "html", examples.alias("examples")).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page, with its length."""
    found = main_texts(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
