"""Main text of web pages, with the templates of each site removed.

Each page is parsed once into text blocks and the elements around them. Every element's
subtree is hashed from its own text and the hashes of its children, and counted per host
over all pages. One found on many pages of its host belongs to the site's template and is
deleted with all its blocks. What changes from page to page, such as adverts, forms and
comments, and the menus of hosts with too few pages to compare, is then recognised by
tags and class names; an element around the article is never one of these. Paragraphs,
headings, quotes, lists and tables inside an ``article`` or ``main`` element are never
taken for a template, so that passages which many articles share stay.

Null and empty pages give an empty text. Copies of a page count once towards the
templates of their host and each keep their own row. Pages without a URL count as one host.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import materialize, read_table, stored

MIN_PAGES = 5
MIN_SHARE = 0.2

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select|object|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
DROPPED = frozenset("nav footer aside form button dialog head".split())
#: What never holds the article itself, whatever articles are listed in it.
ASIDE = frozenset("nav footer aside dialog head".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split())
MAIN = frozenset(["main", "main-content", "maincontent"])
#: Words of class, id and role names that mark what is not article text.
CHROME = frozenset("""ad ads advert advertisement adverts advertising sponsor sponsored promo banner cookie cookies consent
notice notification alert popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments
disqus replies share sharing social newsletter subscribe related widget toolbar search contentinfo complementary""".split())
#: Words that such a name may have besides; any other word, as in "has-sidebar", gives it another meaning.
PLACE = frozenset("site page box block area list item items link links button buttons bar body post posts".split())
COMMENTS = frozenset("comment comments disqus replies".split())
#: Start tags that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


class Element:
    """An open element: the innermost dropped element around it, whether it lies beside the article, in one, or in its prose.

    ``content`` hashes its own text and its children; ``blocks`` and ``others`` count all blocks, and those outside prose, before it.
    """
    __slots__ = ("tag", "drop", "beside", "article", "prose", "content", "blocks", "others")

    def __init__(self, tag: str, drop: int, beside: bool, article: int, prose: bool, blocks: int, others: int) -> None:
        self.tag, self.drop, self.beside, self.article, self.prose = tag, drop, beside, article, prose
        self.content, self.blocks, self.others = hashlib.blake2b(digest_size=8), blocks, others


class Block(NamedTuple):
    text: str
    drop: int
    prose: bool


class Subtree(NamedTuple):
    """The hash of an element and the first and last block that it holds."""
    subtree: int
    first: int
    last: int


def names_of(attributes: str) -> set[str]:
    return {n for m in NAMES.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split()}


def marks_of(names: set[str]) -> set[str]:
    """The words of those names that as a whole mark what is not article text."""
    marks: set[str] = set()
    for name in names:
        words = set(re.findall(r"[^\W\d_]+", name))
        if words <= CHROME | PLACE:
            marks |= words & CHROME
    return marks


def parse(page: str) -> tuple[list[tuple[str | None, bool]], list[Subtree]]:
    """The text blocks of a page, each with whether a template may hold it, and the elements around those.

    Blocks of dropped elements have no text.
    """
    blocks: list[Block] = []
    others = 0
    #: the dropped element around each dropped one, by position
    outer_drop: dict[int, int] = {}
    #: for each article, the dropped element around it and whether it lies beside the main one; then the length of its text
    articles: list[tuple[int, bool]] = []
    lengths: list[int] = []
    found: list[Subtree] = []
    stack = [Element("", -1, False, -1, False, 0, 0)]
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []

    def flush() -> None:
        nonlocal others
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            inner = stack[-1]
            inner.content.update(text.encode("utf-8", "replace"))
            blocks.append(Block(text, inner.drop, inner.prose))
            others += not inner.prose
            if inner.article >= 0:
                lengths[inner.article] += len(text)

    def close(depth: int) -> None:
        flush()
        while len(stack) > depth:
            element = stack.pop()
            open_tags[element.tag] -= 1
            digest = element.content.digest()
            stack[-1].content.update(digest)
            if others > element.others and element.tag not in ("html", "body"):
                found.append(Subtree(int.from_bytes(digest, "big", signed=True), element.blocks, len(blocks) - 1))

    def open_at(tags: set[str], barrier: frozenset[str] | set[str]) -> int:
        if any(open_tags[t] for t in tags):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in tags:
                    return depth
                if stack[depth].tag in barrier:
                    return 0
        return 0

    at = 0
    for token in TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            if tag in BLOCK:
                depth = open_at({tag}, set())
                close(depth) if depth else flush()
            continue
        if tag not in BLOCK:
            if tag in ("br", "img"):
                pieces.append(" ")
            continue
        flush()
        if depth := open_at({"p"}, BLOCK - {"p"}):
            close(depth)
        if tag in CLOSES and (depth := open_at(CLOSES[tag], {"ul", "ol", "dl", "table"})):
            close(depth)
        if tag not in VOID:
            outer = stack[-1]
            names = names_of(token["attrs"]) if token["attrs"] else set()
            marks = marks_of(names)
            comments = not marks.isdisjoint(COMMENTS)
            drop, article = outer.drop, outer.article
            if tag in DROPPED or tag == "header" and article < 0 or marks and (
                    tag not in ("body", "html", "article", "main") or comments):
                outer_drop[token.start()] = drop
                drop = token.start()
            beside = outer.beside or tag in ASIDE or comments
            if tag in ("article", "main") or not names.isdisjoint(MAIN):
                article = len(articles)
                articles.append((drop, beside))
                lengths.append(0)
            stack.append(Element(tag, drop, beside, article, outer.prose or article >= 0 and tag in PROSE, len(blocks), others))
            stack[-1].content.update(token[0].encode("utf-8", "replace"))
            open_tags[tag] += 1
    pieces.append(page[at:])
    close(1)
    drop = max(((n, drop) for n, (drop, beside) in zip(lengths, articles) if not beside), key=lambda x: x[0], default=(0, -1))[1]
    around = {-1}
    while drop >= 0:
        around.add(drop)
        drop = outer_drop[drop]
    return [(b.text if b.drop in around else None, not b.prose) for b in blocks], found


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, content, blocks, subtrees`` of every page; ``content`` is a hash of the page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "host", "content")),
                 pa.array([[{"text": t, "judged": j} for t, j in blocks] for blocks, _ in parsed],
                          pa.list_(pa.struct([("text", pa.string()), ("judged", pa.bool_())]))),
                 pa.array([[s._asdict() for s in found] for _, found in parsed],
                          pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])))],
                ["page_id", "url", "host", "content", "blocks", "subtrees"])

    return with_host(pages).mapInArrow(
        run, "page_id long, url string, host string, content long, blocks array<struct<text:string,judged:boolean>>, "
             "subtrees array<struct<subtree:long,first:long,last:long>>")


def with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"), F.xxhash64("html").alias("content"))


def site_templates(parsed: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per host, the hashes of subtrees found on at least ``min_pages`` different pages and ``min_share`` of them all.

    A page has few subtrees outside its prose, and each template lies on a
    share of the pages, so a host's list is short however many pages it has.
    """
    # the hash 0 stands for the page itself
    different = parsed.select("host", "content", F.array_union(F.array(F.lit(0).cast("long")), "subtrees.subtree").alias("subtrees"))
    counts = materialize(different.dropDuplicates(["host", "content"])
                         .select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count())
    total = counts.where("subtree = 0").select("host", F.col("count").alias("pages"))
    return (counts.where((F.col("subtree") != 0) & (F.col("count") >= min_pages)).join(total, "host")
            .where(F.col("count") >= F.col("pages") * min_share)
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, template_blocks, other_blocks`` of every page.

    The last two count the blocks removed as part of the site's template, and those
    removed for their tags or names. Pages are parsed once, into a compressed table in the
    shared checkpoint folder.
    """
    parsed = stored(parsed_pages(pages), "pages")
    template = F.coalesce("template", F.array().cast("array<long>"))
    # from a written table Spark knows the size of the lists, and sends them to the pages if they are short
    judged = parsed.join(stored(site_templates(parsed), "templates"), "host", "left").select(
        "page_id", "url", "blocks", F.filter("subtrees", lambda s: F.array_contains(template, s["subtree"])).alias("hits"))

    def in_template(block: Column, place: Column) -> Column:
        return block["judged"] & F.exists("hits", lambda s: (s["first"] <= place) & (place <= s["last"]))

    rest = judged.select("page_id", "url", F.size("blocks").alias("all"), F.filter("blocks", lambda b, i: ~in_template(b, i)).alias("rest"))
    kept = F.array_compact("rest.text")
    return rest.select("page_id", "url", F.array_join(kept, "\n\n").alias("text"), (F.col("all") - F.size("rest")).cast("long").alias("template_blocks"),
                       (F.size("rest") - F.size(kept)).cast("long").alias("other_blocks"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of every page, and how many blocks each rule removed."""
    return main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "template_blocks", "other_blocks")
