"""Main text of web pages: the contiguous region of a page with the highest score.

Elements that never hold an article's text (menus, footers, forms, adverts, reader comments and
so on) are taken out first. In what is left every word scores above zero and every tag below,
by weights learned from pages that mark their article. One scan finds the best region, which is
where text is dense and tags are those that articles use.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.session import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements whose content is not HTML; a tag in it is text.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("head nav footer aside form menu dialog button select svg canvas object audio video".split()) | RAW
#: Words in a class, id or role that mark such an element.
ASIDE_HINTS = frozenset("""
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promotion related replies respond share sharing sidebar social sponsor
    sponsored subscribe subscription toolbar widget
""".split())
#: Elements that mark a page's article.
ARTICLE = frozenset(["article", "main"])
#: Elements beside the article, which may hold short articles of their own.
SIDE_PARTS = frozenset("nav footer aside menu dialog".split())
#: Elements that run on within a line; all others end a block.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph.
CLOSES_P = frozenset("""
    address article aside blockquote center details dialog div dl fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul
""".split())
#: Other names count as one, so that weights stay a small table.
_NAMED = INLINE | VOID | ASIDE | ARTICLE | frozenset("""
    html body div section header h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table thead tbody tfoot tr td
    th caption blockquote pre figure figcaption picture details summary address center
""".split())
#: The least a tag takes away, so that no region ends in tags.
_LEAST = -0.001


class Piece(NamedTuple):
    """A tag (with its name, "/" before it when closing) or a run of text of so many words."""

    tag: str
    text: str
    words: int


def _is_marked(attributes: str) -> bool:
    hints = " ".join("".join(m) for m in _HINTS.findall(attributes)) if "=" in attributes else ""
    return any(part.lower() in ASIDE_HINTS for part in _PARTS.findall(hints))


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("html", "body"):
        return False
    return _is_marked(attributes)


def _ends(tags: list[str]) -> dict[int, int]:
    """Where each element ends: the place after its last tag or text."""
    ends: dict[int, int] = {}
    waiting: list[int] = []
    count: Counter[str] = Counter()
    unclosed = []

    def leave(end: int) -> None:
        last = waiting.pop()
        count[tags[last]] -= 1
        ends[last] = end
        unclosed.append(last)

    blocks = []
    for i, tag in enumerate(tags):
        name = tag.removeprefix("/")
        if not tag or name in VOID:
            continue
        if tag == name:
            if name not in INLINE:
                blocks.append(i)
                if name in CLOSES_P and waiting and tags[waiting[-1]] == "p":
                    leave(i)
            waiting.append(i)
            count[name] += 1
        elif count[name] and (name not in INLINE or tags[waiting[-1]] in INLINE):
            while tags[waiting[-1]] != name:
                leave(i)
            count[name] -= 1
            ends[waiting.pop()] = i + 1
    while waiting:
        leave(len(tags))
    for i in unclosed:
        following = bisect_right(blocks, i)
        if following < len(blocks):
            ends[i] = min(ends[i], blocks[following])
    return ends


def _articles(tokens: list[tuple[str, str, str]], ends: dict[int, int]) -> list[int]:
    """Where the page's articles start. Those in side parts, or marked as comments and the like,
    count only if there are no others."""
    own, others, until = [], [], 0
    for i, (tag, _, attributes) in enumerate(tokens):
        if tag in SIDE_PARTS:
            until = max(until, ends[i])
        elif tag in ARTICLE:
            (others if i < until or _is_marked(attributes) else own).append(i)
    return own or others


def pieces(page: str) -> list[Piece]:
    """A page's tags and texts in order, without the elements that never hold an article's text.

    An element around the article stays, and only what is marked within it goes. One left open
    ends at the next block or with its parent.
    """
    tokens: list[tuple[str, str, str]] = []
    at, size = 0, len(page)
    while at < size:
        found = _TOKEN.match(page, at)
        at = found.end()
        if found["text"]:
            tokens.append(("", found["text"], ""))
        elif found["name"]:
            name = found["name"].lower()
            tokens.append((found["close"] + name, "", found["attributes"]))
            if name in RAW and not found["close"]:
                # Searched in the page itself: in lower case some letters become two, and places shift.
                end = re.compile("</" + name, re.IGNORECASE | re.ASCII).search(page, at)
                at = end.start() if end else size
    ends = _ends([tag for tag, _, _ in tokens])
    articles = _articles(tokens, ends)
    kept, i, inside = [], 0, 0
    while i < len(tokens):
        tag, text, attributes = tokens[i]
        inside += (tag in ARTICLE) - (tag[1:] in ARTICLE and tag[0] == "/")
        if tag and tag[0] != "/" and tag not in VOID and _is_aside(tag, attributes, inside > 0):
            following = bisect_right(articles, i)
            if following == len(articles) or articles[following] >= ends[i]:
                i = ends[i]
                continue
        if text:
            text = html.unescape(text)
        kept.append(Piece(tag, text, len(text.split())))
        i += 1
    return kept


def _kind(tag: str) -> str:
    name = tag.removeprefix("/")
    return tag if name in _NAMED else "other"


def region(parts: list[Piece], weights: dict[str, float]) -> tuple[int, int]:
    """First and last piece (exclusive) of the region with the highest score; ties go to the first."""
    best = total = 0.0
    start = first = last = 0
    for i, part in enumerate(parts):
        total += part.words * weights["word"] if part.text else weights.get(_kind(part.tag), weights["other"])
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    return first, last


def main_text(page: str, weights: dict[str, float]) -> str:
    """The region's text: white space within and between blocks is one space."""
    parts = pieces(page)
    first, last = region(parts, weights)
    shown = (p.text if p.text else "" if p.tag.removeprefix("/") in INLINE else " " for p in parts[first:last])
    return " ".join("".join(shown).split())


def learn_weights(pages: DataFrame, page: str = "html") -> dict[str, float]:
    """What a word adds and each tag takes away, from all pages that mark one article.

    The weight is the logarithm of how much more frequent it is inside articles than outside;
    the table has one entry for each HTML element, however many pages there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                parts = pieces(text or "")
                opens = [i for i, p in enumerate(parts) if p.tag in ARTICLE]
                closes = [i for i, p in enumerate(parts) if p.tag[1:] in ARTICLE and p.tag[0] == "/"]
                if len(opens) != 1 or len(closes) != 1:
                    continue
                for i, part in enumerate(parts):
                    where = inside if opens[0] < i < closes[0] else outside
                    where["word" if part.text else _kind(part.tag)] += part.words if part.text else 1
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                          pa.array([outside[n] for n in names], pa.int64())], ["kind", "inside", "outside"])

    counted = pages.select(page).mapInArrow(count, "kind string, inside bigint, outside bigint")
    sums = {r["kind"]: (r["i"], r["o"]) for r in counted.groupBy("kind").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).collect()}
    all_in, all_out = (1 + sum(s[k] for s in sums.values()) for k in (0, 1))
    ratio = {kind: math.log((i + 1) / all_in * all_out / (o + 1)) for kind, (i, o) in sums.items()}
    weights = {kind: min(_LEAST, value) for kind, value in ratio.items()}
    return {"other": _LEAST, **weights, "word": max(0.5, ratio.get("word", 0.5))}


def main_text_column(page: Column, weights: dict[str, float]) -> Column:
    """The main text of a column of pages; null pages count as empty."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extract(page)


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, data_dir, "pages")
    text = pages.select("page_id", "url", main_text_column(F.col("html"), learn_weights(pages)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))
