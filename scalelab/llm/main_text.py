"""The main text of web pages.

A page is read as a sequence of words and tags.  Words are worth something and
tags cost something, and the stretch with the largest total is the article: it
is dense in words where menus and link lists are dense in tags.  One linear
scan finds it.

What each tag costs is learned from labelled pages, which are pages whose
authors marked the article themselves (``<article>`` or ``<main>``): a tag that
stands mostly inside articles, like ``p``, costs next to nothing, one that
stands mostly outside, like ``li``, costs several words.

Elements that never hold article text are left out before the scan: scripts,
styles, forms, navigation, headers, footers, sidebars, and any element whose
class, id or role is the name of an advert, menu, notice or comment section.  An
element that is the page itself, such as a form around all of it, stays.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load

#: Most pages the tag costs are learned from.
SAMPLE_PAGES = 2_000
#: Most a tag costs, so that a link inside an article does not cut it in two.
MOST_COST = 3.0
#: Cost in words of a tag that the labelled pages do not show.
UNKNOWN_TAG = 0.5

# Elements without article text, whatever is in them.
SKIPPED = frozenset(
    "nav header footer aside form dialog menu script style noscript template svg math iframe object canvas "
    "audio video map button select textarea fieldset label head title".split()
)
# Of those, the ones that never hold a whole page.
_NEVER_ALL = SKIPPED - {"form", "header", "fieldset", "label"}
# Elements that are the page or its article, whatever their class.
_PAGE = frozenset("html body article main".split())
# Their content is not markup and ends only at their own closing tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
# Never closed, so they hold nothing.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags inside running text; any other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Classes, ids and roles of page furniture.  A name made of several words counts if
# all of them are here or say only where and how: "cookie-notice", "site-footer", but
# not "has-sidebar" or "share-price".
_ASIDE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promos promotion promotions "
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar side footer header masthead topbar cookie cookies "
    "consent notice notices alert popup modal overlay share sharing social related recommended newsletter subscribe "
    "subscription signup login widget widgets pagination pager toolbar search contentinfo complementary dialog form".split()
)
_COMMENTS = frozenset("comment comments reply replies respond disqus".split())
_PLACES = frozenset("site global top bottom left right primary secondary list section box area container wrapper block bar".split())
#: An element with this share of the page's words and a text of so many words is the page itself.
WHOLE_PAGE = 0.9
RUNNING_TEXT = 20

_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
_TAG_START = re.compile(r"</?[a-zA-Z]")
# Quantifiers that never give back what they took keep this linear on broken markup.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+)>"""
)
_NAMED = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?:[\s=>/]|$)|display\s*+:\s*+none|aria-hidden\s*+=\s*+["']?true""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[^\W\d_]+")


def _furniture(attributes: str) -> str:
    """"comments", "aside" or "" by an element's attributes."""
    if "=" not in attributes and "hidden" not in attributes:
        return ""
    for name in " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split():
        parts = set(_NAME_PARTS.findall(name)) - _PLACES
        if parts and parts <= _ASIDE | _COMMENTS:
            return "comments" if parts & _COMMENTS else "aside"
    return "aside" if _HIDDEN.search(attributes) else ""


def read_markup(page: str) -> Iterator[tuple[str, str, str]]:
    """("text", text, ""), ("open", tag, furniture) and ("close", tag, "") in page order, each character read once.

    Comments, declarations and the content of scripts and the like are left out.
    As in a browser, what is never closed reaches to the end of the page.
    """
    at = text_from = 0
    while markup := _MARKUP.search(page, at):
        start = markup.start()
        tag = _TAG.match(page, start)
        if start > text_from:
            yield "text", page[text_from:start], ""
        if tag:
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                yield "close", name, ""
            elif name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            else:
                yield "open", name, "aside" if name in SKIPPED else "" if name in _PAGE else _furniture(tag[3])
        elif _TAG_START.match(page, start):
            return  # a tag that the page ends in
        else:
            close = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(close, start + 2)
            at = end + len(close) if end >= 0 else len(page)
        text_from = at
    if text_from < len(page):
        yield "text", page[text_from:], ""


def page_parts(page: str) -> Iterator[tuple[str, str]]:
    """The page without its skipped elements as ("text", text), ("open", tag) and ("close", tag)."""
    parts = list(read_markup(page))
    ends, opened = [len(parts)] * len(parts), defaultdict(list)
    for i, (kind, name, _) in enumerate(parts):
        if kind == "open":
            opened[name].append(i)
        elif kind == "close" and opened[name]:
            ends[opened[name].pop()] = i
    # An unclosed element cannot reach past the article or the page around it.
    limit, limits = len(parts), [0] * len(parts)
    for i in range(len(parts) - 1, -1, -1):
        limits[i] = limit
        if parts[i][:2] in (("open", "article"), ("open", "main"), ("close", "body")):
            limit = i
    never = [f == "comments" or f and name in _NEVER_ALL and name not in VOID for _, name, f in parts]

    # Words and running texts before each part, without those of elements that are skipped in any case.
    words, running, skipped_to = [0], [0], 0
    for i, (kind, text, _) in enumerate(parts):
        if never[i]:
            skipped_to = max(skipped_to, min(ends[i], limits[i]))
        count = len(text.split()) if kind == "text" and i >= skipped_to else 0
        words.append(words[-1] + count)
        running.append(running[-1] + (count >= RUNNING_TEXT))

    at = 0
    while at < len(parts):
        kind, name, furniture = parts[at]
        if furniture and name not in VOID:
            end = min(ends[at], limits[at])
            whole = words[end] - words[at] >= WHOLE_PAGE * words[-1] and running[end] > running[at]
            if never[at] or not whole:
                at = end + 1 if end == ends[at] else end
                continue
        yield kind, name
        at += 1


def main_text(page: str, costs: Mapping[str, float]) -> str:
    """The blocks of the best stretch of words and tags, one to a line."""
    blocks: list[tuple[str, float, float]] = []  # text, total before, total after
    words: list[str] = []
    total = started = 0.0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((text, started, total))
        words.clear()

    for kind, part in page_parts(page):
        if kind == "text":
            if not words:
                started = total
            words.append(part)
            total += len(part.split())
        else:
            if part not in INLINE:
                end_block()
            total -= costs.get(part, costs.get("", UNKNOWN_TAG))
    end_block()

    best, low, start, chosen = 0.0, math.inf, 0, (0, 0)
    for i, (_, before, after) in enumerate(blocks):
        if before < low:
            low, start = before, i
        if after - low > best:
            best, chosen = after - low, (start, i + 1)
    return "\n".join(text for text, _, _ in blocks[slice(*chosen)])


def tag_costs(pages: DataFrame, html_column: str = "html", rows: int = SAMPLE_PAGES) -> dict[str, float]:
    """Cost of each tag in words, learned from at most ``rows`` pages that mark their article.

    A tag costs the logarithm of how much likelier it is outside articles than
    inside, but a hundredth of a word at least and ``MOST_COST`` words at most.
    Skipped elements do not count, as their tags are never charged.  The entry
    for ``""`` is for tags seen nowhere: the more pages had none of them outside
    the article, the less they cost.
    The sample is the pages whose hash is lowest; the bound is found from the
    hashes alone, so no page is moved.
    """
    marked = pages.where(F.rlike(html_column, F.lit("(?i)<(article|main)[\\s>]")))
    page_hash = F.xxhash64(html_column)
    hashes = marked.select(page_hash.alias("hash")).distinct().orderBy("hash").limit(rows)
    bound, n_pages = hashes.agg(F.max("hash"), F.count("hash")).first()
    sample = marked.where(page_hash <= F.lit(bound)).select(html_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                depth = 0
                for kind, part in page_parts(page):
                    if kind == "text":
                        continue
                    if part in ("article", "main"):
                        depth += 1 if kind == "open" else -1
                    else:
                        (inside if depth > 0 else outside)[part] += 1
        names = sorted(inside.keys() | outside.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
             pa.array([outside[n] for n in names], pa.int64())],
            ["tag", "inside", "outside"],
        )

    counts = (
        sample.mapInArrow(count, "tag string, inside long, outside long")
        .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .collect()  # the tag names of the sample
    )
    inside, outside = sum(r["inside"] for r in counts) + 1, sum(r["outside"] for r in counts) + 1
    return {"": max(0.01, UNKNOWN_TAG / (1 + n_pages))} | {
        r["tag"]: min(max(0.01, math.log((r["outside"] + 0.5) / outside * inside / (r["inside"] + 0.5))), MOST_COST)
        for r in counts
    }


def extract_main_text(html_column: Column, costs: Mapping[str, float]) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", costs) for p in pages.to_pylist()], pa.string())

    return extract(html_column)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; the text is empty for null or textless pages."""
    text = extract_main_text(F.col("html"), tag_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other page furniture."""
    return extract_pages(load(spark, data_dir, "pages"))
