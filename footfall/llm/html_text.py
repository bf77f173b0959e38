"""Main text of web pages as the maximum-scoring contiguous region.

Words score positive and tags negative. Tag weights are learned from pages
whose markup names the article, so tags that never occur inside one outweigh
any short text beside it. A linear scan finds the best region.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment or a tag. A quote opens a value only right after "=", as in browsers; an open tag ends with the page.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without any text of an article. Those of the first kind hold no tags and end with the page at the latest.
_RAW = frozenset("script style textarea title iframe".split())
_SKIPPED = _RAW | frozenset("noscript template svg select button".split())
_BLOCKS = frozenset("address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not part of an article unless they wrap the whole page.
_ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
#: The same for elements whose class, id or role has such a name. A name counts if it consists of words of the
#: first list, with any of the second: "share-buttons" is an aside, "share-price" is not.
_ASIDE_WORDS = r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu" \
               r"|nav\w*|newsletter|notice|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?"
_PLACE_WORDS = r"area|articles?|bar|block|body|bottom|box|buttons?|col|container|content|form|global|group|has|icons|inner|items?" \
               r"|js|left|links?|list|main|module|outer|page|panel|posts?|primary|right|row|secondary|section|site|slot|stories" \
               r"|text|thread|tools|top|unit|with|wrap|wrapper|\d+"
_ASIDE_NAME = re.compile(rf"(?:(?:{_PLACE_WORDS})[_-]+)*(?:{_ASIDE_WORDS})(?:[_-]+(?:{_ASIDE_WORDS}|{_PLACE_WORDS}))*", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN_TAGS = frozenset(("article", "main"))
WORDS_PER_UNIT = 50  # a tag of log-odds -1 outweighs this many words


def _tags(page: str) -> list[tuple[int, int, str, str, str]]:
    """All tags and comments as ``(start, end, "/" of end tags, name, attributes)``.

    Skipped elements count as one comment. The next end tag of each kind is
    looked up once and remembered, so the time grows with the page's length only.
    """
    out, at, ends = [], 0, {}
    while m := _TOKEN.search(page, at):
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag in _SKIPPED and not m["close"]:
            if ends.get(tag, (0, 0))[0] < at:
                found = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                ends[tag] = found.span() if found else (len(page) + 1, len(page))
            start, end = ends[tag]
            if start <= len(page) or tag in _RAW:
                at, tag = end, ""
        out.append((m.start(), at, m["close"] or "", tag, m["rest"] or ""))
    return out


def _wrappers(page: str, tags: list) -> set[int]:
    """Where elements start that hold more than half of the page's words; none if the page names its article."""
    open_, found, words, at = {}, [], 0, 0
    for begin, end, close, tag, _ in tags:
        words += len(page[at:begin].split())
        at = end
        if tag in _MAIN_TAGS:
            return set()
        if close:
            if open_.get(tag):
                start, before = open_[tag].pop()
                found.append((start, words - before))
        elif tag and tag not in _EMPTY:
            open_.setdefault(tag, []).append((begin, words))
    words += len(page[at:].split())
    found += [(start, words - before) for left in open_.values() for start, before in left]
    return {start for start, inside in found if 2 * inside > words}


def _named_aside(tag: str, attributes: str) -> bool:
    """Whether a class, id or role says that the element is no part of an article.

    The id of a heading usually repeats its words, so it says nothing.
    """
    names = [(kind.lower(), name) for kind, *values in _NAMES.findall(attributes) for name in " ".join(values).split()]
    return any(_ASIDE_NAME.fullmatch(name) for kind, name in names if kind != "id" or tag not in _HEADINGS)


def _tokens(page: str):
    """The page as ``(kind, value, main)``: text, or a tag key such as ``p`` or ``/p``.

    Text inside asides is left out, but an element that wraps most of the page is
    no aside. ``main`` tells whether an article element is open.
    """
    tags = _tags(page)
    wrappers = _wrappers(page, tags)
    at, aside, depth, main = 0, None, 0, 0
    for begin, end, close, tag, attributes in tags:
        if begin > at and aside is None:
            yield "text", page[at:begin], main > 0
        at = end
        if not tag:
            continue
        if aside is not None:  # wait for the end of the element that was opened
            if tag == aside and tag not in _EMPTY:
                depth += -1 if close else 1
                aside = aside if depth else None
            elif close and tag in ("body", "html") or not close and tag in _MAIN_TAGS:
                aside = None  # its end tag is missing
            if aside is not None:
                continue
        if close:
            main = max(0, main - (tag in _MAIN_TAGS))
        elif begin not in wrappers and (tag in _ASIDE_TAGS or tag == "header" and not main or (
                tag not in _MAIN_TAGS and tag not in ("body", "html") and tag not in _EMPTY and _named_aside(tag, attributes))):
            yield "tag", tag, main > 0
            aside, depth = tag, 1
            continue
        yield "tag", close + tag, main > 0
        main += tag in _MAIN_TAGS and not close
    if at < len(page) and aside is None:
        yield "text", page[at:], main > 0


def fit_tag_weights(pages: DataFrame, max_rows: int = 5_000, max_tags: int = 1_000) -> dict[str, float]:
    """Log-odds of each tag inside and outside of named articles, zero at most.

    Labelled pages are those with an ``article`` or ``main`` element; at most
    ``max_rows`` of them are read, those with the smallest hashes. The
    ``max_tags`` most frequent tags have a weight each, and all others share one
    (the entry of the empty name).
    """
    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for page in batch["html"]:
                seen.update((value, main) for kind, value, main in _tokens(page.as_py()) if kind == "tag")
            yield pa.RecordBatch.from_pydict({
                "tag": [t for t, _ in seen], "inside": pa.array([n if m else 0 for (_, m), n in seen.items()], pa.int64()),
                "outside": pa.array([0 if m else n for (_, m), n in seen.items()], pa.int64())})

    labelled = pages.filter(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("h"))
    chosen = labelled.select("h").distinct().orderBy("h").limit(max_rows)
    counts = (labelled.join(F.broadcast(chosen), "h").dropDuplicates(["h"]).select("html")
              .mapInArrow(count, "tag string, inside bigint, outside bigint")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).persist())
    try:
        top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(max_tags).collect()
        sums = counts.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).first()
    finally:
        counts.unpersist()
    seen = {r["tag"]: (r["inside"], r["outside"]) for r in top}
    seen[""] = tuple((sums[c] or 0) - sum(r[c] for r in top) for c in ("inside", "outside"))
    return {tag: min(0.0, log((inside + 0.5) / (outside + 0.5))) for tag, (inside, outside) in seen.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The best region's text: blocks on lines of their own, white space as single spaces."""
    tokens = [(kind, html.unescape(value) if kind == "text" else value) for kind, value, _ in _tokens(page or "")]
    best, span, total, start, other = 0.0, (0, 0), 0.0, 0, weights.get("", 0.0)
    for i, (kind, value) in enumerate(tokens):
        total += len(value.split()) if kind == "text" else weights.get(value, other) * WORDS_PER_UNIT - 0.01
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    blocks, parts = [], []
    for kind, value in [*tokens[span[0]:span[1]], ("tag", "p")]:
        if kind == "text":
            parts.append(value)
        elif value.lstrip("/") in _BLOCKS:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
        elif value == "br":
            parts.append(" ")
    return "\n".join(b for b in blocks if b)


def with_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; null and empty pages have an empty text."""
    def extract(batches):
        for batch in batches:
            texts = [main_text(p.as_py(), weights) for p in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return columns.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
