"""Ranked lexical search for a set of items, by the terms that documents match.

Documents are read once and reduced to the terms they share with the items.
For each item the documents of a batch are grouped by their presence mask, the
set of the item's terms they hold. Masks are evaluated by descending highest
possible score, until no remaining mask can reach the item's best documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Terms in lower-cased UTF-8: ASCII letters and digits, and every other character beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _matched(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""
    def run(batches):
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words)), held.append(list(found)), times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                names=["doc_id", "n_terms", "terms", "times"])
    return run


def _best(docs: np.ndarray, scores: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:wanted]
    return docs[order], scores[order]


def _search_item(rows: list[np.ndarray], points: list[np.ndarray], ids: np.ndarray,
                 best: tuple[np.ndarray, np.ndarray], wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a batch's best documents for one item into ``best``.

    ``rows`` and ``points`` hold, for each of the item's terms that occur in the
    batch, the documents with the term and what it adds to their scores.
    """
    held = np.unique(np.concatenate(rows))
    bits = np.zeros((len(held), -(-len(rows) // 8)), np.uint8)
    value = np.zeros((len(held), len(rows)), np.int64)
    for i, (r, p) in enumerate(zip(rows, points)):
        at = np.searchsorted(held, r)
        bits[at, i >> 3] |= np.uint8(1 << (i & 7))
        value[at, i] = p
    packed = np.ascontiguousarray(bits).view(np.dtype((np.void, bits.shape[1]))).reshape(-1)
    _, example, mask = np.unique(packed, return_index=True, return_inverse=True)
    highest = np.array([p.max() for p in points])
    most = (np.unpackbits(bits[example], axis=1, count=len(rows), bitorder="little") * highest).sum(axis=1)
    order = np.argsort(-most, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_mask = np.argsort(place[mask], kind="stable")
    ends = np.cumsum(np.bincount(place[mask], minlength=len(order)))
    done, step = 0, 4
    while done < len(order):
        # A mask that could only equal the last place may still win it by a smaller id.
        if len(best[0]) == wanted and most[order[done]] < best[1][-1]:
            break
        until = min(done + step, len(order))
        chosen = by_mask[ends[done - 1] if done else 0:ends[until - 1]]
        score = value[chosen].sum(axis=1)
        keep = score > 0
        best = _best(np.concatenate([best[0], ids[held[chosen[keep]]]]), np.concatenate([best[1], score[keep]]), wanted)
        done, step = until, 2 * step
    return best


def _search(items: list[tuple[int | None, list[int]]], weights: np.ndarray, count: int, total: int, wanted: int):
    def run(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy()
            lengths = np.diff(batch["terms"].offsets.to_numpy())
            term, row = batch["terms"].flatten().to_numpy(), np.repeat(np.arange(len(ids)), lengths)
            times = batch["times"].flatten().to_numpy()
            norm = 10 + 90 * sizes[row] * count // total
            points = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm))
            order = np.argsort(term, kind="stable")
            row, points = row[order], points[order]
            starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for i, (_, asked) in enumerate(items):
                parts = [slice(starts[t], starts[t + 1]) for t in asked if starts[t] < starts[t + 1]]
                if parts:
                    best[i] = _search_item([row[p] for p in parts], [points[p] for p in parts], ids, best[i], wanted)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name for (name, _), (d, _) in zip(items, best) for _ in d], pa.int64()),
             pa.array(np.concatenate([d for d, _ in best])), pa.array(np.concatenate([s for _, s in best]))],
            names=["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: list, wanted: int) -> DataFrame:
    """Search the documents for one bounded block of items."""
    vocabulary: dict[bytes, int] = {}
    asked: dict[int | None, set[int]] = {}
    for row in items:
        found = {vocabulary.setdefault(t, len(vocabulary)) for t in terms(row["text"])}
        asked.setdefault(row["item_id"], set()).update(found)
    matched = stored(docs.mapInArrow(_matched(vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, times array<bigint>"),
                     "matched-terms")
    facts = matched.filter("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
        weights[r["term"]] = math.floor(1000 * math.log((2 * facts["docs"] + 2) / (2 * r["count"] + 1)))
    search = _search([(i, sorted(t)) for i, t in asked.items()], weights, facts["docs"], facts["terms"] or 1, wanted)
    return matched.filter("doc_id is not null and size(terms) > 0").mapInArrow(search, _FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, wanted: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    A term adds to a document's score by its rarity, saturating with its
    repeats and less in long documents. Only scores above 0 count, and ties go
    to the smaller ``doc_id``. Items are searched in blocks of about
    ``block_chars`` characters, each against all documents.

    Null and empty texts hold no terms. Rows that repeat an ``item_id``, a null
    one included, form one item with the terms of all of them. Repeated
    documents are ranked each; those without an id only count in the statistics.
    Other columns are ignored, and empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = found.unionByName(_search_block(docs, rows, wanted)) if rows else found
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)
            .select("item_id", "rank", "doc_id", "score"))
