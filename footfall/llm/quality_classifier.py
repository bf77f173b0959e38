"""Quality classifier that lets similar labelled documents vote.

Texts become vectors in a latent-semantic space: counts of short patterns of
letter case, digits, punctuation and repeated words, weighted by how rare each
pattern is in the corpus, projected on the main directions of a labelled
sample. Every document is compared with every labelled vector, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from footfall.llm.hashing import runs, word_hashes
from footfall.llm.storage import labelled_sample

TERMS = 1 << 11
_ORDER = 4
_SLICE = 1 << 20  # characters per block; longer texts are counted in several slices


@dataclass(frozen=True)
class QualityModel:
    rarity: np.ndarray  # inverse document frequency per term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled vectors of unit length, float32
    good: np.ndarray  # their labels, 0 or 1


def _kind(x: str) -> int:
    """Upper case, lower case, digit, white space, or the punctuation itself."""
    return (ord("\n") if x == "\n" else ord("A") if x.isupper() else ord("0") if x.isdigit()
            else ord(" ") if x.isspace() else ord("a") if x.isalpha() else ord(x))


_KINDS = np.array([_kind(chr(c)) for c in range(0x3000)] + [ord("a")], np.uint32)


def _term_counts(texts: list[str | None]) -> np.ndarray:
    """Matrix of term counts, one row per text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    pieces = [(i, t[at:at + _SLICE]) for i, t in enumerate(texts) if t for at in range(0, len(t), _SLICE)]
    for first, end in runs([len(p) for _, p in pieces], _SLICE):
        owners = np.array([i for i, _ in pieces[first:end]])
        text = "".join(p + "\n" for _, p in pieces[first:end])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        row = np.repeat(np.arange(end - first), [len(p) + 1 for _, p in pieces[first:end]])
        kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
        spaces = (kinds == ord(" ")) | (kinds == ord("\n"))
        words, starts, ends = word_hashes((codes & 0xFF).astype(np.uint8), spaces)
        again = np.flatnonzero((words[1:] == words[:-1]) & (row[starts[1:]] == row[starts[:-1]])) + 1
        change = np.zeros(len(codes) + 1, np.int8)  # marks the letters of a word that repeats the one before
        change[starts[again]] += 1
        np.add.at(change, ends[again], -1)
        kinds = np.where(np.cumsum(change[:-1]) > 0, ord("r"), kinds).astype(np.uint32)
        size = len(kinds) - _ORDER + 1
        if size <= 0:
            continue
        h = np.zeros(size, np.uint32)
        for k in range(_ORDER):
            h = (h ^ kinds[k:size + k]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        whole = row[:size] == row[_ORDER - 1:]  # terms do not reach into the next text
        cell = (row[:size] * TERMS + (h & np.uint32(TERMS - 1)))[whole]
        counts = np.bincount(cell, minlength=(end - first) * TERMS).reshape(-1, TERMS)
        np.add.at(out, owners, counts.astype(np.float32))
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts relative to the text's length, times rarity, at unit length."""
    share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * rarity
    return share / np.maximum(np.linalg.norm(share, axis=1, keepdims=True), 1e-12)


def _document_counts(batches):
    """Per task, the number of texts that hold each term."""
    total = np.zeros(TERMS + 1, np.int64)
    for batch in batches:
        texts = batch["text"].to_pylist()
        for first, end in runs([len(t or "") + 1000 for t in texts], _SLICE):
            total[:TERMS] += (_term_counts(texts[first:end]) > 0).sum(axis=0)
            total[TERMS] += end - first
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"term": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4_096, dimensions: int = 48) -> QualityModel:
    """Place at most ``max_rows`` labelled texts (``labels.quality``) in the latent space.

    Term rarity comes from all documents; only one number per term reaches the
    driver. The labelled vectors, which are broadcast later, are bounded by
    ``max_rows`` times ``dimensions``.
    """
    counted = docs.select("text").mapInArrow(_document_counts, "term int, n bigint")
    held = np.zeros(TERMS + 1)
    for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r["term"]] = r["n"]
    rarity = (np.log((1 + held[TERMS]) / (1 + held[:TERMS])) + 0.1).astype(np.float32)

    def vectors(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, end in runs([len(t or "") + 1000 for t in texts], _SLICE):
                rows = _weighted(_term_counts(texts[first:end]), rarity).astype(np.float16)
                yield pa.RecordBatch.from_pydict({"label": batch["label"].slice(first, end - first),
                                                  "vector": pa.array([r.tobytes() for r in rows], pa.binary())})

    sample = (labelled_sample(docs, labels, "quality", max_rows).select("text", "label")
              .mapInArrow(vectors, "label int, vector binary").collect())
    if not sample:
        return QualityModel(rarity, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    matrix = np.stack([np.frombuffer(r["vector"], np.float16) for r in sample]).astype(np.float32)
    _, axes = np.linalg.eigh(matrix.T @ matrix)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
    return QualityModel(rarity, axes, _unit(matrix @ axes), np.array([float(r["label"] > 0) for r in sample]))


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _votes(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """Similarity-weighted share of good labels among the nearest labelled vectors."""
    prior = model.good.mean() if len(model.good) else 0.5
    k = min(neighbours, len(model.good))
    if not k:
        return np.full(len(vectors), prior)
    out = np.empty(len(vectors))
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ model.vectors.T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # The eighth power lets close neighbours outvote those that are merely in the same language.
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        out[at:at + 512] = (weight * model.good[best]).sum(axis=1) + 1e-6 * prior
        out[at:at + 512] /= weight.sum(axis=1) + 1e-6
    return np.clip(out, 0, 1)


def with_quality(docs: DataFrame, model: QualityModel, neighbours: int = 15, column: str = "quality") -> DataFrame:
    """Add the share of good labels among each text's nearest labelled neighbours, 0 to 1.

    Texts without any term (null or very short ones) get the sample's mean.
    Every other column and row is left as it is; a column already named
    ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            texts, scores = batch["text"].to_pylist(), []
            for first, end in runs([len(t or "") + 1000 for t in texts], _SLICE):
                rows = _weighted(_term_counts(texts[first:end]), model.rarity)
                scores.append(_votes(_unit(rows @ model.axes), model, neighbours))
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
