"""Toxicity classifier over character n-grams.

A linear model on the presence of character n-grams. Each feature is scaled by
its naive Bayes log-count ratio: how much more often toxic training texts hold
the n-gram than others do. Scoring reads whole texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from footfall.llm.storage import labelled_sample

BUCKETS = 1 << 20
ORDERS = (5, 6)
_CHUNK = 1 << 12  # buckets that are summed and ranked together
_SLICE = 1 << 20  # characters of one text handled at a time


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray  # sorted hash buckets with a weight
    weights: np.ndarray  # weight times log-count ratio
    bias: float


def _ngram_buckets(text: str):
    """Hash buckets of all character n-grams of a text, in slices, with repeats."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), _SLICE):
        part = codes[start:start + _SLICE + max(ORDERS) - 1]
        for n in ORDERS:
            if len(part) < n:
                continue
            size = len(part) - n + 1
            h = np.full(size, n, np.uint32)
            for k in range(n):
                h = (h ^ part[k:size + k]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            yield h & np.uint32(BUCKETS - 1)


def _present(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct buckets of a text; with ``wanted``, only those it marks."""
    found = [np.empty(0, np.uint32)]
    for h in _ngram_buckets(text or ""):
        found.append(np.unique(h if wanted is None else h[wanted[h]]))
    return np.unique(np.concatenate(found))


def _class_counts(batches):
    """Per task, how many texts of each class hold each bucket, as arrays per chunk of buckets."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[int(label > 0), _present(text)] += 1
    filled = np.flatnonzero(counts.any(axis=0).reshape(-1, _CHUNK).any(axis=1))
    for c in filled:
        part = counts[:, c * _CHUNK:(c + 1) * _CHUNK]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([c], pa.int32()),
                                          "counts": pa.array([part.tobytes()], pa.binary())})


def _ratios(n_clean: int, n_toxic: int):
    def rank(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in table["counts"].to_pylist()).reshape(2, -1)
        p, q = (counts[1] + 0.5) / (n_toxic + 1), (counts[0] + 0.5) / (n_clean + 1)
        ratio = np.log(p / q)
        certainty = np.abs(ratio) / np.sqrt(1 / (counts[1] + 0.5) + 1 / (counts[0] + 0.5))
        used = np.flatnonzero(counts.any(axis=0))
        return pa.table({"bucket": pa.array(used + table["chunk"][0].as_py() * _CHUNK, pa.int32()),
                         "ratio": ratio[used], "certainty": certainty[used]})
    return rank


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_features: int = 8_192,
                 max_fit_rows: int = 6_000, penalty: float = 1e-2) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts (``labels.toxic``).

    Log-count ratios come from all of them, counted in Spark. The ``n_features``
    buckets with the most certain ratios are kept, and the weights are fitted on
    at most ``max_fit_rows`` of the texts, of which only these buckets reach the
    driver. Without texts of both classes every score is the share of toxic texts.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    sizes = {int(r["toxic"]): r["n"] for r in
             sample.groupBy((F.col("label") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = (n_toxic + 0.5) / (n_clean + n_toxic + 1.0)
    if not n_clean or not n_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    best = (sample.select("text", "label").mapInArrow(_class_counts, "chunk int, counts binary")
            .groupBy("chunk").applyInArrow(_ratios(n_clean, n_toxic), "bucket int, ratio double, certainty double")
            .orderBy(F.desc("certainty"), "bucket").limit(n_features).toPandas().sort_values("bucket"))
    buckets, ratio = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    def features(batches):
        for batch in batches:
            rows = [_present(t, wanted).astype(np.int32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "found": pa.array(rows, pa.binary())})

    rows = (labelled_sample(docs, labels, "toxic", min(max_rows, max_fit_rows)).select("text", "label")
            .mapInArrow(features, "label int, found binary").collect())
    found = [np.searchsorted(buckets, np.frombuffer(r["found"], np.int32)) for r in rows]
    weights, bias = _fit_logistic(found, np.array([r["label"] > 0 for r in rows], float), ratio, penalty)
    return ToxicityModel(buckets, weights * ratio, bias)


def _fit_logistic(found: list[np.ndarray], y: np.ndarray, scale: np.ndarray, penalty: float,
                  steps: int = 200, rate: float = 0.02) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows ``scale[found]``, both classes weighing the same.

    Each weight has its own step size (Adam over full batches), as rare and
    common n-grams differ widely in slope.
    """
    size = len(scale)
    if not len(y):
        return np.zeros(size), 0.0
    cols = np.concatenate(found)
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    values = scale[cols]
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w, slope, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)  # the bias comes last
    for t in range(1, steps + 1):
        z = np.bincount(rows, values * w[cols], len(found)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * balance / len(y)
        gradient = np.append(np.bincount(cols, values * error[rows], size) + penalty * w[:-1], error.sum())
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        w -= rate * slope / (1 - 0.9 ** t) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-9)
    return w[:-1], float(w[-1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic. Null and empty texts hold no n-gram that tells.

    Every other column and row is left as it is; a column already named
    ``column`` is replaced.
    """
    spark = docs.sparkSession
    weights = np.zeros(BUCKETS, np.float32)
    weights[model.buckets] = model.weights
    shared, bias = spark.sparkContext.broadcast(weights), model.bias

    def score(batches):
        weights = shared.value
        wanted = weights != 0
        for batch in batches:
            z = np.array([weights[_present(x.as_py(), wanted)].sum(dtype=np.float64) for x in batch["text"]]) + bias
            scores = pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    docs = docs.drop(column)
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])
    return docs.mapInArrow(score, schema)
