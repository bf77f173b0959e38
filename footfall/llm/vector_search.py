"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are dealt into lists around trained centres. Within each probed list
the randomly rotated vectors are read in blocks of columns; after every block a
hypothesis test on the partial distance abandons candidates that are unlikely
to be among the nearest. Survivors get their exact distance.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

COLUMNS = 16  # dimensions per block
DOUBT = 2.5  # width of the test: higher abandons fewer candidates


def _matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float32) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def _centres(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of a bounded sample."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), count, replace=False)].copy()
    for _ in range(rounds):
        near = _nearest_lists(sample, centres, 1)[:, 0]
        sums, sizes = np.zeros_like(centres), np.bincount(near, minlength=count)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return centres


def _nearest_lists(vectors: np.ndarray, centres: np.ndarray, probes: int) -> np.ndarray:
    out = np.empty((len(vectors), probes), np.int64)
    for at in range(0, len(vectors), 4096):
        gap = (centres ** 2).sum(axis=1) - 2 * vectors[at:at + 4096] @ centres.T
        out[at:at + 4096] = np.argpartition(gap, probes - 1, axis=1)[:, :probes] if probes < len(centres) else np.arange(probes)
    return out


def _scan(query: np.ndarray, vectors: np.ndarray, wanted: int) -> np.ndarray:
    """Rows of the rotated ``vectors`` that may be among the ``wanted`` nearest of ``query``."""
    size = vectors.shape[1]
    first = ((vectors[:4 * wanted] - query) ** 2).sum(axis=1)
    if len(vectors) <= 4 * wanted:
        return np.arange(len(vectors))
    limit = np.partition(first, wanted - 1)[wanted - 1]
    alive, partial = np.arange(len(vectors)), np.zeros(len(vectors), np.float32)
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        partial = partial + ((vectors[alive, start:end] - query[start:end]) ** 2).sum(axis=1)
        # An estimate of the whole distance from `end` dimensions errs by about 1/sqrt(end).
        slack = (1 + DOUBT / np.sqrt(end)) ** 2 if end < size else 1 + 1e-4
        keep = partial * (size / end) <= limit * slack
        alive, partial = alive[keep], partial[keep]
    return alive


def _search(wanted: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            own, ids = _matrix(vectors["vector"], np.float64), vectors["first_id"].to_numpy()
            rotation = _rotation(own.shape[1])
            turned = (own @ rotation).astype(np.float32)
            asked, names = _matrix(queries["vector"], np.float64), queries["first_id"].to_numpy()
            for name, query, turned_query in zip(names, asked, (asked @ rotation).astype(np.float32)):
                rows = _scan(turned_query, turned, wanted)
                exact = np.sqrt(((own[rows] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], exact))[:wanted]
                found.append((np.full(len(best), name), ids[rows][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, names=["query", "first_id", "score"])
    return run


def nearest_vectors(embeddings: DataFrame, query_ids, neighbours: int = 10, sample_rows: int = 20_000,
                    max_lists: int = 1_024, probed_share: float = 0.7, shard_rows: int = 20_000,
                    query_rows: int = 20_000) -> DataFrame:
    """The nearest vectors of chosen rows by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``query_ids`` is a condition on ``vec_id``. Equal vectors are searched once
    and share their result. Centres come from at most ``sample_rows`` vectors,
    every vector is indexed, and each query scans ``probed_share`` of the lists.
    Vectors are compared with those of their own length, which have their own
    lists. A task compares about ``shard_rows`` vectors of a list with about
    ``query_rows`` queries, however large the list is and however many probe it.
    Ties go to the smaller ``vec_id``. Null and zero vectors and those with null
    or non-finite components take no part.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    valid = embeddings.filter(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector")).distinct()
    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(valid.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= neighbours + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                      .withColumn("first_id", F.get("ids", F.lit(0))), "vectors")
    sizes = dict(distinct.groupBy(F.size("vector")).count().collect())  # one row per length
    sampled = {}
    for row in (distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(sample_rows).select("vector").collect()):
        sampled.setdefault(len(row["vector"]), []).append(row["vector"])
    # Lengths too rare for the sample have a single list and need no centre.
    centres = {size: _centres(np.array(rows, np.float32), int(min(max_lists, len(rows), max(1, round(sizes[size] ** 0.5)))))
               for size, rows in sampled.items()}

    def listed(share: float):
        def run(batches):
            for batch in batches:
                lengths = batch["vector"].value_lengths().to_numpy()
                for size in np.unique(lengths):
                    part, near = batch.filter(pa.array(lengths == size)), np.zeros((int((lengths == size).sum()), 1), np.int64)
                    if int(size) in centres:
                        own = centres[int(size)]
                        probes = min(len(own), int(np.ceil(len(own) * share)) + 2) if share else 1
                        near = _nearest_lists(_matrix(part["vector"]), own, probes)
                    rows = pa.array(np.repeat(np.arange(len(near)), near.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(rows).columns, pa.array(np.full(near.size, size, np.int32)), pa.array(near.reshape(-1))],
                        names=["first_id", "vector", "size", "list"])
        return run

    fields = "first_id bigint, vector array<float>, size int, list bigint"
    plain = distinct.select("first_id", F.col("vector").cast("array<float>").alias("vector"))
    indexed = stored(plain.mapInArrow(listed(0), fields), "lists")
    asked = valid.filter(query_ids).join(distinct.select("vector", "first_id"), "vector").select("vec_id", "first_id")
    asked = stored(asked, "queries")
    searched = asked.select("first_id").distinct()
    parts = max(1, -(-searched.count() // query_rows))
    # One row per list: at most ``max_lists`` for each length.
    shards = F.broadcast(indexed.groupBy("size", "list").agg(F.ceil(F.count("*") / shard_rows).alias("shards")))
    indexed = (indexed.join(shards, ["size", "list"]).withColumn("shard", F.pmod(F.xxhash64("first_id"), "shards"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).drop("shards"))
    probing = (plain.join(searched, "first_id").mapInArrow(listed(probed_share), fields).join(shards, ["size", "list"])
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)))
               .withColumn("part", F.pmod(F.xxhash64("first_id", F.lit("part")), F.lit(parts)).cast("int")).drop("shards"))
    task = ["size", "list", "shard", "part"]
    near = (probing.groupBy(*task).cogroup(indexed.groupBy(*task))
            .applyInArrow(_search(neighbours + 1), "query bigint, first_id bigint, score double"))
    nearest = Window.partitionBy("query").orderBy("score", "first_id")
    near = near.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= neighbours + 1)
    spread = near.join(distinct.select("first_id", "ids"), "first_id").select(
        F.col("query"), "score", F.explode("ids").alias("vec_id"))
    best = spread.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id")))
    best = best.filter(F.col("place") <= neighbours + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("best"))
    own = asked.join(best, asked["first_id"] == best["query"]).select(
        F.col("vec_id").alias("query_id"),
        F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("vec_id")), 1, neighbours).alias("best"))
    return own.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit")["vec_id"].alias("vec_id"), F.col("hit")["score"].alias("score"))
