"""Hard negatives of anchor vectors by Fagin's threshold algorithm.

Candidates lie in one sorted list per dimension. An anchor reads each list from
the end that its own sign favours, scores every row it meets in full, and stops
as soon as no unread row can reach the places it still has to fill.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

_EXACT = 1 << 53  # integers below are exact in double precision


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled with zeros up to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class SortedLists:
    """Candidate vectors with one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors, self.floats = vectors, vectors.astype(np.float64)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(anchor).max(initial=0)) * max(1, len(anchor)) < _EXACT:
            return (self.floats[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def read(self, anchor: np.ndarray):
        """Yield ``rows, scores, bound``: newly met rows, and the most that an unread row can score."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, depth, step, size = np.zeros(len(self.ids), bool), 0, 16, len(self.ids)
        while depth < size:
            until = min(depth + step, size)
            new = np.zeros(size, bool)
            new[self.order[size - until:size - depth, up]] = True
            new[self.order[depth:until, down]] = True
            if until == size:  # also rows that only dimensions without a weight list
                new[:] = True
            rows = np.flatnonzero(new & ~met)
            met[rows] = True
            bound = int(self.sorted[size - until, up] @ anchor[up] + self.sorted[until - 1, down] @ anchor[down])
            yield rows, self.scores(rows, anchor), bound if until < size else None
            depth, step = until, 2 * step


def _fill(window: dict, ids: np.ndarray, scores: np.ndarray, wanted: int) -> None:
    """Merge candidates into a window's best ones."""
    fits = (scores >= window["low"]) & (scores <= window["high"]) & (scores >= window["last"])
    if fits.any():
        ids, scores = np.concatenate([window["ids"], ids[fits]]), np.concatenate([window["scores"], scores[fits]])
        best = np.lexsort((ids, -scores))[:wanted]
        window["ids"], window["scores"] = ids[best], scores[best]
        if len(best) == wanted:
            window["last"] = int(scores[best[-1]])


def _scan(anchors: list[tuple], width: int, wanted: int, same_label: bool):
    """Search every batch for all anchors ``(id, label, vector, [(key, low, high)])``."""
    def run(batches):
        least = np.iinfo(np.int64).min
        tasks = [(id, label, vector, [dict(key=k, low=low, high=high, last=least, ids=np.empty(0, np.int64), scores=np.empty(0, np.int64))
                                      for k, low, high in windows]) for id, label, vector, windows in anchors]
        for batch in batches:
            ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], width)
            parts = {None: SortedLists(ids, labels, vectors)} if not same_label else {
                x: SortedLists(ids[labels == x], labels[labels == x], vectors[labels == x]) for x in np.unique(labels).tolist()}
            for id, label, vector, windows in tasks:
                lists = parts.get(label if same_label else None)
                for rows, scores, bound in lists.read(vector) if lists else ():
                    allowed = lists.ids[rows] != id if same_label else lists.labels[rows] != label
                    rows, scores = rows[allowed], scores[allowed]
                    for window in windows:
                        _fill(window, lists.ids[rows], scores, wanted)
                    if bound is not None and all(bound < max(w["low"], w["last"]) for w in windows):
                        break
        found = [(id, w["key"], i, s) for id, _, _, windows in tasks for w in windows for i, s in zip(w["ids"].tolist(), w["scores"].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 4,
                                         names=["anchor_id", "positive_id", "vec_id", "score"])
    return run


def _nearest(rows: DataFrame, anchors: list[tuple], width: int, wanted: int, same_label: bool, name: str) -> DataFrame:
    found = rows.mapInArrow(_scan(anchors, width, wanted, same_label),
                            "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted), name)


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Usable rows as ``vec_id, label, vector`` with each component x as floor(``scale`` * x).

    Rows with a null id, label or vector, or with a null or non-finite component
    are left out. Of rows that share an id, the one with the smallest label and
    vector counts.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(
        F.col("label").cast("bigint").alias("label"), F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def hard_negatives(embeddings: DataFrame, anchor_ids, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   block_rows: int = 20_000) -> DataFrame:
    """Negatives that score almost as high as an anchor's positives.

    ``anchor_ids`` is a condition on ``vec_id``. A score is the inner product of
    integer vectors. An anchor's positives are its highest-scoring other rows of
    the same label. For each of them the highest-scoring rows of other labels
    are returned whose scores lie between ``least_percent`` percent of the
    positive's score and that score: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ties go to the smaller id. A
    positive with a score below 0 has no such rows.

    Anchors are searched in blocks of ``block_rows``, each against all rows.
    Vectors of unequal length compare as if the shorter one ended in zeros. See
    ``integer_vectors`` for rows that take no part. An empty table gives no rows.
    """
    rows = stored(integer_vectors(embeddings), "integer-vectors")
    facts = rows.agg(F.count(F.when(anchor_ids, 1)).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    out = embeddings.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                  "positive_score bigint, negative_score bigint")
    blocks, width = -(-facts["anchors"] // block_rows), facts["width"] or 0
    whole = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    for block in range(blocks):
        chosen = rows.filter(anchor_ids & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).collect()
        vector = {r["vec_id"]: (r["label"], np.array(r["vector"] + [0] * (width - len(r["vector"])), np.int64)) for r in chosen}
        near = _nearest(rows, [(i, label, v, [(None, *whole)]) for i, (label, v) in vector.items()], width, positives, True, "positives")
        windows: dict[int, list] = {}
        for r in near.collect():  # at most ``positives`` rows for each anchor of the block
            if r["score"] >= 0:
                windows.setdefault(r["anchor_id"], []).append((r["vec_id"], -(-least_percent * r["score"] // 100), r["score"]))
        asked = [(i, *vector[i], w) for i, w in windows.items()]
        hard = _nearest(rows, asked, width, negatives, False, "negatives")
        scores = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        out = out.unionByName(hard.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
