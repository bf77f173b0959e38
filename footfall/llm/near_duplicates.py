"""Near-duplicate join on the Jaccard similarity of word n-grams.

Texts with the same n-grams form one class and are compared once. MinHash
bands find classes that may be similar; pairs are then judged by a growing
number of MinHash values and dropped as soon as the posterior probability of
reaching the threshold is below a tolerance. What remains is verified exactly.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.hashing import mixed, word_hashes
from footfall.llm.storage import stored

HASHES, BANDS = 128, 32  # four values per band: a pair at 0.8 is missed once in twenty million
STEP = 16  # MinHash values looked at before each decision
TILE = 256  # texts of one group that are compared in one go

_SEEDS = np.random.default_rng(7)
_FLIPS = _SEEDS.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_FACTORS = _SEEDS.integers(0, 1 << 31, HASHES, dtype=np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
#: White space, control characters and ASCII punctuation separate words.
_SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct fingerprints of a text's word n-grams, ignoring case and ASCII punctuation.

    A text with fewer words counts as one n-gram of all its words, and a text
    without words as one of its characters.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    found, _, _ = word_hashes(data, _SEPARATES[data])
    if not len(found):
        found, _, _ = word_hashes(data, np.zeros(len(data), bool))
    width = max(1, min(words, len(found)))
    size = len(found) - width + 1
    total = np.full(max(size, 1), width, np.uint64)
    for k in range(width if len(found) else 0):
        total = (total + found[k:size + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def minhash(grams: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of a set of fingerprints."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(out, ((low[at:at + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=out)
    return out


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Matches among the first n values below which a pair is dropped.

    With a uniform prior, m of n matches give a Beta(m+1, n-m+1) posterior, whose
    tail above the threshold equals a binomial sum.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, 0
        while m <= n:
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                break
            m += 1
        out[n] = m
    return out


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    width = 4096
    for base in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [base, base + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], column[a:b] - base] = 1
        out += block @ block.T
    return out


def _similar(sets: list[np.ndarray], pairs: np.ndarray, threshold: float, least: dict[int, int]) -> np.ndarray:
    """Of the candidate ``pairs`` (a symmetric matrix), those that reach the threshold."""
    values = np.stack([minhash(s) for s in sets])
    a, b = np.nonzero(np.triu(pairs, 1))
    matches = np.zeros(len(a), np.int32)
    for n in range(STEP, HASHES + 1, STEP):
        for at in range(0, len(a), 1 << 16):
            part = slice(at, at + (1 << 16))
            matches[part] += (values[a[part], n - STEP:n] == values[b[part], n - STEP:n]).sum(axis=1, dtype=np.int32)
        alive = matches >= least[n]
        a, b, matches = a[alive], b[alive], matches[alive]
    out = np.zeros(pairs.shape, bool)
    if len(a):
        members = np.unique(np.concatenate([a, b]))
        common = _intersections([sets[m] for m in members])
        sizes = np.array([len(sets[m]) for m in members], float)
        x, y = np.searchsorted(members, a), np.searchsorted(members, b)
        hit = common[x, y] >= threshold * (sizes[x] + sizes[y] - common[x, y]) - 1e-9
        out[a[hit], b[hit]] = out[b[hit], a[hit]] = True
    return out


def _sketch(words: int):
    def run(batches):
        for batch in batches:
            first, second, bands = [], [], []
            for text in batch["text"]:
                grams = shingles(text.as_py(), words)
                first.append(int(grams.sum(dtype=np.uint64).astype(np.int64)))
                second.append(int(mixed(grams ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64)))
                value = np.arange(BANDS, dtype=np.uint64)
                for column in minhash(grams).reshape(BANDS, -1).T:
                    value = mixed(value * np.uint64(31) + column)
                bands.append(value.astype(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "set_a": pa.array(first, pa.int64()), "set_b": pa.array(second, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})
    return run


def _compare(words: int, threshold: float, tolerance: float):
    least = fewest_matches(threshold, tolerance)

    def run(table: pa.Table) -> pa.Table:
        """Links within a group's tile, or between two tiles; connected texts share the smallest id."""
        data = table.select(["root", "i", "j", "tile", "doc_id"]).to_pandas()
        ids, links, roots = [], [], []
        for _, part in data.groupby(["root", "i", "j"], sort=False):
            doc = part["doc_id"].to_numpy()
            sets = [shingles(table["text"][int(k)].as_py(), words) for k in part.index]
            side = part["tile"].to_numpy()
            inside = part["i"].iloc[0] == part["j"].iloc[0]
            linked = _similar(sets, np.full((len(doc), len(doc)), True) if inside else side[:, None] != side, threshold, least)
            label = doc.copy()
            while True:
                lower = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
                if (lower == label).all():
                    break
                label = lower
            ids.append(doc), links.append(linked.sum(axis=1)), roots.append(label)
        return pa.table({"doc_id": np.concatenate(ids), "links": np.concatenate(links).astype(np.int64),
                         "root": np.concatenate(roots)})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Classes of near-duplicate texts: one row per document.

    ``class_id`` is the smallest ``doc_id`` among all texts connected by links,
    ``copy_of`` the smallest one with exactly the same n-grams, and ``n_links``
    the number of other distinct texts whose similarity reaches the threshold.
    Texts without words, null ones included, are equal only to each other. Rows
    without an id are returned unlinked, and repeated rows are returned as often
    as they occur.

    All intermediate tables grow with the documents. They compress well, so Spark
    would take them for small and send them through its driver: their joins merge.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketch(words), "doc_id bigint, set_a bigint, set_b bigint, bands array<bigint>"),
                      "sketches")
    classes = stored(sketches.filter("doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("copy_of")),
                     "classes")
    bands = (sketches.join(classes.hint("merge"), ["set_a", "set_b"]).filter("doc_id = copy_of")
             .select("doc_id", F.posexplode("bands").alias("band", "value")))
    buckets = (bands.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
               .filter("b < last").drop("last"))
    groups = connected_components(
        bands.join(buckets.hint("merge"), ["band", "value"]).filter("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct())
    links = stored(_links(docs, groups, words, threshold, tolerance), "links")
    joined = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("n_links")).withColumnRenamed("doc_id", "copy_of")
    # Each class gets its facts first. Only the last join sees all copies, and Spark can split it where it is skewed.
    facts = (classes.join(joined.withColumnRenamed("id", "copy_of").hint("merge"), "copy_of", "left")
             .join(counts.hint("merge"), "copy_of", "left")
             .select("set_a", "set_b", F.struct(F.coalesce("root", "copy_of").alias("class_id"), "copy_of", "n_links").alias("found")))
    return (sketches.select("doc_id", "set_a", "set_b").join(facts.hint("merge"), ["set_a", "set_b"], "left")
            .withColumn("found", F.when(F.col("doc_id").isNotNull(), F.col("found")))
            .select("doc_id", "found.class_id", "found.copy_of", F.coalesce("found.n_links", F.lit(0)).cast("bigint").alias("n_links")))


def _links(docs: DataFrame, groups: DataFrame, words: int, threshold: float, tolerance: float) -> DataFrame:
    """Compare the texts of each candidate group, in tiles.

    A group of up to ``TILE`` texts is one tile, and small groups share tasks.
    Larger groups are dealt into tiles, and every pair of tiles is a task of its
    own, so no task ever holds a whole large group.
    """
    groups = stored(groups, "groups")
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    cells = F.greatest(F.lit(1), F.ceil(F.lit(groups.count()) / 1000)).cast("bigint")
    placed = groups.join(sizes.hint("merge"), "root").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select(
        F.col("id").alias("doc_id"), "root", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("root"), cells))
        .otherwise(F.xxhash64("root", F.least("tile", "other"), F.greatest("tile", "other"))).alias("cell"))
    texts = docs.join(groups.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    return (texts.join(placed.hint("merge"), "doc_id").groupBy("cell")
            .applyInArrow(_compare(words, threshold, tolerance), "doc_id bigint, links bigint, root bigint"))


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id.

    Rows without an id stay. Of rows that repeat an id, all stay or none.
    """
    found = near_duplicates(docs, **settings).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(found.hint("merge"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
