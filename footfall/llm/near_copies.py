"""Near-duplicates through an inverted index of MinHash signatures.

Every distinct shingle set is posted under each coordinate-value pair of its
signature. A coordinate combines several MinHash values, so that unlike sets
hardly ever collide however many there are. Two sets count as candidates when
they collide in at least ``MATCHES`` coordinates, so it is enough to merge the
rarest postings of each set (its prefix) and to skip the most frequent ones.
Links are confirmed on the full sets.

Merged postings form groups around a hub, the member with the most common
signature. Each member is first compared with its hub. Only members unlike the
hub are then compared with the rest of the group, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.hashing import mixed, word_hashes
from footfall.llm.storage import stored

COORDINATES, COMBINED, MATCHES = 32, 3, 3  # a pair at 0.8 collides less often once in sixteen million
BLOCK = 100_000  # shingles that a block of texts holds together

_SEEDS = np.random.default_rng(23)
_HASHES = COORDINATES * COMBINED
_FLIPS = _SEEDS.integers(0, 1 << 32, _HASHES, dtype=np.uint64).astype(np.uint32)
_FACTORS = _SEEDS.integers(0, 1 << 31, _HASHES, dtype=np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # changes A-Z only
_SPACES = np.array([chr(b) in " \t\n\x0b\x0c\r" for b in range(256)])


def word_pairs(text: str | None) -> np.ndarray:
    """Sorted fingerprints of a text's distinct two-word shingles, ignoring the case of A-Z.

    A single word counts as one shingle. A text without words has none.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    words, _, _ = word_hashes(data, _SPACES[data])
    if len(words) < 2:
        return words
    return np.unique(mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The value of a shingle set for each coordinate."""
    low = (mixed(shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    out = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(out, ((low[at:at + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=out)
    value = np.zeros(COORDINATES, np.uint64)
    for part in out.reshape(COMBINED, COORDINATES):
        value = mixed(value * np.uint64(31) + part)
    return value.view(np.int64)


def _sketch(batches):
    for batch in batches:
        sets = [word_pairs(t.as_py()) for t in batch["text"]]
        total = lambda s: int(s.sum(dtype=np.uint64).astype(np.int64))
        values = np.concatenate([signature(s) for s in sets]) if sets else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([total(s) for s in sets], pa.int64()),
             pa.array([total(mixed(s ^ np.uint64(0x5DEECE66D))) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(np.arange(0, len(values) + 1, COORDINATES, dtype=np.int32), pa.array(values))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other shingle sets reach the similarity with ``one``."""
    sizes = np.array([len(o) for o in others])
    every = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Compare the ``asks`` rows of each cell with all rows of it.

        Texts that get connected are returned with the smallest id among them.
        """
        table = table.sort_by([("hub", "ascending"), ("i", "ascending"), ("j", "ascending")])
        cell = np.stack([table[c].to_numpy() for c in ("hub", "i", "j")])
        bounds = [0, *(np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1), table.num_rows]
        found = []
        for start, end in zip(bounds, bounds[1:]):
            part = table.slice(start, end - start)
            ids, sets = part["doc_id"].to_numpy(), [word_pairs(t.as_py()) for t in part["text"]]
            sizes = np.array([len(s) for s in sets])
            values = part["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            root = ids.copy()
            for a in np.flatnonzero(part["asks"].to_numpy(zero_copy_only=False)):
                near = ((values == values[a]).sum(axis=1) >= MATCHES) & (root != root[a])
                near &= 100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])
                near = np.flatnonzero(near)
                if len(near):
                    joined = np.isin(root, root[[a, *near[_linked(sets[a], [sets[b] for b in near], percent)]]])
                    root[joined] = root[joined].min()
            found.append((np.full(len(ids), part["hub"][0].as_py()), ids, root))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["hub", "doc_id", "root"])
    return run


def _postings(sets: DataFrame) -> DataFrame:
    """Prefix postings ``place, value, doc_id, common`` of every set.

    A posting that no other set shares cannot collide. Of the others, all but
    the ``MATCHES - 1`` most frequent are needed to meet every candidate once.
    """
    posted = sets.select("doc_id", F.posexplode("signature").alias("place", "value"))
    shared = posted.groupBy("place", "value").agg(F.count("*").alias("n")).filter("n > 1")
    merged = posted.join(shared, ["place", "value"]).groupBy("doc_id").agg(
        F.sum(F.log("n")).alias("common"), F.sort_array(F.collect_list(F.struct("n", "place", "value"))).alias("posts"))
    prefix = F.slice("posts", F.lit(1), F.size("posts") - MATCHES + 1)
    return (merged.filter(F.size("posts") >= MATCHES).select("doc_id", "common", F.explode(prefix).alias("p"))
            .select("p.place", "p.value", "doc_id", "common"))


def _confirm(docs: DataFrame, sets: DataFrame, cells: DataFrame, percent: int, name: str) -> DataFrame:
    """Compare the texts of ``cells`` (``hub, i, j, doc_id, asks``); small cells share tasks."""
    cells = stored(cells.join(sets.select("doc_id", "n_shingles", "signature"), "doc_id"), f"{name}-cells")
    sizes = cells.groupBy("hub", "i", "j").agg(F.sum("n_shingles").alias("n"))
    tasks = sizes.agg(F.ceil(F.sum("n") / (4 * BLOCK)).cast("bigint")).first()[0] or 1
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
             .join(cells.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]))
    return stored(cells.join(texts, "doc_id").groupBy(F.pmod(F.xxhash64("hub", "i", "j"), F.lit(tasks)).alias("task"))
                  .applyInArrow(_compare(percent), "hub bigint, doc_id bigint, root bigint"), name)


def _blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Cells that compare members unlike their hub with all others of the group.

    Both kinds of members are dealt into blocks of bounded size, and each pair
    of blocks with unlike members is a cell. Members like the hub are connected
    already and never meet each other.
    """
    sized = groups.join(sets.select("doc_id", "n_shingles"), "doc_id")
    count = lambda like: F.ceil(F.sum(F.when(F.col("like") == like, F.col("n_shingles"))) / BLOCK).cast("int")
    sizes = sized.groupBy("hub").agg(count(False).alias("unlike"), count(True).alias("alike")).filter("unlike is not null")
    own = F.when(F.col("like"), F.col("unlike") + F.pmod(F.xxhash64("doc_id"), "alike")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "unlike")).cast("int")
    placed = sized.join(sizes, "hub").withColumn("own", own)
    every = F.sequence(F.lit(0), F.col("unlike") + F.col("alike") - 1)
    partners = F.filter(every, lambda x: (x != F.col("own")) & (F.least(x, "own") < F.col("unlike")))
    return placed.withColumn("other", F.explode(partners)).select(
        "hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id",
        (F.col("own") < F.col("other")).alias("asks"))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, n_shingles, component_id``, one row per document.

    Two texts are linked if they share at least ``percent`` percent of their
    distinct two-word shingles. ``component_id`` is the smallest ``doc_id`` that
    links lead to. Null texts and those without words are linked with nothing.
    Repeated rows are returned as often as they occur; rows that share an id
    should share their text. Rows without an id are returned without a component.
    Other columns are ignored, and an empty table gives no rows.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(ids.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"),
                      "signatures")
    known = sketches.filter("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    sets = stored(known.groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", "first.*"), "sets")
    postings = stored(_postings(sets), "postings")
    hubs = postings.groupBy("place", "value").agg(F.max(F.struct("common", "doc_id"))["doc_id"].alias("hub"))
    members = stored(postings.join(hubs, ["place", "value"]).select("hub", "doc_id").distinct(), "members")
    # Every block of a group's members meets the hub in a cell of its own.
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / 256).cast("int").alias("blocks"))
    dealt = members.join(sizes, "hub").withColumn("asks", F.col("doc_id") == F.col("hub"))
    place = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    cells = dealt.withColumn("i", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(place))))
    stars = _confirm(ids, sets, cells.select("hub", "i", F.lit(0).alias("j"), "doc_id", "asks"), percent, "stars")
    hub_roots = stars.filter("doc_id = hub").select("hub", "root").distinct()
    like = stars.join(hub_roots.withColumn("like", F.lit(True)), ["hub", "root"], "left")
    groups = like.groupBy("hub", "doc_id").agg(F.max(F.coalesce("like", F.lit(False))).alias("like"))
    rest = _confirm(ids, sets, _blocks(groups, sets), percent, "rest")
    links = stars.unionByName(rest).filter("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    joined = connected_components(links.distinct())
    facts = sets.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("root", "doc_id").alias("component"))
    # Only this last join sees all copies, and Spark can split it where it is skewed.
    return (sketches.drop("signature").join(facts, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
