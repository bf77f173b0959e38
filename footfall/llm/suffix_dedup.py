"""Exact removal of byte strings that repeat across documents.

A blockwise suffix sort with a difference cover. Suffixes that start at the
positions of a cover are ranked first: for two equal strings of ``length`` bytes
there is an offset below ``PERIOD`` at which both have a cover position. So a
suffix is settled without being sorted if no cover suffix near its start repeats. The
others are dealt into buckets, and each task sorts one bucket at a time.

Only equality within ``length`` bytes matters here, so suffixes are ordered by
64-bit fingerprints of their first bytes instead of alphabetically.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from footfall.llm.hashing import distinct, runs, window_hashes_at
from footfall.llm.storage import stored

PERIOD = 21
#: A perfect difference set: every distance modulo 21 occurs between two of these positions.
COVER = (0, 1, 4, 14, 16)
BLOCK_BYTES = 4 << 20
BUCKET_KEYS = 2 << 20
TURNS = 2  # the suffix buckets are shuffled in this many turns, which bounds the disk they need

_FILTER = 1 << 23  # positions of the table that recalls repeated cover suffixes within a block


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by leading bits, so that sorted keys fall into buckets in order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class _Block:
    """Texts of a block as one byte buffer, with the positions where strings may start."""

    def __init__(self, texts, length: int):
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - [len(t) for t in texts]
        self.length, self.width = length, length - PERIOD + 1
        pattern = np.zeros(PERIOD, bool)
        pattern[list(COVER)] = True
        pattern = np.resize(pattern, max([len(t) for t in texts], default=0))
        self.cover = np.concatenate([pattern[:len(t)] for t in texts]) if texts else pattern
        for end, start in zip(self.ends, self.starts):  # no room for a whole key
            self.cover[max(start, end - self.width + 1):end] = False
        self.at = np.flatnonzero(self.cover)
        self.keys = window_hashes_at(self.buffer, self.width, self.at)

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the strings with a repeated cover suffix near their start, and their fingerprints."""
        last = len(self.buffer) - self.length + 1
        if last <= 0 or not len(repeated):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        repeated = distinct(repeated)
        known = np.zeros(_FILTER, bool)  # settles most keys without a search
        known[repeated & np.uint32(_FILTER - 1)] = True
        keys = self.keys.astype(np.uint32)
        maybe = np.flatnonzero(known[keys & np.uint32(_FILTER - 1)])
        place = np.minimum(np.searchsorted(repeated, keys[maybe]), len(repeated) - 1)
        again = np.zeros(len(self.buffer) + 1, np.int32)
        again[self.at[maybe[repeated[place] == keys[maybe]]] + 1] = 1
        again = np.cumsum(again, dtype=np.int32)
        open_ = np.zeros(len(self.buffer), bool)
        open_[:last] = again[PERIOD:PERIOD + last] > again[:last]
        for end, start in zip(self.ends, self.starts):
            open_[max(start, end - self.length + 1):end] = False
        at = np.flatnonzero(open_)
        return at, window_hashes_at(self.buffer, self.length, at)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte from the lowest, without the bytes that are always zero."""
    gaps = np.diff(keys, prepend=keys.dtype.type(0))
    planes = np.ascontiguousarray(gaps.view(np.uint8).reshape(len(gaps), -1).T)
    used = max(1, (int(gaps[1:].max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + keys[:1].tobytes() + planes[:used, 1:].tobytes()


def _unpacked(data: bytes, kind=np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    count = (len(data) - 1 - size) // data[0]
    planes = np.zeros((size, count + 1), np.uint8)
    planes[:data[0], 1:] = np.frombuffer(data, np.uint8, offset=1 + size).reshape(data[0], count)
    gaps = np.ascontiguousarray(planes.T).view(kind).reshape(-1)
    gaps[0] = np.frombuffer(data, kind, 1, 1)[0]
    return np.cumsum(gaps, dtype=kind)


def _blobs(keys: np.ndarray, buckets: int, block: int, short: bool = False) -> dict[str, list]:
    """Sorted keys cut into their buckets.

    ``short`` keeps half of each key, its lower 32 bits, in order; with the
    bucket that tells cover suffixes apart well enough.
    """
    pack = (lambda k: _packed(np.sort(k.astype(np.uint32)))) if short else _packed
    cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    return {"bucket": used.tolist(), "block": [block] * len(used),
            "keys": [pack(keys[cuts[k]:cuts[k + 1]]) for k in used]}


_KEYS = "bucket bigint, block bigint, keys binary"
_KEY_SCHEMA = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())])


def _cover_keys(length: int, buckets: int):
    """Distinct cover keys of each stretch of texts; those found twice there are sent twice."""
    def run(batches):
        for batch in batches:
            texts, blocks = batch["text"].to_pylist(), batch["__block"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for low, high in zip(edges[:-1], edges[1:]):
                for a, b in runs([len(t or "") for t in texts[low:high]], BLOCK_BYTES):
                    keys = np.sort(_Block(texts[low + a:low + b], length).keys)
                    third = np.zeros(len(keys), bool)
                    third[2:] = keys[2:] == keys[:-2]
                    yield pa.RecordBatch.from_pydict(_blobs(keys[~third], buckets, int(blocks[low]), short=True), _KEY_SCHEMA)
    return run


def _repeated(table: pa.Table) -> pa.Table:
    """For each block, its keys of this bucket that occur twice or more anywhere."""
    parts = [_unpacked(k, np.uint32) for k in table["keys"].to_pylist()]
    keys = np.sort(np.concatenate(parts))
    again = distinct(keys[1:][keys[1:] == keys[:-1]])
    blocks, found = table["block"].to_pylist(), {}
    for block, part in zip(blocks, parts):
        part = distinct(part)
        if len(again):
            part = part[again[np.minimum(np.searchsorted(again, part), len(again) - 1)] == part]
            found.setdefault(block, []).append(part)
    found = {b: distinct(np.concatenate(p)) for b, p in found.items()}
    bucket = table["bucket"][0].as_py()
    return pa.table({"bucket": [bucket] * len(found), "block": list(found), "keys": [_packed(p) if len(p) else b"" for p in found.values()]},
                    _KEY_SCHEMA)


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes; for each block, one bit per key: does an earlier block hold it?"""
    table = table.sort_by("block")
    parts = [_unpacked(k) for k in table["keys"].to_pylist()]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    earlier = np.zeros(len(keys), bool)
    earlier[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    bits = np.split(earlier, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"bucket": table["bucket"], "block": table["block"], "keys": [np.packbits(b).tobytes() for b in bits]},
                    _KEY_SCHEMA)


def _in_order(texts: pa.Table) -> pa.Table:
    return texts.sort_by([("__id", "ascending"), ("text", "ascending")])


def _repeated_keys(verdicts: pa.Table) -> np.ndarray:
    keys = [_unpacked(k, np.uint32) for k in verdicts["keys"].to_pylist() if k]
    return np.concatenate([np.empty(0, np.uint32), *keys])


def _suffix_keys(length: int, buckets: int, turn: int):
    """Keys of the suffixes that are still open, for the buckets of one turn."""
    def run(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _KEY_SCHEMA.empty_table()
        _, keys = _Block(_in_order(texts)["text"].to_pylist(), length).candidates(_repeated_keys(verdicts))
        keys = keys[_bucket(keys, buckets) % TURNS == turn]
        return pa.table(_blobs(distinct(keys), buckets, texts["__block"][0].as_py()), _KEY_SCHEMA)
    return run


def _whole_characters(gone: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Mark all bytes of every UTF-8 character that has a marked byte."""
    first = np.flatnonzero((buffer & 0xC0) != 0x80)
    if not len(first):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(buffer)))


def _cut(length: int, schema: pa.Schema, characters: bool):
    def run(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        texts = _in_order(texts)
        kind = verdicts["kind"].to_numpy()
        block = _Block(texts["text"].to_pylist(), length)
        at, keys = block.candidates(_repeated_keys(verdicts.filter(pa.array(kind == 0))))
        ids = texts["__id"].to_numpy()
        number = np.cumsum(np.concatenate(([0], ids[1:] != ids[:-1]))) if len(ids) else ids
        owner = number[np.searchsorted(block.ends, at, side="right")]
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(keys)]
        ranks = ordered[new]
        first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(keys) else order
        back = np.empty(len(keys), np.int64)
        back[order] = np.cumsum(new) - 1
        earlier = np.zeros(len(ranks), bool)
        ranked = verdicts.filter(pa.array(kind == 1)).sort_by("bucket")
        if len(ranks):
            bits, place = ranked["keys"].to_pylist(), 0
            sizes = np.bincount(_bucket(ranks, ranked["buckets"][0].as_py()))
            for size, packed in zip(sizes[sizes > 0], bits, strict=True):
                earlier[place:place + size] = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
                place += size
        hit = at[earlier[back] | (owner > owner[first][back])]
        edge = np.zeros(len(block.buffer) + 1, np.int32)
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + length, -1)
        gone = np.cumsum(edge[:-1]) > 0
        if characters:
            gone = _whole_characters(gone, block.buffer)
        kept, removed, spans = [], [], []
        for start, end in zip(block.starts, block.ends):
            part = gone[start:end]
            kept.append(block.buffer[start:end][~part].tobytes())
            removed.append(int(part.sum()))
            spans.append(int((np.diff(part.astype(np.int8), prepend=0) == 1).sum()))
        out = texts.drop_columns(["__block", "__id"])
        columns = [*out.columns, pa.array(kept, pa.binary()), pa.array((block.ends - block.starts), pa.int64()),
                   pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.table(columns, names=schema.names).cast(schema)
    return run


def remove_repeats(docs: DataFrame, length: int = 50, characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that a smaller ``doc_id`` also holds.

    Adds ``__kept`` (the remaining bytes of the UTF-8 text), ``__n_bytes``,
    ``__n_removed`` and ``__n_spans`` to the rows. Strings are judged on the
    input, never match across documents, and may overlap. A null text is empty.
    Rows that share an id do not remove anything from each other, and a null id
    counts as larger than all others. With ``characters``, a character that loses
    some of its bytes loses all of them, so what remains is valid UTF-8.
    ``length`` must be at least 30, and column names that start with ``__`` are
    reserved.
    """
    if length < PERIOD + 9:
        raise ValueError(f"length must be at least {PERIOD + 9}")
    largest = (1 << 63) - 1
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    n_blocks = max(1, -(-total // BLOCK_BYTES))
    # Ranges of ids: a string of an earlier block always belongs to a smaller id.
    blocks = stored(docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(largest)))
                    .repartitionByRange(n_blocks, "__id").withColumn("__block", F.spark_partition_id().cast("bigint")),
                    "blocks")
    covers = max(1, total * len(COVER) // PERIOD // BUCKET_KEYS)
    repeated = stored(blocks.select("text", "__block").mapInArrow(_cover_keys(length, covers), _KEYS)
                      .groupBy("bucket").applyInArrow(_repeated, _KEYS), "cover-ranks")
    texts = blocks.select("text", "__id", "__block")
    buckets = max(1, total // 4 // BUCKET_KEYS)
    verdicts = repeated.withColumn("kind", F.lit(0))
    for turn in range(TURNS):
        earlier = stored(texts.groupBy("__block").cogroup(repeated.groupBy("block"))
                         .applyInArrow(_suffix_keys(length, buckets, turn), _KEYS)
                         .groupBy("bucket").applyInArrow(_seen_earlier, _KEYS), "suffix-ranks")
        verdicts = verdicts.unionByName(earlier.withColumn("kind", F.lit(1)))
    verdicts = verdicts.withColumn("buckets", F.lit(buckets))
    schema = StructType([*docs.schema.fields, StructField("__kept", BinaryType()),
                         *[StructField(c, LongType()) for c in ("__n_bytes", "__n_removed", "__n_spans")]])
    from pyspark.sql.pandas.types import to_arrow_schema

    return (blocks.groupBy("__block").cogroup(verdicts.groupBy("block"))
            .applyInArrow(_cut(length, to_arrow_schema(schema), characters), schema))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated strings cut from their texts, and ``n_chars`` updated.

    A character that loses only some of its bytes is dropped as a whole. The
    documents may have any other columns, and an empty table stays empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    cut = remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")), length, characters=True)
    changed = F.col("__n_removed") > 0
    new = {"text": F.col("__kept").cast("string")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
    old = {c: F.col("text") if c == "text" else F.col("others")[c] for c in docs.columns}
    return cut.select(*[F.when(changed, new[c]).otherwise(old[c]).alias(c) if c in new else old[c].alias(c) for c in docs.columns])
