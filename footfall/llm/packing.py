"""Best-fit packing of tokenised documents into fixed-length sequences.

Each partition packs its pieces by best-fit decreasing. Dual feasible functions
give a lower bound on the number of sequences any packing needs. Where the
bound certifies the count, the packing stands; partitions with a gap exchange
the documents of their loosest sequences and pack those again.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.hashing import runs
from footfall.llm.storage import stored

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_CACHE_WORDS = 600_000
_CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to str.split(), but not to tokenizers
_WORDS = re.compile(r"(?:[\x1c-\x1f]|\S)+")
_TAILS = ".,;:!?*%&$#|)\""  # punctuation that often follows a word


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Right for byte-pair tokenizers that lower-case words, mark their ends, drop
    white space and split letters from other characters. Words of letters with
    punctuation behind them share the ids of the bare lower-case word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.ends[i] = piece.endswith("</w>")
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encode_each(self, words: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(f.ids, "<u4").tobytes() for w, f in zip(words, found)}

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Encode many words of letters in one go; each has one piece that marks its end."""
        out = {}
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            raw = ids.tobytes()
            out.update({w: raw[a:b] for w, a, b in zip(part, cuts, cuts[1:])} if len(cuts) == len(part) + 1
                       else self._encode_each(part))
        return out

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        plain, others = {}, []
        for word in words:
            core = word.rstrip(_TAILS)
            low = core.lower()
            if low.isalpha() and "\u03a3" not in core:  # capital sigma has two lower-case forms
                plain[word] = low, word[len(core):]
            else:
                others.append(word)
        parts = {p for pair in plain.values() for p in pair if p and p not in self.parts}
        letters = [p for p in parts if p.isalpha()]
        fresh = self._encode_letters(letters) | self._encode_each([p for p in parts if not p.isalpha()])
        self.parts |= fresh
        ids = self.parts.__getitem__
        out = {w: ids(low) + ids(tail) if tail else ids(low) for w, (low, tail) in plain.items()}
        if len(self.parts) > _CACHE_WORDS:
            self.parts = {p: ids(p) for pair in plain.values() for p in pair if p}
        return out | self._encode_each(others)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [_WORDS.findall(t) if any(c in t for c in _CONTROLS) else t.split() for t in texts]
        held = set().union(*split)
        self.words |= self._encode_new(list(held - self.words.keys()))
        ids = self.words.__getitem__
        out = [b"".join(map(ids, words)) for words in split]
        if len(self.words) > _CACHE_WORDS:  # frequent words are among the last texts, too
            self.words = {w: ids(w) for w in held}
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the frequent words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def _cut(path: str, capacity: int, end_id: int):
    def run(batches):
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, texts = [], [t or "" for t in batch["text"].to_pylist()]
            encoded = (ids for a, b in runs(map(len, texts), 1 << 22) for ids in encoder.encode(texts[a:b]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Fewest sequences that can hold pieces of these lengths, before rounding up.

    The largest of several dual feasible functions' sums: the plain volume, the
    functions that round each length to a k-th of the capacity, and those that
    drop short pieces and count long ones in full.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = float((size * count).sum() / capacity)
    for k in range(1, 21):
        whole = size * (k + 1) % capacity == 0
        best = max(best, float((np.where(whole, size / capacity, (size * (k + 1) // capacity) / k) * count).sum()))
    for least in np.unique(np.concatenate([size[size <= capacity // 2], capacity - size[size > capacity // 2]])):
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, float((value * count).sum() / capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of each piece, and the free room of each sequence."""
    where, free = np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(0)
        where[item], left = number, room - need
        free[number] = left
        by_room[left].append(number)
        rooms |= 1 << left
    return where, np.array(free, np.int64)


_PLACED = "doc_id bigint, piece int, length bigint, row bigint, sequence bigint, offset bigint, open boolean"


def _pack(capacity: int, last: bool):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Pack one partition; unless this is the last round, hand back the sequences behind its gap."""
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        lengths = table["length"].to_numpy()
        where, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) - lower_bound(lengths, capacity)
        again = np.zeros(len(free), bool)
        if not last and gap > 1e-9:
            # Enough loose sequences that their free room is several times the gap.
            loose = np.argsort(-free, kind="stable")
            again[loose[:int(np.searchsorted(np.cumsum(free[loose]), 4 * gap * capacity)) + 1]] = True
        order = np.argsort(where, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate(([True], where[order][1:] != where[order][:-1])) if len(order) else np.empty(0, bool)
        begins = np.maximum.accumulate(np.where(first, ends - lengths[order], 0)) if len(order) else ends
        table = table.take(pa.array(order))
        # A sequence is named after the row of its first piece, which no other sequence holds.
        named = table["row"].to_numpy()[np.flatnonzero(first)][np.cumsum(first) - 1] if len(order) else ends
        return pa.table({"doc_id": table["doc_id"], "piece": table["piece"], "length": table["length"], "row": table["row"],
                         "sequence": named, "offset": ends - lengths[order] - begins, "open": again[where[order]]})
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   partition_rows: int = 50_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; only documents longer
    than ``capacity`` are cut. Returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``. Null and empty texts hold just the
    end token. ``tokenizer`` is the path of a tokenizers file every worker can
    read. Repeated rows are packed as often as they occur.
    """
    pieces = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                    .mapInArrow(_cut(tokenizer, capacity, end_id), _PIECES)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    waiting = pieces.filter(F.col("length") < capacity).select("doc_id", "piece", "length", "row")
    full = pieces.filter(F.col("length") == capacity).select("row", F.col("row").alias("sequence"), F.lit(0).cast("bigint").alias("offset"))
    settled, count, groups = [full], waiting.count(), None
    while count:
        # Each exchange happens among fewer partitions, none far above the usual size.
        fewer = max(1, groups // 2) if groups else count
        groups = min(-(-count // partition_rows), fewer)
        last = groups == 1 or count > 4 * partition_rows * groups
        packed = stored(waiting.groupBy(F.pmod(F.xxhash64("row", F.lit(len(settled))), F.lit(groups)).alias("part"))
                        .applyInArrow(_pack(capacity, last), _PLACED), "packed")
        settled.append(packed.filter("not open").select("row", "sequence", "offset"))
        waiting = packed.filter("open").select("doc_id", "piece", "length", "row")
        count = waiting.count()
    placed = settled[0]
    for more in settled[1:]:
        placed = placed.unionByName(more)
    return pieces.join(placed, "row").select("doc_id", "piece", "start", "length", "ids_crc32",
                                             F.col("sequence").alias("sequence_id"), "offset")
