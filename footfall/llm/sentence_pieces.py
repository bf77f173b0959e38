"""SentencePiece encoding and decoding that handles each distinct word once.

No piece of the model reaches across the border between two words, so a text's
ids are those of its words. Each distinct word is encoded by the model's own
encoder, which replays the merges the vocabulary was trained with.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_CACHE_WORDS = 600_000


class PieceModel:
    """A SentencePiece model file with byte fallback that keeps texts as they are."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.surface = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.surface.append(b"")
            elif re.search(f"[^{MARK}]{MARK}", piece):
                raise ValueError(f"piece {piece!r} spans two words")
            else:
                self.surface.append(piece.replace(MARK, " ").encode())
        # The encoder puts a mark before every text but an empty one.
        self.known: dict[str, list[int]] = {MARK: [model.piece_to_id(MARK)]}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, with a mark before its first word as the model expects."""
        split = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self.known
        words = list({w for words in split for w in words if w not in known})
        new = dict(zip(words, self.model.encode([w[1:] for w in words], num_threads=1)))
        if len(known) < _CACHE_WORDS:
            known |= new
            new = known
        return [[i for w in words for i in (known.get(w) or new[w])] for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; the mark before its first word is dropped."""
        return b"".join([self.surface[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """One model per worker process, so that later tasks know the frequent words."""
    return PieceModel(path)


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, n_tokens`` and whether decoding gives the text back (``restored``).

    A null text is encoded as an empty one, which has no tokens. A text that
    already holds the mark character is decoded with spaces in its place and is
    therefore not restored. ``model`` is a file that every worker can read.
    """
    def run(batches):
        pieces = _model(model)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            sizes = [0, *accumulate(len(t) for t in texts)]
            first = 0
            while first < len(texts):  # about a million characters at a time
                end = first + 1
                while end < len(texts) and sizes[end + 1] - sizes[first] < 1 << 20:
                    end += 1
                ids = pieces.encode(texts[first:end])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(len, ids), pa.int64()),
                     pa.array([pieces.decode(i) == t for i, t in zip(ids, texts[first:end])], pa.bool_())],
                    names=["doc_id", "ids", "n_tokens", "restored"])
                first = end

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, n_tokens bigint, restored boolean")
