"""Packing of documents into fixed-length training sequences.

Every sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens. A document's full-length stretches fill sequences of their own; the rest
go to a waiting list, from which a sequence takes the piece whose demands align best with what
it has left, by the dot product of the two vectors in units of the limits. When nothing fits
and the gap is worth it, a waiting piece is cut to fill it.

Each task packs the documents it reads, so nothing is shuffled and memory holds one waiting
list. Only a task's last sequence may end short.
"""

from __future__ import annotations

import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import byte_bpe

WORD = 4  # bytes of an id


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and the gap below which it counts as full."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    gap: int = 8


@dataclass(frozen=True)
class Piece:
    """A stretch of a document: packed ids, where it starts, how many ids the document has."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // WORD

    @property
    def loss_tokens(self) -> int:
        # Nothing precedes a document's first token, so it is never predicted.
        return self.length - (self.start == 0)

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[: at * WORD], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[at * WORD :], self.doc_tokens),
        )


class WaitingList:
    """Pieces that wait for a sequence, with their demands as rows of one matrix."""

    def __init__(self, limits: Limits, size: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.size = size
        self.pieces: list[Piece] = []
        self.demands = np.zeros((2 * size, 3))

    def __len__(self) -> int:
        return len(self.pieces)

    def add(self, piece: Piece) -> None:
        self.demands[len(self.pieces)] = (piece.length, 1, piece.loss_tokens)
        self.pieces.append(piece)

    def take(self, index: int) -> Piece:
        piece, last = self.pieces[index], self.pieces.pop()
        if index < len(self.pieces):
            self.pieces[index] = last
            self.demands[index] = self.demands[len(self.pieces)]
        return piece

    def next_sequence(self, limits: Limits) -> list[Piece]:
        """Take the pieces of one sequence."""
        left, chosen = self.limits.copy(), []
        while self.pieces and left.min() > 0:
            demands = self.demands[: len(self.pieces)]
            fits = (demands <= left).all(axis=1)
            if fits.any():
                alignment = (demands / self.limits) @ (left / self.limits)
                piece = self.take(int(np.argmax(np.where(fits, alignment, -1.0))))
            elif left[0] > limits.gap and left[2] > limits.gap:
                room = int(min(left[0], left[2]))
                piece, rest = self.take(int(np.argmax(demands[:, 0]))).cut(room)
                self.add(rest)
            else:
                break
            chosen.append(piece)
            left -= (piece.length, 1, piece.loss_tokens)
        return chosen


def pack_pieces(
    documents: Iterable[tuple[int | None, bytes]], limits: Limits, waiting: int = 1024
) -> Iterator[list[Piece]]:
    """Sequences, each a list of pieces, of (id, packed ids) documents."""
    queue = WaitingList(limits, waiting)
    full = min(limits.tokens, limits.loss_tokens)
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, ids, len(ids) // WORD)
        while rest.length >= full:
            piece, rest = rest.cut(full)
            yield [piece]
        if rest.length:
            queue.add(rest)
        while len(queue) > queue.size:
            yield queue.next_sequence(limits)
    while len(queue):
        yield queue.next_sequence(limits)


def token_encoder(path: str, end_id: int) -> Callable[[str], bytes]:
    """Encoder of a text into packed ids with ``end_id`` appended."""
    encoding = byte_bpe.load_encoding(path)

    def encode(text: str) -> bytes:
        ids = array.array("I", byte_bpe.encode(encoding, text))
        ids.append(end_id)
        return ids.tobytes()

    return encode


def pack_documents(docs: DataFrame, path: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into training sequences.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids
    (packed little-endian 32-bit), doc_tokens, sequence_id and offset within the sequence.
    Each id of each document, the appended ``end_id`` included, lies in exactly one piece. A
    null text is an empty one and gives the end id alone; repeated rows are packed each;
    other columns are ignored; no documents give no rows.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(path, end_id)
        documents = (
            (None if pd.isna(key) else int(key), encode(text))
            for batch in batches
            for key, text in zip(batch["doc_id"], batch["text"])
        )
        sequence_id = TaskContext.get().partitionId() << 40
        rows, size = [], 0
        for sequence in pack_pieces(documents, limits):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence_id, offset))
                offset += p.length
            sequence_id += 1
            size += offset
            if size > 2_000_000:
                yield _frame(rows)
                rows, size = [], 0
        yield _frame(rows)

    # As text, ids beside a null keep all their digits in pandas.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"doc_id": "Int64"} | {n: "int64" for n in names if n not in ("doc_id", "ids")})
