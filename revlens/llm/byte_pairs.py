"""Byte-level BPE encoding and decoding by ranked merges over distinct words.

A word's bytes are folded pair by pair, lowest rank first, until no neighbouring pair is in
the vocabulary. Words repeat, so each task merges a word once and looks it up afterwards; the
new words of a stretch of text are merged side by side, one pair of each word per step.
Ids are packed as little-endian unsigned 32-bit integers, the layout that training readers
map into memory; decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm import byte_bpe

# The split pattern with Unicode's white space spelled out: Python's \s also takes U+001C to U+001F.
_WORDS = regex.compile(
    byte_bpe.SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
    .replace(r"\s", r"\p{White_Space}")
    .replace(r"\S", r"\P{White_Space}")
)
# The same for stretches of text that are joined by NUL: it is a word of its own and ends the text.
_WORDS_APART = regex.compile(
    r"\0|"
    + _WORDS.pattern.replace(r"\p{N}]", r"\p{N}\0]").replace(r"(?!\P{White_Space})", r"(?![^\p{White_Space}\0])")
)
_PART_END = b"\xff\xff\xff\xff"  # between the packed ids of two stretches; ids of these files are smaller
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")
LONG_WORD = 64  # bytes from which a word is merged on its own
STRETCH = 1_000_000  # characters whose new words are merged together
_NONE = 1 << 30  # rank of a pair that is not in the vocabulary


def merge_ranks(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the lowest-ranked pair, leftmost first, until none is left."""
    size = len(word)
    end = list(range(1, size + 1))  # end[i]: where the piece that starts at i ends; 0 if merged away
    before = list(range(-1, size - 1))
    pairs = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, left, stop = heappop(pairs)
        right = end[left]
        if not right or right == size or end[right] != stop:
            continue  # one of the two has been merged meanwhile
        end[left], end[right] = stop, 0
        if stop < size:
            before[stop] = left
            if (r := ranks.get(word[left : end[stop]])) is not None:
                heappush(pairs, (r, left, end[stop]))
        if left and (r := ranks.get(word[before[left] : stop])) is not None:
            heappush(pairs, (r, before[left], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """Ranks of pairs of ids, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[piece[:cut]] << 32 | ranks[piece[cut:]]: rank
            for piece, rank in ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ranks and piece[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), self.pairs.size - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NONE)


def merge_side_by_side(text: bytes, sizes: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Ids of adjacent words of ``sizes`` bytes, each at its first byte, and -1 at other bytes."""
    ids = ranks.of_byte[np.frombuffer(text, np.uint8)]
    at = np.arange(ids.size)  # where the pieces of unfinished words start
    rank = np.append(ranks(ids[:-1], ids[1:]), _NONE)  # of each piece with the next one
    rank[np.cumsum(sizes) - 1] = _NONE
    while sizes.size:
        first = np.cumsum(sizes) - sizes
        lowest = np.minimum.reduceat(rank << 32 | np.arange(rank.size), first)
        open_words = lowest < _NONE << 32
        keep = np.repeat(open_words, sizes)
        first, sizes, lowest = first[open_words], sizes[open_words], lowest[open_words]
        left = lowest & 0xFFFFFFFF
        ids[at[left]], ids[at[left + 1]] = lowest >> 32, -1
        keep[left + 1] = False
        rank[left] = _NONE
        followed, preceded = left[left + 2 < first + sizes], left[left > first]
        rank[followed] = ranks(ids[at[followed]], ids[at[followed + 2]])
        rank[preceded - 1] = ranks(ids[at[preceded - 1]], ids[at[preceded]])
        at, rank, sizes = at[keep], rank[keep], sizes - 1
    return ids


class WordTable(dict):
    """Packed ids by stretch of text, with those of the words in them; emptied before new
    stretches take it beyond ``limit``."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000):
        super().__init__()
        self.ranks, self.pair_ranks, self.limit = ranks, PairRanks(ranks), limit
        self.words = {"\0": _PART_END}

    def _merge(self, new: list[str]) -> None:
        """Learn words, each of them once."""
        short, encoded = [], []
        for word in new:
            if len(part := word.encode()) < LONG_WORD:
                short.append(word)
                encoded.append(part)
            else:
                self.words[word] = np.array(merge_ranks(part, self.ranks), "<u4").tobytes()
        if not short:
            return
        sizes = np.array(list(map(len, encoded)))
        ids = merge_side_by_side(b"".join(encoded), sizes, self.pair_ranks)
        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        start = 0
        for word, stop in zip(short, (4 * np.cumsum(kept)[np.cumsum(sizes) - 1]).tolist()):
            self.words[word] = packed[start:stop]
            start = stop

    def _learn(self, parts: set[str]) -> None:
        whole = [part for part in parts if "\0" in part]  # such a part is one word
        parts = list(parts.difference(whole))
        words = _WORDS_APART.findall("\0".join(parts))
        self._merge(list(set(words).difference(self.words)))
        self.update(zip(parts, b"".join(map(self.words.__getitem__, words)).split(_PART_END)))
        for word in whole:
            self[word] = np.array(merge_ranks(word.encode(), self.ranks), "<u4").tobytes()

    def clear(self) -> None:
        super().clear()
        self.words = {"\0": _PART_END}

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set().union(*texts)
        self._learn(new)
        for parts in texts:
            yield b"".join(map(self.__getitem__, parts))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(_parts(text))
            size += len(text)
            if size > STRETCH:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)


def _parts(text: str) -> list[str]:
    """Stretches of a text that no word crosses. A space after a visible character starts one."""
    if "\0" in text or _SPACE_AFTER_SPACE.search(text):
        return _WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


_tables: dict[str, WordTable] = {}


def encode_text(text: Column, path: str) -> Column:
    """Packed ids (binary) of each whole text by the rank file at ``path``; a null text is empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        if path not in _tables:
            _tables[path] = WordTable(byte_bpe.read_ranks(path))
        return pd.Series(list(_tables[path].encode(texts)), dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(packed: Column, path: str) -> Column:
    """Bytes (binary) that packed ids stand for; null gives null, unknown ids fail."""

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        pieces = byte_bpe.read_pieces(path)
        return column.map(lambda ids: None if ids is None else b"".join(pieces[np.frombuffer(ids, "<u4")].tolist()))

    return decode(packed)
