"""Word shingles of texts as sets of hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5  # words in a shingle
_MIX = np.random.default_rng(5).integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    A-Z count as a-z and words are parted by ASCII white space. A text of fewer words has its
    whole sequence as the one shingle; a text without words has none.
    """
    words = text.encode().lower().split()  # bytes fold and split on ASCII only
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = len(codes) - WORDS + 1
    sums = np.zeros(size, np.uint64)
    for place, factor in enumerate(_MIX):
        sums += codes[place : place + size] * factor
        sums ^= sums >> np.uint64(29)
    return np.unique(sums)


def permutations(count: int) -> np.ndarray:
    """Odd factors and offsets of ``count`` hash functions, always the same ones."""
    drawn = np.random.default_rng(11).integers(0, 1 << 32, (2, count), np.uint32)
    return np.stack([drawn[0] | np.uint32(1), drawn[1]])


def signature(hashes: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """Smallest value of a non-empty set under each of the hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(functions.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 256):
        values = short[at : at + 256, None] * functions[0]
        values += functions[1]
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest
