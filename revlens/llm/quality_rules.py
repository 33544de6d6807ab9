"""Compression bands: texts that compress too well repeat themselves, texts that barely
compress are not language.

The whole text and each of its fixed-size chunks are compressed with zstandard. A text is
kept when the ratio of plain to compressed bytes lies within the band of its length; texts
longer than a chunk must also keep most of their chunks within the chunk's band, which finds
a page of prose with a long repetitive or random stretch. Short texts give the compressor little to
work with, so their bands lie lower.

``fit_bands`` takes the bands of each language from a corpus, as far as most of its texts are
sound; wide standard bands judge lengths of which it has few texts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50


@dataclass(frozen=True)
class Band:
    """Allowed ratios of plain to compressed bytes for texts of ``min_bytes`` or more."""

    min_bytes: int
    lowest: float
    highest: float


BANDS = (
    Band(0, 0.8, 3.5),
    Band(512, 1.15, 4.0),
    Band(2_048, 1.3, 5.0),
    Band(8_192, 1.45, 6.0),
    Band(65_536, 1.5, 8.0),
)
CHUNK = Band(1_024, 1.3, 4.0)  # length of a chunk and its band; random base64 has a ratio of 1.26
BAD_CHUNKS = 0.5  # share of chunks outside their band above which a text goes
MIN_TEXTS = 100  # different texts of a language and length from which a corpus has a band of its own
REACH = 4.0  # half the width of a band, in distances from the median to the nearer outer tenth


@dataclass(frozen=True)
class Bands:
    """Bands of whole texts, by rising length, and the band of chunks."""

    texts: Sequence[Band] = BANDS
    chunk: Band = CHUNK


def _band_of(length: int, bands: Sequence[Band]) -> Band:
    return bands[bisect_right([b.min_bytes for b in bands], length) - 1]


def _in_band(plain: int, packed: int, bands: Sequence[Band]) -> bool:
    band = _band_of(plain, bands)
    return band.lowest <= plain / packed <= band.highest


def packed_chunks(text: bytes, compressor: zstandard.ZstdCompressor, size: int = CHUNK.min_bytes) -> list[int]:
    """Compressed length of each chunk of a text that is longer than one.

    The last chunk ends where the text ends, so it may overlap the one before.
    """
    last = len(text) - size
    starts = [*range(0, last, size), last] if last > 0 else []
    return [len(compressor.compress(text[at : at + size])) for at in starts]


def compresses_like_language(text: bytes, compressor: zstandard.ZstdCompressor, bands: Bands = Bands()) -> bool:
    """Whether the whole text and enough of its chunks lie within their bands."""
    if not _in_band(len(text), len(compressor.compress(text)), bands.texts):
        return False
    size = bands.chunk.min_bytes
    chunks = packed_chunks(text, compressor, size)
    return not chunks or sum(not _in_band(size, c, [bands.chunk]) for c in chunks) <= BAD_CHUNKS * len(chunks)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
    _, windows, counts = np.unique(
        pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True
    )
    repeated = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails(words: list[bytes], repeats: int) -> bool:
    return len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)


def _measure(text: str, compressor: zstandard.ZstdCompressor, bands: Bands = Bands()) -> tuple:
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    repeats = repeated_window_words(words)
    failed = _fails(words, repeats)
    return (
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeated_lines(raw),
        repeats,
        failed,
        not failed and compresses_like_language(raw, compressor, bands),
    )


RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


def _length_class(step: int) -> int:
    """Shortest length of a class; two classes double the length."""
    return math.ceil(2 ** (step / 2))


def _ratios(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[int, float]]:
    """Length class and ratio of a text that passes the base rules, and class 0 with each chunk's ratio."""
    raw = text.encode()
    words = raw.split()
    if _fails(words, repeated_window_words(words)):
        return []
    step = int(2 * math.log2(len(raw)))
    step += _length_class(step + 1) <= len(raw)
    chunks = [(0, CHUNK.min_bytes / packed) for packed in packed_chunks(raw, compressor)]
    return [(_length_class(step), len(raw) / len(compressor.compress(raw))), *chunks]


def _language(lang: Column) -> Column:
    """Code of two or three letters that a language tag begins with; empty for anything else."""
    return F.lower(F.regexp_extract(F.coalesce(lang.cast("string"), F.lit("")), "^[A-Za-z]{2,3}(?![A-Za-z])", 0))


def fit_bands(docs: DataFrame) -> dict[str, Bands]:
    """Bands around the usual ratios of each language, from all different texts of ``docs`` (text, lang).

    A band reaches ``REACH`` times as far from the median as the nearer of the outer tenths,
    about five standard deviations, so hardly any sound text lies outside. It holds
    while at least one side has less than a tenth of odd texts. Lengths with fewer than
    ``MIN_TEXTS`` texts keep their standard band; an empty table gives no bands. Null and malformed
    languages count as one. Only the limits reach the driver: four numbers for each doubling of the
    length in a language, whose codes have three letters at most.
    """

    @F.pandas_udf("array<struct<min_bytes:long,ratio:double>>")
    def ratios(column: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=3)
        return pd.Series([_ratios(t, compressor) for t in column], dtype=object)

    found = (
        docs.where("text is not null")
        .select(F.xxhash64("text").alias("text_key"), _language(F.col("lang")).alias("language"), F.inline(ratios("text")))
        .distinct()
        .groupBy("language", "min_bytes", F.round("ratio", 3).alias("ratio"))
        .agg(F.count("*").alias("n"))
        .groupBy("language", "min_bytes")
        .agg(F.percentile("ratio", [0.1, 0.5, 0.9], F.col("n")).alias("tenths"), F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_TEXTS)
    )
    fitted: dict[str, dict[int, tuple[float, float]]] = {}
    for row in found.collect():
        low, middle, high = row.tenths
        reach = REACH * min(middle - low, high - middle)
        fitted.setdefault(row.language, {})[row.min_bytes] = (middle - reach, middle + reach)
    return {language: _fill_bands(limits) for language, limits in fitted.items()}


def _fill_bands(fitted: Mapping[int, tuple[float, float]]) -> Bands:
    """Bands with the given limits by length class, 0 for chunks, and the standard ones elsewhere."""
    texts = []
    for shortest in (0, *(_length_class(step) for step in range(2, 63))):
        usual = _band_of(shortest, BANDS)
        limits = fitted.get(shortest) if shortest else None
        texts.append(Band(shortest, *(limits or (usual.lowest, usual.highest))))
    return Bands(tuple(texts), Band(CHUNK.min_bytes, *fitted.get(0, (CHUNK.lowest, CHUNK.highest))))


def quality_rules(text: Column, lang: Column | None = None, bands: Mapping[str, Bands] = {}) -> Column:
    """Measurements and verdict of each whole text, as one struct.

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words
    in repeated three-word windows; ``kept`` is false for them and otherwise says whether the
    text compresses like its language in ``bands``, or within the standard bands where those have
    none for it. A null text counts as empty: no words, not kept.
    """

    @F.pandas_udf(RULES)
    def measure(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [field.split()[0] for field in RULES.split(", ")]
        measured = [_measure(t, compressor, bands.get(code, Bands())) for t, code in zip(texts, languages)]
        return pd.DataFrame(measured, columns=names)

    return measure(F.coalesce(text, F.lit("")), _language(F.lit("") if lang is None else lang))
