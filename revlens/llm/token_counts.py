"""Token counts of texts of any length, by splicing overlapping chunks.

A text longer than one chunk is encoded chunk by chunk, each chunk starting inside the one
before. Two encodings are joined where both have a token boundary and the text itself proves
that no token can cross: a letter run ends there or white space begins. Left of that point the
earlier chunk cannot have been misled by its cut end, right of it the later chunk cannot have
been misled by its cut start. Where the overlap holds no such point it is doubled, up to a
whole chunk, after which the chunk itself grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm import byte_bpe

# No token crosses the end of a run of letters or the start of white space.
_BOUNDARY = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\P{White_Space})(?=\p{White_Space})")


@lru_cache(maxsize=2)
def _token_bytes(encoding: tiktoken.Encoding) -> np.ndarray:
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in range(encoding.n_vocab):
        try:
            lengths[token] = len(encoding.decode_single_token_bytes(token))
        except KeyError:  # an id without a token
            continue
    return lengths


def _common_boundary(
    text: str, first: tuple[int, int, np.ndarray], second: tuple[int, np.ndarray], margin: int
) -> tuple[int, int] | None:
    """Tokens to take from the first chunk and to skip in the second, or None."""
    start, end, ends = first
    begin, next_ends = second
    region = text[begin : end - margin + 1]
    found = [m.start() for m in _BOUNDARY.finditer(region) if 0 < m.start() < len(region)]
    lead = len(text[start:begin].encode())
    for at in reversed(found):
        offset = len(region[:at].encode())
        taken = int(np.searchsorted(ends, lead + offset))
        skipped = int(np.searchsorted(next_ends, offset))
        if ends[taken] == lead + offset and next_ends[skipped] == offset:
            return taken + 1, skipped + 1
    return None


def encode_in_chunks(
    encoding: tiktoken.Encoding, text: str, chunk: int = 32_768, overlap: int = 128
) -> Iterator[list[int]]:
    """The ids of a text in order, a part at a time; equal to encoding it in one piece."""
    lengths = _token_bytes(encoding)
    # A special token cut by a chunk's end must not be spliced through.
    margin = 2 + max((len(token) for token in encoding.special_tokens_set), default=0)
    start, size = 0, chunk
    ids, ends, skip = byte_bpe.encode(encoding, text[:size]), None, 0
    while start + size < len(text):
        end, width, joined = start + size, overlap + margin, None
        ends = np.cumsum(lengths[ids])
        while joined is None and width < size:
            begin = end - width
            following = byte_bpe.encode(encoding, text[begin : begin + max(chunk, 2 * width)])
            joined = _common_boundary(
                text, (start, end, ends), (begin, np.cumsum(lengths[following])), margin
            )
            width *= 2
        if joined is None or joined[0] <= skip:
            size *= 2
            ids = byte_bpe.encode(encoding, text[start : start + size])
            continue
        yield ids[skip : joined[0]]
        start, size = begin, max(chunk, width)
        ids, skip = following, joined[1]
    yield ids[skip:]


def token_count(text: Column, path: str, chunk: int = 32_768, overlap: int = 128) -> Column:
    """Number of tokens (long) of each whole text under the vocabulary file at ``path``.

    A null text counts as empty and has 0 tokens.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = byte_bpe.load_encoding(path)
        return pd.Series(
            [sum(map(len, encode_in_chunks(encoding, t, chunk, overlap))) for t in texts], dtype="int64"
        )

    return count(F.coalesce(text, F.lit("")))
