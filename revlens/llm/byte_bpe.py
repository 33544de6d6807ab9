"""Byte-level BPE vocabularies: where their files are and how they are read."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of the byte-level vocabularies: contractions, letters, digits, other
# characters (each with the space before it), and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks (also the ids) by byte string, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def read_pieces(path: str) -> np.ndarray:
    """Byte strings in the order of their ids, which count from 0, from a ``.tiktoken`` file."""
    ranks = read_ranks(path)
    pieces = np.empty(len(ranks), object)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def _byte_of_symbol() -> dict[str, int]:
    # Byte-level vocabularies print visible Latin-1 bytes as themselves and number the
    # others upwards from U+0100.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE ``tokenizer.json``.

    It gives the ids that the ``tokenizers`` library gives for the same file, several times
    faster. Files with another model or pre-tokeniser are refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, model = spec["pre_tokenizer"], spec["model"]
    if model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    byte_of = _byte_of_symbol()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[symbol] for symbol in token): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text; special tokens spelled out in it become their single id."""
    return encoding.encode(text, allowed_special="all")
