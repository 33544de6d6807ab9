"""Column expressions shared by the operators."""

from revlens.functions.arrays import argmax, one_hot, pad_or_clip_left
from revlens.functions.dates import month_end, valid_day
from revlens.functions.hashing import unit_hash
from revlens.functions.text import (
    is_digits,
    name_key,
    normalize,
    split_words,
    terms,
    tokens,
    word_count,
)

__all__ = [
    "argmax",
    "is_digits",
    "month_end",
    "name_key",
    "normalize",
    "one_hot",
    "pad_or_clip_left",
    "split_words",
    "terms",
    "tokens",
    "unit_hash",
    "valid_day",
    "word_count",
]
