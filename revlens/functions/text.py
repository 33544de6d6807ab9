"""Text column expressions: tokens, word counts, normalisation, name keys and terms.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation (or, for the higher-order ones, inside the JVM) and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab to carriage return, space, next line, no-break space, ogham space
# mark, en quad to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space (25 code points). U+00A0 separates words.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The 32 printable ASCII characters that are neither letters, digits nor space.
ASCII_PUNCT_CHARS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())

# A character that normalisation keeps.
_WORD_CHAR = f"[^{WHITESPACE_CHARS}{''.join(chr(92) + c for c in ASCII_PUNCT_CHARS)}]"

# A word-cloud term: a letter, digit or underscore followed by one or more of those or an
# apostrophe, matched leftmost-longest.
TERM = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']+"

# A term made only of digits.
DIGITS_ONLY = r"^[0-9\p{Nd}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_spaces(c: Column, chars: str) -> Column:
    # A per-character table lookup: much cheaper than matching a large Unicode class.
    return F.translate(c, chars, " " * len(chars))


def tokens(text: Column | str) -> Column:
    """Whitespace-separated tokens of ``text``, in order; null for null text."""
    return F.regexp_extract_all(_to_spaces(_col(text), WHITESPACE_CHARS), F.lit("[^ ]+"), 0)


def word_count(text: Column | str) -> Column:
    """Number of maximal non-whitespace runs; 0 for blank text and null for null text."""
    return F.regexp_count(_to_spaces(_col(text), WHITESPACE_CHARS), F.lit("[^ ]+")).cast("int")


def normalize(text: Column | str) -> Column:
    """Lower-case, turn ASCII punctuation into spaces, collapse whitespace and trim.

    ``"Don't go.\\nEVER"`` becomes ``"don t go ever"``. Digits and non-ASCII letters and
    symbols stay. Null stays null; blank or punctuation-only text becomes ``''``.
    """
    # Every whitespace or punctuation character becomes a space, runs of spaces collapse to
    # one, and trim drops the ends.
    spaced = _to_spaces(F.lower(_col(text)), WHITESPACE_CHARS + ASCII_PUNCT_CHARS)
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def has_words(text: Column | str) -> Column:
    """Whether ``normalize`` leaves anything of the text; stops at the first such character."""
    return _col(text).rlike(_WORD_CHAR)


def split_words(review: Column | str) -> Column:
    """Split an already normalised text at single spaces; ``''`` gives an empty array."""
    return F.regexp_extract_all(_col(review), F.lit("[^ ]+"), 0)


def name_key(name: Column | str) -> Column:
    """The lexicon key of a display name.

    Lower-cases, turns every ``.`` into a space and keeps the longest whitespace token, the
    first one on a length tie; hyphens stay inside tokens. ``''`` for null or token-less
    names. ``'J. Robert'`` gives ``'robert'`` and ``'Mary-Ann'`` gives ``'mary-ann'``.
    """
    parts = tokens(F.replace(F.lower(_col(name)), F.lit("."), F.lit(" ")))
    longest = F.aggregate(
        parts,
        F.lit(""),
        lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc),
    )
    return F.coalesce(longest, F.lit(""))


def terms(text: Column | str) -> Column:
    """Word-cloud terms of ``text`` after Unicode lower-casing, in order of appearance."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM), 0)


def is_digits(term: Column | str) -> Column:
    """True when the term consists of digits only."""
    return _col(term).rlike(DIGITS_ONLY)
