"""Array column expressions for encoding and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_or_clip_left(ids: Column, length: int) -> Column:
    """Left-pad with 0 to ``length`` or keep only the last ``length`` elements."""
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length)), ids)
    return F.slice(padded, -length, length)


def one_hot(index: Column, size: int) -> Column:
    """Array of ``size`` ints with 1 at the 0-based ``index`` and 0 elsewhere."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)), lambda j: F.when(j == index, 1).otherwise(0)
    )


def argmax(values: Column) -> Column:
    """0-based position of the first maximum of a numeric array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
