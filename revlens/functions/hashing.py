"""Reproducible uniform numbers derived from a key.

``unit_hash(seed, purpose, key)`` reads the first 8 hex digits of the MD5 of the UTF-8 string
``seed:purpose:key`` as an integer and divides it by 2^32, giving a value in [0, 1). It depends
only on its arguments, never on partitioning or row order, so samples and splits built on it
are stable when data is repartitioned or grows. Give each use its own ``purpose``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(seed: int, purpose: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
