"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a lookup table is shipped whole to every task. Beyond them the join
# stays a shuffle join, and adaptive execution may still pick a broadcast from runtime sizes.
REGION_MAP_MAX_ROWS = 10_000
LEXICON_MAX_ROWS = 2_000_000
BUSINESS_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check counts the rows where they are, in a job of its own; the bound is what keeps the
    broadcast from growing with the data. A larger table is returned unmarked, so the join
    shuffles both sides on the key and adaptive execution handles any skew.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
