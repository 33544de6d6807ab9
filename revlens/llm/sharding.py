"""Assignment of rows to shards by jump consistent hashing.

A key visits growing shard numbers: from shard ``b`` it jumps to ``floor((b + 1) / u)`` with a
uniform draw ``u`` that depends on the key and the number of the jump alone, and it belongs to
the last shard visited below the shard count. Appending a shard therefore moves only the keys
whose next jump lands on it, and no table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

USUAL_JUMPS = 48  # log(shards) jumps are usual; keys that need more take the full walk


def _walk(key: Column, shards: int, jumps: int) -> Column:
    def jump(state: Column, number: Column) -> Column:
        # 52 hash bits give a draw in (0, 1].
        draw = (F.shiftrightunsigned(F.xxhash64(key, number), 12) + 1) / F.lit(float(1 << 52))
        landing = F.least(F.floor((state.next + 1) / draw), F.lit(shards))
        return F.when(state.next >= shards, state).otherwise(
            F.struct(state.next.alias("shard"), landing.cast("long").alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (int) from 0 to ``shards - 1`` of a key; equal keys share one, null included."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if shards <= USUAL_JUMPS:
        return _walk(key, shards, shards).shard.cast("int")
    short = _walk(key, shards, USUAL_JUMPS)
    return F.when(short.next >= shards, short.shard).otherwise(_walk(key, shards, shards).shard).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) into one of ``shards`` shards by its id.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard, slot (the
    row's place in its shard, from 0 without gaps) and grown_shard (its shard if one more were
    appended). A null text counts as empty; rows with the same id, null included, share a shard
    and have slots of their own; other columns are ignored.

    Slots come from the order of the written rows: each file split numbers its own rows of a
    shard and starts after those of the splits before it, so no shard is sorted by one task.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.monotonically_increasing_id()
    placed = cut_lineage(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            row.alias("row"),
        )
        .withColumn("shard", jump_shard(F.col("doc_id"), shards))
        .withColumn("grown_shard", jump_shard(F.col("doc_id"), shards + 1))
        .withColumn("split", F.shiftright("row", 33))
    )
    counts = placed.groupBy("shard", "split").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "split", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "split").orderBy("row")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "split"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"
        )
    )
