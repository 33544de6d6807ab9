"""Dense 1-based row numbers over a global order, without a single-task window.

A window with no partition moves every row into one task. Here the rows are range-sorted
across all partitions instead, each partition's row count is taken (one row per partition),
and each row's number is its partition's offset plus its position inside the partition.
The sorted rows are materialised in the shared checkpoint folder first, so the partition
layout the offsets are computed from is the one the numbers are applied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so an unpartitioned window over it is harmless.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + within + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
