"""Connected components of a table of links, by alternating large and small stars.

Every round each node points its larger neighbours, then its smaller ones, to the smallest
node that it sees, until all point to their component's smallest node. Rounds are aggregations
and joins over the links alone; the number of rounds grows with the logarithm of the longest
chain. Each round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node points to one node, which points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()


def _stars(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), "low")
    return small.unionAll(lowest).select("a", F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that ``links`` (two columns of node ids) joins to another.

    Returns node and component, the smallest node of the component. Links of a node to itself
    and links with a null are ignored.
    """
    first, second = (F.col(c) for c in links.columns)
    edges = cut_lineage(
        links.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    )
    while not _is_settled(edges):
        edges = cut_lineage(_stars(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct()
    )
