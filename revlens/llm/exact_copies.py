"""Exact copies of documents: texts that differ in nothing but white space.

Copies are combined three times, each time by their full text: within a task, then within the
parts that the tasks are dealt to, then over those parts. However many rows carry a text, it
leaves each task once, and the last step meets it once per part. The digest only brings
candidates together; two texts that share one stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
PARTS = 64  # parts that a text's copies are merged in before they meet


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text, 256)


def _texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    # The first in this order stays: most code points, then the smallest id (null last).
    order = F.struct((-F.length(text)).alias("longest"), F.col("doc_id").isNull().alias("nameless"), "doc_id")
    rows = docs.select("doc_id", F.translate(text, WHITE_SPACE, "").alias("bare"), order.alias("best"))
    # Never null, and known as such: joins on it then need no null check, which would digest twice.
    return rows.withColumn("digest", F.coalesce(digest(F.col("bare")), F.lit("")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The document that stands for each document's text, and how many share that text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, keep_id, group_size, kept and digest (of the text without white space). Of equal
    texts the longest as written stays, then the one with the smallest id. A null text counts as
    empty, and empty texts are copies of each other. Rows with the same id and text get the
    same answer. An empty table gives an empty one.
    """
    texts = _texts(docs, digest)
    parts = (
        texts.withColumn("part", F.spark_partition_id() % PARTS)
        .groupBy("digest", "part", "bare")
        .agg(F.min("best").alias("best"), F.count("*").alias("rows"))
    )
    groups = (
        parts.repartition("digest")
        .groupBy("digest", "bare")
        .agg(F.min("best").alias("best"), F.sum("rows").alias("group_size"))
    )
    shared = F.expr("count(*) over (partition by digest)") > 1
    groups = cut_lineage(
        groups.select(
            "digest", F.col("best.doc_id").alias("keep_id"), "group_size", F.when(shared, F.col("bare")).alias("only")
        )
    )
    found = texts.drop("bare", "best").join(groups.where("only is null"), "digest")
    if not groups.where("only is not null").isEmpty():
        alike = groups.where("only is not null").withColumnRenamed("only", "bare")
        found = found.unionByName(texts.join(alike, ["digest", "bare"]), allowMissingColumns=True)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row stands for; ids must be unique."""
    kept = find_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
