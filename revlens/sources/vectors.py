"""Pretrained word vectors as text lines: ``word v1 v2 ... vd``, separated by single spaces.

Loading keeps one row per word whose distinct lines are exactly one well-formed line (exact
repeats count once); malformed lines, words with two different lines and the empty line are
quarantined with a reason. Exporting writes the same form, so a loaded export round-trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parsed(lines: DataFrame, dim: int, line_col: str = "line") -> DataFrame:
    fields = F.split(F.col(line_col), " ", -1)
    nums = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    ok = (F.size(nums) == dim) & F.forall(nums, lambda x: x.rlike(DECIMAL))
    return lines.select(
        F.col(line_col).alias("line"),
        F.element_at(fields, 1).alias("word"),
        nums.alias("nums"),
        ok.alias("ok"),
    )


def parse_vector_lines(lines: DataFrame, dim: int, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Return (vectors, quarantine).

    vectors: (word, vector array<float>); quarantine: (word, line, reason) with reason
    ``empty``, ``malformed`` or ``conflict``.
    """
    parsed = _parsed(lines.select(line_col).distinct(), dim, line_col)
    per_word = parsed.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.col("ok").cast("int")).alias("all_ok"),
        F.first("nums").alias("nums"),
    )
    good = per_word.where((F.col("n_lines") == 1) & (F.col("all_ok") == 1) & (F.col("word") != ""))
    vectors = good.select(
        "word", F.transform("nums", lambda x: x.cast("float")).alias("vector")
    )
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("word") == "", F.lit("malformed"))
        .when(~F.col("ok"), F.lit("malformed"))
        .when(F.col("n_lines") > 1, F.lit("conflict"))
    )
    quarantine = (
        parsed.join(per_word.select("word", "n_lines"), "word")
        .select("word", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return vectors, quarantine


def format_vector_lines(vectors: DataFrame) -> DataFrame:
    """(word, vector) as text lines the loader accepts; float components keep their value."""
    comps = F.transform("vector", lambda x: x.cast("string"))
    return vectors.select(F.concat_ws(" ", F.col("word"), F.array_join(comps, " ")).alias("line"))


def write_vector_lines(vectors: DataFrame, folder: str) -> None:
    format_vector_lines(vectors).write.mode("errorifexists").text(folder)


def read_vector_lines(spark, folder: str, dim: int) -> tuple[DataFrame, DataFrame]:
    return parse_vector_lines(spark.read.text(folder).withColumnRenamed("value", "line"), dim)
