"""Classifier evaluation over prediction rows (stars, predicted_stars).

All metrics are plain aggregations, so they run distributed and return one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.sampling import CLASSES


def accuracy(pred: DataFrame) -> DataFrame:
    """rows, correct and accuracy (null when there are no rows)."""
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stars") == F.col("predicted_stars")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts over the full 5 x 5 grid of true and predicted stars; 0 where none."""
    spark = pred.sparkSession
    grid = spark.createDataFrame(
        [(t, p) for t in CLASSES for p in CLASSES], "stars int, predicted_stars int"
    )
    counts = pred.groupBy("stars", "predicted_stars").agg(F.count(F.lit(1)).alias("count"))
    return (
        F.broadcast(grid)
        .join(counts, ["stars", "predicted_stars"], "left")
        .select("stars", "predicted_stars", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))
    )


def class_recall(pred: DataFrame) -> DataFrame:
    """rows, correct and recall for each true stars value present."""
    return (
        pred.groupBy("stars")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("stars") == F.col("predicted_stars")).alias("correct"),
        )
        .withColumn("recall", F.col("correct") / F.col("rows"))
    )


def balanced_accuracy(pred: DataFrame) -> DataFrame:
    """classes present and the unweighted mean of their recalls (null without rows)."""
    return class_recall(pred).agg(
        F.count(F.lit(1)).cast("int").alias("classes"), F.avg("recall").alias("balanced_accuracy")
    )


def accuracy_by_group(pred: DataFrame, group_col: str) -> DataFrame:
    """Per value of ``group_col``: rows, correct, accuracy, classes present and balanced
    accuracy (the unweighted mean of those classes' recalls), as the whole-set metrics are
    defined, so a gap between groups shows where the classifier serves one group worse."""
    per_class = pred.groupBy(group_col, "stars").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stars") == F.col("predicted_stars")).alias("correct"),
    )
    return per_class.groupBy(group_col).agg(
        F.sum("rows").alias("rows"),
        F.sum("correct").alias("correct"),
        (F.sum("correct") / F.sum("rows")).alias("accuracy"),
        F.count(F.lit(1)).cast("int").alias("classes"),
        F.avg(F.col("correct") / F.col("rows")).alias("balanced_accuracy"),
    )
