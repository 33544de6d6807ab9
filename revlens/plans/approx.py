"""Approximate jobs: distinct cohort sizes and the most frequent terms, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import sketches, trends
from revlens.plans.common import Inputs


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users in each non-empty country cohort."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_cohort_sizes(trends.cohort_activity(inputs.delivered_activity, inputs.businesses))


def approx_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent content terms of review and tip text, from one sketch per source."""
    raw = Inputs(spark, data_dir).raw
    reviews = raw.reviews.select("review_id", "text").dropDuplicates(["review_id"])
    texts = reviews.select(F.lit("reviews").alias("source"), "text").unionByName(
        raw.tips.select(F.lit("tips").alias("source"), "text")
    )
    top = sketches.approx_top_terms(texts, "text", ["source"])
    return top.select("source", "rank", "term", "count_estimate", "weight")
