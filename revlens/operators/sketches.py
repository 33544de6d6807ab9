"""Approximate cohort sizes and frequent terms with bounded memory per task.

* Cohort sizes: HyperLogLog++ (``approx_count_distinct`` at 1% relative standard deviation)
  per country and source. Re-adding rows of a known user never moves the estimate. Cohorts
  whose estimate is small enough that they could hold at most ``exact_below`` users are then
  counted exactly, so small cohorts carry no estimation error; that exact pass only touches
  the rows of those small cohorts.
* Frequent terms: one frequent-items sketch per group (``approx_top_k``). It tracks a bounded
  number of terms, is merged map-side, and keeps every term whose count exceeds the sketch's
  error, wherever its occurrences lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import terms as terms_ops

RSD = 0.01
EXACT_BELOW = 1_000
TRACKED_TERMS = 1_000_000


def approx_cohort_sizes(country_rows: DataFrame, rsd: float = RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """(country, source, users_estimate) from rows of (country, source, user_id)."""
    est = country_rows.groupBy("country", "source").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )
    # An estimate below this bound cannot come from a cohort larger than exact_below.
    small = est.where(F.col("users_estimate") <= exact_below * (1 + 10 * rsd)).select("country", "source")
    exact = (
        country_rows.join(F.broadcast(small), ["country", "source"], "left_semi")
        .select("country", "source", "user_id")
        .distinct()
        .groupBy("country", "source")
        .agg(F.count(F.lit(1)).cast("double").alias("_exact"))
    )
    return est.join(exact, ["country", "source"], "left").select(
        "country",
        "source",
        F.coalesce(F.col("_exact"), F.col("users_estimate")).alias("users_estimate"),
    )


def approx_top_terms(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    k: int = terms_ops.TOP_K,
    tracked: int = TRACKED_TERMS,
    stop_words=terms_ops.ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Top-k terms per group with ``count_estimate`` and weight, from one sketch per group.

    ``tracked`` bounds the terms that a sketch holds. Twice ``k`` items are read from it, so
    that terms of equal count are ranked by name as in the exact table.
    """
    sketch = F.expr(f"approx_top_k(term, {2 * k}, {tracked})")
    estimates = (
        terms_ops.content_terms(df, text_col, keys, stop_words)
        .groupBy(*keys)
        .agg(sketch.alias("items"))
        .select(*keys, F.inline("items"))
        .select(*keys, F.col("item").alias("term"), F.col("count").cast("double").alias("count_estimate"))
    )
    return terms_ops.top_terms(estimates, keys, k, "count_estimate")
