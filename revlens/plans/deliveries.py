"""Loading of the site's JSON-lines deliveries into one activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import prepare
from revlens.operators.joins import BUSINESS_MAX_ROWS, broadcast_if_small
from revlens.sources import schemas, storage
from revlens.sources.readers import read_json_lines


def load_deliveries(
    spark: SparkSession, folder: str, given_names: DataFrame, state_regions: DataFrame, out_dir: str
) -> DataFrame:
    """Join ``<folder>/<table>.json`` of reviews, tips, reviewers and businesses.

    Returns every review (once per review_id) and tip with the author's gender and the
    business's country, null where the author or business is unknown. The result is written to
    ``<out_dir>/activity``; broken lines go to ``<out_dir>/quarantine`` by table.
    """
    tables = {}
    for name in ("reviews", "tips", "reviewers", "businesses"):
        tables[name], broken = read_json_lines(spark, f"{folder}/{name}.json", schemas.BY_TABLE[name])
        storage.write_table(broken, f"{out_dir}/quarantine/table={name}")
    users = prepare.prepare_users(tables["reviewers"], prepare.name_lexicon(given_names)).select("user_id", "gender")
    countries = broadcast_if_small(
        prepare.prepare_businesses(tables["businesses"], state_regions).select("business_id", "country"),
        BUSINESS_MAX_ROWS,
    )
    reviews = prepare.prepare_reviews(tables["reviews"]).withColumn("source", F.lit("reviews"))
    tips = prepare.prepare_tips(tables["tips"]).withColumn("source", F.lit("tips"))
    activity = (
        reviews.unionByName(tips, allowMissingColumns=True)
        .join(countries, "business_id", "left")
        .join(users, "user_id", "left")
        .select(
            "source", "review_id", "user_id", "business_id", "text", "stars", "day", "word_count", "gender", "country"
        )
    )
    return storage.write_table(activity, f"{out_dir}/activity")
