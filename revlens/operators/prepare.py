"""Preparation of the raw extracts into clean, typed tables.

* reviews: one row per ``review_id`` (re-deliveries are identical copies), whole-number stars,
  valid day and month end, word count; plus quarantine rows for bad dates and stars.
* tips: every row kept (tips have no key), with the same derived columns.
* name lexicon: yearly birth counts summed by lower-cased name and sex; majority gender.
* users: name key, inferred gender (0 female, 1 male, 2 unknown), sign-up day and month.
* businesses: the country of each business's state from a region map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import dates, text
from revlens.operators.joins import (
    LEXICON_MAX_ROWS,
    REGION_MAP_MAX_ROWS,
    broadcast_if_small,
)

FEMALE, MALE, UNKNOWN = 0, 1, 2

REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "text",
    "day",
    "month",
    "word_count",
]
TIP_COLUMNS = ["user_id", "business_id", "text", "compliment_count", "day", "month", "word_count"]
USER_COLUMNS = ["user_id", "name", "name_key", "gender", "signup_day", "signup_month"]
LEXICON_COLUMNS = ["name", "f_count", "m_count", "gender"]


def whole_stars(stars) -> F.Column:
    """Stars as int when a whole number from 1 to 5, else null."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when((s >= 1) & (s <= 5) & (s == F.floor(s)), s.cast("int"))


def unique_reviews(raw_reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``. Re-delivered copies are identical, so any copy will do.

    Project to the needed ``columns`` first so the shuffle on ``review_id`` moves only them.
    """
    df = raw_reviews if columns is None else raw_reviews.select(*columns)
    return df.dropDuplicates(["review_id"])


def unique_review_keys(raw_reviews: DataFrame, columns: list[str]) -> DataFrame:
    """As ``unique_reviews`` for short columns (ids, dates): copies are identical in every
    column, so whole-row ``distinct`` gives the same rows and plans as a hash aggregate,
    where ``dropDuplicates`` needs a sort. Long texts are cheaper to sort than to hash."""
    return raw_reviews.select(*columns).distinct()


def prepare_reviews(raw_reviews: DataFrame) -> DataFrame:
    """The prepared reviews table: one row per review_id with typed and derived columns."""
    day = dates.valid_day("date")
    return unique_reviews(raw_reviews).select(
        "review_id",
        "user_id",
        "business_id",
        whole_stars("stars").alias("stars"),
        "text",
        day.alias("day"),
        dates.month_end(day).alias("month"),
        text.word_count("text").alias("word_count"),
    )


def review_quarantine(raw_reviews: DataFrame) -> DataFrame:
    """Reviews (once per review_id) whose date is missing or invalid, or whose stars is
    missing or not a whole number from 1 to 5, with the reason and the raw value."""
    df = unique_review_keys(raw_reviews, ["review_id", "stars", "date"])
    bad_date = df.where(dates.valid_day("date").isNull()).select(
        "review_id", F.lit("invalid_date").alias("reason"), F.col("date").alias("raw_value")
    )
    bad_stars = df.where(whole_stars("stars").isNull()).select(
        "review_id",
        F.lit("invalid_stars").alias("reason"),
        F.col("stars").cast("string").alias("raw_value"),
    )
    return bad_date.unionByName(bad_stars)


def prepare_tips(raw_tips: DataFrame) -> DataFrame:
    """The prepared tips table: every input row, with day, month and word count."""
    day = dates.valid_day("date")
    return raw_tips.select(
        "user_id",
        "business_id",
        "text",
        "compliment_count",
        day.alias("day"),
        dates.month_end(day).alias("month"),
        text.word_count("text").alias("word_count"),
    )


def tip_quarantine(raw_tips: DataFrame) -> DataFrame:
    """Tips whose date is missing or invalid, with the raw value."""
    return raw_tips.where(dates.valid_day("date").isNull()).select(
        "user_id",
        "business_id",
        F.lit("invalid_date").alias("reason"),
        F.col("date").alias("raw_value"),
    )


def name_lexicon(given_names: DataFrame) -> DataFrame:
    """Sum yearly counts by Unicode lower-cased name and sex; majority gender, ties female.

    Rows are never deduplicated: repeated rows of one name, sex and year add up. Partial
    aggregation combines counts map-side, so a frequent name never lands whole in one task.
    """
    return (
        given_names.groupBy(F.lower("name").alias("name"))
        .agg(
            F.sum(F.when(F.col("sex") == "F", F.col("total")).otherwise(F.lit(0).cast("bigint")))
            .alias("f_count"),
            F.sum(F.when(F.col("sex") == "M", F.col("total")).otherwise(F.lit(0).cast("bigint")))
            .alias("m_count"),
        )
        .withColumn(
            "gender", F.when(F.col("m_count") > F.col("f_count"), MALE).otherwise(FEMALE)
        )
        .select(*LEXICON_COLUMNS)
    )


def assign_gender(df: DataFrame, lexicon: DataFrame, key_col: str = "name_key") -> DataFrame:
    """Attach the lexicon gender of ``key_col``; names missing from the lexicon get 2."""
    lookup = broadcast_if_small(
        lexicon.select(F.col("name").alias("_lex_name"), F.col("gender").alias("_lex_gender")),
        LEXICON_MAX_ROWS,
    )
    return (
        df.join(lookup, df[key_col] == lookup["_lex_name"], "left")
        .withColumn("gender", F.coalesce(F.col("_lex_gender"), F.lit(UNKNOWN)).cast("int"))
        .drop("_lex_name", "_lex_gender")
    )


def prepare_users(raw_reviewers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The prepared users table: name key, inferred gender and sign-up day and month."""
    day = dates.valid_day("member_since")
    keyed = raw_reviewers.select(
        "user_id",
        "name",
        text.name_key("name").alias("name_key"),
        day.alias("signup_day"),
        dates.month_end(day).alias("signup_month"),
    )
    return assign_gender(keyed, lexicon).select(*USER_COLUMNS)


def region_map(state_regions: DataFrame) -> DataFrame:
    """The distinct (country, state) pairs of a region map; each state names one country."""
    return state_regions.select("country", "state").distinct()


def prepare_businesses(businesses: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Each business with the country whose region list holds its state exactly.

    Case and spaces matter, so ``'az'`` and ``' AZ'`` match nothing; such businesses and those
    with a null state keep a null country.
    """
    regions = broadcast_if_small(region_map(state_regions), REGION_MAP_MAX_ROWS)
    return businesses.select("business_id", "state").join(regions, "state", "left").select(
        "business_id", "state", "country"
    )
