"""Review text corpora: exact deduplication, normalisation and the labelled corpus.

The labelled corpus holds one country's reviews by authors of known gender, deduplicated on
the *raw* text (the lowest ``review_id`` survives, chosen among qualifying rows only), then
normalised; texts of which normalisation would leave nothing are dropped first. Deduplication
groups with partial aggregation, so a text repeated many times is combined map-side rather
than collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import text
from revlens.operators.joins import BUSINESS_MAX_ROWS, broadcast_if_small
from revlens.operators.prepare import FEMALE, MALE, unique_reviews, whole_stars

CORPUS_COLUMNS = ["review_id", "review", "gender", "stars"]


def dedup_text(raw_reviews: DataFrame) -> DataFrame:
    """One row per distinct raw text: its lowest review_id and number of review_ids.

    Reviews count once per review_id and null texts are ignored. Texts compare exactly, so
    case, spacing and code points matter; the survivor does not depend on row order.
    """
    # Texts are combined with their review_id first, so a text of many reviews is dealt out evenly.
    groups = raw_reviews.where(F.col("text").isNotNull()).groupBy("text")
    return groups.agg(
        F.min("review_id").alias("review_id"), F.count_distinct("review_id").alias("copies")
    ).select("review_id", "text", "copies")


def normalized_text(raw_reviews: DataFrame) -> DataFrame:
    """Each review's normalised text and raw word count, once per review_id."""
    return unique_reviews(raw_reviews, ["review_id", "text"]).select(
        "review_id",
        text.normalize("text").alias("review"),
        text.word_count("text").alias("word_count"),
    )


def qualifying_reviews(
    reviews: DataFrame, users: DataFrame, businesses_with_country: DataFrame, country: str = "USA"
) -> DataFrame:
    """Reviews that the labelled corpus of a country chooses from: review_id, gender, stars, text."""
    in_country = broadcast_if_small(
        businesses_with_country.where(F.col("country") == country).select("business_id"),
        BUSINESS_MAX_ROWS,
    )
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    return (
        reviews.where(text.has_words("text"))
        .select("review_id", "user_id", "business_id", "stars", "text")
        .join(in_country, "business_id", "left_semi")
        .join(known, "user_id")
        .select("review_id", "gender", "stars", "text")
    )


def one_per_text(qualifying: DataFrame) -> DataFrame:
    """The review of lowest review_id for each text: text and the corpus columns."""
    # The minimum of (review_id, gender, stars) is the row of the lowest review_id.
    survivors = qualifying.groupBy("text").agg(F.min(F.struct("review_id", "gender", "stars")).alias("s"))
    return survivors.select(
        "text",
        F.col("s.review_id").alias("review_id"),
        text.normalize("text").alias("review"),
        F.col("s.gender").cast("int").alias("gender"),
        whole_stars("s.stars").alias("stars"),
    )


def labelled_corpus(
    raw_reviews: DataFrame,
    users: DataFrame,
    businesses_with_country: DataFrame,
    country: str = "USA",
) -> DataFrame:
    """The deduplicated, normalised corpus of one country's reviews by known-gender authors.

    Columns: review_id, review, gender (0 or 1), stars (1 to 5, or null).
    """
    # Re-delivered copies of a review share its text and land in the same text group,
    # so no separate shuffle on review_id is needed.
    qualifying = qualifying_reviews(raw_reviews, users, businesses_with_country, country)
    return one_per_text(qualifying).select(*CORPUS_COLUMNS)


def tokenized(corpus: DataFrame) -> DataFrame:
    """Each corpus review split into its ordered words."""
    return corpus.select("review_id", text.split_words("review").alias("tokens"))
