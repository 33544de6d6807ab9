"""Edge cases of splits, phrases, date profiles, terms, lexicon changes and word vectors."""

import pytest
from pyspark.sql import functions as F

from revlens.functions import text
from revlens.operators import models, phrases, sampling, snapshots, trends


@pytest.mark.parametrize("share, validation, test", [(0.1, 100, 45), (0.15, 150, 63), (0.25, 250, 93)])
def test_split_shares_are_taken_as_given(spark, share, validation, test):
    sample = spark.range(1000).select(F.col("id").cast("string").alias("review_id"), F.lit(5).alias("stars"))
    split = sampling.stratified_split(sample, caps={}, validation_split=share)
    assert dict(split.groupBy("split").count().collect()) == {
        "validation": validation,
        "test": test,
        "train": 1000 - validation - test,
    }


def test_an_empty_source_has_its_date_row(spark):
    reviews = spark.createDataFrame([("r", "2019-01-02")], "review_id string, date string")
    tips = spark.createDataFrame([], "date string")
    users = spark.createDataFrame([(None,)], "member_since string")
    rows = {r.source: (r.dated_rows, r.undated_rows) for r in trends.date_profile(reviews, tips, users).collect()}
    assert rows == {"reviews": (1, 0), "tips": (0, 0), "signups": (0, 1)}


def test_fractions_and_superscripts_are_no_term_characters(spark):
    row = spark.createDataFrame([("ab½ m²x 12٣",)], "t string").select(text.terms("t")).first()
    assert row[0] == ["ab", "12٣"]


def test_new_names_are_no_gender_changes(spark):
    before = spark.createDataFrame([("ann", 0), ("kim", 0)], "name string, gender int")
    after = spark.createDataFrame([("ann", 0), ("kim", 1), ("new", 1)], "name string, gender int")
    assert [tuple(r) for r in snapshots.changed_rows(before, after, ["name"], "gender").collect()] == [("kim", 0, 1)]
    assert snapshots.changed_rows(None, after, ["name"], "gender").isEmpty()


def test_phrase_scores_of_very_frequent_words_do_not_overflow(spark):
    assert phrases.pair_score(F.lit(9), 5, F.lit(1 << 62), F.lit(1 << 62), 10.0) is not None
    score = phrases.pair_score(F.lit(9), 5, F.lit(1 << 62), F.lit(1 << 62), 10.0)
    assert spark.range(1).select(score).first()[0] == pytest.approx(4 * 10 / 2.0**124)


def test_word_vectors_of_tiny_vocabularies(spark):
    rare = spark.createDataFrame([("r1", ["once"])], "review_id string, tokens array<string>")
    assert models.train_word_vectors(rare).isEmpty()
    single = spark.createDataFrame([("r1", ["same"] * 9)], "review_id string, tokens array<string>")
    (row,) = models.train_word_vectors(single).collect()
    assert row.word == "same" and any(row.vector)
