"""Prepared tables from which users can be erased on request.

Erasing a user takes out the user's row, reviews, tips and quarantined rows, and every stored
file that held one of them. Where one of the user's reviews stood for a text in the labelled
corpus, the remaining review of lowest id with that text takes its place. To find it without
reading texts again, the corpus is stored beside a narrow table of all reviews that qualify for
it, by the digest of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import corpus as corpus_ops
from revlens.operators import prepare
from revlens.operators.joins import broadcast_if_small
from revlens.plans.common import Inputs
from revlens.sources.parted import KEYS_MAX_ROWS, PartedTable


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


class ErasableTables:
    """Users, reviews, tips, their quarantine tables and the labelled corpus of one delivery."""

    def __init__(self, spark: SparkSession, data_dir: str, country: str = "USA"):
        inputs = Inputs(spark, data_dir)
        raw = inputs.raw
        self.users = PartedTable(inputs.users, "user_id", "erasable/users")
        self.reviews = PartedTable(prepare.prepare_reviews(raw.reviews), "user_id", "erasable/reviews")
        self.tips = PartedTable(prepare.prepare_tips(raw.tips), "user_id", "erasable/tips")
        self.bad_reviews = PartedTable(prepare.review_quarantine(raw.reviews), "review_id", "erasable/bad_reviews")
        self.bad_tips = PartedTable(prepare.tip_quarantine(raw.tips), "user_id", "erasable/bad_tips")
        qualifying = corpus_ops.qualifying_reviews(
            self.reviews.read(), self.users.read(), inputs.businesses, country
        )
        digest = _digest("text")
        self.candidates = PartedTable(
            qualifying.select(digest, "review_id", "gender", "stars"), "digest", "erasable/candidates"
        )
        self._corpus = PartedTable(
            corpus_ops.one_per_text(qualifying).select(digest, *corpus_ops.CORPUS_COLUMNS), "digest", "erasable/corpus"
        )

    def corpus(self) -> DataFrame:
        """The labelled corpus of the users who are left."""
        return self._corpus.read().select(*corpus_ops.CORPUS_COLUMNS)

    def erase(self, user_ids: DataFrame) -> None:
        """Erase the users whose ``user_id`` is given. Unknown, null and repeated ids do no harm,
        and neither does erasing a user again, be it after an interruption."""
        users = user_ids.select("user_id").where("user_id is not null").distinct()
        theirs = self.reviews.read(users).join(broadcast_if_small(users, KEYS_MAX_ROWS), "user_id", "left_semi")
        # The corpus goes first: what to change in it is known from the stored reviews.
        gone = PartedTable(theirs.select("review_id", _digest("text")), "digest", "erasable/gone")
        try:
            reviews = gone.read()
            digests = reviews.select("digest")
            self.candidates.change(digests, lambda rows: rows.join(reviews, ["digest", "review_id"], "left_anti"))
            self._corpus.merge(self._stand_ins(digests), self._stand_in)
            ids = reviews.select("review_id")
            self.bad_reviews.change(ids, lambda rows: rows.join(ids, "review_id", "left_anti"))
        finally:
            gone.drop()
        for table in (self.bad_tips, self.tips, self.reviews, self.users):
            table.merge(users)

    def _stand_ins(self, digests: DataFrame) -> DataFrame:
        """For each of the texts the lowest review that it has left, or null."""
        lowest = (
            self.candidates.read(digests)
            .join(digests, "digest", "left_semi")
            .groupBy("digest")
            .agg(F.min(F.struct("review_id", "gender", "stars")).alias("left"))
        )
        return digests.where("digest is not null").distinct().join(lowest, "digest", "left").select("digest", F.lit(True).alias("met"), "left")

    @staticmethod
    def _stand_in(rows: DataFrame) -> DataFrame:
        """Corpus rows with the review that now stands for their text; texts without one go."""
        now = [F.when(F.col("met"), F.col(f"left.{name}")).otherwise(F.col(name)).alias(name) for name in ("review_id", "gender", "stars")]
        return rows.where("met is null or left is not null").select("digest", "review", *now)
