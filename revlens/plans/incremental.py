"""Batch-by-batch maintenance of the prepared tables.

Each function takes a sequence of ``(batch_id, raw_rows)`` in arrival order, applies the
batches not yet recorded in the table's ledger, and returns the resulting table. Re-running
with batches already applied changes nothing; after the last batch the table equals the
corresponding one-shot job over all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import text as text_fn
from revlens.operators import prepare
from revlens.operators.joins import BUSINESS_MAX_ROWS, broadcast_if_small
from revlens.operators.snapshots import SnapshotTable, changed_rows
from revlens.operators.upsert import KeyedTable

Batches = Iterable[tuple[str, DataFrame]]


def upsert_reviews(spark: SparkSession, table_path: str, batches: Batches) -> DataFrame:
    """Merge raw review batches into the prepared reviews table, keyed by review_id."""
    table = KeyedTable(spark, table_path, ["review_id"])
    for batch_id, raw in batches:
        table.apply(prepare.prepare_reviews(raw), batch_id)
    return table.read().select(*prepare.REVIEW_COLUMNS)


def resume_review_ingest(
    spark: SparkSession, table_path: str, batches: Batches, after_write=None
) -> DataFrame:
    """Ingest review batches, resuming after the last committed one.

    Progress is the table's ledger. A batch interrupted after its data write but before its
    ledger row is applied again on restart; replacing rows by key makes that harmless.
    ``after_write(batch_id)`` is called between the two steps of every batch.
    """
    table = KeyedTable(spark, table_path, ["review_id"])
    for batch_id, raw in batches:
        hook = None if after_write is None else (lambda b=batch_id: after_write(b))
        table.apply(prepare.prepare_reviews(raw), batch_id, after_write=hook)
    return table.read().select(*prepare.REVIEW_COLUMNS)


def upsert_reviewers(
    spark: SparkSession, table_path: str, batches: Batches, lexicon: DataFrame
) -> DataFrame:
    """Merge raw reviewer batches into the prepared users table, recomputing gender."""
    table = KeyedTable(spark, table_path, ["user_id"])
    for batch_id, raw in batches:
        # Rows are read in arrival order; of a user's rows in one batch the last counts.
        arrived = raw.select("user_id", F.struct(*raw.columns).alias("row"), F.monotonically_increasing_id().alias("n"))
        latest = arrived.groupBy("user_id").agg(F.max_by("row", "n").alias("row")).select("row.*")
        batch = prepare.prepare_users(latest, lexicon)
        table.apply(batch, batch_id)
    return table.read().select(*prepare.USER_COLUMNS)


def _fold_counts(current: DataFrame | None, batch_names: DataFrame) -> DataFrame:
    add = prepare.name_lexicon(batch_names).select("name", "f_count", "m_count")
    if current is not None:
        add = (
            current.select("name", "f_count", "m_count")
            .unionByName(add)
            .groupBy("name")
            .agg(F.sum("f_count").alias("f_count"), F.sum("m_count").alias("m_count"))
        )
    return add.withColumn(
        "gender", F.when(F.col("m_count") > F.col("f_count"), prepare.MALE).otherwise(prepare.FEMALE)
    ).select(*prepare.LEXICON_COLUMNS)


def update_name_lexicon(
    spark: SparkSession, table_path: str, batches: Batches, changes_path: str | None = None
) -> DataFrame:
    """Fold batches of yearly name counts into the stored lexicon.

    Counts add up over every batch ever delivered and gender is recomputed from them. When
    ``changes_path`` is given, the names whose gender a batch changed are appended there
    (name, old_gender, new_gender, batch_id) before the batch is committed. An interrupted
    batch may report its changes again, so read the distinct rows.
    """
    table = SnapshotTable(spark, table_path)
    for batch_id, raw in batches:

        def report(before: DataFrame | None, after: DataFrame, batch_id: str = batch_id) -> None:
            changes = changed_rows(before, after, ["name"], "gender")
            changes.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes_path)

        table.apply(raw, batch_id, _fold_counts, after_write=report if changes_path else None)
    return table.read()


def _corpus_batch(raw: DataFrame, users: DataFrame, businesses: DataFrame, country: str) -> DataFrame:
    in_country = broadcast_if_small(
        businesses.where(F.col("country") == country).select("business_id"), BUSINESS_MAX_ROWS
    )
    known = users.where(F.col("gender").isin(prepare.FEMALE, prepare.MALE)).select("user_id", "gender")
    return (
        raw.where(text_fn.has_words("text"))
        .select("review_id", "user_id", "business_id", "stars", "text")
        .join(in_country, "business_id", "left_semi")
        .join(known, "user_id")
        .groupBy("text")
        .agg(F.min(F.struct("review_id", "gender", "stars")).alias("s"))
    )


def _keep_lowest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.unionByName(batch)
        .groupBy("text")
        .agg(F.min("s").alias("s"))
    )


def incremental_labelled_corpus(
    spark: SparkSession,
    table_path: str,
    batches: Batches,
    users: DataFrame,
    businesses: DataFrame,
    country: str = "USA",
) -> DataFrame:
    """Extend the labelled corpus batch by batch with global raw-text deduplication.

    The stored table is keyed by the raw text and keeps, per text, the qualifying review of
    lowest review_id seen so far; a later batch with a lower id for a stored text replaces
    it. The corpus view normalises the survivors.
    """
    table = KeyedTable(spark, table_path, ["text"])
    for batch_id, raw in batches:
        table.apply(_corpus_batch(raw, users, businesses, country), batch_id, _keep_lowest)
    stored = table.read()
    return stored.select(
        F.col("s.review_id").alias("review_id"),
        text_fn.normalize("text").alias("review"),
        F.col("s.gender").cast("int").alias("gender"),
        prepare.whole_stars("s.stars").alias("stars"),
    )
