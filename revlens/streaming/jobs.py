"""Structured Streaming versions of the activity, ingest, dedup and scoring jobs.

Inputs are folders (or globs) of Parquet files that arrive over time; they are read with
their declared schema in arrival order, ``max_files`` files per micro-batch. Each query keeps
its progress in ``checkpoint``, so stopping and starting it again with the same arguments
resumes exactly where it stopped. ``run_until_caught_up`` drains what is available and stops
(``availableNow``); a long-running deployment starts the same queries with a processing-time
trigger instead.

Re-delivered reviews are removed with ``dropDuplicates('review_id')`` and no watermark, since
a copy may arrive any time later; the state store holds one entry per review id, so the
RocksDB state store is selected. Monthly volumes run in complete mode and each micro-batch
writes the current result; daily counts by gender add up over micro-batches; per-user cohort counts and text
deduplication run in update mode and merge only the changed keys into a keyed table;
row-level outputs are written per micro-batch. Nothing is ever
overwritten: every output folder is new and a commit ledger names the ones to read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revlens.functions import dates, text
from revlens.operators import prepare, trends
from revlens.session import ROCKSDB_STATE_STORE
from revlens.operators.upsert import KeyedTable
from revlens.sources import schemas
from revlens.sources.storage import read_if_exists


FILES_PER_BATCH = 1_000  # a backlog is worked off in large batches; new files rarely reach it


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def read_stream(spark: SparkSession, path: str, table: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(schemas.BY_TABLE[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


BATCH_COL = "_batch"
COMMITS_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("path", StringType())]
)


class BatchOutputs:
    """Micro-batch outputs under ``out``, written once per batch and never overwritten.

    Each batch is written to a fresh partition folder ``rows/_batch=<id>-<unique>``, then a
    row naming it is appended to a small commit ledger. A batch that is executed again after
    a failure sees the same input and writes another folder; readers take one committed
    folder per batch (the smallest path), and uncommitted folders are never read. All batches live under one root, so reading them is
    one scan joined to the committed folder names, however many batches there are.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")

    @property
    def ledger(self) -> str:
        return f"{self.out}/commits"

    @property
    def root(self) -> str:
        return f"{self.out}/rows"

    def sink(self, transform=None):
        def write(batch: DataFrame, batch_id: int) -> None:
            df = batch if transform is None else transform(batch)
            path = f"{self.root}/{BATCH_COL}={batch_id:010d}-{uuid.uuid4().hex}"
            df.write.mode("errorifexists").parquet(path)
            self.spark.createDataFrame([(batch_id, path)], COMMITS_SCHEMA).write.mode(
                "append"
            ).parquet(self.ledger)

        return write

    def _committed(self) -> DataFrame | None:
        """(batch_id, path) of one committed folder (the smallest path) of every batch."""
        commits = read_if_exists(self.spark, self.ledger, COMMITS_SCHEMA)
        return None if commits is None else commits.groupBy("batch_id").agg(F.min("path").alias("path"))

    def latest(self) -> DataFrame:
        """The output of the last batch: for complete mode, the whole current result.

        A top-1 over the commits, so the commit list never reaches the driver.
        """
        committed = self._committed()
        last = None if committed is None else committed.orderBy(F.col("batch_id").desc()).first()
        if last is None:
            raise RuntimeError(f"no committed micro-batch under {self.out}")
        return self.spark.read.parquet(last.path)

    def all(self) -> DataFrame:
        """The outputs of every committed batch together: for append mode, everything written."""
        committed = self._committed()
        if committed is None:
            raise RuntimeError(f"no committed micro-batch under {self.out}")
        names = committed.select(
            F.regexp_extract("path", f"{BATCH_COL}=([^/]+)$", 1).alias(BATCH_COL)
        )
        rows = self.spark.read.option("basePath", self.root).parquet(self.root)
        return rows.join(names, BATCH_COL, "left_semi").drop(BATCH_COL)


def streaming_activity(spark: SparkSession, reviews_path: str, tips_path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Streamed activity: reviews once per review_id, tips per row, dates parsed."""
    _use_rocksdb(spark)
    return trends.activity(
        read_stream(spark, reviews_path, "reviews", max_files),
        read_stream(spark, tips_path, "tips", max_files),
    )


def monthly_volume(spark, reviews_path, tips_path, out, checkpoint, max_files=FILES_PER_BATCH) -> DataFrame:
    """Monthly review and tip counts kept current as both streams arrive."""
    act = streaming_activity(spark, reviews_path, tips_path, max_files)
    outputs = BatchOutputs(spark, out)
    run_until_caught_up(trends.monthly_volume(act), checkpoint, outputs.sink(), "complete")
    return outputs.latest()


def gender_counts_daily(spark, reviews_path, tips_path, users: DataFrame, out, checkpoint, max_files=FILES_PER_BATCH) -> DataFrame:
    """Daily male and female activity counts; the users table is a static side.

    Each micro-batch is counted per user and day before it meets the users table, so a user with
    a large share of the rows is a few rows of the join. It adds its counts to those stored.
    """
    act = streaming_activity(spark, reviews_path, tips_path, max_files)
    known = users.where(F.col("gender").isin(prepare.FEMALE, prepare.MALE)).select("user_id", "gender")

    def count(batch: DataFrame) -> DataFrame:
        by_user = batch.groupBy("source", "day", "user_id").agg(F.count("*").alias("n"))
        return (
            by_user.join(known, "user_id")
            .groupBy("source", "day")
            .agg(
                *[
                    F.sum(F.when(F.col("gender") == gender, F.col("n")).otherwise(0)).alias(name)
                    for gender, name in ((prepare.MALE, "male_count"), (prepare.FEMALE, "female_count"))
                ]
            )
        )

    outputs = BatchOutputs(spark, out)
    run_until_caught_up(act.where(F.col("day").isNotNull()), checkpoint, outputs.sink(count), "append")
    totals = outputs.all().groupBy("source", "day").agg(
        F.sum("male_count").alias("male_count"), F.sum("female_count").alias("female_count")
    )
    return totals.where((F.col("male_count") > 0) & (F.col("female_count") > 0))


def cohort_trend_by_gender(
    spark, reviews_path, tips_path, businesses: DataFrame, users: DataFrame, out, checkpoint, max_files=FILES_PER_BATCH
) -> DataFrame:
    """Gender-split cohort trends over everything that has arrived.

    The stream keeps one count per (source, user, month, country of the business) and, in
    update mode, merges only the counts a micro-batch changed into a keyed table. The trend
    is computed from that table when read, so a user who joins a cohort later has all
    earlier activity counted, and no micro-batch rewrites the whole table.
    """
    act = streaming_activity(spark, reviews_path, tips_path, max_files)
    lookup = trends.country_businesses(businesses)
    user_months = (
        act.where(F.col("month").isNotNull())
        .join(lookup, "business_id", "left")
        .groupBy("source", "user_id", "month", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    keys = ["source", "user_id", "month", "country"]
    table = KeyedTable(spark, out, keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Updated keys carry their new totals, so they replace what is stored.
        table.apply(batch, f"batch-{batch_id}")

    run_until_caught_up(user_months, checkpoint, sink, "update")
    snapshot = table.read()
    if snapshot is None:
        snapshot = spark.createDataFrame([], user_months.schema)
    return trends.trend_by_gender_from_user_months(snapshot, users)


def review_ingest(spark, reviews_path, out, checkpoint, max_files=FILES_PER_BATCH) -> DataFrame:
    """Prepared reviews appended per micro-batch, re-deliveries dropped however late.

    Rows with a missing or invalid date are kept (null day and month) and also written to
    ``out/quarantine``.
    """
    _use_rocksdb(spark)
    raw = read_stream(spark, reviews_path, "reviews", max_files).dropDuplicates(["review_id"])
    day = dates.valid_day("date")
    prepared = raw.select(
        "review_id",
        "user_id",
        "business_id",
        prepare.whole_stars("stars").alias("stars"),
        "text",
        day.alias("day"),
        dates.month_end(day).alias("month"),
        text.word_count("text").alias("word_count"),
        F.col("date").alias("_raw_date"),
    )

    table = BatchOutputs(spark, f"{out}/reviews")
    quarantine = BatchOutputs(spark, f"{out}/quarantine")
    write_rows = table.sink(lambda b: b.drop("_raw_date"))
    write_bad = quarantine.sink(
        lambda b: b.where(F.col("day").isNull()).select(
            "review_id", F.lit("invalid_date").alias("reason"), F.col("_raw_date").alias("raw_value")
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_rows(batch, batch_id)
            write_bad(batch, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(prepared, checkpoint, sink, "append")
    return table.all()


def text_dedup(spark, reviews_path, out, checkpoint, max_files=FILES_PER_BATCH) -> DataFrame:
    """One surviving review (lowest id) per distinct raw text, and its number of review ids."""
    _use_rocksdb(spark)
    raw = read_stream(spark, reviews_path, "reviews", max_files)
    survivors = (
        raw.where(F.col("text").isNotNull())
        .select("review_id", "text")
        .dropDuplicates(["review_id"])
        .groupBy("text")
        .agg(F.min("review_id").alias("review_id"), F.count(F.lit(1)).alias("copies"))
        .select("review_id", "text", "copies")
    )
    table = KeyedTable(spark, out, ["text"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Updated groups carry their new totals, so they replace what is stored.
        table.apply(batch, f"batch-{batch_id}")

    run_until_caught_up(survivors, checkpoint, sink, "update")
    return table.read().select("review_id", "text", "copies")


def rating_scoring(spark, reviews_path, scorer, out, checkpoint, max_files=FILES_PER_BATCH) -> DataFrame:
    """Score reviews as they arrive; ``scorer(raw_reviews_batch)`` returns predictions."""
    _use_rocksdb(spark)
    raw = read_stream(spark, reviews_path, "reviews", max_files).dropDuplicates(["review_id"])
    outputs = BatchOutputs(spark, f"{out}/scores")
    run_until_caught_up(raw, checkpoint, outputs.sink(scorer), "append")
    return outputs.all()
