"""The record of batches applied to a table: one small row each, appended as the commit."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revlens.sources.storage import read_if_exists

SCHEMA = "seq long, batch_id string, version string"


class Ledger:
    """Batches are numbered in the order of their commits. Their list never reaches the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        entries = read_if_exists(self.spark, self.path, SCHEMA)
        return self.spark.createDataFrame([], SCHEMA) if entries is None else entries

    def has(self, batch_id: str) -> bool:
        return not self.read().where(F.col("batch_id") == batch_id).isEmpty()

    def last(self) -> Row | None:
        return self.read().orderBy(F.col("seq").desc()).first()

    def new_version(self) -> str:
        """A name for a batch's output that no other attempt shares."""
        return f"v{uuid.uuid4().hex}"

    def commit(self, batch_id: str, version: str) -> None:
        last = self.last()
        entry = (0 if last is None else last.seq + 1, batch_id, version)
        self.spark.createDataFrame([entry], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
