"""Keyed tables that absorb batches: upserts and restartable ingests, append-only.

A ``KeyedTable`` lives in one folder. Applying a batch

1. skips it when its id is already in the ledger (a repeat is a no-op),
2. writes the batch's rows once, to a folder of their own under ``rows``,
3. writes the keys among them that the table already holds to ``replaced``, and
4. appends one ledger row naming both folders: the commit.

Stored rows are never rewritten, so a batch costs its own size plus a scan of the stored keys.
Reading takes the rows of committed batches and leaves out those whose key a later batch
replaced. A crash before step 4 leaves folders that no reader looks at, and the batch is
applied again on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ledger import Ledger
from revlens.sources.storage import cut_lineage, write_table

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """``keys`` name the columns that identify a row; a null part matches a null part."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.ledger = Ledger(spark, f"{self.path}/ledger")

    def _committed(self, part: str) -> DataFrame:
        """Rows of all committed folders of a part, with the number of their batch."""
        root = f"{self.path}/{part}"
        rows = self.spark.read.option("basePath", root).parquet(root)
        commits = self.ledger.read().select(F.col("version").alias("_version"), F.col("seq").alias("_seq"))
        return rows.join(commits, "_version").drop("_version")

    def _with_keys_of(self, rows: DataFrame, others: DataFrame, how: str, *also) -> DataFrame:
        """Rows whose key occurs in ``others`` (or does not, by ``how``)."""
        renamed = others.select(*(F.col(k).alias(f"_other_{k}") for k in self.keys), *also)
        same = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in self.keys]
        if also:
            same.append(F.col("_seq") < F.col("_replaced_by"))
        return rows.join(renamed, same, how)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        if self.ledger.last() is None:
            return None
        replaced_by = F.col("_seq").alias("_replaced_by")
        return self._with_keys_of(
            self._committed("rows"), self._committed("replaced"), "left_anti", replaced_by
        ).drop("_seq")

    def apply(self, batch: DataFrame, batch_id: str, merge: MergeFn | None = None, after_write=None) -> bool:
        """Put the rows of ``batch``, one per key, in place of stored ones with the same key.

        ``merge(stored, batch)`` may combine them first; it is given the stored rows whose keys
        the batch holds. Returns False when the batch was applied before.
        """
        if self.ledger.has(batch_id):
            return False
        stored = self.read()
        if merge is not None and stored is not None:
            batch = cut_lineage(batch)
            batch = merge(self._with_keys_of(stored, batch, "left_semi"), batch)
        version = self.ledger.new_version()
        written = write_table(batch, f"{self.path}/rows/_version={version}")
        keys = written.select(*self.keys)
        replaced = keys.limit(0) if stored is None else self._with_keys_of(keys, stored, "left_semi")
        write_table(replaced, f"{self.path}/replaced/_version={version}")
        if after_write is not None:
            after_write()
        self.ledger.commit(batch_id, version)
        return True
