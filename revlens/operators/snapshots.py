"""Versioned snapshot tables for folds that are not idempotent, such as adding counts.

Each applied batch writes a complete new version into a fresh folder and then appends one
ledger row naming it; the ledger row is the commit. A crash before the ledger write leaves an
unreferenced folder and the batch is applied again from the last committed version, so
counts are never added twice. Suited to tables bounded by a natural key space (for example
the distinct names of a lexicon), since each batch rewrites the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ledger import Ledger
from revlens.sources.storage import write_table

FoldFn = Callable[[DataFrame | None, DataFrame], DataFrame]


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = Ledger(spark, f"{self.path}/ledger")

    def _version(self, name: str) -> str:
        return f"{self.path}/versions/{name}"

    def read(self) -> DataFrame | None:
        last = self.ledger.last()
        return None if last is None else self.spark.read.parquet(self._version(last.version))

    def apply(self, batch: DataFrame, batch_id: str, fold: FoldFn, after_write=None) -> bool:
        """Write ``fold(current, batch)`` as the next version; False when applied before.

        ``after_write(current, written)`` is called before the commit, and again if the batch
        has to be repeated.
        """
        if self.ledger.has(batch_id):
            return False
        current = self.read()
        version = self.ledger.new_version()
        written = write_table(fold(current, batch), self._version(version))
        if after_write is not None:
            after_write(current, written)
        self.ledger.commit(batch_id, version)
        return True


def changed_rows(before: DataFrame | None, after: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` differs between the tables; a key that only one of them has is no change."""
    if before is None:
        before = after.limit(0)
    b = before.select(*keys, F.col(col).alias(f"old_{col}"))
    return (
        after.select(*keys, F.col(col).alias(f"new_{col}"))
        .join(b, keys)
        .where(~F.col(f"old_{col}").eqNullSafe(F.col(f"new_{col}")))
        .select(*keys, f"old_{col}", f"new_{col}")
    )
