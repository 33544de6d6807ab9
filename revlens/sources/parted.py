"""Stored tables whose rows can be changed or deleted part by part.

A change rewrites only the parts that hold the keys it is about and deletes their old files, so
that nothing taken out of the table is left on disk. The table's folder is made by the object
itself and belongs to it alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revlens.operators.joins import broadcast_if_small
from revlens.sources.storage import run_dir

PARTS = 32  # up to here Spark lists the folders of a table without a job of its own
KEYS_MAX_ROWS = 4_000_000  # of changed keys, up to which they go to the rows and not the rows to them


class PartedTable:
    """``rows`` stored in ``parts`` parts by the hash of ``key``, under a fresh folder.

    The object knows the folder of each part, at most ``parts`` of them. Readers hold on to the
    files that they were planned with: read again after a change.
    """

    def __init__(self, rows: DataFrame, key: str, name: str, parts: int = PARTS):
        self.spark, self.schema, self.key, self.parts = rows.sparkSession, rows.schema, key, parts
        self.path = run_dir(self.spark, name)
        self._folders = self._write(rows)

    def _part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int").alias("_part")

    def _write(self, rows: DataFrame, moved: bool = True) -> dict[int, str]:
        folder = f"{self.path}/{uuid.uuid4().hex}"
        parted = rows.select(*self.schema.names, self._part(self.key))
        if moved:
            # Rebalancing gives files of an even size, also where one key has much of a part.
            parted = parted.hint("rebalance", "_part")
        parted.write.partitionBy("_part").option("compression", "zstd").parquet(folder)
        written = StructType([*self.schema, StructField("_part", IntegerType())])
        found = self.spark.read.schema(written).parquet(folder).select("_part").distinct().collect()
        return {part: f"{folder}/_part={part}" for (part,) in found}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _held(self, keys: DataFrame) -> list[int]:
        """The stored parts that rows with one of ``keys`` (a single column) would be in."""
        parts = keys.select(self._part(keys.columns[0])).distinct().collect()
        return [part for (part,) in parts if part in self._folders]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The rows, or those of the parts that can hold ``keys``."""
        parts = self._folders if keys is None else self._held(keys)
        return self._read([self._folders[part] for part in parts])

    def change(self, keys: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows of the parts that can hold ``keys`` by what ``edit`` makes of them."""
        self._replace(self._held(keys), edit)

    def merge(self, changes: DataFrame, edit: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Delete the rows with a key of ``changes``, or keep what ``edit`` makes of them.

        ``changes`` has one row a key, in a column named as the table's. ``edit`` is given all rows of
        the parts that can hold one, each with the other columns of ``changes`` or nulls. Rows stay
        in their files' tasks, so that long ones are not shuffled, unless very many keys change.
        """
        few = broadcast_if_small(changes, KEYS_MAX_ROWS)
        how, edit = ("left_anti", lambda rows: rows) if edit is None else ("left", edit)
        self._replace(self._held(changes.select(self.key)), lambda rows: edit(rows.join(few, self.key, how)), few is changes)

    def _replace(self, parts: list[int], edit: Callable[[DataFrame], DataFrame], moved: bool = True) -> None:
        old = {part: self._folders[part] for part in parts}
        if not old:
            return
        new = self._write(edit(self._read(list(old.values()))), moved)
        self._folders = {part: folder for part, folder in self._folders.items() if part not in old} | new
        for folder in old.values():
            self._delete(folder)

    def drop(self) -> None:
        """Delete the table with its folder."""
        self._folders = {}
        self._delete(self.path)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
