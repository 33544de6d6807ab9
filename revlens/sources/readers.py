"""Readers for the raw extracts, always with a declared schema.

The extracts arrive as Parquet (one file or folder per table) or as JSON lines; yearly name
counts may also arrive as a folder of headerless ``name,sex,total`` text files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revlens.sources import schemas

FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class Delivery:
    """Where the raw tables lie and how they name their fields, for deliveries of another make.

    Every job takes one of these in place of a folder that holds ``<table>.parquet``.

    * ``fmt``: ``parquet`` or ``json`` (one object a line), also the ending of the tables' files;
    * ``files``: paths of tables that have another name or place, by table; a path that ends in
      another format's name is read as that format;
    * ``fields``: by table, the field that holds a column where the two differ in name, such as
      ``{"reviewers": {"member_since": "joined"}}``.
    """

    folder: str
    fmt: str = "parquet"
    files: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return self.files.get(table, f"{self.folder.rstrip('/')}/{table}.{self.fmt}")

    def format(self, table: str) -> str:
        ending = self.path(table).rstrip("/").rpartition(".")[2]
        return ending if ending in FORMATS else self.fmt


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of a JSON-lines delivery, and the lines that are no complete JSON object.

    A field of the wrong type or missing from a line is null.
    """
    # A line that is cut off, or followed by anything else, keeps "complete" from being read.
    wrapped = F.concat(F.lit('{"row":'), F.col("value"), F.lit(',"complete":1}'))
    parsed = F.from_json(wrapped, StructType().add("row", schema).add("complete", IntegerType()))
    lines = spark.read.text(path).select("value", parsed.alias("parsed"))
    whole = F.coalesce((F.col("parsed.complete") == 1) & F.col("parsed.row").isNotNull(), F.lit(False))
    return lines.where(whole).select("parsed.row.*"), lines.where(~whole).select(F.col("value").alias("line"))


def read_table(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one raw table with its declared schema (no inference pass).

    ``fields`` maps columns to the fields that hold them, where the two differ in name. Lines of
    a JSON file that are no complete object are left out.
    """
    if table not in schemas.BY_TABLE:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(schemas.BY_TABLE)}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    schema, fields = schemas.BY_TABLE[table], fields or {}
    if unknown := set(fields) - set(schema.names):
        raise ValueError(f"{table} has no column {sorted(unknown)}")
    delivered = StructType([StructField(fields.get(c.name, c.name), c.dataType) for c in schema])
    rows = spark.read.schema(delivered).parquet(path) if fmt == "parquet" else read_json_lines(spark, path, delivered)[0]
    return rows.toDF(*schema.names)


class RawTables:
    """The raw tables of one delivery: a folder holding ``<table>.parquet`` for each table, or a ``Delivery``."""

    def __init__(self, spark: SparkSession, delivery: str | Delivery, fmt: str = "parquet"):
        self.spark = spark
        self.delivery = delivery if isinstance(delivery, Delivery) else Delivery(delivery, fmt)

    def table(self, table: str) -> DataFrame:
        d = self.delivery
        return read_table(self.spark, d.path(table), table, d.format(table), d.fields.get(table))

    def state(self, *tables: str) -> tuple:
        """A mark of the files of these tables, which changes with their names, sizes and times."""
        files = self.spark.read.format("binaryFile").load([self.delivery.path(t) for t in tables])
        marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(marks)).first())

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def tips(self) -> DataFrame:
        return self.table("tips")

    @property
    def reviewers(self) -> DataFrame:
        return self.table("reviewers")

    @property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @property
    def given_names(self) -> DataFrame:
        return self.table("given_names")

    @property
    def state_regions(self) -> DataFrame:
        return self.table("state_regions")

    @property
    def vector_lines(self) -> DataFrame:
        return self.table("vector_lines")


def read_name_files(spark: SparkSession, folder: str, extension: str = "txt") -> DataFrame:
    """Read every headerless ``name,sex,total`` file with the given extension in a folder.

    The extension is ``txt`` or ``csv``, with or without its dot; sub-folders are not read.
    The result has the columns of ``given_names`` with a null ``year``.
    """
    ext = extension.lstrip(".").lower()
    if ext not in ("txt", "csv"):
        raise ValueError(f"name files must be .txt or .csv, not {extension!r}")
    df = (
        spark.read.schema(schemas.NAME_FILE)
        .option("header", "false")
        .option("pathGlobFilter", f"*.{ext}")
        .option("recursiveFileLookup", "false")
        .option("mode", "FAILFAST")
        .csv(os.path.join(folder, ""))
    )
    return df.withColumn("year", F.lit(None).cast("int"))
