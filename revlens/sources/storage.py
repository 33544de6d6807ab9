"""Where jobs write their tables, and how.

Persistent outputs and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``); where neither
is set, under the session's warehouse, which every executor reaches too. A machine-local
temporary folder would vanish with the executor that wrote it, so there is no fallback to one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that this session's executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/revlens/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table, read back.

    An existing path is refused rather than replaced: jobs write into fresh folders.

    Reading back cuts the lineage: later steps start from the files, not from a replay of
    the plan, which also keeps a lost executor from forcing a full recomputation.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared folder and continue from the written files.

    A reliable ``DataFrame.checkpoint(eager=True)`` evaluates its input twice (once for the
    eager count, once to write the checkpoint); a Parquet write evaluates it once, stores it
    column-wise and survives the loss of any executor.
    """
    spark = df.sparkSession
    return write_table(df, f"{shared_dir(spark)}/revlens/lineage/{uuid.uuid4().hex}")
