"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last keep the columns of ``documents``. ``run`` writes each result to
the shared folder and hands the written table to the next step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_bpe, near_texts, packing, quality_rules, secret_scan, site_quality
from revlens.sources.storage import cut_lineage

END_OF_DOCUMENT = 1
SIMILAR_PERCENT = 80  # shared shingles from which two documents are near duplicates


def _beside(added: str, apply: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Result of a step that adds a column, without it and with the documents' own of that name."""
    own = f"{added} of the document"
    result = apply(docs.withColumnRenamed(added, own)).drop(added)
    return result.withColumnRenamed(own, added).select(docs.columns)


def keep_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not compress like language."""
    return docs.where(quality_rules.quality_rules(F.col("text"), F.col("lang"), quality_rules.fit_bands(docs)).kept)


def keep_good_sites(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text and source together point to low quality."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _beside("quality", lambda rows: site_quality.judge_quality(rows, labels).where("quality.kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.drop_near_duplicates(docs, SIMILAR_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    masked = _beside("secrets", secret_scan.redact_secrets, docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, byte_bpe.vocabulary_path("byte_bpe_50k.json"), END_OF_DOCUMENT)


STAGES = [
    ("quality rules", keep_language),
    ("quality classifier", keep_good_sites),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
