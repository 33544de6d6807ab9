"""The training-data operators applied to a delivery folder.

Each job is ``job(spark, data_dir) -> DataFrame`` over the folder's ``<table>.parquet`` tables.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    byte_bpe,
    byte_pairs,
    exact_copies,
    near_texts,
    near_vectors,
    packing,
    page_text,
    phrase_mining,
    quality_rules,
    secret_scan,
    sharding,
    site_quality,
    token_counts,
)

CONTEXT_TOKENS = 1024
SHARDS = 16
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    tokens = token_counts.token_count(F.col("text"), byte_bpe.vocabulary_path("byte_bpe_50k.json"))
    return (
        _table(spark, data_dir, "documents")
        .select(
            "doc_id",
            F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
            tokens.alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    texts = page_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings; one vector of each group is kept."""
    groups = near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and compression measurements of every document, with the verdict."""
    documents = _table(spark, data_dir, "documents")
    rules = quality_rules.quality_rules(F.col("text"), F.col("lang"), quality_rules.fit_bands(documents))
    return documents.select("doc_id", rules.alias("rules")).select("doc_id", "rules.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the one with the smallest id is kept."""
    groups = near_texts.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", byte_pairs.encode_text(F.col("text"), path).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in a document that could be a credential, with its probability of being one."""
    return secret_scan.document_findings(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality posterior of every document from its text and its source."""
    judged = site_quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "source", "lang", "quality.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(
        _table(spark, data_dir, "documents"), byte_bpe.vocabulary_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were appended."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrase_mining.rank_phrases(phrase_mining.find_phrases(_table(spark, data_dir, "documents")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stands for each document's text, white space aside."""
    copies = exact_copies.find_copies(_table(spark, data_dir, "documents"))
    return copies.withColumnRenamed("digest", "text_sha256")
