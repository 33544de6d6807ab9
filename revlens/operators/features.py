"""Text encoding for the rating classifier.

* vocabulary: words of the training reviews ranked by count (descending) then word; ids from 1,
  0 reserved for padding.
* padded sequences: each review's words as ids, unknown words and ids at or above
  ``max_words`` dropped, left-padded with 0 or clipped to the last ``length`` ids.
* one-hot labels: stars as a five-element indicator and a 0-based class index.
* embedding table: a vector for each id from 0 to min(max_words, vocabulary size),
  pretrained where available, else reproducible values in [-0.25, 0.25).
* document vectors: mean then max of the word vectors of each encoded review.

The vocabulary and the embedding table are sent to every executor for lookups: both are cut to
``max_words`` rows, a bound set by the caller, not by the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import arrays
from revlens.functions.hashing import unit_hash
from revlens.operators.ranking import global_row_number
from revlens.operators.sampling import SEED

MAX_WORDS = 100_000
LENGTH = 1_000
NUM_CLASSES = 5
POOLED = 500_000  # ids whose vectors a task looks up at once, and those of the document they end in


def vocabulary(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(word, word_id, count): every distinct word, ranked by count desc then word asc."""
    counts = (
        tokens.select(F.explode(tokens_col).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = global_row_number(counts, [F.col("count").desc(), F.col("word")], "word_id")
    return ranked.select("word", "word_id", "count")


def encode(
    docs: DataFrame,
    vocab: DataFrame,
    max_words: int = MAX_WORDS,
    length: int = LENGTH,
    id_col: str = "review_id",
    tokens_col: str = "tokens",
) -> DataFrame:
    """Replace ``tokens_col`` by ``ids``: word ids in order, padded or clipped to ``length``.

    The vocabulary, cut to fewer than ``max_words`` words, goes to every executor, and each row is
    encoded where it lies: no word of a document is shuffled. Unknown words are left out; a
    document without any other is all padding.
    """
    lookup = vocab.where(F.col("word_id") < max_words).select("word", "word_id").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((lookup["word"].combine_chunks(), lookup["word_id"].to_numpy()))

    @F.arrow_udf("array<int>")
    def ids(documents: pa.Array) -> pa.Array:
        known, numbers = shared.value
        sizes = pc.fill_null(pc.list_value_length(documents), 0).to_numpy(zero_copy_only=False)
        words = documents.flatten()
        place = pc.index_in(words, value_set=known.cast(words.type), skip_nulls=True)
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False)
        document = np.repeat(np.arange(len(sizes)), sizes)[place >= 0]
        ends = np.cumsum(np.bincount(document, minlength=len(sizes)))
        from_end = ends[document] - np.arange(len(document))  # 1 for a document's last known word
        kept = from_end <= length
        padded = np.zeros((len(sizes), length), np.int32)
        padded[document[kept], length - from_end[kept]] = numbers[place[place >= 0]][kept]
        return pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * length, padded.ravel())

    keep = [c for c in docs.columns if c not in (id_col, tokens_col)]
    return docs.select(id_col, *keep, ids(tokens_col).alias("ids"))


def one_hot(stars: F.Column) -> F.Column:
    """The five-element indicator of stars 1 to 5."""
    return arrays.one_hot((stars - 1).cast("int"), NUM_CLASSES)


def one_hot_labels(split_rows: DataFrame) -> DataFrame:
    """class_index (stars - 1) and the five-element indicator ``label``."""
    idx = (F.col("stars") - 1).cast("int")
    return split_rows.select("review_id", "split", idx.alias("class_index"), one_hot(F.col("stars")).alias("label"))


def random_vector(word: F.Column, dim: int, seed: int = SEED) -> F.Column:
    """Component j is u('init', word + ':' + j) / 2 - 0.25, as floats in [-0.25, 0.25)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda j: (
            unit_hash(seed, "init", F.concat(word, F.lit(":"), j.cast("string"))) / 2 - 0.25
        ).cast("float"),
    )


def embedding_table(
    vocab: DataFrame, vectors: DataFrame, dim: int, max_words: int = MAX_WORDS, seed: int = SEED
) -> DataFrame:
    """(word_id, word, pretrained, vector) for ids 0 .. min(max_words, vocabulary size)."""
    words = vocab.where(F.col("word_id") <= max_words).select("word_id", "word")
    pad = words.sparkSession.createDataFrame([(0, "")], "word_id int, word string")
    rows = pad.unionByName(words)
    with_vec = rows.join(vectors.select("word", F.col("vector").alias("_pre")), "word", "left")
    return with_vec.select(
        F.col("word_id").cast("int").alias("word_id"),
        "word",
        F.col("_pre").isNotNull().alias("pretrained"),
        F.coalesce(F.col("_pre"), random_vector(F.col("word"), dim, seed)).alias("vector"),
    )


def document_vectors(encoded: DataFrame, table: DataFrame, dim: int) -> DataFrame:
    """Replace ``ids`` by ``features``: the mean then the max of the non-zero ids' vectors.

    The embedding table, bounded by the vocabulary cap, goes to every executor as one matrix,
    and each document is pooled where it lies. A repeated word counts once per occurrence, ids
    without a vector are ignored, and a document without any other has 2 * dim zeros.
    """
    rows = table.where(F.col("word_id") > 0).select("word_id", "vector").toArrow()
    word_ids = rows["word_id"].to_numpy()
    vectors = np.full((word_ids.max(initial=0) + 1, dim), np.nan, np.float32)
    vectors[word_ids] = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    shared = encoded.sparkSession.sparkContext.broadcast(vectors)

    def pool(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Features of documents of ``sizes`` ids that follow each other in ``ids``."""
        found = np.zeros((len(sizes), 2 * dim))
        table = shared.value
        known = (ids > 0) & (ids < len(table))
        known[known] = ~np.isnan(table[ids[known], 0])
        document = np.repeat(np.arange(len(sizes)), sizes)[known]
        if document.size:
            rows = table[ids[known]]
            first = np.flatnonzero(np.diff(document, prepend=-1))
            counts = np.diff(first, append=document.size)[:, None]
            found[document[first], :dim] = np.add.reduceat(rows, first, axis=0, dtype=float) / counts
            found[document[first], dim:] = np.maximum.reduceat(rows, first, axis=0)
        return found

    @F.arrow_udf("array<double>")
    def features(documents: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(documents), 0).to_numpy(zero_copy_only=False)
        ids = documents.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        # Documents that have up to POOLED ids together are pooled at once.
        steps = np.flatnonzero(np.diff(ends // POOLED, prepend=0))
        parts = zip([0, *steps], [*steps, len(sizes)])
        pooled = [pool(ids[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b]) for a, b in parts if a < b]
        values = np.concatenate(pooled).ravel() if pooled else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * dim, values)

    return encoded.select(*(c for c in encoded.columns if c != "ids"), features("ids").alias("features"))
