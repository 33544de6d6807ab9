"""Learned models on Spark MLlib: skip-gram word vectors, nearest-word lists and the
five-class star-rating classifier with its linear baseline.

* Word vectors are trained by ``negative_sampling`` on parts of the corpus, so neither a task nor
  the driver holds the vocabulary, and the same corpus gives the same vectors bit for bit.
* The classifier is ``MultilayerPerceptronClassifier`` with one hidden layer of 150 units and
  a softmax output, trained in rounds: each round continues from the previous weights, is
  scored on the validation split (cross-entropy and accuracy) and training stops once the
  validation loss has failed to improve on its best for ``patience`` rounds. The best
  round's model is kept. Features are cached for the duration of the fit and released after.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from revlens.functions import arrays
from revlens.operators import negative_sampling

VECTOR_SIZE = 300
HIDDEN_UNITS = 150
NUM_CLASSES = 5
MAX_ROUNDS = 3
PATIENCE = 2
ITERATIONS_PER_ROUND = 50
SEED = 7


def centred(vectors: DataFrame) -> DataFrame:
    """(word, vector) with the mean vector of all words subtracted from each.

    Skip-gram vectors share a common direction that makes unrelated words look alike under
    cosine; removing it (Mu and Viswanath 2018, "All-but-the-Top") keeps the learned geometry and
    makes similarities between related words stand out. The only word of a vocabulary is its own
    mean; it keeps its vector.
    """
    # Added as whole numbers, so that the order of the rows does not matter.
    value = F.sum((F.col("value").cast("double") * (1 << 40)).cast("long")) / F.count("*") / (1 << 40)
    sums = vectors.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(value.alias("mean"))
    mean = F.array(*[F.lit(row["mean"]) for row in sums.orderBy("place").collect()])  # one row a dimension
    moved = F.zip_with("vector", mean, lambda x, m: (x - m).cast("float"))
    return vectors.select("word", "vector", moved.alias("moved")).select(
        "word", F.when(F.exists("moved", lambda x: x != 0), F.col("moved")).otherwise(F.col("vector")).alias("vector")
    )


def train_word_vectors(docs: DataFrame, **settings) -> DataFrame:
    """(word, vector) of every word of ``docs`` (review_id, tokens) seen often enough; no rows where
    there is none. ``settings`` go to ``negative_sampling.train_vectors``; one pass by default."""
    trained = negative_sampling.train_vectors(docs, **{"rounds": 1, "contexts": False} | settings)
    return centred(trained)


# Words per block in exact nearest-word search: every vector is copied once per block, so
# larger blocks mean less shuffle; query rows are scored QUERY_CHUNK at a time.
SYNONYM_BLOCK = 8_000
QUERY_CHUNK = 1_024


def synonyms(
    vectors: DataFrame, k: int = 10, query_words: list[str] | None = None, block: int = SYNONYM_BLOCK
) -> DataFrame:
    """For each query word, the k other words of highest cosine similarity.

    Ranked by similarity descending, then word ascending; the query word itself is never
    listed. Exact and distributed: query words and candidate words are hashed into blocks of
    about ``block`` words; each (query block, candidate block) pair is one cogroup, scored by
    a single matrix product that emits only its best k per query; a per-word top-k over those
    partial lists gives the result. Every group holds at most two blocks, nothing passes
    through the driver, and no row per word pair is ever produced.
    """
    unit = vectors.select(
        "word",
        F.transform("vector", lambda x: x.cast("double")).alias("v"),
    ).withColumn("_norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x)))
    unit = unit.select(
        "word",
        F.transform("v", lambda x: F.when(F.col("_norm") > 0, x / F.col("_norm")).otherwise(F.lit(0.0))).alias("v"),
    )
    n_words = unit.count()
    blocks = max(1, -(-n_words // block))
    queries = unit if query_words is None else unit.where(F.col("word").isin(list(query_words)))
    # Both sides must carry the block keys with the same types, or equal keys hash apart.
    q = queries.select(
        F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("cb"),
        F.col("word").alias("q_word"),
        F.col("v").alias("q_v"),
    )
    c = unit.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("qb"),
        F.pmod(F.xxhash64(F.lit("candidate"), "word"), F.lit(blocks)).cast("int").alias("cb"),
        F.col("word").alias("c_word"),
        F.col("v").alias("c_v"),
    )
    partial_schema = StructType(
        [
            StructField("word", StringType()),
            StructField("synonym", StringType()),
            StructField("similarity", DoubleType()),
        ]
    )

    def empty() -> pd.DataFrame:
        return pd.DataFrame(
            {
                "word": pd.Series([], dtype=object),
                "synonym": pd.Series([], dtype=object),
                "similarity": pd.Series([], dtype="float64"),
            }
        )

    def best_in_block(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return empty()
        qw = qdf["q_word"].to_numpy().astype(str)
        qm = np.stack(qdf["q_v"].to_numpy())
        cw = cdf["c_word"].to_numpy().astype(str)
        order = np.argsort(cw, kind="stable")
        cw = cw[order]
        cm = np.stack(cdf["c_v"].to_numpy())[order]
        out = []
        # Query rows are scored in chunks, so memory stays at chunk x block similarities.
        for start in range(0, len(qw), QUERY_CHUNK):
            sims = qm[start : start + QUERY_CHUNK] @ cm.T
            words = qw[start : start + QUERY_CHUNK]
            sims[words[:, None] == cw[None, :]] = -np.inf
            if sims.shape[1] > k:
                # The k-th best score per row; every candidate at or above it is a contender,
                # so ties at the boundary are all kept and ordered below.
                kth = np.partition(sims, sims.shape[1] - k, axis=1)[:, sims.shape[1] - k]
            else:
                kth = np.full(len(words), -np.inf)
            for row, word in enumerate(words):
                s = sims[row]
                cand = np.flatnonzero((s >= kth[row]) & np.isfinite(s))
                if cand.size == 0:
                    continue
                # Candidates are in word order, so a stable sort on -similarity breaks ties by word.
                best = cand[np.argsort(-s[cand], kind="stable")[:k]]
                out.append(
                    pd.DataFrame(
                        {
                            "word": np.full(best.size, word, dtype=object),
                            "synonym": cw[best].astype(object),
                            "similarity": s[best].astype("float64"),
                        }
                    )
                )
        return pd.concat(out, ignore_index=True) if out else empty()

    partial = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(
        best_in_block, partial_schema
    )
    order = Window.partitionBy("word").orderBy(F.col("similarity").desc(), F.col("synonym"))
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "word",
            F.col("rank").cast("int").alias("rank"),
            "synonym",
            F.least(F.greatest(F.col("similarity"), F.lit(-1.0)), F.lit(1.0)).alias("similarity"),
        )
    )


@dataclass
class RoundResult:
    round: int
    train_loss: float
    validation_loss: float
    validation_accuracy: float


def _as_ml(df: DataFrame, features_col: str = "features") -> DataFrame:
    return df.withColumn("_features", array_to_vector(F.col(features_col))).withColumn(
        "_label", (F.col("stars") - 1).cast("double")
    )


def _fit_rows(df: DataFrame) -> DataFrame:
    """Rows to fit on, in one partition a core at most: every partition sends its own gradient,
    the size of the model, in each iteration."""
    return _as_ml(df).select("_features", "_label").coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _scores(model, df: DataFrame) -> tuple[float, float]:
    """Mean log loss and accuracy, from one pass."""
    likelihood = F.get(vector_to_array("probability"), F.col("_label").cast("int"))
    loss = F.avg(-F.log(F.greatest(likelihood, F.lit(1e-15))))
    hits = F.avg((F.col("prediction") == F.col("_label")).cast("double"))
    return tuple(model.transform(df).agg(loss, hits).first())


def fit_rating_classifier(
    train: DataFrame,
    validation: DataFrame,
    hidden: int = HIDDEN_UNITS,
    max_rounds: int = MAX_ROUNDS,
    patience: int = PATIENCE,
    iterations: int = ITERATIONS_PER_ROUND,
    seed: int = SEED,
):
    """Fit the perceptron in warm-started rounds with validation-based early stopping.

    ``train`` and ``validation`` hold ``features`` (array<double>) and ``stars``. Returns
    (best model, list of RoundResult).
    """
    tr = _fit_rows(train).persist()
    va = _as_ml(validation).select("_features", "_label").persist()
    try:
        dim = len(tr.select("_features").first()[0])
        history: list[RoundResult] = []
        best_model, best_loss, stale, weights = None, float("inf"), 0, None
        for r in range(1, max_rounds + 1):
            mlp = MultilayerPerceptronClassifier(
                layers=[dim, hidden, NUM_CLASSES],
                maxIter=iterations,
                seed=seed,
                featuresCol="_features",
                labelCol="_label",
            )
            if weights is not None:
                mlp.setInitialWeights(weights)
            model = mlp.fit(tr)
            weights = model.weights
            train_loss, _ = _scores(model, tr)
            val_loss, val_acc = _scores(model, va)
            history.append(RoundResult(r, train_loss, val_loss, val_acc))
            if val_loss < best_loss:
                best_model, best_loss, stale = model, val_loss, 0
            else:
                stale += 1
                if stale >= patience:
                    break
        return best_model, history
    finally:
        tr.unpersist()
        va.unpersist()


def fit_baseline(train: DataFrame, max_iter: int = 100, reg: float = 1e-4):
    """Multinomial logistic regression on the same features."""
    lr = LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=reg,
        featuresCol="_features",
        labelCol="_label",
    )
    return lr.fit(_fit_rows(train))


def predict(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Class probabilities for stars 1 to 5 and the predicted stars of every row."""
    scored = model.transform(df.withColumn("_features", array_to_vector(F.col("features"))))
    probs = vector_to_array("probability")
    return scored.select(
        *keep,
        probs.alias("probabilities"),
        (arrays.argmax(probs) + 1).alias("predicted_stars"),
    )


def neighbour_overlap(first: DataFrame, second: DataFrame, k: int = 10) -> DataFrame:
    """How far two vector tables agree on each shared word's k nearest words.

    For every word present in both (word, vector) tables: its nearest words in each (ranked
    lists from ``synonyms``, each computed within its own table), how many they share and the
    Jaccard index of the two lists. Words in only one table are left out.
    """

    def ranked_lists(vectors: DataFrame, name: str) -> DataFrame:
        # At most k entries per word, so collecting one word's list is bounded.
        return (
            synonyms(vectors.select("word", "vector"), k=k)
            .groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "synonym"))).alias("_l"))
            .select("word", F.transform("_l", lambda x: x["synonym"]).alias(name))
        )

    a = ranked_lists(first, "first_neighbours")
    b = ranked_lists(second, "second_neighbours")
    shared = F.size(F.array_intersect("first_neighbours", "second_neighbours"))
    union = F.size(F.array_union("first_neighbours", "second_neighbours"))
    return a.join(b, "word").select(
        "word",
        "first_neighbours",
        "second_neighbours",
        shared.alias("shared"),
        (shared / union).alias("jaccard"),
    )
