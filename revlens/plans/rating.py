"""Rating and word-vector jobs: skip-gram vectors, nearest words, the star-rating classifier,
its baseline, batch scoring and evaluation. Each job is ``job(spark, data_dir) -> DataFrame``.

The fitted classifier is shared by the scoring and evaluation jobs of one session: the first
of them trains it (corpus, sample, split, vocabulary, embeddings, features, rounds) and
writes every artefact under its run folder; later jobs on the same, unchanged files reuse that run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import text as text_fn
from revlens.operators import corpus as corpus_ops
from revlens.operators import evaluation, features, models, negative_sampling, phrases, recommend
from revlens.operators.prepare import FEMALE, MALE
from revlens.plans.text import VECTOR_DIM, Encoded, corpus_frame, written_corpus
from revlens.plans.common import Inputs
from revlens.sources import storage, vectors

# --- word vectors --------------------------------------------------------------------------


def _fit_and_write(spark: SparkSession, docs: DataFrame, job: str) -> DataFrame:
    out = storage.run_dir(spark, job)
    return storage.write_table(models.train_word_vectors(docs), f"{out}/vectors")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-dimensional skip-gram vectors of every corpus word seen at least 5 times."""
    corpus = written_corpus(spark, Inputs(spark, data_dir), "word_vectors")
    return _fit_and_write(spark, corpus_ops.tokenized(corpus), "word_vectors")


def phrase_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-gram vectors trained after phrase merging, so phrases get vectors of their own."""
    corpus = written_corpus(spark, Inputs(spark, data_dir), "phrase_word_vectors")
    docs = corpus_ops.tokenized(corpus)
    merged = phrases.merge_phrases(docs, phrases.phrase_scores(docs))
    return _fit_and_write(spark, merged, "phrase_word_vectors")


def negative_sampling_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector and context vector of every frequent corpus word, trained with five negative samples."""
    corpus = written_corpus(spark, Inputs(spark, data_dir), "negative_sampling_vectors")
    trained = negative_sampling.train_vectors(corpus_ops.tokenized(corpus))
    return storage.write_table(trained, f"{storage.run_dir(spark, 'negative_sampling_vectors')}/vectors")


def word_vectors_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gender, word, vector): skip-gram vectors trained separately on women's (0) and men's (1)
    corpus reviews, so the two groups' word neighbourhoods can be compared.

    A gender without any word seen often enough has no rows.
    """
    corpus = written_corpus(spark, Inputs(spark, data_dir), "word_vectors_by_gender")
    out = storage.run_dir(spark, "word_vectors_by_gender")
    women, men = (
        models.train_word_vectors(corpus_ops.tokenized(corpus.where(F.col("gender") == gender))).select(
            F.lit(gender).alias("gender"), "word", "vector"
        )
        for gender in (FEMALE, MALE)
    )
    both = women.unionByName(men)
    return storage.write_table(both, f"{out}/vectors")


def gender_neighbour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word trained for both genders: its ten nearest words among women's reviews and
    among men's, the number they share and their Jaccard index; a low overlap marks a word
    used in different company by the two groups."""
    vecs = word_vectors_by_gender(spark, data_dir)
    overlap = models.neighbour_overlap(
        vecs.where(F.col("gender") == FEMALE), vecs.where(F.col("gender") == MALE), k=10
    )
    return overlap.select(
        "word",
        F.col("first_neighbours").alias("female_neighbours"),
        F.col("second_neighbours").alias("male_neighbours"),
        "shared",
        "jaccard",
    )


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other words of every trained word."""
    return models.synonyms(word_vectors(spark, data_dir), k=10)


def export_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trained vectors as loader-readable text lines plus a word-count table, read both
    back, check them against what was written and return the read-back rows."""
    inputs = Inputs(spark, data_dir)
    out = storage.run_dir(spark, "export_word_vectors")
    corpus = storage.write_table(corpus_frame(inputs), f"{out}/corpus")
    docs = corpus_ops.tokenized(corpus)
    trained = storage.write_table(models.train_word_vectors(docs), f"{out}/trained")
    counts = (
        docs.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    vectors.write_vector_lines(trained, f"{out}/lines")
    storage.write_table(counts.join(trained.select("word"), "word", "left_semi"), f"{out}/vocabulary")
    dim = len(trained.first()["vector"]) if trained.take(1) else models.VECTOR_SIZE
    loaded, rejected = vectors.read_vector_lines(spark, f"{out}/lines", dim)
    vocab = spark.read.parquet(f"{out}/vocabulary")
    back = loaded.join(vocab, "word").select("word", "count", "vector")
    mismatched = (
        back.join(trained.withColumnRenamed("vector", "_orig"), "word", "full_outer")
        .where(
            F.col("vector").isNull()
            | F.col("_orig").isNull()
            | ~F.forall(
                F.arrays_zip("vector", "_orig"),
                lambda p: F.abs(p["vector"] - p["_orig"]) <= F.lit(1e-6) * F.greatest(F.abs(p["_orig"]), F.lit(1.0)),
            )
        )
        .count()
    )
    if mismatched or rejected.count():
        raise RuntimeError(f"export round trip failed: {mismatched} words differ")
    return back


# --- the rating classifier -----------------------------------------------------------------


@dataclass(frozen=True)
class RatingScorer:
    """A fitted classifier with the vocabulary and vectors that it was fitted on."""

    model: MultilayerPerceptronClassificationModel
    vocabulary: DataFrame
    embedding: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingScorer:
        """The scorer of the run written to ``folder``, by this session or an earlier one."""
        return cls(
            MultilayerPerceptronClassificationModel.load(f"{folder}/model"),
            spark.read.parquet(f"{folder}/vocabulary"),
            spark.read.parquet(f"{folder}/embedding"),
        )

    def score(self, raw_reviews: DataFrame) -> DataFrame:
        """Score every review with usable text, encoded and pooled as the training examples were."""
        docs = corpus_ops.normalized_text(raw_reviews.where(text_fn.has_words("text")))
        tokens = docs.select("review_id", text_fn.split_words("review").alias("tokens"))
        encoded = features.encode(tokens, self.vocabulary)
        pooled = features.document_vectors(encoded, self.embedding, VECTOR_DIM)
        return models.predict(self.model, pooled, ["review_id"])


class RatingRun:
    """One end-to-end fit of the rating classifier with all of its artefacts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.enc = Encoded(spark, data_dir, "rating")
        self.out = self.enc.out
        self.table = storage.write_table(self.enc.embedding_table(VECTOR_DIM), f"{self.out}/embedding")
        ts = self.enc.training_set()
        pooled = features.document_vectors(
            ts.select("review_id", "split", "stars", "ids"), self.table, VECTOR_DIM
        )
        self.features = storage.write_table(
            pooled.select("review_id", "split", "stars", "features"), f"{self.out}/features"
        )
        train = self.features.where(F.col("split") == "train")
        validation = self.features.where(F.col("split") == "validation")
        self.model, self.rounds = models.fit_rating_classifier(train, validation)
        self.model.write().save(f"{self.out}/model")

    @cached_property
    def scorer(self) -> RatingScorer:
        return RatingScorer.load(self.spark, self.out)

    def history(self) -> DataFrame:
        rows = [(r.round, r.train_loss, r.validation_loss, r.validation_accuracy) for r in self.rounds]
        return self.spark.createDataFrame(
            rows, "round int, train_loss double, validation_loss double, validation_accuracy double"
        )

    @cached_property
    def predictions(self) -> DataFrame:
        test = self.features.where(F.col("split") == "test")
        pred = models.predict(self.model, test, ["review_id", "stars"])
        return storage.write_table(pred, f"{self.out}/predictions")

    def baseline_predictions(self) -> DataFrame:
        train = self.features.where(F.col("split") == "train")
        model = models.fit_baseline(train)
        test = self.features.where(F.col("split") == "test")
        return models.predict(model, test, ["review_id", "stars"])


_RUNS: dict[tuple, RatingRun] = {}
_TABLES = ("reviews", "reviewers", "businesses", "given_names", "state_regions", "vector_lines")


def rating_run(spark: SparkSession, data_dir: str) -> RatingRun:
    """The session's run over these very files: a table that has changed since gets a run of its own."""
    key = (spark.sparkContext.applicationId, str(data_dir), Inputs(spark, data_dir).raw.state(*_TABLES))
    if key not in _RUNS:
        _RUNS[key] = RatingRun(spark, data_dir)
    return _RUNS[key]


def rating_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round training loss, validation loss and validation accuracy of the classifier."""
    return rating_run(spark, data_dir).history()


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted stars of every test review, written as a table."""
    return rating_run(spark, data_dir).predictions


def baseline_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a multinomial logistic baseline on the same features."""
    return rating_run(spark, data_dir).baseline_predictions()


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy(rating_run(spark, data_dir).predictions)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(rating_run(spark, data_dir).predictions)


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_recall(rating_run(spark, data_dir).predictions)


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.balanced_accuracy(rating_run(spark, data_dir).predictions)


def accuracy_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and balanced accuracy of the classifier on women's and on men's reviews.

    Gender is not a feature of the model; this shows whether it rates one group's reviews
    better than the other's.
    """
    run = rating_run(spark, data_dir)
    genders = run.enc.corpus.select("review_id", "gender")
    return evaluation.accuracy_by_group(run.predictions.join(genders, "review_id"), "gender").orderBy("gender")


def score_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars of every review with usable text, written as a table."""
    run = rating_run(spark, data_dir)
    scored = run.scorer.score(Inputs(spark, data_dir).raw.reviews)
    return storage.write_table(scored, storage.run_dir(spark, "all_scores"))


def restored_rating_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews scored by the fitted run and again by the run restored from its folder alone."""
    run = rating_run(spark, data_dir)
    fitted = run.predictions.select("review_id", "stars", F.col("probabilities").alias("fitted_probabilities"))
    reviews = Inputs(spark, data_dir).raw.reviews.join(fitted, "review_id", "left_semi")
    restored = RatingScorer.load(spark, run.out).score(reviews)
    return fitted.join(restored.withColumnRenamed("probabilities", "restored_probabilities"), "review_id")


def rating_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rating job end to end, summarised as one row per figure."""
    run = RatingRun(spark, data_dir)
    pred = run.predictions
    acc = evaluation.accuracy(pred).first()
    bal = evaluation.balanced_accuracy(pred).first()
    last = run.rounds[-1]
    # One pass over the split: a row per split name.
    sizes = {r.split: r["count"] for r in run.enc.split.groupBy("split").count().collect()}
    figures = [
        ("corpus_rows", float(run.enc.corpus.count())),
        ("train_rows", float(sizes.get("train", 0))),
        ("validation_rows", float(sizes.get("validation", 0))),
        ("test_rows", float(sizes.get("test", 0))),
        ("vocabulary_words", float(run.enc.vocabulary.count())),
        ("pretrained_vectors", float(run.table.where("pretrained").count())),
        ("rounds", float(len(run.rounds))),
        ("validation_loss", last.validation_loss),
        ("validation_accuracy", last.validation_accuracy),
        ("test_accuracy", acc["accuracy"]),
        ("test_balanced_accuracy", bal["balanced_accuracy"]),
    ]
    return spark.createDataFrame(figures, "figure string, value double")


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses for each user who rated any, among those that the user has not reviewed."""
    return recommend.recommend_businesses(Inputs(spark, data_dir).raw.reviews)
