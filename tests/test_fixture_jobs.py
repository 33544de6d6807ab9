"""Jobs and operators on a hand-sized delivery whose results are worked out by hand."""

import contextlib
import datetime as dt
import io
import random

import fixture_tables
import pytest
from pyspark.sql import functions as F

from revlens.operators import corpus, evaluation, features, phrases, sampling
from revlens.plans import activity, text

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fixture_tables.write(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lexicon(spark, folder):
    got = rows(activity.build_name_lexicon(spark, folder), "name", "f_count", "m_count", "gender")
    assert got == [
        ("casey", 5, 5, 0),
        ("john", 1, 90, 1),
        ("jordan", 30, 25, 0),
        ("mary", 70, 2, 0),
        ("robert", 0, 40, 1),
    ]


def test_users(spark, folder):
    got = rows(activity.ingest_reviewers(spark, folder), "user_id", "name_key", "gender", "signup_month")
    assert got == [
        ("u1", "mary", 0, D(2012, 2, 29)),
        ("u2", "robert", 1, D(2012, 2, 29)),
        ("u3", "john", 1, D(2013, 5, 31)),
        ("u4", "casey", 0, D(2013, 6, 30)),
        ("u5", "mary-ann", 2, D(2013, 6, 30)),
        ("u6", "", 2, D(2014, 1, 31)),
    ]


def test_word_counts(spark, folder):
    got = rows(activity.ingest_reviews(spark, folder), "review_id", "word_count")
    assert [n for _, n in got] == [2, 2, 2, 3, 1, 3, 2, 2, 2]


def test_monthly_volume(spark, folder):
    got = rows(activity.monthly_volume(spark, folder).where("source = 'reviews'"), "month", "activity_count")
    assert got == [(D(2016, 1, 31), 4), (D(2016, 2, 29), 2), (D(2016, 4, 30), 3)]


def test_cohort_trend_counts_activity_everywhere(spark, folder):
    df = activity.cohort_trend(spark, folder).where("country = 'USA' AND source = 'reviews'")
    got = rows(df, "month", "activity_count", "share")
    assert got == [(D(2016, 1, 31), 4, 0.5), (D(2016, 2, 29), 1, 0.125), (D(2016, 4, 30), 3, 0.375)]


def test_cohort_trend_by_gender(spark, folder):
    df = activity.cohort_trend_by_gender(spark, folder).where("country = 'USA' AND source = 'reviews'")
    got = rows(df, "gender", "month", "activity_count", "share")
    assert got == [
        (0, D(2016, 1, 31), 1, 0.5),
        (0, D(2016, 2, 29), 1, 0.5),
        (1, D(2016, 1, 31), 2, 0.5),
        (1, D(2016, 4, 30), 2, 0.5),
    ]


def test_aligned_series_fills_gaps(spark, folder):
    df = activity.aligned_series(spark, folder).where("source = 'reviews'")
    got = rows(df, "month", "usa_male", "usa_female")
    assert got == [
        (D(2016, 1, 31), 0.5, 0.5),
        (D(2016, 2, 29), 0.0, 0.5),
        (D(2016, 3, 31), 0.0, 0.0),
        (D(2016, 4, 30), 0.5, 0.0),
    ]


def test_gender_counts(spark, folder):
    daily = activity.gender_counts_daily(spark, folder).where("source = 'reviews'")
    assert rows(daily, "day", "male_count", "female_count") == [(D(2016, 1, 5), 1, 1)]
    monthly = activity.gender_counts_monthly(spark, folder).where("source = 'reviews'")
    assert rows(monthly, "month", "male_count", "female_count") == [(D(2016, 1, 31), 2, 1)]
    signups = activity.signups_by_gender(spark, folder)
    assert rows(signups, "signup_month", "male_count", "female_count") == [(D(2012, 2, 29), 1, 1)]


def test_documents_are_encoded_where_they_lie(spark):
    vocab = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, word_id int")
    docs = [("r1", ["a", "x", "b", "c", "a"]), ("r2", ["x", None]), ("r3", []), ("r4", None), ("r5", ["c"])]
    encoded = features.encode(spark.createDataFrame(docs, "review_id string, tokens array<string>"), vocab, length=3)
    assert {r.review_id: r.ids for r in encoded.collect()} == {
        "r1": [2, 3, 1], "r2": [0, 0, 0], "r3": [0, 0, 0], "r4": [0, 0, 0], "r5": [0, 0, 3],
    }
    assert features.encode(encoded.select("review_id", F.array(F.lit("a")).alias("tokens")), vocab.limit(0), length=1).first().ids == [0]
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_labelled_corpus_and_vocabulary(spark, folder):
    df = text.labelled_corpus(spark, folder)
    assert rows(df, "review_id", "review", "gender", "stars") == [
        ("r1", "great food", 0, 5),
        ("r4", "don t go ever", 1, 1),
        ("r8", "great food", 1, 5),
    ]
    vocab = features.vocabulary(corpus.tokenized(df))
    assert rows(vocab, "word_id", "word") == [
        (1, "food"), (2, "great"), (3, "don"), (4, "ever"), (5, "go"), (6, "t"),
    ]
    docs = corpus.tokenized(df)
    enc = {r.review_id: r.ids for r in features.encode(docs, vocab, length=3).collect()}
    assert enc["r1"] == [0, 2, 1] and enc["r4"] == [6, 5, 4]
    capped = {r.review_id: r.ids for r in features.encode(docs, vocab, max_words=5, length=3).collect()}
    assert capped["r4"] == [0, 3, 4]
    vecs = spark.createDataFrame(
        [("food", [0.1, 0.2]), ("great", [0.3, 0.4])], "word string, vector array<float>"
    )
    table = features.embedding_table(vocab, vecs, dim=2).collect()
    assert sorted(r.word_id for r in table) == list(range(7))
    by_id = {r.word_id: r for r in table}
    assert by_id[1].pretrained and by_id[2].pretrained
    assert [round(x, 6) for x in by_id[2].vector] == [0.3, 0.4]
    for i in (0, 3, 4, 5, 6):
        assert not by_id[i].pretrained
        assert all(-0.25 <= x < 0.25 for x in by_id[i].vector)
    again = {r.word_id: r.vector for r in features.embedding_table(vocab, vecs, dim=2).collect()}
    assert again[3] == by_id[3].vector


def test_phrase_example(spark):
    docs = spark.createDataFrame(
        [(f"d{i}", "new york pizza".split()) for i in range(3)] + [("d3", ["new", "menu"])],
        "review_id string, tokens array<string>",
    )
    scores = phrases.phrase_scores(docs, min_count=1, threshold=1.0)
    got = {(r.word_a, r.word_b): round(r.score, 6) for r in scores.collect()}
    assert got == {("new", "york"): 1.166667, ("york", "pizza"): 1.555556, ("new", "menu"): 0.0}
    merged = {r.review_id: r.tokens for r in phrases.merge_phrases(docs, scores).collect()}
    assert merged["d0"] == ["new_york", "pizza"] and merged["d3"] == ["new", "menu"]


def _greedy(tokens, phrase_set):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in phrase_set:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


def test_merge_matches_greedy_scan(spark):
    rng = random.Random(3)
    words = ["a", "b", "c", "d"]
    docs = [(f"d{i}", [rng.choice(words) for _ in range(rng.randint(1, 12))]) for i in range(200)]
    phrase_set = {("a", "b"), ("b", "a"), ("c", "c"), ("b", "c")}
    scores = spark.createDataFrame(
        [(a, b, True) for a, b in phrase_set] + [("d", "a", False)],
        "word_a string, word_b string, is_phrase boolean",
    )
    df = spark.createDataFrame(docs, "review_id string, tokens array<string>")
    got = {r.review_id: r.tokens for r in phrases.merge_phrases(df, scores).collect()}
    for rid, toks in docs:
        assert got[rid] == _greedy(toks, phrase_set), toks


def test_split_sizes_per_class(spark):
    data = [(f"r{c}-{i:03d}", "x", 0, c) for c in range(1, 6) for i in range(100)]
    df = spark.createDataFrame(data, "review_id string, review string, gender int, stars int")
    split = sampling.stratified_split(df)
    counts = {(r.stars, r.split): r["count"] for r in split.groupBy("stars", "split").count().collect()}
    for c in range(1, 6):
        assert (counts[(c, "train")], counts[(c, "validation")], counts[(c, "test")]) == (72, 20, 8)
    again = sampling.stratified_split(df.repartition(7))
    assert rows(again, "review_id", "split") == rows(split, "review_id", "split")


def test_balanced_sample_matches_brute_force(spark):
    import hashlib

    rng = random.Random(4)
    data = [(f"id{i:04d}", "x", 0, rng.choice([1, 2, 3, 4, 5, 5, 5, None])) for i in range(2000)]
    df = spark.createDataFrame(data, "review_id string, review string, gender int, stars int")
    got = rows(sampling.balanced_sample(df, 37), "review_id")

    def u(key):
        return int(hashlib.md5(f"7:balance:{key}".encode()).hexdigest()[:8], 16) / 2**32

    want = []
    for c in range(1, 6):
        ids = sorted((u(r[0]), r[0]) for r in data if r[3] == c)
        want += [(i,) for _, i in ids[:37]]
    assert got == sorted(want)


def test_metrics_example(spark):
    pred = spark.createDataFrame(
        list(zip([1, 1, 2, 2, 2, 3], [1, 2, 2, 2, 3, 3], strict=True)), "stars int, predicted_stars int"
    )
    acc = evaluation.accuracy(pred).first()
    assert (acc.rows, acc.correct, round(acc.accuracy, 6)) == (6, 4, 0.666667)
    rec = rows(evaluation.class_recall(pred), "stars", "recall")
    assert [(s, round(r, 6)) for s, r in rec] == [(1, 0.5), (2, 0.666667), (3, 1.0)]
    bal = evaluation.balanced_accuracy(pred).first()
    assert (bal.classes, round(bal.balanced_accuracy, 6)) == (3, 0.722222)
    grid = evaluation.confusion_matrix(pred).collect()
    assert len(grid) == 25 and sum(r["count"] for r in grid) == 6
    assert sum(r["count"] for r in grid if r.stars == r.predicted_stars) == 4
    empty = evaluation.accuracy(pred.limit(0)).first()
    assert empty.rows == 0 and empty.accuracy is None


def test_accuracy_by_group_equals_metrics_of_each_group(spark):
    rng = random.Random(5)
    data = [(rng.choice([0, 1]), rng.randint(1, 5), rng.randint(1, 5)) for _ in range(400)]
    data += [(1, 4, 4)] * 30
    pred = spark.createDataFrame(data, "gender int, stars int, predicted_stars int")
    got = {r.gender: r for r in evaluation.accuracy_by_group(pred, "gender").collect()}
    assert set(got) == {0, 1}
    for g, r in got.items():
        part = pred.where(F.col("gender") == g)
        acc = evaluation.accuracy(part).first()
        bal = evaluation.balanced_accuracy(part).first()
        assert (r.rows, r.correct, r.classes) == (acc.rows, acc.correct, bal.classes)
        assert abs(r.accuracy - acc.accuracy) < 1e-12
        assert abs(r.balanced_accuracy - bal.balanced_accuracy) < 1e-12


def test_document_vectors_match_numpy(spark):
    import numpy as np

    table = spark.createDataFrame(
        [(0, "", [9.0, 9.0]), (1, "a", [1.0, 2.0]), (2, "b", [3.0, -1.0]), (3, "c", [-4.0, -5.0])],
        "word_id int, word string, vector array<float>",
    )
    enc = spark.createDataFrame(
        [("x", [0, 1, 2, 2]), ("y", [0, 0, 0, 0]), ("z", [0, 0, 1, 0]), ("n", [0, 3, 0, 3])],
        "review_id string, ids array<int>",
    )
    got = {r.review_id: r.features for r in features.document_vectors(enc, table, 2).collect()}
    vec = {1: np.array([1.0, 2.0]), 2: np.array([3.0, -1.0])}
    m = np.stack([vec[1], vec[2], vec[2]])
    assert np.allclose(got["x"], np.concatenate([m.mean(0), m.max(0)]))
    assert got["y"] == [0.0] * 4
    assert np.allclose(got["z"], [1.0, 2.0, 1.0, 2.0])
    assert np.allclose(got["n"], [-4.0, -5.0, -4.0, -5.0])


def test_empty_cohort_and_unknown_country(spark, folder):
    df = text.corpus_frame(text.Inputs(spark, folder), "ATLANTIS")
    assert df.count() == 0
    assert sampling.corpus_size(df).first().asDict() == {"corpus_rows": 0, "labelled_rows": 0}
    assert sampling.proportional_sample(df).count() == 0


def test_no_python_udf_in_trend_plans(spark, folder):
    jobs = (
        activity.cohort_trend_by_gender,
        activity.cohort_retention,
        activity.business_category_trends,
        activity.stars_by_gender,
        activity.gender_counts_daily,
        text.labelled_corpus,
        text.gender_term_contrast,
    )
    for job in jobs:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, folder).explain("formatted")
        plan = buf.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sample_request_larger_than_corpus(spark, folder):
    corpus_df = text.labelled_corpus(spark, folder)
    kept = sampling.proportional_sample(corpus_df, target=10_000)
    assert kept.count() == corpus_df.where(F.col("stars").between(1, 5)).count()
