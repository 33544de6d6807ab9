"""Word-vector parsing, global ranking, learned models and keyed-table merges."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import corpus, models, ranking
from revlens.operators.snapshots import SnapshotTable
from revlens.operators.upsert import KeyedTable
from revlens.plans import rating, text
from revlens.sources import storage, vectors


def test_vector_lines_rules(spark):
    lines = [
        ("good 1.0 2.0 3.0",),
        ("good 1.0 2.0 3.0",),  # exact repeat counts once
        ("twice 1 2 3",),
        ("twice 1 2 4",),  # two different lines
        ("short 1.0 2.0",),
        ("bad 1.0 x 3.0",),
        ("",),
        (", 0.5 -0.5 1e-3",),
        ("n't 0 0 0",),
        ("Case 1 1 1",),
    ]
    df = spark.createDataFrame(lines, "line string")
    vecs, quarantine = vectors.parse_vector_lines(df, 3)
    got = {r.word: [round(x, 6) for x in r.vector] for r in vecs.collect()}
    assert got == {
        "good": [1.0, 2.0, 3.0],
        ",": [0.5, -0.5, 0.001],
        "n't": [0.0, 0.0, 0.0],
        "Case": [1.0, 1.0, 1.0],
    }
    reasons = {(r.word, r.reason) for r in quarantine.collect()}
    assert {("twice", "conflict"), ("short", "malformed"), ("bad", "malformed"), ("", "empty")} <= reasons


def test_vector_export_round_trip(spark, tmp_path):
    rng = np.random.default_rng(5)
    data = [(f"w{i}", [float(x) for x in rng.normal(size=4).astype(np.float32)]) for i in range(50)]
    df = spark.createDataFrame(data, "word string, vector array<float>")
    vectors.write_vector_lines(df, str(tmp_path / "lines"))
    back, bad = vectors.read_vector_lines(spark, str(tmp_path / "lines"), 4)
    assert bad.count() == 0
    got = {r.word: r.vector for r in back.collect()}
    assert got == {r.word: r.vector for r in df.collect()}


def test_global_row_number_matches_sort(spark):
    rng = random.Random(6)
    data = [(f"w{rng.randint(0, 5000)}", rng.randint(1, 30)) for _ in range(3000)]
    df = spark.createDataFrame(data, "word string, count int").dropDuplicates(["word"]).repartition(13)
    ranked = ranking.global_row_number(df, [F.col("count").desc(), F.col("word")], "rank")
    got = sorted((r["rank"], r.word) for r in ranked.collect())
    want = sorted(((r["count"], r.word) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, w) for i, (_, w) in enumerate(want)]


@pytest.fixture(scope="module")
def sf_vectors(spark, sf001):
    corpus_df = text.written_corpus(spark, text.Inputs(spark, sf001), "test_vectors")
    docs = corpus.tokenized(corpus_df)
    return docs, models.train_word_vectors(docs).cache()


def _unit(v):
    v = np.asarray(v, dtype=np.float64)
    return v / np.linalg.norm(v)


def test_word_vectors_shape_and_neighbourhoods(spark, sf_vectors):
    docs, vecs = sf_vectors
    table = {r.word: r.vector for r in vecs.collect()}
    counts = {r.word: r["count"] for r in docs.select(F.explode("tokens").alias("word")).groupBy("word").count().collect()}
    assert set(table) == {w for w, n in counts.items() if n >= 5}
    assert all(len(v) == 300 and np.isfinite(v).all() and np.any(v) for v in table.values())
    pairs = {}
    for r in docs.collect():
        for a, b in zip(r.tokens, r.tokens[1:]):
            if a != b and a in table and b in table:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    frequent = [p for p, n in pairs.items() if n >= 20]
    rng = random.Random(7)
    words = sorted(table)
    random_pairs = [(rng.choice(words), rng.choice(words)) for _ in range(len(frequent))]

    def cos(a, b):
        return float(_unit(table[a]) @ _unit(table[b]))

    assert np.median([cos(a, b) for a, b in frequent]) > np.median([cos(a, b) for a, b in random_pairs])


def test_training_again_gives_equal_word_vectors(sf_vectors):
    docs, vecs = sf_vectors
    again = models.train_word_vectors(docs.repartition(5))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, vecs.collect()))


def test_synonyms_match_brute_force(spark, sf_vectors):
    _, vecs = sf_vectors
    rows = vecs.collect()
    words = [r.word for r in rows]
    mat = np.array([_unit(r.vector) for r in rows])
    for block in (2_000, 97):
        got = models.synonyms(vecs, k=10, query_words=words[:25], block=block).collect()
        by_word = {}
        for r in got:
            by_word.setdefault(r.word, []).append((r["rank"], r.synonym, r.similarity))
        assert set(by_word) == set(words[:25])
        for i, w in enumerate(words[:25]):
            sims = mat @ mat[i]
            order = sorted((j for j in range(len(words)) if j != i), key=lambda j: (-sims[j], words[j]))[:10]
            listed = sorted(by_word[w])
            assert [s for _, s, _ in listed] == [words[j] for j in order]
            assert all(abs(sim - sims[j]) < 1e-5 for (_, _, sim), j in zip(listed, order, strict=True))


def test_rating_classifier_beats_majority(spark, sf001):
    run = rating.rating_run(spark, sf001)
    hist = run.history().orderBy("round").collect()
    assert 1 <= len(hist) <= 3 and [h["round"] for h in hist] == list(range(1, len(hist) + 1))
    for h in hist:
        assert h.train_loss >= 0 and h.validation_loss >= 0 and 0 <= h.validation_accuracy <= 1
    val = run.features.where("split = 'validation'")
    majority = val.groupBy("stars").count().agg(F.max("count")).first()[0] / val.count()
    assert hist[-1].validation_accuracy > majority
    pred = run.predictions.collect()
    assert all(abs(sum(r.probabilities) - 1) < 1e-6 for r in pred)
    assert all(r.predicted_stars == 1 + int(np.argmax(r.probabilities)) for r in pred)
    test_majority = max(np.bincount([r.stars for r in pred])) / len(pred)
    assert np.mean([r.stars == r.predicted_stars for r in pred]) > test_majority
    loaded = rating.RatingScorer.load(spark, run.out)
    scored = {r.review_id: r.probabilities for r in loaded.score(text.Inputs(spark, sf001).raw.reviews).collect()}
    for r in pred:
        assert np.allclose(scored[r.review_id], r.probabilities, atol=1e-9)


def test_a_fit_sends_one_gradient_a_core(spark):
    rows = spark.range(300).repartition(60).select(F.array(F.rand(1)).alias("features"), (F.col("id") % 5 + 1).alias("stars"))
    fitted_on = models._fit_rows(rows)
    assert fitted_on.count() == 300
    assert fitted_on.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_the_baseline_is_fitted_in_one_partition_a_core(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(models.LogisticRegression, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()))
    models.fit_baseline(spark.range(60).repartition(60).select(F.array(F.rand(1)).alias("features"), F.lit(1).alias("stars")))
    assert seen[0] <= spark.sparkContext.defaultParallelism


def test_a_restored_run_scores_as_the_fitted_one(spark, sf001):
    rows = rating.restored_rating_run(spark, sf001).collect()
    assert len(rows) == rating.rating_predictions(spark, sf001).count() > 0
    for r in rows:
        assert r.restored_probabilities == pytest.approx(r.fitted_probabilities, abs=1e-9)
        assert r.predicted_stars == 1 + r.restored_probabilities.index(max(r.restored_probabilities))


def test_keyed_table_upsert_and_repeat(spark):
    path = storage.run_dir(spark, "test_keyed")
    table = KeyedTable(spark, path, ["k"])
    b1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    b2 = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int")
    assert table.apply(b1, "b1")
    assert table.apply(b2, "b2")
    assert not table.apply(b1, "b1")
    assert sorted(tuple(r) for r in table.read().select("k", "v").collect()) == [("a", 1), ("b", 20), ("c", 3)]
    assert table.apply(b1.limit(0), "empty")
    assert table.apply(spark.createDataFrame([("a", 5), (None, 7)], "k string, v int"), "b3")
    assert table.apply(spark.createDataFrame([(None, 8)], "k string, v int"), "b4")
    got = sorted((r.k or "", r.v) for r in table.read().select("k", "v").collect())
    assert got == [("", 8), ("a", 5), ("b", 20), ("c", 3)]
    assert sorted((r.seq, r.batch_id) for r in table.ledger.read().collect()) == [
        (0, "b1"), (1, "b2"), (2, "empty"), (3, "b3"), (4, "b4")
    ]
    # Every row of every batch was written once: stored rows are never rewritten.
    assert spark.read.parquet(f"{path}/rows").count() == 2 + 2 + 0 + 2 + 1


def test_keyed_table_merges_and_ignores_an_interrupted_batch(spark):
    table = KeyedTable(spark, storage.run_dir(spark, "test_keyed"), ["k"])

    def lowest(stored, batch):
        return stored.unionByName(batch).groupBy("k").agg(F.min("v").alias("v"))

    def boom():
        raise RuntimeError("stopped")

    def rows(*values):
        return spark.createDataFrame(list(values), "k string, v int")

    table.apply(rows(("a", 5), ("b", 5)), "b1", lowest)
    with pytest.raises(RuntimeError):
        table.apply(rows(("a", 1)), "b2", lowest, after_write=boom)
    assert sorted(map(tuple, table.read().select("k", "v").collect())) == [("a", 5), ("b", 5)]
    table.apply(rows(("a", 7), ("b", 3), ("c", 9)), "b2", lowest)
    assert sorted(map(tuple, table.read().select("k", "v").collect())) == [("a", 5), ("b", 3), ("c", 9)]


def test_snapshot_fold_survives_interruption(spark):
    path = storage.run_dir(spark, "test_snapshot")
    table = SnapshotTable(spark, path)

    def fold(current, batch):
        if current is None:
            return batch
        return current.unionByName(batch).groupBy("k").agg(F.sum("v").alias("v"))

    b1 = spark.createDataFrame([("a", 1)], "k string, v bigint")

    def boom(current, written):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.apply(b1, "b1", fold, after_write=boom)
    assert table.read() is None
    table.apply(b1, "b1", fold)
    table.apply(b1, "b1", fold)
    table.apply(b1, "b2", fold)
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]


def test_word_vectors_by_gender_cover_each_groups_vocabulary(spark, sf001):
    got = rating.word_vectors_by_gender(spark, sf001).collect()
    corpus_df = text.corpus_frame(text.Inputs(spark, sf001))
    for gender in (0, 1):
        counts = {}
        for r in corpus.tokenized(corpus_df.where(F.col("gender") == gender)).collect():
            for w in r.tokens:
                counts[w] = counts.get(w, 0) + 1
        table = {r.word: r.vector for r in got if r.gender == gender}
        assert table and set(table) == {w for w, n in counts.items() if n >= 5}
        assert all(len(v) == 300 and np.isfinite(v).all() for v in table.values())


def test_neighbour_overlap_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    first = {w: rng.normal(size=8) for w in words[:50]}
    # The second table shares most words; some vectors move, some words exist only here.
    second = {w: (first[w] + rng.normal(scale=0.3, size=8)) if w in first and i % 4 else rng.normal(size=8)
              for i, w in enumerate(words[10:])}

    def frame(table):
        rows = [(w, [float(x) for x in v]) for w, v in table.items()]
        return spark.createDataFrame(rows, "word string, vector array<float>")

    def brute(table, k):
        names = sorted(table)
        mat = np.array([_unit(np.float32(table[w])) for w in names])
        out = {}
        for i, w in enumerate(names):
            sims = mat @ mat[i]
            out[w] = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-sims[j], names[j]))[:k]
            out[w] = [names[j] for j in out[w]]
        return out

    got = {r.word: r for r in models.neighbour_overlap(frame(first), frame(second), k=5).collect()}
    a, b = brute(first, 5), brute(second, 5)
    assert set(got) == set(first) & set(second)
    for w, r in got.items():
        assert r.first_neighbours == a[w] and r.second_neighbours == b[w]
        shared = len(set(a[w]) & set(b[w]))
        assert r.shared == shared and abs(r.jaccard - shared / len(set(a[w]) | set(b[w]))) < 1e-12


def test_synonyms_break_boundary_ties_by_word(spark, monkeypatch):
    monkeypatch.setattr(models, "QUERY_CHUNK", 3)
    rng = np.random.default_rng(9)
    directions = rng.normal(size=(4, 6))
    # Forty words over four directions, scaled by powers of two so that normalising gives
    # bit-identical unit vectors: most similarities tie exactly, also at the k-th place.
    table = {f"w{i:02d}": directions[i % 4] * 2.0 ** (i % 3) for i in range(40)}
    df = spark.createDataFrame(
        [(w, [float(x) for x in v]) for w, v in table.items()], "word string, vector array<float>"
    )
    names = sorted(table)
    mat = np.array([_unit(np.float32(table[w])) for w in names])
    for block in (8_000, 7):
        got = models.synonyms(df, k=10, block=block).collect()
        by_word = {}
        for r in got:
            by_word.setdefault(r.word, []).append((r["rank"], r.synonym))
        for i, w in enumerate(names):
            sims = mat @ mat[i]
            want = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-sims[j], names[j]))[:10]
            assert [s for _, s in sorted(by_word[w])] == [names[j] for j in want]
