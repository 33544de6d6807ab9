"""Exact selections by hash order and phrase merging against plain Python, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators import features, phrases, sampling


def _u(purpose, key):
    return int(hashlib.md5(f"7:{purpose}:{key}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("buckets", [1, 3, 1 << 16])
def test_samples_of_any_size_are_exact(spark, monkeypatch, buckets):
    monkeypatch.setattr(sampling, "BUCKETS", buckets)
    ids = [f"r{i}" for i in range(3_000)]
    rows = [(i, 5 if n % 3 else n % 4 + 1) for n, i in enumerate(ids)] + [("none", None), ("zero", 0)]
    corpus = spark.createDataFrame(rows, "review_id string, stars int").repartition(6)
    for n in (0, 1, 249, 1_500, 5_000):
        kept = {tuple(r) for r in sampling.balanced_sample(corpus, n).collect()}
        by_class = {s: sorted((_u("balance", i), i) for i, stars in rows if stars == s)[:n] for s in range(1, 6)}
        assert kept == {(i, s) for s, first in by_class.items() for _, i in first}
    split = sampling.stratified_split(corpus.where("stars > 0"), caps={"train": 700, "test": 0})
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 700, "validation": sum(len([1 for _, s in rows if s == c]) // 5 for c in range(1, 6))}


def _merged(tokens, pairs):
    out, at = [], 0
    while at < len(tokens):
        both = tuple(tokens[at : at + 2]) in pairs
        out.append("_".join(tokens[at : at + 1 + both]))
        at += 1 + both
    return out


def test_phrases_merge_from_left_to_right(spark):
    draw = random.Random(1)
    pairs = {("a", "b"), ("b", "c"), ("c", "a"), ("d", "d")}
    docs = {str(i): draw.choices("abcdef", k=draw.randint(0, 12)) for i in range(300)} | {"long": draw.choices("abcdef", k=100_000)}
    scores = spark.createDataFrame([(*p, True) for p in pairs] + [("e", "f", False)], "word_a string, word_b string, is_phrase boolean")
    merged = phrases.merge_phrases(spark.createDataFrame(list(docs.items()), "review_id string, tokens array<string>"), scores)
    assert {r.review_id: r.tokens for r in merged.collect()} == {i: _merged(tokens, pairs) for i, tokens in docs.items()}


@pytest.mark.parametrize("pooled", [1, 7, 10_000])
def test_documents_are_pooled_together_as_alone(spark, monkeypatch, pooled):
    monkeypatch.setattr(features, "POOLED", pooled)
    draw = random.Random(2)
    vectors = {i: [draw.uniform(-1, 1) for _ in range(3)] for i in range(6)}
    docs = {i: [draw.randint(0, 9) for _ in range(draw.choice([0, 0, 1, 5, 30]))] for i in range(200)}
    table = spark.createDataFrame([(i, v) for i, v in vectors.items() if i != 4], "word_id int, vector array<float>")
    encoded = spark.createDataFrame([*docs.items(), (-1, None)], "doc int, ids array<int>")
    found = {r.doc: r.features for r in features.document_vectors(encoded, table, 3).collect()}
    docs[-1] = []
    for doc, ids in docs.items():
        known = [vectors[i] for i in ids if i in vectors and i not in (0, 4)]
        columns = list(zip(*known)) or [(0,)] * 3
        assert found[doc] == pytest.approx([sum(c) / len(c) for c in columns] + [max(c) for c in columns], abs=1e-6)
