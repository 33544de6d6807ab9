"""The whole pipeline and its steps on made-up documents with columns of their own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in "ba de fi go lu ma ne pi ro su ta ve".split() for b in "n r s t l m ck nd st rt lla sso".split()]


def _text(seed, size=150):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=size)) + "."


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("delivery"))
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up, as are all texts here
    texts = [_text(i) for i in range(40)]
    texts += [texts[3] + " End.", texts[3], "too short", "again and again " * 60, None, "", f'{_text(99)} the token = "{key}" was used']
    rows = [(i, t, "en", f"src{i % 2}", len(t or ""), f"own {i}", i) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, quality string, secrets int"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, key


def test_each_step_works_on_what_the_one_before_kept(spark, delivery):
    folder, docs, key = delivery
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == delivery[1].columns
        assert docs.where("quality != concat('own ', doc_id) or secrets != doc_id or n_chars != length(text)").isEmpty()
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["quality rules"] == kept["quality classifier"] == {*range(42), 46}
    assert kept["near duplicates"] == kept["secrets"] == {*range(40), 46}
    assert docs.where(F.col("text").contains(key)).isEmpty() and docs.where("doc_id = 46 and text like '%<secret>%'").count() == 1
    packed = corpus_pipeline.run(spark, folder)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id for r in pieces} == kept["secrets"] and all(r.ids == r.tokens > 150 for r in pieces)


def test_empty_tables_pass_through(spark, delivery):
    folder, docs, _ = delivery
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).isEmpty()


def test_packing_keeps_large_ids_beside_nulls(spark):
    docs = spark.createDataFrame([(None, "a"), (2**53 + 1, "b"), (-(2**62) - 1, None)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()} == {None, 2**53 + 1, -(2**62) - 1}
