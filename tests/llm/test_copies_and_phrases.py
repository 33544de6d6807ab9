"""Exact copies and collocations against plain counts over made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.llm import exact_copies, phrase_mining

WHITE = dict.fromkeys(map(ord, " \t\n\v\f\r"))


def _brute_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(WHITE)].append((-len(text or ""), doc_id is None, doc_id or 0))
    best = {bare: min(group) for bare, group in groups.items()}
    for doc_id, text in rows:
        bare = (text or "").translate(WHITE)
        _, unnamed, keep = best[bare]
        keep = None if unnamed else keep
        yield doc_id, keep, len(groups[bare]), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest()


@pytest.mark.parametrize("digest", ["sha256", "one letter"])
def test_copies_equal_a_plain_grouping(spark, odd_documents, digest):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a b", "ab", "a  b", "abc", "", None, "ab ", "b a" * draw.randint(1, 3)])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.unionByName(odd_documents.select("doc_id", "text"))
    # A digest that different texts share must not join them.
    found = exact_copies.find_copies(docs, exact_copies.sha256 if digest == "sha256" else lambda text: F.left(text, F.lit(1)))
    expected = list(_brute_copies([tuple(r) for r in docs.collect()]))
    width = 5 if digest == "sha256" else 4
    assert Counter(tuple(r)[:width] for r in found.collect()) == Counter(r[:width] for r in expected)


def test_dropping_copies_keeps_columns_and_texts(spark, odd_documents):
    docs = odd_documents.where("doc_id in (2, 3, 4, 5, 6)")
    kept = exact_copies.drop_copies(docs)
    # Of the null, the empty and the blank text the blank one is longest.
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6}
    assert exact_copies.find_copies(docs.limit(0)).isEmpty()


def _brute_phrases(rows, support):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        parts = [(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)]
        absorbed = {part for part, a in parts if 100 * a >= 80 * f[part]}
        for p, a in frequent.items():
            if p not in absorbed:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                yield lang, " ".join(p), a, left, right, words[lang], score


def test_phrases_equal_a_plain_count(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(phrase_mining, "STRETCH", 3_000)  # several stretches a task
    draw = random.Random(8)
    stock = ["New York", "new  york", "state\tof the art", "out of", "ÿ", "Ärger", "zoo", "a", "b", "of", "the", "well.", "x,y", "end\n"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(stock, k=draw.randint(0, 60)))) for _ in range(600)]
    rows += [("en", "very common words " * 4_000), ("fr", None), ("", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("size", F.lit(1)).repartition(11)
    docs = docs.unionByName(odd_documents.select("lang", "text", F.lit(1).alias("size")))
    found = phrase_mining.find_phrases(docs, support=20)
    expected = list(_brute_phrases([tuple(r)[:2] for r in docs.collect()], 20))
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)
    ranked = phrase_mining.rank_phrases(found, top=7).collect()
    for lang in {r.lang for r in ranked}:
        first = sorted((-score, -a, phrase.encode()) for of, phrase, a, _, _, _, score in expected if of == lang)[:7]
        assert [p.decode() for _, _, p in first] == [r.phrase for r in sorted(ranked, key=lambda r: r.rank) if r.lang == lang]


def test_no_documents_have_no_phrases(spark, odd_documents):
    assert phrase_mining.rank_phrases(phrase_mining.find_phrases(odd_documents.limit(0))).isEmpty()
