"""Properties that must hold for any input: text laws, series sums and calendars, splits."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import text
from revlens.operators import sampling
from revlens.plans import activity

# Letters, digits, punctuation, accented and non-Latin letters, symbols and every kind of
# whitespace the rules name (U+001C..U+001F are left out: they are not Unicode whitespace).
ALPHABET = st.sampled_from(
    list("aZ9_'.,!?-()[]{}@#") + list("éÉßİıΣς€") + list(text.WHITESPACE_CHARS) + ["中", "😀"]
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_normalize_laws(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    out = df.select(text.normalize("t").alias("n")).select("n", text.normalize("n").alias("n2"))
    for r in out.collect():
        assert r.n == r.n2
        assert "  " not in r.n and r.n == r.n.strip(" ")
        assert not any(c in r.n for c in text.ASCII_PUNCT_CHARS)
        assert not any("A" <= c <= "Z" for c in r.n)


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_word_count_is_python_split(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r.n for r in df.select(text.word_count("t").alias("n")).collect()]
    assert got == [len(r.split()) for r in rows]
    toks = [r.k for r in df.select(text.tokens("t").alias("k")).collect()]
    assert toks == [r.split() for r in rows]


def test_shares_sum_to_one_and_calendars_have_no_gaps(spark, sf001):
    trend = activity.cohort_trend_by_gender(spark, sf001)
    sums = trend.groupBy("country", "source", "gender").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
    filled = activity.gap_filled_series(spark, sf001).collect()
    series = {}
    for r in filled:
        series.setdefault((r.country, r.source), []).append(r.month)
    for months in series.values():
        months.sort()
        for a, b in zip(months, months[1:]):
            nxt = (a + dt.timedelta(days=1)).replace(day=1)
            assert b == (nxt.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    aligned = activity.aligned_country_series(spark, sf001)
    for c in ("usa", "uk", "can", "deu"):
        for r in aligned.groupBy("source").agg(F.sum(c).alias("s")).collect():
            assert r.s == 0 or abs(r.s - 1) < 1e-9


def test_splits_are_disjoint_and_stable(spark):
    rows = [(f"id-{i}", "w", i % 2, 1 + i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "review_id string, review string, gender int, stars int")
    a = sampling.hash_threshold_split(df)
    b = sampling.hash_threshold_split(df.repartition(11))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    split = sampling.stratified_split(df)
    assert split.count() == split.select("review_id").distinct().count() == 3000
    sample = sampling.proportional_sample(df, target=1000)
    again = sampling.proportional_sample(df.repartition(5), target=1000)
    assert sorted(r.review_id for r in sample.collect()) == sorted(r.review_id for r in again.collect())
    assert 850 < sample.count() < 1150
