"""Approximate jobs checked against exact brute-force counts on the same input."""

import random

from pyspark.sql import functions as F

from revlens.operators import sketches, terms
from revlens.plans import activity, approx
from revlens.plans import text as text_jobs


def _exact_top(rows, k):
    return sorted(rows.items(), key=lambda t: (-t[1], t[0]))[:k]


def test_approx_term_frequencies_follow_exact_counts(spark, sf001):
    approx_rows = approx.approx_term_frequencies(spark, sf001).collect()
    exact_rows = text_jobs.term_weights(spark, sf001).collect()
    raw = text_jobs.Inputs(spark, sf001).raw
    reviews = raw.reviews.select("review_id", "text").dropDuplicates(["review_id"])
    texts = reviews.select(F.lit("reviews").alias("source"), "text").unionByName(
        raw.tips.select(F.lit("tips").alias("source"), "text")
    )
    all_counts = {
        (r.source, r.term): r["count"] for r in terms.term_counts(texts, "text", ["source"]).collect()
    }
    for source in ("reviews", "tips"):
        got = sorted((r for r in approx_rows if r.source == source), key=lambda r: r["rank"])
        want = sorted((r for r in exact_rows if r.source == source), key=lambda r: r["rank"])
        assert len(got) == len(want)
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
        for r in got:
            assert abs(r.count_estimate - all_counts[(source, r.term)]) <= 0.01 * all_counts[(source, r.term)]
            assert abs(r.weight - r.count_estimate / got[0].count_estimate) < 1e-12
        kth = want[-1]["count"]
        listed = {r.term for r in got}
        assert all(all_counts[(source, t)] >= 0.98 * kth for t in listed)
        must = {t for (s, t), n in all_counts.items() if s == source and n > 1.02 * kth}
        assert must <= listed


def test_approx_top_terms_with_skew_spread_over_partitions(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(6000):
        group = "hot" if i % 3 else "cold"
        # One term dominates the hot group; the rest follow a long tail.
        words = ["skewed"] * rng.randint(0, 3) + [rng.choice(vocab[: 1 + rng.randint(0, 399)]) for _ in range(6)]
        rows.append((group, " ".join(words)))
    # Odd rows: a null text, an empty text, only stop words and digits.
    rows += [("hot", None), ("cold", ""), ("cold", "the and 123 4")]
    df = spark.createDataFrame(rows, "g string, text string").repartition(17)
    got = sketches.approx_top_terms(df, "text", ["g"], k=25).collect()
    exact = {}
    for g, t in rows:
        for w in (t or "").split():
            if w not in terms.ENGLISH_STOP_WORDS and not w.isdigit():
                exact.setdefault(g, {}).setdefault(w, 0)
                exact[g][w] += 1
    for g in ("hot", "cold"):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [(r.term, r.count_estimate) for r in mine] == [(t, float(n)) for t, n in _exact_top(exact[g], 25)]


def test_approx_cohort_sizes_within_bound(spark, sf001):
    got = {(r.country, r.source): r.users_estimate for r in approx.approx_cohort_sizes(spark, sf001).collect()}
    exact = {
        (r.country, r.source): r.n
        for r in activity.country_cohort(spark, sf001)
        .groupBy("country", "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n <= sketches.EXACT_BELOW:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_cohort_sizes_exact_for_small_and_repeated_users(spark):
    rows = [("A", "tips", f"u{i % 7}") for i in range(50)] + [("B", "reviews", f"u{i}") for i in range(3000)]
    # Repeated rows of existing users must not move an estimate.
    rows += [("B", "reviews", "u1")] * 500
    df = spark.createDataFrame(rows, "country string, source string, user_id string")
    got = {(r.country, r.source): r.users_estimate for r in sketches.approx_cohort_sizes(df).collect()}
    assert got[("A", "tips")] == 7
    assert abs(got[("B", "reviews")] - 3000) <= 0.05 * 3000


def test_a_term_common_everywhere_but_top_nowhere_is_found(spark):
    # Eight partitions hold 2,500 terms of their own each, seen ten times; one term is seen nine
    # times in every partition, which makes it the most frequent of all.
    own = spark.range(8 * 2_500, numPartitions=8).select(F.expr("repeat(concat('own', id, ' '), 10)").alias("text"))
    shared = spark.range(8, numPartitions=8).select(F.expr("repeat('shared ', 9)").alias("text"))
    df = own.unionAll(shared).withColumn("g", F.lit("all"))
    first = sketches.approx_top_terms(df, "text", ["g"]).where("rank = 1").first()
    assert (first.term, first.count_estimate) == ("shared", 72.0)
