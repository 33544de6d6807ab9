"""Column expressions on small hand-made rows, against plain Python versions of the rules."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from revlens.functions import arrays, dates, hashing, text

UNICODE_WS = "\t\n\x0b\x0c\r \x85\xa0        　"


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_name_key_examples(spark):
    cases = {
        "J. Robert": "robert",
        "Mary-Ann": "mary-ann",
        "John Mary": "john",
        "...": "",
        None: "",
        "  K. Anso ": "anso",
        "ÉLODIE": "élodie",
        "Ann Marie": "marie",
    }
    for name, key in cases.items():
        assert _one(spark, text.name_key, name) == key, name


def test_word_count_matches_python_split(spark):
    rng = random.Random(1)
    alphabet = "ab,.!é'-" + UNICODE_WS
    rows = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    rows += ["", "   ", " ", "Great food!"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r.n for r in df.select(text.word_count("t").alias("n")).collect()]
    assert got == [len(r.split()) for r in rows]
    assert _one(spark, text.word_count, None) is None


def _py_normalize(s):
    s = s.lower()
    for ch in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
        s = s.replace(ch, " ")
    return " ".join(s.split())


def test_normalize_example_and_laws(spark):
    assert _one(spark, text.normalize, "Don't go.\nEVER") == "don t go ever"
    assert _one(spark, text.normalize, "!!! ...") == ""
    assert _one(spark, text.normalize, None) is None
    rng = random.Random(2)
    alphabet = "aB9é,.'!-_ " + UNICODE_WS + "€"
    rows = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    once = df.select(text.normalize("t").alias("n"))
    twice = once.select("n", text.normalize("n").alias("n2")).collect()
    for raw, row in zip(rows, twice, strict=True):
        assert row.n == row.n2 == _py_normalize(raw)
        assert "  " not in row.n


def test_valid_day(spark):
    cases = {
        "2016-01-05 03:58:44": dt.date(2016, 1, 5),
        "2016-02-29": dt.date(2016, 2, 29),
        "2016-02-30 12:00:00": None,
        "0000-00-00 00:00:00": None,
        "31/12/2016": None,
        "n/a": None,
        "": None,
        None: None,
        "2016-01-05 24:00:00": None,
        "2016-01-05T03:58:44": None,
        " 2016-01-05": None,
    }
    for raw, day in cases.items():
        assert _one(spark, dates.valid_day, raw) == day, raw
    assert _one(spark, dates.month_end, dt.date(2012, 2, 10), "date") == dt.date(2012, 2, 29)


def test_arrays(spark):
    df = spark.createDataFrame([([2, 1],), ([6, 3, 5, 4],)], "a array<int>")
    got = [r.p for r in df.select(arrays.pad_or_clip_left(F.col("a"), 3).alias("p")).collect()]
    assert got == [[0, 2, 1], [3, 5, 4]]
    assert _one(spark, lambda c: arrays.one_hot(c - 1, 5), 4, "int") == [0, 0, 0, 1, 0]
    assert _one(spark, arrays.argmax, [0.1, 0.7, 0.7, 0.2], "array<double>") == 1


def test_unit_hash_is_md5_prefix(spark):
    import hashlib

    got = _one(spark, lambda c: hashing.unit_hash(7, "sample", c), "abc")
    want = int(hashlib.md5(b"7:sample:abc").hexdigest()[:8], 16) / 2**32
    assert abs(got - want) < 1e-15


def test_log_odds_contrast_by_hand_and_symmetric(spark):
    from revlens.operators import terms

    df = spark.createDataFrame(
        [("a", "apple apple pear"), ("b", "pear pear apple"), ("b", None), ("c", "apple")],
        "g string, text string",
    )
    got = {r.term: r for r in terms.log_odds_contrast(df, "text", "g", "a", "b").collect()}
    # apple: y1 = 2, y2 = 1, n1 = n2 = 3, so a = 3, a0 = 6 and the ratio terms are 5/4 and 4/5.
    delta = math.log(5 / 4) - math.log(4 / 5)
    assert (got["apple"].first_count, got["apple"].second_count) == (2, 1)
    assert abs(got["apple"].log_odds - delta) < 1e-12
    assert abs(got["apple"].z_score - delta / math.sqrt(1 / 5 + 1 / 4)) < 1e-12
    swapped = {r.term: r for r in terms.log_odds_contrast(df, "text", "g", "b", "a").collect()}
    for term, r in got.items():
        assert abs(r.log_odds + swapped[term].log_odds) < 1e-12
        assert abs(r.z_score + swapped[term].z_score) < 1e-12


def test_has_words_agrees_with_normalize(spark):
    texts = ["", " ", "a", "?!", "\u00a0\n-]\\[^", "... \u00e9", "\u3000", "_", "7", "\u2014", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", text.has_words("t").alias("has"), text.normalize("t").alias("left")).collect():
        assert r.has == (None if r.t is None else r.left != ""), r
