"""Rules, site quality, secrets, shards and near duplicates on made-up documents."""

import base64
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import near_texts, quality_rules, secret_scan, sharding, site_quality
from revlens.llm.shingles import shingle_set

WORDS = "river stone light garden winter market letter music window bridge paper summer forest silver road".split()


def _prose(seed, words=200):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing", "ed", ","]) + str(draw.choice("abcdefgh")) for _ in range(words))


def _brute_repeats(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(covered)


def test_rules_measure_whole_texts(spark, odd_documents):
    texts = [None, "", "a b c a b c a", _prose(1), "same line here\n\nsame line here\n* # $" + _prose(2), "ab cd ef " * 80]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.quality_rules(F.col("text")).alias("r"))
    for text, r in rows.collect():
        words = (text or "").split()
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.n_repeat_words == _brute_repeats(words)
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert r.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert r.base_failed == (len(words) < 50 or 2 * r.n_repeat_words > len(words))
        assert r.kept == (len(words) >= 50 and "ab cd" not in text)
    assert odd_documents.select(quality_rules.quality_rules(F.col("text")).alias("r")).where("r is null").isEmpty()


def test_random_bytes_do_not_compress_like_language(spark):
    noise = " ".join("".join(random.Random(i).choices([chr(c) for c in range(0x4E00, 0x9E00)], k=8)) for i in range(400))
    assert not spark.createDataFrame([(noise,)], "t string").select(quality_rules.quality_rules(F.col("t")).kept).first()[0]


def test_a_long_random_stretch_in_prose_is_found(spark):
    # Made-up attachments in base64 after or before a third of prose.
    noise = "\n".join(base64.b64encode(random.Random(i).randbytes(57)).decode() for i in range(130))
    rows = [(_prose(1, 700) + noise, False), (noise[:3_000] + _prose(2, 75), False), (_prose(3, 2_000), True), (_prose(4, 160) + noise[:300], True)]
    judged = spark.createDataFrame(rows, "t string, clean boolean").select("clean", quality_rules.quality_rules(F.col("t")).alias("r"))
    assert all(r.r.kept == r.clean and not r.r.base_failed for r in judged.collect())


def test_bands_of_a_corpus_reject_what_labels_call_bad(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    bands = quality_rules.fit_bands(docs)
    judged = docs.join(labels, "doc_id").select("quality", quality_rules.quality_rules(F.col("text"), F.col("lang"), bands).alias("r"))
    kept = dict(judged.where("not r.base_failed").groupBy("quality").agg(F.avg(F.col("r.kept").cast("int"))).collect())
    assert kept[1] > 0.995 and kept[0] < 0.6
    assert quality_rules.fit_bands(docs.limit(0)) == {}


def test_bands_follow_length_and_language(spark, odd_documents):
    english = [_prose(i, 150) for i in range(150)]
    marked = [_prose(i, 130).replace(" ", "% ") for i in range(150)]
    rows = [(t, "en-GB") for t in english + english[:50]] + [(t, None) for t in marked]
    bands = quality_rules.fit_bands(spark.createDataFrame(rows, "text string, lang string"))
    assert set(bands) == {"en", ""}
    for code, texts in (("en", english), ("", marked)):
        packed = zstandard.ZstdCompressor(level=3)
        ratios = [len(t) / len(packed.compress(t.encode())) for t in texts if 1_024 <= len(t) < 1_449]
        low, middle, high = np.quantile(np.round(ratios, 3), [0.1, 0.5, 0.9])
        band = next(b for b in bands[code].texts if b.min_bytes == 1_024)
        reach = quality_rules.REACH * min(middle - low, high - middle)
        assert (band.lowest, band.highest) == pytest.approx((middle - reach, middle + reach))
        assert bands[code].texts[-1].highest == quality_rules.BANDS[-1].highest
    assert quality_rules.fit_bands(odd_documents) == {}


def test_site_quality_separates_held_out_documents(spark, data_root, odd_documents):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = site_quality.judge_quality(docs, labels.where("doc_id % 4 > 0")).select("doc_id", "quality.kept")
    right = judged.join(labels.where("doc_id % 4 = 0"), "doc_id").select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    assert right.first()[0] > 0.95
    # Without labels there is no evidence, and every row stays.
    odd = site_quality.judge_quality(odd_documents, labels.limit(0))
    assert odd.where("quality.kept").count() == 10 and set(odd.columns) == set(odd_documents.columns)
    assert site_quality.judge_quality(odd_documents.limit(0), labels.limit(0)).isEmpty()


def test_words_are_counted_before_they_are_looked_up(spark):
    docs = spark.createDataFrame([(f"the river {name}",) for name in ("bank", "bed", "mouth")] + [("a bank",)], "text string")
    values = spark.createDataFrame([("river-bank",), ("lake",)], "value string")
    words = secret_scan.known_words(docs, values)
    assert [r.word for r in words.collect()] == ["river"]
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the plan's last step comes first


def test_secrets_are_masked_and_lookalikes_stay(spark, odd_documents):
    # Made-up credentials and card numbers.
    draw = random.Random(4)
    rows = []
    for i in range(60):
        key, card = "".join(draw.choices("0123456789abcdef", k=40)), "".join(draw.choices("0123456789", k=16))
        rows.append((i, f'the token = "{key}" was sent with {card} today', f"src{i % 3}", key, card))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, key string, card string")
    for row in secret_scan.redact_secrets(docs).collect():
        assert row.secrets == 1 and row.key not in row.text and row.card in row.text and 'token = "<secret>"' in row.text
    odd = secret_scan.redact_secrets(odd_documents)
    assert sorted(map(str, odd.select("doc_id", "text").collect())) == sorted(map(str, odd_documents.select("doc_id", "text").collect()))
    assert secret_scan.scan_secrets(docs.limit(0)).isEmpty()


def test_ordinary_credentials_are_found_and_words_stay(spark):
    # Made-up credentials, each with what must stay of its text.
    secrets = [
        ("API_KEY=a8Fk29dLqP0zXv71", "API_KEY=<secret>"),
        ("use password: hunter2pass! to enter", "use password: <secret> to enter"),
        ("password = correcthorsebattery.", "password = <secret>."),
        ('{"client_secret":"Zk4-99x_Qp", "a": 1}', '{"client_secret":"<secret>", "a": 1}'),
        ("MY_SERVICE_2_TOKEN_NAME=Zb81kkPq0", "MY_SERVICE_2_TOKEN_NAME=<secret>"),
    ]
    plain = ["The password: required for entry", "author: Katherine Miller", "Secret: ingredients of the soup", "card 4929123412341234 expired"]
    prose = ["a ticket is required here", "the ingredients are fresh", "all ingredients required"] * 5
    rows = [(i, t, "mail") for i, t in enumerate([s for s, _ in secrets] + plain + prose + [None, ""])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    expected = [s for _, s in secrets] + plain + prose + [None, ""]
    assert [texts[i] for i in range(len(rows))] == expected
    repeated = docs.unionAll(docs.where("doc_id = 1"))
    found = [(r.doc_id, r.value) for r in secret_scan.document_findings(repeated).where("is_secret").collect()]
    values = ["a8Fk29dLqP0zXv71", "hunter2pass!", "correcthorsebattery", "Zk4-99x_Qp", "Zb81kkPq0"]
    assert sorted(found) == sorted([*enumerate(values), (1, values[1])])


def test_shards_are_even_stable_and_gapless(spark, odd_documents):
    keys = spark.range(20_000)
    moved = keys.select(sharding.jump_shard(F.col("id"), 10).alias("a"), sharding.jump_shard(F.col("id"), 11).alias("b"))
    counts = [r["count"] for r in moved.groupBy("a").count().collect()]
    assert len(counts) == 10 and min(counts) > 1_800 and max(counts) < 2_200
    assert moved.where("a != b and b != 10").isEmpty() and 1_500 < moved.where("b = 10").count() < 2_150
    wide = keys.limit(500).select(sharding.jump_shard(F.col("id"), 60).alias("a"), sharding.jump_shard(F.col("id"), 61).alias("b"))
    assert wide.where("a != b and b != 60").isEmpty() and wide.where("a < 0 or a > 59").isEmpty()
    rows = sharding.assign_shards(odd_documents, 4).collect()
    texts = {(r.doc_id, zlib.crc32((r.text or "").encode())) for r in odd_documents.collect()}
    assert {(r.doc_id, r.text_crc32) for r in rows} == texts
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.fixture(scope="module")
def copies(spark):
    """Chains and a large group of edited copies, with exact repeats, among unrelated texts."""
    rows, draw = [(None, None), (0, ""), (0, "two words"), (900_001, "two words")], random.Random(8)
    base = _prose(77, 120).split()
    for i in range(260):
        words = list(base)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
        rows.append((1_000 + i, " ".join(words)))
    rows += [(5_000 + i, _prose(i)) for i in range(120)] + [(6_000 + i, _prose(i).upper()) for i in range(0, 120, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicates_equal_brute_force(copies):
    rows = copies.collect()
    sets = [shingle_set(r.text or "") for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and sets[i].size and sets[j].size and near_texts.are_similar(sets[i], sets[j], 85):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((rows[i].doc_id for i in range(len(rows)) if group[i] == g and rows[i].doc_id is not None), default=None) for g in group}
    found = near_texts.near_duplicates(copies).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((r.doc_id, smallest[g]) for r, g in zip(rows, group))
    kept = near_texts.drop_near_duplicates(copies)
    empty = sum(not s.size for s in sets)
    assert kept.columns == copies.columns and kept.count() == len({g for g, s in zip(group, sets) if s.size}) + empty


def test_the_pipeline_drops_texts_that_share_four_fifths(spark):
    rows = []
    for i in range(400):
        words = _prose(1_000 + i).split()
        rows.append((2 * i, " ".join(words)))
        for place in (20, 60, 100, 140):
            words[place] = "edited"
        rows.append((2 * i + 1, " ".join(words)))
    first, second = shingle_set(rows[0][1]), shingle_set(rows[1][1])
    assert near_texts.are_similar(first, second, 80) and not near_texts.are_similar(first, second, 85)
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 800, 2))


def test_no_documents_have_no_duplicates(copies):
    assert near_texts.near_duplicates(copies.limit(0)).isEmpty()


def test_unique_texts_are_not_shuffled_while_near_duplicates_go(spark, capsys):
    words = [" ".join(f"w{i * j % 97}" for j in range(1, 40)) for i in range(1, 30)]
    docs = spark.createDataFrame([*enumerate(words), (90, words[0]), (91, words[1] + " more"), (92, None)], "doc_id long, text string")
    kept = near_texts.drop_near_duplicates(docs)
    kept.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in kept.collect()) == [*range(29), 92]


def test_a_longer_list_of_kept_documents_moves_no_text(spark, capsys):
    texts = [" ".join(f"w{i * j % 97}" for j in range(1, 40)) for i in range(1, 30)]
    docs = spark.createDataFrame([*enumerate(texts), (90, texts[0]), (91, texts[1] + " more")], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored lists were long
    try:
        kept = near_texts.drop_near_duplicates(docs)
        kept.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert sorted(r.doc_id for r in kept.collect()) == list(range(29))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
