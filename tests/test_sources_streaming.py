"""Readers for other delivery formats, and streaming jobs stopped and resumed mid-stream."""

import os

import fixture_tables
from pyspark.sql import functions as F

from revlens.operators import prepare, trends
from revlens.plans import activity
from revlens.sources import schemas, storage
from revlens.sources.readers import RawTables
from revlens.streaming import jobs


def test_json_delivery_gives_the_same_users(spark, tmp_path):
    pq = fixture_tables.write(spark, str(tmp_path / "parquet"))
    for table in ("reviewers", "given_names"):
        spark.read.parquet(f"{pq}/{table}.parquet").write.json(str(tmp_path / "json" / f"{table}.json"))
    raw = RawTables(spark, str(tmp_path / "json"), fmt="json")
    users = prepare.prepare_users(raw.reviewers, prepare.name_lexicon(raw.given_names))
    want = activity.known_gender_users(spark, pq).collect()
    got = trends.known_gender_users(users).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_name_files_folder(spark, tmp_path):
    folder = tmp_path / "names"
    (folder / "nested").mkdir(parents=True)
    (folder / "a.txt").write_text("Mary,F,70\nMary,M,2\nJohn,M,90\nJordan,F,10\nJordan,M,25\nCasey,F,5\nCasey,M,5\n")
    (folder / "b.txt").write_text("Jordan,F,20\nJohn,F,1\nRobert,M,40\n")
    (folder / "notes.csv").write_text("Ignored,F,1000\n")
    (folder / "nested" / "c.txt").write_text("Nested,F,1000\n")
    lex = activity.lexicon_from_name_files(spark, str(folder), storage.run_dir(spark, "test_names"))
    got = sorted(tuple(r) for r in lex.collect())
    assert got == [
        ("casey", 5, 5, 0),
        ("john", 1, 90, 1),
        ("jordan", 30, 25, 0),
        ("mary", 70, 2, 0),
        ("robert", 0, 40, 1),
    ]


def _land(spark, rows, folder, name, table):
    df = spark.createDataFrame(rows, schemas.BY_TABLE[table])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_streaming_volume_resumes_without_double_counting(spark, tmp_path):
    reviews = [(r, u, b, s, 0, 0, 0, t, d) for r, u, b, s, d, t in fixture_tables.REVIEWS]
    tips = [(u, b, t, d, 0) for _, u, b, _, d, t in fixture_tables.REVIEWS]
    land_r, land_t = str(tmp_path / "reviews"), str(tmp_path / "tips")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, reviews[:4], land_r, "f0", "reviews")
    _land(spark, tips[:5], land_t, "f0", "tips")
    jobs.monthly_volume(spark, f"{land_r}/*", f"{land_t}/*", out, ck)
    # Later files: the rest, a late copy of an early review and a late-dated tip.
    _land(spark, reviews[4:] + [reviews[0]], land_r, "f1", "reviews")
    _land(spark, tips[5:] + [("u1", "b1", "late", "2015-03-01 10:00:00", 0)], land_t, "f1", "tips")
    got = jobs.monthly_volume(spark, f"{land_r}/*", f"{land_t}/*", out, ck)
    counts = {(r.source, r.month.isoformat()): r.activity_count for r in got.collect()}
    assert counts == {
        ("reviews", "2016-01-31"): 4,
        ("reviews", "2016-02-29"): 2,
        ("reviews", "2016-04-30"): 3,
        ("tips", "2015-03-31"): 1,
        ("tips", "2016-01-31"): 4,
        ("tips", "2016-02-29"): 2,
        ("tips", "2016-04-30"): 3,
    }


def test_streaming_ingest_drops_late_copies(spark, tmp_path):
    reviews = [(r, u, b, s, 0, 0, 0, t, d) for r, u, b, s, d, t in fixture_tables.REVIEWS]
    land, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, reviews[:5], land, "f0", "reviews")
    jobs.review_ingest(spark, f"{land}/*", out, ck)
    bad = ("r10", "u1", "b1", 3.0, 0, 0, 0, "bad date", "31/12/2016")
    _land(spark, reviews[5:] + reviews[:2] + [bad], land, "f1", "reviews")
    table = jobs.review_ingest(spark, f"{land}/*", out, ck)
    ids = [r.review_id for r in table.collect()]
    assert sorted(ids) == sorted([r[0] for r in reviews] + ["r10"])
    quarantined = jobs.BatchOutputs(spark, f"{out}/quarantine").all().select("review_id").collect()
    assert [r.review_id for r in quarantined] == ["r10"]
    assert table.where(F.col("review_id") == "r10").first().day is None


def test_streaming_cohort_trend_resumes_and_replaces_unknown_country_counts(spark, tmp_path):
    from revlens.plans.common import Inputs

    inputs = Inputs(spark, fixture_tables.write(spark, str(tmp_path / "tables")))
    # A later review by u2 at the business of an unmapped state, in a month u2 already has
    # there: its stored count has a null country and must be replaced, not kept twice.
    extra = ("r10", "u2", "b5", 3.0, "2016-04-20", "Unmapped again")
    reviews = [(r, u, b, s, 0, 0, 0, t, d) for r, u, b, s, d, t in fixture_tables.REVIEWS + [extra]]
    tips = [(u, b, t, d, 0) for _, u, b, _, d, t in fixture_tables.REVIEWS]
    land_r, land_t = str(tmp_path / "reviews"), str(tmp_path / "tips")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, reviews[:7], land_r, "f0", "reviews")
    _land(spark, tips[:4], land_t, "f0", "tips")
    jobs.cohort_trend_by_gender(spark, f"{land_r}/*", f"{land_t}/*", inputs.businesses, inputs.users, out, ck)
    _land(spark, reviews[7:] + [reviews[0]], land_r, "f1", "reviews")
    _land(spark, tips[4:], land_t, "f1", "tips")
    got = jobs.cohort_trend_by_gender(
        spark, f"{land_r}/*", f"{land_t}/*", inputs.businesses, inputs.users, out, ck
    )
    whole = trends.activity(
        spark.createDataFrame(reviews, schemas.BY_TABLE["reviews"]),
        spark.createDataFrame(tips, schemas.BY_TABLE["tips"]),
    )
    want = trends.cohort_trend_by_gender(whole, inputs.businesses, inputs.users)

    def rows(df):
        return sorted(
            (r.country, r.source, r.gender, r.month.isoformat(), r.activity_count, round(r.share, 9))
            for r in df.collect()
        )

    assert rows(got) == rows(want)
    assert ("USA", "reviews", 1, "2016-04-30") in {r[:4] for r in rows(got)}


def test_batch_outputs_read_one_committed_folder_per_batch(spark, tmp_path):
    outputs = jobs.BatchOutputs(spark, str(tmp_path / "out"))
    sink = outputs.sink()
    sink(spark.createDataFrame([(1,), (2,)], "v int"), 0)
    # Batch 1 executed twice (a retry after a failure): both commit, one of them is read.
    sink(spark.createDataFrame([(3,)], "v int"), 1)
    sink(spark.createDataFrame([(30,)], "v int"), 1)
    # A folder written by a batch that failed before its commit is never read.
    spark.createDataFrame([(99,)], "v int").write.parquet(f"{outputs.root}/{jobs.BATCH_COL}=0000000002-lost")
    sink(spark.createDataFrame([(4,)], "v int"), 2)
    first_of_1 = sorted(r.path for r in spark.read.parquet(outputs.ledger).where("batch_id = 1").collect())[0]
    want_1 = [r.v for r in spark.read.parquet(first_of_1).collect()]
    assert sorted(r.v for r in outputs.all().collect()) == sorted([1, 2, 4] + want_1)
    assert [r.v for r in outputs.latest().collect()] == [4]
    assert outputs.all().columns == ["v"]
