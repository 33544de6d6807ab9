"""Jobs give the same results from JSON lines with other names as from Parquet."""

import pytest
from fixture_tables import write

from revlens.plans import activity, rating, report
from revlens.plans.common import Inputs
from revlens.sources.readers import Delivery, RawTables


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The same made-up tables as Parquet and as JSON lines with other file and field names."""
    parquet = write(spark, str(tmp_path_factory.mktemp("parquet")))
    folder = str(tmp_path_factory.mktemp("json"))
    raw = RawTables(spark, parquet)
    for table in ("reviews", "tips", "businesses"):
        raw.table(table).write.json(f"{folder}/{table}.json")
    users = raw.reviewers.withColumnsRenamed({"member_since": "joined", "name": "first"})
    users.select(*reversed(users.columns)).write.json(f"{folder}/people")
    spark.createDataFrame([("{\"user_id\": \"u1\", \"first\": \"cut o",)], "line string").write.mode("append").text(f"{folder}/people")
    files = {"reviewers": f"{folder}/people"} | {t: f"{parquet}/{t}.parquet" for t in ("given_names", "state_regions")}
    return parquet, Delivery(folder, "json", files, {"reviewers": {"member_since": "joined", "name": "first"}})


@pytest.mark.parametrize(
    "job", [activity.monthly_volume, activity.cohort_trend_by_gender, activity.signups_by_gender, report.trend_report]
)
def test_json_and_parquet_give_equal_results(spark, deliveries, job):
    first, other = ([tuple(r) for r in job(spark, d).collect()] for d in deliveries)
    assert first and first == other


def test_unknown_columns_and_formats_are_refused(spark, deliveries):
    with pytest.raises(ValueError, match="no column"):
        RawTables(spark, Delivery(deliveries[0], fields={"tips": {"when": "date"}})).tips
    with pytest.raises(ValueError, match="format"):
        RawTables(spark, Delivery(deliveries[0], "orc")).tips


def test_a_rating_run_is_known_by_its_files(spark, deliveries, monkeypatch):
    monkeypatch.setattr(rating, "RatingRun", lambda *_: object())
    first = rating.rating_run(spark, deliveries[0])
    assert rating.rating_run(spark, deliveries[0]) is first
    Inputs(spark, deliveries[0]).raw.tips.write.mode("append").parquet(f"{deliveries[0]}/tips.parquet")
    assert rating.rating_run(spark, deliveries[0]) is first  # tips play no part in it
    raw = Inputs(spark, deliveries[0]).raw
    raw.reviews.limit(1).write.mode("append").parquet(f"{deliveries[0]}/reviews.parquet")
    assert rating.rating_run(spark, deliveries[0]) is not first
