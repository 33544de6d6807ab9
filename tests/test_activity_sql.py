"""Activity jobs against their equivalent SQL, on a regular and on a deliberately dirty folder."""

import pytest
from compare import assert_matches, duck

from revlens.plans import activity as A

CASES = {
    "build_name_lexicon": (A.build_name_lexicon, A.BUILD_NAME_LEXICON_SQL),
    "ingest_reviewers": (A.ingest_reviewers, A.INGEST_REVIEWERS_SQL),
    "ingest_reviews": (A.ingest_reviews, A.INGEST_REVIEWS_SQL),
    "ingest_tips": (A.ingest_tips, A.INGEST_TIPS_SQL),
    "ingest_businesses": (A.ingest_businesses, A.INGEST_BUSINESSES_SQL),
    "known_gender_users": (A.known_gender_users, A.KNOWN_GENDER_USERS_SQL),
    "activity_with_gender": (A.activity_with_gender, A.ACTIVITY_WITH_GENDER_SQL),
    "monthly_volume": (A.monthly_volume, A.MONTHLY_VOLUME_SQL),
    "country_businesses": (A.country_businesses, A.COUNTRY_BUSINESSES_SQL),
    "country_cohort": (A.country_cohort, A.COUNTRY_COHORT_SQL),
    "cohort_trend": (A.cohort_trend, A.COHORT_TREND_SQL),
    "cohort_trend_by_gender": (A.cohort_trend_by_gender, A.COHORT_TREND_BY_GENDER_SQL),
    "cohort_destinations": (A.cohort_destinations, A.COHORT_DESTINATIONS_SQL),
    "cohort_retention": (A.cohort_retention, A.COHORT_RETENTION_SQL),
    "business_category_trends": (A.business_category_trends, A.BUSINESS_CATEGORY_TRENDS_SQL),
    "stars_by_gender": (A.stars_by_gender, A.STARS_BY_GENDER_SQL),
    "gender_counts_daily": (A.gender_counts_daily, A.GENDER_COUNTS_DAILY_SQL),
    "gender_counts_monthly": (A.gender_counts_monthly, A.GENDER_COUNTS_MONTHLY_SQL),
    "signups_by_gender": (A.signups_by_gender, A.SIGNUPS_BY_GENDER_SQL),
    "date_bounds": (A.date_bounds, A.DATE_BOUNDS_SQL),
    "votes_by_gender": (A.votes_by_gender, A.VOTES_BY_GENDER_SQL),
    "gender_share_by_category": (A.gender_share_by_category, A.GENDER_SHARE_BY_CATEGORY_SQL),
    "gap_filled_series": (A.gap_filled_series, A.GAP_FILLED_SERIES_SQL),
    "aligned_country_series": (A.aligned_country_series, A.ALIGNED_COUNTRY_SERIES_SQL),
    "aligned_series": (A.aligned_series, A.ALIGNED_SERIES_SQL),
    "aligned_gender_counts": (A.aligned_gender_counts, A.ALIGNED_GENDER_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches(job(spark, data_dir), duck(data_dir), sql)


def test_category_trends_on_odd_rows(spark):
    from revlens.operators import trends

    businesses = spark.createDataFrame(
        [
            ("b1", "Food, Bars,  , Food"),
            ("b1", "Pizza"),
            ("b2", None),
            ("b3", ""),
            (None, "Ghost"),
        ],
        "business_id string, categories string",
    )
    reviews = spark.createDataFrame(
        [
            ("r1", "b1", 5.0, "2020-01-03"),
            ("r1", "b1", 5.0, "2020-01-03"),
            ("r2", "b1", 4.5, "2020-01-20 10:00:00"),
            ("r3", "b1", 2.0, "2020-02-01"),
            ("r4", "b1", 3.0, "not a date"),
            ("r5", "b2", 1.0, "2020-01-05"),
        ],
        "review_id string, business_id string, stars double, date string",
    )
    got = {
        (r.category, r.month.isoformat()): (r.review_count, r.rated_reviews, r.mean_stars)
        for r in trends.category_trends(reviews, businesses).collect()
    }
    want = {}
    for cat in ("Food", "Bars", "Pizza"):
        want[(cat, "2020-01-31")] = (2, 1, 5.0)
        want[(cat, "2020-02-29")] = (1, 1, 2.0)
    assert got == want
