"""Activity jobs: ingestion of the raw extracts, cohorts, trends and aligned series.

Every job has the form ``job(spark, data_dir) -> DataFrame`` where ``data_dir`` holds one
``<table>.parquet`` per raw table. Jobs that persist a table write it under a fresh folder in
the session's shared checkpoint location and return the written table read back. Each
``*_SQL`` constant states the same result in DuckDB SQL over views named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import prepare, timeseries, trends
from revlens.plans.common import (
    SQL_ACTIVITY,
    SQL_BUSINESSES,
    SQL_COHORT,
    SQL_LEXICON,
    SQL_USERS,
    Inputs,
    sql_valid_day,
    sql_whole_stars,
    sql_word_count,
)
from revlens.sources import storage
from revlens.sources.readers import read_name_files

# --- ingestion -----------------------------------------------------------------------------


def write_name_lexicon(spark: SparkSession, given_names: DataFrame, out_dir: str) -> DataFrame:
    """Build the name lexicon from yearly name counts and write it as a table."""
    return storage.write_table(prepare.name_lexicon(given_names), f"{out_dir}/lexicon")


def lexicon_from_name_files(spark: SparkSession, folder: str, out_dir: str, extension: str = "txt") -> DataFrame:
    """Build and write the lexicon from a folder of headerless ``name,sex,total`` files."""
    return write_name_lexicon(spark, read_name_files(spark, folder, extension), out_dir)


def build_name_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name lexicon: summed F and M counts per lower-cased name and the majority gender."""
    inputs = Inputs(spark, data_dir)
    return write_name_lexicon(spark, inputs.raw.given_names, storage.run_dir(spark, "lexicon"))


BUILD_NAME_LEXICON_SQL = f"""
WITH {SQL_LEXICON.strip()}
SELECT name, f_count, m_count,
       CAST(CASE WHEN m_count > f_count THEN 1 ELSE 0 END AS INTEGER) AS gender
FROM lexicon
"""


def ingest_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared users (name key, gender, sign-up day and month), written and registered as the
    views ``users`` and ``known_gender_users``."""
    inputs = Inputs(spark, data_dir)
    out = storage.run_dir(spark, "users")
    lexicon = storage.write_table(inputs.lexicon, f"{out}/lexicon")
    users = storage.write_table(prepare.prepare_users(inputs.raw.reviewers, lexicon), f"{out}/users")
    users.createOrReplaceTempView("users")
    trends.known_gender_users(users).createOrReplaceTempView("known_gender_users")
    return users


INGEST_REVIEWERS_SQL = f"""
WITH {SQL_USERS.strip()}
SELECT user_id, name, name_key, gender, signup_day, signup_month FROM users
"""


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews, one row per review_id, written with a quarantine table of rows with
    a missing or invalid date or stars, and registered as the view ``reviews_prepared``."""
    inputs = Inputs(spark, data_dir)
    out = storage.run_dir(spark, "reviews")
    raw = inputs.raw.reviews
    storage.write_table(prepare.review_quarantine(raw), f"{out}/quarantine")
    reviews = storage.write_table(prepare.prepare_reviews(raw), f"{out}/reviews")
    reviews.createOrReplaceTempView("reviews_prepared")
    return reviews


INGEST_REVIEWS_SQL = f"""
WITH u AS (
  SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
         any_value(stars) AS stars, any_value(text) AS text, any_value(date) AS date
  FROM reviews GROUP BY review_id
)
SELECT review_id, user_id, business_id, {sql_whole_stars('stars')} AS stars, text,
       {sql_valid_day('date')} AS day, last_day({sql_valid_day('date')}) AS month,
       {sql_word_count('text')} AS word_count
FROM u
"""


def ingest_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared tips, every row kept, written with a quarantine table of invalid dates and
    registered as the view ``tips_prepared``."""
    inputs = Inputs(spark, data_dir)
    out = storage.run_dir(spark, "tips")
    raw = inputs.raw.tips
    storage.write_table(prepare.tip_quarantine(raw), f"{out}/quarantine")
    tips = storage.write_table(prepare.prepare_tips(raw), f"{out}/tips")
    tips.createOrReplaceTempView("tips_prepared")
    return tips


INGEST_TIPS_SQL = f"""
SELECT user_id, business_id, text, compliment_count,
       {sql_valid_day('date')} AS day, last_day({sql_valid_day('date')}) AS month,
       {sql_word_count('text')} AS word_count
FROM tips
"""


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business with the country of its state, written and registered as ``business``."""
    inputs = Inputs(spark, data_dir)
    biz = storage.write_table(inputs.businesses, f"{storage.run_dir(spark, 'business')}/business")
    biz.createOrReplaceTempView("business")
    return biz


INGEST_BUSINESSES_SQL = f"""
WITH {SQL_BUSINESSES.strip()}
SELECT business_id, state, country FROM biz
"""


def known_gender_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose gender could be inferred (0 or 1), with their sign-up month."""
    return trends.known_gender_users(Inputs(spark, data_dir).users)


KNOWN_GENDER_USERS_SQL = f"""
WITH {SQL_USERS.strip()}
SELECT user_id, gender, signup_month FROM users WHERE gender IN (0, 1)
"""


def activity_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review and tip row by a known user, with the author's gender."""
    inputs = Inputs(spark, data_dir)
    return trends.activity_with_gender(inputs.activity, inputs.users)


ACTIVITY_WITH_GENDER_SQL = f"""
WITH {SQL_USERS.strip()},
{SQL_ACTIVITY.strip()}
SELECT a.source, a.review_id, a.user_id, a.business_id, a.day, a.month, u.gender
FROM activity a JOIN users u ON a.user_id = u.user_id
"""

# --- trends --------------------------------------------------------------------------------


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and tips per calendar month over the whole site."""
    return trends.monthly_volume(Inputs(spark, data_dir).activity).orderBy("source", "month")


MONTHLY_VOLUME_SQL = f"""
WITH {SQL_ACTIVITY.strip()}
SELECT source, month, count(*) AS activity_count
FROM activity WHERE month IS NOT NULL GROUP BY source, month
"""


def country_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The businesses of each country of the region map."""
    return trends.country_businesses(Inputs(spark, data_dir).businesses)


COUNTRY_BUSINESSES_SQL = f"""
WITH {SQL_BUSINESSES.strip()}
SELECT country, business_id FROM biz WHERE country IS NOT NULL
"""


def country_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and source, the users with at least one dated row there."""
    inputs = Inputs(spark, data_dir)
    return trends.country_cohort(inputs.delivered_activity, inputs.businesses)


COUNTRY_COHORT_SQL = f"""
WITH {SQL_COHORT.strip()}
SELECT country, source, user_id FROM cohort
"""


def cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of each country's cohort anywhere, as counts and shares."""
    inputs = Inputs(spark, data_dir)
    return trends.cohort_trend(inputs.activity, inputs.businesses).orderBy(
        "country", "source", "month"
    )


COHORT_TREND_SQL = f"""
WITH {SQL_COHORT.strip()},
counts AS (
  SELECT country, source, month, count(*) AS activity_count
  FROM cohort_rows GROUP BY country, source, month
)
SELECT country, source, month, activity_count,
       activity_count / sum(activity_count) OVER (PARTITION BY country, source) AS share
FROM counts
"""


def cohort_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each country's cohort is active: at home, in each other country, or elsewhere."""
    inputs = Inputs(spark, data_dir)
    return trends.cohort_destinations(inputs.activity, inputs.businesses)


COHORT_DESTINATIONS_SQL = f"""
WITH {SQL_COHORT.strip()},
counts AS (
  SELECT c.country, a.source, coalesce(b.country, 'OTHER') AS destination, count(*) AS activity_count
  FROM activity a
  JOIN cohort c ON a.source = c.source AND a.user_id = c.user_id
  LEFT JOIN biz b ON a.business_id = b.business_id
  WHERE a.month IS NOT NULL
  GROUP BY ALL
)
SELECT country, source, destination, activity_count,
       activity_count / sum(activity_count) OVER (PARTITION BY country, source) AS share
FROM counts
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country cohort's users still active N months after their first month."""
    inputs = Inputs(spark, data_dir)
    return trends.cohort_retention(inputs.activity, inputs.businesses).orderBy(
        "country", "source", "first_month", "months_since"
    )


COHORT_RETENTION_SQL = f"""
WITH {SQL_COHORT.strip()},
user_months AS (
  SELECT DISTINCT source, user_id, month FROM activity
  WHERE month IS NOT NULL AND user_id IS NOT NULL
),
firsts AS (SELECT source, user_id, min(month) AS first_month FROM user_months GROUP BY source, user_id),
counts AS (
  SELECT c.country, c.source, f.first_month,
         CAST(datediff('month', f.first_month, m.month) AS INTEGER) AS months_since,
         count(*) AS active_users
  FROM cohort c
  JOIN firsts f ON c.source = f.source AND c.user_id = f.user_id
  JOIN user_months m ON c.source = m.source AND c.user_id = m.user_id
  GROUP BY ALL
)
SELECT country, source, first_month, months_since, active_users,
       max(CASE WHEN months_since = 0 THEN active_users END)
         OVER (PARTITION BY country, source, first_month) AS cohort_users,
       active_users / cohort_users AS retention
FROM counts
"""


def business_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume and mean stars of every business category, in date order."""
    raw = Inputs(spark, data_dir).raw
    return trends.category_trends(raw.reviews, raw.businesses).orderBy("category", "month")


BUSINESS_CATEGORY_TRENDS_SQL = f"""
WITH uniq AS (SELECT DISTINCT review_id, business_id, stars, date FROM reviews),
per_business AS (
  SELECT business_id, last_day({sql_valid_day('date')}) AS month, count(*) AS n,
         count({sql_whole_stars('stars')}) AS rated, sum({sql_whole_stars('stars')}) AS stars_sum
  FROM uniq WHERE {sql_valid_day('date')} IS NOT NULL
  GROUP BY ALL
),
entries AS (
  SELECT business_id, trim(unnest(string_split(categories, ','))) AS category
  FROM businesses WHERE business_id IS NOT NULL
),
cats AS (SELECT DISTINCT business_id, category FROM entries WHERE category <> '')
SELECT c.category, p.month, sum(p.n) AS review_count, sum(p.rated) AS rated_reviews,
       CASE WHEN sum(p.rated) > 0 THEN sum(p.stars_sum) / sum(p.rated) END AS mean_stars
FROM per_business p JOIN cats c ON p.business_id = c.business_id
GROUP BY c.category, p.month
"""


def stars_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """How women and men rate: each star value's share of the reviews by authors of each gender."""
    inputs = Inputs(spark, data_dir)
    return trends.stars_by_gender(inputs.raw.reviews, inputs.users).orderBy("gender", "stars")


STARS_BY_GENDER_SQL = f"""
WITH {SQL_USERS.strip()},
uniq AS (SELECT DISTINCT review_id, user_id, stars FROM reviews),
rated AS (SELECT user_id, {sql_whole_stars('stars')} AS stars FROM uniq),
counts AS (
  SELECT u.gender, r.stars, count(*) AS reviews
  FROM rated r JOIN users u ON r.user_id = u.user_id
  WHERE u.gender IN (0, 1) AND r.stars IS NOT NULL
  GROUP BY u.gender, r.stars
)
SELECT gender, stars, reviews, reviews / sum(reviews) OVER (PARTITION BY gender) AS share
FROM counts
"""


def votes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean votes that women's and men's reviews receive, by stars."""
    inputs = Inputs(spark, data_dir)
    return trends.votes_by_gender(inputs.raw.reviews, inputs.users)


VOTES_BY_GENDER_SQL = f"""
WITH {SQL_USERS.strip()},
uniq AS (SELECT DISTINCT review_id, user_id, stars, useful, funny, cool FROM reviews),
rated AS (SELECT * REPLACE ({sql_whole_stars('stars')} AS stars) FROM uniq)
SELECT u.gender, r.stars, count(*) AS review_count, avg(useful) AS mean_useful,
       avg(funny) AS mean_funny, avg(cool) AS mean_cool
FROM rated r JOIN users u ON r.user_id = u.user_id
WHERE u.gender IN (0, 1) AND r.stars IS NOT NULL
GROUP BY u.gender, r.stars
"""


def gender_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each business category's reviews that women wrote, per year."""
    inputs = Inputs(spark, data_dir)
    return trends.gender_share_by_category(inputs.raw.reviews, inputs.raw.businesses, inputs.users)


GENDER_SHARE_BY_CATEGORY_SQL = f"""
WITH {SQL_USERS.strip()},
uniq AS (SELECT DISTINCT review_id, user_id, business_id, date FROM reviews),
categories AS (
  SELECT DISTINCT business_id, trim(unnest(string_split(categories, ','))) AS category FROM businesses
)
SELECT c.category, CAST(year({sql_valid_day('r.date')}) AS INTEGER) AS year, count(*) AS review_count,
       count(*) FILTER (u.gender = 0) AS female_count,
       count(*) FILTER (u.gender = 0) / count(*) AS female_share
FROM uniq r JOIN users u ON r.user_id = u.user_id JOIN categories c ON r.business_id = c.business_id
WHERE u.gender IN (0, 1) AND c.category <> '' AND {sql_valid_day('r.date')} IS NOT NULL
GROUP BY ALL
"""


def cohort_trend_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of each country's cohort split by the authors' gender, in date order."""
    inputs = Inputs(spark, data_dir)
    return trends.cohort_trend_by_gender(
        inputs.activity, inputs.businesses, inputs.users
    ).orderBy("country", "source", "gender", "month")


COHORT_TREND_BY_GENDER_SQL = f"""
WITH {SQL_USERS.strip()},
{SQL_COHORT.strip()},
counts AS (
  SELECT r.country, r.source, u.gender, r.month, count(*) AS activity_count
  FROM cohort_rows r JOIN users u ON r.user_id = u.user_id
  WHERE u.gender IN (0, 1)
  GROUP BY r.country, r.source, u.gender, r.month
)
SELECT country, source, gender, month, activity_count,
       activity_count / sum(activity_count) OVER (PARTITION BY country, source, gender) AS share
FROM counts
"""


def gender_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day, rows by male and by female authors; days with both only."""
    inputs = Inputs(spark, data_dir)
    return trends.gender_counts(inputs.activity, inputs.users, "day").orderBy("source", "day")


def _gender_counts_sql(period: str) -> str:
    return f"""
WITH {SQL_USERS.strip()},
{SQL_ACTIVITY.strip()},
counts AS (
  SELECT a.source, a.{period},
         count(*) FILTER (WHERE u.gender = 1) AS male_count,
         count(*) FILTER (WHERE u.gender = 0) AS female_count
  FROM activity a JOIN users u ON a.user_id = u.user_id
  WHERE a.{period} IS NOT NULL
  GROUP BY a.source, a.{period}
)
SELECT source, {period}, male_count, female_count FROM counts
WHERE male_count > 0 AND female_count > 0
"""


GENDER_COUNTS_DAILY_SQL = _gender_counts_sql("day")


def gender_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and month, rows by male and by female authors; months with both only."""
    inputs = Inputs(spark, data_dir)
    return trends.gender_counts(inputs.activity, inputs.users, "month").orderBy(
        "source", "month"
    )


GENDER_COUNTS_MONTHLY_SQL = _gender_counts_sql("month")


def signups_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """New male and female users per sign-up month; months with both only."""
    return trends.signups_by_gender(Inputs(spark, data_dir).users).orderBy("signup_month")


SIGNUPS_BY_GENDER_SQL = f"""
WITH {SQL_USERS.strip()},
counts AS (
  SELECT signup_month, count(*) FILTER (WHERE gender = 1) AS male_count,
         count(*) FILTER (WHERE gender = 0) AS female_count
  FROM users WHERE signup_month IS NOT NULL GROUP BY signup_month
)
SELECT * FROM counts WHERE male_count > 0 AND female_count > 0
"""


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid day and dated and undated rows of reviews, tips and sign-ups."""
    raw = Inputs(spark, data_dir).raw
    return trends.date_profile(raw.reviews, raw.tips, raw.reviewers)


DATE_BOUNDS_SQL = f"""
WITH sources(source) AS (VALUES ('reviews'), ('tips'), ('signups')), d AS (
  SELECT 'reviews' AS source, {sql_valid_day('date')} AS day
  FROM (SELECT review_id, any_value(date) AS date FROM reviews GROUP BY review_id)
  UNION ALL SELECT 'tips', {sql_valid_day('date')} FROM tips
  UNION ALL SELECT 'signups', {sql_valid_day('member_since')} FROM reviewers
)
SELECT source, min(day) AS first_day, max(day) AS last_day, count(day) AS dated_rows,
       count(d.source) - count(day) AS undated_rows
FROM sources LEFT JOIN d USING (source) GROUP BY source
"""

# --- aligned and gap-filled series ---------------------------------------------------------


def _countries(inputs: Inputs) -> list[str]:
    # The region map is a small fixed lookup; its distinct country names set the columns.
    rows = prepare.region_map(inputs.raw.state_regions).select("country").distinct().collect()
    return timeseries.country_order([r.country for r in rows])


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country cohort trend with a row for every month between its first and last."""
    inputs = Inputs(spark, data_dir)
    trend = trends.cohort_trend(inputs.activity, inputs.businesses)
    filled = timeseries.gap_fill(trend, ["country", "source"], ["activity_count", "share"])
    return filled.orderBy("country", "source", "month")


def _calendar_sql(series: str, keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""
bounds AS (SELECT {sel}min(month) AS lo, max(month) AS hi FROM {series} {grp}),
cal AS (
  SELECT {sel}last_day(CAST(m AS DATE)) AS month
  FROM bounds, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                      INTERVAL 1 MONTH)) AS t(m)
  WHERE lo IS NOT NULL
)"""


GAP_FILLED_SERIES_SQL = f"""
WITH {SQL_COHORT.strip()},
counts AS (
  SELECT country, source, month, count(*) AS activity_count
  FROM cohort_rows GROUP BY country, source, month
),
trend AS (
  SELECT country, source, month, activity_count,
         activity_count / sum(activity_count) OVER (PARTITION BY country, source) AS share
  FROM counts
),
{_calendar_sql('trend', 'country, source').strip()}
SELECT c.country, c.source, c.month, coalesce(t.activity_count, 0) AS activity_count,
       coalesce(t.share, 0.0) AS share
FROM cal c LEFT JOIN trend t
  ON c.country = t.country AND c.source = t.source AND c.month = t.month
"""


def aligned_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort shares of all countries side by side on one monthly calendar per source."""
    inputs = Inputs(spark, data_dir)
    trend = trends.cohort_trend(inputs.activity, inputs.businesses)
    countries = _countries(inputs)
    return timeseries.align(
        trend, ["source"], "country", countries, "share", [c.lower() for c in countries], "double"
    ).orderBy("source", "month")


ALIGNED_COUNTRY_SERIES_SQL = f"""
WITH {SQL_COHORT.strip()},
counts AS (
  SELECT country, source, month, count(*) AS activity_count
  FROM cohort_rows GROUP BY country, source, month
),
trend AS (
  SELECT country, source, month,
         activity_count / sum(activity_count) OVER (PARTITION BY country, source) AS share
  FROM counts
),
{_calendar_sql('trend', 'source').strip()}
SELECT c.source, c.month,
  coalesce(max(t.share) FILTER (WHERE t.country = 'USA'), 0.0) AS usa,
  coalesce(max(t.share) FILTER (WHERE t.country = 'UK'), 0.0) AS uk,
  coalesce(max(t.share) FILTER (WHERE t.country = 'CAN'), 0.0) AS can,
  coalesce(max(t.share) FILTER (WHERE t.country = 'DEU'), 0.0) AS deu
FROM cal c LEFT JOIN trend t ON c.source = t.source AND c.month = t.month
GROUP BY c.source, c.month
"""

GENDER_NAMES = {0: "female", 1: "male"}


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender-split cohort shares of all countries side by side on one monthly calendar."""
    inputs = Inputs(spark, data_dir)
    trend = trends.cohort_trend_by_gender(inputs.activity, inputs.businesses, inputs.users)
    series = trend.withColumn(
        "series",
        F.concat(
            F.lower("country"),
            F.lit("_"),
            F.when(F.col("gender") == 1, F.lit("male")).otherwise(F.lit("female")),
        ),
    )
    names = [f"{c.lower()}_{g}" for c in _countries(inputs) for g in ("male", "female")]
    return timeseries.align(series, ["source"], "series", names, "share", names, "double").orderBy(
        "source", "month"
    )


ALIGNED_SERIES_SQL = f"""
WITH {SQL_USERS.strip()},
{SQL_COHORT.strip()},
counts AS (
  SELECT r.country, r.source, u.gender, r.month, count(*) AS activity_count
  FROM cohort_rows r JOIN users u ON r.user_id = u.user_id
  WHERE u.gender IN (0, 1)
  GROUP BY r.country, r.source, u.gender, r.month
),
trend AS (
  SELECT lower(country) || CASE WHEN gender = 1 THEN '_male' ELSE '_female' END AS series,
         source, month,
         activity_count / sum(activity_count) OVER (PARTITION BY country, source, gender) AS share
  FROM counts
),
{_calendar_sql('trend', 'source').strip()}
SELECT c.source, c.month,
  coalesce(max(t.share) FILTER (WHERE t.series = 'usa_male'), 0.0) AS usa_male,
  coalesce(max(t.share) FILTER (WHERE t.series = 'usa_female'), 0.0) AS usa_female,
  coalesce(max(t.share) FILTER (WHERE t.series = 'uk_male'), 0.0) AS uk_male,
  coalesce(max(t.share) FILTER (WHERE t.series = 'uk_female'), 0.0) AS uk_female,
  coalesce(max(t.share) FILTER (WHERE t.series = 'can_male'), 0.0) AS can_male,
  coalesce(max(t.share) FILTER (WHERE t.series = 'can_female'), 0.0) AS can_female,
  coalesce(max(t.share) FILTER (WHERE t.series = 'deu_male'), 0.0) AS deu_male,
  coalesce(max(t.share) FILTER (WHERE t.series = 'deu_female'), 0.0) AS deu_female
FROM cal c LEFT JOIN trend t ON c.source = t.source AND c.month = t.month
GROUP BY c.source, c.month
"""


def aligned_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly male and female counts of reviews, tips and sign-ups on one calendar."""
    inputs = Inputs(spark, data_dir)
    monthly = trends.gender_counts(inputs.activity, inputs.users, "month")
    signups = trends.signups_by_gender(inputs.users).select(
        F.lit("signups").alias("source"),
        F.col("signup_month").alias("month"),
        "male_count",
        "female_count",
    )
    both = monthly.unionByName(signups)
    long = both.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.concat("source", F.lit("_male")).alias("series"), F.col("male_count").alias("n")),
                F.struct(F.concat("source", F.lit("_female")).alias("series"), F.col("female_count").alias("n")),
            )
        ).alias("p"),
    ).select("month", "p.series", "p.n")
    names = [f"{s}_{g}" for s in ("reviews", "tips", "signups") for g in ("male", "female")]
    return timeseries.align(long, [], "series", names, "n", names, "bigint").orderBy("month")


ALIGNED_GENDER_COUNTS_SQL = f"""
WITH {SQL_USERS.strip()},
{SQL_ACTIVITY.strip()},
monthly AS (
  SELECT a.source, a.month,
         count(*) FILTER (WHERE u.gender = 1) AS male_count,
         count(*) FILTER (WHERE u.gender = 0) AS female_count
  FROM activity a JOIN users u ON a.user_id = u.user_id
  WHERE a.month IS NOT NULL GROUP BY a.source, a.month
),
signups AS (
  SELECT 'signups' AS source, signup_month AS month,
         count(*) FILTER (WHERE gender = 1) AS male_count,
         count(*) FILTER (WHERE gender = 0) AS female_count
  FROM users WHERE signup_month IS NOT NULL GROUP BY signup_month
),
series AS (
  SELECT * FROM monthly WHERE male_count > 0 AND female_count > 0
  UNION ALL SELECT * FROM signups WHERE male_count > 0 AND female_count > 0
),
{_calendar_sql('series', '').strip()}
SELECT c.month,
  coalesce(max(s.male_count) FILTER (WHERE s.source = 'reviews'), 0) AS reviews_male,
  coalesce(max(s.female_count) FILTER (WHERE s.source = 'reviews'), 0) AS reviews_female,
  coalesce(max(s.male_count) FILTER (WHERE s.source = 'tips'), 0) AS tips_male,
  coalesce(max(s.female_count) FILTER (WHERE s.source = 'tips'), 0) AS tips_female,
  coalesce(max(s.male_count) FILTER (WHERE s.source = 'signups'), 0) AS signups_male,
  coalesce(max(s.female_count) FILTER (WHERE s.source = 'signups'), 0) AS signups_female
FROM cal c LEFT JOIN series s ON c.month = s.month
GROUP BY c.month
"""
