"""Activity trends: monthly volume, country cohorts, cohort shares and gender counts.

"Activity" is reviews, counted once per ``review_id``, and tips, counted per row. A country's
cohort for a source is the set of users with at least one row of that source at a business of
the country; a cohort trend counts the cohort's activity *everywhere*, not only in the country.

Plans pre-aggregate activity to (source, user, month) or (source, user, day) before any join on
``user_id``. Partial aggregation combines rows map-side, so a user or business holding a large
share of all rows never arrives whole in one task, and the joins that follow move one row per
user and period instead of one per review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import dates, text
from revlens.operators.joins import BUSINESS_MAX_ROWS, broadcast_if_small
from revlens.operators.prepare import FEMALE, MALE, unique_review_keys, whole_stars

SOURCES = ("reviews", "tips")
# Business-category pairs above this many rows are joined by shuffle instead of broadcast.
CATEGORY_MAX_ROWS = 2_000_000


def activity(raw_reviews: DataFrame, raw_tips: DataFrame, unique: bool = True) -> DataFrame:
    """Reviews (once per review_id) and tips (every row) as one table.

    Columns: source, review_id (null for tips), user_id, business_id, day, month. Rows with a
    missing or invalid date keep null day and month. With ``unique=False`` re-delivered reviews
    stay in, which spares a shuffle where repeats cannot change the result.
    """
    columns = ["review_id", "user_id", "business_id", "date"]
    reviews = unique_review_keys(raw_reviews, columns) if unique else raw_reviews.select(*columns)
    tips = raw_tips.select(
        F.lit(None).cast("string").alias("review_id"), "user_id", "business_id", "date"
    )
    both = reviews.select(F.lit("reviews").alias("source"), "*").unionByName(
        tips.select(F.lit("tips").alias("source"), "*")
    )
    day = dates.valid_day("date")
    return both.select(
        "source",
        "review_id",
        "user_id",
        "business_id",
        day.alias("day"),
        dates.month_end(day).alias("month"),
    )


def monthly_volume(act: DataFrame) -> DataFrame:
    """Rows per source and month end; rows without a valid date are ignored."""
    return (
        act.where(F.col("month").isNotNull())
        .groupBy("source", "month")
        .agg(F.count(F.lit(1)).alias("activity_count"))
    )


def country_businesses(businesses_with_country: DataFrame) -> DataFrame:
    """(country, business_id) for every business whose state belongs to a country."""
    return businesses_with_country.where(F.col("country").isNotNull()).select(
        "country", "business_id"
    )


def _user_months(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """Dated activity reduced to (source, user_id, month, country, n).

    ``country`` is the country of the row's business, null when the business is unmapped or
    missing. The business lookup is broadcast only under a checked row bound.
    """
    lookup = broadcast_if_small(country_businesses(businesses_with_country), BUSINESS_MAX_ROWS)
    return (
        act.where(F.col("month").isNotNull())
        .select("source", "user_id", "business_id", "month")
        .join(lookup, "business_id", "left")
        .groupBy("source", "user_id", "month", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cohort_activity(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """(country, source, user_id) of every dated row at a business of a country."""
    lookup = broadcast_if_small(country_businesses(businesses_with_country), BUSINESS_MAX_ROWS)
    return (
        act.where(F.col("month").isNotNull())
        .select("source", "user_id", "business_id")
        .join(lookup, "business_id")
        .select("country", "source", "user_id")
    )


def country_cohort(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """(country, source, user_id) for users with a dated row of that source in the country.

    Repeated rows of ``act`` do not matter.
    """
    return cohort_activity(act, businesses_with_country).distinct()


def _with_share(df: DataFrame, series: list[str]) -> DataFrame:
    # A series holds one row per month, so each window partition is bounded by the calendar.
    total = F.sum("activity_count").over(Window.partitionBy(*series))
    return df.withColumn("share", F.col("activity_count") / total)


def _per_user(user_months: DataFrame) -> DataFrame:
    """One row per user holding all of their (source, month, country, n) entries.

    A user's list is bounded by sources x months x (countries + 1), a calendar bound that
    does not grow with the data, so even the most active user is a small row here.
    """
    return user_months.groupBy("user_id").agg(
        F.collect_list(F.struct("source", "month", "country", "n")).alias("_e")
    )


def _cohort_rows(per_user: DataFrame, *keep: str) -> DataFrame:
    """(country, source, month, n, *keep) for every cohort a user's entries count toward.

    A user belongs to the cohort of (country, source) when one of their entries of that
    source is at a business of that country; then all entries of that source count.
    """
    memberships = F.array_distinct(
        F.transform(
            F.filter("_e", lambda x: x["country"].isNotNull()),
            lambda x: F.struct(x["source"].alias("source"), x["country"].alias("country")),
        )
    )
    rows = F.flatten(
        F.transform(
            "_e",
            lambda x: F.transform(
                F.filter("_m", lambda m: m["source"] == x["source"]),
                lambda m: F.struct(
                    m["country"].alias("country"),
                    x["source"].alias("source"),
                    x["month"].alias("month"),
                    x["n"].alias("n"),
                ),
            ),
        )
    )
    return (
        per_user.withColumn("_m", memberships)
        .select(*keep, F.explode(rows).alias("_r"))
        .select("_r.country", "_r.source", "_r.month", "_r.n", *keep)
    )


def cohort_trend(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """Monthly activity of each country's cohort anywhere, as counts and shares.

    Columns: country, source, month, activity_count, share; each series sums to 1.
    """
    per_user = _per_user(_user_months(act, businesses_with_country))
    counts = (
        _cohort_rows(per_user)
        .groupBy("country", "source", "month")
        .agg(F.sum("n").alias("activity_count"))
    )
    return _with_share(counts, ["country", "source"]).select(
        "country", "source", "month", "activity_count", "share"
    )


def cohort_destinations(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """Where each country's cohort is active: (country, source, destination, activity_count, share).

    ``destination`` is the country of the row's business, ``OTHER`` where it has none. The shares
    of a country and source sum to 1.
    """
    lookup = broadcast_if_small(country_businesses(businesses_with_country), BUSINESS_MAX_ROWS)
    per_user = (
        act.where(F.col("month").isNotNull())
        .select("source", "user_id", "business_id")
        .join(lookup, "business_id", "left")
        .groupBy("source", "user_id", "country")
        .agg(F.count("*").alias("n"))
        # One entry per country and source, however active the user is.
        .groupBy("source", "user_id")
        .agg(F.collect_list(F.struct("country", "n")).alias("visits"))
    )
    members = per_user.select(
        "source", "visits", F.explode(F.filter("visits.country", lambda c: c.isNotNull())).alias("country")
    )
    counts = (
        members.select("country", "source", F.explode("visits").alias("visit"))
        .groupBy("country", "source", F.coalesce("visit.country", F.lit("OTHER")).alias("destination"))
        .agg(F.sum("visit.n").alias("activity_count"))
    )
    return _with_share(counts, ["country", "source"])


def cohort_retention(act: DataFrame, businesses_with_country: DataFrame) -> DataFrame:
    """How many of each country cohort's users are still active N months after they started.

    A cohort member's first month is their earliest dated month of that source anywhere, and
    their active months are every month with a row of that source anywhere. Per country,
    source, first month and months since it: the active members, the members who started
    that month (``cohort_users``) and their ratio (``retention``; 1.0 at month 0).

    One shuffle on ``user_id`` gathers each user's (bounded) month entries; memberships, first
    months and active months come from array functions on that row, so no per-user table is
    joined back. Rows without a user are ignored.
    """
    um = _user_months(act.where(F.col("user_id").isNotNull()), businesses_with_country)
    per_user = _per_user(um).withColumn(
        "_m",
        F.array_distinct(
            F.transform(
                F.filter("_e", lambda x: x["country"].isNotNull()),
                lambda x: F.struct(x["source"].alias("source"), x["country"].alias("country")),
            )
        ),
    )

    def months_of(source: F.Column) -> F.Column:
        return F.array_distinct(F.transform(F.filter("_e", lambda x: x["source"] == source), lambda x: x["month"]))

    def membership(m: F.Column) -> F.Column:
        """Entries of one (source, country): the active months beside the first of them."""

        def entries(months: F.Column) -> F.Column:
            return F.struct(m["country"].alias("country"), m["source"].alias("source"), F.array_min(months).alias("first_month"), months.alias("months"))

        # Through an array of one, the months are found once and not again for each month.
        return F.get(F.transform(F.array(months_of(m["source"])), entries), 0)

    counts = (
        per_user.select(F.explode(F.transform("_m", membership)).alias("_r"))
        .select("_r.country", "_r.source", "_r.first_month", F.explode("_r.months").alias("month"))
        .select("country", "source", "first_month", F.months_between("month", "first_month").cast("int").alias("months_since"))
        .groupBy("country", "source", "first_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # One row per month since the start, so each window partition is bounded by the calendar.
    starters = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("country", "source", "first_month")
    )
    return counts.withColumn("cohort_users", starters).select(
        "country",
        "source",
        "first_month",
        "months_since",
        "active_users",
        "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def cohort_trend_by_gender(
    act: DataFrame, businesses_with_country: DataFrame, users: DataFrame
) -> DataFrame:
    """Cohort trends split by the authors' inferred gender (0 or 1); each gender's shares of a
    country and source sum to 1. Unknown gender and authors missing from ``users`` drop out."""
    return trend_by_gender_from_user_months(_user_months(act, businesses_with_country), users)


def trend_by_gender_from_user_months(user_months: DataFrame, users: DataFrame) -> DataFrame:
    """``cohort_trend_by_gender`` from (source, user_id, month, country, n) counts."""
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    per_user = _per_user(user_months).join(known, "user_id")
    counts = (
        _cohort_rows(per_user, "gender")
        .groupBy("country", "source", "gender", "month")
        .agg(F.sum("n").alias("activity_count"))
    )
    return _with_share(counts, ["country", "source", "gender"]).select(
        "country", "source", "gender", "month", "activity_count", "share"
    )


def gender_counts(act: DataFrame, users: DataFrame, period: str = "day") -> DataFrame:
    """Activity rows by male (gender 1) and female (gender 0) authors per source and period.

    ``period`` is ``'day'`` or ``'month'``. Only periods where both counts exceed 0 are kept.
    Rows are counted, not distinct users; authors missing from ``users`` drop out.
    """
    if period not in ("day", "month"):
        raise ValueError(f"period must be 'day' or 'month', not {period!r}")
    per_user = (
        act.where(F.col(period).isNotNull())
        .groupBy("source", "user_id", period)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    return (
        per_user.join(known, "user_id")
        .groupBy("source", period)
        .agg(
            F.sum(F.when(F.col("gender") == MALE, F.col("n")).otherwise(0)).alias("male_count"),
            F.sum(F.when(F.col("gender") == FEMALE, F.col("n")).otherwise(0)).alias(
                "female_count"
            ),
        )
        .where((F.col("male_count") > 0) & (F.col("female_count") > 0))
    )


def signups_by_gender(users: DataFrame) -> DataFrame:
    """New male and female users per sign-up month; months lacking either are dropped."""
    return (
        users.where(F.col("signup_month").isNotNull())
        .groupBy("signup_month")
        .agg(
            F.count_if(F.col("gender") == MALE).alias("male_count"),
            F.count_if(F.col("gender") == FEMALE).alias("female_count"),
        )
        .where((F.col("male_count") > 0) & (F.col("female_count") > 0))
    )


def activity_with_gender(act: DataFrame, users: DataFrame) -> DataFrame:
    """Every activity row whose author is a known user, with the author's gender (0, 1, 2)."""
    return act.join(users.select("user_id", "gender"), "user_id").select(
        "source", "review_id", "user_id", "business_id", "day", "month", "gender"
    )


def known_gender_users(users: DataFrame) -> DataFrame:
    """Users of gender 0 or 1 with their sign-up month."""
    return users.where(F.col("gender").isin(FEMALE, MALE)).select(
        "user_id", "gender", "signup_month"
    )


def date_profile(raw_reviews: DataFrame, raw_tips: DataFrame, raw_reviewers: DataFrame) -> DataFrame:
    """First and last valid day, and dated and undated row counts, per source."""
    parts = {
        "reviews": unique_review_keys(raw_reviews, ["review_id", "date"]).select(F.col("date").alias("raw")),
        "tips": raw_tips.select(F.col("date").alias("raw")),
        "signups": raw_reviewers.select(F.col("member_since").alias("raw")),
    }
    day = dates.valid_day("raw")
    # Each source is aggregated whole, so an empty one still has its row.
    profiles = [
        part.agg(
            F.lit(source).alias("source"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count(day).alias("dated_rows"),
            F.count_if(day.isNull()).alias("undated_rows"),
        )
        for source, part in parts.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def business_categories(businesses: DataFrame) -> DataFrame:
    """(business_id, category): the distinct trimmed, non-empty entries of ``categories``.

    A business listed on several rows has the union of their categories.
    """
    entries = F.filter(F.transform(F.split("categories", ","), lambda c: F.btrim(c, F.lit(text.WHITESPACE_CHARS))), lambda c: c != "")
    return (
        businesses.where(F.col("business_id").isNotNull())
        .select("business_id", F.explode(entries).alias("category"))
        .distinct()
    )


def category_trends(raw_reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per business category and month end: reviews (once per review_id), reviews with whole
    stars 1 to 5, and their mean stars (null when none has valid stars).

    Reviews are first reduced to (business, month) sums, so a business or category holding a
    large share of all reviews is combined map-side and the category join moves one row per
    business and month. A review counts toward every category of its business.
    """
    day = dates.valid_day("date")
    stars = whole_stars("stars")
    per_business = (
        unique_review_keys(raw_reviews, ["review_id", "business_id", "stars", "date"])
        .where(day.isNotNull())
        .groupBy("business_id", dates.month_end(day).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(stars).alias("rated"),
            F.sum(stars).alias("stars_sum"),
        )
    )
    lookup = broadcast_if_small(business_categories(businesses), CATEGORY_MAX_ROWS)
    return (
        per_business.join(lookup, "business_id")
        .groupBy("category", "month")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum("rated").alias("rated_reviews"),
            F.try_divide(F.sum("stars_sum").cast("double"), F.sum("rated")).alias("mean_stars"),
        )
    )


def stars_by_gender(raw_reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per author gender (0 or 1) and whole stars 1 to 5: the reviews (once per review_id) and
    their share of that gender's rated reviews.

    Reviews are reduced to (user, stars) counts before the join on ``user_id``, so the most
    prolific author arrives as at most five rows. Reviews without valid stars, and authors of
    unknown gender or missing from ``users``, are left out.
    """
    stars = whole_stars("stars")
    per_user = (
        unique_review_keys(raw_reviews, ["review_id", "user_id", "stars"])
        .where(stars.isNotNull())
        .groupBy("user_id", stars.alias("stars"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    counts = per_user.join(known, "user_id").groupBy("gender", "stars").agg(F.sum("n").alias("reviews"))
    # At most five rows per gender in each window partition.
    total = F.sum("reviews").over(Window.partitionBy("gender"))
    return counts.select("gender", "stars", "reviews", (F.col("reviews") / total).alias("share"))


def votes_by_gender(raw_reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per author gender (0 or 1) and whole stars 1 to 5: the reviews (once per review_id) and
    the mean useful, funny and cool votes that they received.

    Votes are summed per user and stars before the join, so a prolific author is a few rows.
    """
    votes = ["useful", "funny", "cool"]
    stars = whole_stars("stars")
    per_user = (
        unique_review_keys(raw_reviews, ["review_id", "user_id", "stars", *votes])
        .where(stars.isNotNull())
        .groupBy("user_id", stars.alias("stars"))
        .agg(F.count("*").alias("n"), *(F.sum(v).alias(v) for v in votes))
    )
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    return (
        per_user.join(known, "user_id")
        .groupBy("gender", "stars")
        .agg(F.sum("n").alias("review_count"), *((F.sum(v) / F.sum("n")).alias(f"mean_{v}") for v in votes))
    )


def gender_share_by_category(raw_reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Per business category and year: dated reviews by authors of known gender and the share
    that women wrote.

    Reviews are reduced to (user, business, year) before the join on the author and to
    (business, year) before the one on the business.
    """
    day = dates.valid_day("date")
    per_user = (
        unique_review_keys(raw_reviews, ["review_id", "user_id", "business_id", "date"])
        .where(day.isNotNull())
        .groupBy("user_id", "business_id", F.year(day).alias("year"))
        .agg(F.count("*").alias("n"))
    )
    known = users.where(F.col("gender").isin(FEMALE, MALE)).select("user_id", "gender")
    per_business = (
        per_user.join(known, "user_id")
        .groupBy("business_id", "year")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("gender") == FEMALE, F.col("n")).otherwise(0)).alias("women"))
    )
    return (
        per_business.join(business_categories(businesses), "business_id")
        .groupBy("category", "year")
        .agg(F.sum("n").alias("review_count"), F.sum("women").alias("female_count"))
        .withColumn("female_share", F.col("female_count") / F.col("review_count"))
    )
