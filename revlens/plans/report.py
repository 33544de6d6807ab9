"""All activity trends of a delivery in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import trends
from revlens.plans.common import Inputs
from revlens.sources.readers import Delivery
from revlens.sources.storage import cut_lineage

ALL_COUNTRIES, ANY_GENDER = "ALL", -1


def trend_report(spark: SparkSession, delivery: str | Delivery) -> DataFrame:
    """Monthly activity of the site, of each country's cohort, and by gender.

    Columns: report, source, country, gender, month, activity_count, share. The reports are
    ``volume`` (reviews and tips), ``cohort`` (activity of each country's cohort, with its share),
    ``cohort_gender`` (the same by gender) and ``gender`` (reviews, tips and sign-ups by women and
    by men, in months with both). What a report does not tell apart is ``ALL`` or -1, and its
    share is null.
    """
    inputs = Inputs(spark, delivery)
    # Each delivered file is read once, whatever its format; the reports share these tables.
    activity, users, businesses = map(cut_lineage, (inputs.activity, inputs.users, inputs.businesses))

    def rows(report: str, df: DataFrame) -> DataFrame:
        blank = {"country": F.lit(ALL_COUNTRIES), "gender": F.lit(ANY_GENDER), "share": F.lit(None).cast("double")}
        absent = {name: value for name, value in blank.items() if name not in df.columns}
        return df.withColumns({"report": F.lit(report)} | absent).select(
            "report", "source", "country", "gender", "month", "activity_count", "share"
        )

    signups = trends.signups_by_gender(users).select(
        F.lit("signups").alias("source"), F.col("signup_month").alias("month"), "male_count", "female_count"
    )
    both = trends.gender_counts(activity, users, "month").unionByName(signups)
    by_gender = both.select("source", "month", F.expr("stack(2, 0, female_count, 1, male_count) as (gender, activity_count)"))
    reports = [
        rows("volume", trends.monthly_volume(activity)),
        rows("cohort", trends.cohort_trend(activity, businesses)),
        rows("cohort_gender", trends.cohort_trend_by_gender(activity, businesses, users)),
        rows("gender", by_gender),
    ]
    table = reports[0]
    for other in reports[1:]:
        table = table.unionByName(other)
    return table.orderBy("report", "source", "country", "gender", "month")
