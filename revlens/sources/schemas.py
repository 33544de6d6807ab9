"""Declared schemas of the raw extracts. Reading with them skips schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

REVIEWS = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
        StructField("useful", IntegerType()),
        StructField("funny", IntegerType()),
        StructField("cool", IntegerType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
    ]
)

TIPS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
        StructField("compliment_count", IntegerType()),
    ]
)

REVIEWERS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("member_since", StringType()),
        StructField("review_count", IntegerType()),
        StructField("fans", IntegerType()),
        StructField("average_stars", DoubleType()),
        StructField("elite", ArrayType(IntegerType())),
    ]
)

BUSINESSES = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()),
        StructField("review_count", IntegerType()),
        StructField("is_open", IntegerType()),
        StructField("categories", StringType()),
        StructField(
            "attributes",
            StructType(
                [
                    StructField("price_range", IntegerType()),
                    StructField("wifi", StringType()),
                    StructField("takes_reservations", BooleanType()),
                ]
            ),
        ),
    ]
)

GIVEN_NAMES = StructType(
    [
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("total", LongType()),
        StructField("year", IntegerType()),
    ]
)

# Headerless name files carry name, sex and total; the year is not part of the file.
NAME_FILE = StructType(
    [
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("total", LongType()),
    ]
)

STATE_REGIONS = StructType(
    [StructField("country", StringType()), StructField("state", StringType())]
)

VECTOR_LINES = StructType([StructField("line", StringType())])

BY_TABLE = {
    "reviews": REVIEWS,
    "tips": TIPS,
    "reviewers": REVIEWERS,
    "businesses": BUSINESSES,
    "given_names": GIVEN_NAMES,
    "state_regions": STATE_REGIONS,
    "vector_lines": VECTOR_LINES,
}
