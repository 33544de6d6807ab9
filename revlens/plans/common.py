"""Shared wiring for jobs: the raw tables of a delivery folder and their prepared forms.

Also holds the DuckDB SQL fragments that state, independently of Spark, what the column
expressions compute; the jobs' equivalent SQL is built from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import prepare, trends
from revlens.sources.readers import Delivery, RawTables


class Inputs:
    """Raw tables of one delivery and the prepared tables derived from them, built lazily.

    ``data_dir`` is a folder of Parquet tables, or a ``Delivery`` that says where and what they are.
    """

    def __init__(self, spark: SparkSession, data_dir: str | Delivery):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)

    @cached_property
    def lexicon(self) -> DataFrame:
        return prepare.name_lexicon(self.raw.given_names)

    @cached_property
    def users(self) -> DataFrame:
        return prepare.prepare_users(self.raw.reviewers, self.lexicon)

    @cached_property
    def businesses(self) -> DataFrame:
        return prepare.prepare_businesses(self.raw.businesses, self.raw.state_regions)

    @cached_property
    def activity(self) -> DataFrame:
        return trends.activity(self.raw.reviews, self.raw.tips)

    @cached_property
    def delivered_activity(self) -> DataFrame:
        """Activity with re-delivered reviews left in, for sets of users."""
        return trends.activity(self.raw.reviews, self.raw.tips, unique=False)


# --- DuckDB expressions of the column rules (used by the equivalent SQL of the jobs) -------

WS = r"\t-\r\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TOKEN_RE = "[^" + WS + "]+"
WORD_RE = "[^" + WS + r"!-/:-@\[-`{-~" + "]+"


def sql_valid_day(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def sql_word_count(x: str) -> str:
    return f"CAST(len(regexp_extract_all({x}, '{TOKEN_RE}')) AS INTEGER)"


def sql_normalize(x: str) -> str:
    return f"array_to_string(regexp_extract_all(lower({x}), '{WORD_RE}'), ' ')"


def sql_name_key(x: str) -> str:
    toks = f"regexp_extract_all(replace(lower({x}), '.', ' '), '{TOKEN_RE}')"
    return (
        f"coalesce(list_reduce(list_prepend('', {toks}), "
        f"lambda acc, t: CASE WHEN length(t) > length(acc) THEN t ELSE acc END), '')"
    )


def sql_whole_stars(x: str) -> str:
    return f"(CASE WHEN {x} >= 1 AND {x} <= 5 AND {x} = floor({x}) THEN CAST({x} AS INTEGER) END)"


def sql_unit_hash(seed: int, purpose: str, key: str) -> str:
    return (
        f"(CAST(('0x' || substr(md5('{seed}:{purpose}:' || {key}), 1, 8)) AS BIGINT) "
        f"/ 4294967296.0)"
    )


# Common table expressions over the raw views.
SQL_LEXICON = """
lexicon AS (
  SELECT lower(name) AS name,
         CAST(sum(CASE WHEN sex = 'F' THEN total ELSE 0 END) AS BIGINT) AS f_count,
         CAST(sum(CASE WHEN sex = 'M' THEN total ELSE 0 END) AS BIGINT) AS m_count
  FROM given_names GROUP BY lower(name)
)"""

SQL_USERS = (
    SQL_LEXICON
    + f""",
users_keyed AS (
  SELECT user_id, name, {sql_name_key('name')} AS name_key,
         {sql_valid_day('member_since')} AS signup_day
  FROM reviewers
),
users AS (
  SELECT u.user_id, u.name, u.name_key,
         CAST(CASE WHEN l.name IS NULL THEN 2 WHEN l.m_count > l.f_count THEN 1 ELSE 0 END AS INTEGER) AS gender,
         u.signup_day, last_day(u.signup_day) AS signup_month
  FROM users_keyed u LEFT JOIN lexicon l ON u.name_key = l.name
)"""
)

SQL_BUSINESSES = """
regions AS (SELECT DISTINCT country, state FROM state_regions),
biz AS (
  SELECT b.business_id, b.state, r.country
  FROM businesses b LEFT JOIN regions r ON b.state = r.state
)"""

SQL_ACTIVITY = f"""
uniq_reviews AS (
  SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
         any_value(date) AS date
  FROM reviews GROUP BY review_id
),
activity AS (
  SELECT 'reviews' AS source, review_id, user_id, business_id,
         {sql_valid_day('date')} AS day, last_day({sql_valid_day('date')}) AS month
  FROM uniq_reviews
  UNION ALL
  SELECT 'tips' AS source, CAST(NULL AS VARCHAR) AS review_id, user_id, business_id,
         {sql_valid_day('date')} AS day, last_day({sql_valid_day('date')}) AS month
  FROM tips
)"""

SQL_COHORT = f"""
{SQL_BUSINESSES.strip()},
{SQL_ACTIVITY.strip()},
cohort AS (
  SELECT DISTINCT b.country, a.source, a.user_id
  FROM activity a JOIN biz b ON a.business_id = b.business_id
  WHERE a.month IS NOT NULL AND b.country IS NOT NULL
),
cohort_rows AS (
  SELECT c.country, a.source, a.user_id, a.month
  FROM activity a JOIN cohort c ON a.source = c.source AND a.user_id = c.user_id
  WHERE a.month IS NOT NULL
)"""
