"""Word-cloud term weights: the most frequent content terms of a text column.

Terms are lower-cased runs of a word character followed by word characters or apostrophes
(so one-character terms never occur); digit-only terms and stop words are dropped. Counting
is a grouped count with map-side combining, so very frequent terms never concentrate in one
task, and the per-group top-k uses a ranking window whose limit Spark applies inside each
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import text
from revlens.sources import storage

# The English stop-word list that ships with Spark ML (StopWordsRemover, "english"), in its
# own order: 181 words.
ENGLISH_STOP_WORDS = tuple(
    """i me my myself we our ours ourselves you your yours yourself yourselves he him his
himself she her hers herself it its itself they them their theirs themselves what which who
whom this that these those am is are was were be been being have has had having do does did
doing a an the and but if or because as until while of at by for with about against between
into through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some
such no nor not only own same so than too very s t can will just don should now i'll you'll
he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't
doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
how's let's ought that's there's what's when's where's who's why's would""".split()
)

TOP_K = 200


def content_terms(df: DataFrame, text_col: str, keys: Sequence[str], stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per term occurrence: ``keys`` plus ``term``, filters applied."""
    exploded = df.where(F.col(text_col).isNotNull()).select(
        *keys, F.explode(text.terms(text_col)).alias("term")
    )
    keep = ~text.is_digits("term")
    if stop_words:
        keep = keep & ~F.col("term").isin(list(stop_words))
    return exploded.where(keep)


def term_counts(df: DataFrame, text_col: str, keys: Sequence[str], stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Exact occurrence count of every content term per group."""
    return (
        content_terms(df, text_col, keys, stop_words)
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_terms(counts: DataFrame, keys: Sequence[str], k: int = TOP_K, count_col: str = "count") -> DataFrame:
    """Ranks 1..k per group by count descending, then term ascending, with weights.

    ``weight`` is the count over the group's rank-1 count.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col("term"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    top = F.max(count_col).over(Window.partitionBy(*keys))
    return ranked.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "term",
        count_col,
        (F.col(count_col) / top).cast("double").alias("weight"),
    )


def term_weights(df: DataFrame, text_col: str, keys: Sequence[str], k: int = TOP_K, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """The k most frequent content terms per group with their word-cloud weights."""
    return top_terms(term_counts(df, text_col, keys, stop_words), keys, k)


def log_odds_contrast(
    df: DataFrame, text_col: str, group_col: str, first, second, stop_words=ENGLISH_STOP_WORDS
) -> DataFrame:
    """Content terms scored by how much more typical they are of one group of texts than another.

    The log-odds ratio with an informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008),
    the prior being the two groups' combined counts: for a term with counts y1 and y2 in groups
    of n1 and n2 term occurrences, a = y1 + y2 and a0 = n1 + n2,

        log_odds = ln((y1 + a) / (n1 + a0 - y1 - a)) - ln((y2 + a) / (n2 + a0 - y2 - a))
        z_score  = log_odds / sqrt(1 / (y1 + a) + 1 / (y2 + a))

    Positive values lean to ``first``. Columns: term, first_count, second_count, log_odds,
    z_score; every term of either group is scored. Counts are combined map-side per term, and
    the two totals come from one aggregate row of the written counts.
    """
    g = F.col(group_col)
    # Written once (one row per term and group), so the texts are tokenized in one pass only.
    counts = storage.cut_lineage(term_counts(df.where(g.isin(first, second)), text_col, [group_col], stop_words))
    wide = counts.groupBy("term").agg(
        F.sum(F.when(g == F.lit(first), F.col("count")).otherwise(0)).alias("first_count"),
        F.sum(F.when(g == F.lit(second), F.col("count")).otherwise(0)).alias("second_count"),
    )
    totals = counts.agg(
        F.sum(F.when(g == F.lit(first), F.col("count")).otherwise(0)).alias("n1"),
        F.sum(F.when(g == F.lit(second), F.col("count")).otherwise(0)).alias("n2"),
    ).first()
    n1, n2 = float(totals["n1"] or 0), float(totals["n2"] or 0)
    y1 = F.col("first_count").cast("double")
    y2 = F.col("second_count").cast("double")
    a = y1 + y2
    a0 = F.lit(n1 + n2)
    delta = F.ln(F.try_divide(y1 + a, F.lit(n1) + a0 - y1 - a)) - F.ln(F.try_divide(y2 + a, F.lit(n2) + a0 - y2 - a))
    return wide.select(
        "term",
        "first_count",
        "second_count",
        delta.alias("log_odds"),
        (delta / F.sqrt(F.lit(1.0) / (y1 + a) + F.lit(1.0) / (y2 + a))).alias("z_score"),
    )
