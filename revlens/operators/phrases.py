"""Phrase detection over tokenised documents (Mikolov et al. 2013, arXiv:1310.4546).

A pair ``a b`` of adjacent words scores ``(n_ab - min_count) / (n_a * n_b) * V``, where V is
the number of distinct words plus the number of distinct adjacent pairs. Pairs scoring above
the threshold are phrases. Merging rewrites each document left to right, joining a phrase's
two tokens with ``_`` and never overlapping merges: the earlier pair wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import broadcast_if_small
from revlens.sources.storage import cut_lineage

MIN_COUNT = 5
THRESHOLD = 10.0
# Phrase sets larger than this are joined by shuffle rather than shipped to every task.
PHRASE_BROADCAST_MAX_ROWS = 2_000_000


def adjacent_pairs(docs: DataFrame, id_col: str = "review_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per adjacent pair occurrence: id, pos (0-based position of a), word_a, word_b."""
    exploded = docs.select(id_col, tokens_col, F.posexplode(tokens_col).alias("pos", "word_a"))
    return exploded.select(
        id_col,
        "pos",
        "word_a",
        F.try_element_at(F.col(tokens_col), F.col("pos") + 2).alias("word_b"),
    ).where(F.col("word_b").isNotNull())


def pair_score(pairs: Column, min_count: int, first: Column, second: Column, vocabulary: float) -> Column:
    """How much oftener two words meet than their own counts suggest, in double precision."""
    return (pairs - min_count).cast("double") / (first.cast("double") * second.cast("double")) * vocabulary


def phrase_scores(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
    tokens_col: str = "tokens",
) -> DataFrame:
    """Score every adjacent pair seen at least ``min_count`` times.

    Columns: word_a, word_b, pair_count, count_a, count_b, score, is_phrase.
    """
    words = (
        docs.select(F.explode(tokens_col).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        adjacent_pairs(docs.select(F.lit(0).alias("_id"), tokens_col), "_id", tokens_col)
        .groupBy("word_a", "word_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )
    # Both tables are needed twice (for V and for the scores), so they are materialised once
    # in the shared checkpoint folder. V is a single number and enters the plan as a literal.
    words = cut_lineage(words)
    pairs = cut_lineage(pairs)
    vocab_size = words.count() + pairs.count()
    frequent = pairs.where(F.col("pair_count") >= min_count)
    a = words.select(F.col("word").alias("word_a"), F.col("n").alias("count_a"))
    b = words.select(F.col("word").alias("word_b"), F.col("n").alias("count_b"))
    scored = frequent.join(a, "word_a").join(b, "word_b")
    score = pair_score(F.col("pair_count"), min_count, F.col("count_a"), F.col("count_b"), float(vocab_size))
    return scored.select(
        "word_a",
        "word_b",
        "pair_count",
        "count_a",
        "count_b",
        score.alias("score"),
        (score > F.lit(threshold)).alias("is_phrase"),
    )


def merge_phrases(
    docs: DataFrame,
    scores: DataFrame,
    id_col: str = "review_id",
    tokens_col: str = "tokens",
) -> DataFrame:
    """Rewrite each document's tokens with its phrases joined by ``_``.

    Positions that start a phrase are found by a join of the adjacent pairs with the phrase
    set. The greedy left-to-right choice among overlapping candidates is then made in linear
    time: in a run of consecutive candidate starts, every other one (the first, third, ...)
    is taken, which is what replacing each leftmost ``11`` by ``S0`` in a 0/1 string does. Every
    step takes time in proportion to the document's length.
    """
    phrases = broadcast_if_small(
        scores.where("is_phrase").select("word_a", "word_b"), PHRASE_BROADCAST_MAX_ROWS
    )
    starts = (
        adjacent_pairs(docs, id_col, tokens_col)
        .join(phrases, ["word_a", "word_b"], "left_semi")
        .groupBy(id_col)
        .agg(F.collect_list("pos").alias("_starts"))
    )
    ordered = docs.join(starts, id_col, "left").withColumn("_starts", F.sort_array("_starts"))

    def mark(at: Column, i: Column) -> Column:
        """A start, after the 0s of the places since the start before it."""
        before = F.coalesce(F.get("_starts", i - 1), F.lit(-1))
        return F.concat(F.repeat(F.lit("0"), at - before - 1), F.lit("1"))

    # Materialised once per row: expressions inside a lambda are evaluated per element.
    chosen = F.regexp_replace(F.array_join(F.transform("_starts", mark), ""), "11", "S0")
    marked = ordered.withColumn("_chosen", F.split(chosen, ""))

    def pick(word: Column, i: Column) -> Column:
        here, before = (F.coalesce(F.get("_chosen", at), F.lit("0")) for at in (i, i - 1))
        joined = F.concat(word, F.lit("_"), F.get(tokens_col, i + 1))
        return F.when(here != "0", joined).when(before == "0", word)

    merged = F.filter(F.transform(tokens_col, pick), lambda word: word.isNotNull())
    merged = F.when(F.col("_starts").isNull(), F.col(tokens_col)).otherwise(merged)
    return marked.select(id_col, merged.alias(tokens_col))
