"""Reproducible samples and train / validation / test splits of a labelled corpus.

Membership is decided by ``unit_hash(seed, purpose, review_id)``, never by partitioning or
row order, so results are stable across cluster sizes and re-runs. Selections of an exact size
(balanced samples, stratified splits, split caps) need the row at a certain place in the order of
these hashes. A histogram of the hashes tells which narrow bucket holds it; only that bucket is
ranked, and the row found there is the border that all rows are compared with where they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.hashing import unit_hash

SEED = 7
CLASSES = (1, 2, 3, 4, 5)
VALIDATION_SPLIT = 0.2
DEFAULT_TARGET = 130_000
BUCKETS = 1 << 16  # of the histogram of hashes
DEFAULT_CAPS = {"train": 100_000, "validation": 20_000, "test": 10_000}


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("stars").isin(*CLASSES))


def corpus_size(corpus: DataFrame) -> DataFrame:
    """corpus_rows (all rows) and labelled_rows (stars 1 to 5), 0 for an empty corpus."""
    return corpus.agg(
        F.count(F.lit(1)).alias("corpus_rows"),
        F.count_if(F.col("stars").isin(*CLASSES)).alias("labelled_rows"),
    )


def proportional_sample(corpus: DataFrame, target: int = DEFAULT_TARGET, seed: int = SEED) -> DataFrame:
    """Rows with stars 1 to 5 kept when u('sample', review_id) < min(1, target / corpus_rows)."""
    rows = corpus.count()
    fraction = 1.0 if rows == 0 else min(1.0, target / rows)
    u = unit_hash(seed, "sample", F.col("review_id"))
    return labelled(corpus).where(u < F.lit(fraction))


def _place(seed: int, purpose: str) -> Column:
    """A row's place in the order of its hashes; equal hashes go by review_id."""
    return F.struct(unit_hash(seed, purpose, F.col("review_id")).alias("u"), F.col("review_id").alias("id"))


def borders(
    rows: DataFrame, group: str, place: Column, cuts: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """For each group, the last place among its first n rows, for several n.

    ``cuts`` gives each n as a function of the group's size, under the name of its column; the
    place is null where n is 0. ``group`` takes few values; null is none of them.
    """
    bucket = F.floor(F.col("place.u") * BUCKETS).alias("bucket")
    places = rows.where(F.col(group).isNotNull()).select(group, place.alias("place")).select("*", bucket)
    of_group = Window.partitionBy(group)  # one row per bucket
    sizes = places.groupBy(group, "bucket").agg(F.count("*").alias("rows"))
    sizes = sizes.withColumns(
        {"before": F.sum("rows").over(of_group.orderBy("bucket")) - F.col("rows"), "size": F.sum("rows").over(of_group)}
    )
    wanted = [F.struct(F.lit(name).alias("cut"), n(F.col("size")).cast("long").alias("n")) for name, n in cuts.items()]
    at = sizes.select("*", F.inline(F.array(*wanted))).where("before < n and n <= before + rows")
    # One bucket for each group and cut, so the lookup has a row for each of them.
    inside = places.join(F.broadcast(at.select(group, "bucket", "cut", (F.col("n") - F.col("before")).alias("nth"))), [group, "bucket"])
    nth = F.row_number().over(Window.partitionBy(group, "cut").orderBy("place"))
    found = inside.withColumn("_nth", nth).where("_nth = nth")
    return found.groupBy(group).agg(*[F.max(F.when(F.col("cut") == name, F.col("place"))).alias(name) for name in cuts])


def first_rows(rows: DataFrame, group: str, place: Column, n: Callable[[Column], Column]) -> DataFrame:
    """The first ``n`` rows of each group by ``place``; ``n`` is a function of the group's size."""
    last = F.broadcast(borders(rows, group, place, {"_last": n}))
    return rows.join(last, group).where(place <= F.col("_last")).select(rows.columns)


def balanced_sample(corpus: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Up to ``n`` rows of each stars value 1 to 5, the first by u('balance', review_id)."""
    return first_rows(labelled(corpus), "stars", _place(seed, "balance"), lambda size: F.least(size, F.lit(n)))


def stratified_split(
    sample: DataFrame,
    seed: int = SEED,
    caps: dict[str, int] | None = None,
    validation_split: float = VALIDATION_SPLIT,
) -> DataFrame:
    """Assign each sample row to train, validation or test, stratified by stars, then cap.

    Per class of n rows ordered by u('split', review_id), then review_id: the first
    floor(validation_split n) are validation; of the remaining m rows the last
    floor(validation_split / 2 m) are test; the rest are train. Then each split keeps at most its
    cap rows, the smallest u('cap', ...). Rows with a null are left out.
    """
    caps = dict(DEFAULT_CAPS if caps is None else caps)
    rows = sample.dropna()
    # Whole numerators and denominators keep the floors exact.
    val_share = Fraction(str(validation_split))
    test_share = val_share / 2

    def validation(size: Column) -> Column:
        return F.floor(size * val_share.numerator / val_share.denominator)

    def not_test(size: Column) -> Column:
        return size - F.floor((size - validation(size)) * test_share.numerator / test_share.denominator)

    place = _place(seed, "split")
    ends = F.broadcast(borders(rows, "stars", place, {"_validation": validation, "_not_test": not_test}))
    split = F.when(place <= F.col("_validation"), "validation").when(place <= F.col("_not_test"), "train").otherwise("test")
    assigned = rows.join(ends, "stars").select(*rows.columns, split.alias("split"))
    if not caps:
        return assigned
    cap = F.coalesce(*[F.when(F.col("split") == name, F.lit(most)) for name, most in caps.items()])
    last = borders(assigned, "split", _place(seed, "cap"), {name: partial(F.least, F.lit(most)) for name, most in caps.items()})
    last = last.select("split", F.coalesce(*[F.when(F.col("split") == name, F.col(name)) for name in caps]).alias("_last"))
    kept = (_place(seed, "cap") <= F.col("_last")) | cap.isNull()
    return assigned.join(F.broadcast(last), "split", "left").where(kept).select(assigned.columns)


def hash_threshold_split(corpus: DataFrame, seed: int = SEED) -> DataFrame:
    """validation when u('split') < 0.2, test when below 0.28, else train; stars 1 to 5 only.

    Needs no shuffle and no ranking, and adding rows never moves existing ones.
    """
    u = unit_hash(seed, "split", F.col("review_id"))
    split = (
        F.when(u < 0.2, F.lit("validation")).when(u < 0.28, F.lit("test")).otherwise(F.lit("train"))
    )
    return labelled(corpus).select("review_id", "stars", split.alias("split"))
