"""Erasure of users: the corpus equals one that never knew them, and no file keeps their rows."""

import pytest
from fixture_tables import write
from pyspark.sql import functions as F

from revlens.operators import corpus as corpus_ops
from revlens.plans.common import Inputs
from revlens.plans.erasure import ErasableTables
from revlens.sources.parted import PartedTable


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_another_review_takes_over_a_text(spark, tmp_path):
    tables = ErasableTables(spark, write(spark, str(tmp_path / "delivery")))
    before = _rows(tables.corpus())
    assert ("r1", "great food", 0, 5) in before
    tables.erase(spark.createDataFrame([("u1",), (None,), ("nobody",), ("u1",)], "user_id string"))
    # r2 has the same text as r1; all else stays.
    assert _rows(tables.corpus()) == sorted([r for r in before if r[0] != "r1"] + [("r2", "great food", 1, 4)], key=repr)
    tables.erase(spark.createDataFrame([("u2",)], "user_id string"))
    assert _rows(tables.corpus()) == [r for r in before if r[0] != "r1"]


def test_erased_users_leave_no_trace(spark, sf001):
    inputs = Inputs(spark, sf001)
    asked = inputs.raw.reviewers.where(F.xxhash64("user_id") % 3 == 0).select("user_id")
    tables = ErasableTables(spark, sf001)
    stored = {name: table.read().count() for name, table in vars(tables).items()}
    for _ in range(2):  # the second time changes nothing
        tables.erase(asked)
        left = inputs.raw.reviews.join(asked, "user_id", "left_anti")
        expected = corpus_ops.labelled_corpus(left, inputs.users.join(asked, "user_id", "left_anti"), inputs.businesses)
        assert _rows(tables.corpus()) == _rows(expected)
    theirs = inputs.raw.reviews.join(asked, "user_id", "left_semi").select("review_id").distinct()
    for name, table in vars(tables).items():
        # All files below the table's folder, whether the table still uses them or not.
        files = spark.read.option("recursiveFileLookup", "true").parquet(table.path)
        key, gone = ("user_id", asked) if "user_id" in files.columns else ("review_id", theirs)
        assert files.join(gone, key, "left_semi").isEmpty()
        assert files.count() == table.read().count() < stored[name]
    assert tables.tips.read().count() == inputs.raw.tips.join(asked, "user_id", "left_anti").count()


@pytest.mark.parametrize("parts", [1, 5])
def test_parted_table_can_lose_all_rows(spark, parts):
    rows = spark.range(20).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("v"))
    table = PartedTable(rows, "k", "parted", parts)
    table.change(spark.range(3, 4), lambda kept: kept.where("k is null or k != 3"))
    assert table.read().count() == 19 and table.read(spark.range(5, 6)).where("k = 5").count() == 1
    table.change(rows.select("k"), lambda kept: kept.limit(0))
    assert table.read().isEmpty() and table.read().columns == ["k", "v"]
    table.change(rows.select("k"), lambda kept: kept)
    table.drop()


def test_long_rows_stay_in_place_while_few_keys_go(spark, monkeypatch):
    plans, write_rows = [], PartedTable._write

    def noted(table, rows, *moved):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write_rows(table, rows, *moved)

    asked = spark.createDataFrame([(3,), (4,)], "k long")
    table = PartedTable(spark.range(20).select(F.col("id").alias("k"), F.lit("x").alias("text")), "k", "parted")
    monkeypatch.setattr(PartedTable, "_write", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were many
    try:
        table.merge(asked)
        table.merge(asked.select((F.col("k") + 1).alias("k"), F.lit("y").alias("new")), lambda rows: rows.withColumn("text", F.coalesce("new", "text")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
    assert _rows(table.read()) == sorted([(k, "y" if k == 5 else "x") for k in range(20) if k not in (3, 4)], key=repr)
