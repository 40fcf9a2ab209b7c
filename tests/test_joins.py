import pytest
from pyspark.sql import functions as F

from panelrisk.operators import joins
from tests.support import assert_same_rows, get_final_plan, largest_task_share


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key"
    return spark.range(0, 20_000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 2_000, 3).selectExpr("id AS key", "-id AS value")


@pytest.fixture
def no_lookup_is_small(monkeypatch, many_slices):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)


def test_small_lookup_join_avoids_shuffle(facts, lookup):
    assert "Exchange hashpartitioning" not in get_final_plan(
        joins.join_lookup(facts, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_hot_key_skew(facts, lookup, no_lookup_is_small, how):
    joined_df = joins.join_lookup(facts, lookup, ["key"], how)
    assert "SortMergeJoin" in get_final_plan(joined_df)
    assert_same_rows(joined_df, facts.join(lookup, "key", how).collect())
    assert largest_task_share(joined_df) < 0.2


def test_global_stats_are_attached_without_join(spark):
    df = spark.range(4)
    result_df = joins.join_group_stats(df, df.agg(F.sum("id").alias("total")))
    assert "Join" not in get_final_plan(result_df)
    assert {row.total for row in result_df.collect()} == {6}


def test_salted_join_matches_plain_join_without_skew(
    spark, facts, many_slices, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    left_df = facts.filter("id < 600")
    right_df = spark.range(400).selectExpr("if(id < 90, 0, id) AS key", "id AS other")
    joined_df = joins.salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    assert largest_task_share(joined_df) < 0.25
