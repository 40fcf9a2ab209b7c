import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from panelrisk.operators.classes import (
    count_classes,
    index_label,
    compute_minority_fraction,
)
from panelrisk.operators.sampling import assign_folds, rebalance, train_test_split
from panelrisk.plans import preparation
from tests.support import assert_same_rows, get_final_plan, run_sql


def make_class_labels_df(spark, num_negative: int, num_positive: int):
    return spark.range(num_negative + num_positive).select(
        col("id").alias("row_id"),
        (col("id") >= num_negative).cast("int").alias("mortality_class"),
    )


@pytest.mark.parametrize(
    ("falls", "rises", "label_zero_class", "share"),
    [(800, 200, 0, 0.2), (200, 800, 1, 0.2), (500, 500, 0, 0.5), (0, 9, 1, 0.0)],
)
def test_majority_class_gets_label_zero(spark, falls, rises, label_zero_class, share):
    labelled_df = index_label(make_class_labels_df(spark, falls, rises))
    assert all(
        row.label == (row.mortality_class != label_zero_class)
        for row in labelled_df.collect()
    )
    assert compute_minority_fraction(labelled_df).first().share == share


@pytest.mark.parametrize(("rate", "expected"), [("share", 16_000), ("parity", 20_000)])
def test_majority_class_is_downsampled_at_configured_rate(spark, rate, expected):
    counts = count_classes(
        rebalance(index_label(make_class_labels_df(spark, 80_000, 20_000)), rate=rate)
    ).first()
    assert counts.label_one_rows == 20_000
    assert abs(counts.label_zero_rows - expected) < 4 * math.sqrt(expected)


def test_sampling_is_independent_of_order_and_partitioning_and_avoids_shuffle(spark):
    def prepare_training_data(input_df):
        train_df, _ = train_test_split(index_label(input_df))
        return assign_folds(rebalance(train_df), ["row_id"])

    df = make_class_labels_df(spark, 700, 300)
    assert "Exchange" not in get_final_plan(prepare_training_data(df))
    repartitioned_df = df.repartition(5).sortWithinPartitions(desc("row_id"))
    assert_same_rows(
        prepare_training_data(repartitioned_df), prepare_training_data(df).collect()
    )


def test_split_is_complete_disjoint_and_holds_out_20_percent_per_class(
    spark, sample_dir
):
    split_rows = preparation.train_test_split(spark, sample_dir).collect()
    all_ids = run_sql(sample_dir, "SELECT row_id FROM training_rows").fetchall()
    assert_same_rows(((row.row_id,) for row in split_rows), all_ids)
    counts_by_group = defaultdict(Counter)
    for row in split_rows:
        counts_by_group[row.cause_name, row.mortality_class][row.side] += 1
    for counts in counts_by_group.values():
        assert set(counts) == {"train", "test"}
        assert abs(counts["test"] - 0.2 * counts.total()) <= 2 * math.sqrt(
            counts.total()
        )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_each_cause_is_rebalanced_independently(spark, request, data):
    data_dir = request.getfixturevalue(data)
    copies_by_id = defaultdict(list)
    for row in preparation.rebalance_by_share(spark, data_dir).collect():
        copies_by_id[row.row_id].append((row.copy_no, row.label))

    ids_by_class_sql = """
        SELECT coalesce(list(row_id) FILTER (mortality_class = 0), []),
               coalesce(list(row_id) FILTER (mortality_class = 1), [])
        FROM training_rows GROUP BY cause_name"""
    for neg_ids, pos_ids in run_sql(data_dir, ids_by_class_sql).fetchall():
        majority, minority = (
            (pos_ids, neg_ids) if len(pos_ids) > len(neg_ids) else (neg_ids, pos_ids)
        )
        assert all(copies_by_id[row_id] == [(1, 1)] for row_id in minority)
        sampled = [
            sorted(copies_by_id[row_id]) for row_id in majority if copies_by_id[row_id]
        ]
        assert all(row == [(i + 1, 0) for i in range(len(row))] for row in sampled)
        rate = len(minority) / (len(minority) + len(majority))
        for actual, fraction in (
            (sum(map(len, sampled)), rate),
            (len(sampled), 1 - math.exp(-rate)),
        ):
            expected = len(majority) * fraction
            assert abs(actual - expected) <= 4 * math.sqrt(expected)


def test_folds_group_by_county_year_and_distribute_null_keys(
    spark, odd_dir, odd_tables
):
    rows = preparation.fold_assignment(spark, odd_dir).collect()
    assert len(rows) == len(odd_tables["training_rows"])
    groups = {(row.key_id or row.row_id, row.fold_no) for row in rows}
    assert len(groups) == len({group_key for group_key, _ in groups}) < len(rows)
    fold_sizes = Counter(fold for _, fold in groups)
    assert sorted(fold_sizes) == list(range(10))
    assert all(
        abs(size - len(groups) / 10) <= 1.5 * math.sqrt(len(groups))
        for size in fold_sizes.values()
    )
    assert len({row.fold_no for row in rows if row.key_id is None}) > 3
