import random
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, desc, spark_partition_id

from panelrisk.frames import run_concurrently, create_local_df
from panelrisk.operators import ordering
from tests.support import assert_same_rows, largest_task_share


def test_running_totals_span_partitions_within_each_group(spark, many_slices):
    rng = random.Random(1)
    sizes = {"hot": 2_000, "cold": 30, None: 300, "single": 1}
    amounts = {
        group: [rng.randrange(-3, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, -idx, amount)
        for group in sizes
        for idx, amount in enumerate(amounts[group])
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "g string, at int, amount long"
    )
    assert_same_rows(
        ordering.add_running_totals(df, ["amount"], [desc("at")], by=["g"]).drop(
            "amount"
        ),
        [
            (group, -idx, running_total, sum(values))
            for group, values in amounts.items()
            for idx, running_total in enumerate(accumulate(values))
        ],
    )


def test_single_group_of_close_values_is_partitioned_evenly(spark, many_slices):
    scores_df = spark.range(40_000).select((0.5 + col("id") * 1e-15).alias("score"))
    partitioned_df = ordering.repartition_by_slice(
        ordering.assign_range_slices(scores_df, ["score"])
    )
    sizes = [
        row["count"]
        for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 8_000


def test_row_index_is_contiguous(spark, many_slices):
    sparse_df = spark.range(0, 3_000, numPartitions=9).filter(
        "id % 7 = 0 AND id NOT BETWEEN 500 AND 2000"
    )
    ids = sorted((row.id for row in sparse_df.collect()), reverse=True)
    assert_same_rows(ordering.add_row_index(sparse_df, [desc("id")]), enumerate(ids))
    unsorted_rows = ordering.add_row_index(sparse_df).collect()
    assert sorted(row.row_index for row in unsorted_rows) == list(range(len(ids)))
    assert ordering.add_row_index(sparse_df.filter("id < 0")).collect() == []


def test_sort_parallelism_scales_with_row_count(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 300, raising=False)
    captured_dfs = []
    materialize = ordering.materialize
    monkeypatch.setattr(
        ordering, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    indexed_df = ordering.add_row_index(spark.range(3_000), [desc("id")])
    assert_same_rows(indexed_df, enumerate(reversed(range(3_000))))
    assert max(Counter(row.block for row in captured_dfs[0].collect()).values()) < 600


def test_take_first_rows_respects_sort_order(spark, many_slices):
    first_rows_df = ordering.take_first_rows(spark.range(1_000), 3, [desc("id")])
    assert_same_rows(first_rows_df, [(0, 999), (1, 998), (2, 997)])


def test_latest_rows_keeps_entire_record_including_nulls(spark):
    rows = [
        ("k", "a", 9, 1.0),
        ("k", "b", 1, 2.0),
        ("k", "b", 2, None),
        ("other", "B", 1, 3.0),
    ]
    versions_df = create_local_df(
        spark, rows, "key string, file string, line int, mx double"
    )
    assert_same_rows(
        ordering.latest_rows(versions_df, ["key"], ["file", "line"]), rows[2:]
    )


def test_deduplication_parallelism_scales_with_row_count(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 300, raising=False)
    versions_df = spark.range(3_000).selectExpr(
        "if(id < 2000, id div 2, NULL) AS key", "id AS line", "string(id) AS text"
    )
    latest_df = ordering.latest_rows(versions_df, ["key"], ["line"])
    expected = [(line // 2, line, str(line)) for line in range(1, 2_000, 2)]
    assert_same_rows(latest_df, [*expected, (None, 2_999, "2999")])
    assert largest_task_share(latest_df) < 0.2


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        actions = [lambda: sc.getLocalProperty("owner"), spark.range(3).count]
        assert run_concurrently(spark, actions) == ["test", 3]
    finally:
        sc.setLocalProperty("owner", None)
