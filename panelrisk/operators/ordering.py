"""Distributed row numbering, running totals and deduplication by latest version.

A window over a whole table or group runs in a single task. These operators range-partition the rows
into evenly sized slices, process each slice independently, and exchange only per-slice totals.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelrisk.functions.columns import ColumnOrName, alias_columns
from panelrisk.operators.joins import join_group_stats, join_lookup
from panelrisk.storage import materialize

SLICE_COLUMN = "slice_no"

# Large sorts use at least one task per this many rows, regardless of spark.sql.shuffle.partitions.
ROWS_PER_SORT = 1_000_000

# Number of hash buckets whose row counts are used to detect hot keys.
KEY_BUCKETS = 16_384


def assign_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the partition ID as ``slice_no``.

    The range bounds are sampled, so materialize the result before using it in two branches.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID so a per-slice window or groupBy isn't skewed by hash collisions."""
    num_partitions = int(
        sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sliced_df.repartitionById(num_partitions, SLICE_COLUMN)


def add_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>``.

    ``order_by`` must be unique within a group.
    """
    sliced_df = materialize(assign_range_slices(df, [*by, *order_by]))
    slice_key = struct(*by, SLICE_COLUMN).alias("cell")

    group_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*by, SLICE_COLUMN)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .select(
            slice_key,
            *(
                coalesce(F.sum(c).over(preceding_window), lit(0)).alias(f"carried_{c}")
                for c in sum_cols
            ),
            *(F.sum(c).over(full_window).alias(f"total_{c}") for c in sum_cols),
        )
    )

    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = (
        F.sum(c).over(running_window).alias(f"running_{c}") for c in sum_cols
    )
    return (
        join_lookup(
            repartition_by_slice(sliced_df).select("*", slice_key, *running_sums),
            offsets_df,
            ["cell"],
        )
        .withColumns(
            {f"running_{c}": expr(f"running_{c} + carried_{c}") for c in sum_cols}
        )
        .drop("cell", SLICE_COLUMN, *(f"carried_{c}" for c in sum_cols))
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName] = (), name: str = "row_index"
) -> DataFrame:
    """Add a consecutive zero-based index, using the current row order if ``order_by`` is empty."""
    if order_by:
        row_count = df.count()
        partition_args = (
            [_get_sort_partition_count(df, row_count)]
            if row_count > ROWS_PER_SORT
            else []
        )
        df = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
            *order_by
        )
    return add_row_index_by_block(df, spark_partition_id(), name)


def add_row_index_by_block(
    df: DataFrame,
    block: Column,
    name: str,
    groups: Mapping[str, Column] | None = None,
    group_index_name: str = "group_index",
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a consecutive zero-based index across blocks, in ascending block order.

    A block is a partition or a file split: rows that one task reads consecutively. The block lookup
    table is therefore no larger than Spark's own task list.

    ``groups`` defines extra columns derived from the ``block`` column, computed once per block.
    They are the leading sort keys, and ``group_index_name`` names a zero-based per-group index.
    The rows are materialized once, with ``materialize_fn`` if given and ``materialize`` otherwise.
    """
    groups = dict(groups or {})
    position_cols = {
        "block_task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    positioned_df = (materialize_fn or materialize)(
        df.withColumns({"block": block, **position_cols})
    )
    windows = {name: Window.orderBy(*groups, "block")}
    if groups:
        windows[group_index_name] = Window.partitionBy(*groups).orderBy("block")

    start = col("block_start")
    row_count = col("block_rows")
    offsets = {
        f"{n}_shift": F.sum(row_count).over(w) - row_count - start
        for n, w in windows.items()
    }
    blocks_df = (
        positioned_df.groupBy("block_task", "block")
        .agg(F.min("position").alias("block_start"), count("*").alias("block_rows"))
        .withColumns(groups)
        .select("block_task", start, row_count, *groups, *alias_columns(**offsets))
    )
    # A task has few blocks, so match on partition ID and position to avoid rereading long names.
    return (
        join_lookup(positioned_df, blocks_df, ["block_task"])
        .filter((col("position") >= start) & (col("position") < start + row_count))
        .select(*((col("position") + col(f"{n}_shift")).alias(n) for n in windows), "*")
        .drop("block", "block_start", "block_rows", *position_cols, *offsets)
    )


def add_index_within_group(
    df: DataFrame, index_col: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based index per group. ``index_col`` must be consecutive within each group."""
    offsets_df = df.groupBy(*by).agg(F.min(index_col).alias(name))
    return join_group_stats(df, offsets_df, by).withColumn(
        name, col(index_col) - col(name)
    )


def take_first_rows(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``n`` rows with ``row_index``. Unlike ``limit``, this stays distributed."""
    return add_row_index(df, order_by).filter(col("row_index") < n)


def latest_rows(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version``. Counts rows eagerly.

    Comparing whole rows forces each task to sort its input, so large tables are repartitioned by
    key into bounded partitions. Hot keys are first pre-aggregated across many tasks.
    """
    value_cols = [name for name in df.columns if name not in (*key, *version)]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        latest_df = input_df.groupBy(*key).agg(
            F.max(struct(*version, *value_cols)).alias("latest")
        )
        return latest_df.select(*key, "latest.*").select(*input_df.columns)

    bucket = pmod(xxhash64(*key), lit(KEY_BUCKETS))
    hot_buckets_expr = collect_list(when(col("count") > ROWS_PER_SORT, col("bucket")))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    ((row_count, hot_buckets),) = bucket_counts.agg(
        F.sum("count"), hot_buckets_expr
    ).collect()
    if (row_count or 0) <= ROWS_PER_SORT:
        return deduplicate(df)

    num_partitions = _get_sort_partition_count(df, row_count)
    if hot_buckets:
        is_hot = bucket.isin(hot_buckets)
        hot_df = deduplicate(
            df.filter(is_hot).repartition(num_partitions, *key, *version)
        )
        df = df.filter(~is_hot).unionByName(hot_df)
    return deduplicate(df.repartition(num_partitions, *key))


def _get_sort_partition_count(df: DataFrame, row_count: int) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_SORT))
