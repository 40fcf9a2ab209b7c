"""Exact isotonic regression of labels on scores, using the pool adjacent violators algorithm.

Adjacent scores whose positive rate does not increase always end up in the same step, regardless of
the surrounding data. Each partition of a group is therefore pooled independently first, and only
the resulting steps are shuffled and merged: n rows give at most about n ** (2 / 3) distinct
fractions, and in practice far fewer.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from panelrisk.operators.roc import count_labels_by_score
from panelrisk.session import ship_package


def fit_isotonic_calibration(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares, non-decreasing step function from score to probability per group.

    Returns one row per step with its ``step_no``, score range, row counts and ``calibrated``, the
    fraction of its rows with label 1. Group keys must not be null.
    """
    ship_package(scored_df.sparkSession)
    score_counts = count_labels_by_score(scored_df, by).selectExpr(
        *by,
        "score AS min_score",
        "score AS max_score",
        "ones + zeros AS row_count",
        "ones AS label_one_rows",
    )

    def pool_within_partitions(steps: DataFrame) -> DataFrame:
        sorted_steps = steps.sortWithinPartitions(*by, "min_score")
        return sorted_steps.mapInArrow(
            partial(_pool_partition, by=by), score_counts.schema
        )

    partial_steps = pool_within_partitions(
        score_counts.repartitionByRange(*by, "min_score")
    )
    steps = pool_within_partitions(
        partial_steps.repartition(*by) if by else partial_steps.repartition(1)
    )
    step_no = row_number().over(Window.partitionBy(*by).orderBy("min_score")) - 1
    return steps.select(
        *by,
        step_no.alias("step_no"),
        *score_counts.columns[len(by) :],
        expr("label_one_rows / row_count AS calibrated"),
    )


def _pool_partition(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pool sorted steps, buffering only the last group since it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        steps = _pool_adjacent_violators(pa.concat_batches([*pending, batch]), by)
        last_group_start = np.flatnonzero(_is_group_start(steps, by))[-1]
        yield steps.slice(0, last_group_start)
        pending = [steps.slice(last_group_start)]
    yield from pending


def _pool_adjacent_violators(
    steps: pa.RecordBatch, by: Sequence[str]
) -> pa.RecordBatch:
    counts = steps["row_count"].to_numpy()
    positives = steps["label_one_rows"].to_numpy()
    if counts.sum() >= 2**31:
        # Fractions are compared by cross-multiplication, so use Python ints to avoid overflow.
        counts = counts.astype(object)
        positives = positives.astype(object)

    start_idx, is_group_start = np.arange(len(counts)), _is_group_start(steps, by)
    while True:
        is_increasing = np.append(
            True, positives[1:] * counts[:-1] > positives[:-1] * counts[1:]
        )
        boundaries = np.flatnonzero(is_increasing | is_group_start[start_idx])
        if len(boundaries) == len(start_idx):
            break
        start_idx, counts, positives = (
            start_idx[boundaries],
            np.add.reduceat(counts, boundaries),
            np.add.reduceat(positives, boundaries),
        )

    end_idx = np.append(start_idx[1:], steps.num_rows) - 1
    key_columns = (steps[name].take(start_idx) for name in (*by, "min_score"))
    columns = [*key_columns, steps["max_score"].take(end_idx), counts, positives]
    return pa.record_batch(columns, schema=steps.schema)


def _is_group_start(steps: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    is_start = np.arange(steps.num_rows) == 0
    for name in by:
        keys = steps[name].to_numpy(zero_copy_only=False)
        is_start[1:] |= keys[1:] != keys[:-1]
    return is_start
