"""Partitioning of labelled rows by cause, to fit one model per cause."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from panelrisk.frames import run_concurrently, union_by_name
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.study import (
    NO_CV_SETTINGS,
    ClassStats,
    StudyFit,
    fit_study,
    compute_class_stats,
)
from panelrisk.storage import materialize

# Minimum rows per class for a cause to be included in the study.
MIN_CLASS_ROWS = 10

# Models are fitted per cause. A higher cardinality suggests the column does not hold cause names.
MAX_CAUSES = 10_000


def count_classes_by_cause(
    df: DataFrame, min_class_rows: int = 1
) -> dict[str, ClassStats]:
    """Return class counts by cause name, for causes with at least ``min_class_rows`` per class."""
    has_enough_rows = (
        expr("least(rise_count, row_count - rise_count)") >= min_class_rows
    )
    stats_df = (
        compute_class_stats(df, by=["cause_name"])
        .filter(has_enough_rows)
        .orderBy("cause_name")
    )
    stats_rows = stats_df.take(MAX_CAUSES + 1)
    if len(stats_rows) > MAX_CAUSES:
        raise ValueError(
            f"Refusing to fit models for more than {MAX_CAUSES} causes at once."
        )
    return {cause: ClassStats(*counts) for cause, *counts in stats_rows}


def find_causes_with_both_classes(df: DataFrame) -> list[str]:
    """Return the causes that have rows of both classes, as required to fit a model."""
    return list(count_classes_by_cause(df))


def partition_by_cause(df: DataFrame, causes: Sequence[str]) -> dict[str, DataFrame]:
    """Return one DataFrame per cause, materialised in one pass so each fit scans only its partition."""
    if not causes:
        return {}
    cause_no = array_position(lit(list(causes)), col("cause_name"))
    partitioned_df = materialize(
        filter_cause(df, causes).withColumn("cause_no", cause_no), "cause_no"
    )
    return {
        cause: partitioned_df.filter(col("cause_no") == causes.index(cause) + 1).drop(
            "cause_no"
        )
        for cause in causes
    }


def fit_forest_per_cause(dfs_by_cause: Mapping[str, DataFrame]) -> dict[str, StudyFit]:
    """Fit the study's small random forest for each cause, without cross-validation.

    Causes with fewer than ``MIN_CLASS_ROWS`` rows in either class are skipped.
    """
    if not dfs_by_cause:
        return {}
    combined_df = union_by_name(dfs_by_cause.values())
    stats_by_cause = count_classes_by_cause(combined_df, MIN_CLASS_ROWS)
    fit_tasks = (
        partial(fit_study, dfs_by_cause[cause], class_stats, settings=NO_CV_SETTINGS)
        for cause, class_stats in stats_by_cause.items()
    )
    return dict(
        zip(stats_by_cause, run_concurrently(combined_df.sparkSession, fit_tasks))
    )
