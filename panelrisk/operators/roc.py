"""Exact ROC curves and AUC, for any DataFrame with a 0/1 ``label`` and a ``score``.

Rows are first aggregated by distinct score, so ties add no cost. The distinct scores are then
range-partitioned into slices to spread large groups across many tasks. Scores are never binned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, struct, try_divide

from panelrisk.defaults import SCORE_THRESHOLD
from panelrisk.functions.labels import predicted_label
from panelrisk.functions.outcomes import compute_metric
from panelrisk.operators.ordering import (
    SLICE_COLUMN,
    repartition_by_slice,
    add_running_totals,
    assign_range_slices,
)


def count_labels_by_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positives (``ones``) and negatives (``zeros``) per group and distinct score."""
    return scored_df.groupBy(*by, "score").agg(
        expr("count_if(label = 1) AS ones"), expr("count_if(label = 0) AS zeros")
    )


def merge_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_by: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's disjoint score ranges, in ascending ``order_by`` order, into one.

    Each range has ``ones``, ``zeros`` and ``wins``, its number of concordant pairs (those where the
    positive row scores higher). Across ranges, each positive outranks all lower ranges' negatives.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("ones", "zeros", *sum_cols)
    )
    concordant_pairs = expr(
        "sum(wins + double(ones) * coalesce(zeros_below, 0)) AS wins"
    )
    cumulative_df = ranges_df.withColumn(
        "zeros_below", F.sum("zeros").over(preceding_window)
    )
    return cumulative_df.groupBy(*by).agg(*totals, concordant_pairs)


def tied_wins() -> Column:
    """Return ``wins`` for a single score, where each positive-negative pair ties and counts 0.5."""
    return expr("ones / 2 * zeros")


def auc_expr() -> Column:
    """Return the ROC AUC of a score range, or null if either label is absent."""
    return expr("try_divide(wins, double(ones) * zeros)")


def summarize_scores(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` at ``threshold``, and ``auc``, in a single pass."""
    prediction = predicted_label("score", threshold)
    score_counts = assign_range_slices(
        count_labels_by_score(scored_df, by), [*by, "score"]
    ).withColumns(
        {
            "wins": tied_wins(),
            "tp": prediction * col("ones"),
            "fp": prediction * col("zeros"),
        }
    )
    slice_totals = merge_score_ranges(
        repartition_by_slice(score_counts), [*by, SLICE_COLUMN], "score", ["tp", "fp"]
    )
    return _build_summary(
        merge_score_ranges(slice_totals, by, SLICE_COLUMN, ["tp", "fp"]), by
    )


def auc_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and ``auc``, the probability that a positive outranks a negative."""
    return summarize_scores(scored_df, by).select(
        *by, compute_metric("rows").alias("row_count"), "auc"
    )


def threshold_sweep(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate each distinct score as a threshold, predicting positive for rows at or above it.

    ``running_ones`` and ``running_zeros`` count the true and false positives, ``tpr`` and ``fpr``
    are the corresponding rates, and ``running_points`` ranks the scores from 1, highest first.
    """
    score_counts = count_labels_by_score(scored_df, by).withColumn("points", lit(1))
    return add_running_totals(
        score_counts, ["points", "ones", "zeros"], [desc("score")], by
    ).withColumns(
        {
            "fpr": try_divide("running_zeros", "total_zeros"),
            "tpr": try_divide("running_ones", "total_ones"),
        }
    )


def summarize_sweep(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``summarize_scores`` result from a ``threshold_sweep``, avoiding another sort."""
    prediction = predicted_label("score")
    totals_df = sweep_df.groupBy(*by).agg(
        F.sum(prediction * col("ones")).alias("tp"),
        F.sum(prediction * col("zeros")).alias("fp"),
        expr("sum(zeros * (running_ones - ones / 2)) AS wins"),
        *(F.sum(name).alias(name) for name in ("ones", "zeros")),
    )
    return _build_summary(totals_df, by)


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, highest first, plus endpoints (0, 0) and (1, 1)."""
    return roc_curve_from_sweep(threshold_sweep(scored_df, by), by)


def roc_curve_from_sweep(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ``roc_curve`` result from an existing ``threshold_sweep``."""
    points_expr = """stack(3,
        if(running_points = 1, 0L, NULL), NULL, 0D, 0D,
        running_points, score, fpr, tpr,
        if(running_points = total_points, total_points + 1, NULL), NULL, 1D, 1D
    ) AS (point_no, threshold, fpr, tpr)"""
    return sweep_df.selectExpr(*by, points_expr).filter(isnotnull("point_no"))


def find_best_cutoff(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the threshold that maximizes Youden's J (``tpr - fpr``), preferring the highest on ties.

    Groups that lack either label are omitted.
    """

    def multiply_exact(a: str, b: str) -> Column:
        return col(a).cast("decimal(19,0)") * col(b).cast("decimal(19,0)")

    # Cross-multiply to a common denominator so rounding errors cannot affect tie-breaking.
    margin = multiply_exact("running_ones", "total_zeros") - multiply_exact(
        "running_zeros", "total_ones"
    )
    candidate = struct(
        margin.alias("margin"),
        col("score").alias("cutoff"),
        "tpr",
        "fpr",
        (col("running_ones") + col("running_zeros")).alias("flagged_rows"),
    )
    return (
        threshold_sweep(scored_df, by)
        .dropna(subset=["tpr", "fpr"])
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
        .filter(isnotnull("best"))
        .select(*by, "best.*")
        .drop("margin")
    )


def _build_summary(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    auc_df = totals_df.withColumn("auc", auc_expr())
    return auc_df.selectExpr(
        *by, "tp", "fp", "ones - tp AS fn", "zeros - fp AS tn", "auc"
    )
