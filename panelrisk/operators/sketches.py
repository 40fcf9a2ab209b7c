"""Single-pass approximate statistics from mergeable sketches. Only the sketches are shuffled.

Quantiles use KLL sketches, whose compaction is randomized, so reruns differ within the error bounds.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    when,
)

from panelrisk.functions.columns import ColumnOrName, explode_records
from panelrisk.functions.numbers import nan_to_null
from panelrisk.operators.roc import (
    merge_score_ranges,
    auc_expr,
    count_labels_by_score,
    tied_wins,
)
from panelrisk.schemas import FEATURES

# A sketch is exact up to this many values. Above it, rank error is within 0.07% at 99% confidence.
SKETCH_SIZE = 4_096

# Number of evenly spaced quantiles that represent each label's scores. Including sketch error,
# the ROC curve error is under 0.002 along each axis and the AUC error is under 0.004.
SCORE_QUANTILES = 500


def approx_split_candidates(
    df: DataFrame,
    num_bins: int = 32,
    columns: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``num_bins - 1`` approximate quantiles per feature for equal-frequency binning."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    # Sketching in wide format keeps the group count low enough to avoid sort-based aggregation.
    values = {name: nan_to_null(name) for name in columns}
    sketches = (
        dict(
            feature=lit(name),
            cuts=_approx_quantiles(value, probabilities),
            value_count=count(value),
        )
        for name, value in values.items()
    )
    return (
        df.groupBy(*by)
        .agg(explode_records(sketches))
        .select(
            *by,
            "feature",
            posexplode("cuts").alias("cut_no", "cut_value"),
            "value_count",
        )
        .withColumn("cut_no", col("cut_no") + 1)
    )


def approx_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact label counts and the approximate ROC AUC."""
    keys = [*by, "label_zero_rows", "label_one_rows"]
    label_counts = _approx_label_counts(scored, by).withColumn("wins", tied_wins())
    return merge_score_ranges(label_counts, keys, "score").select(
        *keys, auc_expr().alias("auc")
    )


def approx_roc(
    scored: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Estimate ``tpr`` at ``steps + 1`` evenly spaced ``fpr`` values for groups with both labels."""
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    segments = (
        _approx_label_counts(scored, by)
        .filter((col("label_zero_rows") > 0) & (col("label_one_rows") > 0))
        .withColumns(
            {
                f"{n}_above": F.sum(n).over(score_window) - col(n)
                for n in ("ones", "zeros")
            }
        )
        .filter(col("zeros") > 0)
    )

    # Each curve segment covers the points in the half-open interval [start, end).
    # The last segment also includes its endpoint.
    segment_end = col("zeros_above") + col("zeros")
    first_point = ceil(col("zeros_above") * steps / SCORE_QUANTILES).cast("int")
    last_point = ceil(segment_end * steps / SCORE_QUANTILES).cast("int") - (
        segment_end < SCORE_QUANTILES
    ).cast("int")
    point = col("point_no")
    segment_fraction = (point * SCORE_QUANTILES / steps - col("zeros_above")) / col(
        "zeros"
    )
    tpr = (col("ones_above") + segment_fraction * col("ones")) / SCORE_QUANTILES
    return segments.withColumn(
        "point_no",
        explode(when(first_point <= last_point, sequence(first_point, last_point))),
    ).select(
        *by,
        "point_no",
        (point / steps).alias("fpr"),
        when(point == steps, 1.0).otherwise(tpr).alias("tpr"),
    )


def _approx_label_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each label's quantiles by score, giving at most ``2 * SCORE_QUANTILES`` rows per group."""
    probabilities = [(i + 0.5) / SCORE_QUANTILES for i in range(SCORE_QUANTILES)]
    negatives, positives = (
        when(col("label") == label, col("score")) for label in (0, 1)
    )
    sketches = scored.groupBy(*by).agg(
        count(negatives).alias("label_zero_rows"),
        count(positives).alias("label_one_rows"),
        array(
            _approx_quantiles(negatives, probabilities),
            _approx_quantiles(positives, probabilities),
        ).alias("by_label"),
    )
    keys = [*by, "label_zero_rows", "label_one_rows"]
    label_quantiles = sketches.select(
        *keys, posexplode("by_label").alias("label", "scores")
    )
    return count_labels_by_score(
        label_quantiles.withColumn("score", explode("scores")), keys
    )


def _approx_quantiles(column: ColumnOrName, probabilities: Iterable[float]) -> Column:
    probability_array = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    sketch = kll_sketch_agg_double(column, SKETCH_SIZE)
    return when(
        count(column) > 0, kll_sketch_get_quantile_double(sketch, probability_array)
    )
