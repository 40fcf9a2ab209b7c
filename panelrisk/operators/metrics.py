"""Metrics for hard predictions, for any DataFrame with ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from panelrisk.functions.columns import explode_records
from panelrisk.functions.labels import positive_score, predicted_label
from panelrisk.functions.outcomes import CONFUSION_MATRIX_CELLS, LABELS, compute_metric


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` columns derived from the ``probability`` array."""
    score = positive_score("probability")
    return scored_df.withColumns({"score": score, "prediction": predicted_label(score)})


def filter_labelled_rows(scored_df: DataFrame) -> DataFrame:
    """Return the rows with a known label."""
    return scored_df.filter(col("label").isin(*LABELS))


def select_prediction_and_label(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``prediction`` and ``label``, cast to double to suit MLlib evaluators."""
    return scored_df.select(
        *by, col("prediction").cast("double"), col("label").cast("double")
    )


def confusion_count_exprs(weight: str = "1") -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` aggregates; ``weight`` is the row weight in SQL."""
    counts = {
        name: f"sum({weight}) FILTER (WHERE label = {label} AND prediction = {prediction})"
        for name, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    }
    return [expr(f"coalesce({count}, 0) AS {name}") for name, count in counts.items()]


def compute_confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group, with label 1 as the positive class."""
    return (
        select_prediction_and_label(scored_df, by)
        .groupBy(*by)
        .agg(*confusion_count_exprs())
    )


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` for each ``label`` and ``prediction`` pair, including zero counts."""
    cells = (
        dict(label=lit(label), prediction=lit(prediction), row_count=col(name))
        for name, (label, prediction) in sorted(
            CONFUSION_MATRIX_CELLS.items(), key=lambda item: item[1]
        )
    )
    return compute_confusion_counts(scored_df, by).select(*by, explode_records(cells))


def label_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall, FPR and F1 for both labels, even if one is absent."""

    def build_metrics(label: int) -> dict[str, Column]:
        return dict(
            label=lit(label),
            support=compute_metric("support", label),
            precision_score=compute_metric("precision", label),
            **{name: compute_metric(name, label) for name in ("recall", "fpr", "f1")},
        )

    return compute_confusion_counts(scored_df, by).select(
        *by, explode_records(map(build_metrics, LABELS))
    )


def with_overall_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``hard_auc`` to a DataFrame of confusion counts."""
    return counts_df.withColumns(
        {name: compute_metric(name) for name in ("accuracy", "hard_auc")}
    )
