"""Ordered evaluation reports for fitted models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from panelrisk.frames import create_local_df
from panelrisk.functions.columns import explode_records
from panelrisk.functions.outcomes import LABELS, compute_metric
from panelrisk.operators.tuning import CurvePoint
from panelrisk.schemas import DOUBLE, INT, STRING, build_schema

REPORT_SCHEMA = build_schema(
    entry_no=INT, metric=STRING, label=INT, metric_value=DOUBLE, detail=STRING
)

ReportEntry = dict[str, Column]

_CURVE_SERIES = ("train_auc", "test_auc")


def build_evaluation_report(
    summary_df: DataFrame,
    seconds: Column | float | None = None,
    parameters: Column | str | None = None,
    curve: Sequence[CurvePoint] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build 13 report entries per ``summarize_scores`` row, plus two if given a learning curve.

    The entries are the fit time, ROC AUC, per-label precision, recall, FPR and F1, ROC AUC of the
    hard predictions, the confusion counts (label 0 first), and the parameters.
    """
    label_entries = (
        _build_entry(name, compute_metric(name, label), label=label)
        for name in ("precision", "recall", "fpr", "f1")
        for label in LABELS
    )
    entries = [
        _build_entry("fit_seconds", lit(seconds).cast("double")),
        _build_entry("auc", col("auc")),
        *label_entries,
        _build_entry("hard_auc", compute_metric("hard_auc")),
        _build_entry("confusion", detail=concat_ws(" ", "tn", "fp", "fn", "tp")),
        *(() if curve is None else _build_curve_entries(curve)),
        _build_entry("parameters", detail=parameters),
    ]
    return summary_df.select(*by, _explode_numbered_entries(entries))


def curve_steps(
    spark: SparkSession, curve: Sequence[CurvePoint], first_entry: int
) -> DataFrame:
    """Return a learning curve's train and test AUC as report entries, one row per step each."""
    rows = (
        (entry_no, step_no, name, point.train_size, getattr(point, name))
        for entry_no, name in enumerate(_CURVE_SERIES, first_entry)
        for step_no, point in enumerate(curve)
    )
    schema = (
        "entry_no int, step_no int, metric string, train_size long, metric_value double"
    )
    return create_local_df(spark, rows, schema)


def build_learning_curve_report(
    spark: SparkSession, curve: Sequence[CurvePoint]
) -> DataFrame:
    """Build a report containing only the train and test series of a learning curve."""
    entries_df = spark.range(1, numPartitions=1).select(
        _explode_numbered_entries(_build_curve_entries(curve))
    )
    return entries_df.to(REPORT_SCHEMA)


def _build_curve_entries(curve: Sequence[CurvePoint]) -> list[ReportEntry]:
    def format_series(name: str) -> str:
        points = ((point.train_size, getattr(point, name)) for point in curve)
        return " ".join(
            f"{size}:{'null' if auc is None else auc}" for size, auc in points
        )

    return [_build_entry(name, detail=format_series(name)) for name in _CURVE_SERIES]


def _build_entry(
    name: str,
    value: Column | None = None,
    label: int | None = None,
    detail: Column | str | None = None,
) -> ReportEntry:
    return dict(
        metric=lit(name), label=lit(label), metric_value=lit(value), detail=lit(detail)
    )


def _explode_numbered_entries(entries: Iterable[ReportEntry]) -> Column:
    return explode_records(
        dict(entry_no=lit(i), **entry) for i, entry in enumerate(entries, start=1)
    )
