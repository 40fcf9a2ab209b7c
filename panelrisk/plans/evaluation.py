"""Model evaluation jobs that compute metrics for all logged runs at once from their scored rows."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    unix_micros,
)

from panelrisk.functions.columns import alias_columns
from panelrisk.functions.outcomes import compute_metric
from panelrisk.operators import metrics, report, roc, sketches
from panelrisk.operators.bootstrap import bootstrap_auc_interval
from panelrisk.operators.calibration import fit_isotonic_calibration
from panelrisk.operators.forest import ForestParams
from panelrisk.operators.joins import join_lookup
from panelrisk.sources.tables import read_table
from panelrisk.sources.text_files import write_report, write_roc
from panelrisk.storage import materialize, resolve_output_folder

BY_RUN = ("run_id",)
PARAMETERS = tuple(field.name for field in fields(ForestParams))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted label."""
    return metrics.confusion_matrix(_read_scored_rows(spark, data_dir), BY_RUN)


def metrics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, false positive rate and F1 for both labels."""
    return metrics.label_metrics(_read_scored_rows(spark, data_dir), BY_RUN)


def auc_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its exact ROC AUC from both scores and hard predictions."""
    return roc.summarize_scores(_read_scored_rows(spark, data_dir), BY_RUN).select(
        "run_id",
        *alias_columns(
            row_count=compute_metric("rows"),
            label_one_rows=compute_metric("support"),
            auc=col("auc"),
            hard_auc=compute_metric("hard_auc"),
            accuracy=compute_metric("accuracy"),
        ),
    )


def roc_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's full ROC curve, and write it as text for plotting."""
    curves_df = materialize(roc.roc_curve(_read_scored_rows(spark, data_dir), BY_RUN))
    write_roc(
        curves_df, f"{resolve_output_folder(spark, out_dir, 'curves')}/roc", BY_RUN
    )
    return curves_df


def best_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's optimal decision threshold, which class rebalancing shifts away from 0.5."""
    return roc.find_best_cutoff(_read_scored_rows(spark, data_dir), BY_RUN)


def evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the 13-entry evaluation report for each final fit, and write it as text."""
    summaries_df = roc.summarize_scores(_read_final_fit_scores(spark, data_dir), BY_RUN)
    report_df = report.build_evaluation_report(
        materialize(summaries_df.join(_read_final_fits(spark, data_dir), "run_id")),
        seconds=(unix_micros("finished_at") - unix_micros("started_at")) / 1e6,
        parameters=concat_ws(" ", *PARAMETERS),
        by=BY_RUN,
    )
    write_report(
        report_df, f"{resolve_output_folder(spark, out_dir, 'reports')}/report", BY_RUN
    )
    return report_df


def model_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and ROC AUC of the final fits by cause and state."""
    group_cols = ["cause_name", "state"]
    scored_df = _read_final_fit_scores(spark, data_dir).filter(isnotnull("state"))
    run_counts_df = scored_df.groupBy(*group_cols).agg(
        count_distinct("run_id").alias("run_count")
    )
    return (
        roc.summarize_scores(scored_df, group_cols)
        .join(run_counts_df, group_cols)
        .withColumns(
            {
                "row_count": compute_metric("rows"),
                "accuracy": compute_metric("accuracy"),
            }
        )
        .select(*group_cols, "row_count", "run_count", "accuracy", "auc")
    )


def best_grid_point_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged study's grid point with the highest mean fold AUC, and its parameters."""
    fold_runs_df = read_table(spark, data_dir, "model_runs").dropna(
        subset=["grid_point", "fold_no"]
    )
    grid_points_df = (
        roc.auc_score(_read_scores_for_runs(fold_runs_df, data_dir), BY_RUN)
        .filter(isnotnull("auc"))
        .join(fold_runs_df, "run_id")
        .groupBy("study_id", "grid_point")
        .agg(
            avg("auc").alias("mean_auc"),
            count("*").alias("fold_count"),
            min_by(struct(*PARAMETERS), "run_id").alias("parameters"),
        )
    )
    point_struct = struct("grid_point", "mean_auc", "fold_count", "parameters")
    sort_key = struct(F.round("mean_auc", 9), -col("grid_point"))
    return (
        grid_points_df.groupBy("study_id")
        .agg(
            max_by(point_struct, sort_key).alias("best"),
            count("*").alias("point_count"),
        )
        .select("study_id", "best.*", "point_count")
        .select(
            "study_id",
            "grid_point",
            "mean_auc",
            "fold_count",
            "point_count",
            "parameters.*",
        )
    )


def approx_auc_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per cause across all runs, without sorting the scored rows."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return sketches.approx_auc(_read_scores_for_runs(runs_df, data_dir), ["cause_name"])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each final fit's ROC curve with 101 points, regardless of row count."""
    return sketches.approx_roc(_read_final_fit_scores(spark, data_dir), BY_RUN)


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each final fit's ROC AUC."""
    return bootstrap_auc_interval(_read_final_fit_scores(spark, data_dir), BY_RUN)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each final fit's scores to the observed rate of label 1 with isotonic regression."""
    return fit_isotonic_calibration(_read_final_fit_scores(spark, data_dir), BY_RUN)


def _read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = read_table(spark, data_dir, "scored_rows")
    return metrics.with_predictions(metrics.filter_labelled_rows(scored_df))


def _read_final_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").filter(isnull("fold_no"))


def _read_final_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores_for_runs(_read_final_fits(spark, data_dir), data_dir)


def _read_scores_for_runs(runs_df: DataFrame, data_dir: str) -> DataFrame:
    """Read the labelled rows scored by the given runs, joined with each run's cause."""
    causes_df = runs_df.select("run_id", "cause_name")
    return join_lookup(
        _read_scored_rows(runs_df.sparkSession, data_dir), causes_df, BY_RUN
    )
