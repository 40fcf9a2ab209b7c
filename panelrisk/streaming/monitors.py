"""Streaming aggregations for monitoring model accuracy and class distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from panelrisk.functions.outcomes import CONFUSION_MATRIX_CELLS, LABELS, compute_metric
from panelrisk.operators.metrics import with_predictions
from panelrisk.operators.profile import PROFILE_FEATURES, class_profile
from panelrisk.schemas import DOUBLE, INT, LONG, build_schema
from panelrisk.sources.delivery_log import DeliveryLog
from panelrisk.sources.handover import parse_handover_lines, training_rows
from panelrisk.sources.versioned import VersionedTable
from panelrisk.storage import resolve_output_folder
from panelrisk.streaming.batches import (
    foreach_batch_writer,
    run_available_now,
    log_writer,
    read_table_stream,
)

DAILY_CONFUSION_SCHEMA = build_schema(
    run_id=LONG,
    score_date=DateType(),
    **dict.fromkeys(CONFUSION_MATRIX_CELLS, LONG),
    unlabelled=LONG,
    accuracy=DOUBLE,
)
CLASS_PROFILE_SCHEMA = build_schema(
    mortality_class=INT,
    row_count=LONG,
    class_share=DOUBLE,
    **{f"avg_{name}": DOUBLE for name in PROFILE_FEATURES},
)

_SECONDS_PER_DAY = 86_400


def confusion_table(spark: SparkSession, out_dir: str) -> DeliveryLog:
    """Return the table of confusion matrix counts per run and day, summed across batches."""
    key_columns = ("run_id", "score_date")

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in (*CONFUSION_MATRIX_CELLS, "unlabelled")
        )
        return (
            counts_df.groupBy(*key_columns)
            .agg(*sum_exprs)
            .withColumn("accuracy", compute_metric("accuracy"))
        )

    return DeliveryLog(
        spark,
        f"{out_dir}/daily_confusion",
        DAILY_CONFUSION_SCHEMA,
        key_columns,
        aggregate_counts,
    )


def confusion_writer(scored_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that updates the daily confusion matrix counts.

    The table is the only state, so there is no watermark and late rows are always counted.
    """
    # Counting days from the epoch gives the UTC date in any session time zone.
    epoch_day = floor(unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    cell_indicators = {
        name: expr(f"bigint(label <=> {label} AND prediction <=> {prediction})")
        for name, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    }
    counts_df = (
        with_predictions(scored_df)
        .withColumns({"score_date": date_from_unix_date(epoch_day), **cell_indicators})
        .withColumns(
            {
                "unlabelled": 1 - compute_metric("rows"),
                "accuracy": compute_metric("accuracy"),
            }
        )
    )
    return log_writer(
        counts_df, confusion_table(scored_df.sparkSession, out_dir), out_dir
    )


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track confusion matrix counts and accuracy per model run and UTC day."""
    output_path = resolve_output_folder(spark, out_dir, "daily-confusion")
    run_available_now(
        confusion_writer(
            read_table_stream(spark, data_dir, "scored_rows", files_per_batch),
            output_path,
        )
    )
    return confusion_table(spark, output_path).read()


def profile_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table holding the class profile as of the latest batch."""
    return VersionedTable(
        spark, f"{out_dir}/class_profile", CLASS_PROFILE_SCHEMA, "mortality_class"
    )


def profile_writer(lines_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that publishes the cumulative class profile of valid handover lines after each batch."""
    profile_df = class_profile(training_rows(parse_handover_lines(lines_df)))

    def overwrite_profile(batch_df: DataFrame, _: int) -> None:
        (total_rows,) = batch_df.agg(F.sum("row_count")).first()
        shares_df = batch_df.withColumn(
            "class_share", col("row_count") / lit(total_rows)
        )
        profile_table(batch_df.sparkSession, out_dir).replace(
            shares_df.to(CLASS_PROFILE_SCHEMA), LABELS
        )

    return foreach_batch_writer(
        profile_df, [overwrite_profile], out_dir, mode="complete"
    )


def stream_class_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update per-class row counts and air-quality averages as handover lines arrive."""
    output_path = resolve_output_folder(spark, out_dir, "class-profile")
    run_available_now(
        profile_writer(
            read_table_stream(spark, data_dir, "panel_lines", files_per_batch),
            output_path,
        )
    )
    return profile_table(spark, output_path).read()
