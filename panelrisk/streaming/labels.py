"""Streaming updates to mortality increase labels, handling out-of-order and revised rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from panelrisk.defaults import FIRST_YEAR, LAST_YEAR
from panelrisk.functions.columns import explode_records
from panelrisk.functions.labels import rate_increase_label
from panelrisk.operators.mortality import (
    VERSION_COLUMNS,
    filter_sex,
    is_accepted,
    filter_year_range,
)
from panelrisk.schemas import DOUBLE, INT, LONG, STRING, build_schema
from panelrisk.sources.delivery_log import DeliveryLog
from panelrisk.sources.tables import nan_rates_to_null
from panelrisk.storage import resolve_output_folder
from panelrisk.streaming.batches import run_available_now, log_writer, read_table_stream

KEY_COLUMNS = ("location_id", "cause_id", "year_id")

_VERSIONED_RATE_SCHEMA = build_schema(source_file=STRING, line_no=LONG, mx=DOUBLE)
LABELS_SCHEMA = build_schema(
    location_id=LONG,
    cause_id=INT,
    year_id=INT,
    own=_VERSIONED_RATE_SCHEMA,
    following=_VERSIONED_RATE_SCHEMA,
    mortality_class=INT,
)


def label_table(spark: SparkSession, out_dir: str) -> DeliveryLog:
    """Return the table of each year's class and the latest rate versions for that year and the next."""
    return DeliveryLog(
        spark, f"{out_dir}/labels", LABELS_SCHEMA, KEY_COLUMNS, _merge_latest_rates
    )


def read_current_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the labels for years that have both a current-year and a next-year rate record."""
    complete_df = label_table(spark, out_dir).read().dropna(subset=["own", "following"])
    return complete_df.select(
        *KEY_COLUMNS, "own.mx", col("following.mx").alias("n_mx"), "mortality_class"
    )


def label_writer(mortality: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that upserts each batch into the label table, writing only the affected years.

    Each rate produces an update for its own year and for the previous year. The merge keeps the
    highest version of each rate, so the result does not depend on arrival order.
    """
    versioned_rate = struct(*VERSION_COLUMNS, "mx")
    null_rate = lit(None).cast(_VERSIONED_RATE_SCHEMA)
    update_records = (
        dict(year_id=col("year_id"), own=versioned_rate, following=null_rate),
        dict(year_id=col("year_id") - 1, own=null_rate, following=versioned_rate),
    )
    rates_df = filter_sex(nan_rates_to_null(mortality).filter(is_accepted())).dropna(
        subset=KEY_COLUMNS
    )
    updates_df = filter_year_range(rates_df, FIRST_YEAR, LAST_YEAR + 1).select(
        "location_id", "cause_id", explode_records(update_records)
    )
    labelled_df = _with_mortality_class(
        filter_year_range(updates_df, FIRST_YEAR, LAST_YEAR)
    )
    return log_writer(
        labelled_df, label_table(mortality.sparkSession, out_dir), out_dir
    )


def stream_rise_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each location's mortality increase labels as new and revised rates arrive."""
    output_path = resolve_output_folder(spark, out_dir, "rise-labels")
    run_available_now(
        label_writer(
            read_table_stream(spark, data_dir, "mortality_rates", files_per_batch),
            output_path,
        )
    )
    return read_current_labels(spark, output_path)


def _merge_latest_rates(offers: DataFrame) -> DataFrame:
    latest_rate_exprs = (F.max(name).alias(name) for name in ("own", "following"))
    return _with_mortality_class(offers.groupBy(*KEY_COLUMNS).agg(*latest_rate_exprs))


def _with_mortality_class(rates_df: DataFrame) -> DataFrame:
    return rates_df.withColumn(
        "mortality_class", rate_increase_label("own.mx", "following.mx")
    )
