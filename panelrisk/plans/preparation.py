"""Jobs that prepare labelled rows for training, with one output table per step."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, when

from panelrisk.functions.columns import alias_columns
from panelrisk.operators.classes import index_label
from panelrisk.operators.features import (
    build_category_indexer,
    drop_incomplete_rows,
    index_categorical,
    is_complete,
)
from panelrisk.operators.ordering import add_running_totals
from panelrisk.operators.sampling import assign_folds, is_test_row, rebalance
from panelrisk.operators.tuning import CURVE_START, CURVE_STEP
from panelrisk.schemas import FEATURES
from panelrisk.sources.quarantine import QUARANTINE
from panelrisk.sources.tables import read_table
from panelrisk.storage import resolve_output_folder

BY_CAUSE = ("cause_name",)


def feature_vectors_with_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble features, index labels by frequency per cause, and quarantine incomplete rows."""
    df = read_table(spark, data_dir, "training_rows")
    incomplete_df = df.filter(~is_complete()).withColumn(
        "reason", lit("missing_feature")
    )
    incomplete_df.write.parquet(
        f"{resolve_output_folder(spark, out_dir, 'vectors')}/{QUARANTINE}"
    )
    return index_label(drop_incomplete_rows(df), BY_CAUSE).select(
        "row_id",
        "cause_name",
        "mortality_class",
        "label",
        array(*FEATURES).alias("features"),
    )


def categorical_feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode features with at most two distinct values as categorical and list their indices."""
    complete_df = drop_incomplete_rows(read_table(spark, data_dir, "training_rows"))
    indexed_df, categorical_indices = index_categorical(
        build_category_indexer(complete_df)
    )
    return indexed_df.select(
        "row_id",
        vector_to_array(col("indexed_features")).alias("indexed_features"),
        lit(categorical_indices).cast("array<int>").alias("categorical_slots"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the training or test set using a deterministic 80/20 split."""
    split_name = when(is_test_row("row_id"), "test").otherwise("train")
    df = read_table(spark, data_dir, "training_rows")
    return df.select(
        "row_id", "cause_name", "mortality_class", split_name.alias("side")
    )


def rebalance_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each cause's minority class and resample its majority class at the minority fraction."""
    labelled_df = index_label(read_table(spark, data_dir, "training_rows"), BY_CAUSE)
    return rebalance(labelled_df, by=BY_CAUSE).select(
        "row_id", "copy_no", "cause_name", "mortality_class", "label"
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to ten folds, grouped by county-year to prevent train/validation leakage."""
    # Each row with a null key forms its own group.
    group_key = ["key_id", when(isnull("key_id"), col("row_id"))]
    df = read_table(spark, data_dir, "training_rows").select(
        "row_id", "key_id", "cause_name"
    )
    return assign_folds(df, group_key)


def training_prefix_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mortality increases per cause in each learning curve prefix, ordered by row id."""
    df = drop_incomplete_rows(read_table(spark, data_dir, "training_rows")).select(
        "cause_name",
        "row_id",
        *alias_columns(rows=lit(1), rises=col("mortality_class")),
    )
    prefix_size = col("running_rows")
    rise_count = col("running_rises")
    return (
        add_running_totals(df, ["rows", "rises"], ["row_id"], BY_CAUSE)
        .filter(
            (prefix_size % CURVE_STEP == CURVE_START)
            & (prefix_size < col("total_rows"))
        )
        .select(
            "cause_name",
            *alias_columns(
                prefix_size=prefix_size,
                last_row_id=col("row_id"),
                rise_count=rise_count,
                both_classes=(rise_count > 0) & (rise_count < prefix_size),
            ),
        )
    )
