"""Class counts and label encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, least, try_divide

from panelrisk.functions.columns import alias_columns
from panelrisk.operators.joins import join_group_stats


def compute_class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, class 1 and label counts, the majority class (label 0) and the minority fraction."""
    row_count = count("*")
    rise_count = count_if(col("mortality_class") == 1)
    minority_count = least(rise_count, row_count - rise_count)
    return df.groupBy(*by).agg(
        *alias_columns(
            row_count=row_count,
            rise_count=rise_count,
            label_zero_class=(rise_count > row_count - rise_count).cast("int"),
            label_zero_rows=row_count - minority_count,
            label_one_rows=minority_count,
            minority_share=try_divide(minority_count, row_count),
        )
    )


def class_label(label_zero_class: Column) -> Column:
    return (col("mortality_class") != label_zero_class).cast("int")


def index_label(
    df: DataFrame, by: Sequence[str] = (), counted: DataFrame | None = None
) -> DataFrame:
    """Add ``label``: 0 for the majority class (class 0 on a tie) and 1 for the minority class.

    Class frequencies are computed from ``counted``, which defaults to ``df``.
    """
    label_mapping = compute_class_balance(
        df if counted is None else counted, by
    ).select(*by, "label_zero_class")
    label = class_label(col("label_zero_class"))
    return (
        join_group_stats(df, label_mapping, by)
        .withColumn("label", label)
        .drop("label_zero_class")
    )


def count_classes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per ``label`` and in total."""
    return df.groupBy(*by).agg(
        count_if(col("label") == 0).alias("label_zero_rows"),
        count_if(col("label") == 1).alias("label_one_rows"),
        count("*").alias("row_count"),
    )


def compute_minority_fraction(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ratio of label 1 rows to all rows (``share``) and to label 0 rows (``parity``)."""
    return count_classes(df, by).select(
        *by,
        try_divide("label_one_rows", "row_count").alias("share"),
        try_divide("label_one_rows", "label_zero_rows").alias("parity"),
    )
