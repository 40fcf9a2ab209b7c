"""Column summaries, each computed in a single aggregation. Null and NaN values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, stddev_samp, when

from panelrisk.functions.columns import alias_columns
from panelrisk.functions.numbers import nan_to_null
from panelrisk.operators.features import aggregate_by_feature
from panelrisk.schemas import FEATURES

PROFILE_FEATURES = ("good_days", "unhealthy_days", "max_aqi")


def class_profile(
    df: DataFrame, columns: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Compute ``row_count`` and ``avg_<column>`` per raw class. Supports streaming DataFrames."""
    means = (avg(nan_to_null(name)).alias(f"avg_{name}") for name in columns)
    return df.groupBy("mortality_class").agg(count("*").alias("row_count"), *means)


def compute_class_means(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count and mean for mortality class 1 (rate increase) and class 0."""
    rise_value, other_value = (
        when(col("mortality_class") == label, col("value")) for label in (1, 0)
    )
    statistics = alias_columns(
        rise_values=count(rise_value),
        rise_mean=avg(rise_value),
        other_values=count(other_value),
        other_mean=avg(other_value),
    )
    return aggregate_by_feature(df, statistics, columns, by)


def describe_columns(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's counts, mean, sample standard deviation, min and max as numbers."""
    statistics = alias_columns(
        value_count=count("value"),
        missing_count=count_if(isnull("value")),
        mean=avg("value"),
        stddev=stddev_samp("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )
    return aggregate_by_feature(df, statistics, columns, by)
