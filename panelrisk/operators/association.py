"""Model-free measures of association between features and the class, and among features."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    max_by,
    struct,
    when,
)

from panelrisk.functions.columns import alias_columns
from panelrisk.functions.stats import (
    information_gain,
    pearson,
    spread,
    clip_correlation,
)
from panelrisk.operators.features import (
    melt_features,
    add_feature_names,
    aggregate_by_feature,
    rank_features,
)
from panelrisk.operators.joins import join_group_stats
from panelrisk.operators.ordering import add_running_totals
from panelrisk.operators.roc import auc_score
from panelrisk.schemas import FEATURES


def compute_feature_aucs(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's univariate ROC AUC for the class and rank by distance from 0.5."""
    # For missing values, null the label but keep the row so that all-null features still appear.
    label = when(isnotnull("value"), col("mortality_class"))
    scored_df = melt_features(df, [*by, "mortality_class"], columns).withColumns(
        {"score": col("value"), "label": label}
    )
    auc_df = auc_score(scored_df, [*by, "feature_index"]).withColumn(
        "strength", greatest("auc", 1 - col("auc"))
    )
    ranked_df = rank_features(
        add_feature_names(auc_df, columns), by, measure="strength", decimals=9
    )
    value_count = col("row_count").alias("value_count")
    return ranked_df.select(
        *by, "feature", value_count, "auc", "strength", "strength_rank"
    )


def compute_value_counts(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` and ``rises`` (class 1) per feature and value, with running and overall totals."""
    value_counts = (
        melt_features(df, [*by, "mortality_class"], columns)
        .filter(isnotnull("value"))
        .groupBy(*by, "feature_index", "value")
        .agg(
            count("*").alias("rows"),
            count_if(col("mortality_class") == 1).alias("rises"),
        )
    )
    return add_running_totals(
        value_counts, ["rows", "rises"], ["value"], [*by, "feature_index"]
    )


def find_best_splits(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Find each non-constant feature's best split by information gain, and its median split."""
    left_rows = col("running_rows")
    total_rows = col("total_rows")
    gain = information_gain(
        col("running_rises"), left_rows, col("total_rises"), total_rows
    )
    split = struct("value", "gain", "running_rows")
    sort_key = struct(F.round("gain", 12), -col("value"))
    splits_df = (
        compute_value_counts(df, columns, by)
        .withColumn("gain", gain)
        .groupBy(*by, "feature_index")
        .agg(
            max_by(split, when(left_rows < total_rows, sort_key)).alias("best"),
            F.min(when(2 * left_rows >= total_rows, split)).alias("median"),
        )
        .filter(isnotnull("best"))
    )
    return add_feature_names(splits_df, columns).select(
        *by,
        "feature",
        *alias_columns(
            best_threshold=col("best.value"),
            best_gain=F.round("best.gain", 9),
            left_rows=col("best.running_rows"),
            median_threshold=col("median.value"),
            median_gain=F.round("median.gain", 9),
        ),
    )


def compute_decile_boundaries(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at which each feature's empirical CDF first reaches 0.1, 0.2, ..., 0.9."""
    previous_decile = expr("10 * (running_rows - rows) div total_rows")
    current_decile = expr("least(10 * running_rows div total_rows, 9)")
    boundaries_df = compute_value_counts(df, columns, by).filter(
        current_decile > previous_decile
    )
    return boundaries_df.select(
        *by, "feature_index", "value", col("total_rows").alias("row_count")
    )


def summarise_exposure_deciles(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the class 1 fraction per feature and exact decile. Tied values share a decile."""
    decile = expr("1 + 10 * (running_rows - rows) div total_rows").cast("int")
    return (
        add_feature_names(compute_value_counts(df, columns, by), columns)
        .groupBy(*by, "feature", decile.alias("decile"))
        .agg(
            *alias_columns(
                min_value=F.min("value"),
                max_value=F.max("value"),
                row_count=F.sum("rows"),
                rise_share=F.sum("rises") / F.sum("rows"),
            )
        )
    )


def compute_rate_correlations(
    panel: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's correlation with the rate ``mx`` and the change ``n_mx - mx``."""
    value, rate = col("value"), col("mx")
    change = col("n_mx") - rate
    is_valid = value.isNotNull() & change.isNotNull()
    value, rate, change = (when(is_valid, column) for column in (value, rate, change))
    aggregations = alias_columns(
        row_count=count(value),
        rate_corr=pearson(value, rate),
        change_corr=pearson(value, change),
    )
    return aggregate_by_feature(panel, aggregations, columns, by)


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise feature correlations. Expects rows with no missing features.

    A first pass standardises the features, making constant ones null. A correlation is then the
    mean of a product, which is as numerically stable as a running covariance and much cheaper.
    """
    means_sql = ", ".join(f"avg(`{name}`)" for name in columns)
    scaling_stats = df.groupBy(*by).agg(
        expr(f"array({means_sql}) AS means"),
        array(*map(spread, columns)).alias("spreads"),
    )
    zscore_exprs = (
        f"try_divide(`{name}` - means[{index}], spreads[{index}]) AS `{name}`"
        for index, name in enumerate(columns)
    )
    standardised_df = join_group_stats(df, scaling_stats, by).selectExpr(
        *by, *zscore_exprs
    )
    pair_exprs = (
        f"'{a}', '{b}', sum(`{a}` * `{b}`)" for a, b in combinations(columns, 2)
    )
    num_pairs = math.comb(len(columns), 2)
    products = expr(
        f"stack({num_pairs}, {', '.join(pair_exprs)}) AS (feature_a, feature_b, products)"
    )
    correlation = clip_correlation(col("products") / col("row_count"))
    return (
        standardised_df.groupBy(*by)
        .agg(products, count("*").alias("row_count"))
        .select(
            *by, "feature_a", "feature_b", "row_count", correlation.alias("correlation")
        )
    )
