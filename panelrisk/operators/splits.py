"""Split statistics and feature importances of saved forests, from a table with one row per node."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelrisk.functions.columns import alias_columns
from panelrisk.operators.features import add_feature_names, rank_features
from panelrisk.schemas import FEATURES

TREE_KEY = ("run_id", "tree_no")


def node_row_count() -> Column:
    """Return the number of training rows that reached a node."""
    return col("label_counts")[0] + col("label_counts")[1]


def get_split_nodes(nodes: DataFrame) -> DataFrame:
    """Return split nodes with ``split_rule`` flattened and ``credit`` (gain times row count) added."""
    weighted_gain = (col("gain") * node_row_count()).alias("credit")
    return nodes.filter(isnotnull("split_rule")).select(
        "*", "split_rule.*", weighted_gain
    )


def get_continuous_splits(nodes: DataFrame) -> DataFrame:
    """Return continuous splits with their ``feature``, numbered in pre-order within each tree."""
    split_no = row_number().over(Window.partitionBy(*TREE_KEY).orderBy("node_no")) - 1
    continuous_splits = get_split_nodes(nodes).filter(isnotnull("threshold"))
    return add_feature_names(continuous_splits).withColumn("split_no", split_no)


def compute_forest_importances(nodes: DataFrame) -> DataFrame:
    """Compute ranked feature importances for each forest, using MLlib's definition.

    Importance is a feature's fraction of a tree's weighted gain, averaged over trees with splits.
    """
    feature_indices = range(len(FEATURES))
    weighted_gain = col("gain") * node_row_count()
    split_feature = col("split_rule.feature_index")
    tree_gains = nodes.groupBy(*TREE_KEY).agg(
        F.sum(when(split_feature.isNotNull(), weighted_gain)).alias("total"),
        array(
            *(F.sum(when(split_feature == i, weighted_gain)) for i in feature_indices)
        ).alias("credits"),
    )
    normalized_gains = (
        try_divide(zeroifnull(col("credits")[i]), "total") for i in feature_indices
    )
    importances = array(*(zeroifnull(avg(gain)) for gain in normalized_gains))
    forests = tree_gains.groupBy("run_id").agg(importances.alias("importances"))
    features = posexplode("importances").alias("feature_index", "importance")
    return rank_features(
        add_feature_names(forests.select("run_id", features)), by=["run_id"]
    )


def get_top_features(importances: DataFrame, group_col: str) -> DataFrame:
    """Return each group's top two features by mean importance, ignoring forests with no splits."""
    has_splits = F.max("importance").over(Window.partitionBy("run_id")) > 0
    mean_importances = (
        importances.withColumn("splits_at_all", has_splits)
        .filter("splits_at_all")
        .groupBy(group_col, "feature_index", "feature")
        .agg(
            count("*").alias("forest_count"),
            avg("importance").alias("importance"),
            count_if(col("importance_rank") == 1).alias("times_first"),
        )
    )

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(when(col("importance_rank") == rank, col(name)))

    return (
        rank_features(mean_importances, by=[group_col], k=2)
        .groupBy(group_col)
        .agg(
            *alias_columns(
                forest_count=value_at_rank(1, "forest_count"),
                leading_feature=value_at_rank(1, "feature"),
                leading_importance=value_at_rank(1, "importance"),
                second_feature=value_at_rank(2, "feature"),
                second_importance=value_at_rank(2, "importance"),
                times_first=value_at_rank(1, "times_first"),
            )
        )
    )


def summarize_thresholds(nodes: DataFrame, group_col: str) -> DataFrame:
    """Compute the range, mode and ``credit``-weighted mean of thresholds per group and feature."""
    splits = add_feature_names(get_split_nodes(nodes).filter(isnotnull("threshold")))
    keys = [group_col, "feature"]
    split_counts = splits.groupBy(*keys).agg(
        count("*").alias("split_count"), count_distinct("run_id").alias("forest_count")
    )
    threshold = col("threshold")
    weighted_gain = col("credit")
    threshold_stats = (
        splits.groupBy(*keys, "threshold")
        .agg(count("*").alias("uses"), F.sum("credit").alias("credit"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                min_threshold=F.min(threshold),
                max_threshold=F.max(threshold),
                common_threshold=max_by(threshold, struct("uses", -threshold)),
                weighted_threshold=try_divide(
                    F.sum(threshold * weighted_gain), F.sum(weighted_gain)
                ),
            )
        )
    )
    return split_counts.join(threshold_stats, keys)
