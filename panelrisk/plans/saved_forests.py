"""Scoring and explainability jobs that use saved random forests without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_position, when

from panelrisk.functions.labels import feature_name, predicted_label
from panelrisk.operators import splits, trees
from panelrisk.operators.association import compute_decile_boundaries
from panelrisk.operators.features import drop_incomplete_rows, add_feature_names
from panelrisk.operators.joins import Lookup, join_lookup
from panelrisk.schemas import FEATURES
from panelrisk.sources.tables import read_table
from panelrisk.sources.text_files import write_feature_ranking
from panelrisk.storage import materialize, resolve_output_folder


def saved_forest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every saved tree's continuous splits with feature, threshold and gain."""
    return splits.get_continuous_splits(
        read_table(spark, data_dir, "forest_nodes")
    ).select(
        *splits.TREE_KEY, "split_no", "feature_index", "feature", "threshold", "gain"
    )


def saved_forest_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the features of every saved forest by importance, and write the rankings as text."""
    ranking = materialize(
        splits.compute_forest_importances(read_table(spark, data_dir, "forest_nodes"))
    )
    output_root = resolve_output_folder(spark, out_dir, "saved-rankings")
    write_feature_ranking(ranking, f"{output_root}/ranking", by=["run_id"])
    return ranking.select(
        "run_id", "feature_index", "feature", "importance", "importance_rank"
    )


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete county-year with the latest saved forest for its cause."""
    nodes, features_df = _read_latest_forests_and_rows(spark, data_dir)
    scored = trees.TreeScorer(nodes).score(features_df, keep=["row_id", "cause_name"])
    return scored.withColumn("prediction", predicted_label(F.round("score", 9)))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each county-year's score into a base score and per-feature contributions."""
    nodes, features_df = _read_latest_forests_and_rows(spark, data_dir)
    explained = trees.TreeExplainer(nodes).explain(
        features_df, keep=["row_id", "cause_name"]
    )
    effect_cols = [f"{name}_effect" for name in FEATURES]
    abs_effects = array(*(F.round(F.abs(effect_col), 9) for effect_col in effect_cols))
    top_index = (array_position("sizes", array_max("sizes")) - 1).cast("int")
    main_feature = when(array_max("sizes") > 0, feature_name(top_index)).alias(
        "main_feature"
    )
    base_cols = explained.columns[: -len(effect_cols)]
    return explained.withColumn("sizes", abs_effects).select(
        *base_cols, main_feature, *effect_cols
    )


def exposure_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence per cause: the mean score with a feature fixed at each decile."""
    nodes, features_df = _read_latest_forests_and_rows(spark, data_dir)
    decile_keys = ["feature_index", "value"]
    deciles = materialize(
        compute_decile_boundaries(features_df, by=["cause_name", "run_id"])
    )
    mean_scores = trees.TreeScorer(nodes).score_levels(features_df, deciles)
    return add_feature_names(
        mean_scores.join(deciles, ["run_id", *decile_keys])
    ).selectExpr(
        "cause_name",
        "feature",
        "value AS feature_value",
        "run_id",
        "row_count",
        "score AS mean_score",
    )


def saved_forest_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decision rule of every saved leaf as a value range per feature."""
    return trees.extract_leaf_rules(
        trees.pack_trees(read_table(spark, data_dir, "forest_nodes"))
    )


def split_threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the split thresholds of the saved forests by cause and feature."""
    nodes = _join_cause_names(read_table(spark, data_dir, "forest_nodes"), data_dir)
    return splits.summarize_thresholds(nodes, "cause_name")


def leading_feature_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most important features for each cause across all its saved forests."""
    importances = splits.compute_forest_importances(
        read_table(spark, data_dir, "forest_nodes")
    )
    return splits.get_top_features(
        _join_cause_names(importances, data_dir), "cause_name"
    )


def _read_latest_forests_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of each cause's latest forest and the complete rows with its ``run_id``."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    latest_runs = Lookup(
        trees.get_latest_forest_runs(read_table(spark, data_dir, "model_runs"), nodes)
    )
    features_df = drop_incomplete_rows(read_table(spark, data_dir, "training_rows"))
    return latest_runs.join_to(nodes, ["run_id"], "left_semi"), latest_runs.join_to(
        features_df, ["cause_name"]
    )


def _join_cause_names(df: DataFrame, data_dir: str) -> DataFrame:
    causes = read_table(df.sparkSession, data_dir, "model_runs").select(
        "run_id", "cause_name"
    )
    return join_lookup(df, causes, ["run_id"])
