"""Save and load fitted forests, and convert them to DataFrames of tree nodes."""

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, struct, when

from panelrisk import storage
from panelrisk.frames import create_local_df
from panelrisk.functions.columns import alias_columns
from panelrisk.operators.forest import Forest, ForestParams
from panelrisk.operators.voting import extract_tree_nodes
from panelrisk.schemas import TABLE_SCHEMAS


class ForestWithEncoding(NamedTuple):
    """A forest and the class encoded as label 0, which is needed to interpret its scores."""

    forest: Forest
    label_zero_class: int


def save_forest(
    spark: SparkSession, forest_with_encoding: ForestWithEncoding, folder: str
) -> None:
    """Save a forest and its label encoding to a new folder."""
    forest = forest_with_encoding.forest
    if forest.pipeline is not None:
        forest.pipeline.save(f"{folder}/stages")
    metadata = {
        "label_zero_class": forest_with_encoding.label_zero_class,
        "params": asdict(forest.params),
        "columns": forest.columns,
        "fit_seconds": forest.fit_seconds,
    }
    storage.write_text(spark, f"{folder}/forest.json", json.dumps(metadata, indent=2))


def load_forest(spark: SparkSession, folder: str) -> ForestWithEncoding:
    """Load a forest and its label encoding from a folder written by ``save_forest``."""
    metadata = json.loads(storage.read_text(spark, f"{folder}/forest.json"))
    stages_path = f"{folder}/stages"
    forest = Forest(
        pipeline=(
            PipelineModel.load(stages_path)
            if storage.exists(spark, stages_path)
            else None
        ),
        params=ForestParams(**metadata["params"]),
        columns=tuple(metadata["columns"]),
        fit_seconds=metadata["fit_seconds"],
    )
    return ForestWithEncoding(forest, metadata["label_zero_class"])


def forest_nodes(spark: SparkSession, forest: Forest, run_id: int = 0) -> DataFrame:
    """Convert a fitted forest to a DataFrame with the ``forest_nodes`` table schema."""
    if forest.model is None:
        return create_local_df(spark, [], TABLE_SCHEMAS["forest_nodes"])

    is_split_node = col("leftChild") >= 0
    is_categorical = col("split.numCategories") >= 0
    split_values = col("split.leftCategoriesOrThreshold")
    rule_fields = alias_columns(
        feature_index=col("split.featureIndex"),
        threshold=when(~is_categorical, get(split_values, 0)),
        left_categories=when(is_categorical, split_values),
    )
    return extract_tree_nodes(spark, forest.model).select(
        *alias_columns(
            run_id=lit(run_id).cast("long"),
            tree_no=col("treeID"),
            node_no=col("id"),
            label_counts=col("impurityStats"),
            gain=when(is_split_node, col("gain")),
            left_child=when(is_split_node, col("leftChild")),
            right_child=when(is_split_node, col("rightChild")),
            split_rule=when(is_split_node, struct(*rule_fields)),
        )
    )
