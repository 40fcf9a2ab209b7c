"""Vectorized batch prediction of class probabilities for large random forests.

MLlib evaluates all trees for one row at a time, so its working set exceeds the CPU cache. This
module evaluates a whole batch against one tree at a time. Votes are summed in the same order,
so the probabilities are bit-for-bit identical.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from panelrisk import storage
from panelrisk.session import ship_package


def extract_tree_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Save the model and read back its tree nodes.

    PySpark does not expose the nodes, but MLlib saves them as Parquet, numbered in pre-order.
    """
    model_path = f"{storage.create_temp_folder(spark)}/model"
    model.save(model_path)
    return spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")


def batched_probability(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Column:
    """Return an array column of class probabilities for encoded rows. All splits must be continuous."""
    ship_package(spark)
    trees = _flatten_trees(extract_tree_nodes(spark, model), model.getMaxDepth())

    @arrow_udf("array<double>")
    def probability(vectors: pa.Array) -> pa.Array:
        row_offsets = np.arange(len(vectors) + 1, dtype=np.int32)
        vector_offsets = vectors.offsets.to_numpy()[:-1].astype(np.intp)
        probabilities = trees.probabilities(vectors.values.to_numpy(), vector_offsets)
        return pa.ListArray.from_arrays(
            row_offsets * probabilities.shape[1], probabilities.ravel()
        )

    return probability(vector_to_array(col(model.getFeaturesCol())))


@dataclass(frozen=True)
class _FlatTrees:
    """Tree nodes as flat arrays. ``children`` holds (right, left) pairs; leaves point to themselves."""

    roots: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int

    def probabilities(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities per feature vector starting at ``offsets`` in ``values``."""
        vote_sums = np.zeros((len(offsets), self.votes.shape[1]))
        for root in self.roots:
            node_idx = np.full(len(offsets), root)
            for _ in range(self.depth):
                goes_left = values.take(
                    offsets + self.slots.take(node_idx)
                ) <= self.thresholds.take(node_idx)
                node_idx = self.children.take(node_idx + node_idx + goes_left)
            vote_sums += self.votes.take(node_idx, axis=0)
        return vote_sums / vote_sums.sum(axis=1, keepdims=True)


def _flatten_trees(nodes_df: DataFrame, depth: int) -> _FlatTrees:
    projected_df = nodes_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS slot",
        "if(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0]) AS threshold",
        "if(leftChild < 0, array(0, 0), array(rightChild - id, leftChild - id)) AS strides",
        "impurityStats AS counts",
    )
    nodes = projected_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    child_offsets, class_counts = (
        nodes[name].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("strides", "counts")
    )
    totals = class_counts.sum(axis=1, keepdims=True)
    return _FlatTrees(
        roots=np.flatnonzero(nodes["id"].to_numpy() == 0),
        slots=nodes["slot"].to_numpy().astype(np.intp),
        thresholds=nodes["threshold"].to_numpy(),
        children=(np.arange(len(nodes))[:, None] + child_offsets).ravel(),
        votes=class_counts / np.where(totals == 0, 1, totals),
        depth=depth,
    )
