"""Random forest training, prediction and inspection with ``pyspark.ml``."""

import math
import time
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from panelrisk.defaults import SEED
from panelrisk.frames import MAX_CONCURRENT_ACTIONS, create_local_df
from panelrisk.operators import voting
from panelrisk.operators.features import (
    build_category_indexer,
    category_indexer,
    build_feature_assembler,
)
from panelrisk.operators.metrics import with_predictions
from panelrisk.schemas import FEATURES
from panelrisk.storage import checkpoint

# Training uses one task per ROWS_PER_TASK rows. Small datasets still use up to SMALL_FIT_TASKS.
ROWS_PER_TASK = 500_000
SMALL_FIT_TASKS = 8
SMALL_FIT_ROWS_PER_TASK = 4_000

# Cache node IDs during training if the forest can have more leaves than this. Without the cache,
# each row traverses every tree from the root at each level. The fitted trees are identical.
MAX_REWALKED_LEAVES = 10_000

# Checkpoint interval for the node ID cache. Lost IDs can be recomputed, so checkpoints are rare.
PASSES_PER_CHECKPOINT = 32

# Forests with more nodes than this score rows in batches, one tree at a time.
MAX_ROWWISE_NODES = 20_000

# Declare both classes so probability vectors have length 2 even for single-class training data.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. The defaults match the study's small forest."""

    max_bins: int = 2
    max_depth: int = 5
    num_trees: int = 8
    min_node_rows: int = 1
    feature_subset: str = "auto"
    impurity: str = "entropy"

    def __str__(self) -> str:
        return " ".join(map(str, astuple(self)))


SMALL_FOREST = ForestParams()
LARGE_FOREST = ForestParams(max_bins=32, max_depth=10, num_trees=100)


@dataclass(frozen=True)
class Encoder:
    """Assembles feature columns into a vector and optionally indexes categorical features."""

    columns: tuple[str, ...] = FEATURES
    indexer: VectorIndexerModel | None = None

    @classmethod
    def with_categories(cls, rows: DataFrame, max_categories: int = 2) -> "Encoder":
        """Fit an encoder that indexes features with at most ``max_categories`` distinct values."""
        if rows.isEmpty():
            return cls()
        return cls(
            FEATURES, category_indexer(max_categories).fit(build_category_indexer(rows))
        )

    def stages(self) -> list[Transformer]:
        return [build_feature_assembler(self.columns), *filter(None, [self.indexer])]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the feature columns with a single feature vector."""
        stages = self.stages()
        intermediate_cols = (stage.getOutputCol() for stage in stages[:-1])
        return (
            PipelineModel(stages)
            .transform(rows)
            .drop(*self.columns, *intermediate_cols)
        )


ALL_FEATURES = Encoder()


@dataclass(frozen=True)
class Forest:
    """A fitted forest. If trained on empty data, it has no ``pipeline`` and always predicts 0."""

    pipeline: PipelineModel | None
    params: ForestParams
    columns: tuple[str, ...]
    fit_seconds: float

    @property
    def model(self) -> RandomForestClassificationModel | None:
        return self.pipeline.stages[-1] if self.pipeline else None

    @property
    def categorical(self) -> list[str]:
        """The names of the categorical feature columns."""
        indexers = self.pipeline.stages[1:-1] if self.pipeline else []
        return [
            self.columns[i]
            for indexer in indexers
            for i in sorted(indexer.categoryMaps)
        ]

    @cached_property
    def batched_probability(self) -> Column:
        """The batch scoring expression, cached so the trees are prepared only once."""
        return voting.batched_probability(SparkSession.active(), self.model)

    def own_params(self) -> dict[str, object]:
        """Return the fitted model's parameters by name, including defaults."""
        param_map = self.model.extractParamMap() if self.model else {}
        return dict(sorted((param.name, value) for param, value in param_map.items()))


def materialize_training_data(
    train_df: DataFrame, rows: int, encoder: Encoder | None = None
) -> DataFrame:
    """Checkpoint training data in balanced, deterministic partitions; ``rows`` is its row count.

    MLlib samples rows for each tree by position, so a fixed layout gives the same samples on any
    cluster and when a lost partition is recomputed. If given, ``encoder`` is applied once here so
    that all fits can reuse the result.
    """
    min_partitions = min(SMALL_FIT_TASKS, math.ceil(rows / SMALL_FIT_ROWS_PER_TASK))
    num_partitions = max(1, min_partitions, math.ceil(rows / ROWS_PER_TASK))
    row_hash = xxhash64(*sorted(train_df.columns))
    partitioned_df = train_df.repartition(
        num_partitions, row_hash
    ).sortWithinPartitions(row_hash)
    return checkpoint(encoder.encode(partitioned_df) if encoder else partitioned_df)


def get_fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Return the number of fits to run concurrently for the given training row count.

    MLlib caches each fit's rows with a sample weight and node ID per tree. Limiting the total to
    about ``ROWS_PER_TASK`` rows per core keeps large fits from evicting each other's cached data.
    """
    row_capacity = spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    return max(1, min(MAX_CONCURRENT_ACTIONS, round(row_capacity / max(rows, 1))))


def fit_encoded(
    train_df: DataFrame,
    rows: int,
    encoder: Encoder,
    params: ForestParams,
    seed: int = SEED,
) -> Forest:
    """Fit a forest on materialized, encoded data that fits can share; ``rows`` is its row count."""
    start_time = time.perf_counter()
    if not rows:
        return Forest(None, params, encoder.columns, time.perf_counter() - start_time)

    stages = encoder.stages()
    classifier = RandomForestClassifier(
        featuresCol=stages[-1].getOutputCol(),
        maxBins=params.max_bins,
        maxDepth=params.max_depth,
        numTrees=params.num_trees,
        minInstancesPerNode=params.min_node_rows,
        featureSubsetStrategy=params.feature_subset,
        impurity=params.impurity,
        seed=seed,
    )
    if params.num_trees * 2**params.max_depth > MAX_REWALKED_LEAVES:
        classifier.setCacheNodeIds(True).setCheckpointInterval(PASSES_PER_CHECKPOINT)
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL)
    model = classifier.fit(train_df.select(label, classifier.getFeaturesCol()))
    # Copy the model to drop its training summary, which references the session and training data.
    pipeline = PipelineModel([*stages, model.copy()])
    return Forest(pipeline, params, encoder.columns, time.perf_counter() - start_time)


def train_forest(
    train_df: DataFrame,
    params: ForestParams = SMALL_FOREST,
    encoder: Encoder = ALL_FEATURES,
    seed: int = SEED,
) -> Forest:
    """Train a forest to predict ``label`` from the encoder's feature columns."""
    row_count = train_df.count()
    return fit_encoded(
        materialize_training_data(train_df, row_count, encoder),
        row_count,
        encoder,
        params,
        seed,
    )


def predict(forest: Forest, df: DataFrame) -> DataFrame:
    """Add ``probability`` (an array indexed by label), ``score`` and ``prediction``.

    ``df`` must either contain the forest's feature columns or already be encoded.
    """
    if forest.pipeline is None:
        return with_predictions(df.withColumn("probability", lit([1.0, 0.0])))
    *encoder_stages, model = forest.pipeline.stages
    transformed_df = (
        PipelineModel(encoder_stages).transform(df)
        if set(forest.columns) <= set(df.columns)
        else df
    )
    if model.totalNumNodes > MAX_ROWWISE_NODES and not forest.categorical:
        probability = forest.batched_probability
    else:
        transformed_df = model.transform(transformed_df)
        probability = vector_to_array(col("probability"))
    return with_predictions(
        transformed_df.select(*df.columns, probability.alias("probability"))
    )


def get_importance_values(forest: Forest) -> list[float]:
    """Return the impurity-based importance of each feature column."""
    if forest.model is None:
        return [0.0] * len(forest.columns)
    return forest.model.featureImportances.toArray().tolist()


def feature_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return ``feature_index``, ``feature`` and ``importance`` for each feature.

    The importances sum to 1 unless no tree has a split.
    """
    rows = zip(
        range(len(forest.columns)), forest.columns, get_importance_values(forest)
    )
    return create_local_df(
        spark, rows, "feature_index int, feature string, importance double"
    )
