"""Size-limited, reproducible training samples and the optimiser shared by the small models."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    xxhash64,
)

from panelrisk.defaults import SEED
from panelrisk.functions.columns import ColumnOrName, as_column
from panelrisk.functions.draws import uniform_draw
from panelrisk.storage import materialize

NUM_FOLDS = 5

# A sample limited to n rows holds at most n times this many characters.
CHARS_PER_EXAMPLE = 6_000


def is_held_out(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Null IDs are always held out."""
    return coalesce(crc32(as_column(doc_id).cast("string")) % NUM_FOLDS == 0, lit(True))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Like ``sample_texts``, for documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The labels are downsampled before a broadcast join to avoid shuffling the text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = _downsample(valid_labels, max_examples).distinct()
    limited_labels = sampled_labels.orderBy("draw").limit(max_examples).drop("draw")
    examples = docs.select("doc_id", "text").join(broadcast(limited_labels), "doc_id")
    return _apply_sample_limits(examples.select("text", "label"), max_examples)


def sample_texts(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct rows by hash from a DataFrame with a ``text`` column.

    Adds ``example_no``, a sort key that is independent of partitioning. Null texts become empty.
    """
    return _apply_sample_limits(
        _downsample(examples, max_examples).drop("draw"), max_examples
    )


def collect_in_order(sample_df: DataFrame) -> list:
    """Collect a sample, or a row-wise transformation of one, sorted by ``example_no``."""
    return sorted(sample_df.collect(), key=lambda row: row["example_no"])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). It updates the given arrays in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, weight_decay: float = 0.0
    ):
        self.weights = weights
        self.rate = rate
        self.decay = weight_decay
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *param.shape)) for name, param in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, param in self.weights.items():
            gradient = gradients[name] + self.decay * param
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _downsample(df: DataFrame, expected_rows: int) -> DataFrame:
    fraction = expected_rows / max(df.count(), 1)
    draw = uniform_draw("training sample", SEED, *df.columns)
    return df.withColumn("draw", draw).filter(col("draw") < fraction)


def _apply_sample_limits(examples: DataFrame, max_examples: int) -> DataFrame:
    """Enforce the row and character limits, dropping oversized texts so none exhausts the budget."""
    max_chars = max_examples * CHARS_PER_EXAMPLE
    filtered_df = examples.fillna({"text": ""}).filter(length("text") <= max_chars // 4)
    keyed_df = materialize(
        filtered_df.distinct().withColumn("example_no", xxhash64(*filtered_df.columns))
    )
    running_window = Window.orderBy("example_no")
    ((max_example_no,),) = (
        keyed_df.select("example_no", length("text").alias("chars"))
        .withColumns(
            {
                "rows": count("*").over(running_window),
                "chars": F.sum("chars").over(running_window),
            }
        )
        .filter((col("rows") <= max_examples) & (col("chars") <= max_chars))
        .agg(F.max("example_no"))
        .collect()
    )
    return keyed_df.filter(col("example_no") <= lit(max_example_no))
