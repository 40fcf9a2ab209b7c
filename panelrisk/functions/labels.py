"""Column expressions for classes, labels, scores and predictions.

A row's *class* is 1 when mortality increased. Its *label* is the random forest's training target:
0 for the majority class and 1 for the minority class.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, nanvl, when

from panelrisk.defaults import SCORE_THRESHOLD
from panelrisk.functions.columns import ColumnOrName, as_column
from panelrisk.schemas import FEATURES


def rate_increase_label(current_rate: ColumnOrName, next_rate: ColumnOrName) -> Column:
    """Return 1 if the next rate is strictly higher; 0 for decreases, ties and missing rates."""
    return when(as_column(current_rate) < nanvl(next_rate, lit(None)), 1).otherwise(0)


def positive_score(probability: ColumnOrName) -> Column:
    """Extract the probability of label 1 from an array with one probability per label."""
    return as_column(probability)[1]


def predicted_label(score: ColumnOrName, threshold: float = SCORE_THRESHOLD) -> Column:
    """Return 1 if the score exceeds the threshold, otherwise 0."""
    return (as_column(score) > threshold).cast("int")


def feature_name(index: ColumnOrName, columns: Sequence[str] = FEATURES) -> Column:
    """Look up a feature's name by its index in the feature vector."""
    return get(expr(f"array({', '.join(map(repr, columns))})"), as_column(index))
