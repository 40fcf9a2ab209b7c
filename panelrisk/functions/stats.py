"""Statistical expressions that handle empty and constant input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    lit,
    log2,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from panelrisk.functions.columns import ColumnOrName


def spread(value: ColumnOrName) -> Column:
    """Aggregate to the population standard deviation; null for empty or constant input.

    Merging partial aggregates can give a constant column a nonzero variance due to rounding error.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value))


def clip_correlation(correlation: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for rounding error. Nulls are preserved."""
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def pearson(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Aggregate to the Pearson correlation; null if either column is constant.

    The two columns must be null in the same rows.
    """
    return clip_correlation(try_divide(covar_pop(a, b), spread(a) * spread(b)))


def information_gain(
    left_positives: Column, left_total: Column, positives: Column, total: Column
) -> Column:
    """Compute the information gain, in bits, of a binary split of ``total`` two-class rows."""
    split_entropy = _total_entropy(left_positives, left_total) + _total_entropy(
        positives - left_positives, total - left_total
    )
    return greatest(
        (_total_entropy(positives, total) - split_entropy) / total, lit(0.0)
    )


def _total_entropy(positives: Column, total: Column) -> Column:
    def entropy_term(count: Column) -> Column:
        return when(count > 0, count * log2(try_divide(total, count))).otherwise(0.0)

    return entropy_term(positives) + entropy_term(total - positives)
