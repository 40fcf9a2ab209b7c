"""Train/test splitting, fold assignment and resampling.

Every random draw is a hash of the row's ``key`` column, so the results do not depend on row order,
partitioning or task retries, and sampling requires no shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from panelrisk.defaults import NUM_FOLDS, SEED, TEST_FRACTION
from panelrisk.frames import union_by_name
from panelrisk.functions.columns import ColumnOrName
from panelrisk.functions.draws import poisson_count, uniform_draw
from panelrisk.operators.classes import compute_minority_fraction
from panelrisk.operators.joins import join_group_stats
from panelrisk.operators.ordering import add_row_index


def is_test_row(
    key: str = "row_id", test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a boolean column that is true for rows in the test set."""
    return uniform_draw("split", seed, key) < test_fraction


def train_test_split(
    df: DataFrame,
    key: str = "row_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and test sets, without stratification."""
    is_test = is_test_row(key, test_fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


def assign_folds(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold_no``. Rows with equal ``group_cols`` values get the same fold."""
    return df.withColumn(
        "fold_no", (uniform_draw("fold", seed, *group_cols) * folds).cast("int")
    )


def filter_label(df: DataFrame, label: int) -> DataFrame:
    return df.filter(col("label") == label)


def sample_with_replacement(
    df: DataFrame, rate: float | Column, key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Repeat each row a Poisson(``rate``) number of times; ``copy_no`` numbers copies from 1."""
    num_copies = poisson_count(
        uniform_draw("resample", seed, key), lit(rate).cast("double")
    )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return (
        df.withColumn("copies", num_copies)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("copies")
    )


def union_classes(minority: DataFrame, majority_sample: DataFrame) -> DataFrame:
    """Union the minority rows, with ``copy_no`` set to 1, and the majority sample."""
    return union_by_name([minority.withColumn("copy_no", lit(1)), majority_sample])


def rebalance(
    train: DataFrame,
    key: str = "row_id",
    rate: Literal["share", "parity"] | float = "share",
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Keep all label 1 rows and sample label 0 rows with replacement.

    ``"share"`` uses the fraction of rows with label 1 as the sampling rate, which leaves label 0
    slightly smaller. ``"parity"`` samples as many rows as label 1 has, on average. Pass a
    precomputed rate as a number to save a pass over the data.
    """
    majority = filter_label(train, 0)
    if isinstance(rate, str):
        rates = compute_minority_fraction(train, by).select(
            *by, col(rate).alias("sampling_rate")
        )
        majority = join_group_stats(majority, rates, by)
        rate = col("sampling_rate")
    majority_sample = sample_with_replacement(majority, rate, key, seed)
    return union_classes(filter_label(train, 1), majority_sample.drop("sampling_rate"))


def add_permuted_values(
    df: DataFrame,
    values: Column,
    output_col: str,
    key: str = "row_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a reproducible random permutation of ``values`` within each group.

    The rows are indexed in two independent random orders, then joined on the row index.
    """
    targets, sources = (
        add_row_index(rows, [*by, uniform_draw(purpose, SEED, key)])
        for purpose, rows in (
            ("take", df),
            ("give", df.select(*by, key, values.alias(output_col))),
        )
    )
    return targets.join(sources.select("row_index", output_col), "row_index").drop(
        "row_index"
    )
