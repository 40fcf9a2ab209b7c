"""Tuning experiments that fit many random forests on one materialized training set.

Every fit is a distributed MLlib job. Independent fits run concurrently, and their scores are
evaluated together in one grouped query.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelrisk.defaults import NUM_FOLDS, SEED
from panelrisk.frames import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    create_local_df,
    union_by_name,
)
from panelrisk.functions.draws import uniform_draw
from panelrisk.operators.forest import (
    ALL_FEATURES,
    LARGE_FOREST,
    SMALL_FOREST,
    Encoder,
    Forest,
    ForestParams,
    fit_encoded,
    get_fit_parallelism,
    get_importance_values,
    predict,
    materialize_training_data,
)
from panelrisk.operators.ordering import take_first_rows
from panelrisk.operators.roc import auc_score
from panelrisk.operators.sampling import assign_folds
from panelrisk.schemas import FEATURES

# A full learning curve uses training sizes of 10, 110, 210, ... rows.
CURVE_START, CURVE_STEP = 10, 100

FITS_PER_EVALUATION = 5

# A single fit can underperform by chance, so stop only after this many consecutive poor fits.
EARLY_STOPPING_PATIENCE = 3


class AucResult(NamedTuple):
    """A ROC AUC and its row count. The AUC is None unless both labels are present."""

    row_count: int = 0
    auc: float | None = None


class CurvePoint(NamedTuple):
    train_size: int
    train_auc: float | None
    test_auc: float | None


class EliminationStep(NamedTuple):
    """The result of one backward elimination fit, including the next feature to drop."""

    columns: tuple[str, ...]
    auc: float | None
    weakest: str
    acceptable: bool


@dataclass(frozen=True)
class GridPoint:
    """A parameter set with its validation AUC for each fold."""

    params: ForestParams
    folds: tuple[AucResult, ...]

    @property
    def mean_auc(self) -> float | None:
        aucs = [fold.auc for fold in self.folds if fold.auc is not None]
        return fmean(aucs) if aucs else None


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search results. ``forest`` is the refitted best model; its ``fit_seconds`` is the total time."""

    points: tuple[GridPoint, ...]
    best: GridPoint
    forest: Forest


def build_param_grid(
    base: ForestParams = SMALL_FOREST, **choices: Sequence
) -> list[ForestParams]:
    """Return all combinations of the given ``ForestParams`` values, taking other fields from ``base``."""
    return [
        replace(base, **dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


def roc_areas(scored_dfs: Sequence[DataFrame]) -> list[AucResult]:
    """Compute the ROC AUC for each of a small number of scored DataFrames in a single query."""
    tagged_dfs = (
        df.select(lit(i).alias("part"), "label", "score")
        for i, df in enumerate(scored_dfs)
    )
    auc_by_part = {
        part: AucResult(*values)
        for part, *values in auc_score(union_by_name(tagged_dfs), ["part"]).collect()
    }
    return [auc_by_part.get(part, AucResult()) for part in range(len(scored_dfs))]


def cross_validate(
    train: DataFrame,
    grid: Sequence[ForestParams] = (SMALL_FOREST,),
    key: str = "row_id",
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    parallelism: int = MAX_CONCURRENT_ACTIONS,
    encoder: Encoder = ALL_FEATURES,
) -> GridSearchResult:
    """Select the grid point with the highest mean ROC AUC (the first on ties) and refit it.

    Rows with the same ``key``, such as duplicates from resampling, share a fold. Unlike
    ``CrossValidator``, this fits the folds concurrently, keeps each fold's AUC, and excludes folds
    without both labels from the mean.
    """
    start_time = time.perf_counter()
    fold_no = col("fold_no")
    folds_df = assign_folds(train, [key], folds, seed)
    fold_counts = dict(folds_df.groupBy(fold_no).count().collect())
    row_count = sum(fold_counts.values())
    materialized_df = materialize_training_data(folds_df, row_count, encoder)

    def fit_and_score_fold(params: ForestParams, fold: int) -> DataFrame:
        train_count = row_count - fold_counts.get(fold, 0)
        forest = fit_encoded(
            materialized_df.filter(fold_no != fold), train_count, encoder, params, seed
        )
        return predict(forest, materialized_df.filter(fold_no == fold))

    def evaluate_params(params: ForestParams) -> GridPoint:
        fit_tasks = (partial(fit_and_score_fold, params, fold) for fold in range(folds))
        scored_dfs = run_concurrently(train.sparkSession, fit_tasks, parallelism)
        return GridPoint(params, tuple(roc_areas(scored_dfs)))

    points = tuple(map(evaluate_params, grid))
    best = max(points, key=lambda point: point.mean_auc or 0.0)
    forest = fit_encoded(materialized_df, row_count, encoder, best.params, seed)
    return GridSearchResult(
        points, best, replace(forest, fit_seconds=time.perf_counter() - start_time)
    )


def best_model_params(spark: SparkSession, winner: Forest) -> DataFrame:
    """Return the best model's parameters and the search time as ``(param, value)`` string rows."""
    values = winner.own_params() | {"search_seconds": winner.fit_seconds}
    rows = ((name, str(value)) for name, value in values.items())
    return create_local_df(spark, rows, "param string, value string")


def curve_sizes(row_count: int, steps: int | None = None) -> Sequence[int]:
    """Return sizes 10, 110, 210, ... below ``row_count``, or ``steps`` of them, evenly spaced."""
    sizes = range(CURVE_START, row_count, CURVE_STEP)
    if steps is None or not sizes:
        return sizes
    return [
        sizes[step * (len(sizes) - 1) // max(steps - 1, 1)] for step in range(steps)
    ]


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] | None = None,
    params: ForestParams = LARGE_FOREST,
    seed: int = SEED,
    encoder: Encoder = ALL_FEATURES,
) -> list[CurvePoint]:
    """Compute training and test ROC AUC for forests fitted on growing subsets of ``train``.

    The subsets are nested prefixes of one random ordering, so that small ones mix the labels.
    ``sizes`` defaults to the full series from ``curve_sizes``.
    """
    sizes = sorted(curve_sizes(train.count()) if sizes is None else sizes)
    if not sizes:
        return []
    random_order = [uniform_draw("prefix", seed, *sorted(train.columns))]
    largest_subset_df = take_first_rows(train, sizes[-1], random_order)
    row_count = largest_subset_df.count()
    materialized_df = materialize_training_data(largest_subset_df, row_count, encoder)

    def evaluate_size(size: int) -> CurvePoint:
        subset_df = materialized_df.filter(col("row_index") < size)
        forest = fit_encoded(subset_df, min(size, row_count), encoder, params, seed)
        train_result, test_result = roc_areas(
            [predict(forest, subset_df), predict(forest, test)]
        )
        return CurvePoint(size, train_result.auc, test_result.auc)

    fit_tasks = (
        partial(evaluate_size, size) for size in sorted(set(sizes), reverse=True)
    )
    points = run_concurrently(
        train.sparkSession,
        fit_tasks,
        get_fit_parallelism(train.sparkSession, row_count),
    )
    points_by_size = {point.train_size: point for point in points}
    return [points_by_size[size] for size in sizes]


def eliminate_features(
    train: DataFrame,
    test: DataFrame,
    tolerance: float,
    patience: int = EARLY_STOPPING_PATIENCE,
    params: ForestParams = SMALL_FOREST,
    columns: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> list[EliminationStep]:
    """Repeatedly drop the least important feature and refit until the test ROC AUC degrades.

    A fit is acceptable if its AUC is at most ``tolerance`` below the all-features baseline.
    Elimination stops after ``patience`` consecutive unacceptable fits, which are included in the
    result. If the test AUC is undefined, no features are dropped.
    """
    fits = _iter_elimination_fits(train, params, tuple(columns), seed)
    steps: list[EliminationStep] = []
    # The elimination order does not depend on the test set, so fits can be evaluated in batches.
    while batch := list(islice(fits, FITS_PER_EVALUATION)):
        auc_results = roc_areas([predict(forest, test) for forest, _ in batch])
        for (forest, least_important), (_, auc) in zip(batch, auc_results):
            acceptable = not steps or auc >= steps[0].auc - tolerance
            steps.append(
                EliminationStep(forest.columns, auc, least_important, acceptable)
            )
            if auc is None or not any(step.acceptable for step in steps[-patience:]):
                return steps
    return steps


def _iter_elimination_fits(
    train: DataFrame, params: ForestParams, columns: tuple[str, ...], seed: int
) -> Iterator[tuple[Forest, str]]:
    """Yield each fitted forest and its least important feature, which is dropped from the next fit."""
    row_count = train.count()
    materialized_df = materialize_training_data(train, row_count)
    while columns:
        encoder = Encoder(columns)
        forest = fit_encoded(
            encoder.encode(materialized_df), row_count, encoder, params, seed
        )
        importances = dict(zip(columns, get_importance_values(forest)))
        least_important = min(reversed(columns), key=importances.get)
        yield forest, least_important
        columns = tuple(name for name in columns if name != least_important)
