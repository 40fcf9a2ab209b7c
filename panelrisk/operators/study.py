"""Training pipeline for a single study: label, split, rebalance, fit and score."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from panelrisk.defaults import NUM_FOLDS, SEED
from panelrisk.frames import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    create_local_df,
    union_by_name,
)
from panelrisk.operators.classes import class_label, index_label
from panelrisk.operators.features import rank_features
from panelrisk.operators.forest import (
    SMALL_FOREST,
    Encoder,
    Forest,
    ForestParams,
    feature_importances,
    get_fit_parallelism,
    predict,
    train_forest,
)
from panelrisk.operators.metrics import with_overall_rates
from panelrisk.operators.report import build_evaluation_report
from panelrisk.operators.roc import (
    roc_curve_from_sweep,
    summarize_sweep,
    threshold_sweep,
)
from panelrisk.operators.sampling import is_test_row, rebalance, train_test_split
from panelrisk.operators.tuning import CurvePoint, cross_validate, learning_curve
from panelrisk.schemas import FEATURES
from panelrisk.storage import materialize

_SUMMARY_SCHEMA = "tp long, fp long, fn long, tn long, auc double"


@dataclass(frozen=True)
class StudySettings:
    """Training configuration for a study's forest.

    The ``grid`` is cross-validated, ``parallelism`` folds at a time; with ``folds=None`` it must
    hold one parameter set, which is fitted directly. If ``rebalanced`` is false, every training row
    is used once. ``categorical`` treats features with at most two distinct values as categorical.
    ``curve_sizes`` enables a learning curve by mapping the training row count to the sizes to fit.
    """

    grid: Sequence[ForestParams] = (SMALL_FOREST,)
    folds: int | None = NUM_FOLDS
    rebalanced: bool = True
    categorical: bool = False
    curve_sizes: Callable[[int], Sequence[int]] | None = None
    parallelism: int = MAX_CONCURRENT_ACTIONS
    seed: int = SEED


DEFAULT_STUDY_SETTINGS = StudySettings()
NO_CV_SETTINGS = StudySettings(folds=None)


class ClassStats(NamedTuple):
    """Class counts for a study's full dataset and its training split."""

    row_count: int
    rise_count: int
    train_rows: int
    train_rises: int

    @property
    def label_zero_class(self) -> int:
        return int(2 * self.rise_count > self.row_count)

    @property
    def label_one_rows(self) -> int:
        return min(self.rise_count, self.row_count - self.rise_count)

    @property
    def train_ones(self) -> int:
        return (
            self.train_rows - self.train_rises
            if self.label_zero_class
            else self.train_rises
        )


@dataclass(frozen=True)
class StudyFit:
    """A fitted forest with its full (``labelled``), training (``fitted``) and ``test`` datasets."""

    forest: Forest
    census: ClassStats
    labelled: DataFrame
    fitted: DataFrame
    test: DataFrame
    curve: Sequence[CurvePoint] | None

    @property
    def scored(self) -> DataFrame:
        return predict(self.forest, self.test).drop(*FEATURES)


@dataclass(frozen=True)
class Study(StudyFit):
    """An evaluated fit, with the ``threshold_sweep`` and one-row ``summary`` of its test set."""

    sweep: DataFrame
    summary: DataFrame

    @cached_property
    def ranking(self) -> DataFrame:
        """Each feature's importance and rank."""
        return rank_features(
            feature_importances(self.test.sparkSession, self.forest).coalesce(1)
        )

    def ranking_with_summary(self) -> DataFrame:
        """Return the feature ranking with the test metrics and class counts on every row."""
        (metrics,) = self.summary.collect()
        return self.ranking.withColumns(
            {
                name: lit(metrics[name]).cast(dtype)
                for name, dtype in self.summary.dtypes
            }
            | {
                name: lit(count).cast("long")
                for name, count in self.census._asdict().items()
            }
            | {"label_one_class": lit(1 - self.census.label_zero_class)}
        )

    def roc(self) -> DataFrame:
        return roc_curve_from_sweep(self.sweep)

    def report(self) -> DataFrame:
        """Build the evaluation report, ending with all of the fitted forest's own parameters."""
        params_text = " ".join(
            f"{name}={value}" for name, value in self.forest.own_params().items()
        )
        return build_evaluation_report(
            self.summary, self.forest.fit_seconds, params_text, self.curve
        )


def prepare_labelled_rows(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Select the key, class and feature columns needed for training, and add the label."""
    return index_label(rows.select(key, "mortality_class", *FEATURES))


def compute_class_stats(
    rows: DataFrame, key: str = "row_id", by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Compute the ``ClassStats`` fields for each group in a single pass."""
    is_rise = col("mortality_class") == 1
    is_train = ~is_test_row(key, seed=seed)
    counts = map(count_if, (lit(True), is_rise, is_train, is_train & is_rise))
    return rows.groupBy(*by).agg(
        *(n.alias(name) for n, name in zip(counts, ClassStats._fields))
    )


def run_study(
    rows: DataFrame,
    key: str = "row_id",
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> Study:
    """Fit and evaluate a forest on the complete rows of one cause.

    ``rows`` is read several times, so it should be materialized first.
    """
    class_stats = ClassStats(
        *compute_class_stats(rows, key, seed=settings.seed).first()
    )
    (study,) = evaluate_fits([fit_study(rows, class_stats, key, settings)])
    return study


def fit_study(
    rows: DataFrame,
    census: ClassStats,
    key: str = "row_id",
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> StudyFit:
    """Label and split the rows, then fit a forest.

    Test rows are excluded from resampling, cross-validation and forest training.
    """
    seed = settings.seed
    label = class_label(lit(census.label_zero_class))
    labelled = rows.select(key, "mortality_class", *FEATURES, label.alias("label"))
    train, test = train_test_split(labelled, key, seed=seed)
    if settings.rebalanced:
        train = rebalance(
            train, key, census.train_ones / max(census.train_rows, 1), seed=seed
        )

    encoder = Encoder.with_categories(labelled) if settings.categorical else Encoder()
    if settings.curve_sizes:
        train = materialize(train)
        forest, curve = _fit_with_learning_curve(train, test, key, settings, encoder)
    else:
        forest = _fit_forest(train, key, settings, encoder)
        curve = None
    return StudyFit(forest, census, labelled, train, test, curve)


def evaluate_fits(fits: Sequence[StudyFit]) -> list[Study]:
    """Evaluate all fits on their test sets, sharing one threshold sweep for curves and metrics."""
    if not fits:
        return []
    scored = union_by_name(
        fit.scored.select(lit(fit_no).alias("fit_no"), "label", "score")
        for fit_no, fit in enumerate(fits)
    )
    sweep = materialize(threshold_sweep(scored, ["fit_no"]), "fit_no")
    summaries = {
        fit_no: metrics
        for fit_no, *metrics in summarize_sweep(sweep, ["fit_no"]).collect()
    }

    def build_study(fit_no: int, fit: StudyFit) -> Study:
        summary = create_local_df(
            sweep.sparkSession,
            [summaries.get(fit_no, (0, 0, 0, 0, None))],
            _SUMMARY_SCHEMA,
        )
        fit_sweep = sweep.filter(col("fit_no") == fit_no)
        return Study(**vars(fit), sweep=fit_sweep, summary=with_overall_rates(summary))

    return [build_study(fit_no, fit) for fit_no, fit in enumerate(fits)]


def _fit_forest(
    train: DataFrame, key: str, settings: StudySettings, encoder: Encoder
) -> Forest:
    if settings.folds is None:
        (params,) = settings.grid
        return train_forest(train, params, encoder, settings.seed)
    return cross_validate(
        train,
        settings.grid,
        key,
        settings.folds,
        settings.seed,
        settings.parallelism,
        encoder,
    ).forest


def _fit_with_learning_curve(
    train: DataFrame,
    test: DataFrame,
    key: str,
    settings: StudySettings,
    encoder: Encoder,
) -> tuple[Forest, list[CurvePoint]]:
    """Fit the forest and compute its learning curve.

    Both run concurrently unless the curve needs the best parameters from a grid search or there
    is not enough capacity.
    """
    spark = train.sparkSession
    row_count = train.count()
    fit = partial(_fit_forest, train, key, settings, encoder)
    sizes = settings.curve_sizes(row_count)
    compute_curve = partial(
        learning_curve, train, test, sizes, seed=settings.seed, encoder=encoder
    )
    if settings.folds is not None:
        forest = fit()
        return forest, compute_curve(forest.params)
    (params,) = settings.grid
    parallelism = get_fit_parallelism(spark, 2 * row_count)
    forest, curve = run_concurrently(
        spark, [fit, partial(compute_curve, params)], parallelism
    )
    return forest, curve
