"""Experiments on hyperparameters, training set size, resampling, temporal holdout and features."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count_if,
    explode,
    expr,
    first,
    get,
    lit,
    sequence,
)

from panelrisk.defaults import COPD, SEED
from panelrisk.frames import run_concurrently, create_local_df, union_by_name
from panelrisk.operators import tuning
from panelrisk.operators.causes import (
    fit_forest_per_cause,
    partition_by_cause,
    find_causes_with_both_classes,
)
from panelrisk.operators.classes import (
    compute_class_balance,
    count_classes,
    index_label,
)
from panelrisk.operators.features import (
    drop_incomplete_rows,
    add_feature_names,
    rank_features,
    replace_feature_value,
)
from panelrisk.operators.forest import (
    SMALL_FOREST,
    Encoder,
    Forest,
    ForestParams,
    feature_importances,
    predict,
    train_forest,
)
from panelrisk.operators.joins import join_group_stats
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.report import build_learning_curve_report
from panelrisk.operators.roc import auc_score, summarize_scores
from panelrisk.operators.sampling import (
    rebalance,
    train_test_split,
    add_permuted_values,
)
from panelrisk.operators.splits import TREE_KEY, get_continuous_splits, get_split_nodes
from panelrisk.operators.study import StudyFit, prepare_labelled_rows
from panelrisk.operators.trees import pack_trees, compute_split_depths
from panelrisk.schemas import DOUBLE, FEATURES, INT, LONG, STRING, build_schema
from panelrisk.sources.models import (
    ForestWithEncoding,
    forest_nodes,
    load_forest,
    save_forest,
)
from panelrisk.sources.tables import read_table
from panelrisk.sources.text_files import write_report
from panelrisk.storage import materialize, resolve_output_folder

# Simpler forests come first because ties go to the earliest grid point.
GRID = (SMALL_FOREST, ForestParams(max_bins=32, max_depth=10))

# Maps the DDL of each best-model parameter column to its MLlib parameter name.
BEST_MODEL_PARAMS = {
    "max_bins int": "maxBins",
    "max_depth int": "maxDepth",
    "num_trees int": "numTrees",
    "min_node_rows int": "minInstancesPerNode",
    "feature_subset string": "featureSubsetStrategy",
    "impurity string": "impurity",
    "seed long": "seed",
    "subsampling_rate double": "subsamplingRate",
    "min_gain double": "minInfoGain",
    "with_replacement boolean": "bootstrap",
}

PERMUTATION_AUC_SCHEMA = build_schema(
    cause_name=STRING,
    feature=STRING,
    row_count=LONG,
    test_rows=LONG,
    split_count=INT,
    auc=DOUBLE,
    shuffled_auc=DOUBLE,
    auc_drop=DOUBLE,
    drop_rank=INT,
)
HOLDOUT_SCORES_SCHEMA = build_schema(
    row_id=LONG, cause_name=STRING, year_id=INT, label=INT, score=DOUBLE, prediction=INT
)


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[ForestParams] = GRID,
    cause: str = COPD,
) -> DataFrame:
    """Cross-validate a hyperparameter grid, refit the best model and write its parameters."""
    train_df, _ = train_test_split(_read_study_rows(spark, data_dir, cause))
    cv_result = tuning.cross_validate(rebalance(train_df), grid)
    output_dir = resolve_output_folder(spark, out_dir, "grid-search")
    _write_best_params(spark, cv_result.forest, f"{output_dir}/winner")
    rows = []
    for point in cv_result.points:
        params = point.params
        point_summary = (point.mean_auc, point is cv_result.best)
        for fold_no, fold in enumerate(point.folds):
            rows.append(
                (params.max_bins, fold_no, params.max_depth, *fold, *point_summary)
            )
    return create_local_df(
        spark,
        rows,
        "max_bins int, fold_no int, max_depth int, validation_rows long, auc double, "
        "mean_auc double, chosen boolean",
    )


def tuned_model_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[ForestParams] = GRID,
    cause: str = COPD,
) -> DataFrame:
    """Save the best model from a grid search, reload it, and list its trees and parameters."""
    output_dir = resolve_output_folder(spark, out_dir, "tuned-model")
    study_df = _read_study_rows(spark, data_dir, cause)
    class_balance = compute_class_balance(study_df).first()
    train_df, test_df = train_test_split(study_df)
    best_model = tuning.cross_validate(rebalance(train_df), grid).forest
    save_forest(
        spark,
        ForestWithEncoding(best_model, class_balance.label_zero_class),
        f"{output_dir}/model",
    )

    forest, label_zero_class = load_forest(spark, f"{output_dir}/model")
    _write_best_params(spark, forest, f"{output_dir}/parameters")
    ((_, auc),) = tuning.roc_areas([predict(forest, test_df)])
    param_values = map(forest.own_params().get, BEST_MODEL_PARAMS.values())
    model_summary_df = create_local_df(
        spark,
        [(class_balance.row_count, 1 - label_zero_class, auc, *param_values)],
        ", ".join(
            ["row_count long", "label_one_class int", "auc double", *BEST_MODEL_PARAMS]
        ),
    )
    trees_df = pack_trees(forest_nodes(spark, forest)).select(
        "tree_no",
        F.size("nodes").alias("node_count"),
        F.size(array_remove("nodes.splits", True)).alias("leaf_count"),
        "depth",
    )
    return join_group_stats(trees_df, model_summary_df)


def permutation_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cause's features by permutation importance, measured as the drop in test AUC."""
    complete_df = _read_complete_rows(spark, data_dir)
    fits = fit_forest_per_cause(
        partition_by_cause(complete_df, find_causes_with_both_classes(complete_df))
    )
    if not fits:
        return create_local_df(spark, [], PERMUTATION_AUC_SCHEMA)

    def union_across_causes(
        build_df: Callable[[str, StudyFit], DataFrame],
    ) -> DataFrame:
        cause_dfs = run_concurrently(
            spark, (partial(build_df, *item) for item in fits.items())
        )
        return union_by_name(
            df.withColumn("cause_name", lit(cause))
            for cause, df in zip(fits, cause_dfs)
        )

    test_df = union_across_causes(lambda _, fit: fit.test)
    permuted_df = add_permuted_values(
        test_df, array(*FEATURES), "shuffled", by=["cause_name"]
    )
    # Feature index -1 leaves every feature unchanged and gives the baseline AUC.
    feature_indices = explode(sequence(lit(-1), lit(len(FEATURES) - 1)))
    variants_df = replace_feature_value(
        materialize(permuted_df).withColumn("feature_index", feature_indices),
        get("shuffled", "feature_index"),
    )
    scored_df = union_across_causes(
        lambda cause, fit: predict(fit.forest, filter_cause(variants_df, [cause]))
    )

    feature_key = ["cause_name", "feature_index"]
    row_counts = ((cause, fit.census.row_count) for cause, fit in fits.items())
    splits_df = union_across_causes(
        lambda _, fit: get_split_nodes(forest_nodes(spark, fit.forest))
    )
    baseline_auc = first("shuffled_auc").over(
        Window.partitionBy(feature_key[0]).orderBy(feature_key[1])
    )
    auc_df = (
        auc_score(scored_df, feature_key)
        .withColumnsRenamed({"row_count": "test_rows", "auc": "shuffled_auc"})
        .withColumns(
            {"auc": baseline_auc, "auc_drop": baseline_auc - col("shuffled_auc")}
        )
    )
    feature_stats_df = (
        create_local_df(spark, row_counts, "cause_name string, row_count long")
        .withColumn("feature_index", feature_indices)
        .filter("feature_index >= 0")
        .join(auc_df, feature_key, "left")
        .join(
            splits_df.groupBy(*feature_key).agg(expr("int(count(*)) AS split_count")),
            feature_key,
            "left",
        )
        .fillna(0, ["test_rows", "split_count"])
    )
    ranked_df = rank_features(
        add_feature_names(feature_stats_df),
        ["cause_name"],
        measure="auc_drop",
        decimals=9,
    )
    return ranked_df.withColumnRenamed("auc_drop_rank", "drop_rank").select(
        *PERMUTATION_AUC_SCHEMA.names
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] | None = None,
    steps: int | None = 5,
    cause: str = COPD,
) -> DataFrame:
    """Compute a learning curve by fitting large forests on growing prefixes of the training set.

    If ``sizes`` is omitted, ``steps`` sizes are selected from 10, 110, 210, ...; all of them are
    used when ``steps`` is ``None``.
    """
    train_df, test_df = train_test_split(_read_study_rows(spark, data_dir, cause))
    balanced_df = materialize(rebalance(train_df))
    balanced_count = balanced_df.count()
    if sizes is None:
        sizes = tuning.curve_sizes(balanced_count, steps)
    curve = tuning.learning_curve(balanced_df, test_df, sizes)
    write_report(
        build_learning_curve_report(spark, curve),
        f"{resolve_output_folder(spark, out_dir, 'curve')}/report",
    )
    return create_local_df(
        spark,
        (
            (step_no, size, balanced_count, *aucs)
            for step_no, (size, *aucs) in enumerate(curve)
        ),
        "step_no int, train_size long, balanced_rows long, train_auc double, test_auc double",
    )


def fitted_forest_splits(
    spark: SparkSession, data_dir: str, cause: str = COPD
) -> DataFrame:
    """Fit the study's forest on the unindexed mortality class and list its continuous splits."""
    cause_df = filter_cause(_read_complete_rows(spark, data_dir), [cause])
    label = col("mortality_class").alias("label")
    train_df = cause_df.select("row_id", label, *FEATURES)
    forest = train_forest(train_df, encoder=Encoder.with_categories(train_df))
    nodes_df = forest_nodes(spark, forest)
    return (
        get_continuous_splits(nodes_df)
        .join(compute_split_depths(pack_trees(nodes_df)), [*TREE_KEY, "node_no"])
        .select("tree_no", "split_no", "depth", "feature", "threshold", "gain")
    )


def balanced_versus_raw_fit(
    spark: SparkSession, data_dir: str, cause: str = COPD
) -> DataFrame:
    """Compare the test metrics of forests trained with and without class rebalancing."""
    study_df = _read_study_rows(spark, data_dir, cause)
    train_df, test_df = train_test_split(study_df)
    row_count = study_df.count()

    def evaluate_variant(variant: str) -> tuple:
        variant_train_df = (
            train_df if variant == "raw" else rebalance(train_df, rate=variant)
        )
        negative_count, positive_count, _ = count_classes(variant_train_df).first()
        metrics = summarize_scores(
            predict(train_forest(variant_train_df), test_df)
        ).first()
        return variant, row_count, negative_count, positive_count, *metrics

    return create_local_df(
        spark,
        run_concurrently(
            spark,
            (
                partial(evaluate_variant, variant)
                for variant in ("raw", "share", "parity")
            ),
        ),
        "variant string, row_count long, train_zeros long, train_ones long, "
        "tp long, fp long, fn long, tn long, auc double",
    )


def ranking_stability(
    spark: SparkSession, data_dir: str, repeats: int = 5, cause: str = COPD
) -> DataFrame:
    """Measure feature ranking stability by splitting, resampling and fitting with several seeds."""
    study_df = _read_study_rows(spark, data_dir, cause)

    def compute_importances(repeat_no: int) -> DataFrame:
        seed = SEED + repeat_no
        train_df, _ = train_test_split(study_df, seed=seed)
        forest = train_forest(rebalance(train_df, seed=seed), seed=seed)
        return feature_importances(spark, forest).withColumn(
            "repeat_no", lit(repeat_no)
        )

    importances_df = union_by_name(
        run_concurrently(
            spark, (partial(compute_importances, i) for i in range(repeats))
        )
    )
    feature_window = Window.partitionBy("feature")
    top_rank_count = count_if(col("importance_rank") == 1).over(feature_window)
    return rank_features(importances_df, by=["repeat_no"]).select(
        "repeat_no",
        "feature",
        "importance",
        "importance_rank",
        avg("importance").over(feature_window).alias("mean_importance"),
        top_rank_count.cast("int").alias("times_first"),
    )


def later_years_holdout(
    spark: SparkSession, data_dir: str, last_train_year: int = 2006
) -> DataFrame:
    """Train a forest per cause on the years through ``last_train_year`` and score later years."""
    complete_df = _read_complete_rows(spark, data_dir)
    is_train_year = col("year_id") <= last_train_year

    def score_holdout(cause_df: DataFrame) -> DataFrame:
        labelled_df = index_label(cause_df, counted=cause_df.filter(is_train_year))
        forest = train_forest(rebalance(labelled_df.filter(is_train_year)))
        return predict(forest, labelled_df.filter(~is_train_year)).select(
            *HOLDOUT_SCORES_SCHEMA.names
        )

    dfs_by_cause = partition_by_cause(
        complete_df, find_causes_with_both_classes(complete_df.filter(is_train_year))
    )
    tasks = (partial(score_holdout, cause_df) for cause_df in dfs_by_cause.values())
    return union_by_name(
        [
            create_local_df(spark, [], HOLDOUT_SCORES_SCHEMA),
            *run_concurrently(spark, tasks),
        ]
    )


def backward_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.02,
    patience: int = tuning.EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Select features for each cause by repeatedly dropping the least important one.

    Returns one row per cause and elimination step. ``selected`` marks the smallest feature set
    whose test AUC is within ``tolerance`` of the full set's. Elimination stops early after
    ``patience`` consecutive fits whose AUC drop exceeds ``tolerance``.
    """
    complete_df = _read_complete_rows(spark, data_dir)

    def run_elimination(cause: str, cause_df: DataFrame) -> list[tuple]:
        train_df, test_df = train_test_split(prepare_labelled_rows(cause_df))
        steps = tuning.eliminate_features(
            rebalance(train_df), test_df, tolerance, patience
        )
        selected_step_no = max(
            step_no for step_no, step in enumerate(steps) if step.acceptable
        )
        return [
            (
                cause,
                step_no,
                len(features),
                ",".join(features),
                auc,
                weakest_feature,
                step_no == selected_step_no,
            )
            for step_no, (features, auc, weakest_feature, _) in enumerate(steps)
        ]

    dfs_by_cause = partition_by_cause(
        complete_df, find_causes_with_both_classes(complete_df)
    )
    results = run_concurrently(
        spark, (partial(run_elimination, *item) for item in dfs_by_cause.items())
    )
    return create_local_df(
        spark,
        (row for cause_rows in results for row in cause_rows),
        "cause_name string, step_no int, feature_count int, features string, auc double, "
        "weakest_feature string, selected boolean",
    )


def _write_best_params(spark: SparkSession, winner: Forest, path: str) -> None:
    tuning.best_model_params(spark, winner).coalesce(1).write.csv(path, header=True)


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, data_dir, "training_rows")).drop(
        "key_id", "state"
    )


def _read_study_rows(spark: SparkSession, data_dir: str, cause: str) -> DataFrame:
    return prepare_labelled_rows(
        materialize(filter_cause(_read_complete_rows(spark, data_dir), [cause]))
    )
