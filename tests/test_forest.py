import random
import re

import pytest
from pyspark.sql.functions import col, lit

from panelrisk.defaults import COPD
from panelrisk.frames import create_local_df
from panelrisk.operators import forest as forests
from panelrisk.operators import splits, trees, tuning
from panelrisk.operators.features import rank_features, replace_feature_value
from panelrisk.operators.forest import (
    Encoder,
    ForestParams,
    feature_importances,
    get_importance_values,
    predict,
    train_forest,
)
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.sampling import assign_folds
from panelrisk.operators.study import prepare_labelled_rows
from panelrisk.plans import saved_forests, saved_forests_sql
from panelrisk.schemas import FEATURES, TABLE_SCHEMAS
from panelrisk.sources.models import (
    ForestWithEncoding,
    forest_nodes,
    load_forest,
    save_forest,
)
from panelrisk.sources.tables import read_table
from tests.made_up_tables import SIGNAL_FEATURE_BY_CAUSE, generate_random_tree
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    write_tables,
)

PARAMS = ForestParams(max_bins=16, max_depth=6)


@pytest.fixture(scope="module")
def rows(spark, planted_dir):
    return prepare_labelled_rows(
        filter_cause(read_table(spark, planted_dir, "training_rows"), [COPD])
    )


@pytest.fixture(scope="module")
def forest(rows):
    return train_forest(rows, PARAMS)


@pytest.fixture(scope="module")
def nodes(spark, forest):
    return forest_nodes(spark, forest, run_id=4)


def test_signal_feature_ranks_first(spark, forest):
    assert sum(get_importance_values(forest)) == pytest.approx(1)
    (top_feature,) = rank_features(feature_importances(spark, forest), k=1).collect()
    assert top_feature.feature == SIGNAL_FEATURE_BY_CAUSE[COPD]


def test_training_is_independent_of_partitioning(rows, forest):
    refitted = train_forest(rows.repartition(5).sortWithinPartitions("max_aqi"), PARAMS)
    assert get_importance_values(refitted) == get_importance_values(forest)


@pytest.mark.parametrize(
    ("kept", "score"), [("false", 0.0), ("label = 0", 0.0), ("label = 1", 1.0)]
)
def test_empty_or_single_class_training_set_gives_constant_score(rows, kept, score):
    constant_forest = train_forest(rows.filter(kept))
    assert set(get_importance_values(constant_forest)) == {0}
    assert_same_rows(
        predict(constant_forest, rows).select("score").distinct(), [(score,)]
    )


def test_large_forest_caches_node_ids_without_changing_trees(rows, monkeypatch):
    params = ForestParams(max_bins=4, max_depth=10, num_trees=12)
    cached_model = train_forest(rows, params).model
    monkeypatch.setattr(forests, "MAX_REWALKED_LEAVES", 2**30, raising=False)
    uncached_model = train_forest(rows, params).model
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("encoded", [False, True])
def test_batch_scoring_matches_mllib_probabilities_exactly(
    rows, forest, monkeypatch, encoded
):
    input_df = Encoder().encode(rows) if encoded else rows
    expected = sorted(predict(forest, input_df).collect())
    monkeypatch.setattr(forests, "MAX_ROWWISE_NODES", 0, raising=False)
    scored = predict(forest, input_df)
    assert get_final_plan(scored).count("ArrowEvalPython") == 1
    assert sorted(scored.collect()) == expected


def test_save_and_load_preserve_scores_and_label_encoding(
    spark, rows, forest, tmp_path
):
    save_forest(
        spark, ForestWithEncoding(forest, label_zero_class=1), str(tmp_path / "model")
    )
    loaded = load_forest(spark, str(tmp_path / "model"))
    assert (loaded.label_zero_class, loaded.forest.params) == (1, PARAMS)
    assert_same_rows(predict(loaded.forest, rows), predict(forest, rows).collect())


def test_node_table_matches_mllib_splits_and_importances(forest, nodes):
    assert nodes.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS["forest_nodes"]
    ]
    expected_splits = re.findall(
        r"If \(feature (\d+) <= (.+)\)", forest.model.toDebugString
    )
    actual_splits = (
        splits.get_continuous_splits(nodes).orderBy("tree_no", "split_no").collect()
    )
    assert [(s.feature_index, s.threshold) for s in actual_splits] == [
        (int(f), float(t)) for f, t in expected_splits
    ]
    # toDebugString indents a root split by four spaces, plus one space per level of depth.
    indents = re.findall(r"\n( +)If \(", forest.model.toDebugString)
    depths = (
        trees.compute_split_depths(trees.pack_trees(nodes))
        .orderBy("tree_no", "node_no")
        .collect()
    )
    assert [row.depth for row in depths] == [len(indent) - 4 for indent in indents]
    importances = splits.compute_forest_importances(nodes).select(
        "feature_index", "importance"
    )
    assert_same_rows(importances, enumerate(get_importance_values(forest)))


@pytest.mark.parametrize(
    ("max_nodes", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_tree_scorer_matches_mllib_scores(rows, forest, nodes, max_nodes, join):
    scorer = trees.TreeScorer(nodes, max_nodes)
    scored = scorer.score(rows.withColumn("run_id", lit(4)), ["row_id"])
    assert join in get_final_plan(scored)
    assert_same_rows(
        scored.drop("run_id"), predict(forest, rows).select("row_id", "score").collect()
    )


def test_score_levels_matches_explicit_feature_replacement(spark, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_PORTION", 40)
    rng = random.Random(1)
    schema = TABLE_SCHEMAS["forest_nodes"]
    level_columns = ["feature_index", "value"]
    node_rows = [
        node
        for tree_no in range(4)
        for node in generate_random_tree(rng, 4, tree_no, depth=6)
    ]
    node_rows[-1]["label_counts"] = [0.0, 0.0]
    scorer = trees.TreeScorer(
        create_local_df(spark, (map(n.get, schema.names) for n in node_rows), schema)
    )
    features_df = create_local_df(
        spark,
        ([4, *(float(rng.randrange(7)) for _ in FEATURES)] for _ in range(150)),
        ", ".join(["run_id long", *(f"{name} double" for name in FEATURES)]),
    )
    level_rows = [
        (4, feature_index, value)
        for feature_index in range(len(FEATURES))
        for value in (0.0, 1.0, 4.5)
    ]
    levels = create_local_df(
        spark, level_rows, "run_id long, feature_index int, value double"
    )
    perturbed_df = replace_feature_value(
        features_df.join(levels, "run_id"), col("value")
    )
    assert_same_rows(
        scorer.score_levels(features_df, levels),
        scorer.score(perturbed_df, level_columns).collect(),
    )


@pytest.fixture(scope="module")
def explainer(spark):
    """Build an explainer over two edge-case forests.

    Run 4 has trees of varying depth, a root-only tree and a leaf with zero label counts.
    Run 5 has only a single leaf, also with zero label counts.
    """
    rng = random.Random(1)
    schema = TABLE_SCHEMAS["forest_nodes"]
    node_rows = [
        n
        for tree_no, depth in enumerate((6, 0, 3, 1))
        for n in generate_random_tree(rng, 4, tree_no, depth)
    ]
    node_rows += generate_random_tree(rng, 5, tree_no=0, depth=0)
    node_rows[-2]["label_counts"] = node_rows[-1]["label_counts"] = [0.0, 0.0]
    nodes = create_local_df(
        spark, (map(node.get, schema.names) for node in node_rows), schema
    )
    return trees.TreeExplainer(nodes)


def make_keyed_features_df(spark, keys):
    rng = random.Random(2)
    return create_local_df(
        spark,
        (
            [*key, *(rng.choice([0.0, 1.0, 2.0, 4.0, 6.0, None]) for _ in FEATURES)]
            for key in keys
        ),
        ", ".join(
            [
                "row_id long, cause string, run_id long",
                *(f"{n} double" for n in FEATURES),
            ]
        ),
    )


def test_explain_avoids_shuffle_for_unique_keys(spark, explainer):
    features_df = make_keyed_features_df(
        spark, [(row_id, "a", 4) for row_id in range(50)]
    )
    explained = explainer.explain(features_df, ["row_id", "cause"])
    assert (
        "hashpartitioning(row_id" not in get_final_plan(explained)
        and explained.count() == 50
    )


@pytest.mark.parametrize("bound", ["MAX_COPIED_TREE_NODES", "MAX_COPIED_NODES"])
def test_small_and_large_forest_explanations_agree_on_duplicate_null_and_unmatched_keys(
    spark, explainer, monkeypatch, bound
):
    duplicate_keys = [
        (0, "a", 4),
        (1, "b", 4),
        (2, "a", 5),
        *[(None, "a", 4), (90, None, 4)] * 2,
    ]
    edge_case_keys = [(91, None, 4), (92, "a", 5), (93, "a", 6), (94, "a", None)]
    features_df = make_keyed_features_df(
        spark,
        [*((row_id, "a", 4) for row_id in range(60)), *duplicate_keys, *edge_case_keys],
    )
    explained = explainer.explain(features_df, ["row_id", "cause"]).collect()
    assert len(explained) == 66
    assert explainer.explain(features_df.limit(0), ["row_id", "cause"]).collect() == []

    monkeypatch.setattr(trees, bound, 0, raising=False)
    grouped = explainer.explain(features_df, ["row_id", "cause"])
    assert "collect_list" not in get_final_plan(grouped)
    assert_same_rows(grouped, explained)


def test_deep_tree_traversal_codegen_stays_under_jit_limit(spark, rows, capsys):
    schema = TABLE_SCHEMAS["forest_nodes"]
    node_rows = generate_random_tree(
        random.Random(1), run_id=4, tree_no=0, depth=30, chain=True
    )
    deep_tree_df = create_local_df(
        spark, (map(node.get, schema.names) for node in node_rows), schema
    )
    scored = trees.TreeScorer(deep_tree_df).score(
        rows.withColumn("run_id", lit(4)), ["row_id"]
    )
    scored.collect()
    scored.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_scoring_supports_trees_deeper_than_mllib_limit(spark, odd_tables, tmp_path):
    node_rows = generate_random_tree(
        random.Random(1), run_id=3, tree_no=0, depth=400, chain=True
    )
    rows = [
        row | {"max_aqi": row["max_aqi"] * 10} for row in odd_tables["training_rows"]
    ]
    data_dir = write_tables(
        tmp_path, odd_tables | {"forest_nodes": node_rows, "training_rows": rows}
    )
    scored = saved_forests.saved_forest_scoring(spark, data_dir)
    assert assert_matches_sql(scored, data_dir, saved_forests_sql.ROW_SCORES) > 0


def test_binary_features_use_categorical_splits(spark, rows):
    nodes_df = forest_nodes(
        spark, train_forest(rows, PARAMS, Encoder.with_categories(rows))
    )
    categorical_splits = splits.get_split_nodes(nodes_df).filter(
        "left_categories IS NOT NULL"
    )
    assert_same_rows(
        categorical_splits.select("feature_index").distinct(),
        [(FEATURES.index("hazardous_days"),)],
    )
    assert (
        splits.get_continuous_splits(nodes_df)
        .filter("feature = 'hazardous_days'")
        .isEmpty()
    )


def test_cross_validation_keeps_duplicates_in_same_fold_and_handles_empty_folds(rows):
    sample_df = rows.filter("row_id < 6")
    duplicated_df = sample_df.union(sample_df).union(sample_df)
    cv_result = tuning.cross_validate(
        duplicated_df, tuning.build_param_grid(max_depth=[1]), folds=8
    )
    fold_sizes = dict(
        assign_folds(sample_df, ["row_id"], folds=8)
        .groupBy("fold_no")
        .count()
        .collect()
    )
    assert [fold.row_count for fold in cv_result.best.folds] == [
        3 * fold_sizes.get(fold_no, 0) for fold_no in range(8)
    ]
    assert cv_result.forest.model is not None


def test_feature_elimination_keeps_all_informative_features(spark):
    # A row has label 1 if any of the first twelve features is set. The other three are noise.
    signal_exprs = (
        f"double(id % 24 = {feature_index}) AS {name}"
        for feature_index, name in enumerate(FEATURES[:12])
    )
    noise_exprs = (
        f"double(pmod(hash(id, '{name}'), 2)) AS {name}" for name in FEATURES[12:]
    )
    df = spark.range(960).selectExpr(
        "id", "int(id % 24 < 12) AS label", *signal_exprs, *noise_exprs
    )
    train = df.filter("id < 720")
    test = df.filter("id >= 720")
    tree_params = ForestParams(max_depth=12, num_trees=1, feature_subset="all")
    steps = tuning.eliminate_features(train, test, tolerance=0.02, params=tree_params)
    assert [len(step.columns) for step in steps] == [15, 14, 13, 12, 11, 10, 9]
    assert [step.columns for step in steps if step.acceptable][-1] == FEATURES[:12]


def test_feature_elimination_continues_after_temporary_auc_drop(rows, monkeypatch):
    aucs = iter([0.7, 0.66, 0.65, 0.7, 0.6, 0.6, 0.6, 0.7])
    monkeypatch.setattr(
        tuning, "roc_areas", lambda scored: [(1, next(aucs)) for _ in scored]
    )
    stump_params = ForestParams(max_depth=1, num_trees=1)
    steps = tuning.eliminate_features(
        rows, rows, 0.02, params=stump_params, columns=FEATURES[:8]
    )
    assert [step.acceptable for step in steps] == [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_param_grid_and_learning_curve_sizes():
    grid = tuning.build_param_grid(max_bins=[2, 32], num_trees=[8, 20])
    assert [(p.max_bins, p.num_trees) for p in grid] == [
        (2, 8),
        (2, 20),
        (32, 8),
        (32, 20),
    ]
    assert list(tuning.curve_sizes(311)) == [10, 110, 210, 310]
    assert tuning.curve_sizes(310, steps=5) == [10, 10, 110, 110, 210]
    assert not tuning.curve_sizes(10, steps=5)
