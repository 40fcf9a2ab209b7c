from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import format_string

from panelrisk.frames import create_local_df
from panelrisk.functions.labels import predicted_label
from panelrisk.operators import metrics, roc
from panelrisk.plans import evaluation, saved_forests
from panelrisk.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc, text_files

SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 1, 0, 0, 1, 0, 1, 0, 0, 0]


def scored(spark, scores=SCORES, labels=LABELS, cutoff=0.5):
    df = create_local_df(spark, zip(scores, labels), "score double, label int")
    return df.withColumn("prediction", predicted_label("score", cutoff))


def read_lines_by_run(folder) -> dict[int, list[str]]:
    """Return output lines by run ID, asserting that each run is contiguous within a single file."""
    run_blocks = [
        (int(run_id), [text for _, text in lines])
        for file in text_files(folder)
        for run_id, lines in groupby(
            (line.split("\t") for line in file), key=lambda line: line[0]
        )
    ]
    assert len(run_blocks) == len(dict(run_blocks))
    return dict(run_blocks)


def test_confusion_matrix_and_label_metrics_match_known_values(spark):
    scored_df = scored(spark, cutoff=0.45)
    assert_same_rows(
        metrics.confusion_matrix(scored_df),
        [(0, 0, 4), (0, 1, 2), (1, 0, 1), (1, 1, 3)],
    )
    assert_same_rows(
        metrics.label_metrics(scored_df),
        [(0, 6, 4 / 5, 2 / 3, 1 / 4, 8 / 11), (1, 4, 3 / 5, 3 / 4, 1 / 3, 2 / 3)],
    )


def test_score_summary_roc_and_best_cutoff_match_known_values(spark, many_slices):
    summary_df = metrics.with_overall_rates(roc.summarize_scores(scored(spark)))
    assert_same_rows(summary_df, [(2, 2, 2, 4, 19 / 24, 3 / 5, 7 / 12)])
    curve = roc.roc_curve(scored(spark)).orderBy("point_no").collect()
    assert [round(point.fpr * 6) for point in curve] == [0, 0, 1, 2, 2, 3, 4, 5, 6, 6]
    assert [round(point.tpr * 4) for point in curve] == [0, 1, 2, 2, 3, 4, 4, 4, 4, 4]
    assert_same_rows(roc.find_best_cutoff(scored(spark)), [(0.4, 1.0, 0.5, 7)])


def test_metrics_handle_zero_denominators(spark):
    negatives_df = scored(spark, [0.1, 0.2], [0, 0])
    assert_same_rows(
        metrics.label_metrics(negatives_df),
        [(0, 2, 1.0, 1.0, None, 1.0), (1, 0, 0.0, 0.0, 0.0, 0.0)],
    )
    assert_same_rows(roc.auc_score(negatives_df), [(2, None)])
    assert roc.find_best_cutoff(negatives_df).collect() == []
    assert_same_rows(roc.summarize_scores(scored(spark, [], [])), [(0, 0, 0, 0, None)])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=st.lists(
        st.tuples(
            st.floats(0, 1) | st.sampled_from([-0.0, 0.0, 0.5]), st.integers(0, 1)
        ),
        min_size=10,
    )
)
def test_auc_matches_pairwise_reference(spark, many_slices, rows):
    scores, labels = zip(*rows)
    assert_same_rows(
        roc.auc_score(scored(spark, scores, labels)),
        [(len(rows), pairwise_auc(scores, labels))],
    )


def test_auc_handles_pair_counts_exceeding_64_bits(spark):
    scale = 4 * 10**12
    rows = [(0.1, scale, 3 * scale), (0.9, 3 * scale, scale)]
    counts_df = create_local_df(spark, rows, "score double, ones long, zeros long")
    merged_df = roc.merge_score_ranges(
        counts_df.withColumn("wins", roc.tied_wins()), [], "score"
    )
    assert_same_rows(merged_df.select(roc.auc_expr()), [(0.75,)])


def test_metrics_match_mllib(spark, sample_dir):
    run_df = metrics.filter_labelled_rows(
        read_table(spark, sample_dir, "scored_rows")
    ).filter("run_id = 1")
    predictions_df = metrics.with_predictions(run_df)
    summary = metrics.with_overall_rates(roc.summarize_scores(predictions_df)).first()
    eval_df = metrics.select_prediction_and_label(predictions_df, by=["score"])
    for column, auc in (("score", summary.auc), ("prediction", summary.hard_auc)):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        assert auc == pytest.approx(evaluator.evaluate(eval_df))

    def get_mllib_metric(name: str, label: int = 0) -> float:
        return MulticlassClassificationEvaluator(
            metricName=name, metricLabel=label
        ).evaluate(eval_df)

    assert summary.accuracy == pytest.approx(get_mllib_metric("accuracy"))
    names = ("precision", "recall", "falsePositiveRate", "fMeasure")
    assert_same_rows(
        metrics.label_metrics(predictions_df).drop("support"),
        [
            (label, *(get_mllib_metric(f"{name}ByLabel", label) for name in names))
            for label in (0, 1)
        ],
    )


def test_each_roc_curve_is_sorted_in_one_file(
    spark, odd_dir, tmp_path, many_slices, monkeypatch
):
    monkeypatch.setattr("panelrisk.sources.text_files.LINES_PER_BLOCK", 16)
    points_df = evaluation.roc_curve(spark, odd_dir, str(tmp_path)).orderBy(
        "run_id", "point_no"
    )
    written = [
        (
            run_id,
            *(
                None if rate == "null" else float(rate)
                for rate in line.strip("()").split(",")
            ),
        )
        for run_id, lines in sorted(read_lines_by_run(tmp_path / "roc").items())
        for line in lines
    ]
    assert written == [
        tuple(row) for row in points_df.select("run_id", "fpr", "tpr").collect()
    ]


def test_each_report_is_written_in_order(spark, odd_dir, tmp_path, many_slices):
    entries_df = evaluation.evaluation_report(spark, odd_dir, str(tmp_path))
    reports = read_lines_by_run(tmp_path / "report")
    assert len(reports) * 13 == entries_df.count()
    metric_keys = [
        f"{metric}({label})"
        for metric in ("precision", "recall", "fpr", "f1")
        for label in (0, 1)
    ]
    key_order = [
        "fit_seconds",
        "auc",
        *metric_keys,
        "hard_auc",
        "confusion",
        "parameters",
    ]
    assert all(
        [line.split(" = ")[0] for line in lines] == key_order
        for lines in reports.values()
    )
    assert reports[2][:2] == ["fit_seconds = 7200.000007", "auc = null"]
    assert reports[2][-1] == "parameters = 4 40 3 1 auto entropy"


def test_each_ranking_is_written_by_descending_importance(
    spark, odd_dir, tmp_path, many_slices
):
    ranking_df = saved_forests.saved_forest_ranking(spark, odd_dir, str(tmp_path))
    expected_df = ranking_df.orderBy("run_id", "importance_rank").select(
        "run_id", format_string("(%s,%s)", "feature", "importance")
    )
    written = sorted(read_lines_by_run(tmp_path / "ranking").items())
    assert [
        (run_id, line) for run_id, lines in written for line in lines
    ] == expected_df.collect()
