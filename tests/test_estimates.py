"""Tests comparing sketch-based and bootstrap estimates with exact results."""

from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from panelrisk.plans import evaluation
from tests.support import write_tables


def exact_auc(negatives: np.ndarray, positives: np.ndarray) -> float:
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@pytest.fixture(scope="module")
def score_sets() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return (negative, positive) scores per run, with distributions that are hard to sketch."""
    rng = np.random.default_rng(3)
    return {
        1: (rng.beta(2, 4, 12_000), rng.beta(4, 2, 9_000)),
        2: (0.5 + rng.random(3_000) * 1e-9, 0.5 + (rng.random(60) + 0.3) * 1e-9),
        3: (
            rng.choice([0, 0.5, 1], 5_000, p=[0.3, 0.6, 0.1]),
            rng.choice([0.5, 1], 700),
        ),
        4: (np.full(80, 0.25), np.full(70, 0.25)),
        5: (np.array([0.9, 0.8, 0.3]), np.array([0.5])),
        6: (rng.random(40), np.array([])),
    }


@pytest.fixture(scope="module")
def scores_dir(tmp_path_factory, score_sets) -> str:
    now = datetime(2024, 1, 1, tzinfo=timezone.utc)
    scored = [
        dict(run_id=run_id, label=label, probability=[1 - score, score], scored_at=now)
        for run_id, scores_by_label in score_sets.items()
        for label, scores in zip((0, 1, None), (*scores_by_label, [0.7] * 9))
        for score in scores
    ]
    runs = [dict(run_id=run_id, cause_name=str(run_id)) for run_id in score_sets]
    tables = {"scored_rows": scored, "model_runs": runs}
    return write_tables(tmp_path_factory.mktemp("scores"), tables, files=4)


def test_approx_auc_is_close_to_exact_across_distributions(
    spark, scores_dir, score_sets
):
    rows = evaluation.approx_auc_by_cause(spark, scores_dir).collect()
    assert len(rows) == len(score_sets)
    for cause, negative_count, positive_count, auc in rows:
        negatives, positives = score_sets[int(cause)]
        assert (negative_count, positive_count) == (len(negatives), len(positives))
        assert auc == (
            pytest.approx(exact_auc(negatives, positives), abs=0.003)
            if positive_count
            else None
        )


def test_approx_roc_curve_is_close_to_exact(spark, scores_dir, score_sets):
    curves = defaultdict(list)
    for run_id, *point in sorted(
        evaluation.approx_roc_curve(spark, scores_dir).collect()
    ):
        curves[run_id].append(point)
    assert sorted(curves) == [1, 2, 3, 4, 5]

    for run_id, points in curves.items():
        point_indices, fpr, tpr = np.array(points).T
        assert list(point_indices) == list(range(101)) and list(fpr) == list(
            point_indices / 100
        )
        assert tpr[0] >= 0 and (np.diff(tpr) >= 0).all() and tpr[-1] == 1

        # fpr + tpr increases monotonically along a ROC curve, so it locates the matching exact point.
        thresholds = [2.0, *np.unique(np.concatenate(score_sets[run_id]))[::-1]]
        exact_fpr, exact_tpr = (
            1 - np.searchsorted(np.sort(s), thresholds) / len(s)
            for s in score_sets[run_id]
        )
        assert (
            np.abs(np.interp(fpr + tpr, exact_fpr + exact_tpr, exact_fpr) - fpr).max()
            <= 0.003
        )


def test_bootstrap_intervals_match_numpy_reference(
    spark, scores_dir, score_sets, configure
):
    intervals = sorted(evaluation.auc_bootstrap_interval(spark, scores_dir).collect())
    assert [row.run_id for row in intervals] == [1, 2, 3, 4, 5]
    rng = np.random.default_rng(5)
    for run_id, row_count, auc, low, high in intervals:
        negatives, positives = score_sets[run_id]
        assert row_count == len(negatives) + len(positives)
        assert auc == pytest.approx(exact_auc(negatives, positives), abs=1e-12)
        assert 0 <= low <= high <= 1
        if len(positives) >= 50:
            aucs = [
                exact_auc(*(rng.choice(s, len(s)) for s in (negatives, positives)))
                for _ in range(800)
            ]
            expected = np.percentile(aucs, [2.5, 97.5])
            assert [low, high] == pytest.approx(expected, abs=0.8 * np.std(aucs))

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        sorted(evaluation.auc_bootstrap_interval(spark, scores_dir).collect())
        == intervals
    )
