import random
from fractions import Fraction
from itertools import accumulate, groupby

from panelrisk.frames import create_local_df
from panelrisk.operators.calibration import fit_isotonic_calibration
from panelrisk.plans import evaluation
from tests.support import assert_same_rows


def reference_isotonic_steps(pairs: list[tuple[float, int]]) -> list[tuple]:
    """Build each step from the longest remaining score prefix with the lowest positive rate."""
    by_score = groupby(sorted(pairs), key=lambda pair: pair[0])
    score_groups = [(score, [label for _, label in group]) for score, group in by_score]
    steps = []
    while score_groups:
        prefixes = list(accumulate(labels for _, labels in score_groups))
        positive_rates = [Fraction(sum(labels), len(labels)) for labels in prefixes]
        last = len(positive_rates) - 1 - positive_rates[::-1].index(min(positive_rates))
        counts = len(prefixes[last]), sum(prefixes[last])
        steps.append(
            (
                len(steps),
                score_groups[0][0],
                score_groups[last][0],
                *counts,
                float(positive_rates[last]),
            )
        )
        score_groups = score_groups[last + 1 :]
    return steps


def test_isotonic_steps_pool_across_batches_and_partitions(
    spark, many_slices, configure
):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 500)
    rng = random.Random(1)
    scores = [round(rng.random(), 3) for _ in range(1_500)]
    pairs = [(score, int(rng.random() < score)) for score in scores]
    scored = create_local_df(spark, pairs, "score double, label int")
    assert_same_rows(fit_isotonic_calibration(scored), reference_isotonic_steps(pairs))


def test_every_final_model_is_calibrated(spark, odd_dir, odd_tables, many_slices):
    expected = []
    for run in odd_tables["model_runs"]:
        run_rows = (
            row for row in odd_tables["scored_rows"] if row["run_id"] == run["run_id"]
        )
        pairs = [
            (row["probability"][1], row["label"])
            for row in run_rows
            if row["label"] is not None
        ]
        if "fold_no" not in run:
            expected += [
                (run["run_id"], *step) for step in reference_isotonic_steps(pairs)
            ]
    assert len({step[0] for step in expected}) > 3
    assert_same_rows(evaluation.score_calibration(spark, odd_dir), expected)
