"""End-to-end tests for the studies: invariants, test-set metrics and output files."""

import shutil
import threading
from dataclasses import replace

import numpy as np
import pytest

from panelrisk import cli, storage
from panelrisk.defaults import COPD
from panelrisk.operators.forest import get_importance_values, train_forest
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.sampling import is_test_row
from panelrisk.operators.study import NO_CV_SETTINGS, run_study
from panelrisk.plans import evaluation, loads_sql, run_log, saved_forests, studies
from panelrisk.schemas import FEATURES
from panelrisk.sources.tables import read_table
from tests.made_up_tables import SIGNAL_FEATURE_BY_CAUSE, make_handover_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    pairwise_auc,
    text_files,
    write_tables,
)


def read_report(report_dir) -> dict[str, str]:
    (lines,) = text_files(report_dir)
    return dict(line.split(" = ") for line in lines)


def summarize_params(report: dict[str, str]) -> str:
    params = dict(pair.split("=") for pair in report["parameters"].split())
    assert (params["seed"], params["subsamplingRate"], params["minInfoGain"]) == (
        "5043",
        "1.0",
        "0.0",
    )
    names = (
        "maxBins maxDepth numTrees minInstancesPerNode featureSubsetStrategy impurity"
    )
    return " ".join(map(params.get, names.split()))


def write_county_tables(data_dir, rise_thresholds: dict[str, int]) -> str:
    """Write mortality and air quality tables for 100 counties with increasing pollution.

    For each cause, mortality rises in counties whose index is at or above its threshold.
    """

    def make_mortality_row(
        location: str, year: int, mx: float, cause: str = COPD
    ) -> dict:
        series_key = dict(
            source_file="a.CSV", cause_name=cause, sex="Both", location_name=location
        )
        return series_key | dict(year_id=year, mx=mx)

    def make_air_quality_row(county_idx: int, year: str, **overrides: str) -> dict:
        key_fields = dict(state="Vale", county=f"Place {county_idx}", year_text=year)
        return key_fields | dict.fromkeys(FEATURES, str(county_idx)) | overrides

    mortality_rows = [make_mortality_row("Vale", 1980, 1.0)]
    air_quality_rows = [
        make_air_quality_row(1, "2015", co_days="N/A"),
        make_air_quality_row(1, "2015.0"),
    ]
    for county_idx in range(100):
        for cause, threshold in rise_thresholds.items():
            rates_by_year = {1980: 1.0, 1981: 2.0 if county_idx >= threshold else 0.5}
            mortality_rows += [
                make_mortality_row(f"Place {county_idx} County", *year_rate, cause)
                for year_rate in rates_by_year.items()
            ]
        air_quality_rows.append(make_air_quality_row(county_idx, "1980"))
    air_quality_rows += [
        make_air_quality_row(0, "2014"),
        make_air_quality_row(99, "2016", county="Unknown"),
    ]
    tables = {"mortality_rates": mortality_rows, "air_quality": air_quality_rows}
    numbered_tables = {
        name: [row | {"line_no": line_no} for line_no, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return write_tables(data_dir, numbered_tables)


def read_pairs(output_dir) -> list[list[str]]:
    (lines,) = text_files(output_dir)
    return [line.strip("()").split(",") for line in lines]


@pytest.fixture(scope="module")
def planted_lines(planted_rows) -> list[str]:
    columns = ("mortality_class", *FEATURES)
    rows = (row for row in planted_rows if row["cause_name"] == COPD)
    return [
        "not a record",
        *(make_handover_line(**{name: row[name] for name in columns}) for row in rows),
    ]


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory, planted_lines) -> str:
    lines = [
        dict(line_no=line_no, line_text=text)
        for line_no, text in enumerate(planted_lines)
    ]
    return write_tables(tmp_path_factory.mktemp("lines"), {"panel_lines": lines})


def test_cross_validated_study_ranks_signal_feature_first(spark, lines_dir, tmp_path):
    ranking_df = studies.study_cross_validated(spark, lines_dir, str(tmp_path))
    ranked_rows = ranking_df.orderBy("importance_rank").collect()
    top = ranked_rows[0]
    assert [row.importance_rank for row in ranked_rows] == list(range(1, 16))
    assert (top.feature, top.row_count, top.label_one_class) == (
        SIGNAL_FEATURE_BY_CAUSE[COPD],
        2_000,
        0,
    )
    assert top.tp + top.fp + top.fn + top.tn == pytest.approx(400, abs=70)
    assert top.hard_auc == pytest.approx(
        (top.tp / (top.tp + top.fn) + top.tn / (top.tn + top.fp)) / 2
    )
    assert top.auc > 0.8

    saved_ranking = [
        (name, float(importance))
        for name, importance in read_pairs(tmp_path / "ranking")
    ]
    assert saved_ranking == [(row.feature, row.importance) for row in ranked_rows]
    fpr, tpr = np.array(read_pairs(tmp_path / "roc"), dtype=float).T
    assert (np.diff(fpr) >= 0).all() and np.trapezoid(tpr, fpr) == pytest.approx(
        top.auc
    )
    report = read_report(tmp_path / "report")
    assert len(report) == 13 and float(report["fit_seconds"]) > 0
    assert float(report["auc"]) == top.auc
    assert report["confusion"] == f"{top.tn} {top.fp} {top.fn} {top.tp}"
    assert summarize_params(report) == "2 5 8 1 auto entropy"


def test_direct_fit_scores_only_test_rows(spark, lines_dir, tmp_path):
    rows = studies.study_direct_fit(spark, lines_dir, str(tmp_path)).collect()
    assert sorted(row.line_no for row in rows) == list(range(1, 2_001))
    assert all(row.label == 1 - row.mortality_class for row in rows)
    assert all(
        (row.score, row.prediction) == (None, None) for row in rows if not row.held_out
    )
    test_rows = [row for row in rows if row.held_out]
    assert all(row.prediction == (row.score > 0.5) for row in test_rows)
    auc = pairwise_auc(
        (row.score for row in test_rows), (row.label for row in test_rows)
    )
    report = read_report(tmp_path / "report")
    assert auc > 0.95 and float(report["auc"]) == pytest.approx(auc)
    assert summarize_params(report) == "32 10 100 1 auto entropy"


def test_full_report_lists_train_and_test_curves_before_params(
    spark, lines_dir, tmp_path
):
    rows = sorted(
        studies.study_full_report(spark, lines_dir, str(tmp_path), steps=2).collect()
    )
    assert [row.entry_no for row in rows] == [*range(1, 13), 13, 13, 14, 14, 15]
    assert (rows[0].metric_value, rows[-1].detail) == (None, "32 10 100 1 auto entropy")
    max_train_size = max(range(10, rows[0].balanced_rows, 100))
    assert [(row.step_no, row.train_size) for row in rows[12:16]] == [
        (0, 10),
        (1, max_train_size),
    ] * 2
    assert rows[0].row_count == 2_000 and rows[15].metric_value > 0.95

    report = read_report(tmp_path / "report")
    assert len(report) == 15 and float(report["fit_seconds"]) > 0
    assert (
        float(report["auc"]) == rows[1].metric_value
        and summarize_params(report) == rows[-1].detail
    )
    assert report["test_auc"] == " ".join(
        f"{row.train_size}:{row.metric_value}" for row in rows[14:16]
    )


def test_direct_fit_and_learning_curve_run_concurrently(
    spark, planted_dir, monkeypatch
):
    start_barrier = threading.Barrier(2, timeout=30)

    def train_after_barrier(*args):
        start_barrier.wait()
        return train_forest(*args)

    def fake_learning_curve(*args, **kwargs):
        start_barrier.wait()
        return []

    monkeypatch.setattr("panelrisk.operators.study.train_forest", train_after_barrier)
    monkeypatch.setattr("panelrisk.operators.study.learning_curve", fake_learning_curve)
    copd_df = filter_cause(read_table(spark, planted_dir, "training_rows"), [COPD])
    study = run_study(
        copd_df, settings=replace(NO_CV_SETTINGS, curve_sizes=lambda _: [10])
    )
    assert study.forest.model is not None and study.curve == []


def test_study_with_switches_uses_each_training_row_once(
    spark, planted_dir, planted_rows
):
    rows = studies.study_with_switches(spark, planted_dir, folds=2).collect()
    assert [row.feature for row in rows if row.categorical] == ["hazardous_days"]
    (top,) = (row for row in rows if row.importance_rank == 1)
    positive_count = sum(
        row["cause_name"] == COPD and row["mortality_class"] == 0
        for row in planted_rows
    )
    assert (top.feature, top.train_ones + top.tp + top.fn) == (
        SIGNAL_FEATURE_BY_CAUSE[COPD],
        positive_count,
    )
    assert top.train_zeros + top.fp + top.tn == 2_000 - positive_count
    assert top.mean_score == pytest.approx(positive_count / 2_000, abs=0.05)


@pytest.mark.parametrize("switch", ["--unbalanced", "--categorical"])
def test_cli_switches_apply_independently(
    spark, planted_lines, tmp_path, monkeypatch, switch
):
    captured_studies = []
    monkeypatch.setattr(
        studies, "sink_study", lambda study, _: captured_studies.append(study)
    )
    (tmp_path / "panel.csv").write_text("\n".join(planted_lines[:100]))
    paths = [str(tmp_path / name) for name in ("panel.csv", "ranking", "roc", "report")]
    cli.main(["analyse", *paths, "--direct", switch])
    (study,) = captured_studies
    assert (study.fitted.count() == study.census.train_rows) == (
        switch == "--unbalanced"
    )
    assert study.forest.categorical == ["hazardous_days"] * (switch == "--categorical")


def test_held_out_rows_do_not_leak_into_training(spark, planted_dir):
    copd_df = filter_cause(read_table(spark, planted_dir, "training_rows"), [COPD])
    perturbed_df = copd_df.withColumn(
        "pm25_days", copd_df["pm25_days"] * (1 - 9 * is_test_row().cast("int"))
    )
    baseline_forest, perturbed_forest = (
        run_study(df, settings=NO_CV_SETTINGS).forest for df in (copd_df, perturbed_df)
    )
    assert get_importance_values(perturbed_forest) == get_importance_values(
        baseline_forest
    )


def test_single_class_input_gives_null_auc_and_zero_importance(spark, tmp_path):
    lines = [
        dict(line_no=i, line_text=make_handover_line(good_days=i)) for i in range(30)
    ]
    ranking_df = studies.study_cross_validated(
        spark, write_tables(tmp_path, {"panel_lines": lines})
    )
    assert_same_rows(
        ranking_df.select(
            "feature_index", "importance_rank", "importance", "auc", "hard_auc"
        ),
        [(feature_idx, feature_idx + 1, 0.0, None, None) for feature_idx in range(15)],
    )


def test_cli_analyse_reports_learning_curve(spark, planted_lines, tmp_path):
    (tmp_path / "panel.csv").write_text("\n".join(planted_lines[:500]))
    paths = [str(tmp_path / name) for name in ("panel.csv", "ranking", "roc", "report")]
    cli.main(["analyse", *paths, "--folds", "2", "--curve-steps", "2"])
    assert read_pairs(tmp_path / "ranking")[0][0] == SIGNAL_FEATURE_BY_CAUSE[COPD]
    report = read_report(tmp_path / "report")
    assert list(report)[-4:] == ["confusion", "train_auc", "test_auc", "parameters"]
    assert [point.split(":")[0] for point in report["test_auc"].split()] == [
        "10",
        "210",
    ]


def test_ranks_each_cause_separately_and_skips_completed_on_restart(
    spark, sample_dir, tmp_path
):
    causes = ["Asthma", COPD, "No such cause"]
    ranking_df = studies.study_ranking_by_cause(
        spark, sample_dir, str(tmp_path), causes
    )
    counts_sql = f"""
        SELECT cause_name, count(*) AS row_count, sum(mortality_class) AS rise_count
        FROM ({loads_sql.CAUSE_PANEL})
        WHERE {" + ".join(FEATURES)} IS NOT NULL AND cause_name IN {tuple(causes)} GROUP BY 1"""
    top_features_df = ranking_df.filter("importance_rank = 1")
    assert_matches_sql(
        top_features_df.select("cause_name", "row_count", "rise_count"),
        sample_dir,
        counts_sql,
    )
    for top in top_features_df.collect():
        cause_dir = tmp_path / top.cause_name
        assert (
            read_pairs(cause_dir / "leading_feature")
            == read_pairs(cause_dir / "ranking")[:1]
        )
        assert read_pairs(cause_dir / "ranking")[0][0] == top.feature
        assert float(read_report(cause_dir / "report")["auc"]) == top.auc > 0.5
        assert read_pairs(cause_dir / "roc")[-1] == ["1.0", "1.0"]

    first_run_rows = ranking_df.collect()
    copd_mtimes = get_file_mtimes(tmp_path / COPD)
    shutil.rmtree(tmp_path / "Asthma")
    assert_same_rows(
        studies.study_ranking_by_cause(spark, sample_dir, str(tmp_path), causes),
        first_run_rows,
    )
    assert get_file_mtimes(tmp_path / COPD) == copd_mtimes
    top_k_df = studies.top_feature_by_cause(
        spark, sample_dir, str(tmp_path), causes, k=2
    )
    assert_same_rows(
        top_k_df, [row for row in first_run_rows if row.importance_rank <= 2]
    )


@pytest.mark.parametrize(
    "rises_from", [25, 75], ids=["rises_are_common", "rises_are_rare"]
)
def test_forecast_class_one_means_rise_regardless_of_minority_class(
    spark, tmp_path, rises_from
):
    data_dir = write_county_tables(tmp_path / "data", {COPD: rises_from})
    output_dir = str(tmp_path / "out")
    clean, polluted = sorted(
        studies.forecast_unlabelled_years(spark, data_dir, output_dir).collect()
    )
    assert (clean.key_id, clean.predicted_class) == ("2014, vale, place 0 county", 0)
    assert (polluted.key_id, polluted.predicted_class) == (
        "2016, vale, unknown county",
        1,
    )
    assert_same_rows(spark.read.parquet(f"{output_dir}/forecasts"), [clean, polluted])


def test_forecast_is_empty_for_single_class_input(spark, tmp_path):
    data_dir = write_county_tables(tmp_path, {COPD: 0})
    assert studies.forecast_unlabelled_years(spark, data_dir).collect() == []


def test_ranking_by_cause_requires_ten_rows_per_class(spark, tmp_path):
    data_dir = write_county_tables(tmp_path, {COPD: 90, "Asthma": 91, "Stroke": 9})
    ranking_df = studies.study_ranking_by_cause(spark, data_dir)
    assert_same_rows(
        ranking_df.select("cause_name", "rise_count").distinct(), [(COPD, 10)]
    )


def test_interrupted_study_resumes_with_same_study_and_run_ids(
    spark, planted_rows, odd_tables, tmp_path, monkeypatch
):
    def interrupt_second_run_commit(spark, source: str, target: str) -> None:
        if target.endswith(f"model_runs.parquet/run_id={max_run_id + 2}"):
            raise KeyboardInterrupt
        original_rename(spark, source, target)

    data_dir = write_tables(
        tmp_path / "data", odd_tables | {"training_rows": planted_rows}
    )
    max_run_id = max(run["run_id"] for run in odd_tables["model_runs"])
    original_rename = storage.rename
    baseline_dir = str(tmp_path / "unbroken")
    restarted_dir = str(tmp_path / "restarted")
    runs = sorted(run_log.record_final_fits(spark, data_dir, baseline_dir).collect())
    assert [run[:2] for run in runs] == [(max_run_id + 1, 8), (max_run_id + 2, 8)]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "rename", interrupt_second_run_commit)
        run_log.record_final_fits(spark, data_dir, restarted_dir)
    assert_same_rows(run_log.record_final_fits(spark, data_dir, restarted_dir), runs)
    for table_name in run_log.LOG_TABLES:
        actual_df, expected_df = (
            read_table(spark, log_dir, table_name).drop(
                "started_at", "finished_at", "scored_at"
            )
            for log_dir in (restarted_dir, baseline_dir)
        )
        assert_same_rows(actual_df, expected_df.collect())


def test_saved_forest_and_evaluation_jobs_read_logged_runs(
    spark, planted_dir, tmp_path
):
    log_dir = str(tmp_path)
    run_log.record_final_fits(spark, planted_dir, log_dir)
    runs = sorted(
        run_log.record_final_fits(spark, planted_dir, log_dir, study_id=3).collect()
    )
    assert [(run.run_id, run.study_id) for run in runs] == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]
    assert [run.cause_name for run in runs] == [COPD, "Stroke"] * 2
    assert all(run.auc > 0.8 and run.node_count > 8 for run in runs)

    top_features_df = saved_forests.leading_feature_across_runs(spark, log_dir)
    assert_same_rows(
        top_features_df.select("cause_name", "leading_feature"),
        SIGNAL_FEATURE_BY_CAUSE.items(),
    )
    auc_df = evaluation.evaluation_report(spark, log_dir).filter("metric = 'auc'")
    assert_same_rows(
        auc_df.select("run_id", "metric_value"), [(run.run_id, run.auc) for run in runs]
    )
