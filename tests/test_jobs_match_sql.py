"""Compare each batch job with exact results to its reference SQL, on sample and dirty data."""

import re

import pytest

from panelrisk.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    loads,
    loads_sql,
    preparation,
    preparation_sql,
    saved_forests,
    saved_forests_sql,
    studies,
    studies_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    loads.five_cause_panel_table: loads_sql.CAUSE_PANEL,
    loads.mortality_county_load: loads_sql.COUNTY_RATES,
    loads.mortality_revision_upsert: loads_sql.CURRENT_RATES,
    loads.air_revision_upsert: loads_sql.CURRENT_AIR,
    loads.panel_latest_revisions: loads_sql.REVISED_PANEL,
    loads.panel_append_new_year: loads_sql.PANEL_YEARS,
    audits.state_file_manifest: audits_sql.FILE_MANIFEST,
    audits.mortality_row_checks: audits_sql.MORTALITY_FAULTS,
    audits.air_row_checks: audits_sql.AIR_FAULTS,
    audits.air_column_types: audits_sql.AIR_COLUMN_TYPES,
    audits.duplicate_county_years: audits_sql.DUPLICATE_COUNTY_YEARS,
    audits.series_year_gaps: audits_sql.YEAR_GAPS,
    audits.revision_label_changes: audits_sql.FLIPPED_LABELS,
    audits.handover_line_audit: audits_sql.LINE_STATUSES,
    audits.join_coverage_by_year: audits_sql.JOIN_COVERAGE,
    audits.unmatched_counties: audits_sql.UNMATCHED_COUNTIES,
    audits.panel_attrition_funnel: audits_sql.ATTRITION_FUNNEL,
    preparation.feature_vectors_with_labels: preparation_sql.LABELLED_VECTORS,
    preparation.categorical_feature_index: preparation_sql.INDEXED_VECTORS,
    preparation.training_prefix_balance: preparation_sql.PREFIX_BALANCE,
    studies.training_table_load: studies_sql.TRAINING_TABLE,
    studies.training_view_profile: studies_sql.TRAINING_PROFILE,
    saved_forests.saved_forest_splits: saved_forests_sql.CONTINUOUS_SPLITS,
    saved_forests.saved_forest_ranking: saved_forests_sql.FOREST_RANKINGS,
    saved_forests.saved_forest_scoring: saved_forests_sql.ROW_SCORES,
    saved_forests.score_explanations: saved_forests_sql.SCORE_EFFECTS,
    saved_forests.saved_forest_leaf_rules: saved_forests_sql.LEAF_RULES,
    saved_forests.split_threshold_summary: saved_forests_sql.THRESHOLD_SUMMARY,
    saved_forests.leading_feature_across_runs: saved_forests_sql.TOP_FEATURES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.metrics_by_label: evaluation_sql.LABEL_METRICS,
    evaluation.auc_and_accuracy: evaluation_sql.AUC_AND_ACCURACY,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.best_score_cutoff: evaluation_sql.BEST_CUTOFFS,
    evaluation.evaluation_report: evaluation_sql.REPORT_ENTRIES,
    evaluation.model_quality_by_state: evaluation_sql.METRICS_BY_STATE,
    evaluation.best_grid_point_params: evaluation_sql.BEST_GRID_POINTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_dirty_data_with_many_partitions(
    spark, odd_dir, many_slices, job
):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job]) > 0


@parametrize_jobs
def test_matches_sql_on_sample_data_without_udfs_or_cross_joins(
    spark, sample_dir, plans, job
):
    assert assert_matches_sql(job(spark, sample_dir), sample_dir, SQL_BY_JOB[job]) > 0
    for plan in plans:
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan), plan


def test_response_curves_match_brute_force_scoring(spark, odd_dir, many_slices):
    curves_df = saved_forests.exposure_response_curves(spark, odd_dir)
    assert assert_matches_sql(curves_df, odd_dir, saved_forests_sql.RESPONSE_CURVES) > 0
