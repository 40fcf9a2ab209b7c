"""DuckDB reference queries for the evaluation jobs that compute exact results."""

from panelrisk.plans.shared_sql import render_per_column, rank_sum_auc

_PARAMETERS = (
    "max_bins",
    "max_depth",
    "num_trees",
    "min_node_rows",
    "feature_subset",
    "impurity",
)

_SCORED = """(
    SELECT *, probability[2] AS score, (probability[2] > 0.5)::INT AS prediction
    FROM scored_rows WHERE label IN (0, 1))"""

CONFUSION_CELLS = f"""
    SELECT run_id, cell.label, cell.prediction,
           count(*) FILTER (s.label = cell.label AND s.prediction = cell.prediction) AS row_count
    FROM {_SCORED} s, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, prediction)
    GROUP BY ALL"""

LABEL_METRICS = f"""
    SELECT run_id, positive AS label, count(*) FILTER (actual) AS support,
           coalesce(avg(actual::INT) FILTER (predicted), 0) AS precision_score,
           coalesce(avg(predicted::INT) FILTER (actual), 0) AS recall,
           avg(predicted::INT) FILTER (NOT actual) AS fpr,
           coalesce(2 * precision_score * recall / nullif(precision_score + recall, 0), 0) AS f1
    FROM (
        SELECT run_id, positive, label = positive AS actual, prediction = positive AS predicted
        FROM {_SCORED}, (VALUES (0), (1)) labels(positive))
    GROUP BY run_id, positive"""

AUC_AND_ACCURACY = f"""
    SELECT run_id, soft.row_count, soft.ones AS label_one_rows, soft.auc, hard.auc AS hard_auc,
           accuracy
    FROM {rank_sum_auc(_SCORED, "run_id")} soft
    JOIN {rank_sum_auc(f"(SELECT * REPLACE (prediction AS score) FROM {_SCORED})", "run_id")} hard
        USING (run_id)
    JOIN (SELECT run_id, avg((label = prediction)::INT) AS accuracy FROM {_SCORED} GROUP BY run_id)
        USING (run_id)"""

_THRESHOLDS = f"""(
    SELECT DISTINCT run_id, score, dense_rank() OVER upto AS point_no,
           sum(label) OVER upto AS tp, sum(1 - label) OVER upto AS fp,
           sum(label) OVER whole AS ones, sum(1 - label) OVER whole AS zeros,
           fp / nullif(zeros, 0) AS fpr, tp / nullif(ones, 0) AS tpr
    FROM {_SCORED}
    WINDOW whole AS (PARTITION BY run_id), upto AS (whole ORDER BY score DESC))"""

ROC_POINTS = f"""
    WITH points AS {_THRESHOLDS}
    SELECT run_id, point_no, score AS threshold, fpr, tpr FROM points
    UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM points
    UNION ALL SELECT run_id, count(*) + 1, NULL, 1, 1 FROM points GROUP BY run_id"""

BEST_CUTOFFS = f"""
    SELECT DISTINCT ON (run_id) run_id, score AS cutoff, tpr, fpr, (tp + fp)::BIGINT AS flagged_rows
    FROM {_THRESHOLDS} WHERE ones > 0 AND zeros > 0
    ORDER BY tp * zeros - fp * ones DESC, score DESC"""

_RATES = ("precision_score", "recall", "fpr", "f1")

REPORT_ENTRIES = f"""
    WITH metrics AS ({LABEL_METRICS}),
    cells AS (
        SELECT run_id, string_agg(row_count::VARCHAR, ' ' ORDER BY label, prediction) AS confusion
        FROM ({CONFUSION_CELLS}) GROUP BY run_id)
    SELECT run_id, unnest(range(1, 14))::INT AS entry_no,
           unnest(['fit_seconds', 'auc', 'precision', 'precision', 'recall', 'recall', 'fpr', 'fpr',
                   'f1', 'f1', 'hard_auc', 'confusion', 'parameters']) AS metric,
           unnest([NULL, NULL, 0, 1, 0, 1, 0, 1, 0, 1]) AS label,
           unnest([(epoch_us(finished_at) - epoch_us(started_at)) / 1e6, auc,
                   {render_per_column("m0.{name}, m1.{name}", _RATES)}, hard_auc]) AS metric_value,
           unnest(list_resize([NULL::VARCHAR], 11)
                  || [confusion, concat_ws(' ', {", ".join(_PARAMETERS)})]) AS detail
    FROM model_runs JOIN ({AUC_AND_ACCURACY}) USING (run_id) JOIN cells USING (run_id)
    JOIN metrics m0 USING (run_id) JOIN metrics m1 USING (run_id)
    WHERE fold_no IS NULL AND m0.label = 0 AND m1.label = 1"""

_SCORED_WITH_STATE = f"""(
    SELECT * FROM {_SCORED} JOIN model_runs USING (run_id)
    WHERE fold_no IS NULL AND state IS NOT NULL)"""

METRICS_BY_STATE = f"""
    SELECT cause_name, state, row_count, run_count, accuracy, auc
    FROM {rank_sum_auc(_SCORED_WITH_STATE, "cause_name, state")}
    JOIN (
        SELECT cause_name, state, count(DISTINCT run_id) AS run_count,
               avg((label = prediction)::INT) AS accuracy
        FROM {_SCORED_WITH_STATE} GROUP BY cause_name, state) USING (cause_name, state)"""

BEST_GRID_POINTS = f"""
    SELECT study_id, grid_point, avg(auc) AS mean_auc, count(*) AS fold_count,
           count(*) OVER (PARTITION BY study_id) AS point_count,
           {render_per_column("arg_min({name}, run_id) AS {name}", _PARAMETERS)}
    FROM {rank_sum_auc(_SCORED, "run_id")} JOIN model_runs USING (run_id)
    WHERE auc IS NOT NULL AND grid_point IS NOT NULL AND fold_no IS NOT NULL
    GROUP BY study_id, grid_point
    QUALIFY row_number() OVER (
        PARTITION BY study_id ORDER BY round(mean_auc, 9) DESC, grid_point) = 1"""
