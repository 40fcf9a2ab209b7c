"""DuckDB SQL equivalents of the saved-forest jobs."""

from panelrisk.plans import shared_sql as shared

CONTINUOUS_SPLITS = f"""
    SELECT run_id, tree_no,
           (count(*) OVER (PARTITION BY run_id, tree_no ORDER BY node_no) - 1)::INT AS split_no,
           feature_index, feature, threshold, gain
    FROM {shared.NODES} LEFT JOIN {shared.FEATURE_INDEX_LOOKUP} USING (feature_index)
    WHERE threshold IS NOT NULL"""

FOREST_RANKINGS = f"""
    WITH shares AS (
        SELECT run_id, feature_index,
               gain * node_rows / sum(gain * node_rows) OVER (PARTITION BY run_id, tree_no)
                   / count(DISTINCT tree_no) OVER (PARTITION BY run_id) AS share
        FROM {shared.NODES} WHERE gain IS NOT NULL AND feature_index IS NOT NULL)
    SELECT run_id, feature_index, feature, coalesce(sum(share), 0) AS importance,
           row_number() OVER (
               PARTITION BY run_id ORDER BY round(importance, 12) DESC, feature_index
           )::INT AS importance_rank
    FROM (SELECT DISTINCT run_id, feature_index, feature FROM forest_nodes, {shared.FEATURE_INDEX_LOOKUP})
    LEFT JOIN shares USING (run_id, feature_index)
    GROUP BY run_id, feature_index, feature"""

_ROWS_WITH_FOREST = f"""(
    SELECT *, row_id AS id
    FROM {shared.COMPLETE_ROWS} JOIN {shared.LATEST_FOREST_RUNS} USING (cause_name))"""

ROW_SCORES = f"""
    SELECT row_id, cause_name, run_id, score, (round(score, 9) > 0.5)::INT AS prediction
    FROM {_ROWS_WITH_FOREST} JOIN {shared.forest_scores(_ROWS_WITH_FOREST)} USING (id)"""

SCORE_EFFECTS = f"""
    WITH RECURSIVE nodes AS (SELECT *, label_counts[2] / node_rows AS share FROM {shared.NODES}),
    walk AS (
        SELECT row_id, cause_name, [{shared.FEATURE_LIST}] AS x, run_id, tree_no, node_no,
               NULL::INT AS moved_by, 0::DOUBLE AS share_before
        FROM {_ROWS_WITH_FOREST} JOIN nodes USING (run_id) WHERE node_no = 0
        UNION ALL
        SELECT row_id, cause_name, x, run_id, tree_no,
               CASE WHEN x[feature_index + 1] <= threshold
                      OR list_contains(left_categories, x[feature_index + 1])
                    THEN left_child ELSE right_child END,
               feature_index, share
        FROM walk JOIN nodes USING (run_id, tree_no, node_no) WHERE splits),
    totals AS (
        SELECT row_id, cause_name, run_id, avg(share) FILTER (NOT splits) AS score,
               avg(share) FILTER (node_no = 0) AS base_score,
               count(*) FILTER (node_no = 0) AS trees,
               [{shared.render_per_column("sum(if(moved_by = {slot}, share - share_before, 0))")}] AS credits
        FROM walk JOIN nodes USING (run_id, tree_no, node_no) GROUP BY ALL)
    SELECT row_id, cause_name, run_id, score, base_score,
           [{shared.render_per_column("'{name}'")}][list_position(sizes, nullif(list_max(sizes), 0))]
               AS main_feature,
           {shared.render_per_column("credits[{slot} + 1] / trees AS {name}_effect")}
    FROM (SELECT *, [round(abs(credit / trees), 9) FOR credit IN credits] AS sizes FROM totals)"""

_DECILE_LEVELS = f"""(
    SELECT DISTINCT cause_name, feature, ordered[(k * len(ordered) + 9) // 10] AS feature_value
    FROM (
        SELECT cause_name, feature, list(value ORDER BY value) AS ordered
        FROM {shared.melt_features(_ROWS_WITH_FOREST)} GROUP BY ALL), range(1, 10) tenths(k))"""

_PERTURBED_ROWS = f"""(
    SELECT {{'row_id': row_id, 'cause': cause_name, 'feature': feature, 'value': feature_value}}
               AS id,
           run_id, {shared.render_per_column("if(feature = '{name}', feature_value, {name}) AS {name}")}
    FROM {_ROWS_WITH_FOREST} JOIN {_DECILE_LEVELS} USING (cause_name))"""

RESPONSE_CURVES = f"""
    SELECT cause_name, id.feature AS feature, id.value AS feature_value, run_id,
           count(*) AS row_count, avg(score) AS mean_score
    FROM {shared.forest_scores(_PERTURBED_ROWS)} JOIN {shared.LATEST_FOREST_RUNS} ON cause_name = id.cause
    GROUP BY ALL"""

LEAF_RULES = f"""
    WITH RECURSIVE edges AS (
        SELECT run_id, tree_no, node_no AS parent, feature_index, threshold,
               unnest([left_child, right_child]) AS child, unnest(['L', 'R']) AS turn
        FROM {shared.NODES} WHERE splits),
    ways AS (
        SELECT run_id, tree_no, node_no, '' AS turns FROM forest_nodes WHERE node_no = 0
        UNION ALL
        SELECT run_id, tree_no, child, turns || turn
        FROM ways JOIN edges USING (run_id, tree_no) WHERE parent = node_no),
    placed AS (SELECT * FROM ways JOIN {shared.NODES} USING (run_id, tree_no, node_no))
    SELECT run_id, tree_no, leaf.node_no, above.feature_index,
           max(above.threshold) FILTER (starts_with(leaf.turns, above.turns || 'R')) AS more_than,
           min(above.threshold) FILTER (starts_with(leaf.turns, above.turns || 'L')) AS at_most,
           leaf.turns, length(leaf.turns)::INT AS depth, leaf.node_rows AS leaf_rows,
           leaf.label_counts[2] / leaf.node_rows AS label_one_share
    FROM placed leaf JOIN placed above USING (run_id, tree_no)
    WHERE NOT leaf.splits AND above.splits AND above.threshold IS NOT NULL
      AND starts_with(leaf.turns, above.turns)
    GROUP BY ALL"""

THRESHOLD_SUMMARY = f"""
    SELECT cause_name, feature, count(*) AS split_count, count(DISTINCT run_id) AS forest_count,
           min(threshold) AS min_threshold, max(threshold) AS max_threshold,
           first(threshold ORDER BY uses DESC, threshold) AS common_threshold,
           sum(threshold * gain * node_rows) / sum(gain * node_rows) AS weighted_threshold
    FROM (
        SELECT *, count(*) OVER (PARTITION BY cause_name, feature, threshold) AS uses
        FROM {shared.NODES} JOIN model_runs USING (run_id)
        LEFT JOIN {shared.FEATURE_INDEX_LOOKUP} USING (feature_index)
        WHERE threshold IS NOT NULL)
    GROUP BY cause_name, feature"""

TOP_FEATURES = f"""
    WITH means AS (
        SELECT cause_name, feature, count(*) AS forest_count, avg(importance) AS mean,
               count(*) FILTER (importance_rank = 1) AS times_first,
               row_number() OVER (
                   PARTITION BY cause_name ORDER BY round(mean, 12) DESC, feature_index) AS place
        FROM (
            SELECT * FROM ({FOREST_RANKINGS})
            QUALIFY sum(importance) OVER (PARTITION BY run_id) > 0)
        JOIN model_runs USING (run_id)
        GROUP BY cause_name, feature, feature_index)
    SELECT cause_name, a.forest_count, a.feature AS leading_feature, a.mean AS leading_importance,
           b.feature AS second_feature, b.mean AS second_importance, a.times_first
    FROM means a JOIN means b USING (cause_name) WHERE a.place = 1 AND b.place = 2"""
