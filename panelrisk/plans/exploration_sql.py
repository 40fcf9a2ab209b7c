"""DuckDB reference queries for the exploration jobs with exact results."""

from panelrisk.plans import shared_sql as shared

_FEATURE_VALUES = shared.melt_features("training_rows")
_NON_NULL_VALUES = f"(SELECT * FROM {_FEATURE_VALUES} WHERE value IS NOT NULL)"


def _correlation(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def _entropy(positive_count: str, row_count: str) -> str:
    prob = f"(({positive_count}) / ({row_count}))"
    return f"""CASE WHEN ({positive_count}) IN (0, {row_count}) THEN 0
                    ELSE -{prob} * log2({prob}) - (1 - {prob}) * log2(1 - {prob}) END"""


CLASS_BALANCE = """
    SELECT cause_name, count(*) AS row_count, count(*) FILTER (mortality_class = 1) AS rise_count,
           CASE WHEN 2 * rise_count > row_count THEN 1 ELSE 0 END AS label_zero_class,
           greatest(rise_count, row_count - rise_count) AS label_zero_rows,
           row_count - label_zero_rows AS label_one_rows,
           label_one_rows / row_count AS minority_share
    FROM training_rows GROUP BY cause_name"""

CLASS_MEANS = f"""
    SELECT cause_name, feature,
           count(value) FILTER (mortality_class = 1) AS rise_values,
           avg(value) FILTER (mortality_class = 1) AS rise_mean,
           count(value) FILTER (mortality_class = 0) AS other_values,
           avg(value) FILTER (mortality_class = 0) AS other_mean
    FROM {_FEATURE_VALUES} GROUP BY cause_name, feature"""

FEATURE_SUMMARIES = f"""
    SELECT cause_name, feature, count(value) AS value_count,
           count(*) FILTER (value IS NULL) AS missing_count, avg(value) AS mean,
           stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
    FROM {_FEATURE_VALUES} GROUP BY cause_name, feature"""

FEATURE_CORRELATIONS = f"""
    SELECT cause_name, feature_a, feature_b, count(*) AS row_count,
           {_correlation("a", "b")} AS correlation
    FROM (
        SELECT cause_name, v.feature AS feature_a, s.feature AS feature_b, value AS a,
               [{shared.FEATURE_LIST}][s.feature_index + 1] AS b
        FROM {shared.melt_features(shared.COMPLETE_ROWS)} v
        JOIN {shared.FEATURE_INDEX_LOOKUP} s ON v.feature_index < s.feature_index)
    GROUP BY cause_name, feature_a, feature_b"""

_VALUES_AS_SCORES = (
    f"(SELECT *, value AS score, mortality_class AS label FROM {_NON_NULL_VALUES})"
)

FEATURE_AUCS = f"""
    SELECT cause_name, feature, coalesce(row_count, 0) AS value_count, auc,
           greatest(auc, 1 - auc) AS strength,
           row_number() OVER (
               PARTITION BY cause_name ORDER BY round(strength, 9) DESC NULLS LAST, feature_index
           )::INT AS strength_rank
    FROM (SELECT DISTINCT cause_name, feature, feature_index FROM {_FEATURE_VALUES})
    LEFT JOIN {shared.rank_sum_auc(_VALUES_AS_SCORES, "cause_name, feature")}
        USING (cause_name, feature)"""

BEST_SPLITS = f"""
    WITH sides AS (
        SELECT DISTINCT cause_name, feature, value,
               count(*) OVER upto AS left_rows, sum(mortality_class) OVER upto AS left_ones,
               count(*) OVER whole AS n, sum(mortality_class) OVER whole AS ones
        FROM {_NON_NULL_VALUES}
        WINDOW whole AS (PARTITION BY cause_name, feature), upto AS (whole ORDER BY value)),
    gains AS (
        SELECT *, {_entropy("ones", "n")} - left_rows / n * {_entropy("left_ones", "left_rows")}
                  - (n - left_rows) / n * {_entropy("ones - left_ones", "n - left_rows")} AS gain
        FROM sides)
    SELECT cause_name, feature, best.value AS best_threshold, round(best.gain, 9) AS best_gain,
           best.left_rows, middle.value AS median_threshold, round(middle.gain, 9) AS median_gain
    FROM (
        SELECT DISTINCT ON (cause_name, feature) * FROM gains WHERE left_rows < n
        ORDER BY round(gain, 12) DESC, value) best
    JOIN (
        SELECT DISTINCT ON (cause_name, feature) * FROM gains WHERE left_rows >= n / 2
        ORDER BY value) middle USING (cause_name, feature)"""

EXPOSURE_DECILES = f"""
    SELECT cause_name, feature, decile, min(value) AS min_value, max(value) AS max_value,
           count(*) AS row_count, avg(mortality_class) AS rise_share
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (whole ORDER BY value) - 1) // count(*) OVER whole)::INT
                      AS decile
        FROM {_NON_NULL_VALUES} WINDOW whole AS (PARTITION BY cause_name, feature))
    GROUP BY cause_name, feature, decile"""

RATE_CORRELATIONS = f"""
    WITH panel_values AS {shared.melt_features(shared.FIVE_CAUSE_PANEL)}
    SELECT cause_name, feature, coalesce(row_count, 0) AS row_count, rate_corr, change_corr
    FROM (SELECT DISTINCT cause_name, feature FROM panel_values)
    LEFT JOIN (
        SELECT cause_name, feature, count(*) AS row_count,
               {_correlation("value", "mx")} AS rate_corr,
               {_correlation("value", "n_mx - mx")} AS change_corr
        FROM panel_values WHERE value + mx + n_mx IS NOT NULL GROUP BY cause_name, feature
    ) USING (cause_name, feature)"""

_SERIES_OF_ANY_SEX = shared.align_years(
    shared.COUNTIES_OF_ANY_SEX, ("source_file", "county_key", "cause_name", "sex")
)

STATE_YEAR_RISES = f"""
    SELECT state, cause_name, sex, year_id, count(*) AS row_count,
           count(*) FILTER (n_mx > mx) AS rises, count(*) FILTER (n_mx = mx) AS ties,
           count(*) FILTER (n_mx < mx) AS falls, count(*) - count(n_mx - mx) AS unknowns,
           rises / row_count AS rise_share
    FROM {_SERIES_OF_ANY_SEX} GROUP BY state, cause_name, sex, year_id"""

BASELINE_OUTCOMES = f"""
    SELECT cause_name,
           count(*) FILTER (p_mx < mx AND mx < n_mx) AS tp,
           count(*) FILTER (p_mx < mx AND mx >= n_mx) AS fp,
           count(*) FILTER (p_mx >= mx AND mx < n_mx) AS fn,
           count(*) FILTER (p_mx >= mx AND mx >= n_mx) AS tn,
           (tp + tn) / count(*) AS accuracy,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
    FROM {shared.FIVE_CAUSE_PANEL} WHERE p_mx + mx + n_mx IS NOT NULL GROUP BY cause_name"""
