"""DuckDB reference queries for the preparation jobs that use no random sampling."""

from panelrisk.plans import shared_sql as shared

LABELLED_VECTORS = f"""
    SELECT row_id, cause_name, mortality_class,
           CASE WHEN avg(mortality_class) OVER (PARTITION BY cause_name) > 0.5
                THEN 1 - mortality_class ELSE mortality_class END AS label,
           [{shared.FEATURE_LIST}] AS features
    FROM {shared.COMPLETE_ROWS}"""

INDEXED_VECTORS = f"""
    WITH feature_values AS {shared.melt_features(shared.COMPLETE_ROWS)},
    slots AS (
        SELECT feature_index, count(DISTINCT value) <= 2 AS categorical,
               CASE WHEN bool_or(value = 0) THEN 0 ELSE min(value) END AS first_category
        FROM feature_values GROUP BY feature_index)
    SELECT row_id,
           list(CASE WHEN categorical THEN (value <> first_category)::DOUBLE ELSE value END
                ORDER BY feature_index) AS indexed_features,
           coalesce(list(feature_index::INT ORDER BY feature_index) FILTER (categorical), [])
               AS categorical_slots
    FROM feature_values JOIN slots USING (feature_index) GROUP BY row_id"""

PREFIX_BALANCE = f"""
    SELECT cause_name, count(*) OVER prefix AS prefix_size, row_id AS last_row_id,
           sum(mortality_class) OVER prefix::BIGINT AS rise_count,
           min(mortality_class) OVER prefix < max(mortality_class) OVER prefix AS both_classes
    FROM {shared.COMPLETE_ROWS}
    WINDOW prefix AS (PARTITION BY cause_name ORDER BY row_id)
    QUALIFY prefix_size % 100 = 10 AND prefix_size < count(*) OVER (PARTITION BY cause_name)"""
