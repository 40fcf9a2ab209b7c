"""DuckDB SQL queries for the studies' training data."""

from panelrisk.plans import shared_sql as shared

TRAINING_TABLE = f"SELECT * FROM {shared.HANDOVER_ROWS}"

TRAINING_PROFILE = f"""
    SELECT * FROM ({shared.class_profile(shared.HANDOVER_ROWS)})
    JOIN (
        SELECT mortality_class::INT AS mortality_class, stddev_samp(good_days) AS stddev_good_days
        FROM {shared.HANDOVER_ROWS} GROUP BY 1) USING (mortality_class)"""
