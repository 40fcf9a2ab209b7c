"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from panelrisk.defaults import COPD
from panelrisk.plans import shared_sql as shared
from panelrisk.plans.shared_sql import render_per_column
from panelrisk.schemas import MEASURES

DISTINCT_REPORTS = f"""
    SELECT DISTINCT key_id, TRY_CAST(year_text AS INT) AS year_id, {", ".join(MEASURES)}
    FROM {shared.TYPED_AIR}
    WHERE key_id IS NOT NULL AND regexp_full_match(year_text, '[0-9]{{4}}')
      AND {render_per_column("{name} IS NOT NULL", MEASURES, " AND ")}"""

JOINED_PANEL = f"""
    SELECT air_line_no, key_id, {shared.FEATURE_LIST}, mx, n_mx, mortality_class
    FROM {shared.COPD_PANEL}"""

_VALID_AIR_ROWS = f"""(
    SELECT line_no AS id, state, county, year_text, run_id,
           {render_per_column(shared.parse_decimal("{name}") + " AS {name}")}
    FROM air_quality, {shared.LATEST_FOREST_RUNS}
    WHERE cause_name = '{COPD}'
      AND {render_per_column(shared.is_decimal("air_quality.{name}"), joint=" AND ")})"""

AIR_SCORES = f"""
    SELECT id AS line_no, state, county, year_text, run_id, score
    FROM {_VALID_AIR_ROWS} JOIN {shared.forest_scores(_VALID_AIR_ROWS)} USING (id)"""

RISE_LABELS = f"""
    WITH rates AS (
        SELECT DISTINCT ON (location_id, cause_id, year_id) location_id, cause_id, year_id, mx
        FROM {shared.RATES} WHERE ends_with(source_file, '.CSV') AND sex = 'Both'
        ORDER BY source_file DESC, line_no DESC)
    SELECT *, {shared.MORTALITY_CLASS_EXPR} AS mortality_class
    FROM rates
    JOIN (SELECT location_id, cause_id, year_id - 1 AS year_id, mx AS n_mx FROM rates)
        USING (location_id, cause_id, year_id)
    WHERE year_id BETWEEN 1980 AND 2013"""

DAILY_CONFUSION = """
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
           count(*) FILTER (label = 1 AND probability[2] > 0.5) AS tp,
           count(*) FILTER (label = 0 AND probability[2] > 0.5) AS fp,
           count(*) FILTER (label = 1 AND probability[2] <= 0.5) AS fn,
           count(*) FILTER (label = 0 AND probability[2] <= 0.5) AS tn,
           count(*) FILTER ((label IN (0, 1)) IS NOT TRUE) AS unlabelled,
           (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
    FROM scored_rows GROUP BY run_id, score_date"""

CLASS_PROFILE = f"""
    SELECT mortality_class, row_count, row_count / sum(row_count) OVER () AS class_share,
           avg_good_days, avg_unhealthy_days, avg_max_aqi
    FROM ({shared.class_profile(shared.HANDOVER_ROWS)})"""
