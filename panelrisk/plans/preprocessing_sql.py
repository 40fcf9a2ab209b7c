"""DuckDB reference queries for the preprocessing jobs."""

from panelrisk import schemas
from panelrisk.plans import shared_sql as shared

MORTALITY_SERIES = (
    f"SELECT {', '.join(schemas.SERIES_SCHEMA.names)} FROM {shared.COPD_SERIES}"
)

KEYED_AIR_ROWS = f"SELECT * FROM {shared.KEYED_AIR}"

LABELLED_PANEL = (
    f"SELECT {', '.join(schemas.PANEL_SCHEMA.names)} FROM {shared.COPD_PANEL}"
)

PANEL_CLASS_PROFILE = shared.class_profile(shared.COPD_PANEL)

ANY_SUFFIX_PANEL = f"""
    SELECT key_id, suffix, a.line_no AS air_line_no, year_id, mx, n_mx,
           {shared.MORTALITY_CLASS_EXPR} AS mortality_class
    FROM (SELECT *, unnest(['county', 'parish', 'borough', 'city']) AS suffix FROM air_quality) a
    JOIN {shared.COPD_SERIES} s
        ON key_id = year_text || ', ' || lower(a.state) || ', ' || lower(county) || ' ' || suffix"""

STACKED_ROWS = """
    SELECT source_file, line_no,
           row_number() OVER (ORDER BY source_file, line_no) - 1 AS row_index,
           row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS file_row_index,
           location_name, cause_name, sex, year_id
    FROM mortality_rates WHERE ends_with(source_file, '.CSV')"""
