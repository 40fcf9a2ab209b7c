"""DuckDB reference queries for the expected table contents after each load."""

from panelrisk.plans import shared_sql as shared
from panelrisk.schemas import MEASURES

COUNTY_RATES = f"""
    SELECT source_file, line_no, state, county_key, cause_name, year_id, mx
    FROM {shared.COUNTIES}"""

CURRENT_RATES = f"""
    SELECT location_id, cause_id, sex_id, age_id, year_id, source_file, line_no, location_name,
           mx, mx_upper, mx_lower
    FROM {shared.RATES}
    WHERE ends_with(source_file, '.CSV') AND location_id IS NOT NULL AND cause_id IS NOT NULL
      AND sex_id IS NOT NULL AND age_id IS NOT NULL AND year_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, cause_id, sex_id, age_id, year_id
        ORDER BY source_file DESC, line_no DESC) = 1"""

CURRENT_AIR = f"""
    SELECT key_id, line_no, state, county, TRY_CAST(year_text AS INT) AS year_id,
           {", ".join(MEASURES)}
    FROM {shared.TYPED_AIR}
    WHERE key_id IS NOT NULL AND regexp_full_match(year_text, '[0-9]{{4}}')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY key_id)"""

CAUSE_PANEL = f"""
    SELECT cause_name, key_id, state, county, year_id, mx, p_mx, n_mx, mortality_class,
           {shared.FEATURE_LIST}
    FROM {shared.FIVE_CAUSE_PANEL}"""

_LATEST_COUNTIES = f"""(
    SELECT * FROM {shared.COUNTIES}
    QUALIFY row_number() OVER (
        PARTITION BY cause_name, county_key, year_id
        ORDER BY source_file DESC, line_no DESC) = 1)"""

REVISED_PANEL = f"""
    SELECT cause_name, county_key, year_id, air_line_no, mx, p_mx, n_mx,
           {shared.MORTALITY_CLASS_EXPR} AS mortality_class
    FROM {shared.align_years(_LATEST_COUNTIES, ("cause_name", "county_key"))}
    JOIN (SELECT key_id, max(line_no) AS air_line_no FROM {shared.KEYED_AIR} GROUP BY key_id)
        USING (key_id)"""

PANEL_YEARS = f"""
    SELECT cause_name, year_id, count(*) AS row_count, count(DISTINCT key_id) AS key_count,
           count(*) FILTER (mortality_class = 1) AS rise_count, avg(n_mx) AS mean_n_mx,
           CASE WHEN year_id = 2013 THEN 2 ELSE 1 END AS load_no
    FROM {shared.FIVE_CAUSE_PANEL} GROUP BY cause_name, year_id"""
