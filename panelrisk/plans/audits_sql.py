"""DuckDB reference queries for the audit jobs."""

from panelrisk.defaults import COPD
from panelrisk.plans import shared_sql as shared
from panelrisk.plans.shared_sql import render_per_column
from panelrisk.schemas import AIR_FILE_SCHEMA, BAND_DAYS, MEASURES, POLLUTANT_DAYS

FILE_MANIFEST = f"""
    WITH files AS (
        SELECT source_file, ends_with(source_file, '.CSV') AS accepted, state,
               count(*) AS row_count, count(*) FILTER (location_name = state) AS total_rows,
               count(DISTINCT location_name) FILTER (location_name IS DISTINCT FROM state)
                   AS county_count,
               min(year_id) AS first_year, max(year_id) AS last_year
        FROM {shared.RATES} GROUP BY source_file, state)
    SELECT *, (SELECT count(*) FROM files o WHERE o.accepted AND o.state = f.state) AS state_files
    FROM files f"""

MORTALITY_FAULTS = f"""
    SELECT source_file, fault, count(*) AS faulty_rows, min(line_no) AS first_line_no, file_rows
    FROM (
        SELECT source_file, line_no, file_rows, unnest([
            CASE WHEN coalesce(location_name, '') = '' THEN 'no_location' END,
            CASE WHEN cause_name IS NULL THEN 'no_cause' END,
            CASE WHEN coalesce(sex, '') NOT IN ('Male', 'Female', 'Both') THEN 'bad_sex' END,
            CASE WHEN coalesce(year_id, 0) NOT BETWEEN 1980 AND 2014 THEN 'bad_year' END,
            CASE WHEN mx IS NULL THEN 'no_rate' END,
            CASE WHEN mx < 0 THEN 'negative_rate' END,
            CASE WHEN mx < mx_lower OR mx > mx_upper THEN 'outside_bounds' END]) AS fault
        FROM (SELECT *, count(*) OVER (PARTITION BY source_file) AS file_rows FROM {shared.RATES}))
    WHERE fault IS NOT NULL GROUP BY source_file, fault, file_rows"""

AIR_FAULTS = f"""
    SELECT * FROM (
        SELECT line_no, unnest([
            CASE WHEN key_id IS NULL OR NOT regexp_full_match(year_text, '[0-9]{{4}}')
                 THEN 'no_key' END,
            CASE WHEN NOT readable THEN 'unreadable' END,
            CASE WHEN readable AND ({render_per_column("{name} < 0", MEASURES, " OR ")}) THEN 'negative' END,
            CASE WHEN readable AND days_with_aqi > 366 THEN 'too_many_days' END,
            CASE WHEN readable AND round({" + ".join(BAND_DAYS)} - days_with_aqi, 9) <> 0
                 THEN 'band_sum' END,
            CASE WHEN readable AND round({" + ".join(POLLUTANT_DAYS)} - days_with_aqi, 9) <> 0
                 THEN 'pollutant_sum' END,
            CASE WHEN readable AND (median_aqi > p90_aqi OR p90_aqi > max_aqi) THEN 'aqi_order' END
        ]) AS fault, state, county, year_text
        FROM (
            SELECT *, {render_per_column("{name} IS NOT NULL", MEASURES, " AND ")} AS readable
            FROM {shared.TYPED_AIR}))
    WHERE fault IS NOT NULL
    UNION ALL
    SELECT line_no, 'header', state, county, year_text FROM air_quality WHERE year_text = 'Year'"""

_COLUMN_PROFILE_TEMPLATE = f"""
    SELECT '{{name}}' AS column_name, count(*) - count({{name}}) AS null_count,
           count(*) FILTER (regexp_full_match({{name}}, '-?[0-9]+')) AS integer_count,
           count(*) FILTER (regexp_full_match({{name}}, '-?[0-9]+[.][0-9]+')) AS decimal_count,
           count({{name}}) - integer_count - decimal_count AS text_count,
           CASE WHEN text_count > 0 OR count({{name}}) = 0 THEN 'string'
                WHEN decimal_count > 0 THEN 'double' ELSE 'integer' END AS inferred_type,
           min(line_no) FILTER ({{name}} IS NOT NULL AND NOT {shared.is_decimal("{name}")})
               AS first_text_line
    FROM {shared.KEYED_AIR}"""

AIR_COLUMN_TYPES = render_per_column(
    _COLUMN_PROFILE_TEMPLATE, AIR_FILE_SCHEMA.names, " UNION ALL "
)

DUPLICATE_COUNTY_YEARS = f"""
    SELECT cause_name, county_key, year_id, count(*) AS row_count,
           count(DISTINCT source_file) AS file_count, count(DISTINCT location_id) AS location_count,
           count(DISTINCT age_id) AS age_count, min(mx) AS min_mx, max(mx) AS max_mx,
           coalesce(min_mx < max_mx, false) AS conflicting
    FROM {shared.COUNTIES} GROUP BY cause_name, county_key, year_id HAVING count(*) > 1"""

YEAR_GAPS = f"""
    WITH present AS (
        SELECT cause_name, county_key, year_id FROM {shared.COUNTIES}
        WHERE year_id BETWEEN 1980 AND 2014),
    absent AS (
        SELECT cause_name, county_key, unnest(range(1980, 2015))::INT AS year_id
        FROM (SELECT DISTINCT cause_name, county_key FROM present)
        EXCEPT SELECT * FROM present)
    SELECT cause_name, county_key, min(year_id) AS first_missing, max(year_id) AS last_missing,
           count(*)::INT AS missing_years
    FROM (
        SELECT *, year_id - row_number() OVER (PARTITION BY cause_name, county_key ORDER BY year_id)
                      AS run
        FROM absent)
    GROUP BY cause_name, county_key, run"""

FLIPPED_LABELS = f"""
    WITH years AS (
        SELECT cause_name, county_key, year_id, first(mx ORDER BY source_file, line_no) AS old_mx,
               last(mx ORDER BY source_file, line_no) AS new_mx
        FROM {shared.COUNTIES} GROUP BY ALL)
    SELECT c.*, CASE WHEN c.old_mx < n.old_mx THEN 1 ELSE 0 END AS old_class,
           CASE WHEN c.new_mx < n.new_mx THEN 1 ELSE 0 END AS new_class
    FROM years c JOIN years n
        ON n.cause_name = c.cause_name AND n.county_key = c.county_key AND n.year_id = c.year_id + 1
    WHERE c.year_id BETWEEN 1980 AND 2013 AND old_class <> new_class"""

LINE_STATUSES = f"""
    SELECT coalesce(reason, CASE len(string_split(line_text, ',')) WHEN 42 THEN 'sound'
                                 ELSE 'shifted' END) AS status,
           count(*) AS line_count, count(DISTINCT line_text) AS distinct_lines,
           min(line_no) AS first_line_no
    FROM {shared.HANDOVER_LINES} GROUP BY status"""

JOIN_COVERAGE = f"""
    SELECT lower(state) AS state, year_id, count(DISTINCT county_key) AS county_count,
           count(DISTINCT county_key) FILTER (has_air) AS matched_count,
           matched_count / county_count AS coverage
    FROM (
        SELECT *,
               year_id || ', ' || county_key IN (SELECT key_id FROM {shared.KEYED_AIR}) AS has_air
        FROM {shared.COUNTIES})
    GROUP BY 1, 2"""

UNMATCHED_COUNTIES = f"""
    SELECT * FROM (
        SELECT county_key, 'mortality' AS side, count(*) AS row_count,
               count(DISTINCT year_id) AS year_count
        FROM {shared.COUNTIES} GROUP BY 1
        UNION ALL
        SELECT lower(state || ', ' || county || ' county'), 'air', count(*),
               count(DISTINCT year_text)
        FROM {shared.KEYED_AIR} WHERE key_id IS NOT NULL GROUP BY 1)
    QUALIFY count(*) OVER (PARTITION BY county_key) = 1"""

ATTRITION_FUNNEL = f"""
    WITH accepted AS (SELECT * FROM {shared.RATES} WHERE ends_with(source_file, '.CSV')),
    cause AS (SELECT * FROM accepted WHERE cause_name = '{COPD}'),
    counties AS (SELECT * FROM cause WHERE (location_name = state) IS NOT TRUE),
    both_sexes AS (SELECT * FROM counties WHERE sex = 'Both'),
    joined AS {shared.COPD_PANEL}
    SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_no) AS row_change
    FROM (
        SELECT 1 AS stage_no, 'delivered' AS stage, count(*) AS row_count FROM mortality_rates
        UNION ALL SELECT 2, 'accepted', count(*) FROM accepted
        UNION ALL SELECT 3, 'cause', count(*) FROM cause
        UNION ALL SELECT 4, 'counties', count(*) FROM counties
        UNION ALL SELECT 5, 'both_sexes', count(*) FROM both_sexes
        UNION ALL SELECT 6, 'keyed', count(county_key) FROM both_sexes
        UNION ALL SELECT 7, 'aligned', count(*) FROM {shared.COPD_SERIES}
        UNION ALL SELECT 8, 'joined', count(*) FROM joined
        UNION ALL SELECT 9, 'complete', count({render_per_column("{name}", joint=" + ")}) FROM joined)"""
