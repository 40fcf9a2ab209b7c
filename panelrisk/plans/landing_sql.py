"""DuckDB reference query for the schema inference load."""

from panelrisk.plans import shared_sql as shared

INFERRED_COLUMNS = rf"""
    WITH cells AS (
        SELECT line_no, field[40] = 'class' AS is_header, unnest(range(40)) AS field_no,
               unnest(field) AS text
        FROM {shared.HANDOVER_LINES} WHERE len(field) = 40),
    summaries AS (
        SELECT field_no, nullif(arg_min(text, line_no) FILTER (is_header), '') AS column_name,
               CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')
                                  AND TRY_CAST(value AS BIGINT) IS NOT NULL)
                         FILTER (value IS NOT NULL) THEN 'integer'
                    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'))
                         THEN 'double'
                    ELSE 'string' END AS inferred_type,
               count(value) AS value_count,
               count(*) FILTER (NOT is_header AND value IS NULL) AS missing_count,
               min(TRY_CAST(value AS DOUBLE)) AS low, max(TRY_CAST(value AS DOUBLE)) AS high
        FROM range(40) numbers(field_no)
        LEFT JOIN (SELECT *, if(is_header OR text IN ('', 'N/A'), NULL, text) AS value FROM cells)
            USING (field_no)
        GROUP BY field_no)
    SELECT field_no::INT AS field_no, column_name, inferred_type, value_count, missing_count,
           if(inferred_type = 'string', NULL, low) AS min_value,
           if(inferred_type = 'string', NULL, high) AS max_value
    FROM summaries"""
