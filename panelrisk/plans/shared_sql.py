"""DuckDB subqueries shared by the SQL statements of multiple jobs."""

from collections.abc import Sequence

from panelrisk.defaults import CAUSES, COPD
from panelrisk.schemas import FEATURES, MEASURES

# Unicode whitespace other than the ASCII space, for use inside a regex character class.
_WHITESPACE_CHARS = r"\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def render_per_column(
    template: str, columns: Sequence[str] = FEATURES, joint: str = ", "
) -> str:
    """Render ``template`` with each column's ``{name}`` and index ``{slot}``, joined by ``joint``."""
    return joint.join(
        template.format(name=name, slot=index) for index, name in enumerate(columns)
    )


def is_decimal(expr: str) -> str:
    return rf"coalesce(regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?'), false)"


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN TRY_CAST({expr} AS DOUBLE) END"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def rank_sum_auc(relation: str, group_keys: str) -> str:
    """Build a subquery for per-group ``row_count``, ``ones`` and Mann-Whitney rank-sum ROC AUC."""
    return f"""(
        SELECT {group_keys}, count(*) AS row_count, count(*) FILTER (label = 1) AS ones,
               (sum(mid_rank * label) - ones * (ones + 1) / 2)
                   / nullif(ones * (row_count - ones), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
            FROM {relation})
        GROUP BY {group_keys})"""


FEATURE_LIST = render_per_column("{name}")
FEATURE_INDEX_LOOKUP = (
    "(SELECT * FROM (VALUES "
    + render_per_column("({slot}, '{name}')")
    + ") v(feature_index, feature))"
)
MORTALITY_CLASS_EXPR = "CASE WHEN mx < n_mx THEN 1 ELSE 0 END"

FILE_STATES = """(
    SELECT source_file, location_name AS state FROM mortality_rates
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) = 1)"""

RATES = f"""(
    SELECT * REPLACE ({render_per_column(nan_to_null("{name}") + " AS {name}", ("mx", "mx_upper", "mx_lower"))}),
           lower(state) || ', '
               || lower(nullif(regexp_extract(location_name, '^[^{_WHITESPACE_CHARS}]*'), '')) AS county_key
    FROM mortality_rates JOIN {FILE_STATES} USING (source_file))"""

COUNTIES_OF_ANY_SEX = f"""(
    SELECT * FROM {RATES}
    WHERE ends_with(source_file, '.CSV') AND location_name <> state
      AND county_key IS NOT NULL AND cause_name IS NOT NULL AND year_id IS NOT NULL)"""

COUNTIES = f"(SELECT * FROM {COUNTIES_OF_ANY_SEX} WHERE sex = 'Both')"


def align_years(
    relation: str,
    join_keys: Sequence[str] = ("source_file", "county_key", "cause_name"),
) -> str:
    return f"""(
        WITH rates AS MATERIALIZED {relation}
        SELECT c.*, n.mx AS n_mx, p.mx AS p_mx, c.year_id || ', ' || c.county_key AS key_id
        FROM rates c
        JOIN rates n ON {render_per_column("n.{name} = c.{name}", join_keys, " AND ")} AND n.year_id = c.year_id + 1
        LEFT JOIN (SELECT * FROM rates WHERE year_id >= 1980) p
            ON {render_per_column("p.{name} = c.{name}", join_keys, " AND ")} AND p.year_id = c.year_id - 1
        WHERE c.year_id = 1980 OR (c.year_id <= 2013 AND p.year_id IS NOT NULL))"""


COPD_SERIES = align_years(f"(SELECT * FROM {COUNTIES} WHERE cause_name = '{COPD}')")

KEYED_AIR = """(
    SELECT *, year_text || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id
    FROM air_quality WHERE year_text IS DISTINCT FROM 'Year')"""

TYPED_AIR = f"""(
    SELECT * REPLACE ({render_per_column(parse_decimal("{name}") + " AS {name}", MEASURES)}) FROM {KEYED_AIR})"""


def panel(series: str) -> str:
    return f"""(
        SELECT a.* RENAME (line_no AS air_line_no), s.* EXCLUDE (state, key_id),
               {MORTALITY_CLASS_EXPR} AS mortality_class
        FROM {TYPED_AIR} a JOIN {series} s ON a.key_id = s.key_id)"""


COPD_PANEL = panel(COPD_SERIES)
FIVE_CAUSE_PANEL = panel(
    align_years(f"(SELECT * FROM {COUNTIES} WHERE cause_name IN {CAUSES})")
)

HANDOVER_LINES = f"""(
    SELECT *, CASE
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN len(field) <> 40 THEN 'field_count'
        WHEN field[40] = 'class' THEN 'header'
        WHEN NOT ({render_per_column(is_decimal("field[6 + {slot}]"), joint=" AND ")}) THEN 'bad_feature'
        WHEN field[40] NOT IN ('0', '1') THEN 'bad_class' END AS reason
    FROM (
        SELECT *, [
            CASE WHEN starts_with(raw, '"')
                 THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS field
        FROM panel_lines))"""

HANDOVER_ROWS = f"""(
    SELECT line_no, nullif(field[21], '') AS key_id,
           TRY_CAST(field[40] AS DOUBLE) AS mortality_class,
           {render_per_column("TRY_CAST(field[6 + {slot}] AS DOUBLE) AS {name}")}
    FROM {HANDOVER_LINES} WHERE reason IS NULL)"""

COMPLETE_ROWS = f"(SELECT * FROM training_rows WHERE {render_per_column('NOT isnan({name})', joint=' AND ')})"


def melt_features(relation: str) -> str:
    """Build a subquery that unpivots to ``feature_index``, ``feature`` and a nullable ``value``."""
    return f"""(
        SELECT *, unnest(range({len(FEATURES)})) AS feature_index,
               unnest([{render_per_column("'{name}'")}]) AS feature, unnest([{render_per_column(nan_to_null("{name}"))}]) AS value
        FROM {relation})"""


def class_profile(relation: str) -> str:
    return f"""
        SELECT mortality_class::INT AS mortality_class, count(*) AS row_count,
               avg(good_days) AS avg_good_days, avg(unhealthy_days) AS avg_unhealthy_days,
               avg(max_aqi) AS avg_max_aqi
        FROM {relation} GROUP BY 1"""


NODES = """(
    SELECT *, split_rule.*, label_counts[1] + label_counts[2] AS node_rows,
           split_rule IS NOT NULL AND left_child IS NOT NULL AND right_child IS NOT NULL AS splits
    FROM forest_nodes)"""

LATEST_FOREST_RUNS = """(
    SELECT cause_name, run_id FROM model_runs
    WHERE finished_at IS NOT NULL AND run_id IN (SELECT run_id FROM forest_nodes)
    QUALIFY row_number() OVER (
        PARTITION BY cause_name ORDER BY finished_at DESC, run_id DESC) = 1)"""


def forest_scores(relation: str) -> str:
    """Build an ``id``, ``score`` subquery from a relation with ``id``, ``run_id`` and features."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT id, [{FEATURE_LIST}] AS x, run_id, tree_no, node_no
            FROM {relation} JOIN forest_nodes USING (run_id) WHERE node_no = 0
            UNION ALL
            SELECT id, x, run_id, tree_no,
                   CASE WHEN x[feature_index + 1] <= threshold
                          OR list_contains(left_categories, x[feature_index + 1])
                        THEN left_child ELSE right_child END
            FROM walk JOIN {NODES} USING (run_id, tree_no, node_no) WHERE splits)
        SELECT id, avg(label_counts[2] / node_rows) AS score
        FROM walk JOIN {NODES} USING (run_id, tree_no, node_no) WHERE NOT splits GROUP BY id)"""
