"""Generators for small test tables. All names, values and data quality issues are synthetic."""

import csv
import io
import itertools
import math
import random
from datetime import datetime, timedelta, timezone

from panelrisk.defaults import COPD
from panelrisk.schemas import (
    AIR_FILE_SCHEMA,
    BAND_DAYS,
    HEADER_TO_COLUMN,
    FEATURES,
    PANEL_SCHEMA,
    POLLUTANT_DAYS,
)

HEADER_OF_COLUMN = {column: header for header, column in HEADER_TO_COLUMN.items()}

# The feature that drives the class label for each cause in generate_training_rows_with_signal.
SIGNAL_FEATURE_BY_CAUSE = {COPD: "pm25_days", "Stroke": "p90_aqi"}

_YEARS = (*range(1979, 1985), *range(2010, 2016))
_CAUSES = {1: COPD, 2: "Asthma", 3: "Falls, burns and other mishaps"}
_COUNTIES = (
    "Ash County",
    "ASH COUNTY\twith a footnote",
    "Birch County\N{NO-BREAK SPACE}with Upper Birch, Lower Birch",
    'Cedar "Old", East County',
    "Dune Parish",
    "Élan County",
    "Fen County ",
    "Gorse city",
    "Heath County\N{EM SPACE}note",
    "\tIvy County",
)
_FILES = {
    "NORTH.CSV": "North Vale",
    "NORTH_UPDATE.CSV": "North Vale",
    "South + Isles 100%.CSV": "SOUTH ÎLE",
    "NO_TOTALS.CSV": "Ash County",
    "NO_STATE.CSV": None,
    "north_draft.csv": "North Vale",
    "NORTH.CSV.bak": "North Vale",
}
_START = datetime(2024, 1, 31, 22, 0, tzinfo=timezone.utc)


def generate_dirty_tables() -> dict[str, list[dict]]:
    """Generate all seven tables, shuffled and covering every known source data quality issue."""
    rng = random.Random(7)
    runs = _generate_model_runs()
    tables = {
        "mortality_rates": _generate_mortality_rates(rng),
        "air_quality": _generate_air_quality(rng),
        "panel_lines": _generate_panel_lines(rng),
        "training_rows": _generate_training_rows(rng),
        "model_runs": runs,
        "forest_nodes": _generate_forest_nodes(rng),
        "scored_rows": _generate_scored_rows(rng, runs),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_training_rows_with_signal(rows_per_cause: int = 2_000) -> list[dict]:
    """Generate rows with independent features, one of which drives the class label for each cause.

    For COPD, the positive class (rising mortality) is the majority class.
    """
    rng = random.Random(11)
    rows = []
    for cause, feature in SIGNAL_FEATURE_BY_CAUSE.items():
        for _ in range(rows_per_cause):
            values = {name: float(rng.randrange(100)) for name in FEATURES}
            values["hazardous_days"] = rng.choice([0.0, 3.0])
            is_exposed = (
                values[feature] + rng.gauss(0, 8) + 4 * values["hazardous_days"] > 72
            )
            year = rng.randrange(1980, 2014)
            rows.append(
                dict(
                    values,
                    row_id=len(rows),
                    key_id=f"{year}, north vale, place {len(rows)} county",
                    state="North Vale",
                    year_id=year,
                    cause_name=cause,
                    mortality_class=int(is_exposed != (cause == COPD)),
                )
            )
    return rows


def make_handover_line(**overrides: object) -> str:
    """Build a handover CSV line from valid defaults, with ``overrides`` applied."""
    record = (
        dict.fromkeys(PANEL_SCHEMA.names, 1)
        | {"key_id": "1990, north vale, ash county"}
        | overrides
    )
    return format_csv_line([0, *record.values()])


def format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def generate_random_tree(
    rng: random.Random, run_id: int, tree_no: int, depth: int, chain=False
) -> list[dict]:
    """Generate a random tree's nodes in pre-order. If ``chain`` is true, only right children split."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        counts = [float(rng.randrange(9)), float(rng.randrange(1, 9))]
        node = dict(
            run_id=run_id, tree_no=tree_no, node_no=len(nodes), label_counts=counts
        )
        nodes.append(node)
        if remaining_depth and (
            chain or remaining_depth == depth or rng.random() < 0.7
        ):
            rule = {
                "feature_index": rng.choice([0, 1, 6, 13, 14]),
                "threshold": float(rng.randrange(6)),
            }
            if rng.random() < 0.2:
                rule = {
                    "feature_index": 5,
                    "left_categories": rng.choice([[0.0], [-2.0, 1.0], []]),
                }
            if chain:
                rule = {"feature_index": 6, "threshold": (depth - remaining_depth) / 8}
            node.update(gain=rng.choice([0.25, rng.random()]), split_rule=rule)
            node.update(
                left_child=build_subtree(0 if chain else remaining_depth - 1),
                right_child=build_subtree(remaining_depth - 1),
            )
        return node["node_no"]

    build_subtree(depth)
    return nodes


def _inject_faults(
    rng: random.Random, row: dict, fault_rate: float, **faults: list
) -> dict:
    return row | {
        name: rng.choice(bad_values)
        for name, bad_values in faults.items()
        if rng.random() < fault_rate
    }


def _assign_row_numbers(
    rng: random.Random, rows: list[dict], column: str = "line_no"
) -> list[dict]:
    row_numbers = itertools.accumulate(rng.choice([1, 1, 5, 2**33]) for _ in rows)
    return [row | {column: row_number} for row, row_number in zip(rows, row_numbers)]


def _generate_mortality_rates(rng: random.Random) -> list[dict]:
    all_rows = []
    for file_no, (file_name, state) in enumerate(_FILES.items()):
        years = _YEARS[-4:] if "UPDATE" in file_name else _YEARS
        locations = enumerate((state, *_COUNTIES), start=2**34 + 100 * max(file_no, 1))
        rows = []
        for (location_id, name), cause_id, sex_id, year in itertools.product(
            locations, _CAUSES, (1, 3), years
        ):
            rate = float(rng.randrange(10, 14))
            row = dict(
                source_file=file_name,
                measure_id=1,
                measure_name="Deaths",
                location_id=location_id,
                location_name=name,
                fips=location_id + 1,
                cause_id=cause_id,
                cause_name=_CAUSES[cause_id],
                sex_id=sex_id,
                sex={1: "Male", 3: "Both"}[sex_id],
                age_id=9,
                age_name=" All ages ",
                year_id=year,
                metric="Rate",
                mx=rate,
                mx_upper=rate + 1,
                mx_lower=rate - 1,
            )
            faults = dict(
                location_id=[None],
                location_name=[None, ""],
                cause_name=[None, "asthma", f"{COPD} "],
                sex=[None, "both"],
                age_id=[None, 8],
                year_id=[None],
                mx=[None, math.nan, -1.0],
                mx_upper=[math.nan, 0.0],
            )
            if not rows or rng.random() > 0.03:
                rows.append(_inject_faults(rng, row, 0.02 if rows else 0, **faults))
        duplicates = [
            _inject_faults(rng, row, 0.6, mx=[None, 9.5, 20.0])
            for row in rng.choices(rows, k=60)
        ]
        all_rows += _assign_row_numbers(rng, rows + duplicates)
    return all_rows


def _generate_air_quality(rng: random.Random) -> list[dict]:
    def generate_day_counts(columns: tuple[str, ...]) -> dict[str, str]:
        counts = [rng.randrange(6) for _ in columns[1:]]
        return dict(zip(columns, map(str, [30 - sum(counts), *counts])))

    counties = (
        "Ash",
        "BIRCH",
        'Cedar "Old", East',
        "Dune",
        "ÉLAN",
        "Fen",
        "Gorse",
        "Moor ",
        "",
    )
    rows = []
    for state, county, year in itertools.product(
        ("North Vale", "south île"), counties, _YEARS
    ):
        row = dict(state=state, county=county, year_text=str(year), days_with_aqi="30")
        row |= generate_day_counts(BAND_DAYS) | generate_day_counts(POLLUTANT_DAYS)
        row |= dict(max_aqi=rng.choice(["3", "4.5", "6"]), p90_aqi="3", median_aqi="2")
        faults = dict(
            state=[None],
            county=[None],
            year_text=[None, "1999.0", "٢٠١٤"],
            days_with_aqi=["400", None],
            good_days=["N/A", " 7", "-999", "1e1", "", "NaN"],
            p90_aqi=["99", ".", "3."],
            pm10_days=["0.5", "+1"],
        )
        rows.append(_inject_faults(rng, row, 0.04, **faults))
    duplicates = [
        _inject_faults(
            rng,
            row,
            0.4,
            median_aqi=["2.0", "1", None],
            state=[(row["state"] or "").upper()],
        )
        for row in rng.choices(rows, k=60)
    ]
    header = {name: HEADER_OF_COLUMN[name] for name in AIR_FILE_SCHEMA.names}
    return _assign_row_numbers(rng, [*rows, header, *duplicates, header])


def _generate_panel_lines(rng: random.Random) -> list[dict]:
    def make_line(**overrides: object) -> str:
        values = {name: rng.choice([rng.randrange(50), "12.0"]) for name in FEATURES}
        return make_handover_line(
            **(values | {"mortality_class": rng.randrange(2)} | overrides)
        )

    header = format_csv_line(
        ["", *(HEADER_OF_COLUMN.get(name, name) for name in PANEL_SCHEMA.names)]
    )
    lines = [
        header,
        *(make_line() for _ in range(80)),
        header,
        None,
        "",
        " ",
        "#",
        "," * 39,
    ]
    lines += [
        lines[1],
        lines[1],
        make_line() + ",extra",
        make_line() + ",",
        make_line().split(" vale")[0],
    ]
    lines += [
        make_line(county='Cedar "Old", East'),
        make_line(key_id=""),
        make_line(key_id=' a\\, "b", c '),
    ]
    lines += [
        make_line(max_aqi=text) for text in ("", "N/A", " 1", "1e3", "-4.50", "1,2")
    ]
    lines += [make_line(mortality_class=text) for text in ("", "1.0", "2", " 1")]
    return _assign_row_numbers(rng, [{"line_text": text} for text in lines])


def _generate_training_rows(rng: random.Random) -> list[dict]:
    labels_by_cause = {
        COPD: [int(rng.random() < 0.7) for _ in range(260)],
        "Asthma": [0] * 15 + [int(rng.random() < 0.3) for _ in range(130)],
        "asthma": [0, 1] * 3,
        "Only rises": [1] * 20,
        "One row": [0],
        "No ozone": [0, 1, 1],
    }
    rows = []
    for cause, labels in labels_by_cause.items():
        for mortality_class in labels:
            year = rng.randrange(2000, 2014)
            row = {name: float(rng.randrange(7)) for name in FEATURES} | dict(
                key_id=f"{year}, north vale, place {rng.randrange(20)} county",
                state="North Vale",
                year_id=year,
                cause_name=cause,
                mortality_class=mortality_class,
                very_unhealthy_days=rng.choice([4.0, 7.0]),
                hazardous_days=rng.choice([0.0, -2.0]),
                max_aqi=rng.random() * 5 + mortality_class,
                p90_aqi=1e6 + rng.randrange(5),
                co_days=0.1,
            )
            if cause == "No ozone":
                row["ozone_days"] = None
            faults = dict(good_days=[None, math.nan], key_id=[None], year_id=[None])
            rows.append(
                _inject_faults(rng, row, 0.04 if len(labels) > 50 else 0, **faults)
            )
    return _assign_row_numbers(rng, rows, "row_id")


def _generate_model_runs() -> list[dict]:
    def make_run(
        run_id: int,
        study_id: int,
        cause: str,
        duration_hours: float | None,
        **extra_fields: int,
    ) -> dict:
        hyperparams = dict(
            max_bins=2 + run_id % 3, max_depth=40, num_trees=3, min_node_rows=1
        )
        finished_at = (
            None
            if duration_hours is None
            else _START + timedelta(hours=duration_hours, microseconds=7)
        )
        return hyperparams | dict(
            extra_fields,
            run_id=run_id,
            study_id=study_id,
            cause_name=cause,
            feature_subset="auto",
            impurity="entropy",
            started_at=_START,
            finished_at=finished_at,
        )

    final_runs = [(COPD, 1), (COPD, 2), (COPD, 2), (COPD, None), (COPD, 9)]
    final_runs += [("Asthma", 1), ("asthma", 1)]
    runs = [
        make_run(run_id, run_id, cause, hours)
        for run_id, (cause, hours) in enumerate(final_runs, start=1)
    ]
    for study_id, grid_point, fold_no in itertools.product(
        (1, 2, 3), (0, 1), (0, 1, 2)
    ):
        runs.append(
            make_run(
                2**33 + len(runs),
                study_id,
                COPD,
                1,
                grid_point=grid_point,
                fold_no=fold_no,
            )
        )
    return runs


def _generate_forest_nodes(rng: random.Random) -> list[dict]:
    depths_by_run = {
        1: [3, 1],
        2: [2],
        3: [5, 0, 4],
        4: [2],
        6: [4, 4],
        7: [0, 0],
        99: [2],
    }
    trees = [
        generate_random_tree(rng, run_id, 2 * tree_no, depth)
        for run_id, depths in depths_by_run.items()
        for tree_no, depth in enumerate(depths)
    ]
    return [
        *itertools.chain(*trees),
        *generate_random_tree(rng, 3, 9, depth=36, chain=True),
    ]


def _generate_scored_rows(rng: random.Random, runs: list[dict]) -> list[dict]:
    rows = []
    for run_id in (*(run["run_id"] for run in runs[:-1]), 99):
        # Give every fold of study 2 identical scores so that its grid points tie.
        is_tied = any(
            run["run_id"] == run_id > 99 and run["study_id"] == 2 for run in runs
        )
        run_rng = random.Random(0) if is_tied else rng
        for _ in range(600 if run_id == 1 else 25):
            label = {2: 1, 4: None, 7: 0}.get(
                run_id, run_rng.choice([0, 0, 1, 1, None])
            )
            score = run_rng.choice(
                [0.0, 0.5, 1.0, *[(run_rng.random() + 0.3 * (label or 0)) / 1.3] * 6]
            )
            score = 0.25 if run_id == 6 else score
            row = dict(
                run_id=run_id,
                state=rng.choice(["North Vale", "north vale", None]),
                label=label,
                probability=[1 - score, score],
                scored_at=_START
                + timedelta(hours=rng.choice([0, 1.99, 2, 30, 24 * 40])),
            )
            rows += [row] * run_rng.choice([1, 1, 1, 2])
    return rows
