import csv
import math
import shutil
from pathlib import Path

import pytest

from panelrisk import cli
from panelrisk.frames import create_local_df
from panelrisk.plans import audits, audits_sql, loads_sql, preprocessing_sql
from panelrisk.schemas import (
    AIR_FILE_SCHEMA,
    DOUBLE,
    FEATURES,
    INT,
    MORTALITY_FILE_SCHEMA,
    PANEL_SCHEMA,
    STRING,
    build_schema,
)
from panelrisk.sources import csv_files
from panelrisk.sources.handover import load_training_table
from panelrisk.sources.tables import read_table, read_air_quality_source
from tests.made_up_tables import HEADER_OF_COLUMN, format_csv_line
from tests.support import assert_matches_sql, assert_same_rows, run_sql

RATES_SCHEMA = build_schema(location_name=STRING, fips=INT, mx_upper=DOUBLE)


def write_delivery(path: Path, rows: list[dict], columns: list[str]) -> None:
    def format_field(value: object) -> object:
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    lines = [format_csv_line([HEADER_OF_COLUMN.get(name, name) for name in columns])]
    for row in sorted(rows, key=lambda row: row["line_no"]):
        lines.append(format_csv_line([format_field(row.get(name)) for name in columns]))
    path.write_text("\r\n".join(lines) + "\r\n", encoding="utf-8-sig")


def read_export(folder: Path) -> tuple[list[str], list[list[str]]]:
    headers, records = set(), []
    for part in folder.glob("part-*"):
        with part.open(newline="") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


@pytest.fixture(scope="module")
def delivered(tmp_path_factory, odd_tables) -> Path:
    """Write the dirty tables as CSV. Update files have reversed columns and one extra column."""
    folder = tmp_path_factory.mktemp("delivered")
    mortality = odd_tables["mortality_rates"]
    for name in {row["source_file"] for row in mortality}:
        rows = [row for row in mortality if row["source_file"] == name]
        columns = MORTALITY_FILE_SCHEMA.names
        if "UPDATE" in name:
            columns = ["remark", *reversed(columns)]
        write_delivery(folder / name, rows, columns)
    write_delivery(folder / "air.csv", odd_tables["air_quality"], AIR_FILE_SCHEMA.names)
    return folder


@pytest.fixture(scope="module")
def preprocessed(spark, tmp_path_factory, delivered) -> Path:
    out_dir = tmp_path_factory.mktemp("preprocessed")
    cli.main(["preprocess", str(delivered), str(delivered / "air.csv"), str(out_dir)])
    return out_dir


def test_panel_from_csv_matches_panel_from_tables(spark, preprocessed, odd_dir):
    panel = csv_files.scan_export(spark, str(preprocessed / "panel"), PANEL_SCHEMA)
    assert assert_matches_sql(panel, odd_dir, preprocessing_sql.LABELLED_PANEL) > 0


@pytest.mark.parametrize(
    ("name", "width"), [("series", 19), ("air", 21), ("panel", 39)]
)
def test_first_export_column_is_contiguous_index(preprocessed, name, width):
    header, records = read_export(preprocessed / name)
    assert header[0] == "row_index" and {len(row) for row in (header, *records)} == {
        width + 1
    }
    assert sorted(int(row[0]) for row in records) == list(range(len(records)))


def test_exported_panel_loads_as_training_table(spark, preprocessed, odd_dir, tmp_path):
    training = load_training_table(
        spark, str(preprocessed / "panel"), str(tmp_path / "lines")
    )
    complete_rows_sql = f"""
        SELECT key_id, mortality_class::DOUBLE, {", ".join(FEATURES)}
        FROM ({preprocessing_sql.LABELLED_PANEL}) WHERE {" + ".join(FEATURES)} IS NOT NULL"""
    assert_same_rows(
        training.drop("line_no"), run_sql(odd_dir, complete_rows_sql).fetchall()
    )
    rejected = spark.read.parquet(str(tmp_path / "lines" / "quarantine"))
    assert {row.reason for row in rejected.collect()} == {"bad_feature"}


def test_landed_tables_are_valid_job_inputs(
    spark, delivered, preprocessed, odd_dir, tmp_path
):
    landing_dir = str(tmp_path / "tables")
    inputs = [str(delivered), str(delivered / "air.csv")]
    cli.main(["land", *inputs, landing_dir, "--panel", str(preprocessed / "panel")])
    assert_matches_sql(
        audits.series_year_gaps(spark, landing_dir), odd_dir, audits_sql.YEAR_GAPS
    )

    training = read_table(spark, landing_dir, "training_rows").drop("row_id")
    expected_sql = (
        f"SELECT {', '.join(training.columns)} FROM ({loads_sql.CAUSE_PANEL})"
    )
    assert assert_matches_sql(training, odd_dir, expected_sql) > 0
    _, records = read_export(preprocessed / "panel")
    assert read_table(spark, landing_dir, "panel_lines").count() == len(records)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    configure("spark.sql.files.openCostInBytes", 10)
    sizes = {"a.CSV": 700, "b.CSV": 3, "c.csv": 5}
    for name, size in sizes.items():
        records = (f"place {i},{i},1.5\n" for i in range(1, size + 1))
        (tmp_path / name).write_text("location_name,FIPS,upper\n" + "".join(records))
    df = csv_files.scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA)
    assert_same_rows(
        df.select("source_file", "line_no", "fips"),
        [
            (name, i, i)
            for name in ("a.CSV", "b.CSV")
            for i in range(1, sizes[name] + 1)
        ],
    )


def test_unparseable_numbers_are_flagged_and_blank_lines_are_skipped(spark, tmp_path):
    (tmp_path / "a.CSV").write_text(
        'upper,FIPS,location_name\nhigh,7," Ash, ""Old"" "\n\n2.5,x,Elm\n'
    )
    df = csv_files.scan_and_validate_records(spark, str(tmp_path), RATES_SCHEMA).filter(
        "reason = 'bad_number'"
    )
    expected = [(1, ' Ash, "Old" ', 7, None), (3, "Elm", None, 2.5)]
    assert_same_rows(df.select("line_no", *RATES_SCHEMA.names), expected)


def test_integer_columns_accept_whole_number_floats(spark, tmp_path):
    (tmp_path / "a.CSV").write_text(
        "location_name,FIPS,upper\nAsh,1980.0,1\nElm,19.5,1\nFen,,1\n"
    )
    df = csv_files.scan_and_validate_records(spark, str(tmp_path), RATES_SCHEMA)
    expected = [("Ash", 1980, None), ("Elm", None, "bad_number"), ("Fen", None, None)]
    assert_same_rows(df.select("location_name", "fips", "reason"), expected)


def test_training_table_loads_extreme_values_and_multiline_records(spark, tmp_path):
    values = [0.0005, 1e7, -1.25e-7, 123456789.125, 1.5e22, 5e-324, 1.75e308, 0.0, 12.5]
    base_row = {"mortality_class": 1, "location_name": "Ash County\nsee note"}
    rows = [
        map((base_row | dict.fromkeys(FEATURES, value)).get, PANEL_SCHEMA.names)
        for value in values
    ]
    csv_files.write_csv(
        create_local_df(spark, rows, PANEL_SCHEMA), f"{tmp_path}/panel", ["good_days"]
    )
    training = load_training_table(spark, f"{tmp_path}/panel", f"{tmp_path}/lines")
    assert sorted(training.select("line_no", "max_aqi").collect()) == [
        *enumerate(sorted(values))
    ]


def test_missing_columns_and_missing_files_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("location_name,upper\nAsh,1\n")
    with pytest.raises(ValueError, match="Expected files"):
        csv_files.scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA)
    with pytest.raises(ValueError, match="fips"):
        csv_files.scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA, glob="*.csv")


def test_line_numbers_continue_across_air_quality_files(spark, tmp_path):
    for year in ("1999", "1998"):
        write_delivery(
            tmp_path / f"{year}.csv",
            [{"line_no": 1, "year_text": year}],
            AIR_FILE_SCHEMA.names,
        )
    rows = read_air_quality_source(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(row.line_no, row.year_text) for row in rows] == [(1, "1998"), (3, "1999")]


def test_scan_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = tmp_path / "air.csv"
    path.write_text('County,Days PM2.5,Max AQI,No. of sites\n"Ash, East",3,1.5,2\n')
    assert csv_files.scan_csv(spark, str(path)).dtypes == [
        ("county", "string"),
        ("pm25_days", "int"),
        ("max_aqi", "double"),
        ("No. of sites", "int"),
    ]
    explicit_schema = build_schema(**{"No. of sites": DOUBLE, "county": STRING})
    assert_same_rows(
        csv_files.scan_csv(spark, str(path), explicit_schema), [(2.0, "Ash, East")]
    )


def test_export_round_trips_nulls_and_special_characters(spark, tmp_path):
    texts = [None, "", " ", " a ", "a,b", '"', 'say "hi"']
    texts += ["\\", '\\"', "a\nb", "a\r\nb", "#", "\t", "é"]
    schema = build_schema(first=STRING, no=INT, last=STRING)
    rows = [(text, i, text) for i, text in enumerate(texts)]
    csv_files.write_csv(
        create_local_df(spark, rows[::-1], schema),
        str(tmp_path / "out"),
        index_by=["no"],
    )
    assert_same_rows(csv_files.scan_export(spark, str(tmp_path / "out"), schema), rows)
    _, records = read_export(tmp_path / "out")
    assert_same_rows(
        records, [(str(i), text or "", str(i), text or "") for text, i, _ in rows]
    )


def test_export_does_not_overwrite_existing_files(spark, tmp_path):
    csv_files.write_csv(spark.range(1), str(tmp_path / "out"), index_by=None)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv(spark.range(2), str(tmp_path / "out"))
    assert read_export(tmp_path / "out") == (["id"], [["0"]])
