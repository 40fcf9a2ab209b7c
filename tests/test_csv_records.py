"""Tests for CSV record assembly, quarantining and type casting. All malformed data is synthetic."""

import csv
import io
import random
import re
from itertools import islice, permutations

import pytest

from panelrisk import cli, storage
from panelrisk.schemas import (
    DOUBLE,
    INT,
    MORTALITY_FILE_SCHEMA,
    PANEL_SCHEMA,
    STRING,
    build_schema,
)
from panelrisk.sources import csv_records
from panelrisk.sources.csv_files import scan_csv_glob, scan_and_validate_records
from tests.support import assert_same_rows

RATES_SCHEMA = build_schema(location_name=STRING, year_id=INT, mx=DOUBLE)
HEADER = ",".join(RATES_SCHEMA.names)


def test_records_from_split_files_match_sequential_reader(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    configure("spark.sql.files.openCostInBytes", 10)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 3)
    rng, expected = random.Random(1), []
    for name, alphabet in {
        "a": '"",,\n\nxé ',
        "b": '",\n\n\n\nxxx',
        "plain": ",\nxy",
    }.items():
        text = "".join(rng.choices(alphabet, k=6_000)) + '\nx"\n'
        (tmp_path / name).write_text(text)
        reader, line_no = csv.reader(io.StringIO(text)), 0
        for fields in reader:
            expected += [(name, line_no, True, fields)] * bool(fields)
            line_no = reader.line_num

    records = csv_records.assemble_records(csv_records.scan_lines(spark, str(tmp_path)))
    parsed_df = csv_records.parse_fields(records)
    assert_same_rows(
        parsed_df.select("source_file", "file_line_no", "is_whole", "fields"), expected
    )


def test_multiline_record_does_not_rematerialize_other_lines(
    spark, tmp_path, monkeypatch
):
    stored_dfs, original_store = [], storage.store
    monkeypatch.setattr(
        storage,
        "store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    multiline_record = '"Ash' + "\nsee note" * 150 + '",1980,2.5'
    texts = [
        HEADER,
        *['"Elm, East",1980,1.5'] * 60,
        multiline_record,
        *["Oak,1980,1.5"] * 500,
    ]
    (tmp_path / "a.CSV").write_text("\n".join(texts))

    records = csv_records.assemble_records(csv_records.scan_lines(spark, str(tmp_path)))
    assert [row.line_text for row in records.orderBy("line_no").collect()] == texts
    stored_row_count = sum(
        df.count() for df in stored_dfs if {"value", "line_text"} & set(df.columns)
    )
    assert stored_row_count == (len(texts) + 150) + 1


def test_mortality_record_cast_codegen_stays_under_jit_limit(spark, tmp_path, capsys):
    lines = [",".join(MORTALITY_FILE_SCHEMA.names), ",".join(map(str, range(16)))]
    (tmp_path / "a.CSV").write_text("\n".join(lines))
    records = scan_and_validate_records(spark, str(tmp_path), MORTALITY_FILE_SCHEMA)
    assert [row.reason for row in records.collect()] == [None]
    records.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_panel_record_cast_codegen_stays_under_jit_limit(spark, tmp_path, capsys):
    lines = [",".join(PANEL_SCHEMA.names), ",".join(map(str, range(len(PANEL_SCHEMA))))]
    (tmp_path / "a.CSV").write_text("\n".join(lines))
    records = scan_and_validate_records(spark, str(tmp_path), PANEL_SCHEMA)
    assert [row.reason for row in records.collect()] == [None]
    records.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_header_on_first_line_skips_lookup_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        csv_records, "join_lookup", lambda *_: pytest.fail("searched the records")
    )
    (tmp_path / "a.CSV").write_text(f"{HEADER}\nAsh,1980,1.5")
    df = scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA)
    assert_same_rows(df.select(*RATES_SCHEMA.names), [("Ash", 1980, 1.5)])


@pytest.mark.parametrize("header", [f"\n\n{HEADER},note", f'{HEADER},"long\nnote"'])
def test_header_can_follow_blank_lines_or_span_multiple_lines(spark, tmp_path, header):
    (tmp_path / "a.CSV").write_text(f"{header}\nAsh,1980,1.5,")
    (tmp_path / "b.CSV").write_text(f"{HEADER}\nElm,1981,2.5")
    df = scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA)
    assert_same_rows(
        df.select(*RATES_SCHEMA.names), [("Ash", 1980, 1.5), ("Elm", 1981, 2.5)]
    )


def test_prefilter_keeps_matching_malformed_and_first_valid_records(spark, tmp_path):
    rng = random.Random(1)
    target_names = ["Ash", 'Élm, "Old" (East)', "Fen\nnote"]
    edge_case_names = [
        "Ash",
        '"Ash"',
        '"A"sh',
        '"Élm, ""Old"" (East)"',
        '"Fen\nnote"',
        "a,b",
        'x"y',
        "",
    ]
    edge_case_numbers = [
        "",
        '""',
        '"7"',
        "7.0",
        "7.5",
        " 7",
        "1e3",
        "0x1F",
        "NaN",
        "-",
        str(2**31),
        "x",
    ]

    def generate_field(column: str) -> str:
        default, edge_cases = (
            ("Oak", edge_case_names)
            if column == "location_name"
            else ("12", edge_case_numbers)
        )
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    for file_no, columns in enumerate(permutations(RATES_SCHEMA.names)):
        records = (",".join(map(generate_field, columns)) for _ in range(400))
        (tmp_path / f"{file_no}.CSV").write_text(
            "\n".join([",".join(columns), *["short"] * file_no, *records])
        )

    all_rows = sorted(
        scan_and_validate_records(spark, str(tmp_path), RATES_SCHEMA).collect()
    )
    first_valid_by_file = {
        row.source_file: row for row in reversed(all_rows) if not row.reason
    }
    required_rows = [
        *first_valid_by_file.values(),
        *(r for r in all_rows if r.reason or r.location_name in target_names),
    ]
    filtered_rows = scan_and_validate_records(
        spark, str(tmp_path), RATES_SCHEMA, needed={"location_name": target_names}
    ).collect()
    assert (
        set(map(str, required_rows))
        <= set(map(str, filtered_rows))
        <= set(map(str, all_rows))
    )
    assert len(filtered_rows) == len(set(map(str, filtered_rows))) < len(all_rows) / 3


def test_malformed_records_are_quarantined_with_file_line_and_reason(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 2)
    malformed_records = [
        (3, "long", "Elm, East County,1981,3.5"),
        (4, "short", "Fen County,3.5"),
        (5, "bad_number", 'Fen County,1982,"1,234.5"'),
        (6, "long", "Wide County,1980,1.5" + "," * 30_000),
        (7, "unclosed_quote", '"Cut off\nOak County,1980,1'),
        (9, "unclosed_quote", "Yew County,1980,1"),
    ]
    lines = [
        HEADER,
        '"Ash County\nsee note",1980,2.5',
        *(text for _, _, text in malformed_records),
    ]
    (tmp_path / "a.CSV").write_text("\n".join(lines))

    df = scan_csv_glob(
        spark, str(tmp_path), RATES_SCHEMA, quarantine=f"{tmp_path}/faulty"
    )
    assert_same_rows(
        df.select("line_no", *RATES_SCHEMA.names),
        [(1, "Ash County\nsee note", 1980, 2.5)],
    )
    quarantine = spark.read.parquet(f"{tmp_path}/faulty").filter(
        "source_file = 'a.CSV'"
    )
    assert_same_rows(
        quarantine.select("line_no", "reason", "line_text"), malformed_records
    )


def test_malformed_record_raises_without_quarantine(spark, tmp_path):
    (tmp_path / "a.CSV").write_text(f"{HEADER}\nElm, East County,1981,3.5")
    with pytest.raises(ValueError, match="Elm, East County"):
        scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA)


def test_loads_many_distinct_header_layouts(spark, tmp_path):
    for file_no, columns in enumerate(
        islice(permutations([*RATES_SCHEMA.names, "a", "b", "c"]), 201)
    ):
        values = {"location_name": "Ash", "year_id": str(file_no), "mx": "0.5"}
        record = ",".join(values.get(column, "other") for column in columns)
        (tmp_path / f"{file_no}.CSV").write_text(f"{','.join(columns)}\n{record}\n")
    df = scan_csv_glob(spark, str(tmp_path), RATES_SCHEMA).select(*RATES_SCHEMA.names)
    assert_same_rows(df, [("Ash", file_no, 0.5) for file_no in range(201)])


def test_intake_stores_valid_typed_records_and_counts_rejects(spark, tmp_path, capsys):
    valid_line = ",".join(map(str, range(16)))
    lines = [
        ",".join(MORTALITY_FILE_SCHEMA.names),
        valid_line,
        valid_line,
        f"{valid_line},extra",
    ]
    for name in ("a.CSV", "draft.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    cli.main(["intake", str(tmp_path), f"{tmp_path}/out"])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|loaded|2|" in output and "|long|1|" in output
    accepted_df = spark.read.parquet(f"{tmp_path}/out/records/accepted").select(
        *MORTALITY_FILE_SCHEMA.names
    )
    assert accepted_df.schema == MORTALITY_FILE_SCHEMA and list(
        map(float, accepted_df.first())
    ) == list(range(16))
