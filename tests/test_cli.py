from pathlib import Path

import pytest

from panelrisk import cli
from panelrisk.plans import audits_sql
from tests.support import assert_matches_sql


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == list(cli.get_jobs()) and "stream_rise_labels" in job_names
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in job_names if f"`{name}`" not in readme] == []


def test_run_saves_job_result(spark, odd_dir, tmp_path):
    cli.main(
        ["run", "state_file_manifest", odd_dir, "--save", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), odd_dir, audits_sql.FILE_MANIFEST
    )


def test_run_writes_to_out_dir(spark, odd_dir, tmp_path, capsys):
    cli.main(
        ["run", "feature_vectors_with_labels", odd_dir, "--out-dir", str(tmp_path)]
    )
    assert "features" in capsys.readouterr().out
    incomplete_rows_sql = "SELECT row_id FROM training_rows WHERE isnan(good_days + ozone_days) IS NOT FALSE"
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select("row_id")
    assert assert_matches_sql(quarantine, odd_dir, incomplete_rows_sql) > 0


def test_run_passes_options_to_job(spark, odd_dir, tmp_path):
    options = '{"causes": ["Asthma"], "last": 1980}'
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "five_cause_panel_table",
            odd_dir,
            "--options",
            options,
            "--save",
            result_path,
        ]
    )
    result_df = (
        spark.read.parquet(result_path).select("cause_name", "year_id").distinct()
    )
    assert result_df.collect() == [("Asthma", 1980)]


def test_run_rejects_unsupported_option(odd_dir):
    with pytest.raises(SystemExit, match="does not take .'out_dir'."):
        cli.main(["run", "state_file_manifest", odd_dir, "--out-dir", "unused"])


def test_analyse_fails_fast_on_existing_output_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        cli.main(
            [
                "analyse",
                "unread.csv",
                str(tmp_path / "a"),
                str(tmp_path / "b"),
                str(tmp_path),
            ]
        )


def test_show_prints_csv_schema(spark, tmp_path, capsys):
    (tmp_path / "air.csv").write_text("County,Days PM2.5\nAsh,3\n")
    cli.main(["show", str(tmp_path / "air.csv")])
    assert "pm25_days: integer" in capsys.readouterr().out
