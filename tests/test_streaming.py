"""Compare streaming jobs to SQL over the full input, across micro-batches, restarts and replays."""

from pathlib import Path

import pytest

from panelrisk.plans import shared_sql
from panelrisk.schemas import MEASURES
from panelrisk.streaming import air, labels, monitors, results_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_parquet_file,
    write_tables,
)

STREAMS = {
    air.stream_air_ingest: ("air_quality", results_sql.DISTINCT_REPORTS),
    air.stream_panel_join: ("air_quality", results_sql.JOINED_PANEL),
    air.stream_forest_scoring: ("air_quality", results_sql.AIR_SCORES),
    labels.stream_rise_labels: ("mortality_rates", results_sql.RISE_LABELS),
    monitors.stream_daily_confusion: ("scored_rows", results_sql.DAILY_CONFUSION),
    monitors.stream_class_profile: ("panel_lines", results_sql.CLASS_PROFILE),
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def delete_last_commit(out_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(
        out_dir.glob("**/checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@parametrize_streams
def test_stream_supports_single_file_table(spark, sample_dir, job):
    assert assert_matches_sql(job(spark, sample_dir), sample_dir, STREAMS[job][1]) > 0


@parametrize_streams
def test_matches_sql_across_batches_restarts_and_replays(
    spark, odd_tables, tmp_path, configure, job
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    table_name, sql = STREAMS[job]
    batches = [odd_tables[table_name][offset::3] for offset in range(3)]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_tables(data_dir, odd_tables | {table_name: batches[0]})
    assert_matches_sql(job(spark, str(data_dir), str(out_dir)), str(data_dir), sql)

    delete_last_commit(out_dir)
    for file_no, rows in enumerate([batches[2], [], batches[1]], start=1):
        write_parquet_file(data_dir, table_name, rows, file_no)
    result_df = job(spark, str(data_dir), str(out_dir), files_per_batch=1)
    assert assert_matches_sql(result_df, str(data_dir), sql) > 0
    assert list(out_dir.glob("**/checkpoint/commits/3"))


def test_late_revision_updates_current_and_previous_year_labels(spark, tmp_path):
    def make_row(source_file: str, year: int, mx: float) -> dict:
        series_key = dict(location_id=1, cause_id=2, sex="Both")
        return series_key | dict(
            source_file=source_file, line_no=year, year_id=year, mx=mx
        )

    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    initial_rows = [
        make_row("b.CSV", 1990, 2.0),
        make_row("b.CSV", 1991, 3.0),
        make_row("b.CSV", 1992, 2.0),
    ]
    write_parquet_file(data_dir, "mortality_rates", initial_rows)
    initial_df = labels.stream_rise_labels(spark, str(data_dir), out_dir)
    assert_same_rows(initial_df, [(1, 2, 1990, 2.0, 3.0, 1), (1, 2, 1991, 3.0, 2.0, 0)])

    write_parquet_file(
        data_dir,
        "mortality_rates",
        [make_row("c.CSV", 1991, 1.0), make_row("a.CSV", 1990, 0.0)],
        1,
    )
    revised_df = labels.stream_rise_labels(spark, str(data_dir), out_dir)
    assert_same_rows(revised_df, [(1, 2, 1990, 2.0, 1.0, 0), (1, 2, 1991, 1.0, 2.0, 1)])


def test_invalid_air_rows_are_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    air.stream_air_ingest(spark, odd_dir, str(tmp_path))
    invalid_sql = f"""
        SELECT line_no,
               CASE WHEN key_id IS NULL OR NOT regexp_full_match(year_text, '[0-9]{{4}}')
                    THEN 'no_key'
                    WHEN {" + ".join(MEASURES)} IS NULL THEN 'unreadable' END AS reason
        FROM {shared_sql.TYPED_AIR} WHERE reason IS NOT NULL"""
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        assert_matches_sql(
            quarantine_df.select("line_no", "reason"), odd_dir, invalid_sql
        )
        > 0
    )


def test_every_air_row_is_either_scored_or_quarantined(
    spark, odd_dir, odd_tables, tmp_path
):
    scored_df = air.stream_forest_scoring(spark, odd_dir, str(tmp_path)).select(
        "line_no"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "run-3" / "quarantine")).select(
        "line_no"
    )
    assert_same_rows(
        scored_df.union(quarantine_df),
        [(row["line_no"],) for row in odd_tables["air_quality"]],
    )


def test_restart_returns_only_scores_from_latest_forest(spark, odd_tables, tmp_path):
    nodes = odd_tables["forest_nodes"]
    out_dir = str(tmp_path / "out")
    old_nodes, new_nodes = (
        [n for n in nodes if (n["run_id"] == 3) == is_new] for is_new in (False, True)
    )
    data_dir = write_tables(tmp_path / "data", odd_tables | {"forest_nodes": old_nodes})
    assert air.stream_forest_scoring(spark, data_dir, out_dir).first().run_id == 2

    write_parquet_file(tmp_path / "data", "forest_nodes", new_nodes, 1)
    result_df = air.stream_forest_scoring(spark, data_dir, out_dir)
    assert assert_matches_sql(result_df, data_dir, results_sql.AIR_SCORES) > 0


@pytest.mark.parametrize("job", [air.stream_air_ingest, air.stream_panel_join])
def test_batch_prunes_year_partitions_and_filters_without_shuffle(
    spark, odd_tables, tmp_path, configure, plans, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    job(spark, write_tables(data_dir, odd_tables), str(out_dir))

    late_rows = [
        row for row in odd_tables["air_quality"] if row["year_text"] in ("1980", "2013")
    ]
    write_parquet_file(data_dir, "air_quality", late_rows, 1)
    output_files = out_dir.glob("**/year_id=*/*.parquet")
    other_year_files = {
        f: f.read_bytes()
        for f in output_files
        if f.parent.name[-4:] not in ("1980", "2013")
    }
    # Corrupt the other years' files so that the batch fails if it reads any of them.
    for file, content in other_year_files.items():
        file.write_bytes(bytes(len(content)))
    plans.clear()
    result_df = job(spark, str(data_dir), str(out_dir))
    for file, content in other_year_files.items():
        file.write_bytes(content)

    (plan,) = (plan for plan in plans if "PartitionFilters: [year_id" in plan)
    plan_above_scan = plan.partition("PartitionFilters: [year_id")[0].rpartition(
        "BroadcastHashJoin"
    )[2]
    assert (
        other_year_files
        and "LeftSemi" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert_matches_sql(result_df, str(data_dir), STREAMS[job][1])


def test_scoring_returns_no_rows_without_saved_forest(spark, odd_tables, tmp_path):
    data_dir = write_tables(tmp_path, odd_tables | {"forest_nodes": []})
    assert air.stream_forest_scoring(spark, data_dir).collect() == []
