"""Test table loads under interruptions, restarts, replays and out-of-order input."""

from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from panelrisk.defaults import COPD
from panelrisk.plans import loads, loads_sql, shared_sql
from panelrisk.schemas import FEATURES
from panelrisk.sources.tables import read_air_quality_table, read_mortality_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    write_parquet_file,
)

MISSING_KEY_RATES_SQL = """
    SELECT source_file, line_no FROM mortality_rates
    WHERE ends_with(source_file, '.CSV')
      AND location_id + cause_id + sex_id + age_id + year_id IS NULL"""


def test_interrupted_county_load_resumes_without_reprocessing_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    mortality_df = read_mortality_table(spark, odd_dir)
    out_dir = str(tmp_path)
    original_sink = loads.sink_screened
    batch_counter = count(1)

    def interrupt_second_batch(df, folder):
        original_sink(df, folder)
        if next(batch_counter) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(loads, "sink_screened", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        loads.load_counties(mortality_df, out_dir, files_per_load=2)
    first_load_mtimes = get_file_mtimes(tmp_path / "load-1")

    assert_matches_sql(
        loads.load_counties(mortality_df, out_dir, files_per_load=2),
        odd_dir,
        loads_sql.COUNTY_RATES,
    )
    assert get_file_mtimes(tmp_path / "load-1") == first_load_mtimes
    assert spark.read.parquet(f"{out_dir}/load-*/files").count() == 5

    all_mtimes = get_file_mtimes(tmp_path)
    assert_matches_sql(
        loads.load_counties(mortality_df, out_dir), odd_dir, loads_sql.COUNTY_RATES
    )
    assert get_file_mtimes(tmp_path) == all_mtimes

    quarantine_df = spark.read.parquet(f"{out_dir}/load-*/quarantine")
    rejected_sql = f"""
        SELECT source_file, line_no FROM {shared_sql.RATES}
        WHERE ends_with(source_file, '.CSV') AND sex = 'Both'
          AND (location_name = state) IS NOT TRUE
        EXCEPT SELECT source_file, line_no FROM {shared_sql.COUNTIES}"""
    assert_matches_sql(
        quarantine_df.select("source_file", "line_no"), odd_dir, rejected_sql
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"no_state", "no_name", "no_cause", "no_year"}


def test_upsert_rates_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    mortality_df = read_mortality_table(spark, odd_dir)
    out_dir = str(tmp_path)
    for bucket in (2, 0, 2, 1):
        loads.upsert_rates(
            mortality_df.filter(pmod(F.hash("line_no"), 3) == bucket), out_dir
        )
    current_df = loads.current_rates(spark, out_dir).read()
    assert_matches_sql(current_df, odd_dir, loads_sql.CURRENT_RATES)
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine").select(
        "source_file", "line_no"
    )
    assert assert_matches_sql(quarantine_df, odd_dir, MISSING_KEY_RATES_SQL) > 0


def test_rerun_ingests_new_files(spark, odd_tables, tmp_path):
    rows = odd_tables["mortality_rates"]
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    for file_no in range(2):
        write_parquet_file(data_dir, "mortality_rates", rows[file_no::2], file_no)
        current_df = loads.mortality_revision_upsert(spark, str(data_dir), out_dir)
    assert_matches_sql(current_df, str(data_dir), loads_sql.CURRENT_RATES)
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine").select(
        "source_file", "line_no"
    )
    assert_matches_sql(quarantine_df, str(data_dir), MISSING_KEY_RATES_SQL)


def test_update_writes_only_revised_rates(spark, odd_dir, tmp_path):
    loads.mortality_revision_upsert(spark, odd_dir, str(tmp_path))
    written_df = spark.read.parquet(
        str(tmp_path / "rates" / "deliveries-000001-000001")
    )
    assert_same_rows(
        written_df.select("source_file").distinct(), [("NORTH_UPDATE.CSV",)]
    )


def test_upsert_scans_once_for_updated_null_key_and_revised_rows(
    spark, odd_dir, tmp_path, configure, plans
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    loads.mortality_revision_upsert(spark, odd_dir, str(tmp_path)).collect()
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    # Each total includes one scan to find those rows. The other scans count and merge the first
    # delivery, then read its stored rows for the result.
    assert sum("mortality_rates.parquet" in scan for scan in scans) == 3
    assert sum("deliveries-000000-000000" in scan for scan in scans) == 2


def test_null_key_rows_are_quarantined_intact_per_delivery(spark, tmp_path):
    # Synthetic rates covering duplicates, null locations, draft files and null source files.
    records = [("A.CSV", 1, 7), ("A.CSV", 2, None), ("A_UPDATE.CSV", 1, 7)] * 2
    records += [
        ("A_UPDATE.CSV", 2, None),
        ("A_UPDATE.CSV", 3, 8),
        ("A_UPDATE.CSV", 4, 9),
    ]
    records += [("B.CSV", 1, 8), ("B.csv", 1, None), (None, 1, None), (None, 2, 7)]
    base_row = dict(cause_id=1, sex_id=1, age_id=1, year_id=2000, metric="Rate")
    rows = [
        base_row | dict(zip(("source_file", "line_no", "location_id"), rec))
        for rec in records
    ]
    write_parquet_file(tmp_path, "mortality_rates", rows)

    current_df = loads.mortality_revision_upsert(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_same_rows(
        current_df.select("source_file", "line_no", "location_id"),
        [("A_UPDATE.CSV", 1, 7), ("B.CSV", 1, 8), ("A_UPDATE.CSV", 4, 9)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df.select("delivery", "source_file", "line_no", "metric"),
        [
            (1, "A.CSV", 2, "Rate"),
            (1, "A.CSV", 2, "Rate"),
            (2, "A_UPDATE.CSV", 2, "Rate"),
        ],
    )


def test_upsert_air_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    air_df = read_air_quality_table(spark, odd_dir)
    out_dir = str(tmp_path)
    for bucket in (1, 0, 1):
        loads.upsert_air(air_df.filter(pmod(F.hash("line_no"), 2) == bucket), out_dir)
    current_df = loads.current_air(spark, out_dir).read()
    assert_matches_sql(current_df, odd_dir, loads_sql.CURRENT_AIR)
    invalid_key_sql = f"""
        SELECT line_no FROM {shared_sql.KEYED_AIR}
        WHERE key_id IS NULL OR NOT regexp_full_match(year_text, '[0-9]{{4}}')"""
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine").select("line_no")
    assert assert_matches_sql(quarantine_df, odd_dir, invalid_key_sql) > 0


def test_rebuilding_one_cause_preserves_other_partitions(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    loads.five_cause_panel_table(spark, odd_dir, out_dir)
    rebuilt_df = loads.five_cause_panel_table(
        spark, odd_dir, out_dir, causes=["Asthma"], last=1982
    )
    copd_sql = f"SELECT * FROM ({loads_sql.CAUSE_PANEL}) WHERE cause_name = '{COPD}'"
    assert_matches_sql(rebuilt_df, odd_dir, f"{copd_sql} OR year_id <= 1982")
    assert_matches_sql(
        loads.cause_panel(spark, out_dir).read([COPD]), odd_dir, copd_sql
    )


def test_panel_append_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    loads.panel_append_new_year(spark, odd_dir, str(tmp_path))
    panel_df = spark.read.parquet(str(tmp_path / "panel"))
    assert_matches_sql(
        panel_df.select(*loads.CAUSE_PANEL_SCHEMA.names), odd_dir, loads_sql.CAUSE_PANEL
    )
    assert_same_rows(
        panel_df.filter("through_year = 2013").select("year_id").distinct(), [(2013,)]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = loads.panel_append_new_year(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, odd_dir, loads_sql.PANEL_YEARS)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_each_revised_panel_build_includes_air_features(spark, odd_dir, tmp_path):
    for _ in range(2):
        loads.panel_latest_revisions(spark, odd_dir, str(tmp_path))
    features_sql = f"""
        SELECT air_line_no, {shared_sql.FEATURE_LIST}
        FROM ({loads_sql.REVISED_PANEL}) JOIN {shared_sql.TYPED_AIR} ON line_no = air_line_no"""
    panel_df = spark.read.parquet(f"{tmp_path}/build-2/panel").select(
        "air_line_no", *FEATURES
    )
    assert_same_rows(panel_df, run_sql(odd_dir, features_sql).fetchall())
