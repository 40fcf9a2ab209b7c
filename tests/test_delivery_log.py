"""Tests for the delivery log's write amplification, storage growth and crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelrisk import storage
from panelrisk.operators import joins
from panelrisk.plans import loads
from panelrisk.schemas import LONG, build_schema
from panelrisk.sources.delivery_log import DeliveryLog
from tests.support import assert_same_rows, get_file_mtimes

ROWS_PER_STATE = 20 * 35


def generate_state_rates(spark, first_state: int, last_state: int, version: int):
    """Generate synthetic rates for 20 counties per state, covering all 35 years."""
    return spark.range(
        first_state * ROWS_PER_STATE, (last_state + 1) * ROWS_PER_STATE, 1, 2
    ).selectExpr(
        "id div 35 AS location_id",
        "int(1980 + id % 35) AS year_id",
        f"'{version:02d}.CSV' AS source_file",
        "id AS line_no",
        "md5(string(id)) AS location_name",
        *(f"1 AS {name}" for name in ("cause_id", "sex_id", "age_id")),
        *(f"{version}D AS {name}" for name in ("mx", "mx_upper", "mx_lower")),
    )


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_upserting_one_state_writes_only_its_rows(spark, tmp_path, monkeypatch):
    loads.upsert_rates(generate_state_rates(spark, 0, 99, version=1), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    loads.upsert_rates(generate_state_rates(spark, 7, 7, version=2), str(tmp_path))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert count_stored_rows(tmp_path) == 101 * ROWS_PER_STATE

    for broadcast_bytes in (joins.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        version_counts = (
            loads.current_rates(spark, str(tmp_path)).read().groupBy("mx").count()
        )
        assert_same_rows(
            version_counts, [(1.0, 99 * ROWS_PER_STATE), (2.0, ROWS_PER_STATE)]
        )


def test_storage_stays_bounded_over_twenty_deliveries(spark, tmp_path):
    table = loads.current_rates(spark, str(tmp_path))
    table.add(generate_state_rates(spark, 0, 9, version=0))
    for version in range(1, 21):
        table.add(
            generate_state_rates(spark, version % 5 * 2, version % 5 * 2 + 1, version)
        )
        assert count_stored_rows(tmp_path) <= 2 * 10 * ROWS_PER_STATE
        assert len(list(Path(table.path).iterdir())) <= 4
    expected = [(float(version), 2 * ROWS_PER_STATE) for version in range(16, 21)]
    assert_same_rows(table.read().groupBy("mx").count(), expected)


def test_replay_after_interrupted_compaction_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    log = DeliveryLog(spark, str(tmp_path), build_schema(id=LONG))
    log.add(spark.range(5), delivery_no=0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "retire", raise_interrupt)
        log.add(spark.range(5, 900), delivery_no=1)
    log.add(spark.range(5, 900), delivery_no=1)
    assert_same_rows(log.read(), zip(range(900)))


def test_superseded_dirs_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    DeliveryLog(spark, str(tmp_path / "earlier"), build_schema(id=LONG)).add(
        spark.range(5)
    )
    shutil.copytree(tmp_path / "earlier", tmp_path / "log")
    mtimes_before = get_file_mtimes(tmp_path)
    log = DeliveryLog(spark, f"{tmp_path}/log", build_schema(id=LONG))
    log.add(spark.range(5, 900))
    assert log.superseded() == [f"{log.path}/deliveries-000000-000000"]
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        and log.read().count() == 900
    )
