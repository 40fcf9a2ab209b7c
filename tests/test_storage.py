from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from panelrisk import storage
from panelrisk.frames import create_local_df
from panelrisk.schemas import LONG, STRING, build_schema
from panelrisk.sources.versioned import VersionedTable
from tests.support import assert_same_rows, get_file_mtimes

SCHEMA = build_schema(cause=STRING, amount=LONG)
SPECIAL_CHARS_CAUSE = "Falls, burns / 100% = other"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "cause")
    assert table.read().collect() == []
    rows = [("Asthma", 1), ("Stroke", 2), (SPECIAL_CHARS_CAUSE, 3)]
    table.replace(create_local_df(spark, rows, SCHEMA), [cause for cause, _ in rows])
    return table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_sc))


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    target = str(tmp_path / "result")

    def write_then_fail(folder: str) -> None:
        storage.write_text(spark, f"{folder}/note", "unfinished")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        storage.publish_atomically(spark, target, write_then_fail)
    assert list(tmp_path.iterdir()) == []

    storage.publish_atomically(
        spark, target, lambda folder: storage.write_text(spark, f"{folder}/note", "née")
    )
    storage.publish_atomically(spark, target, write_then_fail)
    assert storage.read_text(spark, f"{target}/note") == "née"


def test_replace_preserves_other_partitions(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(create_local_df(spark, [("Stroke", 7)], SCHEMA), ["Stroke", "Asthma"])
    assert_same_rows(table.read(), [("Stroke", 7), (SPECIAL_CHARS_CAUSE, 3)])
    assert_same_rows(table.read([SPECIAL_CHARS_CAUSE]), [(SPECIAL_CHARS_CAUSE, 3)])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_versions_without_active_partitions_are_removed(spark, table):
    for amount in range(3):
        table.replace(create_local_df(spark, [("Stroke", amount)], SCHEMA), ["Stroke"])
    assert storage.list_folder_numbers(spark, table.path, "version-") == [1, 4]
    assert_same_rows(
        table.read(), [("Asthma", 1), ("Stroke", 2), (SPECIAL_CHARS_CAUSE, 3)]
    )


def test_failed_replace_leaves_table_unchanged(spark, table):
    rows_before = table.read().collect()
    amount = when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    failing_df = spark.range(8).select(
        lit("Stroke").alias("cause"), amount.alias("amount")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, ["Stroke"])
    # Simulate a killed process, which cannot clean up its staging directory.
    Path(table.path, "_staging-of-a-killed-run", "cause=Stroke").mkdir(parents=True)
    assert_same_rows(table.read(), rows_before)
