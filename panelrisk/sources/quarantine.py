"""Quarantine invalid rows for later inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, when

from panelrisk import storage

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def sink_screened(rows: DataFrame, folder: str) -> None:
    """Write valid and rejected rows to two new Parquet tables in ``folder``, in a single pass.

    Rows with a null ``reason`` go to ``accepted`` and the rest go to ``quarantine``.
    """
    spark = rows.sparkSession
    verdict = when(isnull("reason"), ACCEPTED).otherwise(QUARANTINE)
    rows.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(folder)
    for name in (ACCEPTED, QUARANTINE):
        storage.make_folder(spark, f"{folder}/verdict={name}")
        storage.rename(spark, f"{folder}/verdict={name}", f"{folder}/{name}")


def quarantine_invalid_rows(rows: DataFrame, quarantine_path: str | None) -> DataFrame:
    """Return rows with a null ``reason``. Quarantine any others, or raise if no path is given."""
    materialized_df = storage.materialize(rows)
    invalid_df = materialized_df.filter(isnotnull("reason"))
    if quarantine_path:
        storage.publish_atomically(
            rows.sparkSession, quarantine_path, invalid_df.write.parquet
        )
    elif sample_row := invalid_df.first():
        raise ValueError(
            f"Faulty records need a quarantine folder. One of them: {sample_row}"
        )
    return materialized_df.filter(isnull("reason")).drop("reason")


def add_to_quarantine(rejected: DataFrame, path: str, identity: Sequence[str]) -> None:
    """Append a delivery's rejected rows, skipping ``identity`` keys that are already quarantined."""
    spark = rejected.sparkSession
    if storage.list_folder_numbers(spark, path, "delivery="):
        existing_df = spark.read.schema(rejected.schema).parquet(path)
        rejected = rejected.join(existing_df, list(identity), "left_anti")
    storage.publish_next_version(spark, path, "delivery=", rejected.write.parquet)
