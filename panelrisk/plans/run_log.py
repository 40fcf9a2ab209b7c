"""Log training runs to the tables read by the saved-forest and evaluation jobs."""

import json
from dataclasses import astuple
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, split

from panelrisk import storage
from panelrisk.frames import run_concurrently, create_local_df, union_by_name
from panelrisk.operators.causes import partition_by_cause, find_causes_with_both_classes
from panelrisk.operators.classes import index_label
from panelrisk.operators.features import drop_incomplete_rows
from panelrisk.operators.forest import SMALL_FOREST, ForestParams, predict, train_forest
from panelrisk.operators.metrics import with_predictions
from panelrisk.operators.roc import auc_score
from panelrisk.operators.sampling import rebalance, train_test_split
from panelrisk.schemas import TABLE_SCHEMAS
from panelrisk.sources.models import forest_nodes
from panelrisk.sources.tables import read_table, table_path

# model_runs is committed last, so every run it lists already has all its nodes and scores.
LOG_TABLES = ("forest_nodes", "scored_rows", "model_runs")

_STUDY_PREFIX = "study-"


def record_final_fits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study_id: int | None = None,
    params: ForestParams = SMALL_FOREST,
) -> DataFrame:
    """Train a forest per cause and log its run metadata, nodes and scored test rows.

    Each run adds one partition to each of the three tables in ``out_dir``, which can then be
    passed as ``data_dir`` to the saved-forest jobs. Returns one row per logged run.

    ``study_id`` defaults to the highest id logged in ``data_dir`` plus one, ignoring studies
    started in ``out_dir``. A study first reserves run ids higher than any in either log. Rerunning
    with the same ``study_id`` skips completed causes and resumes the rest under their reserved ids.
    """
    output_dir = storage.resolve_output_folder(spark, out_dir, "run-log")
    for name in LOG_TABLES:
        storage.make_folder(spark, table_path(output_dir, name))
    if study_id is None:
        is_output_study = col("study_id").isin(
            storage.list_folder_numbers(spark, output_dir, _STUDY_PREFIX)
        )
        previous_runs_df = _read_log_table(spark, data_dir, "model_runs").filter(
            ~is_output_study
        )
        study_id = 1 + (previous_runs_df.agg(F.max("study_id")).first()[0] or 0)

    complete_df = drop_incomplete_rows(read_table(spark, data_dir, "training_rows"))
    study_dir = f"{output_dir}/{_STUDY_PREFIX}{study_id}"
    storage.publish_atomically(
        spark, study_dir, partial(_reserve_run_ids, complete_df, data_dir, output_dir)
    )
    run_ids = _read_run_ids(spark, study_dir)

    def get_partition_path(name: str, cause: str) -> str:
        return f"{table_path(output_dir, name)}/run_id={run_ids[cause]}"

    def train_and_log(cause: str, cause_df: DataFrame) -> None:
        # Stage all three outputs atomically before moving them, so they come from the same fit.
        run = (run_ids[cause], study_id, cause)
        staging_dir = f"{study_dir}/run-{run_ids[cause]}"
        storage.publish_atomically(
            spark, staging_dir, partial(_write_fit, cause_df, run, params)
        )
        for name in LOG_TABLES:
            if not storage.exists(spark, get_partition_path(name, cause)):
                storage.rename(
                    spark, f"{staging_dir}/{name}", get_partition_path(name, cause)
                )

    pending_causes = [
        c
        for c in run_ids
        if not storage.exists(spark, get_partition_path(LOG_TABLES[-1], c))
    ]
    run_concurrently(
        spark,
        (
            partial(train_and_log, *item)
            for item in partition_by_cause(complete_df, pending_causes).items()
        ),
    )
    return _summarize_logged_runs(spark, output_dir)


def _reserve_run_ids(rows: DataFrame, data_dir: str, out_dir: str, folder: str) -> None:
    spark = rows.sparkSession
    logged_ids_df = union_by_name(
        _read_log_table(spark, log_dir, name).select("run_id")
        for log_dir in (data_dir, out_dir)
        for name in LOG_TABLES
    )
    max_run_id = logged_ids_df.agg(F.max("run_id")).first()[0] or 0
    for study_id in storage.list_folder_numbers(spark, out_dir, _STUDY_PREFIX):
        max_run_id = max(
            [
                max_run_id,
                *_read_run_ids(spark, f"{out_dir}/{_STUDY_PREFIX}{study_id}").values(),
            ]
        )
    run_ids = {
        cause: max_run_id + offset
        for offset, cause in enumerate(find_causes_with_both_classes(rows), start=1)
    }
    storage.write_text(spark, f"{folder}/run_ids.json", json.dumps(run_ids))


def _read_run_ids(spark: SparkSession, study: str) -> dict[str, int]:
    return json.loads(storage.read_text(spark, f"{study}/run_ids.json"))


def _write_fit(rows: DataFrame, run: tuple, params: ForestParams, folder: str) -> None:
    spark = rows.sparkSession
    train_df, test_df = train_test_split(index_label(rows))
    started_at = datetime.now(timezone.utc)
    forest = train_forest(rebalance(train_df), params)
    finished_at = datetime.now(timezone.utc)
    run_record = (*run, None, None, *astuple(params), started_at, finished_at)
    metadata_columns = {
        "county": get(split("key_id", ", ", 3), 2),
        "scored_at": lit(finished_at),
    }
    tables = {
        "forest_nodes": forest_nodes(spark, forest),
        "scored_rows": predict(forest, test_df).withColumns(metadata_columns),
        "model_runs": create_local_df(spark, [run_record], TABLE_SCHEMAS["model_runs"]),
    }
    for name, df in tables.items():
        columns = [column for column in TABLE_SCHEMAS[name].names if column != "run_id"]
        df.select(*columns).write.parquet(f"{folder}/{name}")


def _read_log_table(spark: SparkSession, log_dir: str, name: str) -> DataFrame:
    if storage.exists(spark, table_path(log_dir, name)):
        return read_table(spark, log_dir, name)
    return create_local_df(spark, [], TABLE_SCHEMAS[name])


def _summarize_logged_runs(spark: SparkSession, log_dir: str) -> DataFrame:
    nodes_df, scored_df, runs_df = (
        read_table(spark, log_dir, name) for name in LOG_TABLES
    )
    return (
        runs_df.select("run_id", "study_id", "cause_name")
        .join(
            nodes_df.groupBy("run_id").agg(count("*").alias("node_count")),
            "run_id",
            "left",
        )
        .join(auc_score(with_predictions(scored_df), ["run_id"]), "run_id", "left")
        .withColumnRenamed("row_count", "test_rows")
        .fillna(0, ["node_count", "test_rows"])
    )
