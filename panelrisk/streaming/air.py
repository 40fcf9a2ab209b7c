"""Streaming jobs that ingest air-quality rows, join them to mortality data and score them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, left, lit, when
from pyspark.sql.streaming import DataStreamWriter

from panelrisk.defaults import COPD
from panelrisk.frames import create_local_df
from panelrisk.functions.columns import first_match
from panelrisk.operators.air import (
    drop_repeated_headers,
    has_usable_key,
    is_parseable,
    with_air_join_key,
    parse_measures,
    parse_air_records,
)
from panelrisk.operators.joins import Lookup
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.panel import build_series, join_air_mortality
from panelrisk.operators.trees import TreeScorer, get_latest_forest_runs
from panelrisk.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    MEASURES,
    STRING,
    build_schema,
)
from panelrisk.sources.delivery_log import DeliveryLog
from panelrisk.sources.tables import read_mortality_table, read_table
from panelrisk.storage import resolve_output_folder, publish_atomically
from panelrisk.streaming.batches import (
    foreach_batch_writer,
    run_available_now,
    quarantine_handler,
    read_table_stream,
)

REPORTS_SCHEMA = build_schema(
    key_id=STRING, year_id=INT, **dict.fromkeys(MEASURES, DOUBLE)
)
STORED_SERIES_SCHEMA = build_schema(key_id=STRING, mx=DOUBLE, n_mx=DOUBLE, year_id=INT)
JOINED_PANEL_SCHEMA = build_schema(
    air_line_no=LONG,
    key_id=STRING,
    **dict.fromkeys(FEATURES, DOUBLE),
    mx=DOUBLE,
    n_mx=DOUBLE,
    mortality_class=INT,
)
SCORES_SCHEMA = build_schema(
    line_no=LONG,
    state=STRING,
    county=STRING,
    year_text=STRING,
    run_id=LONG,
    score=DOUBLE,
)


def prune_to_batch(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prune a table partitioned by ``year_id`` to rows that could match the batch on ``key_id``.

    Only the partitions for the batch's years are read. If the batch has few enough keys to
    broadcast, a semi join filters the rows further without shuffling the stored table.
    """
    batch_keys = Lookup(batch_df.select("key_id").distinct())
    year_col = left("key_id", lit(4)).try_cast("int").alias("year_id")
    years = [
        row.year_id
        for row in batch_keys.table.select(year_col).dropna().distinct().collect()
    ]
    pruned_df = stored_df.filter(col("year_id").isin(years))
    return (
        batch_keys.join_to(pruned_df, ["key_id"], "left_semi")
        if batch_keys.is_small
        else pruned_df
    )


def report_table(spark: SparkSession, out_dir: str) -> DeliveryLog:
    """Return the table of valid, deduplicated air-quality reports."""
    return DeliveryLog(
        spark, f"{out_dir}/reports", REPORTS_SCHEMA, partition_by=["year_id"]
    )


def ingest_writer(air: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that appends new valid rows to ``reports`` and invalid rows to ``quarantine``.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the target
    table. This avoids keeping a second copy of the table in a state store.
    """

    def append_new_reports(batch_df: DataFrame, batch_id: int) -> None:
        table = report_table(batch_df.sparkSession, out_dir)
        reports_df = parse_air_records(batch_df.filter(isnull("reason"))).select(
            *REPORTS_SCHEMA.names
        )
        existing_df = prune_to_batch(table.read(), reports_df)
        table.add(
            reports_df.distinct().join(existing_df, REPORTS_SCHEMA.names, "left_anti"),
            batch_id,
        )

    rejection_reason = first_match(
        {"no_key": ~has_usable_key(), "unreadable": ~is_parseable()}
    )
    flagged_df = drop_repeated_headers(air).withColumn("reason", rejection_reason)
    return foreach_batch_writer(
        flagged_df, [append_new_reports, quarantine_handler(out_dir)], out_dir
    )


def stream_air_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and parse incoming air-quality rows, add join keys and store deduplicated reports."""
    output_path = resolve_output_folder(spark, out_dir, "air-ingest")
    run_available_now(
        ingest_writer(
            read_table_stream(spark, data_dir, "air_quality", files_per_batch),
            output_path,
        )
    )
    return report_table(spark, output_path).read()


def panel_writer(air: DataFrame, series_path: str, out_dir: str) -> DataStreamWriter:
    """Build a writer that joins each batch to the stored mortality series and appends to ``panel``."""

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        keyed_df = with_air_join_key(batch_df)
        series_df = prune_to_batch(
            spark.read.schema(STORED_SERIES_SCHEMA).parquet(series_path), keyed_df
        )
        panel_table = DeliveryLog(spark, f"{out_dir}/panel", JOINED_PANEL_SCHEMA)
        panel_table.add(join_air_mortality(keyed_df, series_df), batch_id)

    return foreach_batch_writer(air, [join_batch], out_dir)


def stream_panel_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build the labelled COPD panel incrementally, using the mortality series saved on the first run."""
    output_path = resolve_output_folder(spark, out_dir, "panel-join")

    def write_series(path: str) -> None:
        series_df = build_series(read_mortality_table(spark, data_dir)).select(
            *STORED_SERIES_SCHEMA.names
        )
        sorted_df = series_df.hint("rebalance", "year_id").sortWithinPartitions(
            "year_id", "key_id"
        )
        sorted_df.write.partitionBy("year_id").parquet(path)

    publish_atomically(spark, f"{output_path}/series", write_series)
    air_stream = read_table_stream(spark, data_dir, "air_quality", files_per_batch)
    run_available_now(panel_writer(air_stream, f"{output_path}/series", output_path))
    return DeliveryLog(spark, f"{output_path}/panel", JOINED_PANEL_SCHEMA).read()


def scoring_writer(
    air: DataFrame, nodes_df: DataFrame, run_id: int, out_dir: str
) -> DataStreamWriter:
    """Build a writer that appends a saved forest's scores to ``scores`` and quarantines unparseable rows."""
    scorer = TreeScorer(nodes_df.filter(col("run_id") == run_id))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = parse_measures(batch_df.filter(isnull("reason")), FEATURES)
        scores_df = scorer.score(
            features_df.withColumn("run_id", lit(run_id).cast("long")),
            keep=["line_no", "state", "county", "year_text"],
        )
        DeliveryLog(batch_df.sparkSession, f"{out_dir}/scores", SCORES_SCHEMA).add(
            scores_df, batch_id
        )

    flagged_df = air.withColumn("reason", when(~is_parseable(FEATURES), "unreadable"))
    return foreach_batch_writer(
        flagged_df, [score_batch, quarantine_handler(out_dir)], out_dir
    )


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming air-quality rows with the latest COPD forest available at job start.

    Each forest has its own checkpoint, scores and quarantine in ``out_dir/run-<run_id>``. After a
    newer forest is saved, the next job run rescores all rows with it.
    """
    nodes_df = read_table(spark, data_dir, "forest_nodes")
    runs_df = filter_cause(read_table(spark, data_dir, "model_runs"), [COPD])
    latest_run = get_latest_forest_runs(runs_df, nodes_df).first()
    if latest_run is None:
        return create_local_df(spark, [], SCORES_SCHEMA)
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'air-scores')}/run-{latest_run.run_id}"
    )
    air_stream = read_table_stream(spark, data_dir, "air_quality", files_per_batch)
    run_available_now(
        scoring_writer(air_stream, nodes_df, latest_run.run_id, output_path)
    )
    return DeliveryLog(spark, f"{output_path}/scores", SCORES_SCHEMA).read()
