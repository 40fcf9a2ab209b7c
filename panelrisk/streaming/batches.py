"""Helpers for reading file streams and writing micro-batches exactly once."""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelrisk import storage
from panelrisk.frames import run_concurrently
from panelrisk.schemas import TABLE_SCHEMAS
from panelrisk.sources.delivery_log import DeliveryLog
from panelrisk.sources.quarantine import QUARANTINE
from panelrisk.sources.tables import table_path

BatchHandler = Callable[[DataFrame, int], None]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def foreach_batch_writer(
    stream: DataFrame,
    handlers: Sequence[BatchHandler],
    out_dir: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each cached micro-batch to all handlers, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                (partial(handler, batch_df, batch_id) for handler in handlers),
            )
        finally:
            batch_df.unpersist()

    return _with_checkpoint(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), out_dir
    )


def log_writer(
    stream: DataFrame, delivery_log: DeliveryLog, out_dir: str
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``delivery_log`` exactly once."""
    return _with_checkpoint(stream.writeStream.foreachBatch(delivery_log.add), out_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def quarantine_handler(out_dir: str) -> BatchHandler:
    """Return an idempotent handler that writes rows with a ``reason`` to one partition per batch."""

    def write_rejected_rows(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{out_dir}/{QUARANTINE}/batch_id={batch_id}"
        storage.publish_atomically(
            batch_df.sparkSession,
            partition_path,
            batch_df.dropna(subset="reason").write.parquet,
        )

    return write_rejected_rows


def _with_checkpoint(writer: DataStreamWriter, out_dir: str) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint")
