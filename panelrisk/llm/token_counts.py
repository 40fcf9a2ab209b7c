"""Compute document lengths in flat, unindexed token files delimited by an end-of-document ID.

Files are split into blocks that tasks read by byte range, so even one huge file is processed in
parallel. Each task finds a block's separators with one vectorised comparison. A prefix scan over
a file's blocks then gives each block the number of preceding separators and the offset of the last
one, which resolves documents that cross block boundaries. The scan has two levels, within and
across sections of a file, so that no single task has to process all of a file's blocks.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelrisk.session import ship_package
from panelrisk.storage import materialize

BLOCK_TOKENS = 2**22
SECTION_BLOCKS = 2**12

_SEPARATORS_SCHEMA = (
    "path string, first long, is_last boolean, tokens long, separators array<long>"
)


def list_token_files(
    spark: SparkSession, folder: str, glob: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``length`` in bytes of matching files without opening them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens in each document.

    ``files`` needs a ``path`` that Arrow can open (local, HDFS, S3, GCS or Azure) and a ``length``.
    Returns ``path``, ``doc_no`` (zero-based), ``first_token``, ``tokens`` and ``terminated``.
    ``tokens`` excludes the separator, so consecutive separators produce a document of 0 tokens.
    Tokens after a file's last separator form a document with ``terminated`` set to false. A
    document may span any number of blocks.

    Empty files contain no documents, and trailing bytes that do not form a whole token are ignored.
    Rows with a null path or length are skipped, and files are deduplicated by path. Extra columns
    are ignored, and empty input returns an empty result.
    """
    spark = files.sparkSession
    ship_package(spark)
    blocks_df = (
        files.groupBy("path")
        .agg(expr(f"max(length) div {np.dtype(dtype).itemsize} AS tokens"))
        .filter("path IS NOT NULL AND tokens > 0")
        .selectExpr("*", f"explode(sequence(0L, tokens - 1, {block_tokens}L)) AS first")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "first"
        )
    )
    scan_blocks = partial(
        _find_separators, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    separators_df = materialize(
        blocks_df.mapInArrow(scan_blocks, _SEPARATORS_SCHEMA).selectExpr(
            "*", "size(separators) AS ended", "array_max(separators) AS last_separator"
        )
    )

    prefix_df = _prefix_scan(separators_df, block_tokens * SECTION_BLOCKS)
    doc_ends_sql = "if(is_last, array_append(separators, tokens), separators)"
    return (
        separators_df.join(prefix_df.hint("merge"), ["path", "first"])
        .selectExpr("*", f"posexplode({doc_ends_sql}) AS (place, end)")
        .selectExpr(
            "*", "nvl(get(separators, place - 1), separator_before) + 1 AS first_token"
        )
        .filter("first_token < tokens")
        .selectExpr(
            "path",
            "ended_before + place AS doc_no",
            "first_token",
            "end - first_token AS tokens",
            "place < ended AS terminated",
        )
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, "/:@")
    )


def _prefix_scan(blocks_df: DataFrame, section_tokens: int) -> DataFrame:
    """For each block, count the preceding separators in its file and find the last one's offset."""

    def exclusive_scan(
        df: DataFrame, partition_by: list[str], order_by: str, level: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        separator_count = F.sum("ended").over(preceding_window).alias(f"{level}_ended")
        last_separator = (
            F.max("last_separator").over(preceding_window).alias(f"{level}_separator")
        )
        return df.select(*partition_by, order_by, separator_count, last_separator)

    section_keys = ["path", "section"]
    sectioned_df = blocks_df.withColumn("section", expr(f"first div {section_tokens}L"))
    section_totals_df = sectioned_df.groupBy(*section_keys).agg(
        F.sum("ended").alias("ended"), F.max("last_separator").alias("last_separator")
    )
    section_prefix_df = exclusive_scan(section_totals_df, ["path"], "section", "outer")
    return (
        exclusive_scan(sectioned_df, section_keys, "first", "inner")
        .join(section_prefix_df.hint("merge"), section_keys)
        .selectExpr(
            "path",
            "first",
            "nvl(outer_ended, 0) + nvl(inner_ended, 0) AS ended_before",
            "coalesce(inner_separator, outer_separator, -1) AS separator_before",
        )
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    token_bytes = np.dtype(dtype).itemsize
    for block in (row for batch in batches for row in batch.to_pylist()):
        block_start = block["first"]
        remaining_tokens = block["tokens"] - block["first"]
        filesystem, path = resolve_filesystem(
            block["path"].replace("s3a://", "s3://", 1)
        )
        with filesystem.open_input_file(path) as file:
            content = file.read_at(
                min(remaining_tokens, block_tokens) * token_bytes,
                block_start * token_bytes,
            )
        token_ids = np.frombuffer(
            content, dtype, count=min(remaining_tokens, block_tokens)
        )
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "first": [block_start],
                "is_last": [remaining_tokens <= block_tokens],
                "tokens": [block["tokens"]],
                "separators": [block_start + np.flatnonzero(token_ids == separator)],
            }
        )
