"""Helpers for writing test tables, comparing results and computing brute-force metrics."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from panelrisk.schemas import TABLE_SCHEMAS


def write_parquet_file(
    folder: Path, table: str, rows: Sequence[dict], file_no: int = 0
) -> None:
    """Write one Parquet file to a table's directory, filling missing columns with null."""
    path = folder / f"{table}.parquet" / f"part-{file_no}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Write all tables to a data directory. Tables not provided are written empty."""
    for table in TABLE_SCHEMAS:
        for file_no in range(files):
            write_parquet_file(
                folder, table, tables.get(table, [])[file_no::files], file_no
            )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names and rows match the DuckDB query, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.columns, f"{result.columns} != {expected.columns}"
    rows = expected.fetchall()
    assert_same_rows(result, rows)
    return len(rows)


def text_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each non-empty part file in a directory."""
    parts = (
        path.read_text().splitlines() for path in sorted(Path(folder).glob("part-*"))
    )
    return [lines for lines in parts if lines]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute ROC AUC by comparing every positive (label 1) with every negative (label 0)."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
