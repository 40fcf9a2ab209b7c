"""Read and validate the labelled handover file that preprocessing produces for the analysis.

External files are parsed line by line, so a line truncated inside quotes cannot be merged with
the next one. Panels exported by this library are read as complete, possibly multiline, records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    size,
    substring_index,
)

from panelrisk.functions.columns import first_match
from panelrisk.operators.air import is_parseable
from panelrisk.operators.features import select_training_columns
from panelrisk.schemas import FEATURES, PANEL_SCHEMA, TABLE_SCHEMAS
from panelrisk.sources.csv_files import ROW_INDEX
from panelrisk.sources.csv_records import scan_lines, assemble_records, parse_fields
from panelrisk.sources.quarantine import ACCEPTED, sink_screened
from panelrisk.sources.tables import is_parquet_table

FIELDS = (ROW_INDEX, *PANEL_SCHEMA.names)


def read_handover_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from a handover file, exported panel or Parquet table.

    Exported rows use their row index as ``line_no``, so it does not depend on the source file.
    """
    if is_parquet_table(path):
        return spark.read.schema(TABLE_SCHEMAS["panel_lines"]).parquet(path)
    lines = scan_lines(spark, path)
    is_export_header = col("line_text") == ",".join(FIELDS)
    if lines.filter(is_export_header).isEmpty():
        return lines.select("line_no", "line_text")
    row_index = substring_index("line_text", ",", 1).try_cast("long")
    line_no = coalesce(row_index, -1 - col("line_no")).alias("line_no")
    return (
        assemble_records(lines).filter(~is_export_header).select(line_no, "line_text")
    )


def parse_handover_lines(lines: DataFrame) -> DataFrame:
    """Add a string column per field and a rejection ``reason``, null for valid training rows."""
    field_exprs = (
        f"nullif(get(fields, {i}), '') AS {name}" for i, name in enumerate(FIELDS)
    )
    return (
        parse_fields(lines)
        .selectExpr("*", *field_exprs)
        .withColumn("reason", _rejection_reason())
    )


def training_rows(parsed_df: DataFrame) -> DataFrame:
    """Select ``line_no``, ``key_id``, the class and the features from the valid parsed lines."""
    return select_training_columns(
        parsed_df.filter(isnull("reason")), keep=["line_no", "key_id"]
    )


def load_training_table(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load the valid lines at ``path`` into ``folder`` and quarantine the rejected ones there.

    Header lines are excluded from both outputs.
    """
    parsed_df = parse_handover_lines(read_handover_lines(spark, path))
    validated_df = parsed_df.filter(~is_header()).selectExpr(
        "line_no",
        "key_id",
        *(
            f"if(reason IS NULL, {name}, NULL) AS {name}"
            for name in ("mortality_class", *FEATURES)
        ),
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )
    typed_df = select_training_columns(
        validated_df, keep=["line_no", "key_id", "line_text", "reason"]
    )
    sink_screened(typed_df, folder)
    schema = typed_df.drop("line_text", "reason").schema
    return spark.read.schema(schema).parquet(f"{folder}/{ACCEPTED}")


def register_view(df: DataFrame, name: str = "air", cache: bool = False) -> DataFrame:
    """Register ``df`` as a temporary view, optionally caching it for interactive use."""
    (df.cache() if cache else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def is_header() -> Column:
    """Check whether a line's parsed ``fields`` match the handover file's header."""
    return (size("fields") == len(FIELDS)) & (element_at("fields", -1) == "class")


def _rejection_reason() -> Column:
    return first_match(
        {
            "blank": coalesce("line_text", lit("")) == "",
            "field_count": size("fields") != len(FIELDS),
            "header": is_header(),
            "bad_feature": ~is_parseable(FEATURES),
            "bad_class": ~coalesce("mortality_class", lit("")).isin("0", "1"),
        }
    )
