"""CSV readers and writers that resolve columns by header name."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    expr,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    nullifzero,
    octet_length,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from panelrisk.defaults import SOURCE_FILE_SUFFIX
from panelrisk.functions.columns import (
    ColumnOrName,
    any_of,
    first_match,
    literal_column,
)
from panelrisk.functions.numbers import format_plain_decimal
from panelrisk.operators.joins import Lookup
from panelrisk.operators.ordering import add_row_index
from panelrisk.schemas import HEADER_TO_COLUMN, STRING
from panelrisk.sources.csv_records import scan_records, parse_fields
from panelrisk.sources.csv_skimming import ValueFilters, prefilter_records
from panelrisk.sources.inference import infer_columns, titled_records
from panelrisk.sources.quarantine import quarantine_invalid_rows

ROW_INDEX = "row_index"

# A quote inside a quoted field is doubled, as in RFC 4180.
QUOTE_OPTIONS = {"escape": '"'}

# By default the writer trims leading and trailing whitespace, which would change keys.
WRITE_OPTIONS = dict(
    QUOTE_OPTIONS,
    header=True,
    lineSep="\n",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Limit file size: exports may contain quoted newlines, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000

# With a null marker that never occurs in text, empty fields read as null and "" as an empty string.
_SENTINEL_CHAR = chr(0xFFFF)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by literal name, so ``Days PM2.5`` is not parsed as a nested field."""
    return df.select(*map(literal_column, columns))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = HEADER_TO_COLUMN
) -> DataFrame:
    """Rename columns in one projection, by default from source headers to internal names."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder, mapping source headers to internal column names.

    ``schema`` selects and casts columns by name. Without it, the files must share a header, and all
    columns are kept with types inferred in an extra pass. Invalid records are written to the new
    folder ``quarantine``, or raise an error if it is not set.
    """
    if schema is not None:
        return select_columns(
            scan_csv_glob(spark, path, schema, None, quarantine), schema.names
        )
    validated_df, inferred_schema = infer_columns(*titled_records(spark, path))
    return rename_columns(
        select_columns(
            quarantine_invalid_rows(validated_df, quarantine), inferred_schema.names
        )
    )


def scan_csv_glob(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = f"*{SOURCE_FILE_SUFFIX}",
    quarantine: str | None = None,
    needed: ValueFilters | None = None,
) -> DataFrame:
    """Return the valid records from ``scan_and_validate_records``.

    Invalid records are written to the new folder ``quarantine``, or raise an error if it is not set.
    """
    records = scan_and_validate_records(spark, folder, schema, glob, needed)
    return quarantine_invalid_rows(records, quarantine).drop("line_text")


def scan_and_validate_records(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = f"*{SOURCE_FILE_SUFFIX}",
    needed: ValueFilters | None = None,
) -> DataFrame:
    """Read and validate the files matching ``glob``, mapping each to ``schema`` by its header.

    Column order may differ between files, and extra columns are allowed. Each record includes its
    ``source_file``, its ``folder_line_no`` (numbered across all files) and, unless the schema
    already has that column, its ``line_no`` within the file, where the header is line 0.

    Invalid records also have their ``line_text`` and a ``reason``: ``unclosed_quote``, ``short`` or
    ``long`` (fewer or more fields than the header), or ``bad_number``.

    ``needed`` is an optional pushdown hint listing the values the caller will filter on. All
    records are still validated, but valid records that do not match may be dropped, except for
    the first record of each file.
    """
    records, headers = scan_records(spark, folder, glob)
    layouts = _build_layout_lookup(headers, schema)
    records_with_layout = layouts.join_to(records, ["source_file"]).filter(
        "line_no > header_no"
    )
    if needed:
        filtered_df = prefilter_records(
            records_with_layout.drop("source_file", "width", "places"), schema, needed
        )
        records_with_layout = layouts.join_to(filtered_df.drop("layout"), ["header_no"])

    # Extract and cast each field once, before validation. Repeating these expressions in the
    # validation checks would make the generated code too large for the JIT.
    typed_cols, cast_failures = {}, [lit(False)]
    for index, field in enumerate(schema):
        raw_value = expr(f"get(fields, get(places, {index}))")
        typed_cols[f"value_{index}"] = when(
            raw_value != "", _cast_text(raw_value, field.dataType)
        )
        if field.dataType != STRING:
            typed_cols[f"length_{index}"] = octet_length(raw_value)
            cast_failures.append(expr(f"length_{index} > 0 AND value_{index} IS NULL"))
    reason = first_match(
        {
            "unclosed_quote": ~col("is_whole"),
            "short": size("fields") < col("width"),
            "long": size("fields") > col("width"),
            "bad_number": any_of(cast_failures),
        }
    )
    output_cols = {
        "source_file": col("source_file"),
        "line_no": col("file_line_no"),
        "folder_line_no": col("line_no"),
        **{name: col(f"value_{index}") for index, name in enumerate(schema.names)},
        "line_text": when(isnotnull("reason"), col("line_text")),
        "reason": col("reason"),
    }
    validated_df = (
        parse_fields(records_with_layout)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
    )
    return validated_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def write_csv(
    df: DataFrame, path: str, index_by: Sequence[ColumnOrName] | None = ()
) -> DataFrame:
    """Write CSV files with headers to a new folder, preserving commas, quotes and whitespace.

    Doubles are never written in scientific notation. A consecutive ``row_index`` is prepended,
    ordered by ``index_by``, or by the existing row order if that is empty; ``None`` omits the index.
    Indexing materializes a typed copy of the rows, which is returned for reuse.
    """
    output_df = df if index_by is None else add_row_index(df, index_by, ROW_INDEX)
    double_cols = (
        name for name, data_type in output_df.dtypes if data_type == "double"
    )
    formatted_df = output_df.withColumns(
        {name: format_plain_decimal(name) for name in double_cols}
    )
    formatted_df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )
    return select_columns(output_df, df.columns)


def scan_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back an indexed ``write_csv`` export losslessly, validating its headers."""
    indexed_schema = StructType([*StructType().add(ROW_INDEX, "long"), *schema])
    reader = spark.read.schema(indexed_schema).options(
        **QUOTE_OPTIONS,
        header=True,
        enforceSchema=False,
        lineSep="\n",
        multiLine=True,
        nullValue=_SENTINEL_CHAR,
        mode="FAILFAST",
    )
    return reader.csv(path).drop(ROW_INDEX)


def _build_layout_lookup(headers: DataFrame, schema: StructType) -> Lookup:
    """Build a lookup of each file's header line number and column layout.

    ``width`` is the header's field count, ``places`` holds the positions of the schema's columns,
    and ``layout`` combines both in a comma-separated string.
    """
    column_to_header = {name: header for header, name in HEADER_TO_COLUMN.items()}

    def find_column_index(name: str) -> Column:
        positions = (
            array_position("fields", alias)
            for alias in (column_to_header.get(name, name), name)
        )
        return (least(*map(nullifzero, positions)) - 1).cast("int")

    layouts = Lookup(
        headers.select(
            "source_file",
            col("line_no").alias("header_no"),
            size("fields").alias("width"),
            array(*map(find_column_index, schema.names)).alias("places"),
        ).withColumn(
            "layout", expr("concat_ws(',', width, CAST(places AS ARRAY<STRING>))")
        )
    )
    if invalid_layout := layouts.table.filter(exists("places", isnull)).first():
        missing = [
            name
            for name, index in zip(schema.names, invalid_layout.places)
            if index is None
        ]
        raise ValueError(
            f"Columns {missing} are missing from the header of {invalid_layout.source_file}"
        )
    return layouts


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # Tools that store missing values as NaN write integers as floats, such as 1980.0.
        # The lambda makes Spark compile the projection into small methods, regardless of its width.
        without_suffix = transform(
            array(text), lambda number: left(number, length(number) - 2)
        )[0]
        text = when(text.endswith(".0"), without_suffix).otherwise(text)
    return text.try_cast(data_type)
