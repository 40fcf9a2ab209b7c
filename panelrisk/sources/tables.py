"""Read the input tables from a folder of Parquet tables or from the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when

from panelrisk.defaults import SOURCE_FILE_SUFFIX
from panelrisk.functions.numbers import nan_to_null
from panelrisk.operators.mortality import is_accepted
from panelrisk.schemas import AIR_FILE_SCHEMA, MORTALITY_FILE_SCHEMA, TABLE_SCHEMAS
from panelrisk.sources.csv_files import scan_csv_glob
from panelrisk.sources.csv_skimming import ValueFilters


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet_table(path: str) -> bool:
    """Check whether an input path refers to a Parquet table rather than raw text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_mortality_source(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    filters: ValueFilters | None = None,
) -> DataFrame:
    """Read mortality rows from a folder of per-state CSV files or from a Parquet table.

    Invalid CSV records are written to ``quarantine_path``, or raise an error if it is not set.
    Rows not matching ``filters`` may be dropped, except the one that identifies a file's state.
    """
    if is_parquet_table(path):
        return nan_rates_to_null(
            spark.read.schema(TABLE_SCHEMAS["mortality_rates"]).parquet(path)
        )
    df = scan_csv_glob(
        spark, path, MORTALITY_FILE_SCHEMA, quarantine=quarantine_path, needed=filters
    )
    # Downstream steps identify final files by suffix, so part files in a final folder need it too.
    source_file = concat_ws("", "source_file", when(~is_accepted(), SOURCE_FILE_SUFFIX))
    return nan_rates_to_null(
        df.withColumn("source_file", source_file).drop("folder_line_no")
    )


def read_air_quality_source(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read air-quality rows as raw strings from a CSV file, a CSV folder or a Parquet table."""
    if is_parquet_table(path):
        return spark.read.schema(TABLE_SCHEMAS["air_quality"]).parquet(path)
    df = scan_csv_glob(
        spark, path, AIR_FILE_SCHEMA, glob=None, quarantine=quarantine_path
    )
    return df.select(df["folder_line_no"].alias("line_no"), *AIR_FILE_SCHEMA.names)


def read_mortality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mortality_source(spark, table_path(data_dir, "mortality_rates"))


def read_air_quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_air_quality_source(spark, table_path(data_dir, "air_quality"))


def nan_rates_to_null(mortality: DataFrame) -> DataFrame:
    return mortality.withColumns(
        {name: nan_to_null(name) for name in ("mx", "mx_upper", "mx_lower")}
    )
