"""Transformations from raw mortality rows to rates keyed by county."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from panelrisk.defaults import BOTH_SEXES, SOURCE_FILE_SUFFIX
from panelrisk.frames import union_by_name
from panelrisk.functions.columns import first_match
from panelrisk.functions.keys import county_key, has_name, normalize_place_name
from panelrisk.operators.joins import join_group_stats

# Later files, and later lines within a file, supersede earlier ones.
VERSION_COLUMNS = ("source_file", "line_no")
COUNTY_YEAR_KEY = ("cause_name", "county_key", "year_id")


def is_accepted() -> Column:
    """Check whether a row comes from a final source file rather than a draft or backup."""
    return col("source_file").endswith(SOURCE_FILE_SUFFIX)


def filter_cause(df: DataFrame, causes: Sequence[str]) -> DataFrame:
    """Return the rows whose ``cause_name`` exactly matches one of ``causes``."""
    return df.filter(col("cause_name").isin(*causes))


def filter_sex(df: DataFrame, sex: str = BOTH_SEXES) -> DataFrame:
    return df.filter(col("sex") == sex)


def filter_year_range(
    df: DataFrame, first_year: int, last_year: int, year_col: str = "year_id"
) -> DataFrame:
    """Return the rows from ``first_year`` to ``last_year``, inclusive."""
    return df.filter(col(year_col).between(first_year, last_year))


def union_states(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union per-state DataFrames. They must have the same columns, in any order."""
    return union_by_name(dfs)


def union_years(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union yearly DataFrames. Missing columns, such as the first year's ``p_mx``, become null."""
    return union_by_name(dfs, fill_missing=True)


def get_file_states(mortality_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``state``, taken from the location in its first row.

    The same scan computes ``largest_place``, the maximum row count of any place in the file.
    Downstream steps use it to rule out skewed series without rescanning the data.
    """
    first_row = struct("line_no", "location_name")
    # Pre-aggregate by location so the full scan uses a plain hash aggregate.
    return (
        mortality_df.groupBy("source_file", "location_name")
        .agg(F.min("line_no").alias("line_no"), count("*").alias("rows"))
        .groupBy("source_file", normalize_place_name("location_name"))
        .agg(F.min(first_row).alias("first"), F.sum("rows").alias("rows"))
        .groupBy("source_file")
        .agg(
            F.min("first")["location_name"].alias("state"),
            F.max("rows").alias("largest_place"),
        )
    )


def attach_file_state(mortality_df: DataFrame) -> DataFrame:
    """Join the output of ``get_file_states`` unless a ``state`` column already exists.

    Call this before filtering rows within files.
    """
    if "state" in mortality_df.columns:
        return mortality_df
    return join_group_stats(
        mortality_df, get_file_states(mortality_df), ["source_file"]
    )


def is_state_total() -> Column:
    """Check whether a row is a state-level total; false if either name is null."""
    return coalesce(col("location_name") == col("state"), lit(False))


def drop_state_totals(df: DataFrame) -> DataFrame:
    return df.filter(~is_state_total())


def filter_accepted_counties(mortality_df: DataFrame) -> DataFrame:
    """Return the rows from accepted files with their ``state``, excluding state totals."""
    return drop_state_totals(attach_file_state(mortality_df.filter(is_accepted())))


def county_rejection_reason() -> Column:
    """Return why a ``filter_accepted_counties`` row has no county-year key, or null if valid."""
    return first_match(
        {
            "no_state": isnull("state"),
            "no_name": isnull("location_name") | ~has_name("location_name"),
            "no_cause": isnull("cause_name"),
            "no_year": isnull("year_id"),
        }
    )


def get_valid_county_rows(
    mortality_df: DataFrame, sex: str | None = BOTH_SEXES
) -> DataFrame:
    """Return valid county rows with their ``county_key``. ``sex=None`` disables the sex filter."""
    counties_df = (
        filter_accepted_counties(mortality_df)
        .dropna(subset=["state", "cause_name", "year_id"])
        .filter(has_name("location_name"))
    )
    # The key is never null here. Mark it non-nullable so joins don't recompute it for a null check.
    key = coalesce(county_key("state", "location_name"), lit(""))
    return (filter_sex(counties_df, sex) if sex else counties_df).withColumn(
        "county_key", key
    )
