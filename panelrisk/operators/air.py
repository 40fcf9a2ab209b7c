"""Cleaning, join key generation and type casting for air-quality rows ingested as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from panelrisk.functions.keys import air_key
from panelrisk.functions.numbers import (
    is_plain_decimal,
    is_year,
    parse_plain_decimal,
    parse_year,
)
from panelrisk.schemas import MEASURES


def is_header(column: str = "year_text", header_value: str = "Year") -> Column:
    """Return whether a row is a header line left over from concatenating yearly downloads."""
    return col(column).eqNullSafe(header_value)


def drop_repeated_headers(
    air_df: DataFrame, column: str = "year_text", header_value: str = "Year"
) -> DataFrame:
    """Drop rows where ``column`` equals ``header_value``. Rows where it is null are kept."""
    return air_df.filter(~is_header(column, header_value))


def has_usable_key() -> Column:
    """Return whether a row has a non-null state and county and a four-digit year."""
    return isnotnull("state") & isnotnull("county") & is_year("year_text")


def is_parseable(columns: Sequence[str] = MEASURES) -> Column:
    """Return whether all the given string columns hold plain decimals."""
    return is_plain_decimal(*columns)


def with_air_join_key(air_df: DataFrame, suffix: str = " county") -> DataFrame:
    """Drop header rows and add ``key_id``, the join key to the mortality data."""
    join_key = air_key("year_text", "state", "county", suffix)
    return drop_repeated_headers(air_df).withColumn("key_id", join_key)


def parse_measures(air_df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse string measures as doubles. Unparseable values become null."""
    return air_df.withColumns({name: parse_plain_decimal(name) for name in columns})


def parse_air_records(air_df: DataFrame) -> DataFrame:
    """Drop header rows, parse the measures, and add ``key_id`` and a numeric ``year_id``."""
    return parse_measures(with_air_join_key(air_df)).withColumn(
        "year_id", parse_year("year_text")
    )
