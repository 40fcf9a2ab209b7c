"""Data quality checks on the source data, run before any joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from panelrisk.defaults import FIRST_YEAR, LAST_YEAR, SEXES
from panelrisk.frames import create_local_df
from panelrisk.functions.columns import all_of, explode_records, alias_columns, sum_of
from panelrisk.functions.labels import rate_increase_label
from panelrisk.functions.numbers import is_integer, is_plain_decimal
from panelrisk.operators.air import has_usable_key, is_header, parse_measures
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.mortality import (
    COUNTY_YEAR_KEY,
    VERSION_COLUMNS,
    is_accepted,
    filter_year_range,
)
from panelrisk.schemas import BAND_DAYS, MEASURES, POLLUTANT_DAYS

DAYS_IN_LEAP_YEAR = 366

# Day counts can be fractional, so allow for floating-point error in their sums.
_SUM_TOLERANCE = 1e-9


def build_file_manifest(mortality_df: DataFrame) -> DataFrame:
    """Return one row per file with its acceptance status, state, counts and year range."""
    location_stats = mortality_df.groupBy("source_file", "location_name").agg(
        count("*").alias("rows"),
        F.min("line_no").alias("first_line"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
    )
    state = min_by("location_name", "first_line")
    file_stats = location_stats.groupBy("source_file").agg(
        *alias_columns(
            accepted=is_accepted(),
            state=state,
            row_count=F.sum("rows"),
            total_rows=when(state.isNotNull(), min_by("rows", "first_line")).otherwise(
                0
            ),
            county_count=count("location_name") - state.isNotNull().cast("int"),
            first_year=F.min("first_year"),
            last_year=F.max("last_year"),
        )
    )
    accepted_file_count = count_if(col("accepted") & isnotnull("state"))
    return file_stats.withColumn(
        "state_files", accepted_file_count.over(Window.partitionBy("state"))
    )


def summarize_mortality_faults(
    mortality_df: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR + 1,
) -> DataFrame:
    """Return the failing row count and first failing line for each file and failed check."""
    rate = col("mx")
    fault_conditions = {
        "no_location": isnull("location_name") | (col("location_name") == ""),
        "no_cause": isnull("cause_name"),
        "bad_sex": isnull("sex") | ~col("sex").isin(*SEXES),
        "bad_year": isnull("year_id") | ~col("year_id").between(first_year, last_year),
        "no_rate": rate.isNull(),
        "negative_rate": rate < 0,
        "outside_bounds": (rate < col("mx_lower")) | (rate > col("mx_upper")),
    }
    fault_stats = (
        dict(
            fault=lit(fault),
            faulty_rows=count_if(condition),
            first_line_no=F.min(when(condition, col("line_no"))),
            file_rows=count("*"),
        )
        for fault, condition in fault_conditions.items()
    )
    return (
        mortality_df.groupBy("source_file")
        .agg(explode_records(fault_stats))
        .filter(col("faulty_rows") > 0)
    )


def find_air_faults(air_df: DataFrame) -> DataFrame:
    """Return one row per air quality record and failed check, named in ``fault``.

    Consistency checks apply only to records whose measures all parse.
    """

    def has_sum_mismatch(day_cols: Sequence[str]) -> Column:
        return F.abs(sum_of(day_cols) - col("days_with_aqi")) > _SUM_TOLERANCE

    is_parsed = col("readable")
    inconsistencies = {
        "negative": least(*MEASURES) < 0,
        "too_many_days": col("days_with_aqi") > DAYS_IN_LEAP_YEAR,
        "band_sum": has_sum_mismatch(BAND_DAYS),
        "pollutant_sum": has_sum_mismatch(POLLUTANT_DAYS),
        "aqi_order": ~col("p90_aqi").between(col("median_aqi"), col("max_aqi")),
    }
    faults = array(
        when(~has_usable_key(), "no_key"),
        when(~is_parsed, "unreadable"),
        *(
            when(is_parsed & condition, fault)
            for fault, condition in inconsistencies.items()
        ),
    )
    fault = explode(when(is_header(), array(lit("header"))).otherwise(faults))
    return (
        parse_measures(air_df)
        .withColumn("readable", all_of(map(isnotnull, MEASURES)))
        .select("line_no", fault.alias("fault"), "state", "county", "year_text")
        .filter(isnotnull("fault"))
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each string column's null, integer, decimal and text values, and infer its type."""
    value_type = (
        when(isnull("value"), "null")
        .when(is_integer("value"), "integer")
        .when(is_plain_decimal("value"), "decimal")
        .otherwise("text")
    )
    type_counts = {
        f"{type_name}_count": count_if(col("kind") == type_name)
        for type_name in ("null", "integer", "decimal", "text")
    }
    first_text_line = F.min(when(col("kind") == "text", col("line_no")))
    column_stats = (
        df.unpivot("line_no", list(columns), "column_name", "value")
        .withColumn("kind", value_type)
        .groupBy("column_name")
        .agg(*alias_columns(**type_counts, first_text_line=first_text_line))
    )
    numeric_count = col("integer_count") + col("decimal_count")
    inferred_type = (
        when((col("text_count") > 0) | (numeric_count == 0), "string")
        .when(col("decimal_count") > 0, "double")
        .otherwise("integer")
    )
    # Left join from the column names so every column appears even if the input is empty.
    return (
        create_local_df(df.sparkSession, zip(columns), "column_name string")
        .join(column_stats, "column_name", "left")
        .fillna(0, list(type_counts))
        .select(
            "column_name",
            *type_counts,
            inferred_type.alias("inferred_type"),
            "first_text_line",
        )
    )


def find_duplicate_county_years(counties_df: DataFrame) -> DataFrame:
    """Return duplicate county-year keys with a summary of how their rows differ."""
    # Distinct aggregates multiply the shuffled rows, so filter to duplicate keys first.
    duplicate_keys = (
        counties_df.groupBy(*COUNTY_YEAR_KEY).count().filter(col("count") > 1)
    )
    return (
        join_lookup(counties_df, duplicate_keys, COUNTY_YEAR_KEY)
        .groupBy(*COUNTY_YEAR_KEY)
        .agg(
            *alias_columns(
                row_count=count("*"),
                file_count=count_distinct("source_file"),
                location_count=count_distinct("location_id"),
                age_count=count_distinct("age_id"),
                min_mx=F.min("mx"),
                max_mx=F.max("mx"),
                conflicting=~F.min("mx").eqNullSafe(F.max("mx")),
            )
        )
    )


def find_year_gaps(
    df: DataFrame,
    keys: Sequence[str],
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR + 1,
) -> DataFrame:
    """Return each series' gaps within the year range, including leading and trailing gaps."""
    # collect_set deduplicates, so the array size is bounded by the year range.
    distinct_years = sort_array(collect_set("year_id")).alias("present")
    series_df = (
        filter_year_range(df, first_year, last_year).groupBy(*keys).agg(distinct_years)
    )
    year_pairs = arrays_zip(
        array_prepend("present", first_year - 1).alias("before"),
        array_append("present", last_year + 1).alias("after"),
    )
    before, after = col("before"), col("after")
    gap_cols = alias_columns(
        first_missing=before + 1,
        last_missing=after - 1,
        missing_years=after - before - 1,
    )
    return (
        series_df.select(*keys, inline(year_pairs))
        .filter(after - before > 1)
        .select(*keys, *gap_cols)
    )


def find_flipped_labels(
    counties_df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return county-years whose class differs between the earliest and latest published rates."""
    version = struct(*VERSION_COLUMNS)
    yearly_rates = (
        filter_year_range(counties_df, first_year, last_year + 1)
        .groupBy(*COUNTY_YEAR_KEY)
        .agg(
            min_by("mx", version).alias("old_mx"), max_by("mx", version).alias("new_mx")
        )
    )
    # Each series now has one row per year, so window partitions are bounded by the year range.
    series_window = Window.partitionBy("cause_name", "county_key").orderBy("year_id")
    has_next_year = lead("year_id").over(series_window) == col("year_id") + 1

    def derive_class(rate_col: str) -> Column:
        return when(
            has_next_year,
            rate_increase_label(rate_col, lead(rate_col).over(series_window)),
        )

    class_cols = {
        "old_class": derive_class("old_mx"),
        "new_class": derive_class("new_mx"),
    }
    return yearly_rates.withColumns(class_cols).filter(
        col("old_class") != col("new_class")
    )
