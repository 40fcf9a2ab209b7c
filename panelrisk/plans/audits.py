"""Data quality audits of the inputs and of rows dropped or duplicated during preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    length,
    lit,
    lower,
    replace,
    some,
    when,
    zeroifnull,
)

from panelrisk.defaults import BOTH_SEXES, COPD
from panelrisk.functions.columns import explode_records, alias_columns
from panelrisk.functions.keys import air_county_key, has_name, mortality_key
from panelrisk.operators import quality
from panelrisk.operators.air import (
    drop_repeated_headers,
    is_parseable,
    with_air_join_key,
)
from panelrisk.operators.joins import join_group_stats
from panelrisk.operators.mortality import (
    attach_file_state,
    get_valid_county_rows,
    filter_cause,
    is_accepted,
    is_state_total,
)
from panelrisk.operators.series import build_weighted_series
from panelrisk.schemas import AIR_FILE_SCHEMA, FEATURES
from panelrisk.sources import handover
from panelrisk.sources.tables import (
    read_air_quality_table,
    read_mortality_table,
    read_table,
)

# The field delimiters in a handover line, plus the two commas inside its quoted key.
EXPECTED_COMMAS = len(handover.FIELDS) - 1 + 2


def state_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mortality source file with its state and summary statistics."""
    return quality.build_file_manifest(read_mortality_table(spark, data_dir))


def mortality_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid mortality rows by source file and failed check."""
    return quality.summarize_mortality_faults(read_mortality_table(spark, data_dir))


def air_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation failures in air quality rows that would break the join or distort training."""
    return quality.find_air_faults(read_air_quality_table(spark, data_dir))


def air_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each air quality column's type and locate its first non-numeric value."""
    return quality.infer_column_types(
        drop_repeated_headers(read_air_quality_table(spark, data_dir)),
        AIR_FILE_SCHEMA.names,
    )


def duplicate_county_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate county-years, which cause join fan-out in the panel."""
    return quality.find_duplicate_county_years(
        get_valid_county_rows(read_mortality_table(spark, data_dir))
    )


def series_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing year ranges per county series. Gaps also cause adjacent years to be dropped."""
    counties_df = get_valid_county_rows(read_mortality_table(spark, data_dir))
    return quality.find_year_gaps(counties_df, ["cause_name", "county_key"])


def handover_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handover lines by parse status, flagging valid lines that a naive comma split misparses."""
    distinct_lines_df = (
        read_table(spark, data_dir, "panel_lines")
        .groupBy("line_text")
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    comma_count = length("line_text") - length(replace("line_text", lit(",")))
    status = coalesce(
        "reason", when(comma_count == EXPECTED_COMMAS, "sound").otherwise("shifted")
    )
    return (
        handover.parse_handover_lines(distinct_lines_df)
        .groupBy(status.alias("status"))
        .agg(
            F.sum("copies").alias("line_count"),
            count("line_text").alias("distinct_lines"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def join_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of mortality counties that have air quality data, per state and year."""
    county_years_df = (
        get_valid_county_rows(read_mortality_table(spark, data_dir))
        .select(
            lower("state").alias("state"),
            "year_id",
            mortality_key("year_id", "county_key").alias("key_id"),
        )
        .distinct()
    )
    air_keys_df = (
        with_air_join_key(read_air_quality_table(spark, data_dir))
        .select("key_id")
        .distinct()
    )
    county_count = count("*")
    matched_count = count("monitored")
    return (
        county_years_df.join(
            air_keys_df.withColumn("monitored", lit(True)), "key_id", "left"
        )
        .groupBy("state", "year_id")
        .agg(
            *alias_columns(
                county_count=county_count,
                matched_count=matched_count,
                coverage=matched_count / county_count,
            )
        )
    )


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List counties dropped by the name-based join because they appear in only one source."""
    mortality_df = get_valid_county_rows(read_mortality_table(spark, data_dir)).select(
        "county_key",
        *alias_columns(year_text=col("year_id").cast("string"), in_air=lit(False))
    )
    air_df = (
        drop_repeated_headers(read_air_quality_table(spark, data_dir))
        .dropna(subset=["state", "county", "year_text"])
        .select(air_county_key("state", "county").alias("county_key"), "year_text")
        .withColumn("in_air", lit(True))
    )
    side = when(every("in_air"), "air").when(~some("in_air"), "mortality")
    return (
        mortality_df.unionByName(air_df)
        .groupBy("county_key")
        .agg(
            *alias_columns(
                side=side, row_count=count("*"), year_count=count_distinct("year_text")
            )
        )
        .filter(isnotnull("side"))
    )


def panel_attrition_funnel(
    spark: SparkSession, data_dir: str, cause: str = COPD
) -> DataFrame:
    """Count the rows remaining after each preprocessing stage that builds the training table."""
    mortality_df = attach_file_state(read_mortality_table(spark, data_dir))
    filters = {
        "delivered": lit(True),
        "accepted": is_accepted(),
        "cause": col("cause_name") == cause,
        "counties": ~is_state_total(),
        "both_sexes": col("sex") == BOTH_SEXES,
        "keyed": isnotnull("state") & has_name("location_name"),
    }
    stage_counts, cumulative_filter = {}, lit(True)
    for stage, condition in filters.items():
        cumulative_filter = cumulative_filter & condition
        stage_counts[stage] = count_if(cumulative_filter)

    air_counts_df = (
        with_air_join_key(read_air_quality_table(spark, data_dir))
        .groupBy("key_id")
        .agg(
            count("*").alias("reports"),
            count_if(is_parseable(FEATURES)).alias("readable"),
        )
    )
    row_multipliers = {
        "aligned": lit(1),
        "joined": col("reports"),
        "complete": col("readable"),
    }
    join_counts_df = (
        build_weighted_series(
            filter_cause(get_valid_county_rows(mortality_df), [cause])
        )
        .groupBy("key_id")
        .agg(F.sum("copies").alias("copies"))
        .join(air_counts_df, "key_id", "left")
        .agg(
            *(
                zeroifnull(F.sum(col("copies") * multiplier)).alias(name)
                for name, multiplier in row_multipliers.items()
            )
        )
    )

    stages = [*filters, *row_multipliers]
    previous_counts = [lit(None).cast("long"), *map(col, stages)]
    funnel_records = (
        dict(
            stage_no=lit(i + 1),
            stage=lit(stage),
            row_count=col(stage),
            row_change=col(stage) - previous_counts[i],
        )
        for i, stage in enumerate(stages)
    )
    return join_group_stats(
        join_counts_df, mortality_df.agg(*alias_columns(**stage_counts))
    ).select(explode_records(funnel_records))


def revision_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county-years whose label changes when revised rates replace the original ones."""
    return quality.find_flipped_labels(
        get_valid_county_rows(read_mortality_table(spark, data_dir))
    )
