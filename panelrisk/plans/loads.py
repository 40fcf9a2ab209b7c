"""Incremental loads, upserts and appends for persisted tables.

Every load is idempotent: it can be rerun or resumed without losing or duplicating rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from panelrisk.defaults import CAUSES, FIRST_YEAR, LAST_YEAR
from panelrisk.frames import run_concurrently, create_local_df
from panelrisk.functions.columns import any_of, alias_columns
from panelrisk.functions.keys import county_key, mortality_key
from panelrisk.operators.air import (
    drop_repeated_headers,
    has_usable_key,
    with_air_join_key,
    parse_air_records,
)
from panelrisk.operators.mortality import (
    COUNTY_YEAR_KEY,
    VERSION_COLUMNS,
    county_rejection_reason,
    get_valid_county_rows,
    filter_accepted_counties,
    filter_cause,
    filter_sex,
    is_accepted,
)
from panelrisk.operators.ordering import latest_rows
from panelrisk.operators.panel import build_panel, join_air_mortality
from panelrisk.operators.series import align_years, build_mortality_series
from panelrisk.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    MEASURES,
    STRING,
    build_schema,
)
from panelrisk.sources.delivery_log import DeliveryLog
from panelrisk.sources.quarantine import (
    ACCEPTED,
    QUARANTINE,
    add_to_quarantine,
    sink_screened,
)
from panelrisk.sources.tables import read_air_quality_table, read_mortality_table
from panelrisk.sources.versioned import VersionedTable
from panelrisk.storage import (
    checkpoint,
    list_folder_numbers,
    materialize,
    resolve_output_folder,
    publish_atomically,
    publish_next_version,
    store,
)

FILE_NAMES_SCHEMA = build_schema(source_file=STRING)
COUNTY_RATES_SCHEMA = build_schema(
    source_file=STRING,
    line_no=LONG,
    state=STRING,
    county_key=STRING,
    cause_name=STRING,
    year_id=INT,
    mx=DOUBLE,
)
RATE_KEY = ("location_id", "cause_id", "sex_id", "age_id", "year_id")
CURRENT_RATES_SCHEMA = build_schema(
    location_id=LONG,
    cause_id=INT,
    sex_id=INT,
    age_id=INT,
    year_id=INT,
    source_file=STRING,
    line_no=LONG,
    location_name=STRING,
    mx=DOUBLE,
    mx_upper=DOUBLE,
    mx_lower=DOUBLE,
)
CURRENT_AIR_SCHEMA = build_schema(
    key_id=STRING,
    line_no=LONG,
    state=STRING,
    county=STRING,
    year_id=INT,
    **dict.fromkeys(MEASURES, DOUBLE),
)
CAUSE_PANEL_SCHEMA = build_schema(
    cause_name=STRING,
    key_id=STRING,
    state=STRING,
    county=STRING,
    year_id=INT,
    mx=DOUBLE,
    p_mx=DOUBLE,
    n_mx=DOUBLE,
    mortality_class=INT,
    **dict.fromkeys(FEATURES, DOUBLE),
)

# Suffix of the files that contain revised rates for recent years.
UPDATE_SUFFIX = "_UPDATE.CSV"


def load_counties(
    mortality: DataFrame, out_dir: str, files_per_load: int = 10_000
) -> DataFrame:
    """Load the accepted files not yet in ``out_dir`` and return all loaded county rows.

    Files are loaded in batches. Each batch's accepted rows, quarantined rows and file manifest are
    published atomically as one ``load-<n>`` folder, so a failure loses at most the current batch.
    """
    spark = mortality.sparkSession
    accepted_df = mortality.filter(is_accepted())

    def read_loaded(subdir: str, schema: StructType) -> DataFrame:
        if not list_folder_numbers(spark, out_dir, "load-"):
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(f"{out_dir}/load-*/{subdir}")

    def write_batch(files: list[str], folder: str) -> None:
        manifest_df = create_local_df(spark, zip(files), FILE_NAMES_SCHEMA)
        candidates_df = accepted_df.filter(
            col("source_file").between(files[0], files[-1])
        )
        counties_df = filter_sex(
            filter_accepted_counties(
                candidates_df.join(broadcast(manifest_df), "source_file")
            )
        )
        validated_df = counties_df.withColumns(
            {
                "county_key": county_key("state", "location_name"),
                "reason": county_rejection_reason(),
            }
        )
        sink_screened(
            validated_df.select(*COUNTY_RATES_SCHEMA.names, "location_name", "reason"),
            folder,
        )
        manifest_df.coalesce(1).write.parquet(f"{folder}/files")

    source_files_df = checkpoint(accepted_df.select("source_file").distinct())
    while True:
        pending_df = source_files_df.join(
            read_loaded("files", FILE_NAMES_SCHEMA), "source_file", "left_anti"
        )
        files = [
            row.source_file
            for row in pending_df.orderBy("source_file").take(files_per_load)
        ]
        if files:
            publish_next_version(spark, out_dir, "load-", partial(write_batch, files))
        if len(files) < files_per_load:
            return read_loaded(ACCEPTED, COUNTY_RATES_SCHEMA)


def mortality_county_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the state files into a table of keyed county rates, skipping those already loaded."""
    return load_counties(
        read_mortality_table(spark, data_dir),
        resolve_output_folder(spark, out_dir, "counties"),
    )


def current_rates(spark: SparkSession, out_dir: str) -> DeliveryLog:
    """Return the table holding the latest version of each rate. Each batch writes only its rows."""
    keep_latest = partial(latest_rows, key=RATE_KEY, version=VERSION_COLUMNS)
    return DeliveryLog(
        spark, f"{out_dir}/rates", CURRENT_RATES_SCHEMA, RATE_KEY, keep_latest
    )


def upsert_rates(
    batch_df: DataFrame, out_dir: str, keyless: DataFrame | None = None
) -> None:
    """Upsert a batch of mortality rows and quarantine those with a null key column.

    If the null-key rows are already available, pass them as ``keyless`` to avoid an extra scan.
    """
    _upsert_delivery(
        current_rates(batch_df.sparkSession, out_dir),
        batch_df.filter(is_accepted() & ~_has_null_rate_key()),
        version=VERSION_COLUMNS,
        rejected=(
            batch_df.filter(is_accepted() & _has_null_rate_key())
            if keyless is None
            else keyless
        ),
        quarantine=f"{out_dir}/{QUARANTINE}",
    )


def mortality_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the original files, then the update files, into the current rates table."""
    output_dir = resolve_output_folder(spark, out_dir, "current-rates")
    mortality_df = read_mortality_table(spark, data_dir)
    is_update = col("source_file").endswith(UPDATE_SUFFIX)
    # Materialize the updates and null-key rows in one pass so later steps don't rescan for them.
    update_or_null_key_df = materialize(
        mortality_df.filter(is_accepted() & (is_update | _has_null_rate_key()))
    )
    upsert_rates(
        mortality_df.filter(~is_update),
        output_dir,
        keyless=update_or_null_key_df.filter(~is_update),
    )
    upsert_rates(update_or_null_key_df.filter(is_update), output_dir)
    return current_rates(spark, output_dir).read()


def current_air(spark: SparkSession, out_dir: str) -> DeliveryLog:
    """Return the table holding the latest parsed air quality row for each county-year."""
    keep_latest = partial(latest_rows, key=["key_id"], version=["line_no"])
    return DeliveryLog(
        spark, f"{out_dir}/air", CURRENT_AIR_SCHEMA, ["key_id"], keep_latest
    )


def upsert_air(batch_df: DataFrame, out_dir: str) -> None:
    """Upsert a batch of air quality rows and quarantine those without a valid key."""
    _upsert_delivery(
        current_air(batch_df.sparkSession, out_dir),
        parse_air_records(batch_df.filter(has_usable_key())),
        version=["line_no"],
        rejected=drop_repeated_headers(batch_df).filter(~has_usable_key()),
        quarantine=f"{out_dir}/{QUARANTINE}",
    )


def air_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert the air quality file in line-range batches, keeping one row per county-year."""
    output_dir = resolve_output_folder(spark, out_dir, "current-air")
    air_df = read_air_quality_table(spark, data_dir)
    first_line, last_line = air_df.agg(F.min("line_no"), F.max("line_no")).first()
    if first_line is not None:
        batch_size = (last_line - first_line) // deliveries + 1
        for start in range(first_line, last_line + 1, batch_size):
            end = min(start + batch_size - 1, last_line)
            upsert_air(air_df.filter(col("line_no").between(start, end)), output_dir)
    return current_air(spark, output_dir).read()


def cause_panel(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the labelled panel table, in which each cause can be read or replaced separately."""
    return VersionedTable(spark, f"{out_dir}/panel", CAUSE_PANEL_SCHEMA, "cause_name")


def five_cause_panel_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    causes: Sequence[str] = CAUSES,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Build the panel for ``causes`` and overwrite their partitions, leaving others unchanged."""
    table = cause_panel(spark, resolve_output_folder(spark, out_dir, "cause-panel"))
    mortality_df = read_mortality_table(spark, data_dir)
    air_df = read_air_quality_table(spark, data_dir)
    table.replace(build_panel(mortality_df, air_df, causes, first, last), causes)
    return table.read()


def panel_latest_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a panel deduplicated to the latest revision per cause, county and year.

    Each run is published as a new ``build-<n>`` folder after passing a key uniqueness check.
    """
    counties_df = get_valid_county_rows(read_mortality_table(spark, data_dir)).select(
        *COUNTY_YEAR_KEY, *VERSION_COLUMNS, "mx"
    )
    rates_df = latest_rows(counties_df, COUNTY_YEAR_KEY, VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )
    series_df = align_years(rates_df, ["county_key", "cause_name"], may_be_long=False)
    air_df = with_air_join_key(read_air_quality_table(spark, data_dir)).select(
        "key_id", "line_no", *MEASURES
    )
    panel_df = join_air_mortality(
        latest_rows(air_df, ["key_id"], ["line_no"]),
        series_df.withColumn("key_id", mortality_key("year_id", "county_key")),
    )

    columns = (*COUNTY_YEAR_KEY, "air_line_no", "mx", "p_mx", "n_mx", "mortality_class")
    output_df = panel_df.select(*columns, *FEATURES)

    def write_and_validate(folder: str) -> None:
        key_counts_df = (
            store(output_df, f"{folder}/panel").groupBy(*COUNTY_YEAR_KEY).count()
        )
        if duplicate := key_counts_df.filter(col("count") > 1).first():
            raise ValueError(
                f"The panel holds a county-year more than once: {duplicate}"
            )

    output_dir = resolve_output_folder(spark, out_dir, "revised-panel")
    build_dir = publish_next_version(spark, output_dir, "build-", write_and_validate)
    return (
        spark.read.schema(output_df.schema)
        .parquet(f"{build_dir}/panel")
        .select(*columns)
    )


def extend_panel(
    counties: DataFrame, air: DataFrame, path: str, through_year: int
) -> DataFrame:
    """Append new years up to ``through_year`` to the panel at ``path`` and return the full panel.

    ``counties`` must cover the new years plus one year on either side. Each load writes one new
    partition without reading or rewriting earlier years.
    """
    spark = counties.sparkSession
    partition_years = list_folder_numbers(spark, path, "through_year=")
    last_loaded_year = max(partition_years, default=FIRST_YEAR - 1)
    if last_loaded_year < through_year:
        series_df = build_mortality_series(
            counties, max(last_loaded_year, FIRST_YEAR), through_year
        )
        new_air_df = with_air_join_key(
            air.filter(col("year_text") > str(last_loaded_year))
        )
        panel_df = join_air_mortality(
            new_air_df, series_df.filter(col("year_id") > last_loaded_year)
        )
        output_df = panel_df.select(
            *CAUSE_PANEL_SCHEMA.names, lit(len(partition_years) + 1).alias("load_no")
        )
        publish_atomically(
            spark, f"{path}/through_year={through_year}", output_df.write.parquet
        )
    return spark.read.parquet(path).drop("through_year")


def panel_append_new_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_year: int = LAST_YEAR + 1,
) -> DataFrame:
    """Load the panel without the ``new_year`` rates, then append the year those rates label.

    Returns summary statistics per cause and year.
    """
    path = f"{resolve_output_folder(spark, out_dir, 'growing-panel')}/panel"
    counties_df = filter_cause(
        get_valid_county_rows(read_mortality_table(spark, data_dir)), CAUSES
    )
    air_df = read_air_quality_table(spark, data_dir)
    extend_panel(
        counties_df.filter(col("year_id") < new_year), air_df, path, new_year - 2
    )
    return (
        extend_panel(counties_df, air_df, path, new_year - 1)
        .groupBy("cause_name", "year_id")
        .agg(
            *alias_columns(
                row_count=count("*"),
                key_count=count_distinct("key_id"),
                rise_count=count_if(col("mortality_class") == 1),
                mean_n_mx=avg("n_mx"),
                load_no=F.max("load_no"),
            )
        )
    )


def _has_null_rate_key() -> Column:
    return any_of(map(isnull, RATE_KEY))


def _upsert_delivery(
    table: DeliveryLog,
    rows: DataFrame,
    version: Sequence[str],
    rejected: DataFrame,
    quarantine: str,
) -> None:
    """Upsert ``rows`` and quarantine ``rejected`` concurrently.

    The highest version of each key is kept, so upserts are idempotent and order-independent.
    """
    tasks = (
        partial(add_to_quarantine, rejected, quarantine, version),
        partial(table.add, rows),
    )
    run_concurrently(table.spark, tasks)
