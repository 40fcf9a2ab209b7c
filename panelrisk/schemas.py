"""Column lists, file headers and declared schemas of every table the library reads."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
TIMESTAMP = TimestampType()

# Days per air quality index (AQI) band, annual AQI statistics, and days per dominant pollutant.
BAND_DAYS = (
    "good_days",
    "moderate_days",
    "sensitive_days",
    "unhealthy_days",
    "very_unhealthy_days",
    "hazardous_days",
)
AQI_LEVELS = ("max_aqi", "p90_aqi", "median_aqi")
POLLUTANT_DAYS = (
    "co_days",
    "no2_days",
    "ozone_days",
    "so2_days",
    "pm25_days",
    "pm10_days",
)

# Order matters: a feature's position here is its index in feature vectors and saved forests.
FEATURES = BAND_DAYS + AQI_LEVELS + POLLUTANT_DAYS
MEASURES = ("days_with_aqi", *FEATURES)

# Maps source CSV headers to internal column names, where the two differ.
HEADER_TO_COLUMN = {
    "State": "state",
    "County": "county",
    "Year": "year_text",
    "Days with AQI": "days_with_aqi",
    "Good Days": "good_days",
    "Moderate Days": "moderate_days",
    "Unhealthy for Sensitive Groups Days": "sensitive_days",
    "Unhealthy Days": "unhealthy_days",
    "Very Unhealthy Days": "very_unhealthy_days",
    "Hazardous Days": "hazardous_days",
    "Max AQI": "max_aqi",
    "90th Percentile AQI": "p90_aqi",
    "Median AQI": "median_aqi",
    "Days CO": "co_days",
    "Days NO2": "no2_days",
    "Days Ozone": "ozone_days",
    "Days SO2": "so2_days",
    "Days PM2.5": "pm25_days",
    "Days PM10": "pm10_days",
    "FIPS": "fips",
    "upper": "mx_upper",
    "lower": "mx_lower",
    "class": "mortality_class",
}


def build_schema(**types: DataType) -> StructType:
    """Build a schema with one nullable field per keyword argument, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_RATE_FIELDS = dict(
    measure_id=INT,
    measure_name=STRING,
    location_id=LONG,
    location_name=STRING,
    fips=LONG,
    cause_id=INT,
    cause_name=STRING,
    sex_id=INT,
    sex=STRING,
    age_id=INT,
    age_name=STRING,
    year_id=INT,
    metric=STRING,
    mx=DOUBLE,
    mx_upper=DOUBLE,
    mx_lower=DOUBLE,
)
_PLACE_FIELDS = dict(state=STRING, county=STRING, year_text=STRING)
_AIR_FIELDS = _PLACE_FIELDS | dict.fromkeys(MEASURES, STRING)

# Source CSV files.
MORTALITY_FILE_SCHEMA = build_schema(**_RATE_FIELDS)
AIR_FILE_SCHEMA = build_schema(**_AIR_FIELDS)

# Exported CSV files, without their leading row index.
SERIES_SCHEMA = build_schema(**_RATE_FIELDS, key_id=STRING, n_mx=DOUBLE, p_mx=DOUBLE)
KEYED_AIR_SCHEMA = build_schema(line_no=LONG, **_AIR_FIELDS, key_id=STRING)
PANEL_SCHEMA = build_schema(
    **_PLACE_FIELDS,
    **dict.fromkeys(MEASURES, DOUBLE),
    key_id=STRING,
    **_RATE_FIELDS,
    n_mx=DOUBLE,
    p_mx=DOUBLE,
    mortality_class=INT,
)

# Parquet tables in the data folder.
TABLE_SCHEMAS = {
    "mortality_rates": build_schema(source_file=STRING, line_no=LONG, **_RATE_FIELDS),
    "air_quality": build_schema(line_no=LONG, **_AIR_FIELDS),
    "panel_lines": build_schema(line_no=LONG, line_text=STRING),
    "training_rows": build_schema(
        row_id=LONG,
        key_id=STRING,
        state=STRING,
        year_id=INT,
        cause_name=STRING,
        mortality_class=INT,
        **dict.fromkeys(FEATURES, DOUBLE),
    ),
    "model_runs": build_schema(
        run_id=LONG,
        study_id=LONG,
        cause_name=STRING,
        grid_point=INT,
        fold_no=INT,
        max_bins=INT,
        max_depth=INT,
        num_trees=INT,
        min_node_rows=INT,
        feature_subset=STRING,
        impurity=STRING,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
    ),
    "forest_nodes": build_schema(
        run_id=LONG,
        tree_no=INT,
        node_no=INT,
        label_counts=DOUBLES,
        gain=DOUBLE,
        left_child=INT,
        right_child=INT,
        split_rule=build_schema(
            feature_index=INT, threshold=DOUBLE, left_categories=DOUBLES
        ),
    ),
    "scored_rows": build_schema(
        run_id=LONG,
        state=STRING,
        county=STRING,
        year_id=INT,
        label=INT,
        probability=DOUBLES,
        scored_at=TIMESTAMP,
    ),
}
