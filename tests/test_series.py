import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelrisk.frames import create_local_df
from panelrisk.operators import joins, mortality, series
from panelrisk.plans import loads
from tests.support import assert_same_rows, largest_task_share

RATES_SCHEMA = "county string, year_id int, mx double"


def reference_alignment(rows: list[tuple]) -> list[tuple]:
    def get_rates(county: str, year: int) -> list:
        return [
            rate
            for row_county, row_year, rate in rows
            if (row_county, row_year) == (county, year)
        ]

    return [
        (county, year, rate, next_rate, prev_rate)
        for county, year, rate in rows
        if county is not None and 1980 <= year <= 2013
        for next_rate in get_rates(county, year + 1)
        for prev_rate in ([None] if year == 1980 else get_rates(county, year - 1))
    ]


@pytest.fixture(params=["window", "joins"])
def either_path(request, monkeypatch):
    if request.param == "joins":
        monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 0)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["ash", "elm", None]),
            st.sampled_from([1979, 1980, 1981, 1982, 2012, 2013, 2014, 2015]),
            st.sampled_from([1.0, 2.0, None]),
        ),
        min_size=20,
        max_size=50,
    )
)
def test_align_years_fans_out_on_duplicate_keys(spark, rows):
    aligned_df = series.align_years(
        create_local_df(spark, rows, RATES_SCHEMA), ["county"]
    )
    assert_same_rows(aligned_df, reference_alignment(rows))


def test_next_and_previous_year_can_be_joined_independently(spark):
    rates_df = create_local_df(
        spark, [("ash", 1, 1.0), ("ash", 2, 2.0), ("ash", 4, 4.0)], RATES_SCHEMA
    )
    assert_same_rows(
        series.join_next_year(rates_df, ["county"]), [("ash", 1, 1.0, 2.0)]
    )
    assert_same_rows(
        series.join_previous_year(rates_df, ["county"]), [("ash", 2, 2.0, 1.0)]
    )


def test_hot_key_causes_no_skew_as_previous_current_or_next_year(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    rates_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "'ash' AS county", "if(id < 5, 1988 + id, 1990) AS year_id", "sqrt(id) AS mx"
    )
    aligned_df = series.align_years(rates_df, ["county"])
    for year in (1989, 1990, 1991):
        year_df = aligned_df.filter(col("year_id") == year)
        assert year_df.count() == 29_996 and largest_task_share(year_df) < 0.25


def test_weighted_series_multiplies_counts_without_row_fan_out(spark):
    rates_df = spark.range(300_000).selectExpr(
        "'ash' AS county_key", "1990 + id % 3 AS year_id", "1D AS mx"
    )
    weighted_df = series.build_weighted_series(rates_df, ["county_key"])
    assert_same_rows(
        weighted_df.select("key_id", "copies"), [("1991, ash", 100_000**3)]
    )


def test_state_is_derived_from_first_row_of_file_regardless_of_sex(spark):
    rows = [
        ("a.CSV", 9, "Ash County", "Both"),
        ("a.CSV", 2, "North Vale", "Male"),
        ("a.CSV", 5, "North Vale", "Both"),
        ("a.CSV", 7, None, "Both"),
        ("b.CSV", 1, None, "Both"),
        ("c.csv", 1, "South", "Both"),
    ]
    raw_df = create_local_df(
        spark,
        rows,
        "source_file string, line_no long, location_name string, sex string",
    )
    counties_df = mortality.filter_sex(mortality.filter_accepted_counties(raw_df))
    assert_same_rows(
        counties_df.select("line_no", "state"),
        [(9, "North Vale"), (7, "North Vale"), (1, None)],
    )
    with_state_df = raw_df.withColumn("state", lit("Given"))
    assert mortality.attach_file_state(with_state_df) is with_state_df


def test_union_years_allows_missing_columns_but_union_states_raises(spark):
    first_df = create_local_df(spark, [(1980, 1.0)], "year_id int, mx double")
    second_df = create_local_df(
        spark, [(1.0, 2.0, 1981)], "p_mx double, mx double, year_id int"
    )
    assert_same_rows(
        mortality.union_years([first_df, second_df]),
        [(1980, 1.0, None), (1981, 2.0, 1.0)],
    )
    assert mortality.union_states([first_df, first_df]).count() == 2
    with pytest.raises(Exception, match="NUM_COLUMNS_MISMATCH"):
        mortality.union_states([first_df, second_df])
