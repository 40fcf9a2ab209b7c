"""Add lead and lag values from adjacent calendar years to yearly time series.

Values are never matched across gaps, and duplicate years produce one row per combination.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    xxhash64,
)

from panelrisk.defaults import FIRST_YEAR, LAST_YEAR
from panelrisk.functions.keys import mortality_key
from panelrisk.operators.joins import Lookup, salted_join
from panelrisk.operators.mortality import filter_year_range, union_years
from panelrisk.storage import checkpoint

SERIES_KEY = ("county_key", "cause_name", "source_file")

# A series above this row count must contain many duplicate years, so it bypasses the window.
MAX_WINDOW_ROWS = 256

# A location with at most this many rows across all causes and sexes is too small to need that check.
MAX_UNCHECKED_ROWS = 8_192


def join_next_year(
    df: DataFrame,
    keys: Sequence[str],
    year_col: str = "year_id",
    values: Sequence[str] = ("mx",),
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Join ``n_<value>`` from the next year's row, dropping unmatched rows.

    That row is looked up in ``neighbours``, which defaults to ``df``.
    """
    return _join_offset_year(
        df, df if neighbours is None else neighbours, keys, year_col, values, 1, "n"
    )


def join_previous_year(
    df: DataFrame,
    keys: Sequence[str],
    year_col: str = "year_id",
    values: Sequence[str] = ("mx",),
) -> DataFrame:
    """Join ``p_<value>`` from the previous year's row, dropping unmatched rows."""
    return _join_offset_year(df, df, keys, year_col, values, -1, "p")


def align_years(
    df: DataFrame,
    keys: Sequence[str],
    year_col: str = "year_id",
    values: Sequence[str] = ("mx",),
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    may_be_long: Column | bool = True,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return rows from year ``first`` to ``last`` with next-year and previous-year values.

    Both adjacent rows must exist, though their values may be null. Only the year ``first``
    needs no previous row.

    Rows are first counted per series to detect skew. Short series use a single window, and so one
    shuffle. Skewed series go through ``condense`` and two salted joins. ``may_be_long`` restricts
    the count to the series that could be skewed.
    """
    keys = list(keys)
    rows = filter_year_range(df, first, last + 1, year_col).dropna(subset=keys)
    key_counts = rows.filter(lit(may_be_long)).groupBy(*keys).count()
    skewed_keys = Lookup(key_counts.filter(col("count") > MAX_WINDOW_ROWS))
    if skewed_keys.table.isEmpty():
        return _align_by_window(rows, keys, year_col, values, first)

    non_skewed = skewed_keys.join_to(rows, keys, "left_anti")
    skewed = checkpoint(condense(skewed_keys.join_to(rows, keys, "left_semi")))
    later_years = join_previous_year(skewed, keys, year_col, values)
    with_previous = checkpoint(
        union_years([filter_year_range(skewed, first, first, year_col), later_years])
    )
    joined = join_next_year(with_previous, keys, year_col, values, neighbours=skewed)
    return _align_by_window(non_skewed, keys, year_col, values, first).unionByName(
        joined
    )


def build_mortality_series(
    counties: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Align county rows by year within each file and cause, and add the county-year ``key_id``.

    ``n_line_no`` and ``p_line_no`` identify the source lines of ``n_mx`` and ``p_mx``.
    """
    aligned = align_years(
        counties,
        SERIES_KEY,
        values=("mx", "line_no"),
        first=first,
        last=last,
        may_be_long=_is_in_skewed_file(counties),
    )
    return aligned.withColumn("key_id", mortality_key("year_id", "county_key"))


def build_weighted_series(
    counties: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the rates of ``build_mortality_series``, with ``copies`` as a frequency weight.

    In skewed series, duplicate rates are pre-aggregated so that joins multiply weights instead of
    fanning out rows. This is sufficient for reports that only need counts.
    """
    rate_cols = [*keys, "year_id", "mx"]
    aligned = align_years(
        counties.select(*rate_cols, lit(1).alias("copies")),
        keys,
        values=("mx", "copies"),
        may_be_long=_is_in_skewed_file(counties),
        condense=lambda rows: rows.groupBy(*rate_cols).agg(count("*").alias("copies")),
    )
    weight = expr("copies * n_copies * coalesce(p_copies, 1)")
    return aligned.withColumns(
        {"copies": weight, "key_id": mortality_key("year_id", "county_key")}
    ).drop("n_copies", "p_copies")


def _is_in_skewed_file(counties: DataFrame) -> Column | bool:
    """Flag rows from files with an oversized location, or all rows if sizes are unavailable.

    If no file qualifies, this predicate empties the joined file table and Spark skips the scan.
    """
    if "largest_place" not in counties.columns:
        return True
    return col("largest_place") > MAX_UNCHECKED_ROWS


def _align_by_window(
    df: DataFrame, keys: Sequence[str], year_col: str, values: Sequence[str], first: int
) -> DataFrame:
    # Keys share long prefixes, so lead with their hash to make most sort comparisons numeric.
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(year_col)
    year_values = collect_list(struct(*values))
    neighbours = {
        "following": year_values.over(window.rangeBetween(1, 1)),
        "previous": year_values.over(window.rangeBetween(-1, -1)),
    }
    return (
        df.withColumns(neighbours)
        .filter(f"size(previous) > 0 OR `{year_col}` = {first}")
        .withColumn("following", explode("following"))
        .withColumn("previous", explode_outer("previous"))
        .selectExpr(
            "* EXCEPT (following, previous)",
            *(f"following.`{value}` AS `n_{value}`" for value in values),
            *(f"previous.`{value}` AS `p_{value}`" for value in values),
        )
    )


def _join_offset_year(
    df: DataFrame,
    neighbours: DataFrame,
    keys: Sequence[str],
    year_col: str,
    values: Sequence[str],
    offset: int,
    prefix: str,
) -> DataFrame:
    prefixed_cols = (col(value).alias(f"{prefix}_{value}") for value in values)
    shifted = neighbours.select(
        *keys, (col(year_col) - offset).alias(year_col), *prefixed_cols
    )
    return salted_join(df, shifted, [*keys, year_col])
