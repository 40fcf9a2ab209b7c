"""Name-based join keys for air-quality and mortality data. Whitespace is never trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    substring,
)

from panelrisk.functions.columns import ColumnOrName, as_column

# A footnote is separated from the name by a tab, a no-break space or any other whitespace
# except a plain space.
_NAME_CHAR_PATTERN = r"(?U)[ \S]"

# Match printable ASCII first so that most characters skip the much slower Unicode class.
_NAME_PATTERN = rf"^[ -~]*{_NAME_CHAR_PATTERN}*"


def has_name(name: ColumnOrName) -> Column:
    """Check whether the name is non-empty without its footnote; null for a null name."""
    return regexp_like(substring(name, 1, 1), lit(_NAME_CHAR_PATTERN))


def normalize_place_name(name: ColumnOrName) -> Column:
    """Lowercase the name and strip its footnote; null if the result is empty."""
    return nullif(lower(regexp_extract(name, _NAME_PATTERN, 0)), lit(""))


def county_key(state: ColumnOrName, location: ColumnOrName) -> Column:
    """Build the ``state, county`` key for a mortality row.

    Like every key in this module, it is null if any component is null.
    """
    return concat(lower(state), lit(", "), normalize_place_name(location))


def mortality_key(year: ColumnOrName, county: ColumnOrName) -> Column:
    """Build the ``year, state, county`` key from a year and a county key."""
    return concat(as_column(year).cast("string"), lit(", "), county)


def air_county_key(
    state: ColumnOrName, county: ColumnOrName, suffix: str = " county"
) -> Column:
    """Build the ``state, county`` key for an air-quality row, adding the missing county suffix."""
    return concat(lower(state), lit(", "), lower(county), lit(suffix))


def air_key(
    year: ColumnOrName,
    state: ColumnOrName,
    county: ColumnOrName,
    suffix: str = " county",
) -> Column:
    """Build the ``year, state, county`` key for an air-quality row."""
    return mortality_key(year, air_county_key(state, county, suffix))
