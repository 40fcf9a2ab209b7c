"""Strict parsing and formatting of numeric strings, and missing value handling."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelrisk.functions.columns import quote_identifier

# These are applied to many columns at a time, so each is built as one SQL expression.
_INTEGER_PATTERN = r"r'\A-?[0-9]+\z'"
_PLAIN_DECIMAL_PATTERN = r"r'\A-?[0-9]+(?:\.[0-9]+)?\z'"
_YEAR_PATTERN = r"r'\A[0-9]{4}\z'"


def is_integer(name: str) -> Column:
    """Check whether the entire value is an optional minus sign and digits; false for null."""
    return expr(f"coalesce(`{name}` RLIKE {_INTEGER_PATTERN}, false)")


def is_plain_decimal(*names: str) -> Column:
    """Check whether each column's entire value is an integer with an optional fractional part.

    Returns false if any value is null.
    """
    predicate = " AND ".join(
        f"`{name}` RLIKE {_PLAIN_DECIMAL_PATTERN}" for name in names
    )
    return expr(f"coalesce({predicate}, false)")


def is_year(name: str) -> Column:
    """Check whether the value is exactly four digits; false for null."""
    return expr(f"coalesce(`{name}` RLIKE {_YEAR_PATTERN}, false)")


def parse_plain_decimal(name: str) -> Column:
    """Parse the column as a double. Unlike a cast, return null for padding, exponents and NaN."""
    return expr(
        f"if(`{name}` RLIKE {_PLAIN_DECIMAL_PATTERN}, try_cast(`{name}` AS DOUBLE), NULL)"
    )


def parse_year(name: str) -> Column:
    """Parse a four-digit year as an integer; null for any other value."""
    return expr(f"if(`{name}` RLIKE {_YEAR_PATTERN}, try_cast(`{name}` AS INT), NULL)")


def nan_to_null(name: str) -> Column:
    """Replace NaN with null. Required before comparisons: Spark orders NaN above every number."""
    return expr(f"nanvl(`{name}`, NULL)")


def format_plain_decimal(name: str) -> Column:
    """Format a double as its shortest round-trip plain decimal, without scientific notation."""
    text = f"string({quote_identifier(name)})"
    digits = "translate(substring_index(short, 'E', 1), '-.', '')"
    point_pos = "(int(substring_index(short, 'E', -1)) + 1)"
    small = f"'0.' || repeat('0', -{point_pos}) || trim(TRAILING '0' FROM {digits})"
    fraction = (
        f"if(length({digits}) > {point_pos}, substr({digits}, {point_pos} + 1), '0')"
    )
    large = f"rpad({digits}, {point_pos}, '0') || '.' || {fraction}"
    expanded = (
        f"if(startswith(short, '-'), '-', '') || if({point_pos} <= 0, {small}, {large})"
    )
    # Spark interprets lambdas, so wrapping the rare scientific-notation case in one keeps the
    # generated code small for wide rows.
    fallback = f"transform(array({text}), short -> {expanded})[0]"
    return expr(f"if(contains({text}, 'E'), {fallback}, {text})")
