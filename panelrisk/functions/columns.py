"""General helpers for building expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, stack, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so a dot, as in ``Days PM2.5``, is not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def literal_column(name: str) -> Column:
    return col(quote_identifier(name))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(columns: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.add, map(as_column, columns))


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. Field types must match across records."""
    records = list(records)
    names = list(records[0])
    values = (record[name] for record in records for name in names)
    return stack(lit(len(records)), *values).alias(*names)
