"""Skew-resistant joins for tables that grow with the corpus and may contain hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from panelrisk.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_SALT_COLUMN = "salt"


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if the measured ``size`` in bytes fits, otherwise a sort-merge join."""
    return broadcast(df) if size <= MAX_BROADCAST_BYTES else df.hint("merge")


def with_group_min(
    rows: DataFrame, key: str, value_column: str, name: str
) -> DataFrame:
    """Add the minimum of ``value_column`` per ``key`` as column ``name``. Keys must be non-null.

    Rows are pre-aggregated by key and salt, so the per-key window sees only one row per salt.
    """
    salted_df = rows.withColumn(_SALT_COLUMN, _salt(rows))
    group_min = F.min(F.min(value_column)).over(Window.partitionBy(key)).alias(name)
    group_min_df = salted_df.groupBy(key, _SALT_COLUMN).agg(group_min)
    return salted_df.join(group_min_df.hint("merge"), [key, _SALT_COLUMN]).drop(
        _SALT_COLUMN
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join on salted keys to handle skew without a broadcast.

    ``lookup_df`` should have few rows per key. Each is replicated only to the salts that occur for
    its key in ``rows``. ``rows`` is read twice.
    """
    salted_df = rows.withColumn(_SALT_COLUMN, _salt(rows))
    replicated_df = (
        salted_df.select(*on, _SALT_COLUMN)
        .distinct()
        .join(lookup_df.hint("merge"), list(on))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    size: int,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup_df`` if its measured ``size`` in bytes fits, else use ``salted_join``."""
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(materialize(rows), lookup_df, on, how)


def _salt(rows: DataFrame) -> Column:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*rows.columns), lit(num_salts))
