"""Joins that handle skewed keys.

Adaptive query execution (AQE) handles skew only for certain plan shapes and join sides, and detects
it from compressed sizes, which understate repeated rows. These joins do not rely on AQE.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from panelrisk.storage import checkpoint

MAX_BROADCAST_BYTES = 128 * 2**20

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 50_000

ROWS_PER_SALT = 10_000


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins."""

    def __init__(self, table: DataFrame):
        self.table = checkpoint(table)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table can be broadcast, using its JSON size to estimate its memory use."""
        ((size_bytes,),) = self.table.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).collect()
        return (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with ``df`` as the left side; ``how`` must be inner or any left join type.

        A small lookup table is broadcast in full. For a larger one, only the hot key entries are
        broadcast, and the remaining, evenly distributed rows use a sort-merge join.
        """
        on = list(on)
        if self.is_small:
            return df.join(broadcast(self.table), on, how)

        key_counts = checkpoint(df.groupBy(*on).count())
        ((row_count,),) = key_counts.agg(F.sum("count")).collect()
        hot_keys = broadcast(
            key_counts.filter(col("count") > (row_count or 0) / MAX_HOT_KEYS).drop(
                "count"
            )
        )
        hot_lookup_df = broadcast(self.table.join(hot_keys, on, "left_semi"))
        hot_df = df.join(hot_keys, on, "left_semi").join(hot_lookup_df, on, how)
        remaining_df = df.join(hot_keys, on, "left_anti").join(
            self.table.hint("merge"), on, how
        )
        return hot_df.unionByName(remaining_df)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df).join_to(df, on, how)


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``stats_df``, which has one row per ``by`` group, onto the rows of each group.

    Unlike a window, this never moves a whole group to one partition. If ``by`` is empty, the single
    row of ``stats_df`` is added as literal columns.
    """
    if by:
        return join_lookup(df, stats_df, by)
    (row,) = stats_df.collect()
    return df.withColumns(
        {f.name: lit(row[f.name]).cast(f.dataType) for f in stats_df.schema}
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on salted keys, for when either side may have many distinct rows per key.

    For each key, each side gets one salt per ``ROWS_PER_SALT`` rows. A row is hashed to one of its
    own side's salts and replicated for each of the other side's, so every pair matches exactly
    once. Both sides are scanned twice.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    is_left = col("is_left")
    salt_counts = Lookup(
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if(is_left) / ROWS_PER_SALT).alias("left_salts"),
            ceil(count_if(~is_left) / ROWS_PER_SALT).alias("right_salts"),
        )
        .filter("left_salts > 0 AND right_salts > 0")
    )

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return salt_counts.join_to(df, on).select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{side}_salts").alias(f"{side}_salt"),
            expr(f"explode(sequence(0, {other_side}_salts - 1)) AS {other_side}_salt"),
        )

    left = add_salts(left, "left", "right")
    right = add_salts(right, "right", "left")
    joined_df = left.join(right.hint("merge"), [*on, "left_salt", "right_salt"])
    return joined_df.drop("left_salt", "right_salt")
