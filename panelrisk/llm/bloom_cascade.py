"""A Bloom filter cascade (Larisch et al., 2017) for exact membership tests, using Spark built-ins.

The first filter contains the listed keys. The second contains the first filter's false positives
from a known universe of keys, the third the listed keys that the second accepts, and so on until
no false positives remain. A key in the universe is listed if and only if an odd number of levels
accept it before one rejects it. The size depends mainly on the list and barely on the universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    count_if,
    exists,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substr,
    transform,
    xxhash64,
)

from panelrisk.storage import materialize

MAX_BYTES = 64 * 2**20

# Upper bound on the combined size of all later levels, as a fraction of the first level's size.
_LATER_LEVELS = 0.25

# The size of the bitmaps that Spark's bitmap aggregate builds.
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    bitmap: bytes

    @classmethod
    def build(
        cls, keys_df: DataFrame, seed: int, num_hashes: int, num_bytes: int
    ) -> "BloomFilter":
        """Set the bits of every ``key`` in a bitmap of ``num_bytes`` bytes, page by page."""
        empty_filter = cls(seed, num_hashes, bytes(num_bytes))
        pages_df = (
            keys_df.select(explode(empty_filter._bits(col("key"))).alias("bit"))
            .groupBy(expr(f"bit div {8 * _PAGE_BYTES}"))
            .agg(bitmap_construct_agg(col("bit") % (8 * _PAGE_BYTES)))
        )
        bitmap = bytearray(num_bytes)
        for page_idx, page in pages_df.collect():
            bitmap[page_idx * _PAGE_BYTES : (page_idx + 1) * _PAGE_BYTES] = page
        return cls(seed, num_hashes, bytes(bitmap[:num_bytes]))

    def accepts(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = substr(lit(self.bitmap), shiftright(bit, 3).cast("int") + 1, lit(1))
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return forall(self._bits(key), is_set)

    def _bits(self, key: Column) -> Column:
        num_bits = lit(8 * len(self.bitmap))
        hash_ids = sequence(lit(1), lit(self.hashes))
        return transform(
            hash_ids, lambda n: pmod(xxhash64(lit(self.seed), n, key), num_bits)
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, keys_df: DataFrame) -> "BloomCascade":
        """Build a cascade from a materialized DataFrame of distinct ``key`` and ``is_listed``."""
        levels: list[BloomFilter] = []
        while True:
            is_member = col("is_listed") == (len(levels) % 2 == 0)
            num_hashes, num_bytes = _compute_level_params(keys_df, is_member)
            if not num_bytes:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.build(
                    keys_df.filter(is_member), len(levels), num_hashes, num_bytes
                )
            )
            keys_df = materialize(
                keys_df.filter(is_member | levels[-1].accepts(col("key")))
            )

    def contains(self, key: Column) -> Column:
        """Check whether a key is listed. The result is undefined for keys outside the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def with_membership_flag(
    df: DataFrame, keys: Column, listed_df: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add ``listed``: whether a row's ``keys`` array contains any ``key`` from ``listed_df``.

    The universe is all keys in ``df``; listed keys outside it use no space. The cascade is
    shipped with every task. If it would exceed ``max_bytes`` (about 20 million listed keys by
    default), the universe is hash-partitioned and each partition's cascade is applied in a
    separate pass over ``df``.
    """
    universe_df = materialize(
        listed_df.selectExpr("key", "true AS is_listed")
        .union(df.select(explode(keys), lit(False)))
        .groupBy("key")
        .agg(
            F.max("is_listed").alias("is_listed"), F.min("is_listed").alias("is_absent")
        )
        .filter("key IS NOT NULL AND NOT is_absent")
        .drop("is_absent")
    )
    _, first_level_bytes = _compute_level_params(universe_df, col("is_listed"))
    num_partitions = max(
        1, math.ceil((1 + _LATER_LEVELS) * first_level_bytes / max_bytes)
    )

    def is_listed_in(partition: int) -> Column:
        def in_partition(key: Column) -> Column:
            return pmod(xxhash64(key), lit(num_partitions)) == partition

        cascade = BloomCascade.build(universe_df.filter(in_partition(col("key"))))
        return exists(keys, lambda key: in_partition(key) & cascade.contains(key))

    df = df.withColumn("listed", is_listed_in(0))
    for partition in range(1, num_partitions):
        df = materialize(df).withColumn(
            "listed", col("listed") | is_listed_in(partition)
        )
    return df


def _compute_level_params(keys_df: DataFrame, is_member: Column) -> tuple[int, int]:
    """Return a level's hash count and byte size, targeting one false positive per 16 members."""
    num_members, num_non_members = keys_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    num_hashes = 4 + math.ceil(math.log2(max(num_non_members / max(num_members, 1), 1)))
    return num_hashes, math.ceil(num_members * num_hashes / math.log(2) / 8)
