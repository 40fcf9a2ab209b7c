"""Deterministic random sampling based on a hash of the row key.

``rand``, ``sample`` and ``randomSplit`` depend on row order and partitioning, so a rerun or a
task retry can produce different results. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from panelrisk.functions.columns import ColumnOrName

_FRACTION_BITS = 53


def uniform_draw(salt: str, seed: int, *key: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent draws."""
    key_hash = xxhash64(lit(salt), lit(seed), *key)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def poisson_count(draw: Column, rate: Column) -> Column:
    """Convert a uniform draw to a Poisson count using inverse transform sampling."""

    def make_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
        return struct(
            count.alias("count"), log_pmf.alias("log_mass"), cdf.alias("covered")
        )

    def update_state(state: Column, count: Column) -> Column:
        log_pmf = state["log_mass"] + log(rate / count)
        next_state = make_state(count, log_pmf, state["covered"] + exp(log_pmf))
        return when(draw < state["covered"], state).otherwise(next_state)

    p_zero = exp(-rate)
    # The tail probability beyond this count is smaller than the resolution of the uniform draws.
    max_count = (rate + 10 * sqrt(rate) + 10).cast("int")
    result = aggregate(
        sequence(lit(1), max_count), make_state(lit(0), -rate, p_zero), update_state
    )
    return (
        when(draw < p_zero, 0)
        .when(draw < p_zero * (1 + rate), 1)
        .otherwise(result["count"])
    )
