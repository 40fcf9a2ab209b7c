"""Poisson bootstrap of the ROC AUC.

Giving each row a Poisson(1) weight is equivalent to giving the ``n`` rows that share a score and
label a total weight of Poisson(``n``). The per-score label counts are therefore resampled
directly, batch by batch. Only three aggregates per batch and resample are shuffled, rather than a
full copy of the rows per resample.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile, when, xxhash64
from pyspark.sql.types import StructType

from panelrisk.defaults import SEED
from panelrisk.operators.roc import merge_score_ranges, auc_expr, count_labels_by_score
from panelrisk.schemas import DOUBLE, INT, LONG, build_schema
from panelrisk.session import ship_package

_SLICE_TOTALS_SCHEMA = build_schema(
    score=DOUBLE, resample_no=INT, ones=LONG, zeros=LONG, wins=DOUBLE
)
_SCORES_PER_BATCH = 1_024

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def bootstrap_auc_interval(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    num_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``row_count``, the exact ``auc`` and its percentile confidence interval per group.

    Only groups with both labels are returned. For a given seed, draws depend only on group, score
    and label, so results are reproducible regardless of partitioning.
    """
    sort_cols = [*by, "score"]
    sorted_counts = (
        count_labels_by_score(scored_df, by)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    seeded_counts = sorted_counts.withColumns(
        {
            f"{name}_seed": xxhash64(lit(name), lit(seed), *sort_cols)
            for name in ("ones", "zeros")
        }
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Resample each slice (a group's rows in one Arrow batch), keyed by its minimum score."""
        for batch in batches:
            for _, group_pdf in (
                batch.groupby(list(by), dropna=False) if by else [((), batch)]
            ):
                slice_key = {name: group_pdf[name].iloc[0] for name in sort_cols}
                yield _resample_slice(group_pdf, num_resamples).assign(**slice_key)

    ship_package(scored_df.sparkSession)
    slice_totals = seeded_counts.mapInPandas(
        resample_partition,
        StructType([*scored_df.select(*by).schema, *_SLICE_TOTALS_SCHEMA]),
    )
    merged_totals = merge_score_ranges(slice_totals, [*by, "resample_no"], "score")
    auc_df = merged_totals.withColumn("auc", auc_expr())

    is_original = col("resample_no") == 0
    resampled_auc = when(~is_original, col("auc"))
    return (
        auc_df.groupBy(*by)
        .agg(
            F.max(when(is_original, col("ones") + col("zeros"))).alias("row_count"),
            F.max(when(is_original, col("auc"))).alias("auc"),
            percentile(resampled_auc, (1 - confidence_level) / 2).alias("auc_low"),
            percentile(resampled_auc, (1 + confidence_level) / 2).alias("auc_high"),
        )
        .where(isnotnull("auc"))
    )


def _resample_slice(sorted_counts: pd.DataFrame, num_resamples: int) -> pd.DataFrame:
    """Compute a slice's ``ones``, ``zeros`` and ``wins`` (Mann-Whitney U) per resample.

    Resample 0 is the original data.
    """
    positives, negatives = np.zeros((2, num_resamples + 1), dtype=np.int64)
    u_statistic = np.zeros(num_resamples + 1)
    for start in range(0, len(sorted_counts), _SCORES_PER_BATCH):
        chunk = sorted_counts.iloc[start : start + _SCORES_PER_BATCH]
        sampled_positives = _resample_counts(
            chunk["ones"].to_numpy(), chunk["ones_seed"].to_numpy(), num_resamples
        )
        sampled_negatives = _resample_counts(
            chunk["zeros"].to_numpy(), chunk["zeros_seed"].to_numpy(), num_resamples
        )
        negatives_below = (
            negatives + sampled_negatives.cumsum(axis=0) - sampled_negatives / 2
        )
        u_statistic += (sampled_positives * negatives_below).sum(axis=0)
        positives += sampled_positives.sum(axis=0)
        negatives += sampled_negatives.sum(axis=0)
    resample_ids = np.arange(num_resamples + 1, dtype=np.int32)
    return pd.DataFrame(
        {
            "resample_no": resample_ids,
            "ones": positives,
            "zeros": negatives,
            "wins": u_statistic,
        }
    )


def _resample_counts(
    counts: np.ndarray, seeds: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Return one row per count: the count, then ``num_resamples`` Poisson draws with that mean."""
    samples = np.zeros((len(counts), num_resamples + 1), dtype=np.int64)
    samples[:, 0] = counts
    for mean in np.unique(counts[counts > 0]):
        mask = counts == mean
        samples[mask, 1:] = _poisson_quantiles(
            int(mean), _generate_uniform_draws(seeds[mask], num_resamples)
        )
    return samples


def _generate_uniform_draws(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate the first ``num_draws`` values in [0, 1) of each seed's SplitMix64 sequence."""
    bits = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, num_draws + 1, dtype=np.uint64) * _GAMMA
    )
    bits = (bits ^ (bits >> 30)) * _MIX_1
    bits = (bits ^ (bits >> 27)) * _MIX_2
    return ((bits ^ (bits >> 31)) >> 11) / 2.0**53


def _poisson_quantiles(mean: int, probabilities: np.ndarray) -> np.ndarray:
    """Invert the Poisson CDF over the counts with non-negligible probability mass."""
    half_width = int(10 * mean**0.5) + 10
    counts = np.arange(max(mean - half_width, 0), mean + half_width + 1)
    log_mass = np.concatenate([[0.0], np.log(mean / counts[1:]).cumsum()])
    cumulative_mass = np.exp(log_mass - log_mass.max()).cumsum()
    return counts[
        np.searchsorted(
            cumulative_mass / cumulative_mass[-1], probabilities, side="right"
        )
    ]
