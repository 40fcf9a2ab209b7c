"""Compute sampling rates that match a corpus's per-domain token shares to a target mixture.

A document can belong to several domains. A classifier trained on a labelled table assigns it a
posterior over the domains, and its tokens are attributed to each proportionally. Accelerated
projected gradient descent then finds non-negative rates that minimize the squared error between
the expected and target token totals, scaled by each domain's size.

Each gradient step updates a rate by the dot product of the document's posterior and a shared step
vector. These vectors fully describe the solution, so any task can replay them and rates are never
collected to the driver.
"""

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    transform,
    when,
    zip_with,
)

from panelrisk.defaults import SEED
from panelrisk.functions.draws import uniform_draw
from panelrisk.llm.tasks import iter_decoded_texts, make_text_udf
from panelrisk.llm.texts import SPACE, Chunk, iter_chunks, split_passages, find_runs
from panelrisk.llm.training import sample_texts
from panelrisk.session import ship_package
from panelrisk.storage import materialize

MAX_EXAMPLES = 5_000

_NUM_HASH_BUCKETS = 2**16
_PASSAGE_WORDS = 32
_SMOOTHING = 0.1

# Momentum can cause brief stalls, so stop early only after this many consecutive stalled steps.
_PATIENCE = 3

# Generate copy numbers in blocks to avoid building one huge array for a very high rate.
_COPIES_PER_BLOCK = 2**12


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. The last class covers all labels outside ``domains``."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        domains: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
    ) -> "DomainClassifier":
        """Fit on at most ``max_examples`` rows with ``text`` and a non-null ``domain``."""
        ship_package(labelled_df.sparkSession)
        num_classes = len(domains) + 1
        examples_df = labelled_df.select("text", "domain").dropna(subset="domain")
        domain_position = array_position(lit(list(domains)), col("domain"))
        sparse_counts = (
            sample_texts(examples_df, max_examples)
            .select(
                "text", pmod(domain_position - 1, lit(num_classes)).alias("class_no")
            )
            .mapInArrow(_count_words, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((num_classes, _NUM_HASH_BUCKETS))
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts[
            "count"
        ].to_numpy()

        totals = counts.sum(axis=1, keepdims=True)
        likelihoods = (1 - _SMOOTHING) * counts / np.maximum(
            totals, 1
        ) + _SMOOTHING / _NUM_HASH_BUCKETS
        is_active = (
            totals.ravel() > 0
            if totals.any()
            else np.arange(num_classes) == len(domains)
        )
        return cls(
            tuple(domains), np.log(likelihoods), np.where(is_active, 0.0, -np.inf)
        )

    def domain_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the expected word count per class for each text.

        Passages are classified independently, so a mixed-domain text is split across its domains.
        """
        totals = np.zeros((len(texts), len(self.log_priors)))
        for chunk in iter_chunks(iter_decoded_texts(texts)):
            starts, buckets = _hash_words(chunk)
            piece_ids, passage_ids = split_passages(chunk, starts, _PASSAGE_WORDS)
            word_scores = self.log_likelihoods.take(buckets, axis=1)
            passage_scores = [
                np.bincount(passage_ids, row, len(piece_ids)) for row in word_scores
            ]
            scores = np.column_stack(passage_scores) + self.log_priors
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            scale = np.bincount(passage_ids, minlength=len(piece_ids)) / exp_scores.sum(
                axis=1
            )
            np.add.at(totals, chunk.rows[piece_ids], exp_scores * scale[:, None])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * totals.shape[1]
        return pa.ListArray.from_arrays(offsets, totals.ravel())


@dataclass(frozen=True)
class SamplingRatePlan:
    """Gradient steps that determine each document's rate, and the resulting token totals."""

    start: float
    steps: tuple[tuple[float, ...], ...]
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]

    def rate(self, posterior: Column) -> Column:
        """Compute the rate by replaying each step: add momentum, apply the update, clip at 0."""

        def make_state(current: Column, previous: Column, step_no: Column) -> Column:
            return struct(
                current.alias("now"), previous.alias("before"), step_no.alias("step_no")
            )

        def apply_step(acc: Column, step: Column) -> Column:
            update = aggregate(
                zip_with(posterior, step, lambda p, s: p * s), lit(0.0), _add
            )
            lookahead = acc["now"] + _momentum(acc["step_no"]) * (
                acc["now"] - acc["before"]
            )
            projected = greatest(lookahead + update, lit(0.0))
            return make_state(projected, acc["now"], acc["step_no"] + 1)

        vectors = (
            f"array({', '.join(f'{value!r}D' for value in step)})"
            for step in self.steps
        )
        steps = expr(f"array({', '.join(vectors)})").cast("array<array<double>>")
        initial_state = make_state(lit(self.start), lit(self.start), lit(0))
        return aggregate(steps, initial_state, apply_step)["now"]


def with_posteriors(docs_df: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``tokens`` (the word count) and ``posterior`` (the share of words per class).

    Null and blank texts get zero tokens and an all-zero posterior.
    """
    tokens_udf = make_text_udf(
        docs_df.sparkSession, classifier.domain_tokens, "array<double>"
    )
    total = aggregate("posterior", lit(0.0), _add)
    shares = transform("posterior", lambda count: count / greatest("tokens", lit(1)))
    return (
        docs_df.withColumn("posterior", tokens_udf("text"))
        .withColumn("tokens", F.round(total).cast("long"))
        .withColumn("posterior", shares)
    )


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    token_budget: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 300,
) -> SamplingRatePlan:
    """Fit sampling rates from ``tokens`` and ``posterior``, with one pass over the data per step.

    The budget defaults to the total token count and is split by ``weights`` among the classes that
    have tokens. Optimization stops when the totals reach their targets or stall, with ``tolerance``
    relative to the budget. Rates have no upper bound, so a rare class is oversampled as much as its
    target requires. Emits a ``RuntimeWarning`` if the final totals miss their targets, for example
    when a class occurs only as a small part of other documents.
    """

    def compute_totals(rate: Column) -> np.ndarray:
        weighted_df = posteriors_df.select(
            "posterior", (rate * col("tokens")).alias("weight")
        )
        sum_exprs = (
            f"coalesce(sum(weight * posterior[{n}]), 0D)" for n in range(len(weights))
        )
        return np.array(weighted_df.selectExpr(*sum_exprs).first())

    class_sizes = compute_totals(lit(1.0))
    budget = class_sizes.sum() if token_budget is None else token_budget
    initial_rate = float(budget / max(class_sizes.sum(), 1))
    active_weights = np.array(weights, float) * (class_sizes >= 0.5)
    targets = (
        budget * active_weights / active_weights.sum()
        if active_weights.any()
        else initial_rate * class_sizes
    )

    current = previous = initial_rate * class_sizes
    plan = SamplingRatePlan(
        initial_rate, (), tuple(targets.tolist()), tuple(current.tolist())
    )
    stalled_steps = 0
    for step_no in range(max_steps):
        if (
            stalled_steps == _PATIENCE
            or np.abs(targets - current).max() <= tolerance * budget
        ):
            break
        # Scaling by class size bounds the curvature at 1, so a step size of 1 is safe.
        lookahead = current + _momentum(step_no) * (current - previous)
        step = ((targets - lookahead) / np.maximum(class_sizes, 1)).round(9)
        plan = replace(plan, steps=(*plan.steps, tuple(step.tolist())))
        current, previous = compute_totals(plan.rate(col("posterior"))), current
        stalled_steps = (
            stalled_steps + 1
            if np.abs(current - previous).max() < tolerance * budget / 10
            else 0
        )
    if np.abs(targets - current).max() > tolerance * budget:
        detail = f"{current.round().tolist()} tokens for targets of {targets.round().tolist()}"
        warnings.warn(
            f"after {len(plan.steps)} steps, the rates give {detail}", RuntimeWarning, 2
        )
    return replace(plan, expected_tokens=tuple(current.tolist()))


def compute_mixing_rates(
    docs_df: DataFrame,
    labelled_df: DataFrame,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``tokens``, ``posterior``, ``rate`` and sampled ``copies`` for each row.

    ``labelled_df`` has ``text`` and ``domain`` columns. ``posterior`` follows the order of
    ``targets`` and ends with the share of all other domains, whose target is 0. If a domain has no
    tokens in the corpus, its target is redistributed among the rest; if no target domain has any,
    all rates are equal.

    Null and blank texts have no tokens and get rate 0. Long texts are not truncated. Identical
    texts get the same rate, and duplicate rows are each counted. Sampling is keyed on ``doc_id``
    and ``tokens``, so rows with a null id are sampled too. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    classifier = DomainClassifier.fit(labelled_df, list(targets))
    posteriors_df = _materialize_posteriors(docs_df, classifier)
    plan = fit_sampling_rates(posteriors_df, [*targets.values(), 0.0], token_budget)
    return _with_copy_counts(posteriors_df, plan, seed)


def mix_domains(
    docs_df: DataFrame,
    labelled_df: DataFrame,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample rows with the same copy counts as ``compute_mixing_rates``.

    Each copy keeps its input columns and gets a zero-based ``copy_no``. Existing ``tokens``,
    ``posterior``, ``rate``, ``copies`` and ``copy_no`` columns are overwritten. Texts are
    reclassified rather than joined to their rates, to avoid shuffling them.
    """
    classifier = DomainClassifier.fit(labelled_df, list(targets))
    weights = [*targets.values(), 0.0]
    plan = fit_sampling_rates(
        _materialize_posteriors(docs_df, classifier), weights, token_budget
    )
    sampled_df = _with_copy_counts(with_posteriors(docs_df, classifier), plan, seed)
    block = _COPIES_PER_BLOCK
    block_starts = expr(
        f"explode(slice(sequence(0, copies, {block}), 1, int(ceil(copies / {block}))))"
    )
    copy_numbers = expr(
        f"explode(sequence(copy_no, copy_no + least(copies - copy_no, {block}) - 1))"
    )
    return sampled_df.withColumn("copy_no", block_starts).withColumn(
        "copy_no", copy_numbers
    )


def _materialize_posteriors(
    docs_df: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    classified_df = with_posteriors(docs_df.select("doc_id", "text"), classifier)
    return materialize(classified_df.select("doc_id", "tokens", "posterior"))


def _with_copy_counts(
    posteriors_df: DataFrame, plan: SamplingRatePlan, seed: int
) -> DataFrame:
    rate = when(col("tokens") > 0, plan.rate(col("posterior"))).otherwise(0.0)
    copies = floor(col("rate") + uniform_draw("mixing", seed, "doc_id", "tokens"))
    return posteriors_df.withColumn("rate", rate).withColumn(
        "copies", copies.cast("int")
    )


def _momentum(step_no):
    """Return the Nesterov momentum coefficient. ``step_no`` can be a number or a Column."""
    return step_no / (step_no + 3)


def _add(total: Column, value: Column) -> Column:
    return total + value


def _hash_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_runs(chunk.kinds != SPACE)
    return starts, (chunk.hashes(starts, ends) & (_NUM_HASH_BUCKETS - 1)).astype(
        np.intp
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        class_ids = batch["class_no"].to_numpy()
        for chunk in iter_chunks(iter_decoded_texts(batch["text"])):
            starts, buckets = _hash_words(chunk)
            flat_idx = (
                class_ids[chunk.rows[chunk.piece_at(starts)]] * _NUM_HASH_BUCKETS
                + buckets
            )
            yield pa.record_batch(
                list(np.unique(flat_idx, return_counts=True)), ["cell", "count"]
            )
