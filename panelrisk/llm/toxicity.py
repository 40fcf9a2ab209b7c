"""Toxicity scoring for deobfuscated text.

The deobfuscated text is scored by a noisy-OR model: each occurrence of a word or word stem makes
it toxic with a per-term probability learnt from document labels. Non-toxic passages do not dilute
the score of a long text, and words that merely co-occur with toxic ones are explained away.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from panelrisk.llm.deobfuscation import Deobfuscator
from panelrisk.llm.tasks import iter_decoded_texts, make_text_udf
from panelrisk.llm.texts import LOWER, Vocabulary, iter_chunks, find_runs
from panelrisk.llm.training import collect_in_order, sample_labelled_docs

SCORE_THRESHOLD = 0.5
MAX_EXAMPLES = 10_000
MAX_TERMS = 50_000

STEM_LENGTHS = range(4, 9)

# Cap the term frequency so that spam cannot inflate the contribution of a low-weight term.
MAX_TERM_FREQUENCY = 3

# Minimum number and fraction of toxic examples among those that contain a candidate term.
_MIN_SUPPORT = 2
_MIN_PRECISION = 0.5

# Smoothing pseudocount added to each term's count in non-toxic examples.
_CLEAN_PRIOR = 2.0
_TRAINING_STEPS = 200
_NEGLIGIBLE = 0.01
_TEXTS_PER_SLICE = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. ``evidence`` holds -log(1 - probability) per term, with the bias at index 0."""

    deobfuscator: Deobfuscator
    terms: Vocabulary
    evidence: np.ndarray

    def toxicity(self, texts: pa.Array) -> pa.Array:
        row_ids, term_ids, term_counts = _lookup_known_terms(
            texts, self.deobfuscator, self.terms
        )
        evidence = self.evidence[0] + np.bincount(
            row_ids, term_counts * self.evidence[term_ids], len(texts)
        )
        return pa.array(-np.expm1(-evidence))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the scorer on the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); null labels are ignored. The scorer is
    trained on at most ``max_examples`` documents and keeps at most ``MAX_TERMS`` terms. If there
    are no toxic examples, every score is 0.
    """
    spark = docs.sparkSession
    deobfuscator = Deobfuscator.fit(docs)
    sample_df = sample_labelled_docs(docs, labels, max_examples)

    count_terms = partial(
        _count_terms, deobfuscator=spark.sparkContext.broadcast(deobfuscator)
    )
    term_stats = (
        sample_df.mapInArrow(count_terms, "label int, term long, repeats long")
        .groupBy("term")
        .agg(
            expr("sum(label) AS toxic"),
            expr("count(*) AS examples"),
            expr("sum((1 - label) * repeats) AS in_clean"),
        )
        .filter(f"toxic >= greatest({_MIN_SUPPORT}, {_MIN_PRECISION} * examples)")
        .orderBy(desc("toxic"), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    hashes = term_stats["term"].to_numpy().view(np.uint64)
    vocab = Vocabulary(hashes)
    non_toxic_counts = np.full(len(vocab), sample_df.filter("label = 0").count())
    non_toxic_counts[vocab.numbers(hashes)] = term_stats["in_clean"].to_numpy()

    toxic_texts = pa.array(
        [row.text for row in collect_in_order(sample_df.filter("label = 1"))],
        pa.string(),
    )
    evidence = _fit_noisy_or(
        *_lookup_known_terms(toxic_texts, deobfuscator, vocab),
        len(toxic_texts),
        non_toxic_counts,
    )
    keep_mask = evidence[1:] >= _NEGLIGIBLE
    pruned_vocab = Vocabulary(vocab.hashes[keep_mask])
    return ToxicityModel(
        deobfuscator, pruned_vocab, np.append(evidence[0], evidence[1:][keep_mask])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and the deobfuscated ``restored_text`` it is based on.

    Null and empty texts get the model's minimum score. Long texts are not truncated, and identical
    texts get identical scores. All rows are kept, including duplicates. Existing columns with
    these two names are overwritten; all others pass through unchanged, including nulls.
    """
    restore_udf = make_text_udf(docs.sparkSession, model.deobfuscator.restore, "string")
    return docs.withColumns(
        {"toxicity": _toxicity_score(docs, model), "restored_text": restore_udf("text")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.toxicity, "double")("text")


def _extract_terms(
    texts: pa.Array, deobfuscator: Deobfuscator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the deobfuscated words and their stems.

    Stem hashes are bitwise inverted to distinguish them from whole-word hashes.
    """
    for chunk in iter_chunks(deobfuscator.restored(iter_decoded_texts(texts))):
        starts, ends = find_runs(chunk.kinds >= LOWER)
        row_ids = chunk.rows[chunk.piece_at(starts)]
        yield row_ids, chunk.hashes(starts, ends)
        for length in STEM_LENGTHS:
            longer_idx = np.flatnonzero(ends - starts > length)
            row_ids = row_ids.take(longer_idx)
            starts = starts.take(longer_idx)
            ends = ends.take(longer_idx)
            yield row_ids, ~chunk.hashes(starts, starts + length)


def _count_terms(
    batches: Iterator[pa.RecordBatch], deobfuscator: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (example, term) pair, processing each batch in small slices."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_PER_SLICE):
            examples = batch.slice(start, _TEXTS_PER_SLICE)
            row_ids, hashes = map(
                np.concatenate,
                zip(*_extract_terms(examples["text"], deobfuscator.value)),
            )
            unique_hashes, term_ids = np.unique(
                hashes.view(np.int64), return_inverse=True
            )
            pair_keys, term_counts = _count_with_cap(
                term_ids * _TEXTS_PER_SLICE + row_ids
            )
            term_ids, row_ids = np.divmod(pair_keys, _TEXTS_PER_SLICE)
            columns = [
                examples["label"].take(row_ids),
                unique_hashes[term_ids],
                term_counts,
            ]
            yield pa.record_batch(columns, ["label", "term", "repeats"])


def _lookup_known_terms(
    texts: pa.Array, deobfuscator: Deobfuscator, vocab: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, term IDs and capped counts of the in-vocabulary terms."""
    pair_keys = [np.empty(0, np.intp)]
    for row_ids, hashes in _extract_terms(texts, deobfuscator):
        term_ids = vocab.numbers(hashes)
        known_idx = np.flatnonzero(term_ids)
        pair_keys.append(row_ids[known_idx] * len(vocab) + term_ids[known_idx])
    unique_keys, term_counts = _count_with_cap(np.concatenate(pair_keys))
    return *np.divmod(unique_keys, len(vocab)), term_counts


def _count_with_cap(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(values, return_counts=True)
    return values, np.minimum(counts, MAX_TERM_FREQUENCY)


def _fit_noisy_or(
    row_ids: np.ndarray,
    term_ids: np.ndarray,
    term_counts: np.ndarray,
    num_toxic: int,
    non_toxic_counts: np.ndarray,
) -> np.ndarray:
    """Estimate each term's evidence by maximum likelihood. Term 0 is the bias, present in every text.

    The first three arguments list the terms of the ``num_toxic`` toxic examples. Non-toxic examples
    contribute only their per-term totals, ``non_toxic_counts``. The log-likelihood is concave, and
    each step applies a damped multiplicative update based on the ratio of the gradient's positive
    part to its negative part.
    """
    row_ids = np.append(row_ids, np.arange(num_toxic))
    term_ids = np.append(term_ids, np.zeros(num_toxic, np.intp))
    term_counts = np.append(term_counts, np.ones(num_toxic))
    evidence = np.full(len(non_toxic_counts), 0.1 if num_toxic else 0.0)
    for _ in range(_TRAINING_STEPS):
        row_evidence = np.bincount(row_ids, term_counts * evidence[term_ids])
        non_toxic_odds = np.exp(-row_evidence) / -np.expm1(-row_evidence)
        positive_grad = np.bincount(
            term_ids, term_counts * non_toxic_odds[row_ids], len(evidence)
        )
        evidence *= (
            np.clip(positive_grad / (non_toxic_counts + _CLEAN_PRIOR), 1 / 16, 16)
            ** 0.2
        )
    return evidence
