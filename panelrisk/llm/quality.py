"""Score document quality with attention pooling over passages, trained on document-level labels.

Passage features cover character class distribution, word lengths and endings, repetition, and a
hashed bag of words. ``AttentionNetwork`` learns which passages determine a document's label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.defaults import SEED
from panelrisk.llm.attention import HIDDEN_UNITS, AttentionNetwork
from panelrisk.llm.tasks import iter_decoded_texts, make_text_udf
from panelrisk.llm.texts import (
    SPACE,
    UPPER,
    Chunk,
    iter_chunks,
    split_passages,
    find_runs,
    mix_hash_bits,
)
from panelrisk.llm.training import collect_in_order, sample_labelled_docs

MAX_EXAMPLES = 4_000
PASSAGE_WORDS = 64

_NUM_CHAR_CLASSES = UPPER + 1
_WORD_LENGTH_BINS = 12
_WORD_BUCKETS = 32

# Punctuation that commonly ends a word. All other symbols share one feature.
_TRAILING_PUNCTUATION = ".,!?:;)\"'"

_NUM_FEATURES = (
    3 * _NUM_CHAR_CLASSES
    + len(_TRAILING_PUNCTUATION)
    + _WORD_LENGTH_BINS
    + _WORD_BUCKETS
    + 6
)


@dataclass(frozen=True)
class QualityModel:
    network: AttentionNetwork

    def quality(self, texts: pa.Array) -> pa.Array:
        """Score texts, pooling attention as running sums so memory is independent of length."""
        sums = np.zeros((len(texts), HIDDEN_UNITS))
        weight_totals = np.zeros((len(texts), 1))
        for row_indices, features in _iter_passage_features(texts):
            encoded = self.network.encode(features)
            np.add.at(sums, row_indices, encoded.attention[:, None] * encoded.hidden)
            np.add.at(weight_totals, row_indices, encoded.attention[:, None])
        # Round off floating-point noise, which varies with the shape of the matrix product.
        return pa.array(self.network.score(sums / weight_totals).round(9))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> QualityModel:
    """Fit on all passages of at most ``max_examples`` labelled documents.

    ``labels`` must have ``doc_id`` and ``label`` columns, where 1 means high quality. Null labels
    are ignored. With no training examples, every score is 0.5.
    """
    features_udf = make_text_udf(docs.sparkSession, _build_passage_bags, "binary")
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = collect_in_order(
        sample.select("example_no", "label", features_udf("text").alias("bag"))
    )
    bags = [
        np.frombuffer(row.bag, np.float32).reshape(-1, _NUM_FEATURES)
        for row in examples
    ]

    network = AttentionNetwork.untrained(_NUM_FEATURES, seed)
    network.train(bags, np.array([row.label for row in examples]), seed)
    return QualityModel(network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability of label 1, computed from all passages of ``text``.

    A null or blank text is scored as one empty passage. Identical texts get the same score, and
    all rows are preserved, including duplicates. An existing ``quality`` column is overwritten;
    all other columns pass through unchanged, including nulls.
    """
    quality_udf = make_text_udf(docs.sparkSession, model.quality, "double")
    return docs.withColumn("quality", quality_udf("text"))


def _build_passage_bags(texts: pa.Array) -> pa.Array:
    bags = [bytearray() for _ in range(len(texts))]
    for row_indices, features in _iter_passage_features(texts):
        for row_index, passage_features in zip(row_indices, features):
            bags[row_index] += passage_features.tobytes()
    return pa.array(bags, pa.binary())


def _iter_passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(_extract_passage_features, iter_chunks(iter_decoded_texts(texts)))


def _extract_passage_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the input row index and feature vector of each passage."""
    starts, ends = find_runs(chunk.kinds != SPACE)
    piece_ids, passage_ids = split_passages(chunk, starts, PASSAGE_WORDS)
    num_passages = len(piece_ids)
    word_counts = np.bincount(passage_ids, minlength=num_passages)

    def histogram(
        group_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * num_bins + values, minlength=num_passages * num_bins
        )
        counts = counts.reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def word_fraction(selector: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[selector], minlength=num_passages) / np.maximum(
            word_counts, 1
        )

    ending_classes = chunk.kinds.take(ends - 1).astype(np.intp)
    for class_id, char in enumerate(_TRAILING_PUNCTUATION, _NUM_CHAR_CLASSES):
        ending_classes[chunk.codes.take(ends - 1) == ord(char)] = class_id

    hashes = chunk.hashes(starts, ends)
    passage_word_keys = hashes + mix_hash_bits(passage_ids.astype(np.uint64))
    piece_word_keys = hashes + mix_hash_bits(piece_ids[passage_ids].astype(np.uint64))
    trigram_keys = (
        mix_hash_bits(mix_hash_bits(piece_word_keys[:-2]) + piece_word_keys[1:-1])
        + piece_word_keys[2:]
    )

    features = [
        histogram(
            np.repeat(passage_ids, ends - starts),
            chunk.kinds[chunk.kinds != SPACE],
            _NUM_CHAR_CLASSES,
        ),
        histogram(passage_ids, chunk.kinds.take(starts), _NUM_CHAR_CLASSES),
        histogram(
            passage_ids, ending_classes, _NUM_CHAR_CLASSES + len(_TRAILING_PUNCTUATION)
        ),
        histogram(
            passage_ids,
            np.minimum(ends - starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        histogram(passage_ids, (hashes % _WORD_BUCKETS).astype(np.intp), _WORD_BUCKETS),
        word_fraction(chunk.codes.take(ends) == ord("\n")),
        word_fraction(np.flatnonzero(passage_word_keys[1:] == passage_word_keys[:-1])),
        word_fraction(_find_duplicate_indices(passage_word_keys)),
        word_fraction(_find_duplicate_indices(trigram_keys)),
        word_counts / PASSAGE_WORDS,
        word_counts == 0,
    ]
    return chunk.rows[piece_ids], np.column_stack(features).astype(np.float32)


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all but the first occurrence of each value."""
    order = np.argsort(values, kind="stable")
    return order[1:][np.diff(values[order]) == 0]
