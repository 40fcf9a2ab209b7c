"""A conditional random field (CRF) that tags text spans using word shape features.

A token is an alphanumeric run or a single symbol. Its shape encodes its character classes, whether
it is mostly digits, whether it is capitalised, its length, and whether it follows a space.

Each line is one sequence. A token's features are the neighbouring shapes (unigrams and a trigram)
and the nearby words. Only trigrams and words that are frequent in the training data are used.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelrisk.defaults import SEED
from panelrisk.llm.crf import likelihood_gradients, windowed_viterbi
from panelrisk.llm.texts import (
    DIGIT,
    SPACE,
    SYMBOL,
    UPPER,
    Chunk,
    Vocabulary,
    iter_chunks,
    mix_hash_bits,
)
from panelrisk.llm.training import Adam, collect_in_order, sample_texts

MAX_EXAMPLES = 5_000
MAX_VOCABULARY_SIZE = 4_000

SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-2, -1, 0, 1)

# Maps token length to a bucket. Common identifier lengths fall into separate buckets.
_LENGTH_CLASSES = np.searchsorted([1, 2, 3, 4, 6, 8, 9, 13, 19, 28], np.arange(30))

# Shape 0 marks a line boundary, followed by symbol shapes (by ASCII code) and then word shapes.
# Each has two variants: with and without a preceding space.
_NUM_SYMBOL_SHAPES = 128
_NUM_SHAPES = 2 * (_NUM_SYMBOL_SHAPES + 32 * (_LENGTH_CLASSES[-1] + 1))

# Long lines are decoded as a single batch of windows, with this much context on each side.
_WINDOW_TOKENS = 256
_CONTEXT_TOKENS = 32

_MIN_COUNT = 4
_EPOCHS = 6
_MIN_STEPS = 60
_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class Tokens(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    triples: np.ndarray
    words: np.ndarray
    line_lengths: np.ndarray


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger. State 0 is outside; for span kind k, 2k + 1 is begin and 2k + 2 is inside.

    Adjacent values can merge into a span longer than any in the training data. The merged span is
    reported in full so that no part of those values is left unmasked.
    """

    kinds: tuple[str, ...]
    triples: Vocabulary
    words: Vocabulary
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "SpanTagger":
        """Fit the tagger on at most ``max_examples`` rows of ``text`` and ``spans``.

        Null or incomplete spans are ignored. A tagger trained without spans predicts none.
        """
        rows = collect_in_order(
            sample_texts(labelled_df.select("text", "spans"), max_examples)
        )
        raw_spans = (
            [Span(s.kind, s.start, s.end) for s in row.spans or () if s] for row in rows
        )
        spans = [
            [span for span in text_spans if None not in span]
            for text_spans in raw_spans
        ]
        return cls.train([row.text for row in rows], spans)

    @classmethod
    def train(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "SpanTagger":
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        batch_starts = range(0, len(texts), _BATCH_SIZE)
        chunks = [
            (n, chunk)
            for n in batch_starts
            for chunk in iter_chunks(texts[n : n + _BATCH_SIZE])
        ]
        tokenized = [tokenize(chunk) for _, chunk in chunks]
        trigram_vocab = _build_vocabulary(tokens.triples for tokens in tokenized)
        word_vocab = _build_vocabulary(tokens.words for tokens in tokenized)

        num_states = 2 * len(kinds) + 1
        num_features = (
            len(SHAPE_OFFSETS) * _NUM_SHAPES
            + len(trigram_vocab)
            + len(WORD_OFFSETS) * len(word_vocab)
        )
        row_counts = {"emissions": num_features, "transitions": num_states}
        weights = {
            name: np.zeros((num_rows, num_states))
            for name, num_rows in row_counts.items()
        }
        tagger = cls(kinds, trigram_vocab, word_vocab, **weights)
        batches = []
        for (batch_start, chunk), tokens in zip(chunks, tokenized):
            true_states = tagger._true_states(chunk, tokens, spans[batch_start:])
            batches.append((tagger._features(tokens), tokens.line_lengths, true_states))

        optimiser = Adam(weights, _LEARNING_RATE, _WEIGHT_DECAY)
        num_steps = max(_EPOCHS * len(batches), _MIN_STEPS) if kinds else 0
        batch_order = np.random.default_rng(SEED).permutation(num_steps)
        for step in range(num_steps):
            optimiser.rate = _LEARNING_RATE * (1 - step / num_steps)
            optimiser.step(
                tagger._gradients(*batches[batch_order[step] % len(batches)])
            )

        float32_weights = (array.astype(np.float32) for array in weights.values())
        return cls(kinds, trigram_vocab, word_vocab, *float32_weights)

    def spans(self, texts: Iterable[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text_index, span)`` for each span found by Viterbi decoding."""
        for chunk in iter_chunks(texts):
            tokens = tokenize(chunk)
            scores = self._scores(self._features(tokens), tokens.line_lengths)
            states = windowed_viterbi(
                *scores, tokens.line_lengths, _WINDOW_TOKENS, _CONTEXT_TOKENS
            )
            first_tokens, last_tokens = _find_span_bounds(states)
            starts = tokens.starts[first_tokens]
            ends = tokens.ends[last_tokens]
            for first_token, start, end, segment_idx in zip(
                first_tokens, starts, ends, chunk.piece_at(starts)
            ):
                shift = chunk.offsets[segment_idx] - chunk.bounds[segment_idx]
                kind = self.kinds[states[first_token] // 2]
                yield int(chunk.rows[segment_idx]), Span(
                    kind, int(start + shift), int(end + shift)
                )

    def _features(self, tokens: Tokens) -> list[np.ndarray]:
        """Return each token's row index into ``emissions``, as one array per feature template."""
        padding = max(map(abs, SHAPE_OFFSETS + WORD_OFFSETS))
        num_lines = len(tokens.line_lengths)
        line_ids = np.repeat(np.arange(num_lines), tokens.line_lengths)
        positions = np.arange(len(line_ids)) + padding * (line_ids + 1)

        features, base = [], 0
        for values, size, offsets in (
            (tokens.shapes, _NUM_SHAPES, SHAPE_OFFSETS),
            (self.triples.numbers(tokens.triples), len(self.triples), (0,)),
            (self.words.numbers(tokens.words), len(self.words), WORD_OFFSETS),
        ):
            padded = np.zeros(len(line_ids) + padding * (num_lines + 1), np.intp)
            padded[positions] = values
            for offset in offsets:
                features.append(base + padded.take(positions + offset))
                base += size
        return features

    def _scores(
        self, features: list[np.ndarray], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute emission and transition scores, masking invalid BIO starts and transitions."""
        emissions = self.emissions.take(features[0], axis=0)
        for feature_ids in features[1:]:
            emissions += self.emissions.take(feature_ids, axis=0)
        emissions[lengths.cumsum() - lengths, 2::2] = -np.inf

        from_state, to_state = np.indices(self.transitions.shape)
        is_invalid = (
            (to_state > 0)
            & (to_state % 2 == 0)
            & (from_state != to_state)
            & (from_state != to_state - 1)
        )
        return emissions, np.where(is_invalid, -np.inf, self.transitions)

    def _gradients(
        self, features: list[np.ndarray], lengths: np.ndarray, true_states: np.ndarray
    ) -> dict[str, np.ndarray]:
        scores = self._scores(features, lengths)
        token_grads, transition_grads = likelihood_gradients(
            *scores, lengths, true_states
        )
        feature_ids = np.concatenate(features)
        num_features = len(self.emissions)
        num_lines = max(len(lengths), 1)
        emission_grads = [
            np.bincount(feature_ids, np.tile(grads, len(features)), num_features)
            for grads in token_grads.T
        ]
        return {
            "emissions": np.column_stack(emission_grads) / num_lines,
            "transitions": transition_grads / num_lines,
        }

    def _true_states(
        self, chunk: Chunk, tokens: Tokens, spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        """Encode labelled spans as BIO states. A multi-line span restarts on each line."""
        span_ids, kind_ids = np.full((2, len(tokens.starts)), -1)
        for segment_idx, row_idx in enumerate(chunk.rows):
            low, high = chunk.bounds[segment_idx : segment_idx + 2]
            for span_idx, span in enumerate(spans[row_idx]):
                bounds = np.clip(
                    np.add(span[1:], low - chunk.offsets[segment_idx]), low, high
                )
                token_slice = slice(*tokens.starts.searchsorted(bounds))
                span_ids[token_slice], kind_ids[token_slice] = (
                    span_idx,
                    self.kinds.index(span.kind),
                )
        is_continuation = np.diff(span_ids, prepend=-1) == 0
        is_continuation[tokens.line_lengths.cumsum() - tokens.line_lengths] = False
        return np.where(kind_ids < 0, 0, 2 * kind_ids + 1 + is_continuation)


def tokenize(chunk: Chunk) -> Tokens:
    kinds = chunk.kinds
    is_alnum = kinds >= DIGIT
    is_symbol = kinds == SYMBOL
    starts = np.flatnonzero(is_symbol | is_alnum & ~np.roll(is_alnum, 1))
    ends = np.flatnonzero(is_symbol | is_alnum & ~np.roll(is_alnum, -1)) + 1

    first_kind = kinds.take(starts)
    kind_bitmask = np.bitwise_or.reduceat(1 << kinds, starts) >> DIGIT
    length_class = _LENGTH_CLASSES.take(ends - starts, mode="clip")
    digit_counts = np.bincount(
        ends.searchsorted(np.flatnonzero(kinds == DIGIT) + 1), minlength=len(ends)
    )
    shape_flags = (
        16 * (2 * digit_counts > ends - starts)
        + 8 * (first_kind == UPPER)
        + kind_bitmask
    )
    word_shapes = _NUM_SYMBOL_SHAPES + 32 * length_class + shape_flags
    symbol_shapes = chunk.codes.take(starts).clip(1, _NUM_SYMBOL_SHAPES - 1)
    shapes = 2 * np.where(first_kind == SYMBOL, symbol_shapes, word_shapes)
    shapes += kinds.take(starts - 1) == SPACE

    # Trigrams ignore the length of alphabetic words, except to distinguish single-letter initials.
    is_alpha = (first_kind > DIGIT) & (kind_bitmask & 1 == 0)
    coarse_shapes = (shapes - 64 * is_alpha * np.maximum(length_class - 1, 0)).astype(
        np.uint64
    )
    line_starts = np.append(
        0, starts.searchsorted(np.flatnonzero(chunk.codes == ord("\n")))
    )
    prev_shapes = np.append(np.uint64(0), coarse_shapes)
    next_shapes = np.append(coarse_shapes, np.uint64(0))
    prev_shapes[line_starts] = next_shapes[line_starts] = 0
    trigrams = mix_hash_bits(
        prev_shapes[:-1] << 20 | coarse_shapes << 10 | next_shapes[1:]
    )

    word_hashes = chunk.hashes(starts, ends) * is_alpha
    line_lengths = np.diff(line_starts)
    return Tokens(
        starts, ends, shapes, trigrams, word_hashes, line_lengths[line_lengths > 0]
    )


def _find_span_bounds(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each span."""
    in_span, is_begin = states > 0, states & 1 == 1
    is_continuation = np.append(in_span & ~is_begin, False)
    return np.flatnonzero(is_begin), np.flatnonzero(in_span & ~is_continuation[1:])


def _build_vocabulary(hashes: Iterable[np.ndarray]) -> Vocabulary:
    all_hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
    values, counts = np.unique(all_hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:MAX_VOCABULARY_SIZE]
    return Vocabulary(values[top_indices[counts[top_indices] >= _MIN_COUNT]])
