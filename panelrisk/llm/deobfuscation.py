"""Deobfuscate words such as ``1d10t``, ``i d i o t`` or ``idiooot`` with a noisy channel model.

Each input character has a few candidates, each with a cost: itself, a lookalike letter, or deletion.
Viterbi decoding finds the path through that lattice that minimizes channel cost plus negative
log-probability under a character 4-gram model of the corpus. The context resets at every word, so
segments can be decoded independently, and ordinary words, which are unambiguous, need no decoding.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.tasks import iter_decoded_texts
from panelrisk.llm.texts import (
    DIGIT,
    LOWER,
    SPACE,
    Chunk,
    character_kinds,
    iter_chunks,
    lower_codes,
    find_runs,
)
from panelrisk.session import ship_package

# Candidate letters for each leetspeak character. Inside a word, an asterisk may mask a vowel.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Characters inserted between letters to break up a word. The last six are invisible: the soft
# hyphen, the zero-width space, non-joiner and joiner, the word joiner and the byte order mark.
SEPARATORS = " .-_*/~\u00ad\u200b\u200c\u200d\u2060\ufeff"
MAX_GAP_CHARS = 3

# Channel costs in nats. Double letters are common, so collapsing one requires strong evidence.
SUBSTITUTION_COST = 1.0
INNER_SYMBOL_COST = 3.0
SEPARATOR_COST = 0.5
SPACED_BREAK_COST = 6.0
ELONGATION_COST = 0.5
DOUBLE_LETTER_COST = 8.0

NGRAM_ORDER = 4

# Model alphabet: 0 for a word boundary, then a to z, then five buckets for all other letters.
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 2**_SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (NGRAM_ORDER - 1)
_BACKOFF_WEIGHT = 8.0
_MAX_CACHED_SEGMENTS = 100_000
_MAX_CACHED_SEGMENT_CHARS = 64

_ESCAPED_SEPARATORS = re.escape(SEPARATORS)
_WIDE_GAP_PATTERN = re.compile(
    f"(?<=[^{_ESCAPED_SEPARATORS}])[{_ESCAPED_SEPARATORS}]{{2,{MAX_GAP_CHARS}}}(?=[^{_ESCAPED_SEPARATORS}])"
)

Lattice = list[list[tuple[str, float]]]


class Deobfuscator:
    """A fixed-size character n-gram model and its Viterbi decoder."""

    def __init__(self, ngram_counts: np.ndarray):
        self.symbols = build_symbol_table()
        self.costs = _compute_smoothed_costs(ngram_counts)
        self._decoded: dict[str, str] = {}

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model by counting character 4-grams in the ``text`` column."""
        ship_package(docs.sparkSession)
        partition_counts = docs.select("text").mapInArrow(
            _count_partition_ngrams, "gram long, count long"
        )
        totals = (
            partition_counts.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER, np.int64)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Restore the obfuscated words in each text. Nulls become empty strings."""
        return pa.array(self.restored(iter_decoded_texts(texts)), pa.string())

    def restored(self, texts: Iterable[str]) -> Iterator[str]:
        pieces = (
            piece
            for chunk in iter_chunks(texts)
            for piece in self._restored_pieces(chunk)
        )
        for _, row_pieces in groupby(pieces, key=lambda piece: piece[0]):
            yield "".join(text for _, text in row_pieces)

    def decode(self, lattice: Lattice) -> str:
        """Decode the lowest-cost path. States are the last three symbols; paths are linked lists."""
        get_cost = self.costs.item
        get_symbol = self.symbols.item
        states = {0: (0.0, None)}
        for candidates in lattice:
            next_states = {}
            for letter, channel_cost in candidates:
                symbol = get_symbol(ord(letter)) if letter else None
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    if letter:
                        ngram = context << _SYMBOL_BITS | symbol
                        cost = cost + get_cost(ngram)
                        context = symbol and ngram % _NUM_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (path, letter)
            states = next_states

        best_state = min(
            states, key=lambda state: states[state][0] + get_cost(state << _SYMBOL_BITS)
        )
        path, letters = states[best_state][1], []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def _restored_pieces(self, chunk: Chunk) -> Iterator[tuple[int, str]]:
        starts, ends = self._ambiguous_stretches(chunk)
        segment_offsets = starts.searchsorted(chunk.bounds).tolist()
        bounds = chunk.bounds.tolist()
        segments = list(zip(starts.tolist(), ends.tolist()))
        for i, row in enumerate(chunk.rows.tolist()):
            parts, pos = [], bounds[i]
            for start, end in segments[segment_offsets[i] : segment_offsets[i + 1]]:
                parts += chunk.text[pos:start], self._decode_once(chunk.text[start:end])
                pos = end
            yield row, "".join(parts) + chunk.text[pos : bounds[i + 1] - 1]

    def _decode_once(self, segment: str) -> str:
        if (decoded := self._decoded.get(segment)) is None:
            decoded = self.decode(build_lattice(segment))
            if len(self._decoded) >= _MAX_CACHED_SEGMENTS:
                self._decoded.clear()
            if len(segment) <= _MAX_CACHED_SEGMENT_CHARS:
                self._decoded[segment] = decoded
        return decoded

    def _ambiguous_stretches(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Locate spaced-out letters and words with a lookalike, separator or redundant repeat."""
        is_letter = chunk.kinds >= LOWER
        is_alnum = chunk.kinds >= DIGIT
        is_lookalike = _build_char_lookup("".join(CHAR_SUBSTITUTIONS)).take(chunk.codes)
        is_separator = _build_char_lookup(SEPARATORS).take(chunk.codes)
        is_space = chunk.kinds == SPACE

        is_isolated = (
            (is_letter | is_lookalike) & ~np.roll(is_alnum, 1) & ~np.roll(is_alnum, -1)
        )
        is_gap = _find_spaced_letter_gaps(is_isolated, is_separator)
        is_ambiguous = is_gap | is_lookalike & (
            np.roll(is_letter, 1) | np.roll(is_letter, -1)
        )
        is_ambiguous |= (
            is_separator & ~is_space & np.roll(is_letter, 1) & np.roll(is_letter, -1)
        )
        is_ambiguous[self._needless_repeats(chunk, is_letter)] = True

        starts, ends = find_runs(~is_space | is_gap)
        segment_indices = np.unique(
            starts.searchsorted(np.flatnonzero(is_ambiguous), side="right") - 1
        )
        return starts[segment_indices], ends[segment_indices]

    def _needless_repeats(self, chunk: Chunk, is_letter: np.ndarray) -> np.ndarray:
        """Locate repeated letters: the third onward, or a second that the model prefers to drop."""
        codes = lower_codes().take(chunk.codes)
        is_repeat = is_letter & (codes == np.roll(codes, 1))
        positions = np.flatnonzero(is_repeat)
        offsets = np.arange(1 - NGRAM_ORDER, NGRAM_ORDER)
        with_repeat = self.symbols.take(
            chunk.codes.take(positions[:, None] + offsets, mode="wrap")
        )
        without_repeat = with_repeat[:, offsets != 0]
        keep_cost, drop_cost = (
            self.costs[encode_ngrams(symbols)[:, NGRAM_ORDER - 1 :]].sum(axis=1)
            for symbols in (with_repeat, without_repeat)
        )
        return positions[
            is_repeat[positions - 1] | (keep_cost - drop_cost > DOUBLE_LETTER_COST)
        ]


def build_lattice(segment: str) -> Lattice:
    """List each character's candidates and channel costs. An empty candidate is a deletion."""
    letter_positions = [
        pos for pos, character in enumerate(segment) if character.isalpha()
    ] or [0]
    wide_gap_positions = set(_find_recurring_wide_gaps(segment))
    lattice: Lattice = []
    for _, group in groupby(segment, key=str.lower):
        run = list(group)
        for repeat_index, character in enumerate(run):
            pos = len(lattice)
            is_in_word = (
                letter_positions[0] < pos < letter_positions[-1] or character.isdigit()
            )
            is_decorative = character == "*" and (not is_in_word or len(run) > 2)
            substitutions = (
                "" if is_decorative else CHAR_SUBSTITUTIONS.get(character, "")
            )
            candidates = dict.fromkeys(substitutions, SUBSTITUTION_COST)
            candidates[character] = (
                INNER_SYMBOL_COST if is_in_word and substitutions else 0.0
            )
            if pos in wide_gap_positions:
                candidates |= {
                    "": SEPARATOR_COST / MAX_GAP_CHARS,
                    character: SPACED_BREAK_COST,
                }
            elif repeat_index:
                candidates[""] = ELONGATION_COST if len(run) > 2 else DOUBLE_LETTER_COST
            elif (
                character in SEPARATORS and len(run) == 1 and 0 < pos < len(segment) - 1
            ):
                candidates[""] = SEPARATOR_COST
                # A gap between spaced-out letters is rarely a word boundary.
                if (
                    character
                    in segment[max(pos - 2, 0) : pos - 1] + segment[pos + 2 : pos + 3]
                ):
                    candidates[character] = SPACED_BREAK_COST
            lattice.append(list(candidates.items()))
    return lattice


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to model symbol."""
    codes = lower_codes()
    symbols = np.where(
        codes <= ord("z"), codes % _NUM_SYMBOLS, 27 + codes % (_NUM_SYMBOLS - 27)
    )
    return symbols.astype(np.uint8) * (character_kinds() >= LOWER)


def encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Bit-pack each symbol with its preceding context in the same word, along the last axis."""
    ngrams = symbols.astype(np.int32)
    for _ in range(NGRAM_ORDER - 1):
        contexts = ngrams[..., :-1] * (symbols[..., :-1] > 0)
        ngrams[..., 1:] = contexts << _SYMBOL_BITS | symbols[..., 1:]
    return ngrams


def count_ngrams(texts: Iterable[str]) -> np.ndarray:
    symbols = build_symbol_table()
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for chunk in iter_chunks(texts):
        np.add.at(counts, encode_ngrams(symbols.take(chunk.codes)), 1)
    return counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = count_ngrams(
        text for batch in batches for text in iter_decoded_texts(batch[0])
    )
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})


def _compute_smoothed_costs(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute negative log-probabilities, interpolating each order with the next lower one.

    Gaps between words have zero cost.
    """
    counts = ngram_counts.astype(np.float64)
    counts[0] = 0
    probabilities = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = (
            counts.reshape(-1, _NUM_SYMBOLS**order)
            .sum(axis=0)
            .reshape(-1, *probabilities.shape)
        )
        totals = order_counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        probabilities = (
            (order_counts + _BACKOFF_WEIGHT * probabilities) / totals
        ).reshape(-1, _NUM_SYMBOLS)
    costs = -np.log(probabilities.ravel()).astype(np.float32)
    costs[0] = 0
    return costs


def _find_spaced_letter_gaps(
    is_isolated: np.ndarray, separator: np.ndarray
) -> np.ndarray:
    """Return a mask of the separators between three or more evenly spaced, isolated letters."""
    is_gap = np.zeros_like(is_isolated)
    positions = np.flatnonzero(is_isolated)
    for width in range(1, MAX_GAP_CHARS + 1):
        positions = positions[separator.take(positions + width, mode="clip")]
        pair_starts = positions[is_isolated.take(positions + width + 1, mode="clip")]
        is_in_run = np.isin(pair_starts - width - 1, pair_starts) | np.isin(
            pair_starts + width + 1, pair_starts
        )
        is_gap[pair_starts[is_in_run, None] + np.arange(1, width + 1)] = True
    return is_gap


def _find_recurring_wide_gaps(segment: str) -> Iterator[int]:
    """Yield the positions within multi-character gaps that recur one letter earlier or later."""
    for gap in _WIDE_GAP_PATTERN.finditer(segment):
        start, end = gap.span()
        if segment.endswith(gap[0], 0, start - 1) or segment.startswith(
            gap[0], end + 1
        ):
            yield from range(start, end)


@cache
def _build_char_lookup(characters: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, bool)
    table[[ord(character) for character in characters]] = True
    return table
