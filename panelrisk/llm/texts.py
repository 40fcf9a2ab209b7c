"""Encode texts as bounded-size NumPy arrays so models avoid per-character Python loops.

Short texts are packed together and long texts are split into segments. Split points depend only
on the text itself, so results are independent of batching and partitioning.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

MAX_SEGMENT_CHARS = 2**18

SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

_HASH_BASE = 0x9E3779B97F4A7C15


class TextSegment(NamedTuple):
    """A segment of the text in input row ``row``, starting at code point ``offset``."""

    row: int
    offset: int
    text: str


class Chunk:
    """Concatenated text segments, each terminated by a newline."""

    def __init__(self, segments: list[TextSegment]):
        self.text = "".join(f"{segment.text}\n" for segment in segments)
        self.rows = np.array([segment.row for segment in segments])
        self.offsets = np.array([segment.offset for segment in segments])
        self.bounds = np.cumsum([0, *(len(segment.text) + 1 for segment in segments)])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """Each character's class, ``SPACE`` to ``UPPER``. Caseless letters count as ``LOWER``."""
        return character_kinds().take(self.codes)

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment index for each position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self.rows)), np.diff(positions.searchsorted(self.bounds))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a case-insensitive 64-bit hash of each substring."""
        prefix_sums = self._hash_sums
        return mix_hash_bits(
            (prefix_sums.take(ends) - prefix_sums.take(starts))
            * _hash_base_powers(-1).take(starts)
        )

    @cached_property
    def _hash_sums(self) -> np.ndarray:
        terms = _hash_base_powers(1)[: len(self.codes)] * lower_codes().take(self.codes)
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        terms.cumsum(out=prefix_sums[1:])
        return prefix_sums


def iter_chunks(texts: Iterable[str]) -> Iterator[Chunk]:
    """Yield all texts in full and in order, in chunks of at most ``2 * MAX_SEGMENT_CHARS``."""
    pending, num_chars = [], 0
    for row_idx, text in enumerate(texts):
        for segment in _split_segments(row_idx, text):
            pending.append(segment)
            num_chars += len(segment.text) + 1
            if num_chars >= MAX_SEGMENT_CHARS:
                yield Chunk(pending)
                pending, num_chars = [], 0
    if pending:
        yield Chunk(pending)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def split_passages(
    chunk: Chunk, word_starts: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment evenly into the fewest passages of at most ``max_words`` words.

    Returns the segment index of each passage and the passage index of each word. Every segment
    gets at least one passage.
    """
    first_word = word_starts.searchsorted(chunk.bounds)
    segment_ids = chunk.piece_at(word_starts)
    word_counts = np.diff(first_word)
    passage_counts = np.maximum(-(-word_counts // max_words), 1)
    local_passage_ids = (
        (np.arange(len(word_starts)) - first_word[segment_ids])
        * passage_counts[segment_ids]
        // word_counts[segment_ids]
    )
    return (
        np.repeat(np.arange(len(passage_counts)), passage_counts),
        (passage_counts.cumsum() - passage_counts)[segment_ids] + local_passage_ids,
    )


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


class Vocabulary:
    """Maps known hashes to 1-based IDs in ascending order, and out-of-vocabulary hashes to 0."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        # Index by leading bits for O(1) lookups. Collisions (-1) fall back to binary search.
        self._shift = 64 - (16 * len(self)).bit_length()
        slots = self._slots(self.hashes)
        self._guesses = np.zeros(2 ** (64 - self._shift), np.int32)
        self._guesses[slots] = np.arange(1, len(self))
        self._guesses[slots[1:][slots[1:] == slots[:-1]]] = -1
        self._by_number = np.append(np.uint64(0), self.hashes)

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        ids = self._guesses.take(self._slots(hashes)).astype(np.intp)
        collisions = np.flatnonzero(ids < 0)
        ids[collisions] = self.hashes.searchsorted(hashes[collisions], side="right")
        return ids * (self._by_number.take(ids) == hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.intp)


@cache
def character_kinds() -> np.ndarray:
    """Build a character class lookup table by code point. Combining marks count as letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    kinds[np.strings.isspace(characters)] = SPACE
    kinds[np.strings.isdecimal(characters)] = DIGIT
    kinds[np.strings.isalpha(characters)] = LOWER
    kinds[[code for code in range(0x300, 0x2100) if _is_combining_mark(code)]] = LOWER
    kinds[np.strings.isupper(characters)] = UPPER
    return kinds


@cache
def lower_codes() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase code point."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    upper_codes = np.flatnonzero(character_kinds() == UPPER)
    codes[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return codes


def _is_combining_mark(code: int) -> bool:
    return unicodedata.category(chr(code)).startswith("M")


@cache
def _hash_base_powers(sign: int) -> np.ndarray:
    """Compute successive powers of the hash base (its inverse if ``sign`` is -1) modulo 2 ** 64."""
    return np.full(
        2 * MAX_SEGMENT_CHARS + 1, pow(_HASH_BASE, sign, 2**64), np.uint64
    ).cumprod()


def _split_segments(row_idx: int, text: str) -> Iterator[TextSegment]:
    """Split long text, preferring newlines and then spaces. Empty text yields one empty segment."""
    start = 0
    while len(text) - start > MAX_SEGMENT_CHARS:
        limit = start + MAX_SEGMENT_CHARS
        end = (
            text.rfind("\n", start, limit) + 1
            or text.rfind(" ", start, limit) + 1
            or limit
        )
        yield TextSegment(row_idx, start, text[start:end])
        start = end
    yield TextSegment(row_idx, start, text[start:])
