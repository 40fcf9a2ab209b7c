"""Detect and redact personally identifiable information (PII).

Four strict regexes produce base spans, which are always kept. A ``SpanTagger`` adds what they miss,
such as names, addresses, national phone formats and card numbers with an invalid check digit.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from panelrisk.llm.span_tagger import Span, SpanTagger
from panelrisk.llm.tasks import iter_decoded_texts, make_text_udf

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
    )
)


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _passes_luhn(match: str) -> bool:
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# Maps each PII kind to (prefilter characters, regex, validator). The text must contain at least one
# prefilter character, and a match counts only if its capture group matched. Optional groups let the
# regex consume a non-matching run in one pass; retrying from each character would be quadratic.
BASE_DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": ("0123456789", re.compile(r"([0-9]+)(?:[ -][0-9]+)*"), _passes_luhn),
    "phone": (
        "+",
        re.compile(r"\+[0-9]([ ().0-9-]+)[0-9]"),
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``pii_spans``, an array of (``kind``, ``start``, ``end``, ``is_base``) structs.

    Offsets are in code points and ``end`` is exclusive. Spans may overlap and are sorted by start,
    then by kind in ``BASE_DETECTORS`` order. Tagger spans contained in a base span are dropped.

    Null and empty texts have no spans, and long texts are not truncated. All rows are preserved,
    including duplicates. An existing ``pii_spans`` column is overwritten; all other columns pass
    through unchanged, including nulls.
    """
    spans_udf = make_text_udf(
        docs.sparkSession, partial(_detect_spans_batch, tagger=tagger), SPANS_TYPE
    )
    return docs.withColumn("pii_spans", spans_udf("text"))


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span ``detect_pii`` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, using the first span's kind. Texts without
    spans, including nulls, are unchanged. All rows and all other columns are preserved.
    """
    redact_udf = make_text_udf(
        docs.sparkSession, partial(_redact_batch, tagger=tagger), "string"
    )
    return docs.withColumn("text", coalesce(redact_udf("text"), "text"))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches that pass validation for each PII kind."""
    for kind, (prefilter_chars, pattern, is_valid) in BASE_DETECTORS.items():
        if any(char in text for char in prefilter_chars):
            for match in pattern.finditer(text):
                if match.lastindex and is_valid(match[0]):
                    yield Span(kind, *match.span())


def _find_all_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[list[tuple[Span, bool]]]:
    spans_by_row = [
        [(span, True) for span in find_base_spans(text)]
        for text in iter_decoded_texts(texts)
    ]
    for row, span in tagger.spans(iter_decoded_texts(texts)):
        spans_by_row[row].append((span, False))
    kinds = [*BASE_DETECTORS, *tagger.kinds]

    def sort_key(entry: tuple[Span, bool]) -> tuple:
        span, _ = entry
        return span.start, kinds.index(span.kind), span.end

    return [
        sorted(_drop_contained_spans(spans), key=sort_key) for spans in spans_by_row
    ]


def _drop_contained_spans(
    spans: list[tuple[Span, bool]],
) -> Iterator[tuple[Span, bool]]:
    max_base_end = 0
    for span, is_base in sorted(
        spans, key=lambda entry: (entry[0].start, not entry[1])
    ):
        if is_base:
            max_base_end = max(max_base_end, span.end)
        if is_base or span.end > max_base_end:
            yield span, is_base


def _detect_spans_batch(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    rows = [
        [(*span, is_base) for span, is_base in spans]
        for spans in _find_all_spans(texts, tagger)
    ]
    return pa.array(rows, _ARROW_SPANS_TYPE)


def _redact_batch(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    """Redact a batch, returning null for unchanged texts to avoid sending most back to the JVM."""
    pairs = zip(iter_decoded_texts(texts), _find_all_spans(texts, tagger))
    return pa.array(
        [_redact_text(text, spans) if spans else None for text, spans in pairs],
        pa.string(),
    )


def _redact_text(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, offset = [], 0
    for span, _ in spans:
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
