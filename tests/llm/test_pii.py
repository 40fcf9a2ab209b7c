"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from panelrisk.frames import create_local_df
from panelrisk.llm import jobs
from panelrisk.llm.crf import likelihood_gradients, viterbi, windowed_viterbi
from panelrisk.llm.pii import find_base_spans, detect_pii, redact_pii
from panelrisk.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_lines
from panelrisk.llm.span_tagger import SpanTagger
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a@.-+ (_é٣",
    "b.c",
    "x@y.z",
    "1.2",
    "255",
    "256",
    "4111 1111",
    "+1 555",
    "0" * 7,
)


def reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == reference_spans(text)


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 5, 3])
    emissions = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=16)
    split_indices = lengths.cumsum()[:-1]

    scores = [
        path_scores(seq, transitions) for seq in np.split(emissions, split_indices)
    ]
    best_path = [
        state for seq_scores in scores for state in max(seq_scores, key=seq_scores.get)
    ]
    assert list(viterbi(emissions, transitions, lengths)) == best_path

    def compute_loss():
        scores = [
            path_scores(seq, transitions) for seq in np.split(emissions, split_indices)
        ]
        pairs = zip(scores, np.split(labels, split_indices))
        return sum(
            np.logaddexp.reduce([*seq_scores.values()]) - seq_scores[tuple(path)]
            for seq_scores, path in pairs
        )

    gradients = likelihood_gradients(emissions, transitions, lengths, labels)
    base_loss = compute_loss()
    for weights, gradient in zip((emissions, transitions), gradients):
        delta = 1e-7 * rng.normal(size=weights.shape)
        weights += delta
        assert np.isclose(
            compute_loss() - base_loss, (gradient * delta).sum(), rtol=1e-3, atol=0
        )
        weights -= delta


def test_windowed_viterbi_matches_full_viterbi():
    rng = np.random.default_rng(2)
    inputs = (
        rng.normal(size=(3_000, 4)),
        rng.normal(size=(4, 4)),
        np.array([7, 2_865, 128]),
    )
    assert np.array_equal(
        windowed_viterbi(*inputs, size=64, context=32), viterbi(*inputs)
    )


def test_tagger_precision_and_recall_on_unseen_lines(tagger):
    texts, spans = zip(*generate_synthetic_lines(500, seed=1))
    predicted = set(tagger.spans(texts))
    expected = {(n, s) for n, line_spans in enumerate(spans) for s in line_spans}
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_redacts_base_and_tagger_spans_and_handles_edge_cases(spark, tagger):
    filler = generate_text(Random(1), 80_000)
    cases = [
        (None, None),
        ("", ""),
        ("😀 write to ann.lee@mail.example.org.", "😀 write to [EMAIL]."),
        (
            "ask Dr. Maria Keller at 12 Willow Street today",
            "ask Dr. [NAME] at [ADDRESS] today",
        ),
        (
            "call (202) 555-0143 or quote 078-05-1120",
            "call [PHONE] or quote [NATIONAL_ID]",
        ),
        (
            "a wrong check digit in 4111111111111112 here",
            "a wrong check digit in [CARD] here",
        ),
        (f"{filler} from 10.0.0.1", f"{filler} from [IP]"),
        ("7" * 300_000 + " @", "7" * 300_000 + " @"),
    ]
    clean_texts = (
        "Licensed under the Apache License, Version 2.0.",
        "Home " * 80,
        "On 2021-03-04 I ran",
    )
    cases += [(text, text) for text in clean_texts]
    docs = make_documents_df(
        spark, [(n or None, text) for n, (text, _) in enumerate(cases)] * 2
    )
    redacted_df = redact_pii(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected = [(n or None, text) for n, (_, text) in enumerate(cases)] * 2
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)

    spans = {row.doc_id: row.pii_spans for row in detect_pii(docs, tagger).collect()}
    assert spans[None] == [] and spans[2] == [("email", 11, 35, True)]
    assert spans[5] == [("card", 23, 39, False)]


def test_redacts_spans_longer_than_any_training_span(spark, tagger):
    cases = [
        (f"cards {'4111 1111 1111 1112 ' * 5}end", "cards [CARD] end"),
        ("from 2001:db8:85a3:1f2e:3c4d:8a2e:370a:7334:8080 on", "from [IP] on"),
        (
            "write ann [at] mail [dot] example [dot] co [dot] org now",
            "write [EMAIL] now",
        ),
        ("call 202-555-0143-202-555-0144-202-555-0145 now", "call [PHONE] now"),
    ]
    texts, expected = zip(*cases)
    redacted_df = redact_pii(make_documents_df(spark, enumerate(texts)), tagger)
    assert_same_rows(redacted_df.select("doc_id", "text"), list(enumerate(expected)))


def test_custom_training_data_and_empty_tables(spark):
    rows = [(f"see badge B-{n} now", [("badge", 10, 16)]) for n in range(1000, 1040)]
    rows += [(None, None), ("", []), ("plain words", [None, (None, 0, 2)])]
    labelled_df = create_local_df(spark, rows, LABELLED_SCHEMA)
    docs = make_documents_df(
        spark, [(1, "see badge B-7777 now a@b.c"), (2, None)]
    ).filter("doc_id = 1")
    redacted_df = redact_pii(docs, SpanTagger.fit(labelled_df))
    assert redacted_df.first().text.startswith("see badge [BADGE] now")

    untrained = SpanTagger.fit(labelled_df.limit(0))
    assert redact_pii(docs, untrained).first().text == "see badge B-7777 now [EMAIL]"
    assert not detect_pii(docs.limit(0), untrained).collect()
    assert not list(untrained.spans(["", " "]))


def test_job_report_matches_reference_regexes(spark, sample_dir):
    texts = dict(
        jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    report = jobs.personal_data_report(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
