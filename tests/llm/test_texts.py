from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.texts import (
    MAX_SEGMENT_CHARS,
    SPACE,
    Vocabulary,
    iter_chunks,
    split_passages,
    find_runs,
)
from panelrisk.llm.training import (
    CHARS_PER_EXAMPLE,
    collect_in_order,
    sample_labelled_docs,
    sample_texts,
)
from tests.llm.made_up import make_documents_df, make_labels_df, generate_text


def test_chunks_cover_long_texts_within_size_limit():
    texts = [
        "",
        "x" * (2 * MAX_SEGMENT_CHARS + 5),
        generate_text(Random(1), 150_000),
        "a\nb",
        "",
    ]
    reconstructed = [""] * len(texts)
    for chunk in iter_chunks(texts):
        assert len(chunk.codes) <= 2 * MAX_SEGMENT_CHARS
        for row, offset, (start, end) in zip(
            chunk.rows, chunk.offsets, pairwise(chunk.bounds)
        ):
            assert offset == len(reconstructed[row])
            reconstructed[row] += chunk.text[start : end - 1]
    assert reconstructed == texts


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_words_and_passages_split_on_whitespace(texts):
    (chunk,) = iter_chunks(texts)
    starts, ends = find_runs(chunk.kinds != SPACE)
    assert [chunk.text[s:e] for s, e in zip(starts, ends)] == " ".join(texts).split()
    segment_ids, passage_ids = split_passages(chunk, starts, 2)
    assert (
        set(segment_ids) == set(range(len(texts)))
        and np.bincount(passage_ids).max(initial=0) <= 2
    )
    assert list(segment_ids[passage_ids]) == [
        row for row, text in enumerate(texts) for _ in text.split()
    ]


def test_hashes_ignore_case_and_position():
    (chunk,) = iter_chunks(["Über alles", "nicht über"])
    first, second, _, last = chunk.hashes(*find_runs(chunk.kinds != SPACE))
    assert first == last != second


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_vocabulary_assigns_ids_only_to_known_hashes(known_hashes, other_hashes):
    id_by_hash = {
        value: token_id for token_id, value in enumerate(sorted(known_hashes), 1)
    }
    query_hashes = [*known_hashes, *other_hashes]
    token_ids = Vocabulary(np.array(list(known_hashes), np.uint64)).numbers(
        np.array(query_hashes, np.uint64)
    )
    assert list(token_ids) == [id_by_hash.get(value, 0) for value in query_hashes]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, f"{n} " + "x" * 20_000) for n in range(300)] + [(0, None)] * 50
    )
    sample = collect_in_order(sample_texts(docs.select("text"), 40))
    assert sample == collect_in_order(
        sample_texts(docs.select("text").repartition(7), 40)
    )
    assert 0 < sum(len(row.text) for row in sample) <= 40 * CHARS_PER_EXAMPLE


def test_samples_only_documents_with_valid_labels(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    examples = sample_labelled_docs(docs, labels_df, 100).collect()
    assert sorted((row.text, row.label) for row in examples) == [("", 0), ("a", 1)]
