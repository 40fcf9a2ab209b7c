import math
import re
from collections import Counter
from functools import cache, reduce
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from panelrisk.frames import create_local_df
from panelrisk.llm import decontamination, jobs, skew
from panelrisk.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    compute_window_fingerprints,
)
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def bitwise_majority(hashes):
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes))
    )


@cache
def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    ngrams = (tokens[start : start + width] for start in range(len(tokens) - width + 1))
    return [
        reduce(lambda seed, token: xxh64_intdigest(token.encode(), seed), ngram, 42)
        for ngram in ngrams
    ]


def brute_force_window_matches(docs, items, radius):
    """Compare every document window to every item by SimHash and weighted Jaccard similarity."""
    widths = {
        text: min(len(shingles(text, 1)), 5) for _, text in items if shingles(text, 1)
    }
    distinct_items = {tuple(shingles(text, width)) for text, width in widths.items()}
    item_frequencies = Counter(
        shingle for item in distinct_items for shingle in set(item)
    )
    idf_weights = {
        s: int(1000 * math.log1p(len(distinct_items) / n) + 0.5)
        for s, n in item_frequencies.items()
    }
    max_weight = max(idf_weights.values())

    def sum_weights(counts):
        return sum(
            idf_weights.get(shingle, max_weight) * count
            for shingle, count in counts.items()
        )

    for doc_id, text in set(docs):
        for item_id, item_text in {item for item in items if item[1] in widths}:
            item_shingles, doc_shingles = (
                shingles(content, widths[item_text]) for content in (item_text, text)
            )
            matches = []
            for start in range(
                max(len(doc_shingles) - len(item_shingles) + 1, bool(doc_shingles))
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                a, b = Counter(window), Counter(item_shingles)
                if (similarity := sum_weights(a & b) / sum_weights(a | b)) >= 0.8:
                    distance = (
                        bitwise_majority(window) ^ bitwise_majority(item_shingles)
                    ).bit_count()
                    matches.append((-similarity, start, distance))
            if matches_within_radius := [
                match for match in matches if match[2] <= radius
            ]:
                neg_similarity, start, distance = min(matches_within_radius)
                yield doc_id, item_id, start, len(
                    shingles(item_text, 1)
                ), distance, -neg_similarity


@pytest.fixture(scope="module")
def planted():
    rng = Random(4)
    template = words(rng, 9)
    passages = [words(rng, n) for n in (5, 6, 17, 40, 60, 140)]
    passages += [template + words(rng, 30) for _ in range(3)]
    passages += [["la", "di"] * 9, ["one", "two"]]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [(20, None), (21, " ... "), (None, items[2][1].upper()), items[3]]

    texts = [None, "", "one", generate_text(rng, 300), " ".join(template)]
    for passage in passages:
        with_substitution = [*passage[:-2], "other", passage[-1]]
        with_insertion = [
            *passage[: len(passage) // 2],
            "other",
            *passage[len(passage) // 2 :],
        ]
        texts += [
            " ".join(passage),
            " ".join(passage[1:]),
            ",\n".join(passage).upper() + "!",
        ]
        for variant in (passage, with_substitution, with_insertion):
            prefix, suffix = (words(rng, rng.randint(0, 90)) for _ in range(2))
            texts += [" ".join(prefix + variant + suffix), " ".join(prefix + variant)]
    docs = list(enumerate(texts))
    return [*docs, docs[30], (None, texts[30])], items


@pytest.mark.parametrize(
    ("radius", "broadcast_bytes", "anchors"), [(17, 2**25, 10**6), (6, 0, 40)]
)
def test_benchmark_matches_agree_with_brute_force(
    spark, monkeypatch, planted, radius, broadcast_bytes, anchors
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "ANCHORS_PER_PASS", anchors)
    docs, items = planted
    expected = list(brute_force_window_matches(docs, items, radius))
    assert sum(row[-1] < 1 for row in expected) > 10
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), radius=radius
    )
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_finds_templated_matches_beyond_default_hamming_radius(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(7)
    templates = [generate_text(rng, 24) for _ in range(2)]
    questions = [generate_text(rng, 50 if n < 20 else 90) for n in range(40)]
    items = [
        (n, f"{templates[n % 2]} {question}") for n, question in enumerate(questions)
    ]
    docs = list(enumerate(questions[:20]))
    docs += [(n, f"{templates[1 - n % 2]} {questions[n]}") for n in range(20, 40)]
    for n in range(40, 50):
        item_words = words(rng, 124)
        items.append((n, " ".join(item_words)))
        docs.append((n, " ".join(item_words[:-13] + [f"again{n}"] * 13)))

    expected = list(brute_force_window_matches(docs, items, radius=64))
    assert len(expected) == len(docs) and any(
        row[4] > decontamination.HAMMING_RADIUS for row in expected
    )
    assert_same_rows(
        find_benchmark_matches(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        ),
        expected,
    )


def test_reuses_fingerprints_for_duplicates_and_avoids_python_udfs(
    spark, monkeypatch, plans
):
    rng = Random(6)
    item_text = generate_text(rng, 30)
    contaminated_text = f"{generate_text(rng, 40)} {item_text} {generate_text(rng, 40)}"
    span_counts = []
    original_windows = decontamination._windows

    def windows_spy(spans_df):
        span_counts.append(spans_df.count())
        return original_windows(spans_df)

    monkeypatch.setattr(decontamination, "_windows", windows_spy)
    duplicates_df = spark.range(5_000).select(
        col("id").alias("doc_id"), lit(contaminated_text).alias("text")
    )
    items_df = spark.range(1).select(
        col("id").alias("item_id"), lit(item_text).alias("text")
    )
    matches = find_benchmark_matches(duplicates_df, items_df).collect()
    assert sorted(matches) == [(n, 0, 40, 30, 0, 1.0) for n in range(5_000)]
    assert 0 < sum(span_counts) <= 3
    assert plans and not any(re.search("Python|Pandas|InArrow", plan) for plan in plans)


@pytest.mark.parametrize("size", [1, 2, 126, 127, 128, 300])
def test_sliding_window_fingerprints_match_bitwise_majority(spark, size):
    rng = Random(size)
    hashes = (
        [-1] * size + [rng.getrandbits(64) - 2**63 for _ in range(size)] + [0] * size
    )
    hashes_df = create_local_df(spark, [(hashes,)], "hashes array<long>")
    (actual,) = hashes_df.select(
        compute_window_fingerprints(col("hashes"), lit(size), size)
    ).first()
    unsigned_hashes = [value % 2**64 for value in hashes]
    expected = [
        bitwise_majority(unsigned_hashes[start : start + size])
        for start in range(2 * size + 1)
    ]
    assert [value % 2**64 for value in actual] == expected


def test_drops_only_contaminated_docs_including_matches_at_end_of_long_text(spark):
    rng = Random(5)
    item_text = generate_text(rng, 30)
    clean_text = generate_text(rng, 60)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, "yes " + clean_text),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (5, f"{generate_text(rng, 200_000)} {item_text}"),
            (None, item_text),
        ],
    )
    result_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, item_text), (2, "Yes")])
    )
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d e")])
    items_df = make_benchmark_df(spark, [(1, "a b c d e")])
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1
    assert drop_contaminated(docs_df.limit(0), items_df).count() == 0


def test_job_finds_all_verbatim_matches(spark, sample_dir):
    docs, items = (
        jobs.read(spark, sample_dir, t).collect() for t in ("documents", "benchmark")
    )
    verbatim_matches = {
        (d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text
    }
    actual = {
        (row.doc_id, row.item_id)
        for row in jobs.benchmark_leaks(spark, sample_dir).collect()
    }
    assert (
        verbatim_matches
        and verbatim_matches <= actual
        and len(actual) <= 1.2 * len(verbatim_matches)
    )
