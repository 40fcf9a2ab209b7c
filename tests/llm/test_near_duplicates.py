import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from panelrisk.frames import create_local_df
from panelrisk.llm import jobs, skew
from panelrisk.llm.bk_tree import BKForest
from panelrisk.llm.components import connected_components
from panelrisk.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows, largest_task_share

ALL_BITS = 2**64 - 1


def simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, radius=2):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) & ALL_BITS).bit_count() <= radius
    ]


def generate_clustered_fingerprints(rng, count, bit_positions):
    """Generate clustered fingerprints by flipping a few bits of earlier ones."""
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        parent, flipped_bits = rng.choice(fingerprints), rng.sample(
            bit_positions, rng.randint(1, 4)
        )
        fingerprints.append(parent ^ sum(1 << bit for bit in flipped_bits))
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = np.array(
        generate_clustered_fingerprints(Random(radius), 400, range(64))
    )
    forest = BKForest.build(fingerprints % 3, fingerprints)
    batches = forest.search(forest.buckets, forest.fingerprints, radius)
    actual = sorted(
        pair for batch in batches for pair in zip(*batch) if pair[0] < pair[1]
    )
    pairs_within_radius = find_near_duplicate_pairs(
        dict(enumerate(forest.fingerprints.tolist())), radius
    )
    assert actual == [
        (a, b) for a, b in pairs_within_radius if forest.buckets[a] == forest.buckets[b]
    ]


@pytest.mark.parametrize(("shard_size", "broadcast_bytes"), [(2**14, 2**20), (40, 0)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, shard_size, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_clustered_fingerprints(
        Random(3), 900, [*range(0, 64, 3), 1, 2]
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints * 2), "fingerprint long")
    edges = build_fingerprint_edges(fingerprints_df, shard_size=shard_size).collect()
    expected = least_reachable(
        fingerprints, find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)))
    )
    assert least_reachable(fingerprints, edges) == expected
    assert 5 < len(set(expected.values())) < len(fingerprints) / 2


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(300, 600)),
        (7, 7),
        (950, 951),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_skewed_key_is_distributed_across_tasks(spark, many_slices):
    skewed_df = spark.range(6_000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
    group_min_df = skew.with_group_min(skewed_df, "key", "id", "least")
    joined_df = skew.salted_join(
        skewed_df, spark.sql("SELECT -1L AS key, 1 AS least"), ["key"], "left"
    )
    for result_df in (group_min_df, joined_df):
        assert (
            result_df.filter("least = 1").count() == 4_500
            and largest_task_share(result_df) < 0.3
        )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = Random(2)
    long_text = generate_text(rng, 300_000)
    short_text = generate_text(rng, 50)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "oNE")]
    rows += [(6, "É two"), (7, "é\u00a0two")]
    rows += [
        (8, long_text),
        (9, long_text + " end"),
        (10, short_text),
        (10, short_text),
        (None, short_text),
    ]
    rows += [
        (None, "no id at all"),
        (None, "no id at all"),
        (4, "same id and other words"),
    ]
    docs_df = make_documents_df(spark, rows)

    groups = find_near_duplicate_groups(docs_df).collect()
    expected_component_ids = [1, 1, 1, 4, 4, 6, 7, 8, 8, 10, 10, 10, None, None, 4]
    assert_same_rows(
        [(row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in groups],
        [
            (doc_id, simhash(text), component_id)
            for (doc_id, text), component_id in zip(rows, expected_component_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in (0, 3, 5, 6, 7, 9, 12, 14)],
    )


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(make_documents_df(spark, [])).collect()


def test_job_matches_brute_force(spark, sample_dir):
    assert spark.range(1).select(xxhash64(lit("é b"))).first()[0] & ALL_BITS == simhash(
        "é B"
    )
    docs = jobs.read(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: simhash(row.text) for row in docs}
    component_ids = least_reachable(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(component_ids.values())) < len(docs)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_dir), expected)
