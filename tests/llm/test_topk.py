from random import Random

import pytest

from panelrisk.frames import create_local_df
from panelrisk.llm.__main__ import main
from panelrisk.llm.jobs_sql import NEAREST_EMBEDDINGS
from panelrisk.llm.topk import exact_top_k, quantize
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>").repartition(3)
    )


def brute_force_top_k(queries, corpus, k):
    def filter_valid(rows):
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        candidates = [(n, v) for n, v in filter_valid(corpus) if n != query_id]
        scores = [(-sum(a * b for a, b in zip(query, v)), n) for n, v in candidates]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("lists", "block_bytes"), [(2, 2**20), (3, 2_000)])
def test_matches_brute_force_with_ties_and_edge_cases(spark, lists, block_bytes):
    rng = Random(lists)
    corpus = [(n, [rng.randint(-4, 4) for _ in range(7)]) for n in range(300)]
    corpus += [(n, [3] * 7) for n in range(300, 450)]
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (None, [9] * 7),
        (502, []),
        (503, [5]),
        (504, [1] * 9),
    ]
    corpus += [*edge_cases, corpus[0], (505, [-9] * 7)]
    queries = [*corpus[::40], *edge_cases, corpus[-1]]
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, corpus)
    result_df = exact_top_k(*input_dfs, k=5, lists=lists, block_bytes=block_bytes)
    assert_same_rows(result_df, brute_force_top_k(queries, corpus, 5))


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    corpus = [(n, [10, -10] if n % 2 else [-10, 10]) for n in range(1, 60)] + [
        (99, [1, 1])
    ]
    result_df = exact_top_k(
        make_vectors_df(spark, [(0, [1, 1])]), make_vectors_df(spark, corpus), k=1
    )
    assert_same_rows(result_df, [(0, 1, 99, 2)])


def test_exact_with_fewer_than_k_rows_and_scores_beyond_double_precision(spark):
    rows = [(0, [2**29 + 1, 1]), (1, [2**29 + 1, 0]), (2, [2**29 + 1, 1])]
    assert_same_rows(
        exact_top_k(*[make_vectors_df(spark, rows)] * 2),
        brute_force_top_k(rows, rows, 10),
    )


def test_empty_tables_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        not exact_top_k(empty_df, non_empty_df).collect()
        and not exact_top_k(non_empty_df, empty_df).collect()
    )


def test_quantize_floors_values_and_rejects_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [1.0, None], [float("nan")], [float("-inf")], None, []]
    df = create_local_df(spark, zip(rows), "embedding array<float>")
    quantized = [row[0] for row in df.select(quantize("embedding", 1024)).collect()]
    assert quantized == [[512, -1], None, None, None, None, []]


def test_cli_job_matches_sql(spark, sample_dir, tmp_path):
    main(["nearest_embeddings", sample_dir, f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert assert_matches_sql(result_df, sample_dir, NEAREST_EMBEDDINGS) > 0
