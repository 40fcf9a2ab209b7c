"""Exact top-k inner-product search using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into ``lists`` slices. For each query, every slice produces a list of rows
ranked by partial score, and a row's total score is the sum across the lists.

1. Each task selects the top entries in its partition of each list as candidates. The k-th best
   candidate score is a lower bound on the true k-th best score.
2. The bounds are broadcast. A row that meets its query's bound must meet the uniform threshold,
   ``bound / lists``, in at least one list, so only entries at or above that threshold are needed.
3. The remaining partial scores of those rows are added, and rows below the bound are pruned.

Each task holds all lists for its own rows, so it computes total scores without a shuffle and emits
at most k rows per query. Queries are broadcast in bounded blocks; the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    row_number,
    transform,
    when,
)

from panelrisk import storage
from panelrisk.functions.columns import ColumnOrName
from panelrisk.operators.ordering import add_row_index
from panelrisk.schemas import INT, LONG, build_schema
from panelrisk.session import ship_package

QUERY_BLOCK_BYTES = 32 * 2**20

_NO_SCORE = -np.iinfo(np.int64).max
_ROWS_PER_TILE = 4096
_QUERIES_PER_TILE = 256
_HITS_SCHEMA = "query_no long, query_id long, vec_id long, score long"
_RESULT_SCHEMA = build_schema(query_id=LONG, rank=INT, vec_id=LONG, score=LONG)


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


class Hits(NamedTuple):
    """Scored query-vector pairs. ``query_no`` is the query's index within its block."""

    query_no: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class SearchPhase(NamedTuple):
    """Parameters for one search pass over a query block. ``bounds`` is None in the first pass."""

    queries: Vectors
    k: int
    lists: int
    skip_own_id: bool
    bounds: np.ndarray | None = None


def quantize(embedding: ColumnOrName, scale: int) -> Column:
    """Quantize components as ``floor(scale * x)``. Returns null if any is null, NaN or infinite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    lists: int = 2,
    exclude_self: bool = True,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top k rows as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; extra columns are ignored. Ties are
    broken by ascending ``vec_id``, and a query with fewer than k candidates returns all of them.
    Rows with a null ID, vector or component are dropped. Short and empty vectors are zero-padded.
    Rows are not deduplicated, and empty input returns an empty result. If a score could overflow
    64 bits, an error is raised to avoid an incorrect ranking.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    # Every task emits hits for every query, so use only enough tasks to saturate the cluster.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    corpus = _filter_valid_vectors(corpus).coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    queries = add_row_index(_filter_valid_vectors(queries))
    ((num_queries, max_length),) = queries.selectExpr(
        "count(*)", "max(size(vector))"
    ).collect()
    dimensions = max(max_length or 0, lists)
    block_rows = max(1, block_bytes // (8 * (dimensions + 3 * k)))
    block_no = expr(f"row_index div {block_rows}")
    queries = storage.materialize(queries.withColumn("block_no", block_no), "block_no")

    output_path = f"{storage.create_temp_folder(spark)}/neighbours"
    for block_idx in range(max(1, math.ceil(num_queries / block_rows))):
        query_block = (
            queries.filter(col("block_no") == block_idx)
            .select("vec_id", "vector")
            .toArrow()
        )
        candidate_phase = SearchPhase(
            _to_vectors(query_block, dimensions), k, lists, exclude_self
        )
        with _run_search_phase(corpus, candidate_phase) as candidates_df:
            kth_hits = candidates_df.filter(col("rank") == k).toArrow()
        bounds = np.full(query_block.num_rows, _NO_SCORE)
        bounds[kth_hits["query_no"].to_numpy()] = kth_hits["score"].to_numpy()
        with _run_search_phase(
            corpus, candidate_phase._replace(bounds=bounds)
        ) as top_k_df:
            top_k_df.select(*_RESULT_SCHEMA.names).write.parquet(
                output_path, mode="append"
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    # Exploding blocks predicate pushdown, which would compute a derived vector a second time.
    exploded_df = typed_df.selectExpr("vec_id", "explode(array(vector)) AS vector")
    return exploded_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


@contextmanager
def _run_search_phase(corpus: DataFrame, phase: SearchPhase) -> Iterator[DataFrame]:
    """Broadcast ``phase`` and yield its top k rows per query, valid only inside the context."""
    shared = corpus.sparkSession.sparkContext.broadcast(phase)
    hits_df = corpus.mapInArrow(partial(_scan_lists, shared=shared), _HITS_SCHEMA)
    rank_window = Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    try:
        yield hits_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= phase.k
        )
    finally:
        shared.destroy()


def _scan_lists(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    phase: SearchPhase = shared.value
    num_queries, dimensions = phase.queries.values.shape
    query_tiles = [
        slice(i, i + _QUERIES_PER_TILE)
        for i in range(0, num_queries, _QUERIES_PER_TILE)
    ]
    top_hits = [Hits(*np.empty((3, 0), np.int64)) for _ in query_tiles]
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_TILE):
            vectors = _to_vectors(batch.slice(start, _ROWS_PER_TILE), dimensions)
            for n, query_tile in enumerate(query_tiles):
                merged_hits = Hits(
                    *map(
                        np.append,
                        top_hits[n],
                        _score_tile_candidates(phase, query_tile, vectors),
                    )
                )
                top_hits[n] = _select_top_k(merged_hits, phase.k)
    for query_no, vec_id, score in top_hits:
        columns = [query_no, phase.queries.ids[query_no], vec_id, score]
        yield pa.record_batch(columns, ["query_no", "query_id", "vec_id", "score"])


def _score_tile_candidates(
    phase: SearchPhase, query_tile: slice, vectors: Vectors
) -> Hits:
    """Build a tile's partial score lists and compute exact scores for candidates from any list."""
    matrices = phase.queries.values[query_tile], vectors.values
    slices = zip(*(np.array_split(matrix, phase.lists, axis=1) for matrix in matrices))
    partial_scores = [
        _exact_inner_products(left, right, phase.lists) for left, right in slices
    ]
    is_excluded = (
        phase.queries.ids[query_tile, None] == vectors.ids
    ) & phase.skip_own_id
    is_candidate = np.zeros_like(is_excluded)
    for scores in partial_scores:
        scores[is_excluded] = _NO_SCORE
        if phase.bounds is None:
            top_indices = np.argpartition(
                scores, -min(phase.k, len(vectors.ids)), axis=1
            )[:, -phase.k :]
            np.put_along_axis(is_candidate, top_indices, True, axis=1)
        else:
            is_candidate |= scores >= -(-phase.bounds[query_tile, None] // phase.lists)

    query_idx, row_idx = np.nonzero(is_candidate & ~is_excluded)
    hits = Hits(
        query_idx + query_tile.start,
        vectors.ids[row_idx],
        sum(scores[query_idx, row_idx] for scores in partial_scores),
    )
    if phase.bounds is None:
        return hits
    return Hits(*(column[hits.score >= phase.bounds[hits.query_no]] for column in hits))


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, lists: int
) -> np.ndarray:
    """Compute integer inner products, using faster float64 arithmetic when it is exact."""
    max_abs_score = left.shape[1] * math.prod(
        max(int(a.max()), -int(a.min())) for a in (left, right)
    )
    if max_abs_score * lists >= 2**63:
        raise OverflowError("Inner products of these vectors may not fit in 64 bits.")
    if max_abs_score >= 2**53:
        return left @ right.T
    return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)


def _select_top_k(hits: Hits, k: int) -> Hits:
    order = np.lexsort((hits.vec_id, -hits.score, hits.query_no))
    query_no = hits.query_no[order]
    top_indices = order[np.arange(len(order)) - query_no.searchsorted(query_no) < k]
    return Hits(*(column[top_indices] for column in hits))


def _to_vectors(batch: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
    """Zero-pad or truncate vectors into a matrix with ``dimensions`` columns.

    Truncation is safe because extra components would only be multiplied by the queries' padding.
    """
    vectors = pa.chunked_array(batch["vector"]).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return Vectors(batch["vec_id"].to_numpy(), values[:, :dimensions])
