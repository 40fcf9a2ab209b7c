"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

1. Fingerprint each text. Exact duplicates share a fingerprint, so only distinct values are kept.
2. Assign each fingerprint to one bucket per block of bits: fingerprints within Hamming distance
   ``radius`` match on at least one of ``radius + 1`` blocks. Split oversized buckets the same way
   on their remaining bits.
3. Partition the buckets into shards and build each shard's BK-trees once.
4. Join the trees to their shard's probe blocks, using a broadcast join or, above the broadcast
   limit, a shuffle join. Each task returns a spanning forest of its matches instead of all pairs.
5. Compute the connected components of the resulting edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from panelrisk.frames import union_by_name
from panelrisk.llm.bk_tree import BKForest
from panelrisk.llm.components import connected_components, build_spanning_stars
from panelrisk.llm.skew import broadcast_if_small, salted_join, with_group_min
from panelrisk.llm.tasks import make_text_udf, iter_utf8_texts
from panelrisk.session import ship_package
from panelrisk.storage import checkpoint, materialize

SHINGLE_SIZE = 3
HAMMING_RADIUS = 2
SHARD_SIZE = 2**14

_HASH_SEED = 42
_BYTES_PER_STEP = 2**20
_PROBES_PER_BLOCK = 2**12
_BYTES_PER_NODE = 20
_TREES_SCHEMA = (
    "shard long, buckets array<long>, fingerprints array<long>, parents array<int>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the minimum
    ``doc_id`` and ``root`` is the minimum fingerprint in each connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated, and duplicate rows are preserved. A row with a null ``doc_id`` is assigned to its
    group but never determines the ``component_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(simhashes, width=shingle_size), "long"
    )
    fingerprints = materialize(
        docs.select(
            "doc_id", _text_hash(docs), simhash_udf("text").alias("fingerprint")
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint"), radius, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_group_min(with_roots, "root", "doc_id", "component_id")
    return groups.select(*fingerprints.columns, "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_SIZE, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Exactly one row is kept even if several rows share that ID or all
    IDs in the group are null.
    """
    # Neither key column is ever null, so the window and the join share one shuffle of the text.
    id_hash = xxhash64("doc_id").alias("id_hash")
    join_keys = ["id_hash", "text_hash"]
    canonical_keys = (
        find_near_duplicate_groups(docs, shingle_size, radius)
        .filter("doc_id <=> component_id")
        .groupBy("root", id_hash)
        .agg(F.min("text_hash").alias("text_hash"))
    )
    # Spark also applies the rank limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(lit(0)))
    return (
        docs.select(id_hash, _text_hash(docs), struct("*").alias("row"))
        .withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .join(canonical_keys.hint("merge"), join_keys, "left_semi")
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same components as all pairs within ``radius``."""
    ship_package(fingerprints.sparkSession)
    members, num_nodes = _build_candidate_buckets(
        fingerprints.distinct(), radius, shard_size
    )
    shard = pmod("bucket", lit(max(1, math.ceil(num_nodes / shard_size))))
    trees = checkpoint(
        members.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_build_trees, _TREES_SCHEMA)
    )
    block_starts = (
        f"explode(sequence(0, size(parents) - 1, {_PROBES_PER_BLOCK})) AS first_probe"
    )
    num_tasks = max(1, math.ceil(num_nodes / _PROBES_PER_BLOCK))
    blocks = trees.selectExpr("shard", block_starts).repartition(
        min(
            num_tasks, int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
        "shard",
        "first_probe",
    )
    blocks_with_trees = blocks.join(
        broadcast_if_small(trees, num_nodes * _BYTES_PER_NODE), "shard"
    )
    return blocks_with_trees.mapInArrow(
        partial(_probe_trees, radius=radius), "a long, b long"
    )


def simhashes(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(votes, iter_utf8_texts(texts)):
        for hashes in _hash_shingles(text, width):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield XXH64 hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    On bytes, ``lower`` affects only A-Z and ``split`` recognizes only ASCII whitespace.
    """
    overlap, start, has_shingles = [], 0, False
    while start < len(text):
        end = text.find(b" ", start + _BYTES_PER_STEP) + 1 or len(text)
        words = overlap + text[start:end].lower().split()
        if len(words) >= width:
            has_shingles = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        overlap = words[max(len(words) - width + 1, 0) :]
        start = end
    if overlap and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(overlap), _HASH_SEED)], "<u8")


def _text_hash(docs: DataFrame) -> Column:
    return xxhash64(docs["text"]).alias("text_hash")


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return (``bucket``, ``fingerprint``) rows and their count.

    Every pair within ``radius`` shares at least one bucket. Each bucket holds between 2 and
    ``max(max_size, 2 ** radius)`` fingerprints: its members differ only in its ``free`` bits, and
    each split reduces the number of free bits.
    """
    max_size = max(max_size, 2**radius)
    to_split = fingerprints.selectExpr("fingerprint", "-1L AS free")
    bucket = expr("xxhash64(free, fingerprint & ~free)")
    masks, parts, num_nodes = {-1}, [], 0
    while masks:
        splits = {mask: _leave_one_block_out_masks(mask, radius + 1) for mask in masks}
        free_mask = explode(_build_mask_map(splits)[col("free")]).alias("free")
        members = to_split.select("fingerprint", free_mask)
        # After the first split, a fingerprint can reach the same sub-bucket from two parents.
        members = members.distinct() if parts else members
        members = checkpoint(members.withColumn("bucket", bucket))
        sizes = checkpoint(members.groupBy("bucket").count().filter("count > 1"))
        within_limit = col("count") <= max_size
        ((num_assigned, num_oversized),) = sizes.agg(
            F.sum(when(within_limit, col("count"))), count_if(~within_limit)
        ).collect()

        masks = (
            {m for submasks in splits.values() for m in submasks}
            if num_oversized
            else set()
        )
        if num_oversized:
            oversized = broadcast_if_small(
                sizes.filter(~within_limit).select("bucket"), 16 * num_oversized
            )
            to_split = members.join(oversized, "bucket", "left_semi")
            members = members.join(oversized, "bucket", "left_anti")
        parts.append(
            members.join(
                sizes.filter(within_limit).hint("merge"), "bucket", "left_semi"
            )
        )
        num_nodes += num_assigned or 0
    return union_by_name(parts).select("bucket", "fingerprint"), num_nodes


def _leave_one_block_out_masks(mask: int, num_blocks: int) -> list[int]:
    """Split a signed mask's set bits into blocks round-robin and clear each block in turn."""
    bit_values = [
        2**bit if bit < 63 else -(2**63) for bit in range(64) if mask >> bit & 1
    ]
    return [mask - sum(bit_values[block::num_blocks]) for block in range(num_blocks)]


def _build_mask_map(splits: dict[int, list[int]]) -> Column:
    entries = (
        f"{mask}L, array({', '.join(f'{submask}L' for submask in submasks)})"
        for mask, submasks in splits.items()
    )
    return expr(f"map({', '.join(entries)})")


def _build_trees(members: pa.Table) -> pa.Table:
    forest = BKForest.build(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    arrays = {name: pa.array([values]) for name, values in forest._asdict().items()}
    return pa.table({"shard": members["shard"].slice(0, 1), **arrays})


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offset in enumerate(batch["first_probe"].to_pylist()):
            forest = BKForest(
                *(batch[name][row].values.to_numpy() for name in BKForest._fields)
            )
            block = slice(offset, offset + _PROBES_PER_BLOCK)
            fingerprints = forest.fingerprints
            a = b = np.empty(0, np.intp)
            for probes, nodes in forest.search(
                forest.buckets[block], fingerprints[block], radius
            ):
                if (not_self := nodes != offset + probes).any():
                    a = np.append(a, offset + probes[not_self])
                    b = np.append(b, nodes[not_self])
                    a, b = build_spanning_stars(a, b, len(fingerprints))
            yield pa.record_batch({"a": fingerprints[a], "b": fingerprints[b]})
