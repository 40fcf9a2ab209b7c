"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

A window is a sequence of a document's shingles with the same length as a benchmark item. It matches
the item if

1. the Hamming distance between their SimHash fingerprints is at most ``radius``, which multi-index
   hashing (Norouzi et al., 2012) detects with no false negatives, and
2. the exact weighted Jaccard similarity of their shingles is at least ``threshold``. Shingles are
   weighted by count times inverse frequency across items, which downweights shared templates.

Fingerprints are unweighted, so distance tracks similarity only when shingle weights are uniform. If
an item or a text span contains a template or a repeated shingle, the first check is skipped by
default: every window that covers enough of the item's weight proceeds to the second.

A window missing too much of an item's weight cannot pass the second check. Each item's
highest-weighted shingles therefore serve as anchors, and only spans around an anchor are
fingerprinted. For most of the corpus this avoids computing one fingerprint per word and item size,
without changing the results. A span shared by many documents is fingerprinted and verified once,
and its matches are mapped back to those documents with a join that duplicates cannot skew.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    ceil,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from panelrisk.frames import union_by_name
from panelrisk.llm.skew import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    broadcast_or_salted_join,
)
from panelrisk.storage import checkpoint, materialize

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8

# At similarity 0.8 with uniform weights, the Hamming distance is about 10, and at most 17 in over
# 99% of cases.
HAMMING_RADIUS = 17
INDEX_BLOCKS = 6

ANCHORS_PER_PASS = MAX_BROADCAST_BYTES // 16

_SPAN_COLUMNS = ["span", "width", "size"]
_CANDIDATE_COLUMNS = ["span", "offset", "item", "distance"]
_ROW_BYTES = 48


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int | None = None,
) -> DataFrame:
    """Return the best window for each matching pair of ``doc_id`` and ``item_id``.

    The window is described by ``start_word`` (zero-based), ``item_words``, ``distance`` and
    ``similarity``. Ties go to the earliest window. Words are runs of letters and digits, compared
    in lowercase.

    An explicit ``radius`` applies to every window. By default, ``HAMMING_RADIUS`` applies where
    shingle weights are uniform, and there is no distance limit elsewhere.

    An item shorter than a shingle must appear in full. A document shorter than an item is treated
    as one window. Null texts and texts without words never match, and long texts are not truncated.
    Duplicate rows are reported once, and items with identical words are each reported under their
    own id. A null id is treated like any other id. Other columns are ignored, and an empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    items_with_ids = materialize(_shingle_benchmark_items(benchmark, shingle_words))
    items = items_with_ids.drop("item_id").distinct()
    ((item_count, shingle_count),) = items_with_ids.selectExpr(
        "count(*)", "sum(size)"
    ).collect()
    item_bytes = item_count * _ROW_BYTES
    shingle_bytes = (shingle_count or 0) * _ROW_BYTES
    item_shingles = checkpoint(_compute_shingle_weights(items, shingle_bytes))

    anchors = _select_anchor_shingles(item_shingles, threshold)
    doc_spans = materialize(
        _find_anchored_spans(docs, checkpoint(anchors.drop("item").distinct()))
    )
    spans = _deduplicate_spans(doc_spans)
    windows = checkpoint(_windows(spans))
    item_fingerprints = _compute_item_fingerprints(items)
    candidates = _find_pairs_within_radius(
        windows,
        item_fingerprints,
        item_bytes,
        HAMMING_RADIUS if radius is None else radius,
    )
    if radius is None:
        pairs = _find_nonuniform_weight_pairs(
            spans, anchors, item_shingles, shingle_bytes
        )
        eligible_windows = _filter_windows_by_weight(
            pairs, windows, item_shingles, shingle_bytes, threshold
        )
        candidates = candidates.unionByName(
            _filter_pairs_beyond_radius(
                eligible_windows, item_fingerprints, item_bytes, HAMMING_RADIUS
            )
        )
    scored = _with_similarity(candidates, spans, item_shingles, shingle_bytes)
    best_windows = _select_best_windows(
        doc_spans, scored.filter(col("similarity") >= threshold)
    )

    item_lookup = items_with_ids.selectExpr(
        "item", "item_id", "size + width - 1 AS item_words"
    ).distinct()
    return broadcast_or_salted_join(
        best_windows, item_lookup, item_bytes, ["item"]
    ).select("doc_id", "item_id", "start_word", "item_words", "distance", "similarity")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_item_words: int = SHINGLE_SIZE,
    **settings,
) -> DataFrame:
    """Drop rows whose ``doc_id`` is matched by ``find_benchmark_matches``, preserving all columns.

    Items shorter than ``min_item_words`` are ignored, since they occur in clean text by chance.
    Uncontaminated duplicate rows are kept, as are null and empty texts. Rows with a null id are
    checked individually by their text.
    """
    join_key = struct(
        docs["doc_id"], when(docs["doc_id"].isNull(), xxhash64(docs["text"]))
    )
    join_key = join_key.cast(
        f"struct<id: {docs.select('doc_id').dtypes[0][1]}, text_hash: long>"
    )
    texts = docs.select(join_key.alias("doc_id"), "text")
    matches = find_benchmark_matches(texts, benchmark, **settings)
    contaminated_ids = checkpoint(
        matches.filter(col("item_words") >= min_item_words).select("doc_id")
    )
    ids_to_drop = broadcast_if_small(
        contaminated_ids, contaminated_ids.count() * _ROW_BYTES
    )
    return docs.join(ids_to_drop, join_key == ids_to_drop["doc_id"], "left_anti")


def compute_window_fingerprints(hashes: Column, size: Column, max_size: int) -> Column:
    """Compute the SimHash of every sliding window of ``size`` hashes using rolling counters.

    The 64 counters are bit-packed into a few longs. Each starts at an offset below a power of two,
    chosen so that the corresponding bit is set exactly when the count exceeds half of ``size``.
    """
    lane_bits = next(bits for bits in (8, 16, 32) if max_size < 2 ** (bits - 1))
    low_bit_mask = lit(sum(2**bit for bit in range(0, 64, lane_bits)))

    def extract_bits(value: Column, shift: Column) -> Column:
        return call_function("shiftrightunsigned", value, shift).bitwiseAND(
            low_bit_mask
        )

    def compute_fingerprint(counters: Column) -> Column:
        majority_bits = transform(
            counters,
            lambda c, j: call_function(
                "shiftleft", extract_bits(c, lit(lane_bits - 2)), j
            ),
        )
        return aggregate(
            majority_bits, lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
        )

    def append_fingerprint(state: Column) -> Column:
        return concat(state["prints"], array(compute_fingerprint(state["counters"])))

    def slide_window(state: Column, incoming: Column) -> Column:
        outgoing = hashes[F.size(state["prints"])]
        updated_counters = transform(
            state["counters"],
            lambda c, j: c - extract_bits(outgoing, j) + extract_bits(incoming, j),
        )
        return struct(
            updated_counters.alias("counters"),
            append_fingerprint(state).alias("prints"),
        )

    initial_counters = array_repeat(
        (2 ** (lane_bits - 2) - 1 - shiftright(size, 1)) * low_bit_mask, lane_bits
    )
    first_window_counters = aggregate(
        F.slice(hashes, 1, size),
        initial_counters,
        lambda counters, incoming: transform(
            counters, lambda c, j: c + extract_bits(incoming, j)
        ),
    )
    initial_state = struct(
        first_window_counters.alias("counters"),
        array().cast("array<long>").alias("prints"),
    )
    return aggregate(
        F.slice(hashes, size + 1, F.size(hashes)),
        initial_state,
        slide_window,
        append_fingerprint,
    )


def _tokenize_texts(texts: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and the tokenized ``words``. The explode stops later filters re-tokenizing."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return texts.select(key, explode(array(words)).alias("words"))


def _hash_shingles(words_col: str) -> Column:
    """Hash each shingle. Hashing an array is equivalent to hashing its elements as columns."""
    starts = f"sequence(1, size({words_col}) - width + 1)"
    return expr(f"transform({starts}, i -> xxhash64(slice({words_col}, i, width)))")


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Split items into ``size`` shingles of ``width`` words. ``item`` is a hash of all the words."""
    return (
        _tokenize_texts(benchmark, "item_id")
        .filter("size(words) > 0")
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .select(
            "item_id",
            xxhash64("words").alias("item"),
            "width",
            expr("size(words) - width + 1 AS size"),
            _hash_shingles("words").alias("hashes"),
        )
    )


def _compute_shingle_weights(items: DataFrame, shingle_bytes: int) -> DataFrame:
    """Compute ``count`` and IDF ``weight`` per item and shingle, as integers so sums are exact."""
    shingle_counts = (
        items.select("item", "width", "size", explode("hashes").alias("shingle"))
        .groupBy("item", "width", "size", "shingle")
        .count()
    )
    weight = F.round(1000 * log1p(items.count() / F.count("*"))).cast("long")
    weights = shingle_counts.groupBy("shingle").agg(weight.alias("weight"))
    return broadcast_or_salted_join(shingle_counts, weights, shingle_bytes, ["shingle"])


def _select_anchor_shingles(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Select each item's top-weighted shingles, totalling more weight than a match can omit."""
    weighted_count = col("count") * col("weight")
    item_window = Window.partitionBy("item")
    preceding_weight = (
        F.sum(weighted_count).over(item_window.orderBy(desc("weight"), "shingle"))
        - weighted_count
    )
    is_anchor = preceding_weight <= ceil(
        (1 - threshold) * F.sum(weighted_count).over(item_window)
    )
    flagged = item_shingles.select(
        "item", "shingle", "width", "size", is_anchor.alias("is_anchor")
    )
    return checkpoint(flagged.filter("is_anchor").drop("is_anchor"))


def _find_anchored_spans(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find each document's spans (``span_words``), covering every window with an anchor once.

    A span covers ``size`` windows starting at ``first``, a multiple of ``size``. Anchors are
    broadcast in bounded batches, with one pass over the documents each, to avoid shuffling text.
    """
    tokenized = _tokenize_texts(docs, "doc_id")
    span_dfs = []
    for width, count in anchors.groupBy("width").count().collect() or [(1, 1)]:
        num_batches = math.ceil(count / ANCHORS_PER_PASS)
        shingles = (
            tokenized.filter(F.size("words") >= width)
            .selectExpr("*", f"explode(sequence(0, size(words) - {width})) AS at")
            .withColumn(
                "shingle", xxhash64(*(expr(f"words[at + {i}]") for i in range(width)))
            )
        )
        for batch_id in range(num_batches):
            anchor_batch = anchors.filter(
                f"width = {width} AND pmod(shingle, {num_batches}) = {batch_id}"
            )
            span_dfs.append(
                _expand_hits_to_spans(shingles.join(broadcast(anchor_batch), "shingle"))
            )
    content_hash = expr(
        "unhex(md5(concat_ws(' ', string(width), string(size), span_words)))"
    )
    return union_by_name(span_dfs).distinct().withColumn("span", content_hash)


def _expand_hits_to_spans(hits: DataFrame) -> DataFrame:
    return (
        hits.selectExpr(
            "*", "explode(array(at - at % size, at - at % size - size)) AS first"
        )
        .filter("first = 0 OR first BETWEEN 1 AND size(words) - size - width + 1")
        .withColumn("span_words", expr("slice(words, first + 1, 2 * size + width - 2)"))
        .select("doc_id", "first", "width", "size", "span_words")
    )


def _deduplicate_spans(doc_spans: DataFrame) -> DataFrame:
    """Return shingle ``hashes`` per distinct span, repartitioned as each is costly to process."""
    num_partitions = int(
        doc_spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    spans = (
        doc_spans.select(*_SPAN_COLUMNS, "span_words")
        .distinct()
        .repartition(num_partitions, "span")
    )
    return checkpoint(
        spans.select(*_SPAN_COLUMNS, _hash_shingles("span_words").alias("hashes"))
    )


def _windows(spans: DataFrame) -> DataFrame:
    ((max_size,),) = spans.agg(F.max("size")).collect()
    fingerprints = compute_window_fingerprints(
        col("hashes"), least("size", F.size("hashes")), max_size or 1
    )
    return spans.select(
        *_SPAN_COLUMNS, posexplode(fingerprints).alias("offset", "fingerprint")
    )


def _compute_item_fingerprints(items: DataFrame) -> DataFrame:
    fingerprints = compute_window_fingerprints(col("hashes"), col("size"), 2**31 - 1)
    return items.select(
        "item", "width", "size", explode(fingerprints).alias("item_print")
    )


def _find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, item_bytes: int, radius: int
) -> DataFrame:
    """Find all window-item pairs of equal size with a Hamming distance of at most ``radius``.

    Such a pair has a block that differs in at most ``radius // INDEX_BLOCKS`` bits, so items are
    indexed under every value within that distance of each of their blocks. Only the first matching
    block emits the pair, which avoids duplicates.
    """
    block_radius = radius // INDEX_BLOCKS
    bits = [2**bit if bit < 63 else -(2**63) for bit in range(64)]
    blocks = [bits[block::INDEX_BLOCKS] for block in range(INDEX_BLOCKS)]
    masks = [f"{sum(block)}L" for block in blocks]
    variants = [
        f"struct({mask}, {sum(flipped_bits)}L)"
        for mask, block in zip(masks, blocks)
        for num_flips in range(block_radius + 1)
        for flipped_bits in combinations(block, num_flips)
    ]

    index = (
        items.selectExpr(
            "*", f"inline(array({', '.join(variants)})) AS (mask, flipped)"
        )
        .withColumn("block", expr("(item_print & mask) ^ flipped"))
        .drop("flipped")
    )
    probes = windows.selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
    probes = probes.withColumn("block", expr("fingerprint & mask"))

    xor_expr = "(fingerprint ^ item_print)"
    when_clauses = (
        f"WHEN bit_count({xor_expr} & {mask}) <= {block_radius} THEN {mask}"
        for mask in masks
    )
    return (
        broadcast_or_salted_join(
            probes,
            index,
            item_bytes * len(variants),
            ["width", "size", "mask", "block"],
        )
        .withColumn("distance", expr(f"bit_count({xor_expr})"))
        .filter(f"distance <= {radius} AND mask = CASE {' '.join(when_clauses)} END")
        .select(*_CANDIDATE_COLUMNS)
    )


def _find_nonuniform_weight_pairs(
    spans: DataFrame, anchors: DataFrame, item_shingles: DataFrame, shingle_bytes: int
) -> DataFrame:
    """Find span-item pairs sharing an anchor where either has a template or a repeated shingle."""
    ((max_weight,),) = item_shingles.agg(F.max("weight")).collect()
    is_downweighted = col("weight") < (max_weight or 1)
    template_shingles = (
        item_shingles.filter(is_downweighted).select("shingle").distinct()
    )
    nonuniform_items = (
        item_shingles.filter(is_downweighted | (col("count") > 1))
        .select("item")
        .distinct()
    )

    shingles = spans.selectExpr(*_SPAN_COLUMNS, "explode(hashes) AS shingle")
    spans_with_templates = broadcast_or_salted_join(
        shingles, template_shingles, shingle_bytes, ["shingle"]
    ).select("span")
    spans_with_repeats = spans.filter(
        "size(array_distinct(hashes)) < size(hashes)"
    ).select("span")
    nonuniform_spans = spans_with_templates.union(spans_with_repeats).distinct()

    anchor_hits = broadcast_or_salted_join(
        shingles, anchors, shingle_bytes, ["shingle", "width", "size"]
    )
    pairs = anchor_hits.select("span", "item").distinct()
    pairs_by_item = broadcast_or_salted_join(
        pairs, nonuniform_items, shingle_bytes, ["item"]
    )
    pairs_by_span = pairs.join(nonuniform_spans.hint("merge"), "span")
    return (
        pairs_by_item.unionByName(pairs_by_span)
        .distinct()
        .join(spans.hint("merge"), "span")
    )


def _filter_windows_by_weight(
    pairs: DataFrame,
    windows: DataFrame,
    item_shingles: DataFrame,
    shingle_bytes: int,
    threshold: float,
) -> DataFrame:
    """Keep windows covering at least ``threshold`` of the paired item's weight, as a match must."""
    span_shingles = pairs.selectExpr(
        "span", "item", "posexplode(hashes) AS (at, shingle)"
    )
    weights = item_shingles.select("item", "shingle", "weight")
    item_weights = item_shingles.groupBy("item").agg(
        expr("sum(count * weight) AS item_weight")
    )
    hits = (
        broadcast_or_salted_join(
            span_shingles, weights, shingle_bytes, ["item", "shingle"]
        )
        .groupBy("span", "item")
        .agg(expr("collect_list(struct(at, weight)) AS hits"))
    )
    hit_weight_expr = "if(hit.at >= offset AND hit.at < offset + size, hit.weight, 0)"
    covered_weight = expr(
        f"aggregate(hits, 0L, (total, hit) -> total + {hit_weight_expr})"
    )
    return (
        broadcast_or_salted_join(hits, item_weights, shingle_bytes, ["item"])
        .join(windows.hint("merge"), "span")
        .filter(covered_weight / col("item_weight") >= threshold)
        .select("span", "offset", "item", "fingerprint")
    )


def _filter_pairs_beyond_radius(
    pairs: DataFrame, items: DataFrame, item_bytes: int, radius: int
) -> DataFrame:
    """Keep the window-item pairs that ``_find_pairs_within_radius`` does not return."""
    return (
        broadcast_or_salted_join(
            pairs, items.select("item", "item_print"), item_bytes, ["item"]
        )
        .withColumn("distance", expr("bit_count(fingerprint ^ item_print)"))
        .filter(f"distance > {radius}")
        .select(*_CANDIDATE_COLUMNS)
    )


def _with_similarity(
    candidates: DataFrame,
    spans: DataFrame,
    item_shingles: DataFrame,
    shingle_bytes: int,
) -> DataFrame:
    """Add the weighted Jaccard ``similarity``. Shingles not in any item get the maximum weight."""
    ((max_weight,),) = item_shingles.agg(F.max("weight")).collect()
    weights = item_shingles.select("shingle", "weight").distinct()
    item_counts = item_shingles.selectExpr("item", "shingle", "count AS wanted")
    item_weights = item_shingles.groupBy("item").agg(
        expr("sum(count * weight) AS item_weight")
    )

    window_counts = (
        candidates.join(spans.hint("merge"), "span")
        .selectExpr(
            *_CANDIDATE_COLUMNS, "explode(slice(hashes, offset + 1, size)) AS shingle"
        )
        .groupBy(*_CANDIDATE_COLUMNS, "shingle")
        .count()
    )
    weighted_shingles = broadcast_or_salted_join(
        window_counts, weights, shingle_bytes, ["shingle"], "left"
    )
    overlaps = (
        broadcast_or_salted_join(
            weighted_shingles, item_counts, shingle_bytes, ["item", "shingle"], "left"
        )
        .fillna({"weight": max_weight or 1, "wanted": 0})
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            expr("sum(weight * least(count, wanted)) AS shared"),
            expr("sum(weight * count) AS window_weight"),
        )
    )
    return broadcast_or_salted_join(
        overlaps, item_weights, shingle_bytes, ["item"]
    ).selectExpr(
        *_CANDIDATE_COLUMNS,
        "shared / (item_weight + window_weight - shared) AS similarity",
    )


def _select_best_windows(doc_spans: DataFrame, matches: DataFrame) -> DataFrame:
    """Select the best window per document and item, pre-aggregating by span before the join."""
    best_window_agg = expr(
        "min(struct(-similarity AS negated, offset, distance)) AS best"
    )
    best_per_span = checkpoint(
        matches.groupBy("span", "item")
        .agg(best_window_agg)
        .select("span", "item", "best.*")
    )
    span_locations = doc_spans.select("doc_id", "first", "span")
    return (
        broadcast_or_salted_join(
            span_locations,
            best_per_span,
            2 * _ROW_BYTES * best_per_span.count(),
            ["span"],
        )
        .groupBy("doc_id", "item")
        .agg(
            expr("min(struct(negated, first + offset AS start_word, distance)) AS best")
        )
        .select("doc_id", "item", "best.*")
        .withColumn("similarity", -col("negated"))
    )
