"""Tree traversal for saved forests, used to score rows and extract leaf decision rules.

Each tree is packed into one array indexed by ``node_no``. A tree's size is bounded by its maximum
depth, not by the data volume, and each tree of a forest is stored as a separate row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from panelrisk.functions.columns import alias_columns
from panelrisk.operators.joins import Lookup, join_lookup
from panelrisk.operators.ordering import latest_rows
from panelrisk.operators.splits import TREE_KEY, node_row_count
from panelrisk.schemas import FEATURES
from panelrisk.session import ship_package
from panelrisk.storage import materialize

# Packed nodes take about 80 bytes each, so this caps the broadcast at about 160 MB.
MAX_BROADCAST_NODES = 2_000_000

# Joining a row to its whole forest copies about 200 bytes per node, which is cheaper than a shuffle
# if no tree exceeds the first limit. The second caps the total size of all forests at about 20 MB.
MAX_COPIED_TREE_NODES = 512
MAX_COPIED_NODES = 100_000

# MLlib's maximum tree depth. Deeper levels are traversed by a slower, interpreted loop.
UNROLLED_LEVELS = 30

# Approximate chunk size for vectorized tree traversal when scoring rows at many feature levels.
ROWS_PER_PORTION = 50_000
CHUNKS_PER_TASK = 10

_LEVEL_KEY = ("feature_index", "value")
_LEVEL_VOTES_SCHEMA = (
    "run_id long, feature_index int, value double, vote_sum double, votes long"
)


def get_latest_forest_runs(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the latest finished run with saved nodes for each ``cause_name``."""
    saved_runs = runs.filter(isnotnull("finished_at")).join(
        nodes.select("run_id").distinct(), "run_id"
    )
    candidates = saved_runs.select("cause_name", "run_id", "finished_at")
    return latest_rows(candidates, ["cause_name"], ["finished_at", "run_id"]).drop(
        "finished_at"
    )


def pack_trees(nodes: DataFrame) -> DataFrame:
    """Return one row per tree with its ``nodes`` array and its ``depth``.

    A node is a split only if it has a rule and both children. Any other node is a leaf.
    """
    is_split = (
        isnotnull("split_rule") & isnotnull("left_child") & isnotnull("right_child")
    )
    node = struct(
        "node_no",
        is_split.alias("splits"),
        "left_child",
        "right_child",
        "split_rule.feature_index",
        "split_rule.threshold",
        "split_rule.left_categories",
        node_row_count().alias("rows"),
        try_divide(col("label_counts")[1], node_row_count()).alias("vote"),
    )
    packed = nodes.groupBy(*TREE_KEY).agg(sort_array(collect_list(node)).alias("nodes"))
    return packed.withColumn("depth", _depth())


class TreeScorer:
    """Scores rows with the forests in a node table; ``score`` runs entirely in the JVM.

    Each row is joined to the trees of its forest and descends one level per projection. Votes are
    partially aggregated before the shuffle. The trees are broadcast if they are small enough.
    Otherwise a salted join replicates them per salt and distributes the rows evenly across salts.
    """

    def __init__(
        self,
        nodes: DataFrame,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
        pack: Callable[[DataFrame], DataFrame] = pack_trees,
    ):
        trees = materialize(pack(nodes))
        tree_size = size("nodes")
        node_count, max_tree_size, depth = trees.agg(
            F.sum(tree_size), F.max(tree_size), F.max("depth")
        ).first()
        can_broadcast = (node_count or 0) <= max_broadcast_nodes
        num_partitions = int(
            nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._packed = trees
        self._node_count = node_count or 0
        self._largest_tree = max_tree_size or 0
        self._depth = depth or 0
        self._salts = 1 if can_broadcast else num_partitions
        salted = trees.withColumn(
            "salt", explode(sequence(lit(0), lit(self._salts - 1)))
        )
        self._trees = salted.hint("broadcast" if can_broadcast else "merge")

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Average the votes by ``keep`` and ``run_id``; a unique key gives one score per row."""
        votes = self._walk(rows, keep).select(
            "row.*", _get_node(col("at"))["vote"].alias("vote")
        )
        return votes.groupBy(*keep, "run_id").agg(avg("vote").alias("score"))

    def score_levels(self, rows: DataFrame, levels: DataFrame) -> DataFrame:
        """Compute partial dependence: a run's mean ``score`` with ``feature_index`` set to ``value``.

        Equivalent to scoring a modified copy of every row for each of the distinct ``levels``, but
        a row traverses each tree only once. Trees are replicated to each chunk of their run's rows.
        """
        spark = rows.sparkSession
        depth = self._depth
        chunk_key = ["run_id", "portion"]
        ship_package(spark)
        num_chunks = ceil(count("*") / ROWS_PER_PORTION).alias("portions")
        chunk_counts = Lookup(rows.groupBy("run_id").agg(num_chunks))
        ((total_chunks,),) = chunk_counts.table.agg(F.sum("portions")).collect()
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(num_partitions, (total_chunks or 0) // CHUNKS_PER_TASK)

        chunked_rows = chunk_counts.join_to(rows, ["run_id"]).select(
            "run_id",
            pmod(xxhash64(*rows.columns), "portions").alias("portion"),
            *FEATURES,
        )
        levels_by_run = levels.groupBy("run_id").agg(
            collect_list(struct(*_LEVEL_KEY)).alias("levels")
        )
        runs = chunk_counts.join_to(levels_by_run, ["run_id"])
        replicated_trees = join_lookup(self._packed, runs, ["run_id"]).selectExpr(
            "run_id",
            "explode(sequence(0L, portions - 1)) AS portion",
            "nodes",
            "levels",
        )
        left, right = (
            df.repartition(num_tasks, *chunk_key).groupBy(*chunk_key)
            for df in (chunked_rows, replicated_trees)
        )
        votes = left.cogroup(right).applyInArrow(
            lambda chunk, trees: _aggregate_votes_by_level(chunk, trees, depth),
            _LEVEL_VOTES_SCHEMA,
        )
        score = try_divide(F.sum("vote_sum"), F.sum("votes"))
        return votes.groupBy(*_LEVEL_KEY, "run_id").agg(score.alias("score"))

    def _walk(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Join each ``row`` to each tree of its forest and set ``at`` to the leaf index it reaches."""
        # With the row in one struct, every level uses all its input columns. Codegen then emits a
        # separate method per level, small enough to JIT-compile regardless of tree depth.
        row = _build_row_struct(keep)
        salt = pmod(F.hash("row"), lit(self._salts))
        salted_rows = rows.select(
            "run_id", *alias_columns(row=row, at=lit(0))
        ).withColumn("salt", salt)
        traversals = salted_rows.join(self._trees, ["run_id", "salt"])

        next_node_no = _descend_one_level(col("at"))
        for _ in range(min(self._depth, UNROLLED_LEVELS)):
            traversals = traversals.withColumn("at", next_node_no)
        if self._depth > UNROLLED_LEVELS:
            remaining_levels = sequence(lit(UNROLLED_LEVELS + 1), lit(self._depth))
            leaf_no = aggregate(
                remaining_levels, "at", lambda at, _: _descend_one_level(at)
            )
            traversals = traversals.withColumn("at", leaf_no)
        return traversals


class TreeExplainer(TreeScorer):
    """Decomposes each score into the forest's base score and one contribution per feature.

    At each split, the parent-to-child change in the label 1 fraction is attributed to the split
    feature. Each leaf has a unique path, so contributions are precomputed once per leaf.
    """

    def __init__(self, nodes: DataFrame):
        super().__init__(
            nodes, MAX_BROADCAST_NODES // 2, lambda df: _with_effects(pack_trees(df))
        )

    def explain(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``keep``, ``run_id``, ``score``, ``base_score`` and ``<feature>_effect`` columns.

        Rows with the same ``keep`` and ``run_id`` values are averaged into one. The first of these
        columns should be an id: only rows with duplicate ids are shuffled, unless the forests are
        large.
        """
        if (
            self._largest_tree > MAX_COPIED_TREE_NODES
            or self._node_count > MAX_COPIED_NODES
        ):
            return self._explain_groups(rows, keep)

        id_col = [*keep, "run_id"][0]
        # Ids compress so well that Spark would coalesce their partitions into a few large tasks.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        id_counts = (
            rows.select(id_col)
            .repartition(num_partitions, id_col)
            .groupBy(id_col)
            .count()
        )
        # Hashing makes the join null-safe. A collision only routes a row through the aggregation.
        id_hash = xxhash64(id_col).alias("id_hash")
        duplicate_ids = Lookup(id_counts.filter(col("count") > 1).select(id_hash))
        hashed = rows.select("*", id_hash)
        per_row = self._explain_each(
            duplicate_ids.join_to(hashed, ["id_hash"], "left_anti"), keep
        )
        per_group = self._explain_groups(
            duplicate_ids.join_to(hashed, ["id_hash"], "left_semi"), keep
        )
        return per_row.unionByName(per_group)

    def _explain_groups(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        per_tree = self._walk(rows, keep).selectExpr(
            "row.*",
            "nodes[at].vote AS score",
            "nodes[0].vote AS base_score",
            "effects[at] AS own",
        )
        effects = (
            expr(f"avg(own[{i}]) AS {name}_effect") for i, name in enumerate(FEATURES)
        )
        mean_scores = (avg(name).alias(name) for name in ("score", "base_score"))
        return per_tree.groupBy(*keep, "run_id").agg(*mean_scores, *effects)

    def _explain_each(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Broadcast-join each row to its whole forest and average its leaves within the row."""
        packed_rows = rows.select("run_id", _build_row_struct(keep).alias("row"))
        with_leaves = packed_rows.join(broadcast(self._forests()), "run_id").select(
            "row.*", "base_score", transform("trees", _find_leaf).alias("leaves")
        )
        score = _array_mean("leaves.vote").alias("score")
        effects = (
            _array_mean(f"leaves.{name}_effect").alias(f"{name}_effect")
            for name in FEATURES
        )
        return with_leaves.select(*keep, "run_id", score, "base_score", *effects)

    def _forests(self) -> DataFrame:
        """Return each run's ``base_score`` and ``trees``, with feature contributions on the leaves."""

        def add_effect_fields(node: Column, node_effects: Column) -> Column:
            for i, name in enumerate(FEATURES):
                node = node.withField(f"{name}_effect", node_effects[i])
            return node

        tree = struct(
            "tree_no",
            "depth",
            zip_with("nodes", "effects", add_effect_fields).alias("nodes"),
        )
        # Sort the trees so that floating-point sums are deterministic.
        trees = sort_array(collect_list(tree), asc=False)
        base_score = expr("avg(nodes[0].vote)")
        return self._packed.groupBy("run_id").agg(
            *alias_columns(base_score=base_score, trees=trees)
        )


def extract_leaf_paths(trees: DataFrame) -> DataFrame:
    """Return one row per ``leaf`` of the packed trees, with its decision ``path`` from the root."""
    return trees.select(*TREE_KEY, inline(_leaf_paths_expr()))


def _leaf_paths_expr() -> Column:
    def build_path(node_no: Column, steps: Column) -> Column:
        return struct(node_no.alias("node_no"), steps.alias("steps"))

    def expand_path(path: Column) -> Column:
        node = _get_node(path["node_no"])

        def append_step(direction: str, child: str) -> Column:
            fields = {
                name: node[name] for name in ("node_no", "feature_index", "threshold")
            }
            vote_delta = _get_node(node[child])["vote"] - node["vote"]
            step = struct(
                *alias_columns(**fields, turn=lit(direction), change=vote_delta)
            )
            return build_path(node[child], concat(path["steps"], array(step)))

        child_paths = array(
            append_step("L", "left_child"), append_step("R", "right_child")
        )
        return when(node["splits"], child_paths).otherwise(array(path))

    def to_leaf_record(path: Column) -> Column:
        return struct(
            *alias_columns(leaf=_get_node(path["node_no"]), path=path["steps"])
        )

    step_type = "struct<node_no:int,feature_index:int,threshold:double,turn:string,change:double>"
    root_path = build_path(lit(0), array().cast(f"array<{step_type}>"))
    levels = array_repeat(lit(0), col("depth"))
    paths = aggregate(
        levels, array(root_path), lambda acc, _: flatten(transform(acc, expand_path))
    )
    return transform(paths, to_leaf_record)


def _with_effects(trees: DataFrame) -> DataFrame:
    """Add ``effects``, the feature contributions of each leaf's path, indexed by ``node_no``."""

    def accumulate_step(totals: Column, step: Column) -> Column:
        def update_total(total: Column, i: Column) -> Column:
            return when(i == step["feature_index"], total + step["change"]).otherwise(
                total
            )

        return transform(totals, update_total)

    def to_map_entry(leaf_path: Column) -> Column:
        totals = aggregate(
            leaf_path["path"], array_repeat(lit(0.0), len(FEATURES)), accumulate_step
        )
        return struct(
            *alias_columns(node_no=leaf_path["leaf"]["node_no"], totals=totals)
        )

    by_leaf = explode(
        array(map_from_entries(transform(_leaf_paths_expr(), to_map_entry)))
    )
    effects = expr("transform(nodes, node -> by_leaf[node.node_no])")
    return (
        trees.withColumn("by_leaf", by_leaf)
        .withColumn("effects", effects)
        .drop("by_leaf")
    )


def compute_split_depths(trees: DataFrame) -> DataFrame:
    """Return the ``depth`` of every split node in the packed trees; the root has depth 0."""
    steps = posexplode("path.node_no").alias("depth", "node_no")
    return extract_leaf_paths(trees).select(*TREE_KEY, steps).distinct()


def extract_leaf_rules(trees: DataFrame) -> DataFrame:
    """Return the value range that leads to each leaf, per continuous feature on its path."""

    def get_thresholds(direction: str) -> Column:
        def is_matching_step(step: Column) -> Column:
            return (step["feature_index"] == col("feature_index")) & (
                step["turn"] == direction
            )

        return F.filter("path", is_matching_step)["threshold"]

    continuous_steps = F.filter("path", lambda step: step["threshold"].isNotNull())
    return (
        extract_leaf_paths(trees)
        .withColumn(
            "feature_index", explode(array_distinct(continuous_steps["feature_index"]))
        )
        .select(
            *TREE_KEY,
            "leaf.node_no",
            "feature_index",
            *alias_columns(
                more_than=array_max(get_thresholds("R")),
                at_most=array_min(get_thresholds("L")),
                turns=array_join("path.turn", ""),
                depth=size("path"),
                leaf_rows=col("leaf.rows"),
                label_one_share=col("leaf.vote"),
            ),
        )
    )


def _aggregate_votes_by_level(rows: pa.Table, trees: pa.Table, depth: int) -> pa.Table:
    """Compute the sum and count of one forest's votes for ``rows`` at each feature level.

    A row also follows branches that its actual values rule out, provided those all split on the
    same feature. It then counts at a leaf only for the levels of that feature that reach the leaf.
    """
    levels = trees["levels"][0].values
    level_features, level_values = (
        levels.field(name).to_numpy() for name in _LEVEL_KEY
    )
    features = [rows[name].to_numpy() for name in FEATURES]
    vote_sum = np.zeros(len(level_features))
    vote_count = np.zeros(len(level_features), np.int64)
    no_override = len(FEATURES)
    initial_state = (
        np.arange(len(rows)),
        np.full(len(rows), no_override, np.int8),
        np.full(len(level_features), True),
    )

    for tree in trees["nodes"]:
        nodes = dict(enumerate(tree.as_py()))
        stack = [(0, depth, *initial_state)]
        while stack:
            node_no, remaining_depth, row_indices, overrides, level_mask = stack.pop()
            if (node := nodes.get(node_no)) is None or not len(row_indices):
                continue
            feature_index = node["feature_index"]
            if not (node["splits"] and remaining_depth):
                if node["vote"] is not None:
                    counts = np.bincount(overrides, minlength=no_override + 1)
                    leaf_counts = level_mask * (
                        counts[no_override] + counts[level_features]
                    )
                    vote_sum += leaf_counts * np.where(leaf_counts, node["vote"], 0)
                    vote_count += leaf_counts
            elif feature_index not in range(len(FEATURES)):
                stack.append(
                    (
                        node["right_child"],
                        remaining_depth - 1,
                        row_indices,
                        overrides,
                        level_mask,
                    )
                )
            else:
                row_goes_left = _goes_left(node, features[feature_index][row_indices])
                level_goes_left = _goes_left(node, level_values)
                can_override = (overrides == no_override) | (overrides == feature_index)
                for child, is_left in (("left_child", True), ("right_child", False)):
                    selected = np.flatnonzero(can_override | (row_goes_left == is_left))
                    child_state = (
                        row_indices[selected],
                        np.where(row_goes_left == is_left, overrides, feature_index)[
                            selected
                        ],
                    )
                    child_mask = level_mask & (
                        (level_features != feature_index) | (level_goes_left == is_left)
                    )
                    stack.append(
                        (node[child], remaining_depth - 1, *child_state, child_mask)
                    )

    run_id = pa.repeat(trees["run_id"][0], len(level_features))
    columns = [run_id, level_features, level_values, vote_sum, vote_count]
    return pa.table(columns, names=["run_id", *_LEVEL_KEY, "vote_sum", "votes"])


def _goes_left(node: dict, values: np.ndarray) -> np.ndarray:
    """Return a mask of the values routed to the left child.

    Mirrors ``_descend_one_level``, where a NaN threshold compares greater than every number.
    """
    threshold = node["threshold"]
    categories = node["left_categories"]
    left_mask = (
        np.full(len(values), False) if threshold is None else ~(values > threshold)
    )
    return (
        left_mask | np.isin(values, np.array(categories, float))
        if categories
        else left_mask
    )


def _build_row_struct(keep: Sequence[str]) -> Column:
    return struct(*keep, "run_id", array(*FEATURES).alias("values"))


def _get_node(node_no: Column) -> Column:
    return get("nodes", node_no)


def _get_child_index(node: Column) -> Column:
    """Return the index of the child that a split node routes ``row`` to."""
    value = get("row.values", node["feature_index"])
    goes_left = (value <= node["threshold"]) | array_contains(
        node["left_categories"], value
    )
    return when(goes_left, node["left_child"]).otherwise(node["right_child"])


def _descend_one_level(at: Column) -> Column:
    """Return the next node index for ``row`` from node ``at``, or ``at`` itself if it is a leaf."""
    node = _get_node(at)
    return when(node["splits"], _get_child_index(node)).otherwise(at)


def _find_leaf(tree: Column) -> Column:
    """Return the leaf of ``tree`` that ``row`` reaches."""

    def descend(node: Column, _: Column) -> Column:
        return when(node["splits"], tree["nodes"][_get_child_index(node)]).otherwise(
            node
        )

    return aggregate(array_repeat(lit(0), tree["depth"]), tree["nodes"][0], descend)


def _array_mean(array_col: str) -> Column:
    """Return the mean of an array column, ignoring nulls as ``avg`` does."""
    total = aggregate(array_col, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))
    return try_divide(total, size(array_compact(array_col)))


def _depth() -> Column:
    """Compute the number of levels below the root by breadth-first traversal."""

    def get_children(node_no: Column) -> Column:
        node = _get_node(node_no)
        children = array(node["left_child"], node["right_child"])
        return when(node["splits"], children).otherwise(array())

    def descend(state: Column, _: Column) -> Column:
        next_level = flatten(transform(state["level"], get_children))
        next_state = struct(*alias_columns(level=next_level, depth=state["depth"] + 1))
        return when(size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = struct(*alias_columns(level=array(lit(0)), depth=lit(-1)))
    return aggregate(col("nodes.node_no"), initial_state, descend)["depth"]
