"""Train a random forest with too many nodes to fit on the Spark driver (Panda et al. 2009).

1. Rows are binned once and materialized in blocks. Each tree is bootstrapped from all blocks.
2. Nodes with too many rows for one task are split level by level, with one pass for all trees that
   sums the per-block histograms by node. Only these few upper nodes are collected to the driver.
3. The rows of each smaller node are shuffled to a single task, which grows the entire subtree and
   writes its nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.arrays import Columns, serialize_table, deserialize_tables
from ligandry.functions.sql import constant_array
from ligandry.models.features import Features, to_feature_indices, to_feature_matrix
from ligandry.models.histograms import (
    TreeParams,
    best_splits,
    grow_subtree,
    make_leaf_nodes,
)
from ligandry.session import (
    materialize,
    resolve_output_dir,
    repartition_for_compute,
    distribute_package,
    get_compute_partition_count,
)

# Maximum number of rows, and of encoded feature values, per block or subtree.
TASK_ROWS = 150_000
_CODES_PER_TASK = 1 << 23
_LEAST_BLOCKS = 24
_QUANTILE_SAMPLE_ROWS = 10_000

_SPLIT_SCHEMA = """tree bigint, place bigint, slot bigint, bin bigint, error double, n double,
    total double, n_left double, total_left double"""
_SUBTREE_NODE_SCHEMA = """tree_no int, branch bigint, root bigint, place bigint, left bigint,
    feature bigint, threshold double, n double, total double, error double"""


@dataclass(frozen=True)
class _UpperTrees:
    """The upper nodes of every tree, with the seeded bootstrap sampling used to train them."""

    trees: list[Columns]
    rules: TreeParams
    seed: int

    def random(self, purpose: str, tree: int, index: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed % (1 << 64), tree, index, *purpose.encode()]
        )

    def reaching(
        self, frontier: np.ndarray, tree: int, block_no: int, labels, binned
    ) -> Columns:
        """Return the block's bootstrap rows that reach ``frontier``, with ``node`` indexing into it."""
        weights = self.random("draws", tree, block_no).poisson(size=len(labels))
        upper_tree = self.trees[tree]
        in_bag = np.flatnonzero(weights)
        leaves = binned.leaf_of(in_bag, upper_tree)
        positions = np.full(len(upper_tree), -1)
        positions[frontier] = np.arange(len(frontier))
        sample = Columns(
            row=in_bag,
            node=positions[leaves],
            n=1.0 * weights[in_bag],
            total=weights[in_bag] * labels[in_bag],
        )
        return sample[sample.node >= 0]


def fit_forest(
    rows: DataFrame,
    key: str,
    features: Features,
    params: TreeParams,
    n_trees: int,
    seed: int,
) -> DataFrame:
    """Fit a forest to ``activity`` and return its nodes, with ``feature`` as a zero-based index.

    Leaves have a null ``left_id``, and their other split columns are undefined. Block assignment,
    sampling and summation order depend only on the input rows, so training is deterministic.
    """
    distribute_package(rows.sparkSession)
    examples = rows.select(
        F.col(key).alias("key"), features.values().alias("values"), "activity"
    )
    n_rows, codes_per_row = examples.selectExpr(
        "count(*)", "avg(array_size(values))"
    ).first()
    rows_per_task = min(TASK_ROWS, math.ceil(_CODES_PER_TASK / (codes_per_row or 1)))
    thresholds = _compute_bin_thresholds(examples, features, params.n_bins)
    n_blocks = max(math.ceil(n_rows / rows_per_task), _LEAST_BLOCKS)
    blocks = _build_binned_blocks(examples, features, thresholds, n_blocks)

    roots = [
        make_leaf_nodes(np.full(1, float(n_rows)), np.zeros(1), 0)
        for _ in range(n_trees)
    ]
    upper_trees = _UpperTrees(roots, params, seed)
    for depth in range(params.max_depth):
        frontiers = [
            np.flatnonzero((t.depth == depth) & (t.n > rows_per_task))
            for t in upper_trees.trees
        ]
        if not any(map(len, frontiers)):
            break
        upper_trees = _split_frontier_nodes(upper_trees, blocks, frontiers, depth)
    return _grow_subtrees(upper_trees, blocks, thresholds, rows_per_task)


def _compute_bin_thresholds(
    examples: DataFrame, features: Features, n_bins: int
) -> np.ndarray:
    """Compute each feature's upper bin edges from quantiles of a bounded sample, as MLlib does."""
    if features.are_bits:
        return np.full((len(features.names), 1), 0.5)
    sample = examples.orderBy(F.xxhash64("key"), "key").limit(
        max(n_bins**2, _QUANTILE_SAMPLE_ROWS)
    )
    values = to_feature_matrix(
        sample.toArrow()["values"].combine_chunks(), features.names
    )
    thresholds = np.full((len(features.names), n_bins - 1), np.inf)
    for feature_thresholds, column in zip(thresholds, values.T):
        distinct, counts = np.unique(column, return_counts=True)
        splits = np.arange(len(distinct) - 1)
        if len(distinct) > n_bins:
            quantile_indices = counts.cumsum().searchsorted(
                len(column) * np.arange(1, n_bins) / n_bins
            )
            splits = np.unique(np.minimum(quantile_indices, splits[-1]))
        feature_thresholds[: len(splits)] = (
            distinct[splits] / 2 + distinct[splits + 1] / 2
        )
    return thresholds


def _build_binned_blocks(
    examples: DataFrame, features: Features, thresholds: np.ndarray, n_blocks: int
) -> DataFrame:
    """Materialize one row per ``block_no`` with a serialized table of ``codes`` and ``activity``."""
    names = list(features.names)
    is_binary = features.are_bits

    def bin_values(values: pa.ListArray) -> pa.Array:
        bin_indices = list(
            map(np.searchsorted, thresholds, to_feature_matrix(values, names).T)
        )
        downcast = np.column_stack(bin_indices).astype(
            np.min_scalar_type(thresholds.shape[1])
        )
        return pa.FixedSizeListArray.from_arrays(downcast.ravel(), len(names))

    def serialize_block(
        block_no: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            codes = (
                to_feature_indices(batch["values"], names)
                if is_binary
                else bin_values(batch["values"])
            )
            parts.append(
                batch.select(["key", "activity"]).append_column("codes", codes)
            )
        block = (
            pa.Table.from_batches(parts)
            .sort_by("key")
            .drop_columns("key")
            .combine_chunks()
        )
        yield pa.record_batch(
            {"block_no": [block_no[0].as_py()], "block": [serialize_table(block)]}
        )

    bucketed = examples.withColumn("block_no", F.expr(f"pmod(hash(key), {n_blocks})"))
    grouped = bucketed.repartitionById(n_blocks, "block_no").groupBy("block_no")
    return materialize(
        grouped.applyInArrow(serialize_block, "block_no bigint, block binary")
    )


def _iter_bootstrap_samples(
    batches: Iterator[pa.RecordBatch],
    upper_trees: _UpperTrees,
    frontiers: list[np.ndarray],
) -> Iterator[tuple]:
    """Yield (block_no, tree, block, binned features, sampled frontier rows) per block and tree."""
    for batch in batches:
        for block_no, serialized in zip(batch["block_no"].to_pylist(), batch["block"]):
            block = deserialize_tables([serialized])
            labels = block["activity"].to_numpy()
            binned = upper_trees.rules.binned(block)
            for tree in (
                tree for tree, frontier in enumerate(frontiers) if len(frontier)
            ):
                if len(
                    sample := upper_trees.reaching(
                        frontiers[tree], tree, block_no, labels, binned
                    )
                ):
                    yield block_no, tree, block, binned, sample


def _split_frontier_nodes(
    upper_trees: _UpperTrees, blocks: DataFrame, frontiers: list[np.ndarray], depth: int
) -> _UpperTrees:
    """Split the frontier nodes of every tree in a single pass over the blocks."""
    params = upper_trees.rules
    feature_subsets = [
        params.trials(upper_trees.random("trunk", i, depth), len(f))
        for i, f in enumerate(frontiers)
    ]

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_no, tree, _, binned, sample in _iter_bootstrap_samples(
            batches, upper_trees, frontiers
        ):
            by_node = np.moveaxis(binned.histogram(sample, feature_subsets[tree]), 2, 0)
            keys = {"tree": tree, "block_no": block_no}
            rows = [
                keys | {"place": i, "sums": sums.tobytes()}
                for i, sums in enumerate(by_node)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def find_best_split(partials: pa.Table) -> pa.Table:
        sums = sum(map(np.frombuffer, partials.sort_by("block_no")["sums"].to_pylist()))
        best = best_splits(
            sums.reshape(2, params.n_bins, 1, params.n_tried), params.min_leaf_rows
        )
        return pa.table(
            {"tree": partials["tree"][:1], "place": partials["place"][:1], **vars(best)}
        )

    histograms = blocks.mapInArrow(
        compute_histograms, "tree bigint, block_no bigint, place bigint, sums binary"
    )
    by_node = repartition_for_compute(histograms, "tree", "place").groupBy(
        "tree", "place"
    )
    trees = [nodes[np.arange(len(nodes))] for nodes in upper_trees.trees]
    for best in sorted(by_node.applyInArrow(find_best_split, _SPLIT_SCHEMA).collect()):
        nodes, node = trees[best.tree], frontiers[best.tree][best.place]
        nodes.n[node], nodes.total[node] = best.n, best.total
        if best.error > 0:
            nodes.feature[node] = feature_subsets[best.tree].feature(
                best.place, best.slot
            )
            nodes.bin[node], nodes.error[node], nodes.left[node] = (
                best.bin,
                best.error,
                len(nodes),
            )
            child_counts = np.array([best.n_left, best.n - best.n_left])
            child_totals = np.array([best.total_left, best.total - best.total_left])
            trees[best.tree] = nodes + make_leaf_nodes(
                child_counts, child_totals, depth + 1
            )
    return _UpperTrees(trees, params, upper_trees.seed)


def _grow_subtrees(
    upper_trees: _UpperTrees,
    blocks: DataFrame,
    thresholds: np.ndarray,
    rows_per_task: int,
) -> DataFrame:
    """Grow a subtree from each upper-tree leaf that fits in one task, then assign per-tree node ids."""
    spark = blocks.sparkSession
    params = upper_trees.rules
    frontiers = [
        np.flatnonzero((t.left < 0) & (t.n <= rows_per_task)) for t in upper_trees.trees
    ]
    subtree_roots = [
        (tree, int(root))
        for tree, frontier in enumerate(frontiers)
        for root in frontier
    ]
    first_subtree_ids = np.cumsum([0, *map(len, frontiers)])

    def partition_by_subtree(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_no, tree, block, _, sample in _iter_bootstrap_samples(
            batches, upper_trees, frontiers
        ):
            sample = sample[sample.node.argsort(kind="stable")]
            rows = block.take(sample.row).append_column(
                "n_draws", [sample.n.astype(np.uint8)]
            )
            positions, *spans = np.unique(
                sample.node, return_index=True, return_counts=True
            )
            parts = [serialize_table(rows.slice(*span)) for span in zip(*spans)]
            subtree_ids = (first_subtree_ids[tree] + positions).astype(np.int32)
            block_nos = [block_no] * len(parts)
            yield pa.record_batch(
                {"branch": subtree_ids, "block_no": block_nos, "rows": parts}
            )

    def to_record_batch(
        nodes: Columns, tree: int, subtree_id: int, root, position
    ) -> pa.RecordBatch:
        columns = {
            "tree_no": np.int32(tree + 1),
            "branch": subtree_id,
            "root": root,
            "place": position,
        }
        columns |= {"left": nodes.left, "feature": nodes.feature}
        columns |= {"threshold": thresholds[nodes.feature, nodes.bin]}
        columns |= {"n": nodes.n, "total": nodes.total, "error": nodes.error}
        return pa.record_batch(
            {name: np.full(len(nodes), v) for name, v in columns.items()}
        )

    def fit_subtree(parts: pa.Table) -> pa.Table:
        tree, root = subtree_roots[subtree_id := parts["branch"][0].as_py()]
        rows = deserialize_tables(parts.sort_by("block_no")["rows"])
        depth = upper_trees.trees[tree].depth[root]
        root_level, *lower_levels = grow_subtree(
            rows, params, depth, upper_trees.random("branch", tree, root)
        )
        nodes = sum(lower_levels, root_level)
        return pa.table(
            to_record_batch(nodes, tree, subtree_id, root, np.arange(len(nodes)))
        )

    # Assign consecutive subtrees to each task so that reading a few trees can skip most files.
    n_tasks = max(
        len(subtree_roots) // 4,
        min(len(subtree_roots), 4 * get_compute_partition_count(spark)),
        1,
    )
    output_dir = resolve_output_dir(spark, None, "branches")
    (
        blocks.mapInArrow(
            partition_by_subtree, "branch int, block_no bigint, rows binary"
        )
        .withColumn(
            "task",
            F.expr(f"int(bigint(branch) * {n_tasks} DIV {len(subtree_roots) or 1})"),
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "branch")
        .applyInArrow(fit_subtree, _SUBTREE_NODE_SCHEMA)
        .write.parquet(output_dir)
    )
    # Write the remaining upper nodes as roots under one extra subtree id to preserve their node ids.
    remaining_ids = [
        np.setdiff1d(np.arange(len(t)), frontier)
        for t, frontier in zip(upper_trees.trees, frontiers)
    ]
    upper_nodes = [
        to_record_batch(t[ids], i, len(subtree_roots), ids, 0)
        for i, t, ids in zip(count(), upper_trees.trees, remaining_ids)
    ]
    if any(map(len, upper_nodes)):
        upper_nodes = spark.createDataFrame(
            pa.Table.from_batches(upper_nodes).combine_chunks()
        )
        upper_nodes.coalesce(1).write.parquet(output_dir, mode="append")

    all_nodes = spark.read.schema(_SUBTREE_NODE_SCHEMA).parquet(output_dir)
    subtree_sizes = dict(all_nodes.groupBy("branch").count().collect())
    next_node_ids = list(map(len, upper_trees.trees))
    id_offsets = []
    for subtree_id, (tree, _) in enumerate(subtree_roots):
        id_offsets.append(next_node_ids[tree] - 1)
        next_node_ids[tree] += subtree_sizes[subtree_id] - 1
    id_offset = F.expr(f"{constant_array([*id_offsets, 0])}[int(branch)]")
    return all_nodes.withColumn("shift", id_offset).selectExpr(
        "tree_no",
        "IF(place = 0, root, place + shift) AS node_id",
        "IF(left < 0, NULL, left + shift) AS left_id",
        "left + shift + 1 AS right_id",
        "int(feature)",
        "threshold",
        "n AS n_draws",
        "total / n AS mean",
        "error",
    )
