"""Store a forest as a flat node table and score rows against it one block of nodes at a time.

Nodes are ordered by tree, with each child after its parent. The sequence is split into fixed-size
blocks regardless of tree boundaries, so a block stays small even if one tree is huge. Traversal only
moves forward through the sequence. Between blocks, each row keeps a running sum of leaf values and
its position in the one tree that spans the block boundary.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.arrays import Columns
from ligandry.functions.sql import constant_array
from ligandry.models.features import Features, to_feature_matrix
from ligandry.session import materialize, distribute_package

# Rows with a feature value <= threshold go to the left child. Split columns are null for leaves.
SCHEMA = """tree_no int, node_id bigint, feature string, threshold double, left_id bigint,
    right_id bigint, n_draws bigint, node_value double, feature_no int, error_removed double"""

BLOCK_BYTES = 64 << 20
NODE_BYTES = 36

TRAVERSAL_COLUMN = "forest_walk"

_TRAVERSAL_FIELDS = (
    "total double, place bigint, last_feature int, credits array<double>"
)
_MATRIX_CELLS = 1 << 24


@dataclass(frozen=True)
class NodeBlock:
    """A block of nodes at offset ``start``. Child indices and ``roots`` are relative to it."""

    start: int
    roots: list[int]
    nodes: Columns

    def advance(self, matrix: np.ndarray, state: Columns) -> None:
        """Traverse this block for every row of the feature matrix, updating ``state`` in place."""
        pending = np.flatnonzero(state.place >= self.start)
        self._descend(
            matrix, state, pending, state.place[pending] - self.start, from_root=False
        )
        for root in self.roots:
            self._descend(
                matrix, state, np.arange(len(matrix)), np.full(len(matrix), root), True
            )

    def _descend(
        self,
        matrix: np.ndarray,
        state: Columns,
        rows: np.ndarray,
        node_idx: np.ndarray,
        from_root: bool,
    ) -> None:
        nodes = self.nodes
        track_contributions = state.credits.size > 0
        while len(rows):
            if (outside_block := node_idx >= len(nodes)).any():
                state.place[rows[outside_block]] = self.start + node_idx[outside_block]
                rows = rows[~outside_block]
                node_idx = node_idx[~outside_block]
            if track_contributions and not from_root:
                state.credits[rows, state.last_feature[rows]] += nodes.value[node_idx]
            feature = nodes.feature.take(node_idx)
            from_root = False
            if len(finished := np.flatnonzero(feature < 0)):
                state.total[rows.take(finished)] += nodes.value.take(
                    node_idx.take(finished)
                )
                active = np.flatnonzero(feature >= 0)
                rows = rows.take(active)
                node_idx = node_idx.take(active)
                feature = feature.take(active)
            if track_contributions:
                state.credits[rows, feature] -= nodes.value[node_idx]
                state.last_feature[rows] = feature
            goes_left = matrix.take(
                rows * matrix.shape[1] + feature
            ) <= nodes.threshold.take(node_idx)
            right = nodes.right.take(node_idx)
            node_idx = right + goes_left * (nodes.left.take(node_idx) - right)


@dataclass(frozen=True)
class NodeTable:
    """Stored ``rows`` matching ``SCHEMA``. Trees are numbered from 1, and their nodes from 0."""

    rows: DataFrame
    tree_sizes: Sequence[int]
    block_bytes: int = BLOCK_BYTES

    @cached_property
    def _first_places(self) -> list[int]:
        return list(accumulate(self.tree_sizes, initial=0))

    @property
    def block_starts(self) -> range:
        return range(0, self._first_places[-1], max(self.block_bytes // NODE_BYTES, 1))

    def block(self, start: int) -> NodeBlock:
        """Fetch one block, reading only the trees that overlap it."""
        tree_offsets = self._first_places
        end = min(start + self.block_starts.step, tree_offsets[-1])
        first_tree, last_tree = np.searchsorted(
            tree_offsets, [start, end - 1], side="right"
        )
        table = (
            self.rows.where(f"tree_no BETWEEN {first_tree} AND {last_tree}")
            .selectExpr(
                "*", f"{constant_array(tree_offsets)}[tree_no - 1] - {start} AS root"
            )
            .where(f"root + node_id BETWEEN 0 AND {end - start - 1}")
            .selectExpr(
                "root + node_id AS place",
                "zeroifnull(feature_no) - 1 AS feature",
                "zeroifnull(threshold) AS threshold",
                "root + zeroifnull(left_id) AS left",
                "root + zeroifnull(right_id) AS right",
                "node_value AS value",
            )
            .toArrow()
        )
        nodes = Columns(
            **{name: table[name].to_numpy() for name in table.column_names[1:]}
        )
        order = table["place"].to_numpy().argsort(kind="stable")
        return NodeBlock(
            start,
            [root - start for root in tree_offsets if start <= root < end],
            nodes[order],
        )

    def _shared(self, start: int) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast(self.block(start))

    @cached_property
    def _last_block(self) -> Broadcast:
        return self._shared(self.block_starts[-1])

    def walk(
        self, rows: DataFrame, features: Features, explains: bool = False
    ) -> DataFrame:
        """Add the ``TRAVERSAL_COLUMN`` struct, whose ``total`` is the sum of a row's leaf values.

        If ``explains`` is set, ``credits`` sums the changes in node value at each feature's splits.
        No task receives more than ``block_bytes`` of the forest: after each block but the last, the
        rows are materialized and the broadcast is destroyed. The next block is prefetched meanwhile.
        """
        distribute_package(rows.sparkSession)
        contributions_sql = (
            f"array_repeat(0D, {len(features.names) * explains}) AS credits"
        )
        initial_state_sql = (
            f"struct(0D AS total, -1L AS place, 0 AS last_feature, {contributions_sql})"
        )
        rows = rows.withColumn(TRAVERSAL_COLUMN, F.expr(initial_state_sql))

        def broadcast_block(start: int) -> Broadcast:
            return (
                self._last_block
                if start == self.block_starts[-1]
                else self._shared(start)
            )

        block = broadcast_block(0)
        with ThreadPoolExecutor(1) as pool:
            for start in self.block_starts[1:]:
                next_block = pool.submit(
                    inheritable_thread_target(rows.sparkSession)(broadcast_block), start
                )
                rows = materialize(_traverse_block(block, rows, features))
                block.destroy()
                block = next_block.result()
        return _traverse_block(block, rows, features)


def _traverse_block(block: Broadcast, rows: DataFrame, features: Features) -> DataFrame:
    names = list(features.names)

    def traverse_batch(values: pa.ListArray, states: pa.StructArray) -> pa.StructArray:
        *scalars, contributions = states.flatten()
        total, position, last_feature = (np.array(field) for field in scalars)
        state = Columns(total=total, place=position, last_feature=last_feature)
        state.credits = np.array(contributions.flatten()).reshape(
            len(states), len(contributions[0])
        )
        block.value.advance(to_feature_matrix(values, names), state)
        offsets = np.arange(len(states) + 1, dtype=np.int32) * state.credits.shape[1]
        contributions = pa.ListArray.from_arrays(offsets, state.credits.ravel())
        return pa.StructArray.from_arrays(
            [total, position, last_feature, contributions], list(vars(state))
        )

    @F.arrow_udf(_TRAVERSAL_FIELDS)
    def walk_block(values: pa.Array, states: pa.Array) -> pa.Array:
        batch_size = _MATRIX_CELLS // len(names) + 1
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(states), batch_size)
        ]
        return pa.concat_arrays(
            [traverse_batch(values[batch], states[batch]) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return rows.withColumn(
        TRAVERSAL_COLUMN,
        walk_block.asNondeterministic()(features.values(), TRAVERSAL_COLUMN),
    )
