"""Histogram-based split finding on a bounded block of training rows with binned features.

A histogram holds the bootstrap sample count and label sum per bin, node and candidate feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ligandry.arrays import Columns, offsets, rows_of

# Nodes are split in batches whose histograms fit in the CPU cache.
_HISTOGRAM_CELLS = 1 << 16
# Looking up one bit in the inverted index costs about as much as scanning this many codes.
_CODES_PER_LOOKUP = 64
# Size buckets: a node with at most this many rows uses a histogram with only this many bins.
_SMALL_NODE_ROWS = (16, 8, 4, 2)
# Split gains below this fraction of the sum of squared labels are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-18


@dataclass(frozen=True)
class Trials:
    """Candidate features per node: ``size`` entries of a shared ``order``, from its ``start``."""

    order: np.ndarray
    start: np.ndarray
    size: int

    def of(self, nodes: np.ndarray) -> "Trials":
        return Trials(self.order, self.start[nodes], self.size)

    def feature(self, node: np.ndarray, slot: np.ndarray) -> np.ndarray:
        return self.order.take(self.start[node] + slot, mode="wrap")


@dataclass(frozen=True)
class TreeParams:
    """Binned feature dimensions and tree growth limits."""

    are_bits: bool
    n_features: int
    n_bins: int
    n_tried: int
    max_depth: int
    min_leaf_rows: int

    def trials(self, rng: np.random.Generator, n_nodes: int) -> Trials:
        if self.n_tried == self.n_features:
            return Trials(
                np.arange(self.n_tried), np.zeros(n_nodes, np.int64), self.n_tried
            )
        starts = rng.integers(self.n_features, size=n_nodes)
        return Trials(rng.permutation(self.n_features), starts, self.n_tried)

    def binned(self, block: pa.Table) -> "_Bits | _Descriptors":
        return (_Bits if self.are_bits else _BinnedDescriptors)(block["codes"], self)


class _BinnedDescriptors:
    """Dense descriptor rows, encoded as one bin index per feature."""

    def __init__(self, codes: pa.ChunkedArray, params: TreeParams):
        self._bins = pc.list_flatten(codes).to_numpy().reshape(-1, params.n_features)
        self._rules = params

    def bin_of(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return self._bins.take(row * self._rules.n_features + feature)

    def leaf_of(self, row: np.ndarray, tree: Columns) -> np.ndarray:
        return _walked(self, row, tree)

    def histogram(self, samples: Columns, candidates: Trials) -> np.ndarray:
        bins = self._tried_bins(samples, candidates)
        return _build_histogram(
            bins, samples, (self._rules.n_bins, len(candidates.start), candidates.size)
        )

    def small_splits(
        self, samples: Columns, candidates: Trials, max_rows: int
    ) -> Columns:
        """Compute ``best_splits`` for nodes of up to ``max_rows`` rows, given samples sorted by node.

        Most nodes of a deep tree fill only a few bins. Aggregating by a bin's rank within the node
        gives identical sums while skipping the empty bins.
        """
        position = np.arange(len(samples)) - offsets(samples.node).take(samples.node)
        shape = (max_rows, len(candidates.start), candidates.size)
        nodes = np.arange(len(candidates.start))
        bins = np.full(shape, self._rules.n_bins - 1, self._bins.dtype)
        bins[position, samples.node] = self._tried_bins(samples, candidates)
        ranks = sum((other < bins).view(np.uint8) for other in bins)
        rank_histogram = _build_histogram(ranks[position, samples.node], samples, shape)
        best = best_splits(rank_histogram, self._rules.min_leaf_rows)
        is_left = (ranks[:, nodes, best.slot] <= best.bin) & (best.error > 0)
        best.bin = (bins[:, nodes, best.slot] * is_left).max(axis=0)
        return best

    def _tried_bins(self, samples: Columns, candidates: Trials) -> np.ndarray:
        if candidates.size == self._rules.n_features:
            return self._bins.take(samples.row, axis=0)
        features = candidates.feature(samples.node[:, None], np.arange(candidates.size))
        return self.bin_of(samples.row[:, None], features)


class _Bits:
    """Sparse fingerprint rows, encoded as the indices of their on bits, which fall in bin 1.

    Most bits are rare, so a split removes few rows from a large node, which stays large for many
    levels. Such nodes look up their candidate bits in an inverted index instead of scanning all rows.
    """

    def __init__(self, codes: pa.ChunkedArray, params: TreeParams):
        sizes = pc.list_value_length(codes).to_numpy()
        self._on = pc.list_flatten(codes).to_numpy()
        self._starts = np.append(0, sizes.cumsum())
        self._n_features = params.n_features
        self._width = -(-params.n_features // 8)
        self._bytes = np.zeros(len(sizes) * self._width, np.uint8)
        byte_idx = (np.arange(len(sizes)) * self._width).repeat(sizes) + (self._on >> 3)
        np.add.at(self._bytes, byte_idx, (1 << (self._on & 7)).astype(np.uint8))

    def bin_of(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return self._bytes.take(row * self._width + (feature >> 3)) >> (feature & 7) & 1

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverted index: row indices grouped by feature, and each feature's ``offsets``."""
        rows = np.arange(len(self._starts) - 1, dtype=np.int32).repeat(
            np.diff(self._starts)
        )
        return rows[self._on.argsort(kind="stable")], offsets(
            self._on, self._n_features
        )

    def leaf_of(self, row: np.ndarray, tree: Columns) -> np.ndarray:
        (postings, starts), splits = self._holders, np.flatnonzero(tree.left >= 0)
        if (
            np.diff(starts)[tree.feature[splits]].sum()
            > 2 * len(row) * tree.depth.max()
        ):
            return _walked(self, row, tree)
        # Track the last right branch on each path, so only rows with the split bit set are updated.
        row_branch = np.zeros(len(self._starts) - 1, np.int32)
        node_branch = np.arange(len(tree))
        branch_leaf = node_branch.copy()
        for node, feature, left in zip(splits, tree.feature[splits], tree.left[splits]):
            bit_rows = postings[starts[feature] : starts[feature + 1]]
            row_branch[
                bit_rows.compress(row_branch.take(bit_rows) == node_branch[node])
            ] = (left + 1)
            node_branch[left], branch_leaf[node_branch[node]] = node_branch[node], left
        return branch_leaf.take(row_branch.take(row))

    def histogram(self, samples: Columns, candidates: Trials) -> np.ndarray:
        n_nodes, (postings, starts) = len(candidates.start), self._holders
        features = candidates.feature(
            np.arange(n_nodes)[:, None], np.arange(candidates.size)
        )
        n_postings = starts[features + 1] - starts[features]
        n_codes = np.bincount(samples.node, minlength=n_nodes) * (
            len(self._on) / len(self._starts)
        )
        is_large = (
            n_codes > n_postings.sum(axis=1) + _CODES_PER_LOOKUP * candidates.size
        )
        on_sums = self._sums_by_row(samples[~is_large.take(samples.node)], features)
        if is_large.any():
            row_to_sample, row_to_node = np.full(
                (2, len(self._starts) - 1), -1, np.int32
            )
            row_to_sample[samples.row], row_to_node[samples.row] = (
                np.arange(len(samples)),
                samples.node,
            )
        for node in np.flatnonzero(is_large):
            spans = zip(
                starts[features[node]].tolist(), starts[features[node] + 1].tolist()
            )
            rows = np.concatenate([postings[start:end] for start, end in spans])
            hits = np.flatnonzero(row_to_node.take(rows) == node)
            n_hits = np.diff(hits.searchsorted(n_postings[node].cumsum()), prepend=0)
            slot = np.arange(candidates.size).repeat(n_hits)
            sample_idx = row_to_sample.take(rows.take(hits))
            on_sums[:, node] = _sum_by_cell(
                slot,
                [samples.n.take(sample_idx), samples.total.take(sample_idx)],
                (candidates.size,),
            )
        return np.stack(
            [
                _sum_by_cell(samples.node, [samples.n, samples.total], (n_nodes, 1))
                - on_sums,
                on_sums,
            ],
            1,
        )

    def _sums_by_row(self, samples: Columns, features: np.ndarray) -> np.ndarray:
        """Compute histogram bin 1 by scanning each row's bits. ``features`` has a row per node."""
        n_nodes = len(features)
        n_features = self._n_features
        on_sums = np.zeros((2, *features.shape))
        cell_lookup = np.full(n_nodes * n_features, -1, np.int32)
        cell_lookup[(np.arange(n_nodes)[:, None] * n_features + features).ravel()] = (
            np.arange(features.size)
        )
        batch_size = 1 + _HISTOGRAM_CELLS * len(self._starts) // (1 + len(self._on))
        for start in range(0, len(samples), batch_size):
            batch = _slice_rows(samples, slice(start, start + batch_size))
            code_idx, sample_idx = rows_of(self._starts, batch.row)
            cell = cell_lookup.take(
                (batch.node * n_features).take(sample_idx) + self._on.take(code_idx)
            )
            hits = np.flatnonzero(cell >= 0)
            on_sums += _sum_by_cell(
                cell[hits],
                [v[sample_idx[hits]] for v in (batch.n, batch.total)],
                on_sums.shape[1:],
            )
        return on_sums


def _walked(
    binned: _Bits | _BinnedDescriptors, row: np.ndarray, tree: Columns
) -> np.ndarray:
    """Traverse the tree level by level from the root and return each row's leaf index."""
    node = np.zeros_like(row)
    active = np.arange(len(row))
    while len(active := active[tree.left[node[active]] >= 0]):
        node_idx = node[active]
        goes_right = (
            binned.bin_of(row[active], tree.feature[node_idx]) > tree.bin[node_idx]
        )
        node[active] = tree.left[node_idx] + goes_right
    return node


def _build_histogram(
    bins: np.ndarray, samples: Columns, shape: tuple[int, int, int]
) -> np.ndarray:
    """Build a histogram from each sample's bin for each candidate feature."""
    cell = np.multiply(bins, shape[1] * shape[2], dtype=np.int64)
    cell += np.arange(shape[1] * shape[2]).reshape(shape[1:]).take(samples.node, axis=0)
    return _sum_by_cell(
        cell.ravel(), [v.repeat(shape[2]) for v in (samples.n, samples.total)], shape
    )


def _sum_by_cell(
    cell: np.ndarray, values: list[np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    return np.stack(
        [np.bincount(cell, v, np.prod(shape)).reshape(shape) for v in values]
    )


def _slice_rows(rows: Columns, row_slice: slice) -> Columns:
    return Columns(**{name: column[row_slice] for name, column in vars(rows).items()})


def best_splits(histogram: np.ndarray, min_leaf_rows: int) -> Columns:
    """Find each node's feature ``slot`` and last left ``bin`` that most reduce the squared error.

    Ties go to the first slot and the lowest bin. ``error`` is the reduction, or 0 if there is none.
    """
    for bin_idx in range(1, histogram.shape[1]):
        histogram[:, bin_idx] += histogram[:, bin_idx - 1]
    (n_left, total_left), (n, total) = histogram[:, :-1], histogram[:, -1]
    size_product = n_left * (n - n_left)
    score = np.square(total_left - n_left * (total / np.maximum(n, 1)))
    score *= size_product >= min_leaf_rows * np.maximum(
        n - min_leaf_rows, min_leaf_rows
    )
    score /= np.maximum(size_product, 1, out=size_product)
    node = np.arange(len(n))
    slot = score.max(axis=0).argmax(axis=1)
    split_bin = score[:, node, slot].argmax(axis=0)
    n, total, gain = (
        n[node, slot],
        total[node, slot],
        score[split_bin, node, slot] * n[node, slot],
    )
    return Columns(
        slot=slot,
        bin=split_bin,
        error=gain * (gain * n > _ROUNDING_TOLERANCE * total**2),
        n=n,
        total=total,
        n_left=n_left[split_bin, node, slot],
        total_left=total_left[split_bin, node, slot],
    )


def make_leaf_nodes(n: np.ndarray, total: np.ndarray, depth: int) -> Columns:
    """Create unsplit nodes. Once a node is split, its right child is at index ``left + 1``."""
    unset = {name: np.full(len(n), -1) for name in ("feature", "bin", "left")}
    return Columns(
        n=n, total=total, depth=np.full(len(n), depth), error=np.zeros(len(n)), **unset
    )


def grow_subtree(
    block: pa.Table, params: TreeParams, depth: int, rng: np.random.Generator
) -> Iterator[Columns]:
    """Yield each level of a subtree rooted at ``depth``, given all its rows and bootstrap counts."""
    binned = params.binned(block)
    n = block["n_draws"].to_numpy().astype(float)
    row = np.arange(len(block))
    total = n * block["activity"].to_numpy()
    samples, n_nodes = Columns(row=row, node=np.zeros_like(row), n=n, total=total), 0
    for level_no in count(depth):
        level = make_leaf_nodes(
            *(np.bincount(samples.node, v) for v in (samples.n, samples.total)),
            level_no,
        )
        n_nodes += len(level)
        can_split = (np.bincount(samples.node) > 1) & (
            level.n >= 2 * params.min_leaf_rows
        )
        nodes, samples = _select_nodes(
            can_split & (level_no < params.max_depth), samples
        )
        candidates = params.trials(rng, len(nodes))
        for batch_nodes, best in _find_level_splits(
            binned, samples, candidates, params
        ):
            level.feature[nodes[batch_nodes]] = candidates.feature(
                batch_nodes, best.slot
            )
            level.bin[nodes[batch_nodes]], level.error[nodes[batch_nodes]] = (
                best.bin,
                best.error,
            )
        split_idx, samples = _select_nodes(level.error[nodes] > 0, samples)
        nodes = nodes[split_idx]
        level.left[nodes] = n_nodes + 2 * np.arange(len(nodes))
        yield level
        if not len(nodes):
            return
        parent = nodes[samples.node]
        samples.node = 2 * samples.node + (
            binned.bin_of(samples.row, level.feature[parent]) > level.bin[parent]
        )
        samples = samples[samples.node.argsort(kind="stable")]


def _find_level_splits(
    binned: _Bits | _BinnedDescriptors,
    samples: Columns,
    candidates: Trials,
    params: TreeParams,
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield batches of nodes that need the same number of bins, with their ``best_splits``."""
    node_sizes = np.bincount(samples.node)
    required_bins = np.full(len(candidates.start), params.n_bins)
    for max_rows in _SMALL_NODE_ROWS:
        required_bins[node_sizes <= max_rows] = min(max_rows, params.n_bins)
    for n_bins in np.flatnonzero(np.bincount(required_bins)).tolist():
        mask = required_bins == n_bins
        nodes, rows = (
            (np.arange(len(mask)), samples)
            if mask.all()
            else _select_nodes(mask, samples)
        )
        batch_size = 1 + _HISTOGRAM_CELLS // max(
            n_bins * params.n_tried, params.n_features // 4
        )
        for start in range(0, len(nodes), batch_size):
            batch = _slice_rows(
                rows, slice(*rows.node.searchsorted([start, start + batch_size]))
            )
            batch.node, batch_nodes = (
                batch.node - start,
                nodes[start : start + batch_size],
            )
            if n_bins < params.n_bins:
                yield batch_nodes, binned.small_splits(
                    batch, candidates.of(batch_nodes), n_bins
                )
            else:
                yield batch_nodes, best_splits(
                    binned.histogram(batch, candidates.of(batch_nodes)),
                    params.min_leaf_rows,
                )


def _select_nodes(mask: np.ndarray, samples: Columns) -> tuple[np.ndarray, Columns]:
    """Return the selected nodes and their samples, with ``node`` reindexed within the selection."""
    samples = samples[mask[samples.node]]
    samples.node = (mask.cumsum() - 1)[samples.node]
    return np.flatnonzero(mask), samples
