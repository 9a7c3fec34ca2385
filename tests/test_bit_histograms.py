"""Tests for trees on fingerprint bits, where large nodes read only their candidate split bits."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ligandry.arrays import Columns
from ligandry.models import histograms

RULES = histograms.TreeParams(
    True, n_features=400, n_bins=2, n_tried=20, max_depth=12, min_leaf_rows=40
)


@pytest.fixture(scope="module")
def examples() -> tuple[np.ndarray, pa.Table]:
    rng = np.random.default_rng(3)
    bits = rng.random((3000, RULES.n_features)) < 0.04
    labels = bits @ rng.normal(size=RULES.n_features)
    codes = list(map(np.flatnonzero, bits))
    return bits, pa.table(
        {"activity": labels, "codes": codes, "n_draws": np.ones(len(bits), int)}
    )


def test_large_node_histogram_avoids_reading_all_bits(examples):
    (bits, block), rng = examples, np.random.default_rng(4)
    row_ids = rng.permutation(len(bits))[:2000]
    node_ids = np.repeat([0, 1, 2], [10, 1970, 20])
    weights = rng.integers(1, 4, len(row_ids)).astype(float)
    samples = Columns(
        row=row_ids,
        node=node_ids,
        n=weights,
        total=weights * block["activity"].to_numpy()[row_ids],
    )
    trials = RULES.trials(rng, 4)
    with patch.object(histograms, "rows_of", wraps=histograms.rows_of) as rows_of_spy:
        actual = RULES.binned(block).histogram(samples, trials)
    assert sum(len(call.args[1]) for call in rows_of_spy.call_args_list) == 30
    for node_id in range(4):
        node_samples = samples[node_ids == node_id]
        is_set = bits[node_samples.row][:, trials.feature(node_id, np.arange(20))]
        values = [node_samples.n, node_samples.total]
        assert actual[:, :, node_id] == pytest.approx(
            np.stack([values @ ~is_set, values @ is_set], 1)
        )


def test_leaf_lookup_avoids_level_by_level_traversal(examples):
    bits, block = examples
    root, *lower_levels = histograms.grow_subtree(
        block, RULES, 0, np.random.default_rng(5)
    )
    tree = sum(lower_levels, root)
    rows = np.arange(0, len(bits), 2)

    def find_leaf(row: int, node: int = 0) -> int:
        while tree.left[node] >= 0:
            node = tree.left[node] + bits[row, tree.feature[node]]
        return node

    with patch.object(histograms, "_walked", None):
        assert RULES.binned(block).leaf_of(rows, tree).tolist() == list(
            map(find_leaf, rows)
        )
    assert RULES.binned(block).leaf_of(rows[:5], tree).tolist() == list(
        map(find_leaf, rows[:5])
    )
