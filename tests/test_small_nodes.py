"""Tests for small decision tree nodes, whose histograms omit empty bins."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ligandry.models import histograms


@pytest.mark.parametrize(("n_tried", "min_leaf_rows"), [(6, 1), (2, 1), (6, 3)])
def test_sparse_histograms_build_same_tree_with_fewer_cells(
    monkeypatch, n_tried, min_leaf_rows
):
    rng = np.random.default_rng(1)
    tree_params = (False, 6, 32, n_tried, 30, min_leaf_rows)
    bins = rng.integers([32, 32, 32, 3, 2, 1], size=(2000, 6), dtype=np.uint8)
    labels = rng.normal(size=2000).round(1)
    sample_weights = rng.integers(1, 4, 2000)
    training_data = pa.table(
        {"activity": labels, "codes": list(bins), "n_draws": sample_weights}
    )

    def grow_tree() -> tuple[dict, int]:
        with patch.object(
            histograms, "best_splits", wraps=histograms.best_splits
        ) as best_splits_spy:
            tree_rng = np.random.default_rng(2)
            root, *descendants = histograms.grow_subtree(
                training_data, histograms.TreeParams(*tree_params), 0, tree_rng
            )
        tree = sum(descendants, root)
        tree.bin[tree.left < 0] = -1
        columns = {name: column.tolist() for name, column in vars(tree).items()}
        return columns, sum(
            call.args[0].size for call in best_splits_spy.call_args_list
        )

    tree, n_cells = grow_tree()
    monkeypatch.setattr(histograms, "_SMALL_NODE_ROWS", ())
    baseline_tree, n_baseline_cells = grow_tree()
    assert tree == baseline_tree
    assert n_cells < 0.6 * n_baseline_cells
