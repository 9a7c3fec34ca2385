"""Tests for distributed forest training: top levels from summed histograms, subtrees in tasks."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from ligandry.models import branches, forest, histograms
from ligandry.models.features import Features
from tests.brute_force.forests import get_children, depth_of, group_nodes_by_tree
from tests.helpers import r_squared
from tests.test_models import make_synthetic_training_df
from tests.test_stored_forest import make_noisy_training_df

SMALL_FOREST_SETTINGS = forest.ForestSettings(n_trees=3)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(forest, "MAX_DRIVER_NODES", 0)
    monkeypatch.setattr(branches, "TASK_ROWS", 250)
    monkeypatch.setattr(branches, "_LEAST_BLOCKS", 3)


def assert_consistent(tree: dict, min_leaf_rows: int) -> None:
    child_ids = [
        child["node_id"] for node in tree.values() for child in get_children(tree, node)
    ]
    assert sorted([0, *child_ids]) == sorted(tree) == list(range(len(tree)))
    for node in tree.values():
        assert node["n_draws"] >= min_leaf_rows
        if children := get_children(tree, node):
            values, weights = zip(
                *[(child["node_value"], child["n_draws"]) for child in children]
            )
            error_reduction = sum(
                n * (value - node["node_value"]) ** 2
                for value, n in zip(values, weights)
            )
            assert sum(weights) == node["n_draws"] and node["node_id"] < node["left_id"]
            assert fmean(values, weights) == pytest.approx(node["node_value"], abs=1e-9)
            assert error_reduction == pytest.approx(node["error_removed"])


def test_large_forest_is_trained_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    model = forest.fit_model(df := make_synthetic_training_df(spark, 6000), "id")
    roots = model.nodes.rows.where("node_id = 0").collect()
    assert len({root.node_value for root in roots}) == len(roots) == 100
    assert fmean(root.n_draws for root in roots) == pytest.approx(6000, rel=0.01)
    assert r_squared(model.predict(df).collect()) > 0.99


@pytest.mark.parametrize("features_per_split", ["all", "onethird"])
def test_distributed_training_is_independent_of_partitioning(
    spark, small_tasks, features_per_split
):
    df = make_noisy_training_df(spark, 700)
    settings = replace(
        SMALL_FOREST_SETTINGS,
        max_depth=7,
        min_leaf_rows=3,
        features_per_split=features_per_split,
    )
    trees, repartitioned_trees = (
        group_nodes_by_tree(
            forest.fit_model(input_df, "id", settings=settings).nodes.rows
        )
        for input_df in (df, df.repartition(7, "tpsa"))
    )
    assert trees == repartitioned_trees and sorted(trees) == [1, 2, 3]
    for tree in trees.values():
        assert_consistent(tree, 3)
        assert depth_of(tree) == 7


def test_constant_labels_produce_single_node_trees(spark, small_tasks):
    df = make_synthetic_training_df(spark, 700).selectExpr(
        "* EXCEPT (activity)", "6.1D AS activity"
    )
    assert forest.fit_model(
        df, "id", settings=SMALL_FOREST_SETTINGS
    ).nodes.tree_sizes == [1, 1, 1]


def test_distributed_training_distinguishes_fingerprint_specs(spark, small_tasks):
    df = spark.range(700).selectExpr(
        "id",
        "IF(id % 2 = 0, 'a', 'b') AS fp_spec",
        "IF(id % 50 = 1, NULL, array(int(id % 3), 5, 5, NULL, int(10 + id % 5))) AS on_bits",
        "IF(id % 2 = 0 AND id % 3 = 1, 9D + id % 5, 3D) AS activity",
    )
    bit_features = Features(
        [f"{spec}:{bit}" for spec in "ab" for bit in range(15)], are_bits=True
    )
    model = forest.fit_model(df, "id", bit_features, SMALL_FOREST_SETTINGS)
    assert r_squared(model.predict(df).collect()) == pytest.approx(1)
    for tree in group_nodes_by_tree(model.nodes.rows).values():
        assert_consistent(tree, 1)


def test_node_split_minimises_squared_error():
    rng = np.random.default_rng(5)
    bins = rng.integers(6, size=(80, 4))
    labels = rng.normal(size=80)
    weights = rng.integers(1, 4, 80)
    codes = pa.FixedSizeListArray.from_arrays(bins.ravel(), 4)
    block = pa.table({"activity": labels, "codes": codes, "n_draws": weights})
    root = next(
        histograms.grow_subtree(
            block, histograms.TreeParams(False, 4, 6, 4, 9, 1), 0, rng
        )
    )

    def compute_split_error(feature: int, threshold_bin: int) -> float:
        left_mask = bins[:, feature] <= threshold_bin
        child_labels = [
            labels[mask].repeat(weights[mask]) for mask in (left_mask, ~left_mask)
        ]
        return sum(len(values) * values.var() for values in child_labels)

    best_split = min(np.ndindex(4, 5), key=lambda split: compute_split_error(*split))
    assert (root.feature[0], root.bin[0]) == best_split
