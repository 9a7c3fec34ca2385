"""Tests for the random forest node table: training in sub-forests and scoring in blocks."""

import pickle
import shutil
import weakref
from dataclasses import replace
from statistics import correlation, fmean
from threading import Barrier

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.models import forest, node_table
from ligandry.models.features import Features
from ligandry.models.forest import ForestSettings
from ligandry.models.node_table import NODE_BYTES, NodeTable
from ligandry.plans import modelling
from tests.brute_force.forests import (
    get_children,
    depth_of,
    explain_prediction,
    group_nodes_by_tree,
)
from tests.brute_force.library import ReferenceLibrary, is_finite_number
from tests.helpers import assert_same_rows, get_query_plan, r_squared, rows_of
from tests.test_models import make_synthetic_training_df

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, trees_per_grove=2)


def make_noisy_training_df(spark, n_rows: int):
    return make_synthetic_training_df(spark, n_rows).withColumn(
        "activity", F.expr("logp + hash(id) / 1e8")
    )


def spy_on_fit(monkeypatch, on_fit) -> None:
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, train_df):
        on_fit(subforest := original_fit(estimator, train_df))
        return subforest

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)


def with_block_size(model, n_nodes: int):
    return replace(model, nodes=replace(model.nodes, block_bytes=n_nodes * NODE_BYTES))


@pytest.fixture(scope="module")
def small(spark):
    """Return a small fitted model and the MLlib sub-forests it was built from."""
    subforests = []
    with pytest.MonkeyPatch.context() as patch:
        spy_on_fit(patch, subforests.append)
        return (
            forest.fit_model(
                make_noisy_training_df(spark, 200), "id", settings=SMALL_FOREST_SETTINGS
            ),
            subforests,
        )


def test_predictions_match_mllib(spark, small):
    (model, subforests), df = small, make_noisy_training_df(spark, 500)
    expected = dict.fromkeys(range(500), 0)
    for subforest in subforests:
        weight = (
            subforest.getNumTrees
            / SMALL_FOREST_SETTINGS.n_trees
            * forest.compute_label_scale(model.label_range)
        )
        for row in (
            subforest.transform(Features().assemble(df))
            .select("id", "prediction")
            .collect()
        ):
            expected[row.id] += row.prediction * weight
    assert_same_rows(model.predict(df).select("id", "prediction"), expected.items())
    assert "Exchange" not in get_query_plan(model.predict(df))


def test_blocks_smaller_than_one_tree_give_identical_results(spark, small):
    base_model = small[0]
    df = make_noisy_training_df(spark, 300)
    n_nodes = min(base_model.nodes.tree_sizes) // 2 - 1
    small_block_model = with_block_size(base_model, n_nodes)
    results = [
        sorted(rows_of(model.explain(df, "id")))
        for model in (base_model, small_block_model)
    ]
    assert (
        results[0] == results[1]
        and len(small_block_model.nodes.block_starts)
        > 2 * SMALL_FOREST_SETTINGS.n_trees
    )
    assert (
        len(pickle.dumps(small_block_model.nodes.block(n_nodes)))
        < n_nodes * NODE_BYTES + 1000
    )
    two_block_model = with_block_size(base_model, sum(base_model.nodes.tree_sizes[:3]))
    assert sorted(rows_of(two_block_model.predict(df))) == sorted(
        rows_of(base_model.predict(df))
    )


def test_sequential_training_releases_each_subforest_and_builds_identical_trees(
    spark, small, monkeypatch
):
    live_subforests = weakref.WeakSet()
    live_counts = []
    spy_on_fit(
        monkeypatch,
        lambda model: (
            live_subforests.add(model),
            live_counts.append(len(live_subforests)),
        ),
    )
    monkeypatch.setattr(forest, "MAX_GROWING_NODES", 0)
    sequential_model = forest.fit_model(
        make_noisy_training_df(spark, 200), "id", settings=SMALL_FOREST_SETTINGS
    )
    assert live_counts == [1, 1, 1] and not live_subforests
    assert group_nodes_by_tree(sequential_model.nodes.rows) == group_nodes_by_tree(
        small[0].nodes.rows
    )


def test_subforest_sizes_and_seeds_are_independent_of_row_count(
    spark, small, monkeypatch
):
    spy_on_fit(monkeypatch, (six_row_subforests := []).append)
    forest.fit_model(
        make_noisy_training_df(spark, 6), "id", settings=SMALL_FOREST_SETTINGS
    )
    layouts = [
        {(m.getSeed(), m.getNumTrees) for m in subforests}
        for subforests in (six_row_subforests, small[1])
    ]
    assert layouts[0] == layouts[1] and sorted(n for _, n in layouts[0]) == [1, 2, 2]


def test_splits_are_invariant_to_label_scale(spark, small):
    scaled_df = make_noisy_training_df(spark, 200).withColumn(
        "activity", F.col("activity") * 2.0**-40
    )
    nodes_df = forest.fit_model(
        scaled_df, "id", settings=SMALL_FOREST_SETTINGS
    ).nodes.rows
    rescaled_df = nodes_df.withColumn("node_value", F.col("node_value") * 2.0**40)
    tables = (
        table.drop("error_removed") for table in (rescaled_df, small[0].nodes.rows)
    )
    assert group_nodes_by_tree(next(tables)) == group_nodes_by_tree(next(tables))


def test_importances_equal_normalized_squared_error_reduction(spark, small):
    error_reduction = dict.fromkeys(DESCRIPTORS, 0)
    for tree in group_nodes_by_tree(small[0].nodes.rows).values():
        for node in tree.values():
            for child in get_children(tree, node):
                delta = child["node_value"] - node["node_value"]
                error_reduction[node["feature"]] += child["n_draws"] * delta**2
    expected = [
        (name, error / sum(error_reduction.values()))
        for name, error in error_reduction.items()
    ]
    assert_same_rows(
        forest.importances(spark, small[0]).select("feature", "importance"), expected
    )


def test_load_model_rejects_incomplete_or_missing_node_table(spark, small, tmp_path):
    forest.save_model(spark, small[0], model_dir := str(tmp_path))
    forest.save_model(spark, forest.load_model(spark, model_dir), model_dir)
    assert (
        forest.load_model(spark, model_dir).nodes.tree_sizes
        == small[0].nodes.tree_sizes
    )
    max(
        (tmp_path / "nodes").glob("*.parquet"), key=lambda part: part.stat().st_size
    ).unlink()
    with pytest.raises(forest.IncompleteModelError, match="not those"):
        forest.load_model(spark, model_dir)
    shutil.rmtree(tmp_path / "nodes")
    with pytest.raises(forest.IncompleteModelError, match="lacks"):
        forest.load_model(spark, model_dir)


@pytest.fixture(scope="module")
def stored(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forest")
    return output_dir, group_nodes_by_tree(
        modelling.qsar_forest_table(spark, medium_dir, str(output_dir))
    )


@pytest.fixture(scope="module")
def collection(medium_dir, stored) -> list[dict]:
    rows = ReferenceLibrary(medium_dir).table("external_descriptors")
    for row in rows:
        row["usable"] = all(
            is_finite_number(row[name]) for name in [*DESCRIPTORS, "activity"]
        )
        row |= {
            name: row[name] if is_finite_number(row[name]) else 0
            for name in DESCRIPTORS
        }
        row["credits"], row["baseline"], row["prediction"] = explain_prediction(
            stored[1], row
        )
    return rows


def test_stored_nodes_form_100_consistent_deep_trees(spark, stored):
    output_dir, trees = stored
    assert (
        sorted(trees) == list(range(1, 101)) and max(map(depth_of, trees.values())) > 15
    )
    for tree in trees.values():
        child_ids = [
            child["node_id"]
            for node in tree.values()
            for child in get_children(tree, node)
        ]
        assert sorted([0, *child_ids]) == sorted(tree)
        for node in tree.values():
            if not (children := get_children(tree, node)):
                assert node["threshold"] is node["left_id"] is node["right_id"] is None
                continue
            values, sample_counts = zip(
                *[(child["node_value"], child["n_draws"]) for child in children]
            )
            assert sum(sample_counts) == node["n_draws"]
            assert abs(fmean(values, sample_counts) - node["node_value"]) < 1e-9
    metrics = (
        spark.read.parquet(str(output_dir / "metrics"))
        .where("split_name = 'train'")
        .first()
    )
    roots = [tree[0] for tree in trees.values()]
    assert fmean(root["n_draws"] for root in roots) == pytest.approx(
        metrics.n_rows, rel=0.05
    )
    assert len({root["node_value"] for root in roots}) == 100


def test_predictions_are_reproducible_from_stored_nodes(spark, stored, collection):
    predictions_df = spark.read.parquet(str(stored[0] / "predictions"))
    assert_same_rows(
        predictions_df, [(row["compound_id"], row["prediction"]) for row in collection]
    )
    assert r_squared([row for row in collection if row["usable"]]) >= 0.75


def test_explanations_match_decision_path_contributions(
    spark, medium_dir, stored, collection
):
    actual_df = modelling.prediction_explanations(
        spark, medium_dir, model=str(stored[0] / "model")
    )
    expected = [
        (
            r["compound_id"],
            name,
            r[name],
            r["credits"][name],
            r["baseline"],
            r["prediction"],
        )
        for r in collection
        for name in DESCRIPTORS
    ]
    assert_same_rows(actual_df, expected)
    tpsa_pairs = [
        (row["tpsa"], row["credits"]["tpsa"]) for row in collection if row["usable"]
    ]
    assert correlation(*zip(*tpsa_pairs)) <= -0.4


def test_next_block_is_prefetched_while_scoring_current_block(
    spark, small, monkeypatch
):
    two_block_model = with_block_size(small[0], sum(small[0].nodes.tree_sizes[:3]))
    barrier = Barrier(2, timeout=30)
    original_block = NodeTable.block
    original_materialize = node_table.materialize

    def fetch_block_with_barrier(table, start):
        if start:
            barrier.wait()
        return original_block(table, start)

    def materialize_with_barrier(df):
        barrier.wait()
        return original_materialize(df)

    monkeypatch.setattr(NodeTable, "block", fetch_block_with_barrier)
    monkeypatch.setattr(node_table, "materialize", materialize_with_barrier)
    df = make_noisy_training_df(spark, 50)
    assert sorted(rows_of(two_block_model.predict(df))) == sorted(
        rows_of(small[0].predict(df))
    )
