"""Tests for graph algorithms on worst-case topologies: a long chain and a high-degree hub."""

import logging
from collections import Counter, defaultdict
from graphlib import TopologicalSorter

import pytest

from ligandry.operators import graphs, skew
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of

CHAIN_LENGTH = 3000
HUB_ID = 10**6
CHAIN_EDGES = [(n, n + 1) for n in range(CHAIN_LENGTH)]
STAR_EDGES = [(HUB_ID, HUB_ID + n) for n in range(1, CHAIN_LENGTH)]


@pytest.fixture
def edges(spark):
    return create_small_dataframe(
        spark, CHAIN_EDGES + STAR_EDGES, "a bigint, b bigint"
    ).repartition(3)


@pytest.fixture
def rounds(caplog):
    """Return a callable that lists the round counts logged so far."""
    caplog.set_level(logging.INFO, graphs.__name__)
    return lambda: [
        record.args[0] for record in caplog.records if record.name == graphs.__name__
    ]


def test_connected_components_converge_in_logarithmic_rounds(edges, rounds):
    sizes_df = graphs.connected_components(edges).rows.groupBy("component").count()
    assert sorted(n for _, n in rows_of(sizes_df)) == [CHAIN_LENGTH, CHAIN_LENGTH + 1]
    assert rounds()[0] <= 16


def test_hub_too_large_to_broadcast_is_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    components_df = graphs.connected_components(
        create_small_dataframe(spark, STAR_EDGES, "a bigint, b bigint")
    ).rows
    assert [n for _, n in rows_of(components_df.groupBy("component").count())] == [
        CHAIN_LENGTH
    ]


def test_distances_propagate_across_blocks_in_few_rounds(spark, edges, rounds):
    sources = [(0, 9), (CHAIN_LENGTH, 7), (HUB_ID + 1, 8)]
    sources = create_small_dataframe(spark, sources, "node bigint, origin bigint")
    expected = [
        (n, *min((n, 9), (CHAIN_LENGTH - n, 7))) for n in range(CHAIN_LENGTH + 1)
    ]
    expected += [
        (HUB_ID, 1, 8),
        (HUB_ID + 1, 0, 8),
        *[(b, 2, 8) for _, b in STAR_EDGES[1:]],
    ]
    actual_df = graphs.find_nearest_sources(edges, sources, block_edges=1500)
    assert_same_rows(actual_df.select("node", "distance", "origin"), expected)
    assert len(rounds()) == 2 and sum(rounds()) <= 32


def test_centres_are_assigned_across_blocks_in_few_rounds(edges, rounds):
    actual_df = graphs.assign_greedy_centres(
        edges.selectExpr("*", "1 AS weight"), block_edges=1500
    )
    assert_same_rows(actual_df, [(b, a) for a, b in CHAIN_EDGES[::2] + STAR_EDGES])
    assert len(rounds()) == 2 and sum(rounds()) <= 32


def test_incoming_hub_edges_are_distributed_across_blocks(spark, monkeypatch):
    """Node 0 is the only centre among the two hubs' predecessors, and it links to just one hub."""
    pairs = [(n, n + 1) for n in range(0, 2 * CHAIN_LENGTH, 2)]
    hub_edges = [(member, hub) for _, member in pairs for hub in (HUB_ID, HUB_ID + 2)]
    extra_edges = [(HUB_ID, HUB_ID + 1), (0, HUB_ID + 2), (HUB_ID + 2, HUB_ID + 3)]
    edges_df = create_small_dataframe(
        spark, pairs + hub_edges + extra_edges, "a bigint, b bigint"
    )
    original_settle, block_sizes = graphs._settle, []

    def settle_spy(blocks_df, *args):
        block_sizes.extend(n for _, n in rows_of(blocks_df.groupBy("block").count()))
        return original_settle(blocks_df, *args)

    monkeypatch.setattr(graphs, "_settle", settle_spy)
    actual_df = graphs.assign_greedy_centres(
        edges_df.selectExpr("*", "1 AS weight"), block_edges=1000
    )
    assert_same_rows(actual_df, [(b, a) for a, b in pairs + extra_edges[:2]])
    assert max(block_sizes) <= 2000


def find_expected_centres(edges: list[tuple[int, int]]) -> set[int]:
    predecessors, centres = defaultdict(set), set()
    for a, b in edges:
        predecessors[b].add(a)
    for node in TopologicalSorter(predecessors).static_order():
        if centres.isdisjoint(predecessors[node]):
            centres.add(node)
    return centres


def test_hub_splitting_preserves_centres_with_nested_hubs_and_duplicate_edges(spark):
    colliding_id = spark.sql(f"SELECT xxhash64({HUB_ID}L, 0L, 0)").first()[0]
    input_edges = (
        [(0, n) for n in range(1, 400)] + [(colliding_id, 1)] * 40 + [(400, HUB_ID + 1)]
    )
    input_edges += [(n, hub) for n in range(1, 400) for hub in (HUB_ID, HUB_ID + 1)]
    split_edges = rows_of(
        graphs._split_hub_nodes(
            create_small_dataframe(spark, input_edges, "a bigint, b bigint"), 16
        )
    )
    assert max(Counter(b for _, b in split_edges).values()) <= 16
    assert all(b != colliding_id for _, b in split_edges)
    nodes = {node for edge in input_edges for node in edge}
    assert (
        find_expected_centres(split_edges) & nodes
        == find_expected_centres(input_edges)
        == {0, 400, colliding_id, HUB_ID}
    )
