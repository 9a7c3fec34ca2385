"""Graph algorithms over a table of edges ``a``, ``b`` between bigint nodes.

Chains of analogues are long, so a traversal that takes one Spark job per hop would be slow.
Components are instead found by contraction, in a number of rounds logarithmic in their size. The
same contraction orders the edges by locality, and the ordered edges are partitioned into blocks of
bounded size. In each round of a traversal, every active block propagates its updates as far as its
own edges reach, and a join passes them on to the blocks that share a node with it.
"""

import logging
import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry import arrays
from ligandry.operators.skew import Lookup
from ligandry.session import (
    materialize,
    distribute_package,
    get_compute_partition_count,
)

EDGES_PER_BLOCK = 1_000_000

_MIN_HUB_EDGES = 16

logger = logging.getLogger(__name__)


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")


def with_endpoint_values(
    edges: DataFrame, node_values: Lookup, column: str
) -> DataFrame:
    """Add ``of_a`` and ``of_b``: ``column`` looked up in ``node_values`` by each endpoint's ``node``."""
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_values = node_values.select(
            f"node AS {endpoint}", f"{column} AS of_{endpoint}"
        )
        edges = endpoint_values.join_to(edges, [endpoint], salt_by=other_endpoint)
    return edges


def connected_components(edges: DataFrame, lineage: bool = False) -> Lookup:
    """Return a ``component`` label for each ``node`` in the edge table.

    Each round merges the nodes that share the same minimum hash over themselves and their neighbours
    (Łącki, Mirrokni and Włodarczyk 2018), until no edge is left. The hash of a bigint is
    one-to-one, so it serves as the merged node's id. A node's ``lineage`` lists the nodes that it
    was merged into, most recent first.
    """
    merge_maps = []
    remaining_edges = Lookup.store(edges.select("a", "b"))
    while not merge_maps or remaining_edges.n_rows:
        min_hash = F.expr("least(xxhash64(node), min(xxhash64(other))) AS merged")
        merge_maps.append(
            Lookup.store(
                symmetrise_edges(remaining_edges.rows).groupBy("node").agg(min_hash)
            )
        )
        remaining_edges = Lookup.store(
            with_endpoint_values(remaining_edges.rows, merge_maps[-1], "merged")
            .where("of_a != of_b")
            .selectExpr("least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b")
            .distinct()
        )
    logger.info("Components took %d rounds", len(merge_maps))

    # Components that converged early are hashed as many times as the rest, so labels cannot collide.
    converged_label_sql = "merged"
    labels = merge_maps.pop().select(
        "node", "merged AS component", *["array() AS lineage"] * lineage
    )
    for merge_map in reversed(merge_maps):
        converged_label_sql = f"xxhash64({converged_label_sql})"
        merged_labels = labels.select("node AS merged", "* EXCEPT (node)")
        labels = Lookup.store(
            merged_labels.join_to(
                merge_map.rows, ["merged"], "left", salt_by="node"
            ).selectExpr(
                "node",
                f"coalesce(component, {converged_label_sql}) AS component",
                *["concat(coalesce(lineage, array()), array(merged)) AS lineage"]
                * lineage,
            )
        )
    return labels


def _partition_edges(
    edges: DataFrame, colocate_by: Sequence[str], block_edges: int
) -> DataFrame:
    """Assign each edge a ``block``. Edges with equal ``colocate_by`` columns share a block."""
    components = connected_components(edges, lineage=True).select(
        "node AS b", "* EXCEPT (node)"
    )
    n_ranges = math.ceil(edges.count() / block_edges)
    n_tasks = get_compute_partition_count(edges.sparkSession)
    block_sql = f"bigint(spark_partition_id()) * {n_tasks} + pmod(component, {n_tasks}) AS block"
    return materialize(
        components.join_to(edges, ["b"], salt_by="a")
        .repartitionByRange(max(n_ranges, 1), "component", "lineage", *colocate_by)
        .selectExpr(block_sql, "a", "b")
    )


def _settle(
    blocks: DataFrame,
    facts: DataFrame,
    advance: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Propagate the node states in ``facts`` until convergence, keeping the minimum per node.

    ``advance`` takes a block's edges and the current states of its nodes, and returns the updates.
    """
    distribute_package(blocks.sparkSession)
    block_nodes = materialize(
        blocks.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    )
    schema = facts.withColumn("source", F.lit(0).cast("bigint")).schema.toNullable()
    min_state = F.min(F.struct(*facts.drop("node").columns)).alias("least")

    def advance_block(key: tuple, edges: pa.Table, known: pa.Table) -> pa.Table:
        updates = advance(edges, known)
        return updates.append_column("source", pa.repeat(key[0], len(updates)))

    active_blocks = Lookup.store(
        block_nodes.join(facts, "node", "semi").select("block").distinct()
    )
    for n_rounds in count():
        if not active_blocks.n_rows:
            logger.info("The search took %d rounds", n_rounds)
            return facts
        edges = active_blocks.join_to(blocks, ["block"], "semi").groupBy("block")
        known = active_blocks.join_to(block_nodes, ["block"], "semi").join(
            facts, "node"
        )
        known = known.withColumnRenamed("block", "its_block").groupBy("its_block")
        updates = materialize(edges.cogroup(known).applyInArrow(advance_block, schema))
        facts = facts.union(updates.drop("source")).groupBy("node").agg(min_state)
        facts = materialize(facts.select("node", "least.*"))
        affected = block_nodes.join(updates, "node").where("block != source")
        active_blocks = Lookup.store(affected.select("block").distinct())


class _AdjacencyBlock:
    """A block's directed edges, grouped by tail node. Nodes are indexed from 0."""

    def __init__(self, tails: np.ndarray, heads: np.ndarray):
        self.nodes, endpoints = np.unique(np.stack([tails, heads]), return_inverse=True)
        tails, self.heads = endpoints[:, endpoints[0].argsort()]
        self._starts = arrays.offsets(tails, len(self.nodes))

    def arcs_from(self, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        arc_idx, frontier_idx = arrays.rows_of(self._starts, frontier)
        return frontier[frontier_idx], self.heads[arc_idx]


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the ``distance`` and ``origin`` of the nearest source for each reachable ``node``.

    Ties go to the lowest ``origin``. ``edges`` must be materialized, and ``sources`` has one row per
    ``node``, with its ``origin``.
    """
    initial_states = materialize(sources.selectExpr("node", "0 AS distance", "origin"))
    reached = _settle(
        _partition_edges(edges, ["b", "a"], block_edges),
        initial_states,
        _relax_distances,
    )
    return reached.select("node", "origin", "distance")


def _relax_distances(edges: pa.Table, known: pa.Table) -> pa.Table:
    a = edges["a"].to_numpy()
    b = edges["b"].to_numpy()
    block = _AdjacencyBlock(np.concatenate([a, b]), np.concatenate([b, a]))
    # Encode the cost as a single integer that sorts by distance and then by origin.
    origins, origin_ranks = np.unique(known["origin"].to_numpy(), return_inverse=True)
    cost = np.full(len(block.nodes), np.iinfo(np.int64).max)
    frontier = block.nodes.searchsorted(known["node"].to_numpy())
    cost[frontier] = (
        known["distance"].to_numpy().astype(np.int64) * len(origins) + origin_ranks
    )
    initial_cost = cost.copy()
    while len(frontier):
        tails, heads = block.arcs_from(frontier)
        candidate_cost = cost[tails] + len(origins)
        frontier = np.unique(heads[candidate_cost < cost[heads]])
        np.minimum.at(cost, heads, candidate_cost)
    distances, origin_ranks = np.divmod(cost[cost < initial_cost], len(origins))
    columns = [
        block.nodes[cost < initial_cost],
        distances.astype(np.int32),
        origins[origin_ranks],
    ]
    return pa.table(columns, ["node", "distance", "origin"])


def assign_greedy_centres(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Cluster the nodes greedily and return the ``centre`` of each non-centre ``node``.

    Nodes are visited by descending ``weight`` and then by id. An unassigned node becomes the centre
    of its unassigned neighbours. ``edges`` must be materialized, with each edge directed from the
    node ``a`` that is visited first and carrying that node's ``weight``.

    A node is resolved in the one block that holds all its incoming edges, so hubs are split first.
    """
    endpoints = edges.selectExpr("stack(2, a, false, b, true) AS (node, is_preceded)")
    roots = (
        endpoints.groupBy("node")
        .agg(F.expr("NOT any(is_preceded) AS is_centre"))
        .where("is_centre")
    )
    split_edges = _split_hub_nodes(
        edges.select("a", "b"), max(block_edges // 2, _MIN_HUB_EDGES)
    )
    resolved = _settle(
        _partition_edges(split_edges, ["b"], block_edges),
        materialize(roots),
        _resolve_centres,
    )
    return (
        Lookup.store(resolved.where("is_centre").selectExpr("node AS a"))
        .join_to(edges, ["a"], "semi", salt_by="b")
        .groupBy(F.expr("b AS node"))
        .agg(F.expr("min_by(a, struct(-weight, a)) AS centre"))
    )


def _split_hub_nodes(edges: DataFrame, max_in_degree: int) -> DataFrame:
    """Limit each node to ``max_in_degree`` incoming edges without changing which nodes are centres.

    A hub's incoming edges are hashed into buckets, each routed to it through two synthetic nodes.
    The first is a centre if no node in the bucket is, and so the second is a centre if any is.
    """
    while True:
        hubs = Lookup.store(
            edges.groupBy("b").count().where(f"count > {max_in_degree}")
        )
        if not hubs.n_rows:
            return edges
        bucket = F.expr(f"pmod(xxhash64(a, b), ceil(2 * count / {max_in_degree}))")
        bucketed = materialize(
            hubs.join_to(edges, ["b"], "left", "a").withColumn("share", bucket)
        )
        buckets = bucketed.where("share IS NOT NULL").select("b", "share").distinct()
        first_id, second_id = _synthetic_node_ids_sql(buckets, edges)
        rerouted_edges = bucketed.selectExpr(
            "a", f"IF(share IS NULL, b, {first_id}) AS b"
        ).distinct()
        synthetic_edges = buckets.selectExpr(
            f"stack(2, {first_id}, {second_id}, {second_id}, b)"
        )
        edges = materialize(rerouted_edges.union(synthetic_edges))


def _synthetic_node_ids_sql(buckets: DataFrame, edges: DataFrame) -> tuple[str, str]:
    """Return SQL for two collision-free node ids per bucket (``share``) of each hub ``b``."""
    nodes = symmetrise_edges(edges).select("node").distinct()
    for seed in count(step=2):
        first_id, second_id = (f"xxhash64(b, share, {seed + n})" for n in range(2))
        grouped_ids = nodes.union(
            buckets.selectExpr(f"stack(2, {first_id}, {second_id})")
        ).groupBy("node")
        if grouped_ids.count().where("count > 1").isEmpty():
            return first_id, second_id


def _resolve_centres(edges: pa.Table, known: pa.Table) -> pa.Table:
    """Mark a node as a member once any predecessor is a centre, or a centre once all are members."""
    block = _AdjacencyBlock(edges["a"].to_numpy(), edges["b"].to_numpy())
    remaining_in_degree = np.bincount(block.heads, minlength=len(block.nodes))
    is_resolved, is_centre = np.zeros((2, len(block.nodes)), bool)
    frontier = block.nodes.searchsorted(known["node"].to_numpy())
    is_resolved[frontier], is_centre[frontier] = True, known["is_centre"].to_numpy()
    was_unresolved = ~is_resolved
    while len(frontier):
        tails, heads = block.arcs_from(frontier)
        np.subtract.at(remaining_in_degree, heads[~is_centre[tails]], 1)
        can_resolve = is_centre[tails] | (remaining_in_degree[heads] == 0)
        frontier = np.unique(heads[can_resolve & ~is_resolved[heads]])
        is_resolved[frontier], is_centre[frontier] = (
            True,
            remaining_in_degree[frontier] == 0,
        )
    is_new = is_resolved & was_unresolved
    return pa.table([block.nodes[is_new], is_centre[is_new]], ["node", "is_centre"])
