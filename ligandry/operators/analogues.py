"""Similarity graph operators: analogue series, clustering, activity cliffs and hit expansion.

Inputs are materialized tables with one row per ``compound_id``. Compounds with identical
fingerprints share one node, so a large group of duplicates adds no edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import double
from ligandry.operators import graphs
from ligandry.operators.fingerprints import with_representatives
from ligandry.operators.screening import STRICT_THRESHOLD
from ligandry.operators.similarity_joins import find_similar_pairs
from ligandry.operators.skew import Lookup, salted_join
from ligandry.session import materialize


def _build_analogue_graph(
    prints: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the compounds with their ``node``, and the edges between nodes."""
    members = with_representatives(prints)
    pairs = find_similar_pairs(members.where("compound_id = node"), threshold)
    edges = materialize(pairs.selectExpr("compound_a AS a", "compound_b AS b"))
    return members.drop("fp_spec", "on_bits"), edges


def _get_node_sizes(members: DataFrame) -> DataFrame:
    return members.where("compound_id = node").select("node", "n_copies")


def analogue_series(
    prints: DataFrame, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Return each compound's ``series_id`` (lowest ID in its connected component) and series size."""
    members, edges = _build_analogue_graph(prints, threshold)
    components = materialize(
        graphs.connected_components(edges).join_to(_get_node_sizes(members), ["node"])
    )
    series = components.groupBy("component").agg(
        F.expr("min(node) AS series_id"), F.expr("sum(n_copies) AS series_size")
    )
    node_series = salted_join(
        components.drop("n_copies"), series, ["component"], "node"
    )
    return salted_join(
        members, node_series, ["node"], "compound_id", "left"
    ).selectExpr(
        "compound_id",
        "coalesce(series_id, node) AS series_id",
        "coalesce(series_size, n_copies) AS series_size",
    )


def sphere_exclusion(
    prints: DataFrame,
    threshold: float = STRICT_THRESHOLD,
    block_edges: int = graphs.EDGES_PER_BLOCK,
) -> DataFrame:
    """Return each compound's ``n_neighbours``, ``centre_id`` and ``cluster_size`` (Butina 1999).

    The result is identical to the sequential algorithm: visit compounds by descending neighbour
    count, and cluster each unassigned compound with its unassigned neighbours.
    """
    members, edges = _build_analogue_graph(prints, threshold)
    sizes = _get_node_sizes(members)
    neighbour_counts = (
        Lookup.store(sizes.toDF("other", "n_other"))
        .join_to(graphs.symmetrise_edges(edges), ["other"], salt_by="node")
        .groupBy("node")
        .agg(F.expr("sum(n_other) AS n_around"))
    )
    n_neighbours = "n_copies - 1 + nvl(n_around, 0) AS n_neighbours"
    nodes = sizes.join(neighbour_counts, "node", "left").selectExpr(
        *sizes.columns, n_neighbours
    )
    nodes = Lookup.store(nodes)
    a_first = "of_a > of_b OR of_a = of_b AND a < b"
    directed_edges = graphs.with_endpoint_values(
        edges, nodes, "n_neighbours"
    ).selectExpr(
        f"IF({a_first}, a, b) AS a",
        f"IF({a_first}, b, a) AS b",
        "greatest(of_a, of_b) AS weight",
    )
    centres = graphs.assign_greedy_centres(materialize(directed_edges), block_edges)
    assignments = nodes.rows.join(centres, "node", "left")
    assignments = materialize(
        assignments.withColumn("centre_id", F.expr("coalesce(centre, node)"))
    )
    clusters = assignments.groupBy("centre_id").agg(
        F.expr("sum(n_copies) AS cluster_size")
    )
    node_clusters = salted_join(
        assignments.drop("n_copies"), clusters, ["centre_id"], "node"
    )
    return salted_join(members, node_clusters, ["node"], "compound_id").select(
        "compound_id", "n_neighbours", "centre_id", "cluster_size"
    )


def expand_hits(
    prints: DataFrame,
    starts: str,
    threshold: float = STRICT_THRESHOLD,
    block_edges: int = graphs.EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the compounds reachable by iterative screening from seeds matching the ``starts`` filter.

    ``round_no`` is the number of rounds needed, and ``origin_id`` the lowest seed ID at that distance.
    """
    members, edges = _build_analogue_graph(prints, threshold)
    seeds = (
        members.where(starts).groupBy("node").agg(F.expr("min(compound_id) AS origin"))
    )
    reachable = graphs.find_nearest_sources(edges, seeds, block_edges)
    # A duplicate of a seed is one round away from both that seed and any adjacent seeds.
    adjacent_seeds = (
        Lookup.store(seeds.toDF("other", "origin"))
        .join_to(graphs.symmetrise_edges(edges), ["other"], salt_by="node")
        .groupBy("node")
        .agg(F.expr("min(origin) AS origin_beside"))
    )
    node_origins = reachable.join(adjacent_seeds, "node", "left")
    return salted_join(members, node_origins, ["node"], "compound_id").selectExpr(
        "compound_id",
        f"IF({starts}, 0, greatest(distance, 1)) AS round_no",
        f"IF({starts}, compound_id, least(origin, origin_beside)) AS origin_id",
    )


def find_activity_cliffs(
    measurements: DataFrame, threshold: float = STRICT_THRESHOLD, min_gap: float = 2
) -> DataFrame:
    """Return pairs of close analogues whose ``activity`` differs by at least ``min_gap``."""
    activities = Lookup.store(
        measurements.selectExpr("compound_id AS node", "activity")
    )
    pairs = find_similar_pairs(
        measurements, threshold, differing_by={"activity": min_gap - 1e-6}
    )
    pairs = materialize(
        pairs.selectExpr("compound_a AS a", "compound_b AS b", "similarity")
    )
    return (
        graphs.with_endpoint_values(pairs, activities, "activity")
        .selectExpr(
            "IF(of_a > of_b, a, b) AS stronger_id",
            "IF(of_a > of_b, b, a) AS weaker_id",
            "similarity",
            "round(abs(of_a - of_b), 6) AS activity_gap",
        )
        .where(f"activity_gap >= {double(min_gap)}")
    )
