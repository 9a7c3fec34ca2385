"""Group near-duplicate embeddings by counting collisions in sorted one-dimensional projections.

Sketches are shuffled to the cells (LSH buckets) of a ``CollisionIndex``, where collisions are
counted for each pair. Only rows in pairs with enough collisions are joined to their vectors for
verification. Each task returns a count and one edge per row, so the full pair list is never emitted.

Large duplicate groups have linear cost. Identical vectors are deduplicated first. Vectors within
half the threshold angle of a hot cell's centroid form a ball, in which every pair is similar by the
triangle inequality. The remaining comparisons in a hot cell are split into tiles of bounded size.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry import arrays
from ligandry.functions.sql import is_present, let
from ligandry.llm.collision_index import (
    SKETCH_SCHEMA,
    CollisionIndex,
    cosine_similarities,
    matrices_by_dimension,
)
from ligandry.operators.graphs import connected_components
from ligandry.operators.skew import Lookup
from ligandry.session import materialize, repartition_for_compute, distribute_package

BLOCK_ROWS = 512

# Maximum number of ball centroids to broadcast. Any other hot cells are compared in tiles.
_MAX_BALLS = 256
# Each shuffled sketch carries its cells from at most this many previous layouts. That skips most
# pairs already compared in an earlier layout; the rest are skipped during verification.
_RECENT_LAYOUTS = 4
_ROUNDING_MARGIN = 1e-9
_CELL_KEY = ["n_dims", "layout", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]


def find_near_duplicates(
    embeddings: DataFrame,
    index: CollisionIndex = CollisionIndex(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the link count and duplicate group of each (``vec_id``, ``embedding``) row.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is
    at least its threshold. ``n_links`` counts directly linked rows, ``component_id`` is the lowest
    id in the connected component, and ``kept`` flags the row with that id. No task holds more than
    ``2 * block_rows`` vectors at once.

    Each input row is returned once, and duplicate rows link to each other. A vector that is null,
    empty or zero, or has a null or non-finite element, has no links. Vectors of different dimensions
    are never linked. A row with a null id is never kept, and rows that share the lowest id are all
    kept. Other columns are ignored, and empty input gives an empty result.
    """
    distribute_package(embeddings.sparkSession)
    is_valid = (
        f"forall(embedding, x -> {is_present('x')}) AND exists(embedding, x -> x != 0)"
    )
    key_sql = f"IF({is_valid}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS key"
    keyed = embeddings.selectExpr("vec_id", "embedding AS vector", key_sql)
    nodes = materialize(
        keyed.where("key IS NOT NULL")
        .groupBy("key", "vector")
        .agg(F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = _find_similarity_links(
        nodes, replace(index, n_vectors=nodes.count()), block_rows
    )
    rows = keyed.select("vec_id", "key", F.spark_partition_id().alias("part"))
    return (
        _find_duplicate_groups(nodes.drop("vector"), links)
        .join_to(rows, ["key"], "left", salt_by="vec_id, part")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(lowest, vec_id) AS component_id",
        )
        .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
    )


def _find_duplicate_groups(nodes: DataFrame, links: DataFrame) -> Lookup:
    """Return ``n_links`` and the group's ``lowest`` id for each ``key`` with links or duplicates."""
    edges = links.where("node != root").selectExpr("node AS a", "root AS b").distinct()
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    link_counts = connected_components(edges).join_to(link_counts, ["node"])
    members = materialize(
        nodes.join(link_counts, "node", "left").where("n_copies > 1 OR n_others > 0")
    )
    min_ids = (
        members.where("n_others > 0")
        .groupBy("component")
        .agg(F.min("first_id").alias("low"))
    )
    return Lookup.store(
        Lookup.store(min_ids)
        .join_to(members, ["component"], "left", salt_by="node")
        .selectExpr(
            "key",
            "n_copies - 1 + zeroifnull(n_others) AS n_links",
            "nvl(low, first_id) AS lowest",
        )
    )


def _find_similarity_links(
    nodes: DataFrame, index: CollisionIndex, block_rows: int
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``n_links`` count."""
    sketch_udf = F.arrow_udf(
        lambda vectors: index.sketch(vectors), SKETCH_SCHEMA
    ).asNondeterministic()
    sketched = nodes.select(
        "*", F.size("vector").alias("n_dims"), sketch_udf("vector").alias("sketch")
    )
    ball_id = _assign_ball_id(sketched, index.threshold, block_rows).alias("ball")
    sketches = materialize(
        sketched.select("node", "n_copies", "n_dims", "sketch.*", ball_id)
    )

    def filter_candidates(key: tuple, rows: pa.Table) -> pa.Table:
        return _Tile(index, key, rows).candidate_rows()

    def verify_candidates(key: tuple, rows: pa.Table) -> pa.Table:
        return _Tile(index, key, rows).links()

    tiled = repartition_for_compute(
        _in_tiles(sketches.drop("n_copies"), block_rows), *_TILE_KEY
    )
    candidates = tiled.groupBy(_TILE_KEY).applyInArrow(filter_candidates, tiled.schema)
    with_vectors = (
        candidates.join(sketches.select("node", "cells"), "node")
        .selectExpr(
            "* EXCEPT (cells, earlier_cells)",
            "slice(cells, 1, layout) AS earlier_cells",
        )
        .join(nodes.select("node", "n_copies", "vector"), "node")
    )
    verified = repartition_for_compute(with_vectors, *_TILE_KEY).groupBy(_TILE_KEY)
    verified = verified.applyInArrow(
        verify_candidates, "node bigint, root bigint, n_links bigint"
    )

    members = sketches.where("ball >= 0")
    totals = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("n")
    )
    ball_links = members.join(F.broadcast(totals), "ball").selectExpr(
        "node", "root", "n - n_copies"
    )
    return materialize(verified.union(ball_links))


def _assign_ball_id(sketched: DataFrame, threshold: float, block_rows: int) -> Column:
    """Return the first ball containing each vector, or -1, using the largest cells' centroids."""
    first_cell_sql = "shiftleft(bigint(n_dims), 32) + sketch.cells[0]"
    bucketed = sketched.selectExpr("vector", f"{first_cell_sql} AS spot")
    hot_cells = bucketed.groupBy("spot").count().where(f"count > {block_rows}")
    cell_ids = [
        row.spot for row in hot_cells.orderBy(F.desc("count"), "spot").take(_MAX_BALLS)
    ]
    if not cell_ids:
        return F.lit(-1)
    norm_sql = "aggregate(vector, 0D, (so_far, x) -> hypot(so_far, x))"
    unit_vector_sql = let("norm", norm_sql, "transform(vector, x -> x / norm)")
    sums = (
        bucketed.where(F.col("spot").isin(cell_ids))
        .selectExpr("spot", f"posexplode({unit_vector_sql}) AS (place, x)")
        .groupBy("spot", "place")
        .agg(F.sum("x").alias("x"))
        .toArrow()
        .sort_by("place")
    )
    centroids = [
        sums["x"].to_numpy()[sums["spot"].to_numpy() == cell_id] for cell_id in cell_ids
    ]
    centroids_bc = sketched.sparkSession.sparkContext.broadcast(
        [c for c in centroids if c.any()]
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    @F.arrow_udf("int")
    def find_first_ball(vectors: pa.Array) -> pa.Array:
        ball_ids = np.full(len(vectors), -1, np.int32)
        for rows, matrix in matrices_by_dimension(vectors):
            centroid_ids = np.flatnonzero(
                [len(c) == matrix.shape[1] for c in centroids_bc.value]
            )
            if len(centroid_ids):
                centroid_matrix = np.stack(
                    [centroids_bc.value[i] for i in centroid_ids]
                )
                in_ball = cosine_similarities(matrix, centroid_matrix) > min_cosine
                ball_ids[rows] = np.where(
                    in_ball.any(axis=1), centroid_ids[in_ball.argmax(axis=1)], -1
                )
        return pa.array(ball_ids)

    return find_first_ball("vector")


def _in_tiles(sketches: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each sketch to its cell in every layout, then to every tile with its ``block``.

    A tile compares the blocks ``low`` and ``high``. Most cells are a single block. In a hot cell the
    largest ball is assigned the last blocks, which need not be compared with each other.
    """
    bucketed = sketches.selectExpr("*", "posexplode(cells) AS (layout, cell)")
    hot_cells = (
        bucketed.groupBy(*_CELL_KEY, "ball")
        .count()
        .groupBy(_CELL_KEY)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("max(struct(count, ball)) FILTER (WHERE ball >= 0) AS core"),
        )
        .where(f"n_rows > {block_rows}")
        .selectExpr(
            *_CELL_KEY,
            "core.ball AS core_ball",
            f"int(ceil(zeroifnull(core.count) / {block_rows})) AS n_core",
            f"int(ceil((n_rows - zeroifnull(core.count)) / {block_rows})) AS n_outer",
        )
    )
    in_core = "ball <=> core_ball"
    block_sql = (
        f"IF({in_core}, n_outer + pmod(hash(node), n_core), pmod(hash(node), n_outer))"
    )
    paired_blocks_sql = f"sequence(0, n_outer + IF({in_core}, 0, n_core) - 1)"
    n_recent = f"least(layout, {_RECENT_LAYOUTS})"
    return (
        Lookup.store(hot_cells)
        .join_to(bucketed, _CELL_KEY, "left", salt_by="node")
        .fillna({"n_outer": 1, "n_core": 0})
        .where("n_outer > 0")
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({paired_blocks_sql}) AS partner"
        )
        .selectExpr(
            *_CELL_KEY,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            *["block", "node", "ball", "marks"],
            f"slice(cells, layout - {n_recent} + 1, {n_recent}) AS earlier_cells",
        )
    )


@dataclass
class _Tile:
    """Rows from one or two blocks of a cell, to be compared pairwise."""

    index: CollisionIndex
    key: tuple
    rows: pa.Table

    def _matrix(self, column: str) -> np.ndarray:
        values = self.rows[column].combine_chunks().flatten().to_numpy()
        return values.reshape(len(self.rows), len(values) // len(self.rows))

    def _candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of both blocks and a mask of the pairs with enough collisions.

        A pair counts only in the first layout where it shares a cell. Same-ball pairs are skipped.
        """
        low, high = (scalar.as_py() for scalar in self.key[-2:])
        block_ids = self.rows["block"].to_numpy()
        ball_ids = self.rows["ball"].to_numpy()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        quantised = self._matrix("marks")
        mask = (
            self.index.collisions(quantised[left], quantised[right])
            >= self.index.min_collisions
        )
        if low == high:
            mask &= left[:, None] < right
        mask &= (ball_ids[left, None] != ball_ids[right]) | (ball_ids[right] < 0)
        for cell_ids in self._matrix("earlier_cells").T if mask.any() else ():
            mask &= cell_ids[left, None] != cell_ids[right]
        return left, right, mask

    def candidate_rows(self) -> pa.Table:
        left, right, mask = self._candidates()
        return self.rows.take(
            np.union1d(left[mask.any(axis=1)], right[mask.any(axis=0)])
        )

    def links(self) -> pa.Table:
        """Verify candidate pairs by cosine similarity and aggregate link counts per row."""
        (left, right, mask), vectors = self._candidates(), self._matrix("vector")
        i, j = np.nonzero(
            mask
            & (
                cosine_similarities(vectors[left], vectors[right])
                >= self.index.threshold
            )
        )
        a, b, n_rows = left[i], right[j], len(self.rows)
        node = self.rows["node"].to_numpy()
        n_copies = self.rows["n_copies"].to_numpy()
        n_links = arrays.total(a, n_copies[b], n_rows) + arrays.total(
            b, n_copies[a], n_rows
        )
        root = node[arrays.components(a, b, n_rows)]
        return pa.table([node, root, n_links], ["node", "root", "n_links"]).filter(
            n_links > 0
        )
