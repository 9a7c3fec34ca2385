"""Link 64-bit fingerprints within a small Hamming distance, using a tree in Gray code order.

Neighbours in Gray code order share most of their leading bits. Contiguous ranges become nodes, and
each node stores only bitmasks of what its fingerprints have in common: the bits that are ``ones``
in all, and those that are ``zeros`` in all. Where two nodes' masks conflict, every pair of their
fingerprints differs, so the traversal prunes a pair of subtrees as soon as the number of
conflicting bits exceeds the maximum distance (Tang et al. 2015).

Fingerprints within distance d agree on at least one of d + 1 bands of bits. One tree is built per
band, with that band rotated into a prefix that must match exactly. This leaves each node with a
few candidates instead of a number that grows with the corpus.

The upper levels are DataFrames, traversed with joins level by level. Each leaf holds a fixed number
of fingerprints regardless of skew, and the traversal continues within tasks for each leaf pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry import arrays
from ligandry.operators.ordering import number_rows
from ligandry.operators.skew import Lookup
from ligandry.session import materialize, repartition_for_compute, distribute_package


def _rotate_left(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, 64 - {bits})"


def gray_rank(code: str) -> str:
    """Build SQL for a code's rank in the reflected Gray sequence: each bit XOR all higher bits."""
    return f"aggregate(array(1, 2, 4, 8, 16, 32), {code}, (x, n) -> x ^ shiftrightunsigned(x, n))"


@dataclass(frozen=True)
class GrayIndex:
    """Hamming distance index. ``leaf_size`` and ``fan_out`` do not affect what is linked."""

    max_distance: int = 2
    leaf_size: int = 4096
    fan_out: int = 16

    def __post_init__(self):
        if not 0 <= self.max_distance < 64 or self.leaf_size < 1 or self.fan_out < 2:
            raise ValueError(
                "Need 0 <= max_distance < 64, leaf_size >= 1 and fan_out >= 2"
            )

    @property
    def _front_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance``.

        ``fingerprint`` must be unique. A cluster yields a few edges per member, not all pairs.
        """
        distribute_package(fingerprints.sparkSession)
        leaves = materialize(self._leaves(fingerprints))
        pairs = self._close_leaves(Lookup.store(leaves.drop("codes")).rows)
        for side in ("one", "other"):
            codes = leaves.selectExpr(
                "turn", f"node AS {side}", f"codes AS {side}_codes"
            )
            pairs = pairs.join(codes, ["turn", side])
        edges = repartition_for_compute(pairs, "turn", "one", "other").mapInArrow(
            self._link_leaves, "turn int, a bigint, b bigint"
        )
        inverse_shift = f"(64 - turn * {self._front_bits})"
        return edges.selectExpr(
            *[f"{_rotate_left(col, inverse_shift)} AS {col}" for col in "ab"]
        )

    def _leaves(self, fingerprints: DataFrame) -> DataFrame:
        codes = (
            fingerprints.selectExpr(
                "*", f"explode(sequence(0, {self.max_distance})) AS turn"
            )
            .selectExpr(
                "turn",
                f"{_rotate_left('fingerprint', f'turn * {self._front_bits}')} AS code",
            )
            .withColumn("rank", F.expr(gray_rank("code")))
        )
        return (
            number_rows(codes, ["turn", "rank"], "number")
            .groupBy("turn", F.expr(f"(number - 1) DIV {self.leaf_size} AS node"))
            .agg(
                F.expr("bit_and(code) AS ones"),
                F.expr("bit_and(~code) AS zeros"),
                F.expr("sort_array(collect_list(struct(rank, code))).code AS codes"),
            )
        )

    def _close_leaves(self, leaves: DataFrame) -> DataFrame:
        """Return the leaf pairs (``one`` <= ``other``) that remain after top-down pruning."""
        max_leaf_id = leaves.agg(F.max("node")).first()[0] or 0
        levels = []
        while not levels or self.fan_out ** len(levels) <= max_leaf_id:
            levels.append(
                leaves.groupBy(
                    "turn", F.expr(f"node DIV {self.fan_out ** len(levels)} AS node")
                )
                .agg(
                    F.expr(
                        "struct(bit_and(ones) AS ones, bit_and(zeros) AS zeros) AS shared"
                    )
                )
                .selectExpr(
                    "turn", f"node DIV {self.fan_out} AS parent", "node", "shared"
                )
            )
        diff_bits = "(x.ones & y.zeros | x.zeros & y.ones)"
        is_close = f"""bit_count({diff_bits}) <= {self.max_distance}
            AND shiftrightunsigned({diff_bits}, {64 - self._front_bits}) = 0"""
        pairs = leaves.selectExpr("turn", "0L AS one", "0L AS other").distinct()
        for nodes in reversed(levels):
            pairs = (
                pairs.join(nodes.toDF("turn", "one", "first", "x"), ["turn", "one"])
                .join(nodes.toDF("turn", "other", "second", "y"), ["turn", "other"])
                .where(f"first <= second AND {is_close}")
                .selectExpr("turn", "first AS one", "second AS other")
            )
        return pairs

    def _link_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, *leaves in zip(
                batch["turn"], batch["one_codes"], batch["other_codes"]
            ):
                left, right = (leaf.values.to_numpy() for leaf in leaves)
                i, j = self._close_codes(left.view(np.uint64), right.view(np.uint64))
                codes, endpoints = np.unique(
                    np.stack([left[i], right[j]]), return_inverse=True
                )
                roots = codes[arrays.components(*endpoints.reshape(2, -1), len(codes))]
                a = roots[roots != codes]
                b = codes[roots != codes]
                yield pa.record_batch(
                    [pa.repeat(band, len(a)), a, b], ["turn", "a", "b"]
                )

    def _close_codes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of close code pairs in two leaves by traversing their binary trees."""
        depth = (max(len(left), len(right)) - 1).bit_length()
        i = j = np.zeros(1, np.int64)
        for x, y in zip(
            _shared_bits_by_level(left, depth), _shared_bits_by_level(right, depth)
        ):
            i = (2 * i[:, None] + [0, 0, 1, 1]).ravel()
            j = (2 * j[:, None] + [0, 1, 0, 1]).ravel()
            is_valid = (
                (i < x.shape[1]) & (j < y.shape[1]) & ((i <= j) | (left[0] != right[0]))
            )
            i, j = i[is_valid], j[is_valid]
            diff_bits = x[0, i] & y[1, j] | x[1, i] & y[0, j]
            is_close = np.bitwise_count(diff_bits) <= self.max_distance
            is_close &= diff_bits >> (64 - self._front_bits) == 0
            i, j = i[is_close], j[is_close]
        return i, j


def _shared_bits_by_level(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Return the masks of shared ones and zeros for each binary tree node, by level from the root."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(depth):
        left_children = np.arange(0, levels[-1].shape[1], 2)
        levels.append(np.bitwise_and.reduceat(levels[-1], left_children, axis=1))
    return levels[::-1]
