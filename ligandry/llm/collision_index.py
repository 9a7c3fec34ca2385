"""Locality-sensitive hashing (LSH) by counting collisions in random one-dimensional projections.

Two unit vectors collide in a projection if one lies in a window centred on the other (Huang, Feng,
Zhang, Fang and Ng 2015). Their difference along a Gaussian direction is normally distributed, with
their distance as its standard deviation, so the collision count of a pair at the threshold follows
a known binomial distribution.

Each window contains a fixed fraction of all vectors, so counting over a whole table would be
quadratic. Collisions are therefore counted within cells: hash buckets defined by the signs of
additional projections. The target recall sets the number of independent layouts (hash tables).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

SKETCH_SCHEMA = "marks array<tinyint>, cells array<int>"

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_DEVIATIONS = 2
_STEPS_PER_UNIT = 32
_MAX_CELL_BITS = 31


@dataclass(frozen=True)
class CollisionIndex:
    """LSH parameters that find a pair at the cosine ``threshold`` with probability ``recall``.

    More similar pairs are found with higher probability. ``n_vectors`` sets the number of cells, so
    that each holds about ``cell_rows`` rows. Recall is independent of the dataset size.
    """

    threshold: float = 0.95
    recall: float = 0.999
    n_projections: int = 32
    cell_rows: int = 256
    seed: int = 42
    n_vectors: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if not (0 < self.n_projections < 256 and self.cell_rows > 0):
            raise ValueError(
                "An index needs 1 to 255 projections, and cells of at least one row"
            )

    @property
    def _allowed_misses(self) -> float:
        """False negative budget per stage, split evenly between bucketing and collision counting."""
        return (1 - self.recall) / 2

    @property
    def n_cell_bits(self) -> int:
        return min(
            math.ceil(math.log2(max(self.n_vectors / self.cell_rows, 1))),
            _MAX_CELL_BITS,
        )

    @property
    def n_layouts(self) -> int:
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** self.n_cell_bits
        return math.ceil(math.log(self._allowed_misses, miss_prob)) if miss_prob else 1

    @property
    def reach(self) -> int:
        """Window half-width in quantisation steps, rounded up so that no collision is missed."""
        return math.ceil(
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold) * _STEPS_PER_UNIT
        )

    @cached_property
    def min_collisions(self) -> int:
        """Highest collision cutoff that meets the false negative budget at the threshold."""
        m = self.n_projections
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        cdf = accumulate(math.comb(m, k) * p**k * (1 - p) ** (m - k) for k in range(m))
        return sum(prob <= self._allowed_misses for prob in cdf)

    def sketch(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return each vector's int8-quantised projections (``marks``) and its cell in each layout."""
        quantised = np.empty((len(vectors), self.n_projections), np.int8)
        cells = np.empty((len(vectors), self.n_layouts), np.int32)
        for rows, matrix in matrices_by_dimension(vectors):
            rng = np.random.default_rng([self.seed, matrix.shape[1]])
            normalised = normalise_rows(matrix)
            projections = normalised @ rng.standard_normal(
                (normalised.shape[1], self.n_projections)
            )
            quantised[rows] = np.floor(projections * _STEPS_PER_UNIT).clip(-128, 127)
            for layout in range(self.n_layouts):
                signs = (
                    normalised
                    @ rng.standard_normal((normalised.shape[1], self.n_cell_bits))
                    > 0
                )
                cells[rows, layout] = signs @ (1 << np.arange(self.n_cell_bits))
        return pa.StructArray.from_arrays(
            [_to_list_array(quantised), _to_list_array(cells)], ["marks", "cells"]
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the collisions of each query-candidate pair from their quantised projections."""
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        rank_type = np.min_scalar_type(len(candidates))
        for centres, values in zip(
            queries.T.astype(np.int16), candidates.T.astype(np.int16)
        ):
            order = values.argsort(kind="stable")
            sorted_values = values[order]
            rank = order.argsort().astype(rank_type)
            start = sorted_values.searchsorted(centres - self.reach, "left").astype(
                rank_type
            )[:, None]
            end = sorted_values.searchsorted(centres + self.reach, "right").astype(
                rank_type
            )[:, None]
            counts += (
                rank - start < end - start
            )  # Unsigned wraparound excludes ranks below start
        return counts


def matrices_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and matrix of values."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Rescale rows as float64 so their squares cannot overflow. Powers of two avoid rounding."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix.astype(np.float64), -exponents)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_rows(left)
    right = rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
