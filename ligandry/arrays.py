"""NumPy helpers for groups of rows stored contiguously in flat arrays."""

from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa


class Columns(SimpleNamespace):
    """Named arrays of equal length. Indexing selects the same rows from every array."""

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def __getitem__(self, rows: np.ndarray) -> "Columns":
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Columns(**{name: column[rows] for name, column in vars(self).items()})

    def __add__(self, other: "Columns") -> "Columns":
        return Columns(
            **{n: np.concatenate([c, getattr(other, n)]) for n, c in vars(self).items()}
        )


def offsets(groups: np.ndarray, n_groups: int = 0) -> np.ndarray:
    """Return each group's start offset in a sorted array of group ids, then the array's length."""
    return np.concatenate([[0], np.bincount(groups, minlength=n_groups).cumsum()])


def rows_of(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``groups`` via their ``offsets`` into row indices and each row's index in ``groups``."""
    sizes = starts[groups + 1] - starts[groups]
    group_idx = np.arange(len(groups)).repeat(sizes)
    return (
        np.arange(len(group_idx)) + (starts[groups + 1] - sizes.cumsum())[group_idx],
        group_idx,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is much faster than ``np.unique``."""
    ordered = np.sort(values, axis=None)
    return np.concatenate(
        [ordered[:1], ordered[1:].compress(ordered[1:] != ordered[:-1])]
    )


def pairs_within_groups(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all row pairs i < j in each group. Meant for small groups such as an atom's bonds."""
    right, left = rows_of(offsets(groups), groups)
    return left[left < right], right[left < right]


def total(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)


def min_per_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the minimum value per group, or 0 for an empty group."""
    minima = np.zeros(n_groups, values.dtype)
    minima[groups] = values
    np.minimum.at(minima, groups, values)
    return minima


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest id in its connected component, given edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = find_roots(root)
        a, b = root[a], root[b]
    return root


def factorize_segments(
    values: np.ndarray, starts: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the segments between ``starts`` into distinct byte strings and indices."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(starts * row_bytes), pa.py_buffer(values.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def permutation_sign(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the sign of the permutation between two orderings per group: 1 if even, -1 if odd."""
    rows = np.argsort(groups)
    i, j = (rows[side] for side in pairs_within_groups(groups[rows]))
    return 1 - 2 * (
        total(groups[i], (left[i] < left[j]) != (right[i] < right[j]), n_groups) % 2
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a bounded table to Arrow IPC bytes so Spark can move it as one opaque value."""
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_tables(values: Iterable[pa.Scalar]) -> pa.Table:
    """Deserialize and concatenate tables produced by ``serialize_table``."""
    return pa.concat_tables(
        pa.ipc.open_stream(value.as_buffer()).read_all() for value in values
    )
