"""Ring perception and kekulisation (assigning alternating bonds to aromatic rings).

Both depend only on the shape (topology) of a ring system. A library has few distinct shapes, so
each is solved once in Python, and NumPy maps the result to all systems of that shape.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain, combinations, product, starmap
from operator import xor

import numpy as np
import pyarrow as pa

from ligandry.arrays import components, factorize_segments, min_per_group, offsets
from ligandry.molecule.graph import Graphs

# Segments, each listing alternative shortest paths as sets of bonds; see ``functions.molecules``.
type Family = list[list[set[int]]]


def solve_subgraphs(
    solve: Callable[[bytes], list],
    depth: int,
    graphs: Graphs,
    bonds,
    groups,
    *bond_values,
) -> list[np.ndarray]:
    """Apply ``solve`` to each group of bonds, encoded as rows of two endpoints and ``bond_values``.

    ``solve`` returns bond indices in lists nested ``depth`` levels deep. Return the flattened bonds
    of all results, followed by the parent list index of each bond or inner list, level by level.
    """
    groups = np.unique(groups, return_inverse=True)[1]
    rows = np.argsort(groups, kind="stable")
    bonds, starts, groups = bonds[rows], offsets(groups), groups[rows, None]
    endpoints = np.column_stack([graphs.bonds.a[bonds], graphs.bonds.b[bonds]])
    endpoints = np.unique(groups * len(graphs.atoms) + endpoints, return_inverse=True)[
        1
    ].reshape(-1, 2)
    endpoints -= min_per_group(groups[:, 0], endpoints[:, 0], len(starts))[groups]
    shapes, shape_ids = factorize_segments(
        np.column_stack([endpoints, *[v[bonds] for v in bond_values]]), starts
    )
    result_type = reduce(lambda inner, _: pa.list_(inner), range(depth), pa.int64())
    results = pa.array(map(solve, shapes), result_type).take(shape_ids)
    bond_offsets = starts
    parents = []
    for _ in range(depth):
        parents.insert(0, results.value_parent_indices().to_numpy())
        results = results.flatten()
        bond_offsets = bond_offsets[parents[0]]
    return [bonds[bond_offsets + results.to_numpy()], *parents[:-1]]


def label_ring_systems(graphs: Graphs) -> np.ndarray:
    """Label each bond with its ring system (cycles connected by shared bonds), or -1 if acyclic."""
    bonds, tree = graphs.bonds, graphs.tree
    descendant = np.where(tree.step[bonds.a] > tree.step[bonds.b], bonds.a, bonds.b)
    ancestor = bonds.a + bonds.b - descendant
    # Each back edge forms a cycle with the tree path from its descendant atom up to its ancestor.
    back_edges = np.flatnonzero(tree.parent[descendant] != ancestor)
    current = descendant[back_edges]
    memberships = [(back_edges, back_edges)]
    while back_edges.size:
        memberships.append((back_edges, tree.bond[current]))
        is_active = tree.parent[current] != ancestor[back_edges]
        back_edges = back_edges[is_active]
        current = tree.parent[current][is_active]
    back_edges, cycle_bonds = map(np.concatenate, zip(*memberships))
    is_cyclic = np.bincount(cycle_bonds, minlength=len(bonds)) > 0
    return np.where(is_cyclic, components(back_edges, cycle_bonds, len(bonds)), -1)


def _unpack_bonds(shape: bytes) -> list[list[int]]:
    return np.frombuffer(shape, np.int64).reshape(-1, 2).tolist()


@lru_cache(maxsize=1 << 14)
def rings_of(shape: bytes) -> list[Family]:
    """Return the families of relevant cycles (Vismara 1997).

    A cycle is relevant if it is not a symmetric difference of shorter cycles. The members of a
    family differ by shorter cycles, so only one of them needs to be tested.
    """
    bonds = _unpack_bonds(shape)
    links = defaultdict(list)
    basis = []
    families = []
    for bond, (a, b) in enumerate(bonds):
        links[a].append((b, bond))
        links[b].append((a, bond))
    if len(bonds) == len(links):
        return [[[set(range(len(bonds)))]]]

    def reduce_by_basis(cycle: int) -> int:
        for vector in basis:
            cycle = min(cycle, cycle ^ vector)
        return cycle

    walks_by_length = zip(
        *[_iter_closed_walks(atom, links) for atom in links if len(links[atom]) > 2]
    )
    while len(basis) <= len(bonds) - len(links):
        for cycle, *walk in [
            walk for walk in chain(*next(walks_by_length)) if reduce_by_basis(walk[0])
        ]:
            families.append(_trace_ring_family(*walk))
            if remainder := reduce_by_basis(cycle):
                basis.append(remainder)
    return families


def _iter_closed_walks(root: int, links: dict) -> Iterator[list[tuple]]:
    """Yield the closed walks of length 1, 2, 3, ... formed by two shortest paths from ``root``.

    Each walk includes a bitmask of its bonds. Branching atoms with an index below ``root`` are
    skipped, so that each cycle is found from only one root.
    """
    frontier, predecessors = {root: 0}, {root: []}
    while True:
        odd_walks, even_walks, next_frontier = [], [], {}
        for atom, path_mask in frontier.items():
            for neighbour, bond in links[atom]:
                can_visit = neighbour not in predecessors and (
                    neighbour > root or len(links[neighbour]) == 2
                )
                if neighbour in frontier and atom < neighbour:
                    odd_walks.append(
                        (
                            path_mask ^ frontier[neighbour] ^ 1 << bond,
                            {bond},
                            (atom, neighbour),
                            predecessors,
                        )
                    )
                elif neighbour in next_frontier or can_visit:
                    for other_atom, other_bond in predecessors.setdefault(
                        neighbour, []
                    ):
                        cycle = (
                            path_mask
                            ^ frontier[other_atom]
                            ^ 1 << bond
                            ^ 1 << other_bond
                        )
                        even_walks.append(
                            (
                                cycle,
                                {bond, other_bond},
                                (atom, other_atom),
                                predecessors,
                            )
                        )
                    predecessors[neighbour].append((atom, bond))
                    next_frontier[neighbour] = path_mask | 1 << bond
        yield odd_walks
        yield even_walks
        frontier = next_frontier


def _trace_ring_family(
    shared_bonds: set[int], endpoints: tuple[int, int], predecessors: dict
) -> Family:
    """Trace all shortest paths back from both endpoints. A segment ends where its paths converge."""
    family = [[shared_bonds]]
    for atom in endpoints:
        paths = [(atom, set())]
        while paths := [
            (prev_atom, bonds | {bond})
            for atom, bonds in paths
            for prev_atom, bond in predecessors[atom]
        ]:
            if len({atom for atom, _ in paths}) > 1:
                continue
            if len(paths) > 1:
                family.append([bonds for _, bonds in paths])
            else:
                shared_bonds |= paths[0][1]
            paths = [(paths[0][0], set())]
    return family


@lru_cache(maxsize=1 << 16)
def aromatic_bonds_of(shape: bytes) -> set[int]:
    """Return the aromatic bonds, given the pi electrons of each bond's atoms (-1 if ineligible)."""
    rows = np.frombuffer(shape, np.int64).reshape(-1, 3)
    electrons = rows[:, 2].tolist()
    ineligible = set(np.flatnonzero(rows[:, 2] < 0))
    aromatic_bonds = set()
    families = rings_of(rows[:, :2].tobytes())
    candidates = list(
        filter(
            all, [[[p for p in s if not p & ineligible] for s in f] for f in families]
        )
    )
    for family in chain(
        candidates, *starmap(_iter_envelope_rings, combinations(candidates, 2))
    ):
        path_electrons = [
            [sum(electrons[bond] for bond in path) for path in segment]
            for segment in family
        ]
        for i, segment in enumerate(family):
            totals = {0}
            for counts in path_electrons[:i] + path_electrons[i + 1 :]:
                totals = {(total + count) % 8 for total in totals for count in counts}
            aromatic_bonds.update(
                *[
                    path
                    for path, count in zip(segment, path_electrons[i])
                    if (4 - count) % 8 in totals
                ]
            )
    return aromatic_bonds


def _iter_envelope_rings(one: Family, other: Family) -> Iterator[Family]:
    """Yield the envelope of each pair of rings from two families that share exactly one bond."""
    shared_bonds = set().union(*chain(*one)) & set().union(*chain(*other))
    overlapping = [
        segment
        for segment in one + other
        if any(shared_bonds & path for path in segment)
    ]
    for paths in product(*overlapping) if len(one[0][0] & other[0][0]) < 2 else ():
        if len(envelope := reduce(xor, paths, set())) == sum(map(len, paths)) - 2:
            yield [
                [envelope],
                *[segment for segment in one + other if segment not in overlapping],
            ]


@lru_cache(maxsize=1 << 14)
def pairings_of(shape: bytes) -> list[int]:
    """Return the bonds of a perfect matching, or an empty list if none exists."""
    bonds, mate = _unpack_bonds(shape), {}
    neighbours = defaultdict(list)
    for a, b in bonds:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for atom in neighbours:
        if atom not in mate:
            if not (path := _find_augmenting_path(atom, neighbours, mate)):
                return []
            for a, b in zip(path[::2], path[1::2]):
                mate[a], mate[b] = b, a
    return [bond for bond, (a, b) in enumerate(bonds) if mate[a] == b]


def _find_augmenting_path(root: int, neighbours: dict, mate: dict) -> list[int] | None:
    """Find an alternating path to another unmatched atom, handling odd cycles (Gabow 1976)."""
    paths, queue = {root: [root]}, [root]
    for atom in queue:
        for neighbour in neighbours[atom]:
            if neighbour in paths:
                for path, other_path in (paths[atom], paths[neighbour]), (
                    paths[neighbour],
                    paths[atom],
                ):
                    for i, inner in enumerate(other_path):
                        if inner not in paths and inner not in path:
                            paths[inner] = path + other_path[: i - 1 : -1]
                            queue.append(inner)
            elif neighbour not in mate:
                return paths[atom] + [neighbour]
            elif mate[neighbour] not in paths:
                paths[mate[neighbour]] = paths[atom] + [neighbour, mate[neighbour]]
                queue.append(mate[neighbour])
    return None
