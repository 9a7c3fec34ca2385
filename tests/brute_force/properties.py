"""Reference implementations of descriptors and fingerprint features for a single structure."""

import heapq
import math
from collections import Counter
from functools import cache
from itertools import combinations, permutations

from tests.brute_force.structures import BOND_ORDERS, Structure, pair

# Average atomic weights.
ATOMIC_WEIGHTS = {
    **{
        "H": 1.008,
        "Li": 6.941,
        "B": 10.812,
        "C": 12.011,
        "N": 14.007,
        "O": 15.999,
        "F": 18.998,
    },
    **{"Na": 22.990, "Si": 28.086, "P": 30.974, "S": 32.067, "Cl": 35.453, "K": 39.098},
    **{"Br": 79.904, "I": 126.904},
}
# Polar surface area contributions, keyed by element, charge, hydrogen count and bond types.
TPSA_CONTRIBUTIONS = {
    **{
        "Nt": 23.79,
        "NHd": 23.85,
        "NH2s": 26.02,
        "Nsd": 12.36,
        "NHss": 12.03,
        "Nsss": 3.24,
    },
    **{
        "Naa": 12.89,
        "NHaa": 15.79,
        "Naaa": 4.41,
        "Nsaa": 4.93,
        "N+H2d": 25.59,
        "N+H3s": 27.64,
    },
    **{"N+st": 4.36, "N+Hsd": 13.97, "N+H2ss": 16.61, "N+Haa": 14.14, "N+ssd": 3.01},
    **{"N+Hsss": 4.44, "N+aaa": 4.10, "N+saa": 3.88, "N+ssss": 0},
    **{"Od": 17.07, "OHs": 20.23, "O-s": 23.06, "Oss": 9.23, "Oaa": 13.14},
}
THREE_MEMBERED_RING_TPSA_CONTRIBUTIONS = {"NHss": 21.94, "Nsss": 3.01, "Oss": 12.53}

NOS_ELEMENTS = ("N", "O", "S")


def _has_double_bond_to(
    s: Structure, atom: int, symbols, acyclic_only: bool = False
) -> bool:
    return any(
        bond_type == "double"
        and s.symbol(neighbour) in symbols
        and not (acyclic_only and pair(atom, neighbour) in s.ring_bonds)
        for neighbour, bond_type in s.links(atom)
    )


def _is_h_bond_donor(s: Structure, atom: int) -> bool:
    symbol, charge, _, hydrogens = s.atoms[atom]
    if symbol == "N":
        return hydrogens > 0 and (
            charge == 0 or (charge == 1 and not s.is_aromatic(atom))
        )
    return symbol in NOS_ELEMENTS and charge == 0 and hydrogens == 1


def _is_h_bond_acceptor(s: Structure, atom: int) -> bool:
    (symbol, charge, _, hydrogens), bonds = s.atoms[atom], s.links(atom)
    single_bonded = [
        neighbour for neighbour, bond_type in bonds if bond_type == "single"
    ]
    if symbol not in NOS_ELEMENTS:
        return False
    if s.is_aromatic(atom):
        return charge == 0 and hydrogens == 0
    if symbol == "N":
        return charge == 0 and not any(
            _has_double_bond_to(s, n, (*NOS_ELEMENTS, "P"), True) for n in single_bonded
        )
    if charge:
        return charge < 0
    if hydrogens == 0:
        return sum(BOND_ORDERS[bond_type] for _, bond_type in bonds) == 2
    is_hydroxyl_or_thiol = hydrogens == 1 and len(bonds) == len(single_bonded) == 1
    return is_hydroxyl_or_thiol and not _has_double_bond_to(
        s, single_bonded[0], (*NOS_ELEMENTS, "P")
    )


def _get_tpsa_contribution(s: Structure, atom: int) -> float:
    symbol, charge, _, h = s.atoms[atom]
    bond_codes = sorted(
        (bond_type[0] for _, bond_type in s.links(atom)), key="sdta".index
    )
    key = (
        symbol
        + ["", "+", "-"][charge]
        + ["", "H", "H2", "H3", "H4"][h]
        + "".join(bond_codes)
    )
    in_three_ring = any(
        len(ring) == 3 and atom in set().union(*ring) for ring in s.rings
    )
    estimate = 1.5 * h + (
        30.5 - 8.2 * len(bond_codes) if symbol == "N" else 28.5 - 8.6 * len(bond_codes)
    )
    contributions = (
        TPSA_CONTRIBUTIONS | THREE_MEMBERED_RING_TPSA_CONTRIBUTIONS
        if in_three_ring
        else TPSA_CONTRIBUTIONS
    )
    return contributions.get(key, max(estimate, 0))


def _count_rotatable_bonds(s: Structure) -> int:
    def is_rotatable_endpoint(atom):
        groups = Counter((s.symbol(n), s.atoms[n][3]) for n in s.neighbours[atom])
        is_symmetric = any(
            groups[g] >= 3 for g in [("F", 0), ("Cl", 0), ("Br", 0), ("C", 3)]
        )
        is_linear = any(bond_type == "triple" for _, bond_type in s.links(atom))
        return (
            len(s.neighbours[atom]) > 1
            and not is_linear
            and not (s.symbol(atom) == "C" and is_symmetric)
        )

    def is_acyl(atom):
        is_trigonal = s.symbol(atom) == "C" and len(s.neighbours[atom]) == 3
        return (
            is_trigonal
            and not s.is_aromatic(atom)
            and _has_double_bond_to(s, atom, NOS_ELEMENTS)
        )

    candidates = {
        b for b, bond_type in s.types.items() if bond_type == "single"
    } - s.ring_bonds
    amides = [
        b
        for b in candidates
        if any(map(is_acyl, b)) and any(s.symbol(a) in NOS_ELEMENTS for a in b)
    ]
    return sum(
        all(map(is_rotatable_endpoint, b)) and not b <= set().union(*amides)
        for b in candidates
    )


def _compute_distances_in_sixths(s: Structure, start: int) -> dict:
    distances, queue = {}, [(0, start)]
    while queue:
        distance, atom = heapq.heappop(queue)
        if atom not in distances:
            distances[atom] = distance
            for neighbour, bond_type in s.links(atom):
                heapq.heappush(
                    queue, (distance + round(6 / BOND_ORDERS[bond_type]), neighbour)
                )
    return distances


def compute_topological_indices(s: Structure) -> dict:
    def xlog2x(x):
        return x * math.log2(x) if x else 0

    distance_matrix = [
        _compute_distances_in_sixths(s, atom) for atom in range(len(s.atoms))
    ]
    distance_sums = [sum(distances.values()) / 6 for distances in distance_matrix]
    n_cycles = len(s.orders) - len(s.atoms) + len(set(map(min, distance_matrix)))
    classes = [tuple(sorted(distances.values())[:100]) for distances in distance_matrix]
    connections = Counter()
    for atom, centre in enumerate(classes):
        for (a, type_a), (b, type_b) in combinations(s.links(atom), 2):
            connections[centre, pair(classes[a], classes[b])] += (
                BOND_ORDERS[type_a] * BOND_ORDERS[type_b]
            )
    for (a, b), bond_type in s.types.items():
        connections[pair(classes[a], classes[b])] += (
            BOND_ORDERS[bond_type] * (BOND_ORDERS[bond_type] - 1) / 2
        )
    elements = Counter(atom[0] for atom in s.atoms)
    balaban_sum = sum(
        (distance_sums[a] * distance_sums[b]) ** -0.5 for a, b in s.orders
    )
    connectivity_term = 2 * xlog2x(connections.total()) - sum(
        map(xlog2x, connections.values())
    )
    return {
        "balabanj": len(s.orders) / (n_cycles + 1) * balaban_sum,
        "bertzct": connectivity_term
        + xlog2x(len(s.atoms))
        - sum(map(xlog2x, elements.values())),
    }


@cache
def descriptors(s: Structure) -> dict:
    """Compute all descriptors except logP and molar refractivity, which need an atom type table."""
    indices = range(len(s.atoms))
    carbon_degrees = [
        len(s.neighbours[i]) + s.atoms[i][3] for i in indices if s.symbol(i) == "C"
    ]
    n_aromatic_rings = sum(
        all(s.types[bond] == "aromatic" for bond in ring) for ring in s.rings
    )
    return {
        "molwt": round(
            sum(
                (iso or ATOMIC_WEIGHTS[e]) + h * ATOMIC_WEIGHTS["H"]
                for e, _, iso, h in s.atoms
            ),
            3,
        ),
        "numhdonors": sum(_is_h_bond_donor(s, i) for i in indices),
        "numhacceptors": sum(_is_h_bond_acceptor(s, i) for i in indices),
        "tpsa": round(
            sum(
                _get_tpsa_contribution(s, i)
                for i in indices
                if s.symbol(i) in ("N", "O")
            ),
            2,
        ),
        "numrotatablebonds": _count_rotatable_bonds(s),
        "numaromaticrings": n_aromatic_rings,
        "numaliphaticrings": len(s.rings) - n_aromatic_rings,
        "numheteroatoms": len(s.atoms) - len(carbon_degrees),
        "fractioncsp3": (
            carbon_degrees.count(4) / len(carbon_degrees) if carbon_degrees else 0
        ),
        "heavyatomcount": len(s.atoms),
        "ringcount": len(s.rings),
        **compute_topological_indices(s),
    }


def compute_crippen_descriptors(s: Structure, atom_types: list[dict]) -> dict:
    assigned_types = []
    for atom, (symbol, charge, _, hydrogens) in enumerate(s.atoms):
        features = {"symbol": symbol, "charge": charge, "h_count": hydrogens}
        features["aromatic"] = s.is_aromatic(atom)
        features["unsaturated"] = any(
            bond_type in ("double", "triple") for _, bond_type in s.links(atom)
        )
        n_hetero = sum(s.symbol(neighbour) != "C" for neighbour in s.neighbours[atom])
        matching_types = [
            row
            for row in atom_types
            if n_hetero >= (row["min_hetero"] or 0)
            and all(row[name] in (None, value) for name, value in features.items())
        ]
        if not matching_types:
            return {"logp": None, "molmr": None}
        assigned_types.append(min(matching_types, key=lambda row: row["type_id"]))
    return {
        "logp": round(sum(row["logp_share"] for row in assigned_types), 4),
        "molmr": round(sum(row["mr_share"] for row in assigned_types), 4),
    }


def compute_rule_flags(values: dict) -> dict:
    def is_within(**limits):
        checks = [
            None if values[n] is None else values[n] <= limit
            for n, limit in limits.items()
        ]
        return False if False in checks else None if None in checks else True

    lipinski_checks = [
        is_within(molwt=500),
        is_within(logp=5),
        is_within(numhdonors=5),
        is_within(numhacceptors=10),
    ]
    return {
        "lipinski_violations": (
            None if None in lipinski_checks else lipinski_checks.count(False)
        ),
        "drug_like": (
            None if None in lipinski_checks else lipinski_checks.count(False) <= 1
        ),
        "veber_compliant": is_within(numrotatablebonds=10, tpsa=140),
        "lead_like": is_within(
            molwt=350,
            logp=3.5,
            numrotatablebonds=7,
            numhdonors=3,
            numhacceptors=6,
            tpsa=90,
        ),
    }


@cache
def circular_features(s: Structure, radius: int = 2) -> frozenset:
    indices = range(len(s.atoms))
    labels = [
        hash((repr(s.atoms[i]), len(s.neighbours[i]), i in s.ring_atoms))
        for i in indices
    ]
    features, atom_envs, seen_envs = set(labels), [{i} for i in indices], {frozenset()}
    for r in range(1, radius + 1):
        neighbour_labels = [
            sorted((bond_type, labels[n]) for n, bond_type in s.links(i))
            for i in indices
        ]
        labels = [hash((r, labels[i], *neighbour_labels[i])) for i in indices]
        bond_envs = [
            frozenset(pair(a, n) for a in atoms for n in s.neighbours[a])
            for atoms in atom_envs
        ]
        features.update(
            label for label, bonds in zip(labels, bond_envs) if bonds not in seen_envs
        )
        seen_envs.update(bond_envs)
        atom_envs = [atoms.union(*bonds) for atoms, bonds in zip(atom_envs, bond_envs)]
    return frozenset(features)


def _enumerate_subgraphs(s: Structure):
    adjacent = {b: {pair(a, n) for a in b for n in s.neighbours[a]} for b in s.orders}
    yield from (level := {frozenset([bond]) for bond in s.orders})
    for _ in range(6):
        level = {
            bonds | {b}
            for bonds in level
            for b in set().union(*map(adjacent.get, bonds)) - bonds
        }
        yield from level


@cache
def count_subgraphs(s: Structure) -> int:
    return sum(1 for _ in _enumerate_subgraphs(s))


def subgraph_shapes(s: Structure) -> set:
    """Return the distinct subgraph signatures, computed by Weisfeiler-Lehman label refinement."""
    initial_labels = [
        hash((s.symbol(atom), s.is_aromatic(atom))) for atom in range(len(s.atoms))
    ]

    def compute_signature(bonds) -> tuple:
        adjacency = {}
        for bond in bonds:
            for atom, neighbour in permutations(bond):
                adjacency.setdefault(atom, []).append((s.types[bond], neighbour))
        labels = initial_labels
        for _ in range(4):
            labels = {
                atom: hash(
                    (
                        labels[atom],
                        *sorted((bond_type, labels[n]) for bond_type, n in edges),
                    )
                )
                for atom, edges in adjacency.items()
            }
        return tuple(sorted(labels.values()))

    return set(map(compute_signature, _enumerate_subgraphs(s)))


def key_bits(s: Structure, patterns: list[dict]) -> list[int]:
    def atom_matches(atom, query_symbol):
        symbol = s.symbol(atom)
        wildcards = {
            "*": True,
            "Q": symbol != "C",
            "X": symbol in ("F", "Cl", "Br", "I"),
        }
        return wildcards.get(query_symbol, symbol == query_symbol)

    def bond_matches(a, b, query_type):
        return pair(a, b) in s.types and query_type in ("any", s.types[pair(a, b)])

    def count_matches(symbols, bonds):
        paths = [
            [atom] for atom in range(len(s.atoms)) if atom_matches(atom, symbols[0])
        ]
        for symbol, bond in zip(symbols[1:], bonds):
            paths = [
                [*path, atom]
                for path in paths
                for atom in s.neighbours[path[-1]]
                if atom not in path
                and atom_matches(atom, symbol)
                and bond_matches(path[-1], atom, bond)
            ]
        if len(bonds) == len(symbols):
            paths = [
                path for path in paths if bond_matches(path[-1], path[0], bonds[-1])
            ]
        return len(set(map(frozenset, paths)))

    matched = [
        p
        for p in patterns
        if count_matches(p["atom_symbols"], p["bond_types"]) >= p["min_count"]
    ]
    return sorted(pattern["key_bit"] for pattern in matched)


def tanimoto(left, right) -> float:
    left, right = set(left), set(right)
    return len(left & right) / max(len(left | right), 1)
