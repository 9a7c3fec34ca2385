"""Reference implementations of fragments, parents, matched pairs and substructure search."""

from collections import defaultdict
from dataclasses import replace
from itertools import combinations
from statistics import fmean

from tests.brute_force import properties
from tests.brute_force.structures import Structure, pair


def find_reachable_atoms(s: Structure, start: int, cut_bond=None) -> list[int]:
    visited = [start]
    for atom in visited:
        visited += [
            n
            for n in s.neighbours[atom]
            if n not in visited and pair(atom, n) != cut_bond
        ]
    return visited


def find_fragments(s: Structure) -> list[list[int]]:
    fragments = []
    for atom in range(len(s.atoms)):
        if not any(atom in fragment for fragment in fragments):
            fragments.append(find_reachable_atoms(s, atom))
    return fragments


def parent(s: Structure) -> tuple[Structure, int, int]:
    """Return the parent structure and the counts of dropped fragments and neutralised atoms."""
    fragments = [s.keep(sorted(fragment)) for fragment in find_fragments(s)]
    if len(fragments) > 1:
        fragments.sort(
            key=lambda f: (-len(f.atoms), -round(properties.descriptors(f)["molwt"], 3))
        )
    atoms = list(fragments[0].atoms)
    for i, (symbol, charge, isotope, hydrogens) in enumerate(fragments[0].atoms):
        is_balanced = any(
            fragments[0].atoms[n][1] * charge < 0 for n in fragments[0].neighbours[i]
        )
        if not is_balanced and hydrogens >= charge:
            atoms[i] = (symbol, 0, isotope, hydrogens - charge)
    n_neutralised = sum(
        before != after for before, after in zip(fragments[0].atoms, atoms)
    )
    return replace(fragments[0], atoms=atoms), len(fragments) - 1, n_neutralised


def _enumerate_cuts(s: Structure) -> list[tuple]:
    """Return the single-bond cuts into a core and a substituent, smallest substituent first.

    Each cut is (substituent size, lowest substituent atom index, core identity, substituent
    identity, core atoms, substituent atoms). Both atom lists start with the attachment atom.
    """

    def get_fragment_id(atoms: list[int]) -> int:
        frag = s.flat.keep(atoms)
        return replace(
            frag, atoms=[(*frag.atoms[0], "attached"), *frag.atoms[1:]]
        ).identity

    cuts = []
    for bond in s.orders.keys() - s.ring_bonds:
        r_group, core = sorted(
            (find_reachable_atoms(s, end, bond) for end in bond), key=len
        )
        if s.orders[bond] == 1 and 2 * len(r_group) <= len(core):
            cuts.append(
                (
                    len(r_group),
                    min(r_group),
                    get_fragment_id(core),
                    get_fragment_id(r_group),
                    core,
                    r_group,
                )
            )
    return sorted(cuts)


def _pairs(labels: list[dict]) -> tuple[list, dict, list]:
    """Return labelled single-fragment structures, their cuts, and matched pairs by substitution."""
    rows = [row for row in labels if len(find_fragments(row["structure"])) == 1]
    rows = sorted((r["source_pos"], r["activity"], r["structure"]) for r in rows)
    cuts = {position: _enumerate_cuts(s) for position, _, s in rows}
    pairs = defaultdict(list)
    cores = {
        position: {cut[2] for cut in row_cuts} for position, row_cuts in cuts.items()
    }
    for (a, activity_a, structure_a), (b, activity_b, structure_b) in combinations(
        rows, 2
    ):
        if (
            cores[a] & cores[b]
            and structure_a.flat.identity != structure_b.flat.identity
        ):
            x, y = next((x, y) for x in cuts[a] for y in cuts[b] if x[2] == y[2])
            pairs[pair(x[3], y[3])].append(
                (a, b, x[0], y[0], {x[3]: activity_a, y[3]: activity_b})
            )
    return rows, cuts, list(pairs.values())


def compute_substitution_effects(labels: list[dict]) -> list[tuple]:
    return [
        (
            *pairs[0][:4],
            len(pairs),
            *[fmean(p[4][group] for p in pairs) for group in pairs[0][4]],
        )
        for pairs in _pairs(labels)[2]
    ]


def _join_fragments(left: Structure, right: Structure) -> Structure:
    """Bond the first atoms of two structures, removing one hydrogen from each."""
    offset = len(left.atoms)
    atoms = left.atoms + right.atoms
    for end in 0, offset:
        atoms[end] = (*atoms[end][:3], atoms[end][3] - 1)
    reindexed = {
        pair(a + offset, b + offset): order for (a, b), order in right.orders.items()
    }
    return Structure(atoms, left.orders | reindexed | {pair(0, offset): 1})


def generate_analogues(labels: list[dict], known_ids: set) -> list[dict]:
    """Apply the best substitutions to each active compound, excluding products in ``known_ids``."""
    rows, cuts, pairs_by_substitution = _pairs(labels)
    r_groups = {
        cut[3]: s.flat.keep(cut[5]) for position, _, s in rows for cut in cuts[position]
    }
    substitutions, products = defaultdict(list), {}
    for pairs in pairs_by_substitution:
        (low, worse), (high, better) = sorted(
            (fmean(p[4][g] for p in pairs), g) for g in pairs[0][4]
        )
        if len(pairs) >= 3 and round(high - low, 6) > 0:
            substitutions[worse].append(
                (-round(high - low, 6), *pairs[0][:2], high - low, better)
            )
    for position, activity, s in rows:
        for *_, group, core, replaced in sorted(
            cuts[position], key=lambda cut: cut[5][0]
        ):
            if round(activity, 6) >= 7 and group in substitutions:
                *_, gain, better = min(substitutions[group])
                product = _join_fragments(s.flat.keep(core), r_groups[better])
                row = {
                    "source_pos": position,
                    "atom_no": replaced[0],
                    "structure": product,
                }
                products.setdefault(
                    product.identity, row | {"expected_activity": activity + gain}
                )
    return [
        row | {"smiles": key} for key, row in products.items() if key not in known_ids
    ]


def has_substructure(s: Structure, pattern: Structure) -> bool:
    def label_atoms(structure: Structure) -> list:
        return [
            (*atom[:2], structure.is_aromatic(i))
            for i, atom in enumerate(structure.atoms)
        ]

    def extend_mapping(mapping: dict) -> bool:
        if len(mapping) == len(order):
            return True
        atom = order[len(mapping)]
        bonds = [
            (mapping[n], bond_type)
            for n, bond_type in pattern.links(atom)
            if n in mapping
        ]
        return any(
            extend_mapping(mapping | {atom: candidate})
            for candidate in (
                s.neighbours[bonds[0][0]] if bonds else range(len(s.atoms))
            )
            if target_labels[candidate] == pattern_labels[atom]
            and candidate not in mapping.values()
            and all(
                s.types.get(pair(candidate, n)) == bond_type for n, bond_type in bonds
            )
        )

    if len(pattern.atoms) > len(s.atoms):
        return False
    target_labels = label_atoms(s)
    pattern_labels = label_atoms(pattern)
    order = sum(find_fragments(pattern), [])
    return extend_mapping({})
