"""Write SMILES strings in an atom order determined by the given atom invariants."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ligandry.arrays import (
    Columns,
    components,
    factorize_segments,
    min_per_group,
    offsets,
    permutation_sign,
    rows_of,
)
from ligandry.elements import AROMATIC, DOUBLE, SINGLE, SYMBOLS, lowest_allowed_valence
from ligandry.molecule.graph import Graphs

_ORGANIC_SUBSET = {"B", "C", "N", "O", "P", "S", "F", "Cl", "Br", "I"}
_N_STANDARD_LABELS = 99

# Tokens other than atoms and ring labels. A bond symbol's index equals its bond order.
_TOKENS = ["", "-", "=", "#", ".", "/", "\\", "(/[H])", "(\\[H])", "(", ")", ")("]
_DOT, _SLOPE, _SLOPED_HYDROGEN = map(_TOKENS.index, (".", "/", "(/[H])"))
_BRANCH_TOKEN_IDS = np.array([_TOKENS.index(token) for token in ("", "(", ")", ")(")])


def write_smiles(
    graphs: Graphs, invariants: np.ndarray, overflow_molecules: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return each molecule's SMILES and each atom's position in it, given 56-bit atom invariants.

    Molecules that exhaust the standard ring labels are retried as ``overflow_molecules``, in an
    order that closes rings early. If they still overflow, labels continue from ``%(100)``.
    """
    atoms, n = graphs.atoms, len(graphs.atoms)
    parent, position = _traverse_atoms(graphs, invariants, overflow_molecules)
    lower_case, bond_tokens = _choose_notation(graphs)
    bonds = _order_bonds_for_output(graphs, parent, position)
    h_tokens = _mark_bond_directions(graphs, bonds, position, bond_tokens)
    atom_texts, text_ids = _format_distinct_atoms(
        graphs,
        lower_case,
        _compute_output_chirality(graphs, bonds, parent),
        h_tokens > 0,
    )

    # Four tokens per atom: dot or parentheses, bond symbol, atom, and directional hydrogen.
    children = np.flatnonzero(parent >= 0)
    is_last = (
        -position[children]
        == min_per_group(parent[children], -position[children], n)[parent[children]]
    )
    is_first = position[children] == position[parent[children]] + 1
    token_ids = np.zeros((n, 4), np.int64)
    token_ids[
        position[(parent < 0) & (position > graphs.atom_starts[atoms.molecule])], 0
    ] = _DOT
    token_ids[position[children], 0] = _BRANCH_TOKEN_IDS[~is_last + 2 * ~is_first]
    token_ids[position[bonds.late[bonds.in_tree]], 1] = bond_tokens[bonds.in_tree]
    token_ids[position, 2], token_ids[position, 3] = len(_TOKENS) + text_ids, h_tokens

    # A ring closure adds a bond symbol and label to its opening atom, and a label to its closing one.
    closures = np.flatnonzero(~bonds.in_tree)
    closures = closures[np.argsort(bonds.rank[closures])]
    open_pos = position[bonds.early[closures]]
    close_pos = position[bonds.late[closures]]
    label = _assign_ring_labels(
        atoms.molecule[open_pos], open_pos, close_pos, len(graphs)
    )
    if overflow_molecules is None and (label >= _N_STANDARD_LABELS).any():
        return write_smiles(
            graphs, invariants, atoms.molecule[open_pos[label >= _N_STANDARD_LABELS]]
        )
    label_texts = [
        _format_ring_label(number + 1) for number in range(label.max(initial=0) + 1)
    ]
    label += len(_TOKENS) + len(atom_texts)
    insert_after = np.column_stack([open_pos, open_pos, close_pos]).ravel()
    ring_tokens = np.column_stack([bond_tokens[closures], label, label]).ravel()
    token_ids = np.insert(token_ids, 4 * insert_after + 3, ring_tokens)

    starts = 4 * graphs.atom_starts + offsets(atoms.molecule[insert_after], len(graphs))
    non_empty = np.flatnonzero(token_ids)
    tokens = pa.array(_TOKENS + atom_texts + label_texts).take(token_ids[non_empty])
    smiles = pc.binary_join(
        pa.ListArray.from_arrays(non_empty.searchsorted(starts), tokens), ""
    )
    return smiles, position - graphs.atom_starts[atoms.molecule]


def _traverse_atoms(
    graphs: Graphs, invariants: np.ndarray, overflow_molecules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each atom's parent and its position in the batch's output order.

    Each fragment starts at a terminal atom if it has one. Terminal neighbours are visited first,
    then rings, then other branches, which keeps few ring labels open. In ``overflow_molecules``,
    the atoms nearest the root come first, so that rings in a long ring system close early.
    """
    links = graphs.links
    bonds = graphs.bonds
    n = len(graphs.atoms)
    atom_rank = graphs.degree << 56 | invariants
    priority = np.where(
        graphs.degree[links.other] == 1, 0, 1 + (bonds.n_rings[links.bond] == 0)
    )
    link_rank = priority << 60 | invariants[links.other] << 3 | bonds.type[links.bond]
    tree = graphs.walk(atom_rank, link_rank)
    roots = np.flatnonzero(tree.parent < 0)
    if overflow_molecules is not None:
        distances = _compute_bfs_distances(
            graphs, roots[np.isin(graphs.atoms.molecule[roots], overflow_molecules)]
        )
        ranks = np.unique(link_rank, return_inverse=True)[1]
        tree = graphs.walk(atom_rank, distances[links.other] << 32 | ranks)
    is_isolated = graphs.degree[roots] == 0
    roots = roots[
        np.lexsort([atom_rank[roots], is_isolated, graphs.atoms.molecule[roots]])
    ]
    fragment_rank, position = np.zeros((2, n), np.int64)
    fragment_rank[graphs.fragment[roots]] = np.arange(len(roots))
    order = np.argsort(fragment_rank[graphs.fragment] << 32 | tree.step, kind="stable")
    position[order] = np.arange(n)
    return tree.parent, position


def _compute_bfs_distances(graphs: Graphs, frontier: np.ndarray) -> np.ndarray:
    """Count the atoms on the shortest path from ``frontier`` to each atom; 0 if unreachable."""
    distances = np.zeros(len(graphs.atoms), np.int64)
    link_offsets = offsets(graphs.links.atom, len(distances))
    depth = 0
    while frontier.size:
        distances[frontier] = depth = depth + 1
        neighbours = graphs.links.other[rows_of(link_offsets, frontier)[0]]
        frontier = np.unique(neighbours[distances[neighbours] == 0])
    return distances


def _order_bonds_for_output(
    graphs: Graphs, parent: np.ndarray, position: np.ndarray
) -> Columns:
    """Return each bond's endpoints in output order and a ``rank`` sorting ring closures first."""
    a = graphs.bonds.a
    b = graphs.bonds.b
    n = len(position)
    early = np.where(position[a] < position[b], a, b)
    late = a + b - early
    in_tree = parent[late] == early
    rank = np.where(in_tree, n, position[early]) * n + position[late]
    return Columns(early=early, late=late, in_tree=in_tree, rank=rank)


def _choose_notation(graphs: Graphs) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the atoms written in lower case, and each bond's token ID."""
    atoms = graphs.atoms
    bonds = graphs.bonds
    links = graphs.links
    aromatic = graphs.sum_bonds(bonds.type == AROMATIC) > 0
    # Lower case implies the lowest valence, so atoms with any other valence use the Kekule form.
    valence = graphs.sum_bonds(bonds.order) + atoms.hydrogens
    needs_kekule = aromatic & (
        valence != lowest_allowed_valence(atoms.element, atoms.charge, 0)
    )
    needs_kekule |= (
        graphs.sum_links(
            needs_kekule[links.other] & (bonds.order[links.bond] == DOUBLE)
        )
        > 0
    )
    lower_case = aromatic & ~needs_kekule
    implicit_type = np.where(
        lower_case[bonds.a] & lower_case[bonds.b], AROMATIC, SINGLE
    )
    output_type = np.where(implicit_type == AROMATIC, bonds.type, bonds.order)
    return lower_case, np.where(output_type == implicit_type, 0, output_type)


def _compute_output_chirality(
    graphs: Graphs, bonds: Columns, parent: np.ndarray
) -> np.ndarray:
    """Return each atom's chirality in SMILES order: parent, hydrogen, ring closures, branches."""
    atoms = graphs.atoms
    chiral_links = graphs.links[atoms.turn[graphs.links.atom] != 0]
    rank = np.where(
        chiral_links.other == parent[chiral_links.atom],
        -2,
        bonds.rank[chiral_links.bond],
    )
    implicit_centres = np.flatnonzero((atoms.turn != 0) & (graphs.degree < 4))
    implicit_rank = np.full(len(implicit_centres), -1)
    orders = np.append(rank, implicit_rank), np.append(
        chiral_links.other, implicit_rank
    )
    chirality = atoms.turn * permutation_sign(
        np.append(chiral_links.atom, implicit_centres), *orders, len(atoms)
    )
    can_be_chiral = (graphs.degree >= 2) & (atoms.hydrogens < 2)
    return np.where(can_be_chiral, chirality, abs(chirality))


def _mark_bond_directions(
    graphs: Graphs, bonds: Columns, position, bond_tokens: np.ndarray
) -> np.ndarray:
    """Set directions in ``bond_tokens`` in place and return each atom's directional hydrogen token.

    A bond is left unmarked if its direction would also assign stereo to an unspecified double bond.
    A stereo atom with no other substituent then gets an explicit hydrogen to carry the direction.
    """
    atoms = graphs.atoms
    links = graphs.links
    n = len(graphs.atoms)
    is_stereo = atoms.side != 0
    is_double = graphs.bonds.type[links.bond] == DOUBLE
    is_adjacent = ~is_stereo & (graphs.sum_links(is_stereo[links.other]) > 0)
    is_acyclic = graphs.bonds.n_rings[links.bond] == 0
    is_excluded = is_adjacent & (
        graphs.sum_links(is_double & is_acyclic & is_adjacent[links.other]) > 0
    )
    outgoing = links[is_stereo[links.atom] & ~is_double]
    is_first = (
        outgoing.other == min_per_group(outgoing.atom, outgoing.other, n)[outgoing.atom]
    )
    is_forward = bonds.early[outgoing.bond] == outgoing.atom
    outgoing.slope = atoms.side[outgoing.atom] * np.where(is_first == is_forward, 1, -1)
    no_markable_bond = is_stereo & (
        np.bincount(outgoing.atom[~is_excluded[outgoing.other]], minlength=n) == 0
    )
    outgoing = outgoing[
        ~is_excluded[outgoing.other]
        | (no_markable_bond & (atoms.hydrogens == 0))[outgoing.atom]
    ]
    explicit_h_atoms = np.flatnonzero(no_markable_bond & (atoms.hydrogens > 0))

    double_bond = min_per_group(links.atom[is_double], links.bond[is_double], n)
    directions = _resolve_bond_directions(
        np.append(bonds.rank[outgoing.bond], (n + 1) * n + position[explicit_h_atoms]),
        double_bond[np.append(outgoing.atom, explicit_h_atoms)],
        np.append(outgoing.slope, -atoms.side[explicit_h_atoms]),
    )
    h_tokens = np.zeros(n, np.int64)
    bond_tokens[outgoing.bond] = _SLOPE + directions[: len(outgoing)]
    h_tokens[explicit_h_atoms] = _SLOPED_HYDROGEN + directions[len(outgoing) :]
    return h_tokens


def _resolve_bond_directions(
    rank: np.ndarray, double_bond: np.ndarray, slope: np.ndarray
) -> np.ndarray:
    """Resolve each direction marker to 0 (up) or 1 (down) from its slope relative to its double bond.

    Conjugated double bonds share markers, identified by equal ``rank``, and the first in a chain is
    up. Each marker and bond has two nodes, one per direction. Consistent choices are linked and
    resolved as connected components.
    """
    marker_node = 2 * np.unique(rank, return_inverse=True)[1]
    bond_node = 2 * (len(rank) + np.unique(double_bond, return_inverse=True)[1]) + (
        slope < 0
    )
    return (
        components(
            np.append(marker_node, marker_node + 1),
            np.append(bond_node, bond_node ^ 1),
            4 * len(rank),
        )[marker_node]
        % 2
    )


def _assign_ring_labels(
    molecule: np.ndarray, open_pos, close_pos, n_molecules: int
) -> np.ndarray:
    """Assign each ring closure, in output order, the lowest label available where it opens."""
    closure_index = np.arange(len(molecule)) - offsets(molecule, n_molecules)[molecule]
    n_steps = closure_index.max(initial=0) + 1
    label = np.zeros(len(molecule), np.int64)
    in_use_until = np.full((n_molecules, 8), -1)
    for step in range(n_steps):
        k = np.flatnonzero(closure_index == step)
        label[k] = (in_use_until[molecule[k]] < open_pos[k, None]).argmax(axis=1)
        in_use_until[molecule[k], label[k]] = close_pos[k]
        if label[k].max(initial=0) == in_use_until.shape[1] - 1:
            in_use_until = np.hstack([in_use_until, np.full_like(in_use_until, -1)])
    return label


def _format_ring_label(number: int) -> str:
    return (
        f"%({number})"
        if number > _N_STANDARD_LABELS
        else "%" * (number > 9) + str(number)
    )


def _format_distinct_atoms(
    graphs: Graphs, lower_case, chirality, has_explicit_h
) -> tuple[list[str], np.ndarray]:
    """Return the batch's distinct atom tokens and each atom's index into them."""
    atoms = graphs.atoms
    bond_order_sum = graphs.sum_bonds(graphs.bonds.order) + has_explicit_h
    properties = [
        atoms.element,
        atoms.charge,
        atoms.isotope,
        atoms.hydrogens - has_explicit_h,
    ]
    properties = np.array(
        [*properties, bond_order_sum, lower_case, chirality], np.int16
    ).T
    unique_keys, indices = factorize_segments(properties, np.arange(len(atoms) + 1))
    return [
        _format_atom(*np.frombuffer(key, np.int16).tolist()) for key in unique_keys
    ], indices


def _format_atom(
    element, charge, isotope, hydrogens, bond_order_sum, lower_case, chirality
) -> str:
    if not element:
        return "*"
    symbol = SYMBOLS[element - 1]
    omit_brackets = symbol in _ORGANIC_SUBSET and not (charge or isotope or chirality)
    omit_brackets = (
        omit_brackets
        and bond_order_sum + hydrogens
        == lowest_allowed_valence(element, 0, bond_order_sum)
    )
    text = symbol.lower() if lower_case else symbol
    if omit_brackets and not (lower_case and hydrogens and symbol != "C"):
        return text
    text += {0: "", 1: "@", -1: "@@"}[chirality] + {0: "", 1: "H"}.get(
        hydrogens, f"H{hydrogens}"
    )
    text += {0: "", 1: "+", -1: "-"}.get(charge, f"{charge:+}")
    return f"[{isotope or ''}{text}]"
