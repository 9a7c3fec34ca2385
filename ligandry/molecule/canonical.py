"""Generate canonical SMILES, the join and grouping key for compounds in Spark.

Atoms are ranked by colour refinement (iteratively hashing in their neighbours' colours) and written
in colour order. In chains and isolated rings, tied atoms are interchangeable. Around fused rings
and stereo marks they may not be, so every distinct tie-break is tried and the lexicographically
smallest SMILES is chosen.
"""

import numpy as np
import pyarrow as pa

from ligandry.arrays import Columns, min_per_group
from ligandry.molecule.graph import Graphs
from ligandry.molecule.writing import write_smiles

_COLOUR_BITS = 56


def canonical_smiles(graphs: Graphs) -> pa.Array:
    """Return valid SMILES that are equal if and only if the molecules have the same structure."""
    trials = _assign_colours(graphs)
    origin = np.arange(len(graphs))
    candidates = []
    while True:
        # Complete each trial by breaking every tie at its first atom, then write the SMILES.
        colour = trials.atoms.colour.copy()
        branch_atoms = tied = _find_lowest_tied_atoms(trials, colour)
        while tied.size:
            _individualise_atoms(
                trials,
                colour,
                tied[np.diff(trials.atoms.molecule[tied], prepend=-1) > 0],
            )
            tied = _find_lowest_tied_atoms(trials, colour)
        smiles, positions = write_smiles(trials, colour)
        candidates.append(pa.table({"origin": origin, "text": smiles}))
        if not branch_atoms.size:
            break
        # Prune symmetry-equivalent trials and branch the rest into one trial per tied atom.
        branch_atoms = branch_atoms[
            _is_distinct_trial(trials, origin, smiles, positions)[
                trials.atoms.molecule[branch_atoms]
            ]
        ]
        parents = trials.atoms.molecule[branch_atoms]
        local_indices = branch_atoms - trials.atom_starts[parents]
        trials = trials.copies(parents)
        origin = origin[parents]
        _individualise_atoms(
            trials, trials.atoms.colour, trials.atom_starts[:-1] + local_indices
        )
    per_molecule = pa.concat_tables(candidates).group_by("origin", use_threads=False)
    return (
        per_molecule.aggregate([("text", "min")])
        .sort_by("origin")["text_min"]
        .combine_chunks()
    )


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Hash the columns row by row. Stored keys depend on this hash, so it must never change."""
    value = np.uint64(1)
    for column in columns:
        value = (value + column.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value ^ value >> 29) * np.uint64(0x94D049BB133111EB)
    return (value >> 64 - _COLOUR_BITS).view(np.int64)


def _assign_colours(graphs: Graphs) -> Graphs:
    """Return a copy with atom ``colour``, and ``delicate`` set where a tie may not imply symmetry."""
    atoms = graphs.atoms
    bonds = graphs.bonds
    links = graphs.links
    has_stereo = (atoms.turn != 0) | (atoms.side != 0)
    in_ring = bonds.n_rings[links.bond] > 0
    is_fused = graphs.sum_links(in_ring) > 2
    near_stereo_or_fusion = (
        graphs.sum_links(has_stereo[links.other] | is_fused[links.other] & in_ring) > 0
    )
    needs_tie_break = has_stereo | near_stereo_or_fusion
    ring_size_sum = graphs.sum_bonds(bonds.smallest_ring)
    colour = _hash_columns(
        atoms.element,
        atoms.charge,
        atoms.isotope,
        atoms.hydrogens,
        ring_size_sum,
        needs_tie_break,
    )
    _refine_colours(graphs, colour, np.ones(len(graphs), bool))
    return Graphs(
        Columns(**vars(atoms), colour=colour, delicate=needs_tie_break),
        bonds,
        graphs.errors,
    )


def _refine_colours(graphs: Graphs, colour: np.ndarray, is_active: np.ndarray) -> None:
    """Refine colours in place until each active molecule gains no more distinct colours."""
    molecule = graphs.atoms.molecule
    links = graphs.links
    n_colours = 0
    atoms = np.flatnonzero(is_active[molecule])
    links = links[is_active[molecule[links.atom]]]
    links.weight = (
        _hash_columns(
            graphs.bonds.type[links.bond] + 8 * graphs.bonds.n_rings[links.bond]
        )
        | 1
    )
    while atoms.size:
        for _ in range(2):
            np.add.at(colour, links.atom, colour[links.other] * links.weight)
            colour[atoms] = _hash_columns(colour[atoms])
        keys = np.sort(_make_sort_keys(molecule[atoms], colour[atoms]))
        is_new = np.diff(keys, prepend=-1) > 0
        prev_n_colours = n_colours
        n_colours = np.bincount(molecule[atoms][is_new], minlength=len(graphs))
        is_active = (prev_n_colours < n_colours) & (
            n_colours < np.diff(graphs.atom_starts)
        )
        atoms = atoms[is_active[molecule[atoms]]]
        links = links[is_active[molecule[links.atom]]]


def _make_sort_keys(molecule: np.ndarray, colour: np.ndarray) -> np.ndarray:
    """Build integer keys that sort by molecule and then by colour."""
    return molecule << 42 | colour >> _COLOUR_BITS - 42


def _find_lowest_tied_atoms(graphs: Graphs, colour: np.ndarray) -> np.ndarray:
    """Return the ``delicate`` atoms that share the lowest tied colour in each molecule."""
    atoms = np.flatnonzero(graphs.atoms.delicate)
    molecule = graphs.atoms.molecule[atoms]
    keys = _make_sort_keys(molecule, colour[atoms])
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    atoms, molecule, group = (
        column[size[group] > 1] for column in (atoms, molecule, group)
    )
    return atoms[group == min_per_group(molecule, group, len(graphs))[molecule]]


def _individualise_atoms(graphs: Graphs, colour: np.ndarray, atoms: np.ndarray) -> None:
    colour[atoms] = _hash_columns(colour[atoms])
    _refine_colours(
        graphs,
        colour,
        np.bincount(graphs.atoms.molecule[atoms], minlength=len(graphs)) > 0,
    )


def _is_distinct_trial(
    trials: Graphs, origin: np.ndarray, smiles: pa.Array, positions
) -> np.ndarray:
    """Flag the first trial for each combination of source molecule, SMILES and colour positions."""
    colouring_hashes = np.zeros(len(trials), np.int64)
    np.add.at(
        colouring_hashes,
        trials.atoms.molecule,
        _hash_columns(trials.atoms.colour, positions),
    )
    smiles_ids = smiles.dictionary_encode("encode").indices.to_numpy()
    first_indices = np.unique(
        _hash_columns(origin, smiles_ids, colouring_hashes), return_index=True
    )[1]
    return np.bincount(first_indices, minlength=len(trials)) > 0
