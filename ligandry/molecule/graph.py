"""A batch of molecular graphs, stored as an atom table and a bond table."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ligandry.arrays import Columns, components, min_per_group, offsets, rows_of, total


@dataclass
class Graphs:
    """Atom and bond tables sorted by molecule. After perception, invalid ones may have no rows.

    An atom has ``molecule``, ``element``, ``charge``, ``isotope`` and ``hydrogens``. A bond joins
    the atoms in rows ``a`` < ``b``, and has an ``order`` that alternates in aromatic rings.
    Perception adds its ring ``system`` and, for SMILES output, its ``type`` and ring membership.

    Stereo is stored on the atoms. ``turn`` is 1 if a stereocentre's neighbours run anticlockwise
    when taken in row order after its hydrogen, and -1 if clockwise. At the end of a stereo double
    bond, ``side`` indicates whether the substituent in the lowest row lies above (1) or below (-1).
    """

    atoms: Columns
    bonds: Columns
    errors: np.ndarray  # error message per molecule, or None if valid

    def __len__(self) -> int:
        return len(self.errors)

    @cached_property
    def atom_starts(self) -> np.ndarray:
        return offsets(self.atoms.molecule, len(self))

    @cached_property
    def bond_starts(self) -> np.ndarray:
        return offsets(self.atoms.molecule[self.bonds.a], len(self))

    @cached_property
    def links(self) -> Columns:
        """Directed edges, two per bond, sorted by ``atom``."""
        endpoints = np.column_stack([self.bonds.a, self.bonds.b]).ravel()
        rows = np.argsort(endpoints, kind="stable")
        return Columns(atom=endpoints[rows], other=endpoints[rows ^ 1], bond=rows >> 1)

    @cached_property
    def degree(self) -> np.ndarray:
        return np.bincount(self.links.atom, minlength=len(self.atoms))

    @cached_property
    def fragment(self) -> np.ndarray:
        """Each atom's connected component, identified by the component's first atom."""
        return components(self.bonds.a, self.bonds.b, len(self.atoms))

    def sum_links(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each atom's ``links``."""
        return total(self.links.atom, values, len(self.atoms))

    def sum_bonds(self, values: np.ndarray) -> np.ndarray:
        return self.sum_links(values[self.links.bond])

    def walk(self, atom_rank: np.ndarray, link_rank: np.ndarray) -> Columns:
        """Run a depth-first search on all fragments in lockstep, visiting the lowest ranks first.

        Return each atom's ``parent`` (-1 for a root), the ``step`` at which it was discovered, and
        the ``size`` of its subtree.
        """
        n = len(self.atoms)
        links = self.links
        sentinel_rank = np.iinfo(np.int64).max
        slot = links.atom, np.arange(len(links)) - offsets(links.atom, n)[links.atom]
        neighbours, ranks = np.full((2, n, self.degree.max(initial=1)), n)
        neighbours[slot], ranks[slot] = links.other, link_rank
        root_candidates = np.flatnonzero(
            atom_rank == min_per_group(self.fragment, atom_rank, n)[self.fragment]
        )
        current = root_candidates[
            np.unique(self.fragment[root_candidates], return_index=True)[1]
        ]
        parent = np.full(n, -1)
        entry_step = np.zeros(n + 1, np.int64)
        step = 1
        entry_step[current] = entry_step[n] = step
        exit_step = np.zeros(n, np.int64)
        while current.size:
            candidates = neighbours.take(current, axis=0)
            step = step + 1
            best = np.where(
                entry_step[candidates], sentinel_rank, ranks.take(current, axis=0)
            ).argmin(axis=1)
            target = candidates[np.arange(len(current)), best]
            is_unvisited = entry_step[target] == 0
            parent[target[is_unvisited]], entry_step[target[is_unvisited]] = (
                current[is_unvisited],
                step,
            )
            exit_step[current], current = step, np.where(
                is_unvisited, target, parent[current]
            )
            current = current[current >= 0]
        return Columns(
            parent=parent,
            step=entry_step[:n],
            size=(exit_step - entry_step[:n] + 1) // 2,
        )

    @cached_property
    def tree(self) -> Columns:
        """The depth-first tree from ``walk`` in row order, with each atom's ``bond`` to its parent."""
        tree = self.walk(np.arange(len(self.atoms)), self.links.other)
        parent_links = self.links[self.links.other == tree.parent[self.links.atom]]
        tree.bond = np.full(len(self.atoms), -1)
        tree.bond[parent_links.atom] = parent_links.bond
        return tree

    def distances(
        self, molecules: np.ndarray, n_atoms: int, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute shortest-path matrices for small, equal-sized molecules, with 0 across fragments."""
        rows, matrix_ids = rows_of(self.bond_starts, molecules)
        first_atom = self.atom_starts[molecules][matrix_ids]
        unreachable = np.iinfo(np.int16).max // 2
        a = self.bonds.a[rows] - first_atom
        b = self.bonds.b[rows] - first_atom
        dist = np.full((n_atoms, n_atoms, len(molecules)), unreachable, np.int16)
        dist[a, b, matrix_ids] = dist[b, a, matrix_ids] = lengths[rows]
        dist[np.diag_indices(n_atoms)] = 0
        for via in range(n_atoms):
            np.minimum(dist, dist[:, via, None] + dist[via], out=dist)
        return np.ascontiguousarray((dist * (dist < unreachable)).T)

    def cut_down(self, keep_mask: np.ndarray) -> "Graphs":
        """Keep the selected atoms, replacing each broken bond with as many hydrogens as its order."""
        lost_valence = self.sum_links(
            self.bonds.order[self.links.bond] * ~keep_mask[self.links.other]
        )
        atoms = self.atoms[keep_mask]
        bonds = self.bonds[keep_mask[self.bonds.a] & keep_mask[self.bonds.b]]
        new_row = keep_mask.cumsum() - 1
        atoms.hydrogens, bonds.a, bonds.b = (
            atoms.hydrogens + lost_valence[keep_mask],
            new_row[bonds.a],
            new_row[bonds.b],
        )
        return Graphs(atoms, bonds, self.errors)

    def copies(self, molecules: np.ndarray) -> "Graphs":
        """Return a new batch of the molecules at the given indices, which may repeat."""
        atom_rows, molecule = rows_of(self.atom_starts, molecules)
        bond_rows, bond_molecule = rows_of(self.bond_starts, molecules)
        atoms = self.atoms[atom_rows]
        bonds = self.bonds[bond_rows]
        molecule_shift = (
            offsets(molecule, len(molecules))[:-1] - self.atom_starts[molecules]
        )
        shift = molecule_shift[bond_molecule]
        atoms.molecule, bonds.a, bonds.b = molecule, bonds.a + shift, bonds.b + shift
        return Graphs(atoms, bonds, self.errors[molecules])

    def without_stereo(self) -> "Graphs":
        cleared_stereo = dict.fromkeys(
            ["turn", "side"], np.zeros(len(self.atoms), np.int64)
        )
        return Graphs(
            Columns(**vars(self.atoms) | cleared_stereo), self.bonds, self.errors
        )


def mark_invalid(errors: np.ndarray, molecules: np.ndarray, reason: str) -> None:
    """Mark molecules as invalid, keeping the first error recorded for each."""
    errors[molecules[~errors[molecules].astype(bool)]] = reason
