"""Decode an Arrow batch of structures into nested columns for Spark.

A batch holds either SMILES strings or the connection tables of V2000 records.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ligandry.arrays import factorize_segments, min_per_group, offsets, rows_of
from ligandry.elements import (
    AROMATIC,
    BOND_LENGTH_SIXTHS,
    DOUBLE,
    MAX_NEAREST_ATOMS,
    TRIPLE,
    C,
    AtomAction,
)
from ligandry.molecule import reading
from ligandry.molecule.canonical import canonical_smiles
from ligandry.molecule.graph import Graphs
from ligandry.molecule.perception import for_spelling, perceive, ring_families

# Characters or atoms decoded per chunk. Bounds memory regardless of the batch's string lengths.
_CHUNK_SIZE = 1 << 17
# Decoded rows are about 50 times larger than their input strings, so limit how many are buffered.
_MAX_BUFFERED_ROWS = 2000


def decode_stream(
    batches: Iterable[pa.Array], parts: Sequence[str]
) -> Iterator[pa.StructArray]:
    """Apply ``decode`` in chunks so that memory use is independent of the batch size."""
    for sources in batches:
        for start in range(0, len(sources), _MAX_BUFFERED_ROWS):
            yield decode(sources[start : start + _MAX_BUFFERED_ROWS], parts)


def decode(sources: pa.Array, parts: Sequence[str]) -> pa.StructArray:
    """Return the requested parts of each valid source, and an ``error`` independent of ``parts``."""
    indices, chunks = np.arange(len(sources)), []
    if not isinstance(sources, pa.StructArray):
        encoded = sources.dictionary_encode()
        sources = encoded.dictionary
        indices = encoded.indices
    for rows in _iter_chunk_slices(sources):
        graphs = _parse_smiles(sources[rows])
        valid_indices = pa.array(
            np.arange(len(graphs)), mask=graphs.errors.astype(bool)
        )
        extractor, errors = _PartExtractor(graphs), pa.array(graphs.errors, pa.string())
        columns = [
            errors,
            *[getattr(extractor, part)().take(valid_indices) for part in parts],
        ]
        chunks.append(pa.StructArray.from_arrays(columns, ["error", *parts]))
    return pa.concat_arrays(chunks).take(indices)


def write_substructure_smiles(
    sources: pa.Array, actions: pa.ListArray, with_stereo: bool
) -> pa.Array:
    """Apply each atom's ``AtomAction`` and return the canonical SMILES of the result, or null.

    Duplicate SMILES in a chunk are parsed only once, unless the actions change charges.
    """
    results = []
    for rows in _iter_chunk_slices(sources):
        chunk = sources[rows]
        has_actions = actions[rows].is_valid()
        flat_actions = actions[rows].flatten()
        can_deduplicate = (
            not isinstance(chunk, pa.StructArray)
            and AtomAction.NEUTRALISED not in flat_actions.to_numpy()
        )
        if can_deduplicate:
            smiles = chunk.dictionary_encode("encode")
            graphs = for_spelling(_parse_smiles(smiles.dictionary)).copies(
                smiles.indices.to_numpy()
            )
        else:
            graphs = _parse_smiles(chunk)
        action = np.full(len(graphs.atoms), AtomAction.DROPPED)
        action[np.asarray(has_actions)[graphs.atoms.molecule]] = flat_actions
        full_graphs = (
            graphs
            if can_deduplicate
            else for_spelling(graphs, action == AtomAction.NEUTRALISED)
        )
        subgraphs = full_graphs.cut_down(action != AtomAction.DROPPED)
        for name in "element", "charge", "isotope", "hydrogens":
            getattr(subgraphs.atoms, name)[
                action[action != AtomAction.DROPPED] == AtomAction.STUB
            ] = 0
        smiles = canonical_smiles(
            subgraphs if with_stereo else subgraphs.without_stereo()
        )
        results.append(pc.if_else(has_actions, smiles, None))
    return pa.concat_arrays(results)


def _iter_chunk_slices(sources: pa.Array) -> Iterator[slice]:
    are_tables = isinstance(sources, pa.StructArray)
    sizes = (
        sources.flatten()[0].value_lengths()
        if are_tables
        else pc.binary_length(sources)
    )
    chunk_ids = (sizes.fill_null(0).to_numpy() + 1).cumsum() // _CHUNK_SIZE
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(sources)]
    ):
        yield slice(start, end)


def _parse_smiles(sources: pa.Array) -> Graphs:
    if isinstance(sources, pa.StructArray):
        return perceive(reading.from_connection_tables(sources))
    return perceive(reading.from_smiles(sources))


def _to_arrow_array(values) -> pa.Array:
    is_integer = isinstance(values, np.ndarray) and values.dtype.kind == "i"
    return pa.array(values.astype(np.int32) if is_integer else values)


def _to_list_array(starts: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(_to_arrow_array(starts), _to_arrow_array(values))


def _to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(_to_arrow_array, fields.values())), list(fields)
    )


class _PartExtractor:
    """Extract the parts that ``decode`` supports. Each part's method returns a value per molecule."""

    def __init__(self, graphs: Graphs):
        self._graphs = graphs
        self._molecule = graphs.atoms.molecule

    def _atom_no(self, atoms: np.ndarray) -> np.ndarray:
        return atoms - self._graphs.atom_starts[self._molecule[atoms]]

    def _bond_no(self, bonds: np.ndarray) -> np.ndarray:
        return (
            bonds
            - self._graphs.bond_starts[self._molecule[self._graphs.bonds.a[bonds]]]
        )

    @cached_property
    def _tree_order(self) -> np.ndarray:
        return np.lexsort([self._graphs.tree.step, self._graphs.fragment])

    @cached_property
    def _place(self) -> np.ndarray:
        return self._atom_no(self._tree_order.argsort(kind="stable"))

    @cached_property
    def _completed(self) -> Graphs:
        return for_spelling(self._graphs)

    def smiles(self) -> pa.Array:
        return canonical_smiles(self._completed)

    def flat_smiles(self) -> pa.Array:
        return canonical_smiles(self._completed.without_stereo())

    def written_atoms(self) -> pa.Array:
        atoms = self._graphs.atoms
        links = self._graphs.links
        link_starts = offsets(links.atom, len(atoms))
        fields = _to_struct_array(
            element=atoms.element,
            charge=atoms.charge,
            isotope=atoms.isotope,
            hydrogens=atoms.hydrogens,
            fills=atoms.fills > 0,
            place=self._place,
            neighbours=_to_list_array(link_starts, self._atom_no(links.other)),
            bonds=_to_list_array(link_starts, self._bond_no(links.bond)),
        )
        return _to_list_array(self._graphs.atom_starts, fields)

    def written_bonds(self) -> pa.Array:
        bonds = self._graphs.bonds
        a = self._atom_no(bonds.a)
        b = self._atom_no(bonds.b)
        fields = _to_struct_array(atom_a=a, atom_b=b, bond_order=bonds.order)
        return _to_list_array(self._graphs.bond_starts, fields)

    def atoms(self) -> pa.Array:
        graphs = self._graphs
        atoms = self._completed.atoms
        links = self._graphs.links
        bonds = self._completed.bonds
        neighbour_element = atoms.element[links.other]
        bond_type = bonds.type[links.bond]
        ring_size = bonds.smallest_ring[links.bond]
        link_fields = _to_struct_array(
            atom=self._atom_no(links.other),
            element=neighbour_element,
            bond=self._bond_no(links.bond),
            type=bond_type,
            smallest_ring=ring_size,
        )
        fields = _to_struct_array(
            element=atoms.element,
            charge=atoms.charge,
            isotope=atoms.isotope,
            h_count=atoms.hydrogens,
            degree=graphs.degree,
            n_hetero=graphs.sum_links(neighbour_element != C),
            aromatic=graphs.sum_links(bond_type == AROMATIC) > 0,
            unsaturated=graphs.sum_links((bond_type == DOUBLE) | (bond_type == TRIPLE))
            > 0,
            smallest_ring=min_per_group(
                links.atom[ring_size > 0], ring_size[ring_size > 0], len(atoms)
            ),
            links=_to_list_array(offsets(links.atom, len(atoms)), link_fields),
        )
        return _to_list_array(graphs.atom_starts, fields)

    def bonds(self) -> pa.Array:
        bonds = self._completed.bonds
        fields = _to_struct_array(
            atom_a=self._atom_no(bonds.a),
            atom_b=self._atom_no(bonds.b),
            type=bonds.type,
            n_rings=pa.array(
                bonds.n_rings.astype(np.int32), mask=bonds.n_rings >= 1 << 31
            ),
            smallest_ring=bonds.smallest_ring,
        )
        return _to_list_array(self._graphs.bond_starts, fields)

    def rings(self) -> pa.Array:
        bonds, *levels = ring_families(self._graphs)
        nested = self._bond_no(bonds)
        molecule = self._molecule[self._graphs.bonds.a[bonds]]
        for parents in levels:
            nested = _to_list_array(offsets(parents), nested)
            molecule = min_per_group(parents, molecule, len(nested))
        return _to_list_array(offsets(molecule, len(self._graphs)), nested)

    def distance_profiles(self) -> pa.Array:
        graphs = self._graphs
        lengths = np.take(BOND_LENGTH_SIXTHS, self._completed.bonds.type)
        sizes, (total, profile_ids) = np.diff(graphs.atom_starts), np.zeros(
            (2, len(graphs.atoms)), int
        )
        is_small = (sizes > 0) & (sizes <= MAX_NEAREST_ATOMS)
        for size in np.unique(sizes[is_small]):
            atoms, _ = rows_of(
                graphs.atom_starts, molecules := np.flatnonzero(sizes == size)
            )
            profiles = np.sort(
                graphs.distances(molecules, size, lengths).reshape(-1, size)
            )
            total[atoms] = profiles.sum(axis=1)
            profile_ids[atoms] = factorize_segments(
                profiles, np.arange(len(profiles) + 1)
            )[1]
        atoms = self._tree_order[is_small[self._molecule]]
        starts = offsets(self._molecule[atoms], len(graphs))
        profile_keys = self._molecule[atoms] * len(graphs.atoms) + profile_ids[atoms]
        _, first, inverse = np.unique(
            profile_keys, return_index=True, return_inverse=True
        )
        return _to_list_array(
            starts,
            _to_struct_array(
                total=total[atoms], twin=self._place[atoms[first[inverse]]]
            ),
        )

    def tree_places(self) -> pa.Array:
        return _to_list_array(self._graphs.atom_starts, self._place)

    def tree(self) -> pa.Array:
        graphs = self._graphs
        atoms = self._tree_order
        position = self._place
        tree = graphs.tree[atoms]
        fields = _to_struct_array(
            atom=self._atom_no(atoms),
            parent=np.where(tree.parent < 0, -1, position[tree.parent]),
            bond=np.maximum(tree.bond - graphs.bond_starts[self._molecule], -1),
            last=position[atoms] + tree.size - 1,
            root=position[graphs.fragment[atoms]],
        )
        return _to_list_array(graphs.atom_starts, fields)
