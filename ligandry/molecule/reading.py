"""Parse SMILES strings or connection tables into atoms and bonds, before perception.

An atom with ``fills`` set gets implicit hydrogens up to its valence. An ``unmarked`` bond is single
unless kekulisation makes it double. ``slope`` is 1 if the bond reads "/" from ``a`` to ``b``.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ligandry.arrays import (
    Columns,
    factorize_segments,
    find_roots,
    permutation_sign,
    total,
)
from ligandry.elements import AROMATIC, ATOMIC_NUMBER, SINGLE, SYMBOLS, H
from ligandry.molecule.graph import Graphs, mark_invalid

_ATOM_PATTERN = re.compile(r"(\[?)(\d*)([A-Za-z][a-z]?)(@*)(H\d?)?([+-]*)(\d*)")
_ATOM_FIELDS = (
    "element",
    "charge",
    "isotope",
    "hydrogens",
    "fills",
    "lower_case",
    "turn",
)
_AROMATIC_SYMBOLS = ("b", "c", "n", "o", "p", "s", "as", "se")
_PUNCTUATION = {
    "(": {"nesting": 1},
    ")": {"nesting": -1},
    ".": {"is_dot": 1},
    "-": {"order": 1},
    "=": {"order": 2},
    "#": {"order": 3},
    "/": {"order": 1, "slope": 1},
    "\\": {"order": 1, "slope": -1},
}


def _parse_token(token: str) -> dict[str, int]:
    if not (atom_match := _ATOM_PATTERN.match(token)):
        return _PUNCTUATION.get(token) or {"label": 1 + int(token.strip("[%]"))}
    bracket, isotope, symbol, chirality, hydrogens, signs, magnitude = (
        atom_match.groups("")
    )
    return {
        "is_atom": 1,
        "element": ATOMIC_NUMBER.get(
            symbol.capitalize() if symbol in _AROMATIC_SYMBOLS else symbol, 0
        ),
        "charge": (signs.count("+") - signs.count("-")) * int(magnitude or 1),
        "isotope": int(isotope or 0),
        "hydrogens": int(hydrogens[1:] or len(hydrogens)),
        "fills": not bracket,
        "lower_case": symbol in _AROMATIC_SYMBOLS,
        "turn": {"": 0, "@": 1, "@@": -1}[chirality],
    }


def from_smiles(words: pa.Array) -> Graphs:
    """Parse SMILES into graphs. Token order must already be validated; '' is invalid."""
    errors = np.full(len(words), None)
    molecule, token_ids, parsed_tokens = _tokens(words, errors)

    def get_field(name: str, tokens=slice(None)) -> np.ndarray:
        return np.array([parsed.get(name, 0) for parsed in parsed_tokens], np.int64)[
            token_ids[tokens]
        ]

    _check_closed(molecule, get_field("nesting"), get_field("label"), errors)
    is_valid = ~errors.astype(bool)[molecule]
    molecule, token_ids = molecule[is_valid], token_ids[is_valid]

    # A non-atom token maps to the same atom as the previous token; a ")" maps to that of its "(".
    is_atom = get_field("is_atom")
    nesting = get_field("nesting")
    label = get_field("label")
    pointers = np.arange(len(token_ids)) - 1 + is_atom
    opening, closing = _pair_tokens(nesting != 0, nesting.cumsum() + (nesting < 0))
    pointers[closing] = opening
    token_to_atom = (is_atom.cumsum() - 1)[find_roots(pointers)]

    # A bond connects two tokens: an atom and the previous token, or two matching ring labels.
    atom_positions = np.flatnonzero(is_atom)
    is_same_molecule = np.diff(molecule[atom_positions], prepend=-1) == 0
    chained = atom_positions[
        is_same_molecule & (get_field("is_dot", atom_positions - 1) == 0)
    ]
    opening, closing = _pair_tokens(label > 0, molecule << 32 | label)
    start = np.append(chained - 1, opening)
    end = np.append(chained, closing)
    bond_tokens = np.append(chained, opening) - 1, end - 1
    start_order = get_field("order", bond_tokens[0])
    end_order = get_field("order", bond_tokens[1])
    has_conflict = (start_order != end_order) & (start_order * end_order > 0)
    mark_invalid(
        errors, molecule[start[has_conflict]], "the two ends of a ring bond disagree"
    )
    direction = get_field("slope", bond_tokens[0])
    bonds = Columns(
        a=token_to_atom[start],
        b=token_to_atom[end],
        order=np.maximum(np.maximum(start_order, end_order), SINGLE),
        unmarked=start_order + end_order == 0,
        slope=np.where(direction, direction, -get_field("slope", bond_tokens[1])),
    )
    atoms = Columns(
        molecule=molecule[atom_positions],
        **{name: get_field(name, atom_positions) for name in _ATOM_FIELDS},
    )
    links = Columns(atom=bonds.a, other=bonds.b, place=bond_tokens[0] + 1)
    links += Columns(atom=bonds.b, other=bonds.a, place=end)
    atoms.turn *= _compute_chirality_parity(
        atoms, links[atoms.turn[links.atom] != 0], atom_positions
    )
    return _build_sorted_graphs(atoms, bonds, errors)


def _tokens(
    words: pa.Array, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """Tokenise SMILES. Return each token's molecule and ID, and the parsed fields for each ID."""
    words = pc.replace_substring_regex(words, r"%\((\d+)\)", r"[%\1]")
    lengths = pc.binary_length(words).to_numpy()
    mark_invalid(errors, np.flatnonzero(lengths == 0), "not written in SMILES notation")
    text = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode(), np.uint8
    )
    opens, closes, percent = (text == ord(character) for character in "[]%")
    in_brackets = np.roll(np.logical_xor.accumulate(opens | closes), 1)
    is_continuation = in_brackets | np.roll(percent, 1) | np.roll(percent, 2)
    starts = np.flatnonzero(~is_continuation & (text != ord("l")) & (text != ord("r")))
    unique_tokens, token_ids = factorize_segments(text, np.append(starts, len(text)))
    molecule = np.arange(len(words)).repeat(lengths)[starts]
    return (
        molecule,
        token_ids,
        [_parse_token(token.decode()) for token in unique_tokens],
    )


def _check_closed(molecule, nesting, label, errors) -> None:
    n_unclosed = total(molecule, nesting, len(errors))
    depth = nesting.cumsum() - (n_unclosed.cumsum() - n_unclosed)[molecule]
    mark_invalid(errors, molecule[depth < 0], "a branch is closed but never opened")
    mark_invalid(errors, np.flatnonzero(n_unclosed), "a branch is left open")
    labels, counts = np.unique((molecule << 32 | label)[label > 0], return_counts=True)
    mark_invalid(errors, labels[counts % 2 == 1] >> 32, "a ring is left open")


def _pair_tokens(mask: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pair the selected tokens within each key: first with second, third with fourth, and so on."""
    tokens = np.flatnonzero(mask)
    return tokens[np.argsort(key[tokens], kind="stable")].reshape(-1, 2).T


def _compute_chirality_parity(
    atoms: Columns, links: Columns, atom_positions: np.ndarray
) -> np.ndarray:
    """Return the sign that converts a stereocentre's ``turn`` from SMILES order to row order."""
    has_implicit_neighbour = (atoms.turn != 0) & (
        np.bincount(links.atom, minlength=len(atoms)) < 4
    )
    centres = np.flatnonzero(has_implicit_neighbour)
    links.other = np.where(atoms.element[links.other] == H, -1, links.other)
    # An implicit hydrogen or lone pair is ordered immediately after the stereocentre.
    links += Columns(
        atom=centres,
        other=np.full(len(centres), -1),
        place=atom_positions[centres] + 0.5,
    )
    return permutation_sign(links.atom, links.place, links.other, len(atoms))


def from_connection_tables(tables: pa.StructArray) -> Graphs:
    """Read the atom and bond columns of V2000 records; a null table is invalid."""
    errors = np.where(tables.is_null(), "unreadable record", None)
    symbols, charges, isotopes, begin_atoms, end_atoms, types = tables.flatten()

    def flatten_ints(lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy().astype(np.int64)

    n_atoms, n_bonds = (
        lists.value_lengths().fill_null(0).to_numpy() for lists in (symbols, types)
    )
    first_atom = (n_atoms.cumsum() - n_atoms).repeat(n_bonds)
    is_aromatic = flatten_ints(types) == AROMATIC
    bonds = Columns(
        a=first_atom + flatten_ints(begin_atoms),
        b=first_atom + flatten_ints(end_atoms),
        order=np.where(is_aromatic, SINGLE, flatten_ints(types)),
        unmarked=is_aromatic,
        slope=np.zeros_like(first_atom),
    )
    zeros = np.zeros(n_atoms.sum(), np.int64)
    aromatic_atoms = np.append(bonds.a[is_aromatic], bonds.b[is_aromatic])
    element = (
        pc.index_in(symbols.flatten(), pa.array(SYMBOLS)).fill_null(-1).to_numpy() + 1
    )
    atoms = Columns(
        molecule=np.arange(len(tables)).repeat(n_atoms),
        element=zeros + element,
        charge=flatten_ints(charges),
        isotope=flatten_ints(isotopes),
        hydrogens=zeros,
        fills=zeros + 1,
        lower_case=np.sign(np.bincount(aromatic_atoms, minlength=len(zeros))),
        turn=zeros,
    )
    return _build_sorted_graphs(atoms, bonds, errors)


def _build_sorted_graphs(atoms: Columns, bonds: Columns, errors: np.ndarray) -> Graphs:
    bonds.slope = np.where(bonds.a < bonds.b, bonds.slope, -bonds.slope)
    bonds.a, bonds.b = np.minimum(bonds.a, bonds.b), np.maximum(bonds.a, bonds.b)
    bonds = bonds[np.argsort(bonds.b * len(atoms) + bonds.a, kind="stable")]
    is_duplicate = (np.diff(bonds.a, prepend=-1) == 0) & (
        np.diff(bonds.b, prepend=-1) == 0
    )
    invalid_molecules = atoms.molecule[bonds.a[is_duplicate | (bonds.a == bonds.b)]]
    mark_invalid(
        errors, invalid_molecules, "a bond is repeated or joins an atom to itself"
    )
    return Graphs(atoms, bonds, errors)
