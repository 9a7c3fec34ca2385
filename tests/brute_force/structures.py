"""Brute-force reference molecule model using cycle enumeration, backtracking and isomorphism."""

import re
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import combinations

VALENCES = {
    **{(symbol, 0): [1] for symbol in ("H", "F", "Cl", "Br", "I")},
    **{(symbol, -1): [0] for symbol in ("F", "Cl", "Br", "I")},
    **{(symbol, 1): [0] for symbol in ("Li", "Na", "K")},
    **{("O", 0): [2], ("B", 0): [3], ("N", 0): [3], ("C", 0): [4], ("Si", 0): [4]},
    **{
        ("P", 0): [3, 5],
        ("S", 0): [2, 4, 6],
        ("N", 1): [4],
        ("N", -1): [2],
        ("O", -1): [1],
    },
}
BOND_ORDERS = {"single": 1, "double": 2, "triple": 3, "aromatic": 1.5}
BOND_SYMBOL_ORDERS = {"": 1, "-": 1, "/": 1, "\\": 1, "=": 2, "#": 3}


class InvalidStructureError(Exception):
    pass


def require(condition) -> None:
    if not condition:
        raise InvalidStructureError


def pair(a, b) -> frozenset:
    return frozenset((a, b))


@dataclass(eq=False)
class Structure:
    atoms: list  # (symbol, charge, isotope, hydrogens)
    orders: dict  # atom pair -> bond order, in Kekule form
    centres: dict = field(
        default_factory=dict
    )  # neighbours anticlockwise; "H" for hydrogen
    above: dict = field(
        default_factory=dict
    )  # (atom, neighbour) -> whether the neighbour is above

    @cached_property
    def neighbours(self) -> list:
        adjacency = [[] for _ in self.atoms]
        for a, b in self.orders:
            adjacency[a].append(b)
            adjacency[b].append(a)
        return adjacency

    @cached_property
    def rings(self) -> list:
        cycles = set()

        def find_cycles(path):
            for atom in self.neighbours[path[-1]]:
                if atom == path[0] and len(path) > 2:
                    cycles.add(frozenset(map(pair, path, path[1:] + path[:1])))
                elif atom > path[0] and atom not in path:
                    find_cycles([*path, atom])

        for start in range(len(self.atoms)):
            find_cycles([start])
        rings, cycle_span = [], {frozenset()}
        for size in sorted(set(map(len, cycles))):
            new_rings = [
                cycle
                for cycle in cycles
                if len(cycle) == size and cycle not in cycle_span
            ]
            rings += new_rings
            for cycle in new_rings:
                cycle_span |= {cycle ^ other for other in cycle_span}
        return rings

    @cached_property
    def ring_bonds(self) -> set:
        return set().union(*self.rings)

    @cached_property
    def ring_atoms(self) -> set:
        return set().union(*self.ring_bonds)

    def electrons(self, atom):
        symbol, charge, *_ = self.atoms[atom]
        pi_neighbours = [
            n for n in self.neighbours[atom] if self.orders[pair(atom, n)] > 1
        ]
        if not pi_neighbours:
            return 2 if symbol in ("N", "O", "S") and charge == 0 else None
        if len(pi_neighbours) > 1 or self.orders[pair(atom, pi_neighbours[0])] == 3:
            return None
        if pair(atom, pi_neighbours[0]) in self.ring_bonds:
            return 1 if symbol in ("C", "N", "O", "S") else None
        return (
            0
            if symbol == "C" and self.symbol(pi_neighbours[0]) in ("N", "O", "S")
            else None
        )

    @cached_property
    def types(self) -> dict:
        types = {
            bond: ["single", "double", "triple"][n - 1]
            for bond, n in self.orders.items()
        }
        fused_perimeters = [
            a ^ b for a, b in combinations(self.rings, 2) if len(a & b) == 1
        ]
        for ring in self.rings + fused_perimeters:
            pi_electrons = [self.electrons(atom) for atom in set().union(*ring)]
            if None not in pi_electrons and sum(pi_electrons) % 4 == 2:
                types.update(dict.fromkeys(ring, "aromatic"))
        return types

    def symbol(self, atom) -> str:
        return self.atoms[atom][0]

    def links(self, atom) -> list:
        return [
            (other, self.types[pair(atom, other)]) for other in self.neighbours[atom]
        ]

    def is_aromatic(self, atom) -> bool:
        return any(bond_type == "aromatic" for _, bond_type in self.links(atom))

    @cached_property
    def same_side(self) -> set:
        """(x, a, b, y) for substituents x and y that are cis across the stereo double bond a=b."""

        def get_substituent_sides(atom, partner):
            others = [n for n in self.neighbours[atom] if n != partner] + [
                "H"
            ] * self.atoms[atom][3]
            marked = [other for other in others if (atom, other) in self.above]
            return {
                o: self.above[atom, marked[0]] == (o == marked[0])
                for o in others
                if marked
            }

        entries = set()
        for bond, bond_type in self.types.items():
            if bond_type == "double" and bond not in self.ring_bonds:
                for a, b in tuple(bond), tuple(bond)[::-1]:
                    left, right = get_substituent_sides(a, b), get_substituent_sides(
                        b, a
                    )
                    entries |= {
                        (x, a, b, y) for x in left for y in right if left[x] == right[y]
                    }
                    entries |= {("marked", a, b, "marked") for _ in zip(left, right)}
        return entries

    def keep(self, subset: list) -> "Structure":
        index_map = {old: new for new, old in enumerate(subset)}
        atoms = []
        for old in subset:
            added_hydrogens = sum(
                self.orders[pair(old, n)]
                for n in self.neighbours[old]
                if n not in index_map
            )
            atoms.append((*self.atoms[old][:3], self.atoms[old][3] + added_hydrogens))
        bonds = [bond for bond in self.orders if bond <= index_map.keys()]
        centres = {
            c: neighbours for c, neighbours in self.centres.items() if c in index_map
        }
        return Structure(
            atoms,
            {frozenset(map(index_map.get, bond)): self.orders[bond] for bond in bonds},
            {
                index_map[c]: [index_map.get(n, "H") for n in neighbours]
                for c, neighbours in centres.items()
            },
            {
                (index_map[a], index_map.get(b, "H")): up
                for (a, b), up in self.above.items()
                if a in subset
            },
        )

    @cached_property
    def flat(self) -> "Structure":
        return Structure(self.atoms, self.orders)

    @cached_property
    def scaffold(self) -> "Structure":
        core = set(range(len(self.atoms)))
        while terminal_atoms := {
            a for a in core if len(core.intersection(self.neighbours[a])) < 2
        }:
            core -= terminal_atoms
        double_bonded = {
            n
            for atom in core
            for n, bond_type in self.links(atom)
            if bond_type == "double"
        }
        return self.flat.keep(sorted(core | double_bonded))

    @cached_property
    def colours(self) -> list:
        colours = list(map(hash, self.atoms))
        for _ in range(4):
            colours = [
                hash(
                    (
                        colour,
                        *sorted(
                            (bond_type, colours[n]) for n, bond_type in self.links(atom)
                        ),
                    )
                )
                for atom, colour in enumerate(colours)
            ]
        return colours

    @cached_property
    def identity(self) -> int:
        """An id that two structures share if and only if they are isomorphic, including stereo."""
        candidates = _KNOWN_STRUCTURES.setdefault(tuple(sorted(self.colours)), [])
        if (
            match := next((k for k in candidates if _is_isomorphic(self, k)), None)
        ) is None:
            candidates.append(match := self)
        return id(match)


_KNOWN_STRUCTURES = {}


def is_even_permutation(left: list, right: list) -> bool:
    return (
        sum(right.index(a) > right.index(b) for a, b in combinations(left, 2)) % 2 == 0
    )


def _is_isomorphic(left: Structure, right: Structure) -> bool:
    order = []
    for start in range(len(left.atoms)):
        stack = [start]
        while stack:
            if (atom := stack.pop()) not in order:
                order.append(atom)
                stack += left.neighbours[atom]

    def preserves_stereo(mapping: dict) -> bool:
        def map_atoms(atoms):
            return [mapping.get(atom, atom) for atom in atoms]

        same_chirality = all(
            is_even_permutation(map_atoms(ns), right.centres[mapping[c]])
            for c, ns in left.centres.items()
        )
        return (
            same_chirality
            and {tuple(map_atoms(entry)) for entry in left.same_side} == right.same_side
        )

    def extend_mapping(mapping: dict) -> bool:
        if len(mapping) == len(order):
            return preserves_stereo(mapping)
        atom = order[len(mapping)]
        return any(
            extend_mapping(mapping | {atom: candidate})
            for candidate in range(len(order))
            if right.colours[candidate] == left.colours[atom]
            and right.atoms[candidate] == left.atoms[atom]
            and candidate not in mapping.values()
            and (candidate in right.centres) == (atom in left.centres)
            and all(
                (mapping[n], k) in right.links(candidate)
                for n, k in left.links(atom)
                if n in mapping
            )
        )

    return len(left.orders) == len(right.orders) and extend_mapping({})


def _build_structure(
    raw_atoms: list, bond_symbols: dict, centres: dict, above: dict
) -> Structure:
    """Validate and kekulize parsed atoms and bonds, and add implicit hydrogens.

    ``raw_atoms`` holds (symbol, charge, isotope, hydrogens or None, is_lowercase).
    """
    orders = {
        bond: BOND_SYMBOL_ORDERS[bond_symbol]
        for bond, bond_symbol in bond_symbols.items()
    }
    raw_structure = Structure(raw_atoms, orders)
    require(raw_atoms and all(atom[:2] in VALENCES for atom in raw_atoms))

    def explicit_valence(atom):
        return sum(orders[pair(atom, n)] for n in raw_structure.neighbours[atom]) + (
            raw_atoms[atom][3] or 0
        )

    def find_perfect_matching(unmatched: frozenset):
        if not unmatched:
            return []
        for bond in [
            pair(min(unmatched), n)
            for n in raw_structure.neighbours[min(unmatched)]
            if n in unmatched
        ]:
            if not bond_symbols[bond] and bond in raw_structure.ring_bonds:
                if (rest := find_perfect_matching(unmatched - bond)) is not None:
                    return [bond, *rest]
        return None

    aromatic_atoms = [i for i, atom in enumerate(raw_atoms) if atom[4]]
    require(all(atom in raw_structure.ring_atoms for atom in aromatic_atoms))
    double_bonds = find_perfect_matching(
        frozenset(
            i
            for i in aromatic_atoms
            if explicit_valence(i) < VALENCES[raw_atoms[i][:2]][0]
        )
    )
    require(double_bonds is not None)
    orders.update(dict.fromkeys(double_bonds, 2))
    atoms = []
    for i, (symbol, charge, isotope, hydrogens, _) in enumerate(raw_atoms):
        free_valences = [
            valence - explicit_valence(i)
            for valence in VALENCES[symbol, charge]
            if valence >= explicit_valence(i)
        ]
        require(free_valences)
        atoms.append(
            (
                symbol,
                charge,
                isotope,
                free_valences[0] if hydrogens is None else hydrogens,
            )
        )
    structure = Structure(atoms, orders, centres, above)
    return structure.keep([i for i, atom in enumerate(atoms) if atom[0] != "H"])


_ATOM_PATTERN = re.compile(
    r"(?a)(Cl|Br|[BCNOPSFIcnos])|\[(\d*)([A-Z][a-z]?|[cnos])(@?@?)(H\d?)?([+-]?)\]"
)
_RING_CLOSURE_PATTERN = re.compile(r"([-=#/\\]?)(\d|%\d\d)", re.A)


def _parse_smiles(text: str) -> Structure:
    raw_atoms = []
    bond_symbols = {}
    neighbours = []
    chiral_tags = {}
    above = {}
    open_rings = {}

    def add_bond(a, b, bond_symbol):
        require(a != b and pair(a, b) not in bond_symbols)
        bond_symbols[pair(a, b)] = bond_symbol
        if bond_symbol in ("/", "\\"):
            above[a, b], above[b, a] = bond_symbol == "/", bond_symbol != "/"

    def parse_chain(pos: int, previous) -> int:
        while True:
            bond_symbol = (
                text[pos : pos + 1]
                if previous is not None and text[pos:][:1] in "-=#/\\."
                else ""
            )
            require(match := _ATOM_PATTERN.match(text, pos + len(bond_symbol)))
            bare_symbol, isotope, bracket_symbol, chiral_tag, hydrogens, charge = (
                match.groups("")
            )
            atom = len(raw_atoms)
            pos = match.end()
            symbol = bare_symbol or bracket_symbol
            n_hydrogens = None if bare_symbol else int(hydrogens[1:] or bool(hydrogens))
            charge = {"": 0, "+": 1, "-": -1}[charge]
            raw_atoms.append(
                (
                    symbol.capitalize(),
                    charge,
                    int(isotope or 0),
                    n_hydrogens,
                    symbol.islower(),
                )
            )
            neighbours.append([])
            if previous is not None and bond_symbol != ".":
                add_bond(previous, atom, bond_symbol)
                neighbours[previous].append(atom)
                neighbours[atom].append(previous)
            neighbours[atom] += ["H"] * (n_hydrogens or 0)
            if chiral_tag:
                chiral_tags[atom] = chiral_tag
            while (match := _RING_CLOSURE_PATTERN.match(text, pos)) or text[
                pos : pos + 1
            ] == "(":
                if not match:
                    pos = parse_chain(pos + 1, atom) + 1
                    require(text[pos - 1 : pos] == ")")
                    continue
                pos = match.end()
                bond_symbol = match[1]
                label = int(match[2].strip("%"))
                if label not in open_rings:
                    open_rings[label] = atom, bond_symbol, len(neighbours[atom])
                    neighbours[atom].append(None)
                    continue
                opening_atom, opening_symbol, slot = open_rings.pop(label)
                require(
                    not (bond_symbol and opening_symbol)
                    or BOND_SYMBOL_ORDERS[bond_symbol]
                    == BOND_SYMBOL_ORDERS[opening_symbol]
                )
                add_bond(
                    *(
                        (atom, opening_atom, bond_symbol)
                        if bond_symbol
                        else (opening_atom, atom, opening_symbol)
                    )
                )
                neighbours[opening_atom][slot] = atom
                neighbours[atom].append(opening_atom)
            if text[pos : pos + 1] in ("", ")"):
                return pos
            previous = atom

    require(parse_chain(0, None) == len(text) and not open_rings)
    for atom in [
        atom for atom, chiral_tag in chiral_tags.items() if chiral_tag == "@@"
    ]:
        neighbours[atom][:2] = neighbours[atom][1::-1]
    centres = {atom: neighbours[atom] for atom in chiral_tags}
    return _build_structure(raw_atoms, bond_symbols, centres, above)


@cache
def from_smiles(text: str | None) -> Structure | None:
    try:
        return _parse_smiles(re.split("[ \t\r\n]", (text or "").lstrip(" \t\r\n"))[0])
    except InvalidStructureError:
        return None


def from_line(line: str) -> Structure | None:
    return from_smiles(line.strip(" \t\r").split("\t")[0])


@cache
def from_record(text: str) -> Structure | None:
    lines = [line.removesuffix("\r") for line in text.split("\n")]
    try:
        n_atoms = int(lines[3][:3])
        n_bonds = int(lines[3][3:6])
        body = lines[4 : lines.index("M  END")]
        require(len(body) >= n_atoms + n_bonds)
        properties = {"M  CHG": {}, "M  ISO": {}}
        for line in body[n_atoms + n_bonds :]:
            numbers = list(map(int, line[9:].split()))
            properties[line[:6]].update(zip(numbers[::2], numbers[1::2]))
        raw_atoms, bond_symbols = [], {}
        for atom_no, line in enumerate(body[:n_atoms], 1):
            atom_block_charge = {"3": 1, "5": -1}.get(line[36:39].strip(), 0)
            charge = (
                properties["M  CHG"].get(atom_no, 0)
                if properties["M  CHG"]
                else atom_block_charge
            )
            raw_atoms.append(
                (
                    line[31:34].strip(),
                    charge,
                    properties["M  ISO"].get(atom_no, 0),
                    None,
                    0,
                )
            )
        for line in body[n_atoms : n_atoms + n_bonds]:
            a, b = int(line[:3]) - 1, int(line[3:6]) - 1
            require(
                0 <= a < n_atoms
                and 0 <= b < n_atoms
                and a != b
                and pair(a, b) not in bond_symbols
            )
            bond_symbols[pair(a, b)] = {1: "-", 2: "=", 3: "#"}[int(line[6:9])]
        return _build_structure(raw_atoms, bond_symbols, {}, {})
    except (InvalidStructureError, LookupError, ValueError):
        return None


def generate_random_smiles(structure: Structure, rng) -> str:
    """Return a randomized SMILES for the structure, in Kekule form with bracket atoms."""
    children = {}
    parent = {}
    ring_closures = {}
    order = []

    def visit(atom):
        order.append(atom)
        children[atom] = []
        for other in rng.sample(
            structure.neighbours[atom], len(structure.neighbours[atom])
        ):
            if other not in children:
                children[atom].append(other)
                parent[other] = atom
                visit(other)
            elif other != parent.get(atom):
                ring_closures.setdefault(pair(atom, other), len(ring_closures) + 1)

    def format_bond(a, b):
        if (a, b) in structure.above:
            return "/" if structure.above[a, b] else "\\"
        return ["", "=", "#"][structure.orders[pair(a, b)] - 1]

    def format_subtree(atom):
        symbol, charge, isotope, hydrogens = structure.atoms[atom]
        ring_partners = [
            n for n in structure.neighbours[atom] if pair(atom, n) in ring_closures
        ]
        neighbour_order = [parent[atom]] if atom in parent else []
        neighbour_order += ["H"] * hydrogens + ring_partners + children[atom]
        chiral_tag = ""
        if atom in structure.centres:
            chiral_tag = (
                "@"
                if is_even_permutation(neighbour_order, structure.centres[atom])
                else "@@"
            )
        text = (
            f"[{isotope or ''}{symbol}{chiral_tag}H{hydrogens}{['', '+', '-'][charge]}]"
        )
        text += "".join(
            f"{format_bond(atom, n)}%{ring_closures[pair(atom, n)]:02}"
            for n in ring_partners
        )
        branches = [
            format_bond(atom, child) + format_subtree(child) for child in children[atom]
        ]
        return (
            text
            + "".join(f"({branch})" for branch in branches[:-1])
            + "".join(branches[-1:])
        )

    fragments = []
    for root in rng.sample(range(len(structure.atoms)), len(structure.atoms)):
        if root not in children:
            visit(root)
            fragments.append(format_subtree(root))
    return ".".join(fragments)
