"""The chemistry of a molecule as array expressions over what was read from its text.

The inputs are the columns of ``decoding.READ_PARTS``: atoms and bonds as written, the rings, and a
spanning tree. From them come hydrogens, ring membership, aromaticity, fragments and scaffolds.

Rings come in families, since a large ring can pass either side of each small ring on its way. A
family is a list of stretches, each with its alternative routes, and a ring takes one route of every
stretch. The first stretch has one route: the bonds that all members share. Rings are thus counted
and judged without being listed. An ordinary ring is a family with only that first stretch.
"""

from ligandry.elements import (
    AROMATIC,
    DOUBLE,
    VALENCE_LOOKUP,
    MILLIDALTONS,
    SINGLE,
    TRIPLE,
    C,
    AtomAction,
    N,
    O,
    S,
)
from ligandry.functions.sql import constant_array, let, let_many, array_sum

# Ring counts stop growing here, far beyond any int, so that they never reach infinity.
RING_COUNT_CAP = "1e100D"


def family_ring_count(family: str, n_routes: str = "size(stretch)") -> str:
    """The rings of a family that take one of ``n_routes`` in each ``stretch``, as a double."""
    return f"aggregate({family}, 1D, (n, stretch) -> least(n * {n_routes}, {RING_COUNT_CAP}))"


def bonds() -> str:
    """Each bond's ends, its ``type``, the ``n_rings`` that hold it, and the smallest of them."""
    routes_of_family = let_many(
        n_members=family_ring_count("family"),
        ring_size=array_sum("family", "stretch", "size(stretch[0])"),
        body="""flatten(transform(family, stretch -> transform(stretch, route -> named_struct(
            'route', route, 'n_rings', n_members / size(stretch), 'size', ring_size))))""",
    )
    return let_many(
        routes=f"flatten(transform(rings, family -> {routes_of_family}))",
        held_by="""transform(written_bonds,
            (b, k) -> filter(routes, r -> array_contains(r.route, k)))""",
        aromatic=f"IF(size(rings) > 0, {_aromatic_bonds()}, array())",
        body=f"""transform(written_bonds, (b, k) -> named_struct(
            'atom_a', b.atom_a,
            'atom_b', b.atom_b,
            'type', IF(array_contains(aromatic, k), {AROMATIC}, b.bond_order),
            'n_rings', try_cast({array_sum("held_by[k]", "r", "r.n_rings", "0D")} AS int),
            'smallest_ring', coalesce(array_min(held_by[k].size), 0)))""",
    )


def _pi_electrons() -> str:
    """What each atom gives to an aromatic ring's 4k + 2 electrons; null if it rules one out."""
    partner = (
        "written_bonds[multiple[0]].atom_a + written_bonds[multiple[0]].atom_b - i"
    )
    given = f"""CASE
        WHEN size(multiple) = 0 THEN IF(w.element != {C} AND w.charge = 0, 2, NULL)
        WHEN size(multiple) > 1 OR written_bonds[multiple[0]].bond_order = {TRIPLE} THEN NULL
        WHEN size(held_by[multiple[0]]) > 0 THEN 1
        WHEN w.element = {C} AND written_atoms[{partner}].element IN ({N}, {O}, {S}) THEN 0 END"""
    given = let(
        "multiple",
        f"filter(w.bonds, k -> written_bonds[k].bond_order > {SINGLE})",
        given,
    )
    return f"transform(written_atoms, (w, i) -> IF(w.element IN {C, N, O, S}, {given}, NULL))"


def _aromatic_bonds() -> str:
    """The bonds of every ring with 4k + 2 electrons, and of every such outline of two rings."""
    # Each atom of a cycle ends two of its bonds, so the shares of an aromatic one come to 4 mod 8.
    share = "electrons[written_bonds[k].atom_a] + electrons[written_bonds[k].atom_b]"
    totals = """aggregate(
        filter(shares, (options, j) -> j != s),
        array(shares[s][r] % 8),
        (sums, options) -> array_distinct(flatten(
            transform(sums, total -> transform(options, option -> (total + option) % 8)))))"""
    of_family = let(
        "shares",
        f"transform(family, stretch -> transform(stretch, route -> {array_sum('route', 'k', share)}))",
        f"""transform(family,
            (stretch, s) -> filter(stretch, (route, r) -> array_contains({totals}, 4)))""",
    )
    outlines = f"""transform(usable, (one, i) ->
        flatten(transform(slice(usable, 1, i), other -> {_fused_ring_envelopes("one", "other")})))"""
    cycles = f"concat(usable, flatten({outlines}))"
    return let_many(
        electrons=_pi_electrons(),
        usable=f"filter(rings, family -> forall(family[0][0], k -> {share} IS NOT NULL))",
        body=f"flatten(flatten(flatten(transform({cycles}, family -> {of_family}))))",
    )


def _fused_ring_envelopes(one: str, other: str) -> str:
    """As families, the outlines of those rings of two families that share exactly one bond."""
    touches = "arrays_overlap(flatten(stretch), common)"
    choices = f"""aggregate(
        filter(concat({one}, {other}), stretch -> {touches}),
        cast(array(array()) AS array<array<int>>),
        (found, stretch) ->
            flatten(transform(found, head -> transform(stretch, r -> concat(head, r)))))"""
    outline = "filter(taken, k -> size(array_remove(taken, k)) = size(taken) - 1)"
    families = f"""transform(
        filter({choices}, taken -> size(array_distinct(taken)) = size(taken) - 1),
        taken -> concat(
            array(array({outline})), filter(concat({one}, {other}), stretch -> NOT {touches})))"""
    shared_by_all = f"size(array_intersect({one}[0][0], {other}[0][0]))"
    return let(
        "common",
        f"array_intersect(flatten(flatten({one})), flatten(flatten({other})))",
        f"IF(size(common) > 0 AND {shared_by_all} < 2, {families}, array())",
    )


def atoms() -> str:
    """Each atom with its hydrogens, its ``links`` to its neighbours, and what they say of it."""
    n_elements, n_counts = VALENCE_LOOKUP.shape
    # An ion bonds like the element with as many electrons.
    like = f"least(greatest(w.element - w.charge, 0), {n_elements - 1})"
    valences = constant_array(VALENCE_LOOKUP.ravel().tolist(), "INT")
    filled = let(
        "bonded",
        array_sum("w.bonds", "k", "written_bonds[k].bond_order"),
        f"{valences}[{like} * {n_counts} + bonded + w.hydrogens] - bonded",
    )
    links = """zip_with(w.neighbours, w.bonds, (j, k) -> named_struct(
        'atom', j,
        'element', written_atoms[j].element,
        'bond', k,
        'type', bonds[k].type,
        'smallest_ring', bonds[k].smallest_ring))"""
    atom = f"""named_struct(
        'element', w.element,
        'charge', w.charge,
        'isotope', w.isotope,
        'h_count', IF(w.fills, {filled}, w.hydrogens),
        'degree', size(links),
        'n_hetero', size(filter(links, l -> l.element != {C})),
        'aromatic', exists(links, l -> l.type = {AROMATIC}),
        'unsaturated', exists(links, l -> l.type = {DOUBLE} OR l.type = {TRIPLE}),
        'smallest_ring', coalesce(array_min(filter(links.smallest_ring, n -> n > 0)), 0),
        'links', links)"""
    return f"transform(written_atoms, w -> {let('links', links, atom)})"


def atom_mass_millidaltons(atom: str) -> str:
    """An atom's average weight with its hydrogens. A labelled atom weighs its mass number."""
    average = f"element_at({constant_array(MILLIDALTONS, 'DOUBLE')}, {atom}.element)"
    own = f"IF({atom}.isotope > 0, {atom}.isotope * 1000D, {average})"
    return f"{atom}.h_count * {MILLIDALTONS[0]}D + {own}"


def ring_closure_bonds() -> str:
    """The bonds outside the spanning tree, each of which closes one independent cycle."""
    return "array_except(transform(written_bonds, (b, k) -> k), tree.bond)"


def bond_tree_positions(bond: str) -> str:
    """Where a bond's two atoms stand in the spanning tree."""
    ends = [f"written_atoms[written_bonds[{bond}].atom_{end}].place" for end in "ab"]
    return f"array({', '.join(ends)})"


def scaffold_atom_actions() -> str:
    """Keep rings, their linkers, and atoms double-bonded to either (Bemis and Murcko 1996).

    A bond of the tree lies in a ring, or between rings, if closing bonds end on both its sides.
    """
    is_attached = f"""exists(w.bonds, k -> written_bonds[k].bond_order = {DOUBLE}
        AND in_core[written_bonds[k].atom_a + written_bonds[k].atom_b - i])"""
    return let_many(
        ends=f"flatten(transform({ring_closure_bonds()}, k -> {bond_tree_positions('k')}))",
        n_below="transform(tree, (t, s) -> size(filter(ends, e -> e >= s AND e <= t.last)))",
        core="filter(tree, (t, s) -> n_below[s] > 0 AND n_below[s] < n_below[t.root]).bond",
        in_core="transform(written_atoms, w -> exists(w.bonds, k -> array_contains(core, k)))",
        body=f"""transform(written_atoms,
            (w, i) -> IF(in_core[i] OR {is_attached}, {AtomAction.KEPT}, {AtomAction.DROPPED}))""",
    )


def parent_atom_actions() -> str:
    """Keep the largest fragment, and neutralise the charges in it that no neighbour balances.

    The largest has the most atoms, then the greatest weight, and is then the first.
    """
    weight = array_sum(
        "slice(tree, r.root + 1, r.last - r.root + 1)", "t", "weights[t.atom]", "0D"
    )
    fragments = f"""transform(filter(tree, t -> t.parent < 0),
        r -> named_struct('size', r.root - r.last, 'weight', -{weight}, 'root', r.root))"""
    can_neutralise = """a.charge != 0 AND a.h_count >= a.charge
        AND NOT exists(a.links, l -> atoms[l.atom].charge * a.charge < 0)"""
    return let_many(
        weights=f"transform(atoms, a -> {atom_mass_millidaltons('a')})",
        largest=f"array_min({fragments}).root",
        body=f"""zip_with(atoms, written_atoms, (a, w) -> CASE
            WHEN tree[w.place].root != largest THEN {AtomAction.DROPPED}
            WHEN {can_neutralise} THEN {AtomAction.NEUTRALISED}
            ELSE {AtomAction.KEPT} END)""",
    )
