"""Shortest-path distances within a molecule, and the symmetry classes derived from them.

A bond has length 1 / order. Lengths are stored in sixths so that all sums are exact. Atoms are
identified by their positions in the spanning tree.

Small molecules are parsed with ``distance_profiles``, computed from an all-pairs distance matrix.
Large molecules have no such matrix. A non-ring bond is a bridge: every path between its two sides
crosses it. All-pairs distances are therefore computed only within each ring system, then propagated
across the bridges. The remaining work is linear in the number of atoms.
"""

from collections.abc import Callable
from itertools import combinations

from ligandry.elements import BOND_LENGTH_SIXTHS, MAX_NEAREST_ATOMS
from ligandry.functions.sql import let, let_many, array_sum, iterate_until

_IS_SMALL_MOLECULE = f"size(tree) <= {MAX_NEAREST_ATOMS}"

# Indexed by bond type: the length in sixths, and twice the bond order.
_BOND_LENGTHS_SQL = f"array({', '.join(f'{length}L' for length in BOND_LENGTH_SIXTHS)})"
_DOUBLED_BOND_ORDERS = (0, 2, 4, 6, 3)
_DOUBLED_BOND_ORDERS_SQL = f"array{_DOUBLED_BOND_ORDERS}"
# Indexed by two bond types: the product of their orders, in eighths.
_BOND_ORDER_PRODUCTS_SQL = f"array({', '.join(f'array{tuple(2 * x * y for y in _DOUBLED_BOND_ORDERS)}' for x in _DOUBLED_BOND_ORDERS)})"

# Properties of the bond between tree node t and its parent.
_PARENT_BOND_IN_RING = "t.parent >= 0 AND bonds[t.bond].smallest_ring > 0"
_PARENT_BOND_LENGTH = f"IF(t.parent < 0, 0L, {_BOND_LENGTHS_SQL}[bonds[t.bond].type])"

# A move packs a path to one atom into a long. The high 32 bits hold the distance, and the low 32 bits
# the final bridge: 2s descends to position s, 2s + 1 ascends from it, and 0 means no bridge.
_LOW_32_MASK = f"{2**32 - 1}L"
_HIGH_32_MASK = f"{-(2**32)}L"


def _low_32_bits(packed: str) -> str:
    return f"int({packed} & {_LOW_32_MASK})"


def _ancestor_sums(parent: str, value: str) -> str:
    """For each node ``t`` at position ``s``, sum ``value`` over the node and its ancestors.

    Uses pointer jumping: each pass doubles the number of nodes that a sum covers.
    """
    initial_sums = (
        f"transform(tree, (t, s) -> named_struct('up', {parent}, 'sum', {value}))"
    )
    extended_sum = "named_struct('up', sums[e.up].up, 'sum', e.sum + sums[e.up].sum)"
    next_sums = f"transform(sums, e -> IF(e.up < 0, e, {extended_sum}))"
    return f"""aggregate(sequence(0, int(log2(size(tree)))), {initial_sums},
        (sums, pass) -> IF(array_max(sums.up) < 0, sums, {next_sums})).sum"""


def _ring_systems() -> str:
    """Return the sorted tree positions of each ring system. A non-ring atom is its own system."""
    is_system_root = f"shiftright(by_top[i], 32) = by_top[i] & {_LOW_32_MASK}"
    return let_many(
        by_top="sort_array(transform(below_top, (packed, s) -> shiftleft(packed, 32) + s))",
        starts=f"filter(sequence(0, size(tree)), i -> i = size(tree) OR {is_system_root})",
        body=f"""transform(slice(starts, 2, size(starts)), (stop, n) ->
            transform(slice(by_top, starts[n] + 1, stop - starts[n]), p -> {_low_32_bits("p")}))""",
    )


def _tree_distances(member: str) -> str:
    """Return the spanning-tree distances from one of a ring system's ``members`` to all of them."""
    is_ancestor = (
        f"members[greatest({member}, j)] <= tree[members[least({member}, j)]].last"
    )
    common_ancestor_depth = (
        f"array_min(slice(ring.stems, least({member}, j) + 2, abs({member} - j)))"
    )
    depth = f"ring.depths[{member}]"
    return f"""transform(ring.depths,
        (d, j) -> IF(ring.stems IS NULL OR {is_ancestor}, abs(d - {depth}), d + {depth} - 2 * {common_ancestor_depth}))"""


def _simple_ring_length() -> str:
    """Return the cycle length if the ring system is a single simple ring, otherwise null."""
    last_member = "element_at(members, -1)"
    closure_bond = f"filter(atoms[tree[{last_member}].atom].links, l -> tree_places[l.atom] = members[0])[0]"
    return f"""IF(forall(members, s -> atoms[tree[s].atom].degree = size(bridges[s]) + 2),
        shiftright(below_top[{last_member}], 32) + {_BOND_LENGTHS_SQL}[{closure_bond}.type], NULL)"""


def _relax_distances(row: str, via_distance: str, via_row: str) -> str:
    """Relax a row of distances through an intermediate atom whose distance row is ``via_row``."""
    return let(
        "lead",
        via_distance,
        f"zip_with({row}, {via_row}, (d, e) -> least(d, lead + e))",
    )


def _ring_closure_distances() -> str:
    """Return the ``member`` and shortest-distance ``row`` of each ring-closure endpoint in a system.

    Any path shorter than the tree path passes through one of these endpoints.
    """
    closure_bonds = f"""flatten(transform(members, (s, i) -> transform(
        filter(atoms[tree[s].atom].links, l -> tree_places[l.atom] < tree[s].parent),
        l -> named_struct(
            'ends', array(i, int(array_position(members, tree_places[l.atom])) - 1),
            'length', {_BOND_LENGTHS_SQL}[l.type]))))"""
    dist_a = "p.row[c.ends[0]]"
    dist_b = "p.row[c.ends[1]]"
    relaxed_row = _relax_distances(
        "p.row",
        f"least({dist_a}, {dist_b}) + c.length",
        f"known[2 * n + int({dist_a} < {dist_b})].row",
    )
    updated_rows = f"""transform(known, p -> IF(abs({dist_a} - {dist_b}) > c.length,
        named_struct('member', p.member, 'row', {relaxed_row}), p))"""
    tree_rows = f"""transform(flatten(closing.ends),
        member -> named_struct('member', member, 'row', {_tree_distances("member")}))"""
    return let(
        "closing",
        closure_bonds,
        f"""aggregate(sequence(0, size(closing) - 1), {tree_rows},
            (known, n) -> {let("c", "closing[n]", updated_rows)})""",
    )


def _ring_system_distances() -> str:
    """Return each member's shortest ``moves`` and ``load`` (the system's share of its distance sum).

    Each distance row is reduced immediately, so the all-pairs matrix is never materialised.
    """
    child = f"shiftright({_low_32_bits('move')}, 1)"
    n_across_bridge = (
        f"IF(move & 1 = 0, sizes[{child}], sizes[tree[s].root] - sizes[s])"
    )
    is_unbranched = "forall(members, s -> tree[s].last >= element_at(members, -1))"
    parent_depths = "transform(members, s -> shiftright(below_top[s], 32) - lengths[s])"
    ring = f"""named_struct(
        'depths', transform(members, s -> shiftright(below_top[s], 32)),
        'stems', IF(girth IS NOT NULL OR {is_unbranched}, NULL, {parent_depths}),
        'n_attached', transform(members, s -> {array_sum("bridges[s]", "move", n_across_bridge, "1L")}),
        'owners', flatten(transform(members, (s, i) -> array_repeat(i, size(bridges[s]) + 1))),
        'endings', flatten(transform(members, s -> concat(array(0L), bridges[s]))))"""
    simple_ring_row = (
        "transform(ring.depths, d -> least(abs(d - own), girth - abs(d - own)))"
    )
    relaxed_row = f"""aggregate(portals, {_tree_distances("i")}, (best, p) ->
        IF(best[p.member] > p.row[i], {_relax_distances("best", "p.row[i]", "p.row")}, best))"""
    row = f"IF(girth IS NULL, {relaxed_row}, {let('own', 'ring.depths[i]', simple_ring_row)})"
    weighted_sum = array_sum(
        "zip_with(apart, ring.n_attached, (d, n) -> d * n)", "part", "part", "0L"
    )
    moves = "zip_with(ring.owners, ring.endings, (j, ending) -> shiftleft(apart[j], 32) + ending)"
    shortest_moves = f"slice(sort_array({moves}), 2, {MAX_NEAREST_ATOMS})"
    reduced = let(
        "apart",
        row,
        f"named_struct('place', s, 'load', {weighted_sum}, 'moves', {shortest_moves})",
    )
    return let_many(
        girth=_simple_ring_length(),
        ring=ring,
        portals=f"IF(girth IS NULL, {_ring_closure_distances()}, NULL)",
        body=f"transform(members, (s, i) -> {reduced})",
    )


def local_distances() -> str:
    """Return each tree position's ``load`` and its ``moves`` to atoms in or next to its ring system.

    Small molecules do not need these and get an empty array.
    """
    bridge_id = "IF(l.bond = t.bond, 2 * s + 1, 2 * tree_places[l.atom])"
    bridges = f"""transform(tree, (t, s) -> transform(
        filter(atoms[t.atom].links, l -> l.smallest_ring = 0),
        l -> shiftleft({_BOND_LENGTHS_SQL}[l.type], 32) + {bridge_id}))"""
    # Pack the depth from the ring system's root (high 32 bits) with that root's position (low 32).
    depth_and_root = _ancestor_sums(
        f"IF({_PARENT_BOND_IN_RING}, t.parent, -1)",
        f"IF({_PARENT_BOND_IN_RING}, shiftleft(lengths[s], 32), s)",
    )
    singleton = "array(named_struct('place', members[0], 'load', 0L, 'moves', bridges[members[0]]))"
    system_distances = let_many(
        lengths=f"transform(tree, t -> {_PARENT_BOND_LENGTH})",
        sizes="transform(tree, (t, s) -> t.last - s + 1)",
        bridges=bridges,
        below_top=depth_and_root,
        body=f"""sort_array(flatten(transform({_ring_systems()},
            members -> IF(size(members) = 1, {singleton}, {_ring_system_distances()}))))""",
    )
    return f"IF({_IS_SMALL_MOLECULE}, array(), {system_distances})"


def distance_sums() -> str:
    """Return each tree position's sum of distances within its fragment, using tree rerooting.

    Crossing a bridge subtracts its length from the distance to every atom on the far side and adds
    it for all other atoms. A step within a ring system changes only that system's ``load``.
    """
    subtree_size = "(t.last - s + 1)"
    fragment_size = "(tree[t.root].last - t.root + 1)"
    contributions = f"""transform(tree, (t, s) ->
        IF({_PARENT_BOND_IN_RING}, 0L, {_PARENT_BOND_LENGTH} * {subtree_size} + surroundings[s].load))"""
    delta = f"""CASE
        WHEN t.parent < 0 THEN {array_sum(f"slice(shares, s + 1, {subtree_size})", "part", "part", "0L")}
        WHEN {_PARENT_BOND_IN_RING} THEN surroundings[s].load - surroundings[t.parent].load
        ELSE {_PARENT_BOND_LENGTH} * ({fragment_size} - 2 * {subtree_size}) END"""
    rerooted_sums = let("shares", contributions, _ancestor_sums("t.parent", delta))
    return f"IF({_IS_SMALL_MOLECULE}, cast(distance_profiles.total AS array<bigint>), {rerooted_sums})"


def _nearest_distances() -> str:
    """Return the sorted distances from position ``s`` to its nearest atoms, in the high 32 bits.

    A breadth-first search expands by one ring system or chain atom per step. It never recrosses a
    bridge, so no atom is visited twice. Once it has enough atoms, it prunes moves that cannot reach
    a closer one.
    """
    n_nearest = MAX_NEAREST_ATOMS - 1
    bound = f"sort_array(search.found)[{n_nearest - 1}] & {_HIGH_32_MASK}"
    pruned_frontier = f"""IF(size(search.found) < {n_nearest},
        search.front, {let("bound", bound, "filter(search.front, move -> move < bound)")})"""
    next_frontier = f"""flatten(transform({pruned_frontier},
        move -> transform(onward[{_low_32_bits("move")}], next -> (move & {_HIGH_32_MASK}) + next)))"""
    final_state = iterate_until(
        "search",
        start="named_struct('found', cast(array() AS array<bigint>), 'front', moves[s])",
        is_done="size(search.front) = 0",
        step=f"named_struct('found', concat(search.found, search.front), 'front', {next_frontier})",
    )
    return f"transform(slice(sort_array({final_state}.found), 1, {n_nearest}), move -> move & {_HIGH_32_MASK})"


def atom_classes() -> str:
    """Return a symmetry class id per atom, equal for atoms with the same nearest distances.

    The sum of two ids identifies the pair. Large molecules use hashes as ids. Small molecules avoid
    hashing by packing the representative atom's position (``twin``) below its square.
    """

    def moves_after_bridge(destination: str, reverse_bridge_id: str) -> str:
        return f"array_remove(moves[{destination}], shiftleft({_PARENT_BOND_LENGTH}, 32) + {reverse_bridge_id})"

    moves_by_direction = f"array({moves_after_bridge('s', '2 * s + 1')}, {moves_after_bridge('t.parent', '2 * s')})"
    next_moves = f"transform(tree, (t, s) -> IF(t.parent < 0, array(array(), array()), {moves_by_direction}))"
    distance_hashes = let_many(
        moves="surroundings.moves",
        onward=f"flatten({next_moves})",
        body=f"transform(moves, (own, s) -> xxhash64({_nearest_distances()}))",
    )
    exact_id = f"bigint(twins[s] * (twins[s] * {2 * MAX_NEAREST_ATOMS} + 1))"
    exact_classes = let(
        "twins", "distance_profiles.twin", f"transform(tree_places, s -> {exact_id})"
    )
    hashed_classes = let(
        "hashes",
        distance_hashes,
        "transform(tree_places, s -> shiftright(hashes[s], 1))",
    )
    return f"IF({_IS_SMALL_MOLECULE}, {exact_classes}, {hashed_classes})"


def _packed_connections(combine_classes: Callable[[str, str], str]) -> str:
    """Pack each adjacent bond pair and multiple bond as its class above an 8-bit count in eighths.

    ``combine_classes`` builds one id from the central atom's class and the sum of the two end classes.
    """

    def pack_entry(
        centre_class: str, atom_a: str, atom_b: str, count_eighths: str
    ) -> str:
        end_class_sum = f"atom_classes[{atom_a}] + atom_classes[{atom_b}]"
        return f"shiftleft({combine_classes(centre_class, end_class_sum)}, 8) | {count_eighths}"

    def pack_bond_pair(x: str, y: str) -> str:
        product = f"{_BOND_ORDER_PRODUCTS_SQL}[{x}.type][{y}.type]"
        return pack_entry("atom_classes[i]", f"{x}.atom", f"{y}.atom", product)

    def unroll_pairs(degree: int) -> str:
        pairs = combinations([f"a.links[{n}]" for n in range(degree)], 2)
        return f"WHEN {degree} THEN array({', '.join(pack_bond_pair(*pair) for pair in pairs)})"

    # For typical low-degree atoms, unrolling the pairs is much faster than looping over them.
    pair_loop = f"transform(slice(a.links, 1, j), y -> {pack_bond_pair('x', 'y')})"
    atom_entries = f"""CASE a.degree {unroll_pairs(2)} {unroll_pairs(3)} {unroll_pairs(1)}
        ELSE flatten(transform(a.links, (x, j) -> {pair_loop})) END"""
    multiple_bond_entry = pack_entry(
        "-1L",
        "b.atom_a",
        "b.atom_b",
        f"{_DOUBLED_BOND_ORDERS_SQL}[b.type] * ({_DOUBLED_BOND_ORDERS_SQL}[b.type] - 2)",
    )
    multiple_bond_entries = (
        f"transform(filter(bonds, b -> b.type > 1), b -> {multiple_bond_entry})"
    )
    return f"concat(flatten(transform(atoms, (a, i) -> {atom_entries})), {multiple_bond_entries})"


def connection_class_sizes() -> str:
    """Return the size of each class of equivalent bond pairs or multiple bonds, given ``atom_classes``.

    Two adjacent bonds count as the product of their orders, and a bond of order o as o(o - 1) / 2.
    Sorting groups the entries by class. Most classes have one member and skip the summation.
    """
    exact_entries = _packed_connections(
        lambda centre, end_sum: f"shiftleft({centre}, 32) | ({end_sum})"
    )
    hashed_entries = _packed_connections(
        lambda centre, end_sum: f"xxhash64({centre}, {end_sum})"
    )
    is_class_end = (
        "stop = size(entries) OR shiftright(entries[stop - 1] ^ entries[stop], 8) != 0"
    )
    class_start = "coalesce(get(ends, n - 1), 0)"
    count_sum = array_sum(
        f"sequence({class_start}, stop - 1)", "k", "(entries[k] & 255)", "0L"
    )
    class_size = f"IF(stop - {class_start} = 1, entries[stop - 1] & 255, {count_sum})"
    return let_many(
        entries=f"sort_array(IF({_IS_SMALL_MOLECULE}, {exact_entries}, {hashed_entries}))",
        ends=f"filter(transform(entries, (e, n) -> n + 1), stop -> {is_class_end})",
        body=f"transform(ends, (stop, n) -> {class_size} * 0.125D)",
    )
