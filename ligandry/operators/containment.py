"""Substructure search using whole molecules as query patterns.

A bitmask of hashed atom and bond types prefilters most compounds in the join condition. For the
rest, pattern atoms are matched one at a time, each adjacent to an already matched atom. The search
is depth-first and stops at the first complete match, so it only stores the candidates along one path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import let, let_many, iterate_until
from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.skew import Lookup
from ligandry.session import materialize, union_all

_ATOM_TYPES_SQL = (
    "transform(atoms, a -> (a.charge * 128 + a.element) * 2 + int(a.aromatic))"
)

# One bit per atom type, and one per combination of bond type and endpoint atom types.
_PREFILTER_FEATURES_SQL = """aggregate(
    flatten(transform(atoms, (a, i) -> array_append(
        transform(a.links, l -> hash(l.type, kinds[i] + kinds[l.atom], kinds[i] ^ kinds[l.atom])),
        hash(kinds[i])))),
    0L,
    (word, trait) -> word | shiftleft(1L, trait))"""


def _with_match_features(structures: DataFrame) -> DataFrame:
    features = let(
        "kinds",
        _ATOM_TYPES_SQL,
        f"named_struct('kinds', kinds, 'traits', {_PREFILTER_FEATURES_SQL})",
    )
    return structures.selectExpr("*", f"inline(array({features}))")


def _fragment_steps_sql() -> str:
    """Build SQL for each fragment's match steps: ``kind``, ``degree`` and ``earlier`` bonds per atom.

    Steps refer to earlier steps by relative offset, so fragments can be matched in any order. To
    break symmetry, an equivalent terminal atom on the same neighbour must come after its ``twin``.
    """
    earlier_bonds = """filter(
        transform(atoms[t.atom].links,
            l -> named_struct('back', s - 1 - written_atoms[l.atom].place, 'type', l.type)),
        bond -> bond.back >= 0)"""
    is_equivalent = """t.parent >= 0 AND u.parent = t.parent AND kinds[u.atom] = kinds[t.atom]
        AND atoms[u.atom].degree = 1 AND atoms[u.atom].links.type = atoms[t.atom].links.type"""
    equivalent_offset = f"array_min(transform(slice(tree, 1, s), (u, r) -> IF({is_equivalent}, s - 1 - r, NULL)))"
    step = f"""named_struct('kind', kinds[t.atom], 'degree', atoms[t.atom].degree,
        'earlier', {earlier_bonds}, 'twin', {equivalent_offset})"""
    steps_by_fragment = """transform(filter(tree, t -> t.parent < 0),
        t -> slice(steps, t.root + 1, t.last - t.root + 1))"""
    return let("steps", f"transform(tree, (t, s) -> {step})", steps_by_fragment)


def _atom_matches_sql(step: str) -> str:
    return f"kinds[i] = {step}.kind AND size(links[i]) >= {step}.degree"


def _can_complete_match_sql(
    start_atom: str, steps: str, fragment_starts: str = "array()"
) -> str:
    """Build a predicate for whether all ``steps`` can be matched, beginning at ``start_atom``.

    Partial matches list the most recent atom first. ``fragment_starts`` gives the candidate start
    atoms of the next fragment, given the partial match ``placed``.
    """
    candidates = f"IF(size(step.earlier) > 0, links[placed[step.earlier[0].back]].atom, {fragment_starts})"
    is_feasible = f"""{_atom_matches_sql("step")} AND NOT array_contains(placed, i)
        AND (step.twin IS NULL OR i > placed[step.twin])
        AND forall(step.earlier,
            bond -> exists(links[i], l -> l.atom = placed[bond.back] AND l.type = bond.type))"""
    extended_matches = f"transform(filter({candidates}, i -> {is_feasible}), i -> concat(array(i), placed))"
    successors = let_many(
        placed="stack[0]", step=f"{steps}[size(placed)]", body=extended_matches
    )
    final_stack = iterate_until(
        "stack",
        start=f"array(array({start_atom}))",
        is_done=f"size(stack) = 0 OR size(stack[0]) = size({steps})",
        step=f"concat({successors}, slice(stack, 2, size(stack)))",
    )
    return f"size({final_stack}) > 0"


def _contains_fragment_sql() -> str:
    return f"""exists(sequence(0, size(kinds) - 1),
        i -> {_atom_matches_sql("fragments[0][0]")} AND {_can_complete_match_sql("i", "fragments[0]")})"""


def _fragments_by_selectivity_sql() -> str:
    """Build SQL pairing each fragment with the start atoms it matches in isolation, fewest first.

    A fragment with many start atoms rarely conflicts with the others. Matching such fragments last
    keeps a failing search from enumerating all their combinations.
    """
    start_atoms = f"""filter(sequence(0, size(kinds) - 1),
        i -> {_atom_matches_sql("own[0]")} AND {_can_complete_match_sql("i", "own")})"""
    return f"""sort_array(zip_with(fragments, transform(fragments, own -> {start_atoms}),
        (own, starts) -> named_struct('room', size(starts), 'steps', own, 'starts', starts)))"""


def _contains_all_fragments_sql() -> str:
    """Build a predicate for whether all fragments in ``by_room`` match without overlapping.

    Identical fragments are interchangeable, so each must start after the previous one.
    """
    fragment = "by_room[fragment_no[size(placed)]]"
    same_as_previous = (
        f"{fragment}.steps = by_room[fragment_no[size(placed)] - 1].steps"
    )
    fragment_starts = f"""filter({fragment}.starts,
        i -> NOT ({same_as_previous} AND i < placed[size({fragment}.steps) - 1]))"""
    return f"exists(by_room[0].starts, i -> {_can_complete_match_sql('i', 'steps', fragment_starts)})"


def build_query_patterns(queries: DataFrame) -> DataFrame:
    """Return a 'molecule' pattern for each valid query, plus a 'scaffold' pattern if it has a ring."""
    unpivot_expr = (
        "stack(2, 'molecule', smiles, 'scaffold', scaffold) AS (pattern_kind, pattern)"
    )
    decoded = decode_valid_structures(queries, "smiles", "scaffold")
    return decoded.selectExpr("query_id", unpivot_expr).where("pattern != ''")


def join_on_substructure(entries: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each valid entry to every row of ``patterns`` whose SMILES ``pattern`` it contains.

    Atoms must match on element, charge and aromaticity, and pattern bonds on type. Additional
    bonds, hydrogens, isotopes and stereo are ignored. ``extra_atoms`` counts the unmatched atoms.
    """
    queries = decode_valid_structures(
        patterns, "atoms", "written_atoms", "tree", text="pattern"
    )
    query_columns = [
        "traits AS needed",
        "size(kinds) AS n_atoms",
        f"{_fragment_steps_sql()} AS fragments",
    ]
    queries = _with_match_features(queries).selectExpr(
        *patterns.columns, *query_columns
    )
    compounds = _with_match_features(decode_valid_structures(entries, "atoms"))
    compounds = compounds.selectExpr(
        *entries.columns, "kinds", "traits", "atoms.links AS links"
    )
    blocks = Lookup.store(queries).broadcast_blocks()
    compounds = materialize(compounds) if len(blocks) > 1 else compounds
    prefilter = F.expr("needed & ~traits = 0 AND n_atoms <= size(kinds)")
    # Wrap these expressions in generators so they are evaluated once, not at every search step.
    sorted_fragments = f"explode(array(IF(size(fragments) > 1, {_fragments_by_selectivity_sql()}, NULL))) AS by_room"
    fragment_indices = "flatten(transform(by_room, (fragment, n) -> array_repeat(n, size(fragment.steps))))"
    flattened_steps = f"inline(array(struct(flatten(by_room.steps) AS steps, {fragment_indices} AS fragment_no)))"
    return (
        union_all([compounds.join(block, prefilter) for block in blocks])
        .selectExpr("*", sorted_fragments)
        .selectExpr("*", flattened_steps)
        .where(
            f"IF(by_room IS NULL, {_contains_fragment_sql()}, {_contains_all_fragments_sql()})"
        )
        .selectExpr(
            *patterns.columns, *entries.columns, "size(kinds) - n_atoms AS extra_atoms"
        )
    )
