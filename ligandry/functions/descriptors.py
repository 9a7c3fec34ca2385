"""Molecular descriptors as column expressions over the decoded ``atoms``, ``bonds`` and ``rings``.

Sums use integers or sorted terms, so every representation of a structure gives exactly the same
value and floating-point rounding never moves a compound across a rule's threshold.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ligandry.elements import (
    AROMATIC,
    DOUBLE,
    HALOGENS,
    SINGLE,
    TRIPLE,
    C,
    N,
    O,
    P,
    S,
)
from ligandry.functions.molecules import (
    RING_COUNT_CAP,
    atom_mass_millidaltons,
    family_ring_count,
)
from ligandry.functions.sql import let, array_sum

DESCRIPTORS = (
    "molwt",
    "logp",
    "numhdonors",
    "numhacceptors",
    "tpsa",
    "numrotatablebonds",
    "numaromaticrings",
    "numaliphaticrings",
    "numheteroatoms",
    "fractioncsp3",
    "heavyatomcount",
    "ringcount",
    "molmr",
    "balabanj",
    "bertzct",
)

# Polar surface area contributions (Ertl, Rohde and Selzer 2000). Each key encodes the element,
# charge and hydrogen count, then one letter per bond: single, double, triple or aromatic.
_TPSA_CONTRIBUTIONS = """
    Nt=23.79 NHd=23.85 NH2s=26.02 Nsd=12.36 NHss=12.03 Nsss=3.24
    Naa=12.89 NHaa=15.79 Naaa=4.41 Nsaa=4.93
    N+H2d=25.59 N+H3s=27.64 N+st=4.36 N+Hsd=13.97 N+H2ss=16.61 N+Haa=14.14
    N+ssd=3.01 N+Hsss=4.44 N+aaa=4.10 N+saa=3.88 N+ssss=0
    Od=17.07 OHs=20.23 O-s=23.06 Oss=9.23 Oaa=13.14
"""
_TPSA_THREE_MEMBERED_RING_CONTRIBUTIONS = "NHss=21.94 Nsss=3.01 Oss=12.53"

_AROMATIC_PATH_COUNT = (
    f"size(filter(stretch, route -> forall(route, k -> bonds[k].type = {AROMATIC})))"
)


def count_where(array: str, predicate: str) -> Column:
    """Count the elements of ``array`` that satisfy the SQL lambda ``predicate``."""
    return F.expr(f"array_size(filter({array}, {predicate}))")


def heavy_atom_count() -> Column:
    return F.array_size("atoms")


def heteroatom_count() -> Column:
    return F.array_size(F.array_remove("atoms.element", C))


def hydrogen_count() -> Column:
    return F.expr("aggregate(atoms, 0, (total, a) -> total + a.h_count)")


def net_charge() -> Column:
    return F.expr("aggregate(atoms, 0, (total, a) -> total + a.charge)")


def _ring_count(count_expr: str) -> Column:
    """Sum ``count_expr`` over the ring families. Return null if the total overflows an int."""
    return F.expr(array_sum("rings", "family", count_expr, "0D")).try_cast("int")


def ring_count() -> Column:
    return _ring_count(family_ring_count("family"))


def aromatic_ring_count() -> Column:
    return _ring_count(family_ring_count("family", _AROMATIC_PATH_COUNT))


def aliphatic_ring_count() -> Column:
    """Count aliphatic rings segment by segment, as subtracting two huge counts could lose precision."""
    updated_counts = f"""named_struct(
        'aromatic', least(n.aromatic * n_aromatic, {RING_COUNT_CAP}),
        'other', n.other * size(stretch) + n.aromatic * (size(stretch) - n_aromatic))"""
    return _ring_count(
        f"""aggregate(family, named_struct('aromatic', 1D, 'other', 0D),
            (n, stretch) -> {let("n_aromatic", _AROMATIC_PATH_COUNT, updated_counts)}).other"""
    )


def molecular_weight() -> Column:
    """Sum average atomic weights, including hydrogens. Isotope-labelled atoms use their mass number."""
    return F.expr(array_sum("atoms", "a", atom_mass_millidaltons("a"), "0D")) / 1000


def fraction_sp3() -> Column:
    """Return the fraction of carbons with four neighbours, counting hydrogens; 0 without carbon."""
    n_sp3 = count_where("atoms", f"a -> a.element = {C} AND a.degree + a.h_count = 4")
    return n_sp3 / F.greatest(heavy_atom_count() - heteroatom_count(), F.lit(1))


def donor_count() -> Column:
    """Count hydrogen bond donors."""
    return count_where(
        "atoms",
        f"""a -> IF(
            a.element = {N},
            a.h_count > 0 AND (a.charge = 0 OR a.charge = 1 AND NOT a.aromatic),
            a.element IN ({O}, {S}) AND a.charge = 0 AND a.h_count = 1)""",
    )


def acceptor_count() -> Column:
    """Count hydrogen bond acceptors, excluding acid OH, amide N and pyrrole NH."""
    is_polar_double = f"far.type = {DOUBLE} AND far.element IN ({N}, {O}, {P}, {S})"
    return count_where(
        "atoms",
        f"""a -> a.element != {C} AND a.element IN ({N}, {O}, {S}) AND CASE
            WHEN a.aromatic THEN a.charge = 0 AND a.h_count = 0
            WHEN a.element = {N} THEN a.charge = 0 AND NOT exists(a.links, l -> l.type = {SINGLE}
                AND exists(atoms[l.atom].links, far -> {is_polar_double} AND far.smallest_ring = 0))
            WHEN a.charge != 0 THEN a.charge < 0
            WHEN a.h_count = 0 THEN aggregate(a.links, 0, (orders, l) -> orders + l.type) = 2
            ELSE a.h_count = 1 AND a.degree = 1 AND forall(a.links, l -> l.type = {SINGLE}
                AND NOT exists(atoms[l.atom].links, far -> {is_polar_double}))
            END""",
    )


def polar_surface_area() -> Column:
    """Sum the TPSA contributions of N and O. Atoms not in the table are estimated from their bonds."""
    atom_key = f"""concat(
        IF(a.element = {N}, 'N', 'O'),
        CASE a.charge WHEN 0 THEN '' WHEN 1 THEN '+' WHEN -1 THEN '-' ELSE '?' END,
        CASE a.h_count WHEN 0 THEN '' WHEN 1 THEN 'H' ELSE concat('H', a.h_count) END,
        array_join(transform(sort_array(a.links.type), type -> substr('sdta', type, 1)), ''))"""

    def lookup(table: str) -> str:
        entries = [entry.split("=") for entry in table.split()]
        scaled_entries = ", ".join(
            f"'{key}', {round(float(area) * 100)}" for key, area in entries
        )
        return f"try_element_at(map({scaled_entries}), {atom_key})"

    area = f"""coalesce(
        IF(a.smallest_ring = 3, {lookup(_TPSA_THREE_MEMBERED_RING_CONTRIBUTIONS)}, NULL),
        {lookup(_TPSA_CONTRIBUTIONS)},
        greatest(0, 150 * a.h_count
            + IF(a.element = {N}, 3050 - 820 * a.degree, 2850 - 860 * a.degree)))"""
    polar_atoms = f"filter(atoms, a -> a.element = {N} OR a.element = {O})"
    return F.expr(f"aggregate({polar_atoms}, 0D, (total, a) -> total + {area}) / 100")


def rotatable_bond_count() -> Column:
    """Count acyclic single bonds whose rotation changes the conformation, excluding amide-like bonds."""

    def is_acyl(atom: str) -> str:
        return f"""{atom}.unsaturated AND {atom}.element = {C} AND {atom}.degree = 3
            AND NOT {atom}.aromatic AND exists({atom}.links,
                far -> far.type = {DOUBLE} AND far.element IN ({N}, {O}, {S}))"""

    substituents = [f"l.element = {halogen}" for halogen in HALOGENS[:3]]
    substituents.append(f"l.element = {C} AND atoms[l.atom].h_count = 3")
    is_symmetric = " OR ".join(
        f"size(filter(a.links, l -> {group})) >= 3" for group in substituents
    )
    is_rotatable = f"""a.degree > 1 AND NOT (a.unsaturated AND exists(a.links, l -> l.type = {TRIPLE}))
        AND NOT (a.degree = 4 AND a.element = {C} AND ({is_symmetric}))"""
    is_acyclic_single = f"l.type = {SINGLE} AND l.smallest_ring = 0"
    is_amide_like = f"""IF(
        a.element IN ({N}, {O}, {S}),
        exists(a.links, l -> {is_acyclic_single} AND {is_acyl("atoms[l.atom]")}),
        {is_acyl("a")} AND exists(a.links, l -> {is_acyclic_single} AND l.element IN ({N}, {O}, {S})))"""
    endpoints = "array(atoms[b.atom_a], atoms[b.atom_b])"
    return count_where(
        "bonds",
        f"""b -> b.n_rings = 0 AND b.type = {SINGLE}
            AND forall({endpoints}, a -> {is_rotatable}) AND NOT forall({endpoints}, a -> {is_amide_like})""",
    )


def balaban_index() -> Column:
    """Compute Balaban's J (1982) from each atom's distance sum (in sixths) within its fragment."""
    sum_a, sum_b = (
        f"double(distance_totals[tree_places[b.atom_{end}]])" for end in "ab"
    )
    products = f"sort_array(transform(bonds, b -> {sum_a} * {sum_b}))"
    total = array_sum(products, "product", "6 / sqrt(product)", "0D")
    n_cycles = "array_size(bonds) - array_size(array_remove(tree.parent, -1))"
    return F.expr(f"array_size(bonds) * {total} / ({n_cycles} + 1)")


def bertz_index() -> Column:
    """Compute Bertz's complexity index (1981): connection diversity plus element diversity."""

    def x_log_x(x: str) -> str:
        return f"coalesce({x} * log2({x}), 0D)"

    def entropy_terms(counts: str) -> str:
        return f"aggregate(sort_array({counts}), 0D, (total, n) -> total + n * log2(n))"

    total_term = f"aggregate(connections, 0D, (total, n) -> total + n, total -> {x_log_x('total')})"
    count_lambda = "e -> size(elements) - size(array_remove(elements, e))"
    element_counts = let(
        "elements",
        "atoms.element",
        f"transform(array_distinct(elements), {count_lambda})",
    )
    connection_term = (
        f"2 * {total_term} - {entropy_terms('array_remove(connections, 1D)')}"
    )
    return F.expr(
        f"{connection_term} + {x_log_x('size(atoms)')} - {entropy_terms(element_counts)}"
    )
