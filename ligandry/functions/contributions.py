"""logP and molar refractivity as sums of atom contributions.

Both public functions return a struct of ``logp`` and ``molmr``. If any atom cannot be typed, both
values are null, because a partial sum would be silently wrong.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from ligandry.elements import (
    AROMATIC,
    ATOMIC_NUMBER,
    DOUBLE,
    HALOGENS,
    TRIPLE,
    C,
    N,
    O,
    P,
    S,
)
from ligandry.functions.sql import constant_array, let

# Atom types with their logP and molar refractivity contributions (Wildman and Crippen 1999).
_CRIPPEN_CONTRIBUTIONS = """
C1 0.1441 2.503     C2 0 2.433          C3 -0.2035 2.753    C4 -0.2051 2.731    C5 -0.2783 5.007
C6 0.1551 3.513     C7 0.0017 3.888     C8 0.08452 2.464    C9 -0.1444 2.412    C10 -0.0516 2.488
C11 0.1193 2.582    C12 -0.0967 2.576   C13 -0.5443 4.041   C14 0 3.257         C15 0.245 3.564
C16 0.198 3.18      C17 0 3.104         C18 0.1581 3.35     C19 0.2955 4.346    C20 0.2713 3.904
C21 0.136 3.509     C22 0.4619 4.067    C23 0.5437 3.853    C24 0.1893 2.673    C25 -0.8186 3.135
C26 0.264 4.305     C27 0.2148 2.693    CS 0.08129 3.243
H1 0.123 1.057      H2 -0.2677 1.395    H3 0.2142 0.9627    H4 0.298 1.805      HS 0.1125 1.112
N1 -1.019 2.262     N2 -0.7096 2.173    N3 -1.027 2.827     N4 -0.5188 3        N5 0.08387 1.757
N6 0.1836 2.428     N7 -0.3187 1.839    N8 -0.4458 2.819    N9 0.01508 1.725    N10 -1.95 0
N11 -0.3239 2.202   N12 -1.119 0        N13 -0.3396 0.2604  N14 0.2887 3.359    NS -0.4806 2.134
O1 0.1552 1.08      O2 -0.2893 0.8238   O3 -0.0684 1.085    O4 -0.4195 1.182    O5 0.0335 3.367
O6 -0.3339 0.7774   O7 -1.189 0         O8 0.1788 3.135     O9 -0.1526 0        O10 0.1129 0.2215
O11 0.4833 0.389    O12 -1.326 0        OS -0.1188 0.6865
F 0.4202 1.108      Cl 0.6895 5.853     Br 0.8456 8.927     I 0.8857 14.02      Hal -2.996 0
P 0.8612 6.92       S1 0.6482 7.591     S2 -0.0024 7.365    S3 0.6237 6.691
Me1 -0.3808 5.754   Me2 -0.0025 0
""".split()

# Elements covered by the two metal types, and cations that share the halide ion type.
_MAIN_GROUP = "Li Na K Rb Cs Be Mg Ca Sr Ba B Al Ga In Tl Si Ge Sn Pb As Sb Bi Se Te Po"
_TRANSITION_METALS = "Sc Ti V Cr Mn Fe Co Ni Cu Zn Y Zr Nb Mo Tc Ru Rh Pd Ag Cd Hf Ta W Re Os Ir Pt Au Hg"
_ALKALI_METALS = "Li Na K Rb Cs"

_SCALE = 10**9


def contributions_from_table(atom_types: Sequence[Row]) -> Column:
    """Sum contributions from each atom's first matching ``atom_types`` row; round to 4 decimals."""
    branches = defaultdict(list)
    for index, row in enumerate(atom_types):
        conditions = [
            f"a.{field} = {row[field]}"
            for field in ("h_count", "aromatic", "unsaturated", "charge")
            if row[field] is not None
        ]
        if row.min_hetero:
            conditions.append(f"a.n_hetero >= {row.min_hetero}")
        branch = f"WHEN {' AND '.join(conditions) or 'true'} THEN {index}"
        branches[ATOMIC_NUMBER.get(row.symbol, 0)].append(branch)
    by_element = [
        f"WHEN {e} THEN CASE {' '.join(branches[e])} END" for e in sorted(branches)
    ]
    type_index = (
        f"CASE a.element {' '.join(by_element)} END" if atom_types else "int(NULL)"
    )
    logp = [row.logp_share for row in atom_types]
    molmr = [row.mr_share for row in atom_types]
    return _sum_contributions(
        f"transform(atoms, a -> {type_index})", logp, molmr, decimals=4
    )


def crippen_contributions() -> Column:
    """Sum the Wildman-Crippen contributions of all atoms and their hydrogens."""
    map_entries = ", ".join(
        f"'{name}', {index}" for index, name in enumerate(_CRIPPEN_CONTRIBUTIONS[::3])
    )
    types_per_atom = f"""concat(
        array({_heavy_atom_type()}),
        IF(a.h_count = 0, array(), array_repeat({_hydrogen_type()}, a.h_count)))"""
    type_names = f"flatten(transform(atoms, a -> {types_per_atom}))"
    type_indices = (
        f"transform({type_names}, name -> try_element_at(map({map_entries}), name))"
    )
    logp = map(float, _CRIPPEN_CONTRIBUTIONS[1::3])
    molmr = map(float, _CRIPPEN_CONTRIBUTIONS[2::3])
    return _sum_contributions(type_indices, logp, molmr, decimals=5)


def _sum_contributions(
    type_indices: str, logp_values, molmr_values, decimals: int
) -> Column:
    def build_sum(values) -> str:
        scaled = constant_array(
            round(v * _SCALE) if math.isfinite(v) else None for v in values
        )
        sum_expr = f"aggregate(types, 0L, (total, type) -> total + {scaled}[type])"
        return f"round({sum_expr} / {_SCALE}D, {decimals})"

    struct_expr = f"named_struct('logp', {build_sum(logp_values)}, 'molmr', {build_sum(molmr_values)})"
    return F.expr(let("types", type_indices, struct_expr))


def _atomic_numbers(symbols: str) -> tuple[int, ...]:
    return tuple(ATOMIC_NUMBER[symbol] for symbol in symbols.split())


def _has_bond(predicate: str, atom: str = "a") -> str:
    return f"exists({atom}.links, l -> {predicate})"


_NEIGHBOUR_IS_AROMATIC = "atoms[l.atom].aromatic"
_COMMON_HETERO = (N, O, P, S, *HALOGENS)
_FIRST_NEIGHBOUR = "atoms[a.links[0].atom]"


def _heavy_atom_type() -> str:
    halogen_cases = " ".join(
        f"WHEN {ATOMIC_NUMBER[x]} THEN '{x}'" for x in ("F", "Cl", "Br", "I")
    )
    has_polar_double = _has_bond(
        f"l.type = {DOUBLE} AND l.element IN ({N}, {O}, {P}, {S})"
    )
    return f"""CASE
        WHEN a.element = {C} THEN IF(a.aromatic, {_aromatic_carbon_type()}, {_aliphatic_carbon_type()})
        WHEN a.element = {N} THEN {_nitrogen_type()}
        WHEN a.element = {O} THEN {_oxygen_type()}
        WHEN a.element = {S} THEN CASE
            WHEN a.aromatic THEN 'S3' WHEN a.charge != 0 OR {has_polar_double} THEN 'S2' ELSE 'S1' END
        WHEN a.element = {P} THEN 'P'
        WHEN a.element IN {HALOGENS} THEN IF(a.charge = 0, CASE a.element {halogen_cases} END, 'Hal')
        WHEN a.element IN {_atomic_numbers(_ALKALI_METALS)} AND a.charge = 1 THEN 'Hal'
        WHEN a.element IN {_atomic_numbers(_MAIN_GROUP)} THEN 'Me1'
        WHEN a.element IN {_atomic_numbers(_TRANSITION_METALS)} THEN 'Me2'
        END"""


def _aliphatic_carbon_type() -> str:
    is_double = f"l.type = {DOUBLE}"
    return f"""CASE
        WHEN a.unsaturated THEN CASE
            WHEN {_has_bond(f"{is_double} AND l.element != {C} AND NOT {_NEIGHBOUR_IS_AROMATIC}")} THEN 'C5'
            WHEN {_has_bond(f"l.type = {TRIPLE}")} THEN IF(a.degree + a.h_count = 2, 'C7', 'CS')
            WHEN {_has_bond(_NEIGHBOUR_IS_AROMATIC)} THEN 'C26'
            ELSE 'C6' END
        WHEN a.degree + a.h_count != 4 THEN 'CS'
        WHEN {_has_bond(_NEIGHBOUR_IS_AROMATIC)} THEN CASE a.h_count
            WHEN 3 THEN IF(a.n_hetero = 0, 'C8', 'C9')
            WHEN 2 THEN 'C10' WHEN 1 THEN 'C11' ELSE 'C12' END
        WHEN a.n_hetero = 0 THEN IF(a.h_count >= 2, 'C1', 'C2')
        WHEN {_has_bond(f"l.element IN {_COMMON_HETERO}")} THEN IF(a.h_count >= 2, 'C3', 'C4')
        ELSE 'C27' END"""


def _aromatic_carbon_type() -> str:
    fluorine, chlorine, bromine, iodine = HALOGENS
    by_substituent = f"""CASE
        WHEN l.type = {DOUBLE} THEN IF(l.element IN ({C}, {N}, {O}), 'C25', 'CS')
        WHEN {_NEIGHBOUR_IS_AROMATIC} THEN 'C20'
        ELSE CASE l.element
            WHEN {C} THEN 'C21' WHEN {N} THEN 'C22' WHEN {O} THEN 'C23' WHEN {S} THEN 'C24'
            WHEN {fluorine} THEN 'C14' WHEN {chlorine} THEN 'C15'
            WHEN {bromine} THEN 'C16' WHEN {iodine} THEN 'C17' ELSE 'C13' END
        END"""
    return f"""IF(a.h_count > 0, 'C18', aggregate(
        a.links, 'C19', (found, l) -> IF(l.type = {AROMATIC}, found, {by_substituent})))"""


def _nitrogen_type() -> str:
    has_triple = _has_bond(f"l.type = {TRIPLE}")
    has_aromatic_neighbour = _has_bond(_NEIGHBOUR_IS_AROMATIC)
    return f"""CASE
        WHEN a.aromatic THEN CASE WHEN a.charge = 0 THEN 'N11' WHEN a.charge > 0 THEN 'N12'
            ELSE 'NS' END
        WHEN a.charge < 0 THEN 'N14'
        WHEN a.charge > 0 THEN CASE
            WHEN a.h_count > 0 THEN IF(a.h_count < 4, 'N10', 'NS')
            WHEN {has_triple} OR a.degree = 2 AND a.n_hetero = 2 THEN 'N14'
            ELSE 'N13' END
        WHEN a.degree = 0 THEN 'NS'
        WHEN a.unsaturated THEN CASE WHEN {has_triple} THEN 'N9' WHEN a.h_count = 1 THEN 'N5'
            ELSE 'N6' END
        WHEN a.h_count = 2 THEN IF({has_aromatic_neighbour}, 'N3', 'N1')
        WHEN a.h_count = 1 THEN IF({has_aromatic_neighbour}, 'N4', 'N2')
        ELSE IF({has_aromatic_neighbour}, 'N8', 'N7') END"""


def _oxygen_type() -> str:
    neighbour = _FIRST_NEIGHBOUR
    is_carbonyl = _has_bond(f"l.type = {DOUBLE} AND l.element = {O}", neighbour)
    return f"""CASE
        WHEN a.aromatic THEN 'O1'
        WHEN a.h_count > 0 THEN 'O2'
        WHEN a.degree >= 2 THEN IF({_has_bond(_NEIGHBOUR_IS_AROMATIC)}, 'O4', 'O3')
        WHEN a.degree = 0 OR NOT (a.unsaturated OR a.charge < 0) THEN 'OS'
        WHEN {neighbour}.element = {N} OR a.unsaturated AND {neighbour}.element = {O} THEN 'O5'
        WHEN {neighbour}.element = {S} THEN 'O6'
        WHEN a.charge < 0 THEN IF({neighbour}.element = {C} AND {is_carbonyl}, 'O12', 'O7')
        WHEN {neighbour}.element != {C} THEN 'OS'
        WHEN {neighbour}.aromatic THEN 'O8'
        WHEN {neighbour}.n_hetero = 3 THEN 'O11'
        WHEN {_has_bond(_NEIGHBOUR_IS_AROMATIC, neighbour)} THEN 'O10'
        ELSE 'O9' END"""


def _hydrogen_type() -> str:
    neighbour = _FIRST_NEIGHBOUR
    is_acid_or_enol = _has_bond(
        f"l.type = {DOUBLE} AND l.element IN ({C}, {N}, {O}, {S})", neighbour
    )
    return f"""CASE
        WHEN a.element = {C} THEN 'H1'
        WHEN a.element = {N} THEN 'H3'
        WHEN a.element != {O} OR a.degree = 0 THEN 'H2'
        WHEN {neighbour}.element = {N} THEN 'H3'
        WHEN {neighbour}.element IN ({O}, {S}) THEN 'H4'
        WHEN {neighbour}.element != {C} OR {neighbour}.aromatic OR NOT {neighbour}.unsaturated THEN 'H2'
        WHEN {is_acid_or_enol} THEN 'H4'
        ELSE 'HS' END"""
