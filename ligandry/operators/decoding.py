"""Decode structure text into columns: validation errors, canonical keys, and atom and bond arrays.

An Arrow UDF parses the text and perceives rings, and column expressions derive the chemistry from
its output. There is no shuffle. Only the requested parts and their dependencies are computed, once.
"""

from collections.abc import Container, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.elements import BOND_TYPES, SYMBOLS, AtomAction
from ligandry.functions import distances, molecules, structure_text
from ligandry.molecule import batches
from ligandry.session import distribute_package

# Schemas of the parser's outputs. Elements are atomic numbers. Atom and bond indices are 0-based.
READ_PARTS = {
    "smiles": "string",  # canonical
    "flat_smiles": "string",  # canonical, without stereo
    # `fills`: the atom has implicit hydrogens besides its explicit ones. `place`: its index in `tree`.
    "written_atoms": """array<struct<element int, charge int, isotope int, hydrogens int,
        fills boolean, place int, neighbours array<int>, bonds array<int>>>""",
    "written_bonds": "array<struct<atom_a int, atom_b int, bond_order int>>",
    "rings": "array<array<array<array<int>>>>",  # nested as ring family > segment > path > bond
    # A spanning tree in depth-first order. Parent, root and last descendant are indices into it.
    "tree": "array<struct<atom int, parent int, bond int, last int, root int>>",
    "tree_places": "array<int>",  # per atom
    # Per tree position (small molecules): its distance sum and the first position with equal distances.
    "distance_profiles": "array<struct<total int, twin int>>",
}

_WRITTEN_PARTS = ("written_atoms", "written_bonds")

# Parts derived in Spark, as (expression, dependencies). An isotope or smallest ring of 0 means none.
_DERIVED_PARTS = {
    "bonds": (molecules.bonds(), (*_WRITTEN_PARTS, "rings")),
    "atoms": (molecules.atoms(), (*_WRITTEN_PARTS, "bonds")),
    "n_fragments": ("array_size(filter(tree, t -> t.parent < 0))", ("tree",)),
    "surroundings": (
        distances.local_distances(),
        ("tree_places", "atoms", "bonds", "tree"),
    ),
    "distance_totals": (
        distances.distance_sums(),
        ("surroundings", "distance_profiles"),
    ),
    "atom_classes": (distances.atom_classes(), ("distance_totals",)),
    "connections": (distances.connection_class_sizes(), ("atom_classes",)),
    "parent_fates": (
        molecules.parent_atom_actions(),
        ("written_atoms", "atoms", "tree"),
    ),
    "scaffold": (
        molecules.scaffold_atom_actions(),
        (*_WRITTEN_PARTS, "tree"),
    ),  # converted to SMILES later
    "scaffold_atoms": (
        f"array_size(array_remove(scaffold, {AtomAction.DROPPED}))",
        ("scaffold",),
    ),
}

PARTS = (*READ_PARTS, *_DERIVED_PARTS)

# These parts make the parser perceive hydrogen counts and bond types, so Spark need not derive them.
_PERCEPTION_TRIGGER_PARTS = {"smiles", "flat_smiles", "distance_profiles"}
_PERCEIVED_PARTS = {
    "bonds": "array<struct<atom_a int, atom_b int, type int, n_rings int, smallest_ring int>>",
    "atoms": """array<struct<element int, charge int, isotope int, h_count int, degree int,
        n_hetero int, aromatic boolean, unsaturated boolean, smallest_ring int,
        links array<struct<atom int, element int, bond int, type int, smallest_ring int>>>>""",
}

# SMILES columns written by this library. Only these may contain ring labels above 99.
_CANONICAL_SMILES_COLUMNS = {
    "smiles",
    "flat_smiles",
    "scaffold",
    "parent_smiles",
    "product_smiles",
    "pattern",
}


def decode_smiles(
    rows: DataFrame, *parts: str, text: str = "input_smiles", settled: bool = False
) -> DataFrame:
    """Add ``error`` and the requested ``PARTS``. Invalid SMILES get an error message and null parts.

    If ``settled`` is true, ``atoms`` and ``bonds`` come from the parser even when no other part
    requires it. The results are the same either way.
    """
    smiles_expr = structure_text.extract_smiles(
        text, long_labels=text in _CANONICAL_SMILES_COLUMNS
    )
    return _decode(rows, parts, smiles_expr, text, "decoded.error", settled)


def decode_lines(rows: DataFrame, *parts: str, text: str = "line_text") -> DataFrame:
    """Like ``decode_smiles``, for lines of a SMILES file."""
    return decode_smiles(rows, *parts, text=structure_text.line_field(text, 0))


def decode_records(
    rows: DataFrame, *parts: str, text: str = "record_text"
) -> DataFrame:
    """Like ``decode_smiles``, for V2000 records."""
    with_tables = rows.withColumn("blocks", structure_text.parse_connection_table(text))
    source_expr = "IF(blocks.error IS NULL, blocks.columns, NULL)"
    return _decode(
        with_tables, parts, source_expr, text, "nvl(blocks.error, decoded.error)"
    ).drop("blocks")


def decode_valid_structures(
    rows: DataFrame, *parts: str, text: str = "input_smiles", settled: bool = False
) -> DataFrame:
    """Return the rows whose SMILES is valid, with the requested ``PARTS``."""
    decoded = decode_smiles(rows, *parts, text=text, settled=settled)
    return decoded.where("error IS NULL").drop("error")


def substructure_smiles(
    atom_actions: str, with_stereo: bool = False, text: str = "input_smiles"
) -> Column:
    """Return the canonical SMILES of a valid molecule after applying one ``AtomAction`` per atom."""
    return _spelled(structure_text.extract_smiles(text), atom_actions, with_stereo)


def _spelled(source_expr: str, atom_actions: str, with_stereo: bool) -> Column:
    @F.arrow_udf("string")
    def write_substructure_smiles(values: pa.Array, actions: pa.Array) -> pa.Array:
        return batches.write_substructure_smiles(values, actions, with_stereo)

    return write_substructure_smiles.asNondeterministic()(
        F.expr(source_expr), F.expr(atom_actions)
    )


def _decode(
    rows: DataFrame,
    parts: Sequence[str],
    source_expr: str,
    text: str,
    error_expr: str,
    settled: bool = False,
) -> DataFrame:
    if unknown := set(parts).difference(PARTS):
        raise ValueError(f"Unknown parts {sorted(unknown)}; choose from {list(PARTS)}")
    settled = settled or bool(
        _resolve_dependencies(parts, READ_PARTS) & _PERCEPTION_TRIGGER_PARTS
    )
    parser_outputs = READ_PARTS | (_PERCEIVED_PARTS if settled else {})
    required = _resolve_dependencies(parts, parser_outputs)
    parsed_parts = [part for part in parser_outputs if part in required]
    output_columns = dict.fromkeys([*rows.columns, *parts, "error"])
    backup_names = {
        name: f"given_{name}"
        for name in required.difference(parts) & output_columns.keys()
    }
    distribute_package(rows.sparkSession)

    @F.arrow_udf(
        ", ".join(
            [
                "error string",
                *[f"{part} {parser_outputs[part]}" for part in parsed_parts],
            ]
        )
    )
    def read_structures(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batches.decode_stream(values, parsed_parts)

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    rows = rows.withColumn(
        "decoded", read_structures.asNondeterministic()(F.expr(source_expr))
    )
    is_blank = f"decoded.error IS NOT NULL AND {structure_text.is_blank(text)}"
    error = F.expr(f"IF({is_blank}, 'no structure text', {error_expr})")
    columns = {part: F.col(f"decoded.{part}") for part in parsed_parts}
    columns |= {backup: F.col(name) for name, backup in backup_names.items()}
    rows = rows.withColumns(
        {"decoded_from": F.expr(source_expr), **columns, "error": error}
    )
    for part, (part_expr, _) in _DERIVED_PARTS.items():
        if part in required and part not in parsed_parts:
            # Wrap the part in a generator so it is evaluated once, however often it is referenced.
            generator_expr = (
                f"explode_outer(IF(error IS NULL, array({part_expr}), NULL))"
            )
            rows = rows.withColumn(part, F.expr(generator_expr))
    if "scaffold" in parts:
        rows = rows.withColumn(
            "scaffold", _spelled("decoded_from", "scaffold", with_stereo=False)
        )
    return rows.selectExpr(
        *[f"`{backup_names.get(name, name)}` AS `{name}`" for name in output_columns]
    )


def _resolve_dependencies(
    parts: Sequence[str], parser_outputs: Container[str]
) -> set[str]:
    """Return ``parts`` and their transitive dependencies, without expanding ``parser_outputs``."""
    required = set(parts)
    for part, (_, dependencies) in reversed(_DERIVED_PARTS.items()):
        required.update(
            dependencies if part in required and part not in parser_outputs else ()
        )
    return required


def explode_atoms(entries: DataFrame, key: str) -> DataFrame:
    """Return one row per heavy atom, numbered in order of appearance."""
    symbols = f"split('{' '.join(SYMBOLS)}', ' ')"
    return (
        decode_valid_structures(entries, "atoms")
        .selectExpr(key, "posexplode(atoms) AS (atom_no, atom)")
        .selectExpr(
            key,
            "atom_no",
            f"element_at({symbols}, atom.element) AS symbol",
            "atom.charge",
            "nullif(atom.isotope, 0) AS isotope",
            "atom.h_count",
            "atom.degree AS n_neighbours",
            "atom.smallest_ring > 0 AS in_ring",
            "atom.aromatic",
        )
    )


def explode_bonds(entries: DataFrame, key: str) -> DataFrame:
    """Return one row per bond between atoms from ``explode_atoms``, lower atom index first."""
    return (
        decode_valid_structures(entries, "bonds")
        .selectExpr(key, "inline(bonds)")
        .selectExpr(
            key,
            "atom_a",
            "atom_b",
            f"element_at(array{tuple(BOND_TYPES)}, type) AS bond_type",
            "n_rings",
            "nullif(smallest_ring, 0) AS smallest_ring",
        )
    )
