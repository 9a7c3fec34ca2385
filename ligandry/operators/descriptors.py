"""Compute molecular descriptor and rule columns for DataFrames of structures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.functions import contributions, descriptors
from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.functions.rules import RULE_COLUMNS, get_flag_column
from ligandry.operators.decoding import decode_smiles

ALL_COLUMNS = (*DESCRIPTORS, *RULE_COLUMNS)

# Atom types are compiled into a single expression, so they must come from a small parameter table.
MAX_ATOM_TYPES = 5000

# Maps each descriptor to its column builder and the decoded parts it depends on.
_DEFINITIONS = {
    "molwt": (descriptors.molecular_weight, ["atoms"]),
    "logp": (lambda: F.col("contributions.logp"), ["atoms"]),
    "numhdonors": (descriptors.donor_count, ["atoms"]),
    "numhacceptors": (descriptors.acceptor_count, ["atoms"]),
    "tpsa": (descriptors.polar_surface_area, ["atoms"]),
    "numrotatablebonds": (descriptors.rotatable_bond_count, ["atoms", "bonds"]),
    "numaromaticrings": (descriptors.aromatic_ring_count, ["bonds", "rings"]),
    "numaliphaticrings": (descriptors.aliphatic_ring_count, ["bonds", "rings"]),
    "numheteroatoms": (descriptors.heteroatom_count, ["atoms"]),
    "fractioncsp3": (descriptors.fraction_sp3, ["atoms"]),
    "heavyatomcount": (descriptors.heavy_atom_count, ["atoms"]),
    "ringcount": (descriptors.ring_count, ["rings"]),
    "molmr": (lambda: F.col("contributions.molmr"), ["atoms"]),
    "balabanj": (
        descriptors.balaban_index,
        ["bonds", "tree_places", "distance_totals", "tree"],
    ),
    "bertzct": (descriptors.bertz_index, ["atoms", "connections"]),
    "n_hydrogens": (descriptors.hydrogen_count, ["atoms"]),
    "net_charge": (descriptors.net_charge, ["atoms"]),
}


class DescriptorCalculator:
    """Adds the selected descriptor and rule columns to structures, without a shuffle.

    logP and molar refractivity use the ``atom_types`` table if one is given, and otherwise the
    published Wildman-Crippen types. A value that cannot be computed is null.
    """

    def __init__(
        self, atom_types: DataFrame | None = None, columns: Sequence[str] = ALL_COLUMNS
    ):
        if unknown := set(columns).difference(_DEFINITIONS, RULE_COLUMNS):
            raise ValueError(f"Unknown descriptors {sorted(unknown)}")
        self.columns = list(columns)
        self._rules = [name for name in columns if name in RULE_COLUMNS]
        required = set(columns).union(*[RULE_COLUMNS[rule][1] for rule in self._rules])
        self._descriptors = [name for name in _DEFINITIONS if name in required]
        self.parts = sorted(
            {part for name in self._descriptors for part in _DEFINITIONS[name][1]}
        )
        self._contributions = (
            _contributions(atom_types) if required & {"logp", "molmr"} else None
        )

    def describe_all(
        self, entries: DataFrame, *keys: str, text: str = "input_smiles"
    ) -> DataFrame:
        """Return all rows with ``error``, the selected columns and decoded ``keys`` (e.g. ``scaffold``)."""
        return self.describe_decoded(
            decode_smiles(entries, *keys, *self.parts, text=text)
        )

    def describe(
        self, entries: DataFrame, *keys: str, text: str = "input_smiles"
    ) -> DataFrame:
        """Return only the valid rows from ``describe_all``."""
        return (
            self.describe_all(entries, *keys, text=text)
            .where("error IS NULL")
            .drop("error")
        )

    def describe_decoded(self, decoded: DataFrame) -> DataFrame:
        """Replace the decoded ``self.parts`` with the selected descriptor and rule columns."""
        passthrough_columns = [
            f"`{name}`"
            for name in decoded.columns
            if name not in self.parts + self.columns
        ]
        if self._contributions is not None:
            decoded = decoded.withColumn("contributions", self._contributions)
        descriptor_columns = {
            name: _DEFINITIONS[name][0]() for name in self._descriptors
        }
        return with_rule_flags(
            decoded.withColumns(descriptor_columns), self._rules
        ).selectExpr(*passthrough_columns, *self.columns)


def _contributions(atom_types: DataFrame | None) -> Column:
    if atom_types is None:
        return contributions.crippen_contributions()
    rows = atom_types.orderBy("type_id").take(MAX_ATOM_TYPES + 1)
    if len(rows) > MAX_ATOM_TYPES:
        raise ValueError(
            f"A table of atom types may hold at most {MAX_ATOM_TYPES} rows"
        )
    return contributions.contributions_from_table(rows)


def with_rule_flags(
    df: DataFrame, columns: Sequence[str] = tuple(RULE_COLUMNS)
) -> DataFrame:
    """Add rule columns to a DataFrame of descriptors. NaN and infinity are treated as missing."""
    return df.withColumns({name: F.expr(RULE_COLUMNS[name][0]) for name in columns})


def filter_passing(df: DataFrame, criteria: str = "lipinski") -> DataFrame:
    """Return the rows that pass 'lipinski', 'veber' or 'lead_like'. Rows with a null flag are dropped."""
    return df.where(get_flag_column(criteria))
