"""One entry point for all kinds of fingerprint."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.bitsets import to_sorted_set, fold_features
from ligandry.functions.circular import circular_features
from ligandry.operators import maccs
from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.skew import Lookup
from ligandry.operators.subgraphs import path_fingerprints
from ligandry.operators.substructures import chain_patterns, key_fingerprints
from ligandry.session import materialize, repartition_for_compute

# The decoded columns that each fingerprint kind requires.
_REQUIRED_PARTS = {
    "circular": ("atoms",),
    "path": ("atoms", "bonds"),
    "keys": ("atoms",),
    "maccs": maccs.PARTS,
}


@dataclass(frozen=True)
class Fingerprinter:
    """A fingerprint kind and its settings. Use the same one for a library and its queries.

    - 'circular': Morgan neighbourhoods up to ``radius``, folded to ``n_bits``.
    - 'path': connected subgraphs of up to seven bonds, folded to ``n_bits``.
    - 'keys': substructure keys defined by a ``key_patterns`` table.
    - 'maccs': the published MACCS keys.
    """

    kind: str = "circular"
    radius: int = 2
    n_bits: int = 2048
    key_patterns: DataFrame | None = None

    def __post_init__(self):
        if self.kind not in _REQUIRED_PARTS:
            raise ValueError(
                f"Unknown fingerprint kind {self.kind!r}; choose from {list(_REQUIRED_PARTS)}"
            )
        if self.radius < 0 or self.n_bits < 1:
            raise ValueError(
                "A fingerprint needs a radius of at least 0 and at least one bit"
            )
        if self.kind == "keys" and self.key_patterns is None:
            raise ValueError("Fingerprints of kind 'keys' need a table of key patterns")

    @property
    def parts(self) -> tuple[str, ...]:
        return _REQUIRED_PARTS[self.kind]

    @property
    def sketch_words(self) -> int:
        """The size of a stored sketch, in words. Path fingerprints have far more bits to fold."""
        return 32 if self.kind == "path" else 8

    @cached_property
    def spec(self) -> str:
        """The ``fp_spec`` stored with each fingerprint. Only those with equal specs are compared."""
        if self.kind == "keys":
            digest = (
                "hex(bit_xor(xxhash64(key_bit, atom_symbols, bond_types, min_count)))"
            )
            return f"keys:patterns={self.key_patterns.selectExpr(digest).first()[0]}"
        return {
            "circular": f"circular:radius={self.radius},bits={self.n_bits}",
            "path": f"path:bits={self.n_bits}",
            "maccs": "maccs",
        }[self.kind]

    def fingerprint(
        self, entries: DataFrame, key: str, smiles_col: str = "input_smiles"
    ) -> DataFrame:
        """Compute fingerprints for the valid rows, identified by the unique column ``key``."""
        molecules = decode_valid_structures(
            entries, *self.parts, text=smiles_col, settled=True
        )
        return self.fingerprint_decoded(molecules, [key])

    def fingerprint_decoded(self, molecules: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``keys``, ``fp_spec`` and sorted ``on_bits``, given valid rows with ``self.parts``.

        The hashed kinds also return the number of items hashed, as ``n_features`` or ``n_subgraphs``.
        """
        if self.kind == "circular":
            features = molecules.select(
                *keys, circular_features(self.radius).alias("features")
            )
            fingerprints = features.selectExpr(
                *keys,
                "size(features) AS n_features",
                f"{fold_features('features', self.n_bits)} AS on_bits",
            )
        elif self.kind == "path":
            fingerprints = path_fingerprints(molecules, keys, self.n_bits)
        elif self.kind == "keys":
            fingerprints = key_fingerprints(
                molecules, keys, chain_patterns(self.key_patterns)
            )
        else:
            patterns = maccs.patterns(molecules.sparkSession)
            fingerprints = key_fingerprints(
                molecules, keys, patterns, maccs.whole_molecule_bits()
            )
        return fingerprints.withColumn("fp_spec", F.lit(self.spec))


def normalise_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Convert external fingerprints to the internal format: sorted, non-null sets."""
    return fingerprints.withColumn("on_bits", F.expr(to_sorted_set("on_bits")))


def deduplicate_fingerprints(
    fingerprints: DataFrame, attributes: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Deduplicate by ``compound_id``, normalise, and materialize for reuse in later joins.

    ``attributes`` is joined on ``compound_id`` to add columns, using an 'inner' or a 'left' join.
    """
    deduplicated = fingerprints.dropDuplicates(["compound_id"])
    if attributes is not None:
        deduplicated = deduplicated.join(attributes, "compound_id", how)
    return materialize(normalise_fingerprints(repartition_for_compute(deduplicated)))


def with_representatives(prints: DataFrame, *apart: str) -> DataFrame:
    """Add ``node``, the lowest id among the ``n_copies`` rows with equal non-empty fingerprints.

    Processing each node once avoids quadratic work on large groups of duplicates. Rows that differ
    in an ``apart`` column are not duplicates. ``prints`` must be materialized. Only fingerprints
    whose hash occurs more than once are shuffled for comparison.
    """
    keys = ["fp_spec", "on_bits", *apart]
    hashed = prints.where("size(on_bits) > 0").withColumn("digest", F.xxhash64(*keys))
    duplicate_hashes = Lookup.store(
        hashed.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_groups = Lookup.store(
        duplicate_hashes.join_to_few(hashed, ["digest"], "semi", salt_by="compound_id")
        .groupBy(keys)
        .agg(F.expr("min(compound_id) AS node"), F.expr("count(*) AS n_copies"))
        .where("n_copies > 1")
    )
    joined = duplicate_groups.join_to_few(
        prints, keys, "left", salt_by="compound_id"
    ).withColumns(
        {
            "node": F.expr("nvl(node, compound_id)"),
            "n_copies": F.expr("nvl(n_copies, 1)"),
        }
    )
    return materialize(joined)
