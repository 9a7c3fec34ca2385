"""Derive parent compounds by stripping counter-ions and solvents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.elements import AtomAction
from ligandry.operators.decoding import substructure_smiles

PARTS = ("smiles", "parent_fates", "n_fragments")


def with_parents(compounds: DataFrame) -> DataFrame:
    """Add each entry's ``parent_smiles`` and its counts of removed fragments and neutralised atoms.

    ``compounds`` holds valid ``input_smiles`` with the decoded ``PARTS``. The parent is the largest
    fragment, neutralised where adding or removing a hydrogen cancels a charge. Stereochemistry and
    isotopes are preserved.
    """
    n_neutralised_sql = (
        f"size(filter(parent_fates, fate -> fate = {AtomAction.NEUTRALISED}))"
    )
    parent_columns = {
        "parent_smiles": substructure_smiles("parent_fates", with_stereo=True),
        "n_removed": F.expr("n_fragments - 1"),
        "n_neutralised": F.expr(n_neutralised_sql),
    }
    return compounds.withColumns(parent_columns).drop("parent_fates", "n_fragments")


def distinct_parents(entries: DataFrame) -> DataFrame:
    """Return each parent's first position, ``parent_pos``, and distinct SMILES count, ``n_forms``."""
    return entries.groupBy("parent_smiles").agg(
        F.expr("min(source_pos) AS parent_pos"),
        F.expr("count(DISTINCT smiles) AS n_forms"),
    )
