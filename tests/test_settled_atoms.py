"""Tests for atoms whose hydrogen counts and bond types are resolved by the parser (``settled=True``)."""

import pytest

from ligandry.operators.decoding import decode_smiles
from ligandry.operators.fingerprints import Fingerprinter
from tests import odd_rows
from tests.helpers import make_entries_df, get_query_plan, rows_of


def test_parser_resolved_atoms_match_derived_atoms(spark):
    smiles_variants = [
        smiles for group in odd_rows.EQUIVALENT_SMILES for smiles in group
    ]
    entries_df = make_entries_df(
        spark, [*smiles_variants, *odd_rows.OTHER_STRUCTURES, *odd_rows.INVALID_SMILES]
    )
    resolved_df = decode_smiles(entries_df, "atoms", "bonds", settled=True)
    assert rows_of(resolved_df) == rows_of(decode_smiles(entries_df, "atoms", "bonds"))


@pytest.mark.parametrize("kind", ["circular", "path", "maccs"])
def test_fingerprints_do_not_rebuild_atoms_row_by_row(spark, kind):
    fingerprints_df = Fingerprinter(kind).fingerprint(
        make_entries_df(spark, [odd_rows.ASPIRIN]), "source_pos"
    )
    assert "written_bonds" not in get_query_plan(fingerprints_df)
