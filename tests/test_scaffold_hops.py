"""Tests for computing structural keys and scaffolds for a library and its queries."""

from unittest.mock import patch

from ligandry.plans import screens
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests.helpers import get_query_plan, rows_of, write_tables


def test_keys_and_scaffolds_use_parser_resolved_atoms(spark, tmp_path):
    library_smiles = ["OC1CC1", "OC1CCC1", "OCC1CCC1", "CCO", "NC1CCCC1", "C1CC"]
    rows_by_table = {
        "smiles_list": [
            (n, smiles, None, None, None) for n, smiles in enumerate(library_smiles, 1)
        ],
        "screen_queries": [(7, "query", "OC1CC1")],
        "key_patterns": [(1, ["C", "O"], ["single"], 1), (2, ["N"], [], 1)],
    }
    tables = {
        name: create_small_dataframe(spark, rows, SCHEMAS[name]).toArrow()
        for name, rows in rows_by_table.items()
    }
    with patch.object(
        screens, "materialize", wraps=screens.materialize
    ) as materialize_spy:
        hops_df = screens.scaffold_hops(spark, write_tables(tmp_path, tables))
    assert rows_of(hops_df) == [(7, 2, 2, 2, 1.0)]
    assert "electrons" not in get_query_plan(materialize_spy.call_args.args[0])
