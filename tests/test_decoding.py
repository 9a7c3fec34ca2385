"""Tests that decoded columns are the same whether resolved by the parser or derived in Spark."""

from ligandry.operators.decoding import decode_smiles
from ligandry.operators.descriptors import DescriptorCalculator
from tests.helpers import make_entries_df, get_query_plan, rows_of


def test_bonds_resolved_by_parser_are_not_recomputed(spark, tables):
    # Synthetic macrocycles of benzene rings. In the largest, per-bond ring counts overflow an int.
    macrocycles = ["C9" + "c1ccc(cc1)" * n_rings + "C9" for n_rings in (3, 30, 31, 32)]
    smiles = tables["smiles_list"]["input_smiles"].to_pylist()
    entries_df = make_entries_df(spark, smiles + macrocycles)
    parsed_df = decode_smiles(entries_df, "bonds", "atoms", "smiles").drop("smiles")
    derived_df = decode_smiles(entries_df, "bonds", "atoms")
    assert rows_of(parsed_df) == rows_of(derived_df)
    assert "electrons" in get_query_plan(derived_df)
    assert "electrons" not in get_query_plan(parsed_df) + get_query_plan(
        DescriptorCalculator().describe(entries_df)
    )
