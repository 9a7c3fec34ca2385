"""Tests for the bond-pair equivalence classes used in the Bertz complexity index."""

from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.descriptors import DescriptorCalculator
from tests.helpers import make_entries_df, get_query_plan


def test_class_sizes_below_and_above_hashing_threshold(spark):
    expected_sizes = {
        "[Na+]": [],
        "CC=O": [1, 2],
        "CC(C)(C)O": [6],
        "CC(C)(C)CO": [1, 3, 3],
        "CC(C)C": [3],
        "c1ccccc1": [6 * 0.375, 6 * 2.25],
        "C1" + "C" * 98 + "C1": [100],
        "C1" + "C" * 99 + "C1": [101],
        "C" * 100: [2] * 49,
    }
    rows = decode_valid_structures(
        make_entries_df(spark, expected_sizes), "connections"
    ).collect()
    assert {row.input_smiles: sorted(row.connections) for row in rows} == expected_sizes


def test_descriptor_plan_does_not_duplicate_atoms_and_bonds(spark):
    assert "written_" not in get_query_plan(
        DescriptorCalculator().describe(make_entries_df(spark, ["CCO"]))
    )
