"""Tests for the distance profiles computed for small molecules during decoding."""

import pyarrow as pa

from ligandry.molecule import batches


def test_decodes_distance_totals_and_equivalent_atoms_for_small_molecules():
    smiles = ["CCO", "C=CC.O", "c1ccccc1", "C" * 101, "C1CC"]
    decoded = batches.decode(pa.array(smiles), ["distance_profiles"]).field(
        "distance_profiles"
    )
    actual = [
        profiles and [(atom["total"], atom["twin"]) for atom in profiles]
        for profiles in decoded.to_pylist()
    ]
    assert actual == [
        [(18, 0), (12, 1), (18, 0)],
        [(12, 0), (9, 1), (15, 2), (0, 3)],
        [(36, 0)] * 6,
        [],
        None,
    ]
