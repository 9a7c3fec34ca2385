"""Tests for writing SMILES for multiple substructures of the same molecule."""

from unittest.mock import patch

import pyarrow as pa

from ligandry.elements import AtomAction
from ligandry.molecule import batches, reading


def test_each_smiles_is_parsed_once_for_all_substructures():
    kept = AtomAction.KEPT
    stub = AtomAction.STUB
    dropped = AtomAction.DROPPED
    cuts = [
        ("NCCO", [kept, kept, kept, stub]),
        ("Oc1ccccc1", [stub, *[kept] * 6]),
        ("C1CC", None),
        ("NCCO", [dropped, stub, kept, kept]),
        ("Oc1ccccc1", [kept, stub, *[dropped] * 5]),
        ("NCCO", None),
    ]

    def write_smiles(batch: list[tuple]) -> list[str]:
        smiles, atom_actions = zip(*batch)
        substructures = batches.write_substructure_smiles(
            pa.array(smiles), pa.array(atom_actions, pa.list_(pa.int32())), False
        )
        return substructures.to_pylist()

    with patch.object(reading, "from_smiles", wraps=reading.from_smiles) as parse_spy:
        batch_results = write_smiles(cuts)
    assert sum(len(call.args[0]) for call in parse_spy.call_args_list) == 3
    assert batch_results == [write_smiles([cut])[0] for cut in cuts]
    assert [smiles is None for smiles in batch_results] == [
        atom_actions is None for _, atom_actions in cuts
    ]
