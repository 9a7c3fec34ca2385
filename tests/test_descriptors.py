"""Tests for descriptors against published values, and for descriptor-based filters."""

import json
import random

import pytest

from ligandry.operators.descriptors import (
    ALL_COLUMNS,
    DescriptorCalculator,
    filter_passing,
)
from ligandry.plans import describing
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests.brute_force.structures import generate_random_smiles
from tests.helpers import (
    assert_matches_reference,
    assert_same_rows,
    make_entries_df,
    rows_of,
)
from tests.odd_rows import ASPIRIN, CAFFEINE, IBUPROFEN, PARACETAMOL


def test_known_drugs_match_published_values(spark):
    columns = [
        "molwt",
        "logp",
        "molmr",
        "tpsa",
        "numhdonors",
        "numhacceptors",
        "numrotatablebonds",
    ]
    expected_rows = [
        (ASPIRIN, 180.159, 1.3101, 44.7103, 63.60, 1, 3, 2),
        (CAFFEINE, 194.194, -1.0293, 51.196, 61.82, 0, 6, 0),
        (IBUPROFEN, 206.285, 3.0732, 61.0348, 37.30, 1, 1, 4),
        (PARACETAMOL, 151.165, 1.3506, 42.4105, 49.33, 2, 2, 1),
        ("CCO", 46.069, -0.0014, 12.7598, 20.23, 1, 1, 0),
        ("c1ccccc1", 78.114, 1.6866, 26.442, 0, 0, 0, 0),
        ("c1ccc(cc1)O", 94.113, 1.3922, 28.1068, 20.23, 1, 1, 0),
        ("CC(=O)O", 60.052, 0.0909, 13.3098, 37.30, 1, 1, 0),
    ]
    descriptors_df = DescriptorCalculator(columns=columns).describe(
        make_entries_df(spark, [row[0] for row in expected_rows])
    )
    assert_same_rows(descriptors_df.drop("source_pos"), expected_rows)


def test_wildman_crippen_logp_across_functional_groups(spark):
    expected_logp = {
        "C": 0.6361,
        "O": -0.8247,
        "c1ccncc1": 1.0816,
        "Nc1ccccc1": 1.2688,
        "Cc1ccccc1": 1.99502,
        "Clc1ccccc1": 2.34,
        "O=[N+]([O-])c1ccccc1": 1.5948,
        "c1ccc2ccccc2c1": 2.8398,
        "c1ccsc1": 1.7481,
        "CC#N": 0.52988,
        "CC(C)=O": 0.5953,
        "CS(C)=O": -0.0053,
        "NC(N)=O": -0.9762,
        "ClC(Cl)Cl": 1.9864,
        "CCN(CC)CC": 1.3481,
        "COc1ccccc1O": 1.4008,
        "c1ccccc1-c1ccccn1": 2.7486,
        "Nc1ccc(cc1)S(N)(=O)=O": -0.0838,
        "CN1C(=O)CN=C(c2ccccc2)c2cc(Cl)ccc21": 3.1538,
        "[Na+].[Cl-]": -5.992,
    }
    descriptors_df = DescriptorCalculator(columns=["logp"]).describe(
        make_entries_df(spark, expected_logp)
    )
    assert_same_rows(descriptors_df.drop("source_pos"), expected_logp.items())


def test_published_atom_types_cover_sample_library(spark, data_dir, expected):
    rows = describing.descriptor_published_logp_mr(spark, data_dir).collect()
    assert len(rows) == len(expected.compounds)
    assert all(None not in row for row in rows)


def test_smiles_variants_have_identical_descriptors(spark, expected):
    rng = random.Random(1)
    structures = [row["structure"] for row in expected.compounds[:150]]
    smiles = [
        generate_random_smiles(s, rng)
        for structure in structures
        for s in (structure, structure.flat)
    ]
    rows = sorted(
        rows_of(DescriptorCalculator().describe(make_entries_df(spark, smiles)))
    )
    assert len(rows[0]) == 2 + len(ALL_COLUMNS)
    assert [row[2:] for row in rows[::2]] == [row[2:] for row in rows[1::2]]


@pytest.mark.parametrize("carbon_share", [float("nan"), None])
def test_failed_descriptor_is_null_without_affecting_others(spark, carbon_share):
    atom_types = (
        []
        if carbon_share is None
        else [(1, "C", *[None] * 5, carbon_share, carbon_share)]
    )
    columns = ["molwt", "logp", "drug_like", "veber_compliant", "lead_like"]
    calculator = DescriptorCalculator(
        create_small_dataframe(spark, atom_types, SCHEMAS["atom_types"]), columns
    )
    assert_same_rows(
        calculator.describe(make_entries_df(spark, ["C", "C" * 30])).select(columns),
        [(16.043, None, None, True, None), (422.826, None, None, False, False)],
    )


@pytest.mark.parametrize(
    ("criteria", "flag"), [("veber", "veber_compliant"), ("lead_like",) * 2]
)
def test_filter_applies_criteria_and_reports_pass_rate(
    spark, data_dir, expected, tmp_path, criteria, flag
):
    expected_rows = [row for row in expected.described if row[flag]]
    assert_matches_reference(
        describing.drug_like_filter(spark, data_dir, str(tmp_path), criteria),
        expected_rows,
    )
    summary = json.loads((tmp_path / "filter_summary.json").read_text())
    assert (summary["passing"], summary["total"]) == (
        len(expected_rows),
        len(expected.described),
    )
    assert summary["percent"] == pytest.approx(
        100 * len(expected_rows) / len(expected.described)
    )


def test_rejects_unknown_criteria_and_descriptors(spark):
    with pytest.raises(ValueError, match="ghose"):
        filter_passing(spark.range(1), "ghose")
    with pytest.raises(ValueError, match="qed"):
        DescriptorCalculator(columns=["qed"])
