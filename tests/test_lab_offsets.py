"""Tests for harmonised labels against a dense joint least-squares fit of labels and lab offsets."""

import json
import random
from statistics import fmean

import numpy as np
import pytest

from ligandry.operators import lab_offsets
from ligandry.operators.labels import compute_mean_activities
from ligandry.plans import series
from ligandry.sources.storage import create_small_dataframe
from tests.brute_force.library import distinct, group_rows
from tests.helpers import assert_matches_reference, assert_same_rows, rows_of

COLUMN_NAMES = ("measurement_id", "smiles", "lab", "activity")


def run_harmonise(spark, rows):
    schema = "measurement_id bigint, smiles string, lab string, activity double"
    return lab_offsets.harmonise(create_small_dataframe(spark, rows, schema))


def fit_dense_reference(rows: list[dict]) -> list[dict]:
    structures = group_rows(rows, "smiles")
    labs = group_rows(rows, "lab")
    components = [{lab} for lab in labs]
    for linked_labs in (
        distinct(measurements, "lab") for measurements in structures.values()
    ):
        components = [c for c in components if not c & linked_labs] + [
            linked_labs.union(*(c for c in components if c & linked_labs))
        ]
    design_matrix = [
        [r["smiles"] == s for s in structures] + [r["lab"] == lab for lab in labs]
        for r in rows
    ]
    design_matrix += [
        [0] * len(structures) + [len(labs[lab]) * (lab in c) for lab in labs]
        for c in components
    ]
    targets = [row["activity"] for row in rows] + [0] * len(components)
    solution = np.linalg.lstsq(np.array(design_matrix, float), targets)[0]
    return [
        {
            "first_id": min(distinct(measurements, "measurement_id")),
            "smiles": smiles,
            "n_measurements": len(measurements),
            "n_labs": len(distinct(measurements, "lab")),
            "plain_mean": fmean(row["activity"] for row in measurements),
            "consensus": consensus,
        }
        for (smiles, measurements), consensus in zip(structures.items(), solution)
    ]


def test_harmonised_sample_labels_match_reference(spark, data_dir, expected, tmp_path):
    labels_df = series.harmonised_labels(spark, data_dir, str(tmp_path))
    assert_matches_reference(labels_df, fit_dense_reference(expected.usable))
    summary = json.loads((tmp_path / "measurement_summary.json").read_text())
    assert summary["left_out"] == len(expected.measurements) - len(expected.usable)
    training_df = compute_mean_activities(spark.read.parquet(str(tmp_path / "labels")))
    expected_rows = rows_of(labels_df.select("smiles", "consensus"))
    assert_same_rows(training_df.select("smiles", "activity"), expected_rows)


def test_harmonises_chained_labs_and_disconnected_groups(spark):
    # Synthetic measurements: each lab in the chain shares one structure with the next.
    smiles_lab_pairs = [(f"s{n}", f"lab{n + k}") for n in range(7) for k in (0, 1, 1)]
    smiles_lab_pairs += [
        ("t", None),
        ("t", ""),
        ("u", None),
        ("v", "alone"),
        ("v", "alone"),
    ]
    smiles_lab_pairs += [("control", "lab3")] * 200
    rows = [
        (n, *pair, random.Random(n).uniform(2, 10))
        for n, pair in enumerate(smiles_lab_pairs)
    ]
    result = run_harmonise(spark, rows)
    expected_rows = fit_dense_reference([dict(zip(COLUMN_NAMES, row)) for row in rows])
    assert_same_rows(result.labels, [tuple(row.values()) for row in expected_rows])
    labs = {row.lab: row for row in result.labs.collect()}
    assert labs["alone"].offset == 0 and labs[None].group_no == labs[""].group_no
    assert len({row.group_no for row in labs.values()}) == 3


def test_agreeing_labs_have_zero_offsets_and_lab_limit_is_enforced(spark, monkeypatch):
    rows = [(1, "s", "a", 5.0), (2, "s", "b", 5.0)]
    assert [row.offset for row in run_harmonise(spark, rows).labs.collect()] == [0, 0]
    monkeypatch.setattr(lab_offsets, "MAX_LABS", 1)
    with pytest.raises(ValueError, match="at most"):
        run_harmonise(spark, rows)
