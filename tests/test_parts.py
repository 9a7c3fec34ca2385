"""Tests for parent structures, matched pairs, analogue design, substructure search and stored fingerprints."""

import random

import pytest
from ligandry.models import forest
from ligandry.operators.containment import join_on_substructure, build_query_patterns
from ligandry.plans import loading, modelling, screens, series
from ligandry.sources.storage import create_small_dataframe
from tests.brute_force import parts, properties
from tests.brute_force.library import ReferenceLibrary, distinct, group_rows
from tests.brute_force.structures import from_smiles
from tests.helpers import (
    assert_matches_reference,
    assert_same_rows,
    make_entries_df,
    rows_of,
)
from tests.odd_rows import ASPIRIN
from tests.test_models import SMALL_FOREST_SETTINGS, make_synthetic_training_df


def test_salt_forms_share_their_parent(spark, data_dir, expected):
    expected_rows = []
    for row in expected.compounds:
        parent, n_removed, n_neutralised = parts.parent(row["structure"])
        changes = {
            "n_removed": n_removed,
            "n_neutralised": n_neutralised,
            "form": row["smiles"],
        }
        parent_row = expected.describe(
            row | {"structure": parent, "smiles": parent.identity}
        )
        expected_rows.append(parent_row | changes)
    for forms in group_rows(expected_rows, "smiles").values():
        for row in forms:
            row |= {
                "parent_pos": forms[0]["source_pos"],
                "n_forms": len(distinct(forms, "form")),
            }
    assert all(
        any(row[name] for row in expected_rows)
        for name in ("n_removed", "n_neutralised")
    )
    parents_df = loading.parent_library(spark, data_dir)
    assert_matches_reference(
        parents_df.withColumnRenamed("parent_smiles", "smiles"), expected_rows
    )


def test_matched_pair_effects_match_brute_force(spark, data_dir, expected):
    effects_df = series.matched_pair_effects(spark, data_dir)
    assert (
        effects_df.where("contains(group_a, '*') AND contains(group_b, '*')").count()
        > 0
    )
    assert_same_rows(
        effects_df.drop("group_a", "group_b"),
        parts.compute_substitution_effects(expected.labels),
    )


def test_substructure_search_matches_brute_force(spark, data_dir, expected):
    expected_hits = []
    for compound_rows in group_rows(expected.compounds, "smiles").values():
        compound = compound_rows[0]["structure"]
        for query in expected.queries:
            patterns = {
                "molecule": query["structure"],
                "scaffold": query["structure"].scaffold,
            }
            for kind, pattern in patterns.items():
                if pattern.atoms and parts.has_substructure(compound, pattern):
                    n_extra_atoms = len(compound.atoms) - len(pattern.atoms)
                    expected_hits += [
                        (query["query_id"], kind, row["source_pos"], n_extra_atoms)
                        for row in compound_rows
                    ]
    assert_same_rows(screens.substructure_search(spark, data_dir), expected_hits)


def test_fragments_match_disjoint_atoms_and_chains_match_inside_rings(spark):
    queries = [(1, "O.O"), (2, "CCCC"), (3, "C=C"), (4, "FC(F)F")]
    patterns_df = build_query_patterns(
        create_small_dataframe(spark, queries, "query_id bigint, input_smiles string")
    )
    entries_df = make_entries_df(
        spark, ["OCCO", "CO", "C1CCC1", "c1ccccc1", "FC(F)(F)F", "FC(F)CF"]
    )
    hits_df = join_on_substructure(entries_df, patterns_df).select(
        "query_id", "input_smiles", "extra_atoms"
    )
    assert_same_rows(hits_df, [(1, "OCCO", 2), (2, "C1CCC1", 0), (4, "FC(F)(F)F", 1)])


def test_random_multi_fragment_patterns_match_backtracking_reference(spark):
    rng = random.Random(2)
    fragments = ["C", "O", "CC", "CO", "OC", "CN", "C(C)C", "C(O)O", "C1CC1"]
    pattern_smiles = {
        ".".join(rng.choices(fragments, k=2 + n % 3)) for n in range(60)
    } | {"CO.CC"}
    target_smiles = {
        "".join(rng.choices(fragments, k=2 + n % 4)) for n in range(60)
    } | {"CCCO"}
    patterns_df = create_small_dataframe(
        spark, [(pattern,) for pattern in pattern_smiles], "pattern string"
    )
    hits_df = join_on_substructure(
        make_entries_df(spark, target_smiles), patterns_df
    ).select("pattern", "input_smiles")
    expected_hits = [
        (p, t)
        for p in pattern_smiles
        for t in target_smiles
        if parts.has_substructure(from_smiles(t), from_smiles(p))
    ]
    assert_same_rows(hits_df, expected_hits)


def test_substructure_matching_avoids_combinatorial_explosion(spark):
    chain = "C" * 300
    ethane_fragments = ".".join(["CC"] * 8)
    cases = {
        ("CC.CC.CC", chain): True,
        (ethane_fragments, chain): True,
        (ethane_fragments, "C" * 16): True,
        (ethane_fragments, "C" * 13 + ".CCC"): False,
        ("C" * 299, chain): True,
        (f"{'C' * 60}C1CC1", f"{chain}C(C)C"): False,
        ("CC.CC.CC.C1CC1", chain): False,
        ("CC.CC.CC.CO.CO", f"{chain}OC.O"): False,
        ("CC.CC.CC.CO.CO", f"O{chain}O"): True,
    }
    patterns_df = create_small_dataframe(
        spark, list(cases), "pattern string, meant_for string"
    )
    hits_df = join_on_substructure(
        make_entries_df(spark, {compound for _, compound in cases}), patterns_df
    )
    actual_rows = rows_of(
        hits_df.where("meant_for = input_smiles").select("pattern", "meant_for")
    )
    assert sorted(actual_rows) == sorted(
        case for case, is_hit in cases.items() if is_hit
    )


def test_designed_analogues_match_brute_force(spark, medium_dir, tmp_path):
    library = ReferenceLibrary(medium_dir)
    model_path = str(tmp_path / "model")
    forest.save_model(
        spark,
        forest.fit_model(
            make_synthetic_training_df(spark, 50), "id", settings=SMALL_FOREST_SETTINGS
        ),
        model_path,
    )
    analogues_df = modelling.analogue_design(
        spark, medium_dir, str(tmp_path), model_path
    )
    known_structures = {row["structure"].flat.identity for row in library.compounds}
    expected_rows = list(
        map(
            library.describe, parts.generate_analogues(library.labels, known_structures)
        )
    )
    assert_matches_reference(analogues_df, expected_rows, ["prediction"])
    assert expected_rows and analogues_df.where("prediction IS NULL").isEmpty()
    replacements = spark.read.parquet(str(tmp_path / "replacements")).collect()
    assert all(row.gain > 0 and row.n_pairs >= 3 for row in replacements)


def test_screens_all_three_stored_fingerprint_types(spark, data_dir, expected):
    hits_df = screens.stored_fingerprint_screen(spark, data_dir)
    key_hits_df = hits_df.where("fp_kind = 'keys' AND similarity >= 0.7")
    assert_matches_reference(key_hits_df, expected.key_screen(), ["fp_kind"])
    assert hits_df.where("similarity = 1").select("fp_kind").distinct().count() == 3

    def compute_features(rows, id_col):
        return {
            row[id_col]: properties.circular_features(row["structure"], 3)
            for row in rows
        }

    query_features = compute_features(expected.queries, "query_id")
    compound_features = compute_features(expected.compounds, "source_pos")
    errors = [
        abs(
            hit.similarity
            - properties.tanimoto(
                query_features[hit.query_id], compound_features[hit.source_pos]
            )
        )
        for hit in hits_df.where("fp_kind = 'circular'").collect()
    ]
    assert sum(error <= 0.05 for error in errors) >= 0.9 * len(errors)
