"""Tests for splits and activity models. Accuracy is measured on the medium dataset's holdout."""

import json
import math
from collections import Counter
from statistics import correlation, fmean, stdev

import pytest
from pyspark.sql import functions as F

from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.models import campaigns, forest, splits, training
from ligandry.models.features import Features
from ligandry.plans import modelling
from tests.brute_force.forests import depth_of, group_nodes_by_tree
from tests.brute_force.library import (
    ReferenceLibrary,
    distinct,
    group_rows,
    is_finite_number,
)
from tests.helpers import assert_matches_reference, assert_same_rows, r_squared, rows_of

SMALL_FOREST_SETTINGS = forest.ForestSettings(n_trees=5, max_depth=3)


def make_synthetic_training_df(spark, n_rows: int):
    """Build a DataFrame of synthetic descriptors with activity proportional to logp."""
    columns = [
        f"double(pmod(hash(id, {i}), 100)) AS {name}"
        for i, name in enumerate(DESCRIPTORS)
    ]
    return (
        spark.range(n_rows)
        .selectExpr("id", *columns)
        .selectExpr("*", "logp / 10 AS activity")
    )


@pytest.fixture(scope="module")
def usable(medium_dir) -> dict[int, dict]:
    rows = ReferenceLibrary(medium_dir).table("external_descriptors")
    columns = [*DESCRIPTORS, "activity"]
    return {
        row["compound_id"]: row
        for row in rows
        if all(is_finite_number(row[c]) for c in columns)
    }


@pytest.fixture(scope="module")
def split(spark, medium_dir) -> dict:
    return {
        row.compound_id: row
        for row in modelling.training_split(spark, medium_dir).collect()
    }


def test_split_has_exact_sizes_and_ignores_id_order(split, usable):
    n_test = math.ceil(len(usable) / 5)
    assert split.keys() == usable.keys()
    assert all(
        split[key].features == [row[name] for name in DESCRIPTORS]
        for key, row in usable.items()
    )
    is_test = [float(split[key].split_name == "test") for key in sorted(split)]
    assert {row.n_test for row in split.values()} == {sum(is_test)} == {n_test}
    assert abs(correlation(is_test, range(len(is_test)))) < 0.1


def test_split_and_model_are_independent_of_partitioning(spark):
    df = make_synthetic_training_df(spark, 300)
    baseline = training.train(df, "id", settings=SMALL_FOREST_SETTINGS)
    repartitioned = training.train(
        df.repartition(7, "tpsa"), "id", settings=SMALL_FOREST_SETTINGS
    )
    assert sorted(rows_of(baseline.predict(baseline.rows))) == sorted(
        rows_of(repartitioned.predict(repartitioned.rows))
    )


def test_forest_trained_in_batches_is_deep_and_round_trips(spark, tmp_path):
    df = make_synthetic_training_df(spark, 400).withColumn(
        "activity", F.expr("logp + tpsa / 3e6")
    )
    batched_settings = forest.ForestSettings(n_trees=7, trees_per_grove=3)
    model = forest.fit_model(df, "id", settings=batched_settings)
    assert len(model.nodes.tree_sizes) == 7
    assert depth_of(group_nodes_by_tree(model.nodes.rows)[1]) > 8
    assert r_squared(model.predict(df).collect()) > 0.99
    forest.save_model(spark, model, str(tmp_path))
    loaded_model = forest.load_model(spark, str(tmp_path))
    assert rows_of(loaded_model.predict(df)) == rows_of(model.predict(df))


def test_training_requires_at_least_five_rows(spark, tmp_path):
    metrics_df = training.train(
        make_synthetic_training_df(spark, 5), "id", settings=SMALL_FOREST_SETTINGS
    ).write(str(tmp_path))
    split_stats = {
        row.split_name: (row.n_rows, row.r2 is None) for row in metrics_df.collect()
    }
    assert split_stats == {"train": (4, False), "test": (1, True)}
    assert (
        training.train(make_synthetic_training_df(spark, 4), "id")
        .write(str(tmp_path))
        .isEmpty()
    )
    with pytest.raises(forest.NoModelError):
        forest.load_model(spark, str(tmp_path / "model"))


@pytest.mark.parametrize(
    ("group", "least", "most"),
    [("IF(id < 333, -1, id DIV 7)", 200, 250), ("id DIV 900", 100, 100)],
)
def test_group_split_holds_out_whole_groups_despite_skew(spark, group, least, most):
    rows = splits.split_by_group(
        spark.range(1000).selectExpr(f"{group} AS g"), "g"
    ).collect()
    assert len(set(rows)) == len({row.g for row in rows})
    assert least <= sum(row.split_name == "test" for row in rows) <= most


def test_group_split_returns_none_for_single_group(spark):
    assert splits.split_by_group(spark.range(9).selectExpr("1 AS g"), "g") is None


@pytest.fixture(scope="module")
def medium(medium_dir) -> ReferenceLibrary:
    return ReferenceLibrary(medium_dir)


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        output_dir,
        modelling.qsar_train(spark, medium_dir, str(output_dir)).collect(),
    )


@pytest.fixture(scope="module")
def predictions(spark, medium_dir, trained) -> dict:
    scored_df = modelling.qsar_predict(
        spark, medium_dir, model=str(trained[0] / "model")
    )
    return {row.candidate_id: row for row in scored_df.collect()}


def test_smiles_model_beats_mean_baseline_on_test_set(spark, trained, medium):
    output_dir = trained[0]
    metrics = {row.split_name: row for row in trained[1]}
    n_rows = len(medium.training_rows())
    assert (
        metrics["test"].n_rows
        == math.ceil(n_rows / 5)
        == n_rows - metrics["train"].n_rows
    )
    assert metrics["test"].r2 >= 0.4
    metadata = json.loads((output_dir / "model" / "model.json").read_text())
    assert (
        metadata["features"]["names"] == list(DESCRIPTORS)
        and metadata["settings"]["n_trees"] == 100
    )
    assert spark.read.parquet(str(output_dir / "importances")).count() == 15


def test_saved_model_returns_result_for_every_candidate(predictions, medium):
    labels = {row["smiles"]: row["activity"] for row in medium.labels}
    assert predictions.keys() == distinct(medium.candidates, "candidate_id")
    prediction_by_structure = {}
    prediction_label_pairs = []
    for row in medium.candidates:
        _, is_valid, imputed, prediction = predictions[row["candidate_id"]]
        assert is_valid == bool(row["structure"]) == (prediction is not None)
        assert imputed == (is_valid and medium.describe(row)["logp"] is None)
        if is_valid:
            assert min(labels.values()) <= prediction <= max(labels.values())
            assert (
                prediction_by_structure.setdefault(
                    row["structure"].flat.identity, prediction
                )
                == prediction
            )
            prediction_label_pairs += (
                [(prediction, labels[row["smiles"]])] if row["smiles"] in labels else []
            )
    assert correlation(*zip(*prediction_label_pairs)) >= 0.6


def test_predict_without_model_raises_clear_error(spark, medium_dir, tmp_path):
    with pytest.raises(forest.NoModelError, match="No trained model"):
        modelling.qsar_predict(spark, medium_dir, model=str(tmp_path))


def test_shortlist_ranks_best_novel_candidate_per_scaffold(
    spark, medium_dir, medium, predictions, tmp_path
):
    library_smiles = distinct(medium.compounds, "smiles")
    novel_candidates = [
        row
        for row in medium.candidates
        if row["structure"] and row["smiles"] not in library_smiles
    ]
    eligible = [
        row for row in map(medium.describe, novel_candidates) if row["drug_like"]
    ]
    best_per_scaffold = []
    for rows in group_rows(eligible, "scaffold").values():
        for row in rows:
            row["prediction"] = predictions[row["candidate_id"]].prediction
            row |= {"scaffold_id": rows[0]["candidate_id"], "shortlist_rank": None}
        best_per_scaffold.append(max(rows, key=lambda row: row["prediction"]))
    best_per_scaffold.sort(key=lambda row: (-row["prediction"], row["candidate_id"]))
    for rank, row in enumerate(best_per_scaffold[:100], 1):
        row["shortlist_rank"] = rank
    assert_matches_reference(
        modelling.candidate_shortlist(spark, medium_dir, str(tmp_path)), eligible
    )
    assert_matches_reference(
        spark.read.parquet(str(tmp_path / "shortlist")), best_per_scaffold[:100]
    )


def test_model_generalises_to_unseen_scaffolds(spark, medium_dir, medium, tmp_path):
    scored_df = modelling.qsar_scaffold_holdout(spark, medium_dir, str(tmp_path))
    assert_matches_reference(
        scored_df, medium.training_rows(), ["split_name", "prediction"]
    )
    rows_by_split = group_rows(scored_df.collect(), "split_name")
    assert not distinct(rows_by_split["test"], "first_pos") & distinct(
        rows_by_split["train"], "first_pos"
    )
    assert 0.15 <= len(rows_by_split["test"]) / len(medium.training_rows()) <= 0.25
    assert r_squared(rows_by_split["test"]) >= 0.3
    metrics_df = spark.read.parquet(str(tmp_path / "metrics")).select(
        "split_name", "r2"
    )
    assert_same_rows(
        metrics_df, [(name, r_squared(rows)) for name, rows in rows_by_split.items()]
    )


def test_scores_entire_collection(spark, medium_dir, split, usable):
    rows = modelling.qsar_score_collection(spark, medium_dir).collect()
    assert len(rows) == len(ReferenceLibrary(medium_dir).table("external_descriptors"))
    assert all(row.prediction is not None for row in rows) and any(
        row.imputed for row in rows
    )
    split_names = {row.compound_id: row.split_name for row in rows if row.usable}
    assert split_names == {key: row.split_name for key, row in split.items()}
    test_rows = [
        row.asDict() | usable[row.compound_id]
        for row in rows
        if row.split_name == "test"
    ]
    assert r_squared(test_rows) >= 0.3


def test_importances_sum_to_one_and_rank_logp_in_top_five(spark, medium_dir):
    rows = sorted(
        modelling.feature_importances(spark, medium_dir).collect(), key=lambda r: r[3]
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature_no))
    assert {row.feature_no: row.feature for row in rows} == dict(
        enumerate(DESCRIPTORS, 1)
    )
    assert [row.top_five for row in rows] == [True] * 5 + [False] * 10
    assert "logp" in [row.feature for row in rows[:5]]


def test_cross_validation_scores_every_row_once(spark, medium_dir, usable, tmp_path):
    rows = modelling.qsar_cross_validation(spark, medium_dir, str(tmp_path)).collect()
    fold_sizes = Counter(row.fold_no for row in rows)
    assert sorted(row.compound_id for row in rows) == sorted(usable)
    assert (
        sorted(fold_sizes) == [1, 2, 3, 4, 5]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    assert r_squared(rows) >= 0.35
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == 5


def test_cross_validation_has_low_r2_on_random_labels(spark):
    noise_df = make_synthetic_training_df(spark, 120).selectExpr(
        "* EXCEPT (activity)", "hash(id) / 1e9 AS activity"
    )
    deep_settings = forest.ForestSettings(n_trees=5, max_depth=7)
    assert (
        r_squared(training.cross_validate(noise_df, "id", 2, deep_settings).collect())
        < 0.1
    )


def test_tuning_tests_and_saves_only_best_model(spark, medium_dir, usable, tmp_path):
    rows = modelling.qsar_tuning(spark, medium_dir, str(tmp_path)).collect()
    best = min(
        rows, key=lambda row: (row.validation_rmse, row.max_depth, -row.min_leaf_rows)
    )
    assert sorted(row[:2] for row in rows) == [
        (depth, leaf_size) for depth in (4, 8, 12) for leaf_size in (1, 5)
    ]
    assert [row for row in rows if row.chosen or row.test_rmse is not None] == [best]
    assert best.n_test == math.ceil(len(usable) / 5)
    assert best.n_validation == math.ceil((len(usable) - best.n_test) / 5)
    assert best.n_fit + best.n_validation + best.n_test == len(usable)
    assert best.test_rmse < 0.85 * stdev(row["activity"] for row in usable.values())
    saved_settings = json.loads((tmp_path / "model" / "model.json").read_text())[
        "settings"
    ]
    assert (saved_settings["max_depth"], saved_settings["min_leaf_rows"]) == best[:2]


def test_prediction_intervals_cover_most_test_labels(spark, medium_dir, split):
    rows = modelling.qsar_prediction_intervals(spark, medium_dir).collect()
    split_names = {
        row.compound_id: row.split_name for row in rows if row.activity is not None
    }
    assert split_names == {key: row.split_name for key, row in split.items()} and len(
        rows
    ) > len(split_names)
    test_rows = [row for row in rows if row.split_name == "test"]
    assert (
        fmean(
            row.activity_low <= row.activity <= row.activity_high for row in test_rows
        )
        >= 0.8
    )
    mean_width = fmean(row.activity_high - row.activity_low for row in rows)
    assert mean_width < 3 * stdev(row.activity for row in split.values())


def test_fingerprint_model_distinguishes_specs_and_round_trips(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id",
        "IF(id % 2 = 0, 'a', 'b') AS fp_spec",
        "array(int(id % 3), 5) AS on_bits",
        "IF(id % 2 = 0 AND id % 3 = 1, 9D, 3D) AS activity",
    )
    fitted = training.train(df, "id", Features.bits_of(df), SMALL_FOREST_SETTINGS)
    forest.save_model(spark, fitted.model, str(tmp_path))
    loaded_model = forest.load_model(spark, str(tmp_path))
    assert r_squared(loaded_model.predict(df).collect()) == pytest.approx(1)


def test_fingerprints_predict_activity_given_enough_labels(spark, data_root):
    rows = modelling.qsar_from_fingerprints(spark, str(data_root / "sf0.1")).collect()
    test_rows = [row for row in rows if row.split_name == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert r_squared(test_rows) >= 0.15


def test_campaign_selects_top_predictions_without_label_leakage(spark):
    df = make_synthetic_training_df(spark, 390)
    campaign_df = campaigns.simulate_campaign(df, "id", settings=SMALL_FOREST_SETTINGS)
    selections = {
        row.id: (row.round_no, row.prediction) for row in campaign_df.collect()
    }
    predictions_by_round = {
        n: [prediction for round_no, prediction in selections.values() if round_no == n]
        for n in (0, 3, None)
    }
    assert predictions_by_round[0] == [None] * 20 and min(
        predictions_by_round[3]
    ) >= max(predictions_by_round[None])
    progress = campaigns.summarise_progress(campaign_df).orderBy("round_no").collect()
    assert [row.n_tested for row in progress] == [20, 40, 60, 80]
    assert progress[-1].share_of_actives > 2 * 80 / 390

    unseen_ids = tuple(
        key for key, (round_no, _) in selections.items() if round_no in (3, None)
    )
    masked_df = df.selectExpr(
        "* EXCEPT (activity)", f"IF(id IN {unseen_ids}, 0, activity) AS activity"
    )
    rerun_rows = campaigns.simulate_campaign(
        masked_df, "id", settings=SMALL_FOREST_SETTINGS
    ).collect()
    assert {row.id: (row.round_no, row.prediction) for row in rerun_rows} == selections


def test_campaign_with_default_settings_writes_selections_and_progress(
    spark, medium_dir, usable, tmp_path
):
    rows = modelling.screening_campaign(spark, medium_dir, str(tmp_path)).collect()
    assert {row.compound_id: row.activity for row in rows} == {
        key: row["activity"] for key, row in usable.items()
    }
    assert_same_rows(spark.read.parquet(str(tmp_path / "picks")), rows)
    batch_size = math.ceil(len(rows) / 20)
    actives_by_round = Counter(r.round_no for r in rows if r.activity >= 7)
    cumulative_recall = [
        sum(actives_by_round[n] for n in range(last_round + 1))
        / actives_by_round.total()
        for last_round in range(4)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "progress")),
        [
            (
                n,
                batch_size,
                actives_by_round[n],
                batch_size * (n + 1),
                cumulative_recall[n],
            )
            for n in range(4)
        ],
    )
    assert cumulative_recall[3] - cumulative_recall[0] > 1.5 * 3 * batch_size / len(
        rows
    )
