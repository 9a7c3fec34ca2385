"""Jobs that train, evaluate and apply activity models."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.functions.sql import all_finite, is_present
from ligandry.models import campaigns, features, forest, node_table, scoring, training
from ligandry.models.forest import ForestSettings
from ligandry.models.splits import TEST_FRACTION, RandomOrder, held_out
from ligandry.operators import design, matched_pairs
from ligandry.operators.labels import attach_labels
from ligandry.operators.scaffolds import scaffold_frequencies
from ligandry.operators.skew import salted_join
from ligandry.plans import inputs
from ligandry.session import materialize, resolve_output_dir, repartition_for_compute
from ligandry.sources.storage import create_small_dataframe, write_table
from ligandry.sources.tables import read_table_for_compute, read_table

# Fingerprints have thousands of mostly sparse bits, so sample the features at each split.
FINGERPRINT_FOREST = ForestSettings(
    min_leaf_rows=5, features_per_split="sqrt", trees_per_grove=25
)

_EXPLANATION_SCHEMA = """compound_id bigint, feature string, feature_value double,
    contribution double, baseline double, prediction double"""


def _build_training_rows(
    spark: SparkSession, data_dir: str, compounds: DataFrame, *alike: str
) -> DataFrame:
    activities = read_table(spark, data_dir, "activities")
    calculator = inputs.load_descriptor_calculator(spark, data_dir, DESCRIPTORS)
    return scoring.training_rows(compounds, activities, calculator, *alike)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_compute(spark, data_dir, "candidates").select(
        "candidate_id", "input_smiles"
    )


def _write_predictions_and_metrics(
    scored: DataFrame, folder: str, group: str, *keys: str
) -> DataFrame:
    """Write ``predictions`` and per-group regression ``metrics``, and return the predictions."""
    predictions = scored.select(*keys, "activity", group, "prediction")
    saved_predictions = write_table(predictions, folder, "predictions")
    write_table(
        training.regression_metrics(saved_predictions, group), folder, "metrics"
    )
    return saved_predictions


def qsar_train(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_FRACTION,
    max_depth: int = ForestSettings.max_depth,
) -> DataFrame:
    """Train a model from SMILES and measured activities, and save it with train/test metrics."""
    labelled = _build_training_rows(
        spark, data_dir, inputs.compounds(spark, data_dir, "smiles")
    )
    settings = ForestSettings(max_depth=max_depth)
    training_result = training.train(
        labelled, "source_pos", settings=settings, test_share=test_share
    )
    return training_result.write(resolve_output_dir(spark, output, "model"))


def qsar_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score all candidates with the saved ``model``, training and saving one if none is given."""
    output_dir = resolve_output_dir(spark, output, "predictions")
    if model is None:
        qsar_train(spark, data_dir, output_dir)
    saved_model = forest.load_model(spark, model or f"{output_dir}/model")
    calculator = inputs.load_descriptor_calculator(
        spark, data_dir, saved_model.features.names
    )
    scored = scoring.predict_activity(
        _candidates(spark, data_dir), saved_model, calculator
    )
    columns = ["candidate_id", "is_valid", "imputed", "prediction"]
    return write_table(scored.select(columns), output_dir, "predictions")


def candidate_shortlist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Shortlist novel, drug-like candidates with high predicted activity, one per scaffold."""
    compounds = materialize(inputs.compounds(spark, data_dir, "smiles"))
    if model is None:
        qsar_model = training.train(
            _build_training_rows(spark, data_dir, compounds), "source_pos"
        ).model
    else:
        qsar_model = forest.load_model(spark, model)
    calculator = inputs.load_descriptor_calculator(spark, data_dir)
    keys = ["smiles", "scaffold"]
    scored = scoring.predict_activity(
        _candidates(spark, data_dir), qsar_model, calculator, *keys
    )
    scored = materialize(
        scored.select("candidate_id", *keys, "drug_like", "prediction")
    )
    output_dir = resolve_output_dir(spark, output, "shortlist")
    ranked = write_table(
        scoring.rank_shortlist(scored, compounds), output_dir, "eligible"
    )
    write_table(ranked.where("shortlist_rank IS NOT NULL"), output_dir, "shortlist")
    return ranked.select("candidate_id", "scaffold_id", "prediction", "shortlist_rank")


def analogue_design(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Generate new analogues of actives by swapping a substituent for its best replacement.

    Writes ``replacements``, and ``analogues`` with descriptors and predictions. Scoring uses the
    saved ``model``; if none is given, one is trained and saved first.
    """
    output_dir = resolve_output_dir(spark, output, "design")
    compounds = materialize(inputs.compounds(spark, data_dir, "smiles", "flat_smiles"))
    if model is None:
        training.train(
            _build_training_rows(spark, data_dir, compounds), "source_pos"
        ).write(output_dir)
    saved_model = forest.load_model(spark, model or f"{output_dir}/model")

    labelled = attach_labels(compounds, read_table(spark, data_dir, "activities"))
    labelled_entries = labelled.join(inputs.entries(spark, data_dir), "source_pos")
    cuts = materialize(matched_pairs.single_cuts(labelled_entries))
    substitution_effects = matched_pairs.exchange_effects(
        matched_pairs.matched_pairs(cuts)
    )
    replacements = write_table(
        design.best_replacements(substitution_effects), output_dir, "replacements"
    )
    analogues = design.new_analogues(cuts, replacements, compounds)
    descriptors = inputs.load_descriptor_calculator(spark, data_dir).describe(
        repartition_for_compute(analogues), text="smiles"
    )
    return write_table(
        saved_model.predict(descriptors), output_dir, "analogues"
    ).select(
        "source_pos",
        "atom_no",
        "smiles",
        "expected_activity",
        "molwt",
        "drug_like",
        "prediction",
    )


def qsar_scaffold_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate generalisation to unseen chemistry using a scaffold-based train/test split."""
    compounds = materialize(inputs.compounds(spark, data_dir, "smiles", "scaffold"))
    labelled = _build_training_rows(spark, data_dir, compounds, "scaffold")
    labelled = salted_join(
        labelled, scaffold_frequencies(compounds), ["scaffold"], "source_pos"
    )
    training_result = training.train_with_group_holdout(
        materialize(labelled), "source_pos", "first_pos"
    )
    scored = training_result.predict(training_result.rows)
    output_dir = resolve_output_dir(spark, output, "holdout")
    return _write_predictions_and_metrics(
        scored, output_dir, "split_name", "source_pos", "first_pos"
    )


def _read_descriptor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_collection(spark, data_dir).selectExpr(
        "compound_id", *DESCRIPTORS, "activity"
    )


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        features.filter_complete_rows(_read_descriptor_rows(spark, data_dir))
    )


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the collection's complete labelled rows into reproducible training and test sets."""
    splitter = RandomOrder(
        features.filter_complete_rows(_read_descriptor_rows(spark, data_dir)),
        "compound_id",
    )
    return splitter.train_and_test().selectExpr(
        "compound_id",
        f"{features.zero_filled_values_sql()} AS features",
        "activity",
        "split_name",
        f"{held_out(splitter.n_rows)}L AS n_test",
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features, imputing missing descriptors with 0 and flagging imputed rows."""
    feature_rows = inputs.read_collection(spark, data_dir).selectExpr(
        "compound_id",
        f"{features.zero_filled_values_sql()} AS features",
        f"{features.missing_count_sql()} AS n_imputed",
    )
    return feature_rows.selectExpr("*", "n_imputed > 0 AS imputed")


def qsar_score_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the complete labelled rows, then score the entire collection."""
    training_result = training.train(
        _read_complete_rows(spark, data_dir), "compound_id"
    )
    output_dir = resolve_output_dir(spark, output, "collection_scores")
    forest.save_model(spark, training_result.model, f"{output_dir}/model")
    is_incomplete = f"NOT ({all_finite([*DESCRIPTORS, 'activity'])})"
    incomplete_rows = _read_descriptor_rows(spark, data_dir).where(is_incomplete)
    scored = training_result.predict(
        training_result.rows.unionByName(incomplete_rows, allowMissingColumns=True)
    ).selectExpr(
        "compound_id",
        "split_name IS NOT NULL AS usable",
        "split_name",
        f"{features.missing_count_sql()} > 0 AS imputed",
        "prediction",
    )
    return write_table(scored, output_dir, "predictions")


def qsar_forest_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the collection's activity model as a portable table of tree nodes.

    Writes the ``model``, its ``metrics``, and ``predictions`` computed from the saved table.
    """
    output_dir = resolve_output_dir(spark, output, "forest")
    training.train(_read_complete_rows(spark, data_dir), "compound_id").write(
        output_dir
    )
    nodes = create_small_dataframe(spark, [], node_table.SCHEMA)
    if forest.has_model(spark, f"{output_dir}/model"):
        saved_model = forest.load_model(spark, f"{output_dir}/model")
        scored = saved_model.predict(_read_descriptor_rows(spark, data_dir))
        write_table(
            scored.select("compound_id", "prediction"), output_dir, "predictions"
        )
        nodes = saved_model.nodes.rows
    return nodes.drop("feature_no", "error_removed")


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute each descriptor's contribution to the prediction for each stored compound.

    Uses the saved ``model``; if none is given, one is trained on the collection and saved first.
    """
    output_dir = resolve_output_dir(spark, output, "explanations")
    if model is None:
        trained_model = training.train(
            _read_complete_rows(spark, data_dir), "compound_id"
        ).model
        forest.save_model(spark, trained_model, f"{output_dir}/model")
        if trained_model is None:
            return write_table(
                create_small_dataframe(spark, [], _EXPLANATION_SCHEMA),
                output_dir,
                "contributions",
            )
    saved_model = forest.load_model(spark, model or f"{output_dir}/model")
    compounds = read_table_for_compute(spark, data_dir, "external_descriptors")
    contributions = saved_model.explain(
        compounds.select("compound_id", *DESCRIPTORS), "compound_id"
    )
    return write_table(contributions, output_dir, "contributions")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank descriptors by feature importance in the collection's activity model."""
    training_result = training.train(
        _read_complete_rows(spark, data_dir), "compound_id"
    )
    return forest.importances(spark, training_result.model)


def qsar_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation on labelled compounds and return out-of-fold predictions."""
    scored = training.cross_validate(
        _read_complete_rows(spark, data_dir), "compound_id", n_folds
    )
    return _write_predictions_and_metrics(
        scored, resolve_output_dir(spark, output, "folds"), "fold_no", "compound_id"
    )


def qsar_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth and leaf size on a validation set, then test and save the best model."""
    best_model, trials = training.tune(
        _read_complete_rows(spark, data_dir), "compound_id"
    )
    forest.save_model(
        spark, best_model, f"{resolve_output_dir(spark, output, 'tuning')}/model"
    )
    return trials


def qsar_prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Predict activity with prediction intervals at the requested ``coverage``."""
    descriptors = _read_descriptor_rows(spark, data_dir).where(all_finite(DESCRIPTORS))
    unlabelled = descriptors.where(f"NOT {is_present('activity')}").drop("activity")
    labelled = _read_complete_rows(spark, data_dir)
    return training.predict_with_intervals(
        labelled, unlabelled, "compound_id", coverage
    ).select(
        "compound_id",
        "activity",
        "split_name",
        "prediction",
        "activity_low",
        "activity_high",
    )


def qsar_from_fingerprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the activity model on fingerprint bits instead of descriptors."""
    labelled = inputs.read_fingerprints_with_activity(spark, data_dir, "inner").where(
        "size(on_bits) > 0"
    )
    bit_features = features.Features.bits_of(labelled)
    training_result = training.train(
        labelled, "compound_id", bit_features, FINGERPRINT_FOREST
    )
    output_dir = resolve_output_dir(spark, output, "fingerprint_model")
    forest.save_model(spark, training_result.model, f"{output_dir}/model")
    return _write_predictions_and_metrics(
        training_result.predict(training_result.rows),
        output_dir,
        "split_name",
        "compound_id",
    )


def screening_campaign(
    spark: SparkSession, data_dir: str, output: str | None = None, n_rounds: int = 3
) -> DataFrame:
    """Simulate model-guided batch screening to measure how much sooner it finds actives."""
    output_dir = resolve_output_dir(spark, output, "campaign")
    simulation = campaigns.simulate_campaign(
        _read_complete_rows(spark, data_dir), "compound_id", n_rounds
    )
    picks = simulation.select("compound_id", "activity", "round_no", "prediction")
    saved_picks = write_table(picks, output_dir, "picks")
    write_table(campaigns.summarise_progress(saved_picks), output_dir, "progress")
    return saved_picks
