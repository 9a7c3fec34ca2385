"""Jobs that analyse scaffold series and the activity measurements used to prioritise them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.functions.sql import is_present
from ligandry.models.training import regression_metrics
from ligandry.operators import labels, matched_pairs, scaffolds
from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.lab_offsets import harmonise
from ligandry.plans import inputs
from ligandry.projects.steps import write_scaffold_analysis
from ligandry.session import materialize, resolve_output_dir, repartition_for_compute
from ligandry.sources.storage import report_metrics, write_table
from ligandry.sources.tables import read_table


def assign_scaffolds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each compound its scaffold: its ring systems and the linkers between them."""
    compounds = materialize(
        inputs.compounds(spark, data_dir, "scaffold", "scaffold_atoms")
    )
    return scaffolds.with_first_position(compounds).select(
        *compounds.columns, "first_pos"
    )


def scaffold_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each compound's scaffold and rank the scaffolds by compound count."""
    output_dir = resolve_output_dir(spark, output, "scaffolds")
    compounds = inputs.compounds(spark, data_dir, "scaffold", "scaffold_atoms")
    ranked = write_scaffold_analysis(
        write_table(compounds, output_dir, "scaffolds"), output_dir
    )
    return ranked.select(
        "first_pos", "scaffold", "scaffold_atoms", "n_compounds", "scaffold_rank"
    )


def scaffold_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scaffold listing all of its compounds."""
    return scaffolds.member_lists(scaffold_member_pages(spark, data_dir))


def scaffold_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each scaffold's compounds in pages of bounded size, to support any library size."""
    return scaffolds.member_pages(inputs.compounds(spark, data_dir, "scaffold"))


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each measured library structure to its mean activity on canonical SMILES."""
    compounds = inputs.compounds(spark, data_dir, "smiles")
    return labels.attach_labels(
        compounds, read_table(spark, data_dir, "activities")
    ).drop("smiles")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per lab, how many measurements are used for modelling and how many are dropped."""
    compounds = inputs.compounds(spark, data_dir, "smiles")
    return labels.audit_measurements(
        compounds, read_table(spark, data_dir, "activities")
    )


def lab_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lab against the others. Inter-lab agreement bounds expected model accuracy."""
    comparisons = labels.compare_with_other_labs(
        read_table(spark, data_dir, "activities")
    )
    metrics = regression_metrics(comparisons, "lab")
    return metrics.selectExpr("lab", "n_rows AS n_structures", "rmse", "r2")


def harmonised_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Harmonise measurements across labs by estimating and removing each lab's offset.

    Writes ``lab_offsets`` and ``labels``. The latter can replace ``activities`` in training.
    """
    output_dir = resolve_output_dir(spark, output, "harmonised")
    measurements = materialize(
        labels.canonicalise_measurements(read_table(spark, data_dir, "activities"))
    )
    is_valid = f"smiles IS NOT NULL AND {is_present('activity')}"
    n_used, n_rows = measurements.selectExpr(
        f"count_if({is_valid})", "count(*)"
    ).first()
    report_metrics(
        spark, output_dir, "measurement_summary", used=n_used, left_out=n_rows - n_used
    )
    harmonised = harmonise(measurements.where(is_valid))
    write_table(harmonised.labs, output_dir, "lab_offsets")
    labels_df = harmonised.labels.selectExpr(
        "*", "first_id AS measurement_id", "consensus AS activity"
    )
    return write_table(labels_df, output_dir, "labels").select(
        harmonised.labels.columns
    )


def scaffold_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measured activity of each scaffold series."""
    compounds = inputs.compounds(spark, data_dir, "smiles", "scaffold")
    mean_activities = labels.compute_mean_activities(
        read_table(spark, data_dir, "activities")
    )
    structures = labels.deduplicate_structures(compounds, "scaffold").join(
        mean_activities, "smiles", "left"
    )
    return scaffolds.series_activity(structures).drop("scaffold")


def series_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchase candidates: untested drug-like compounds sharing a scaffold with an active."""
    entries = inputs.entries(spark, data_dir, "supplier", "order_code")
    mean_activities = labels.compute_mean_activities(
        read_table(spark, data_dir, "activities")
    )
    structures = (
        decode_valid_structures(entries, "smiles", "scaffold")
        .groupBy("smiles")
        .agg(F.expr("min(struct(source_pos, supplier, order_code, scaffold)) AS first"))
        .select("smiles", "first.*")
        .join(mean_activities, "smiles", "left")
    )
    untested = repartition_for_compute(
        scaffolds.untested_in_active_series(materialize(structures))
    )
    descriptors = inputs.load_descriptor_calculator(
        spark, data_dir, ["drug_like"]
    ).describe(untested, text="smiles")
    columns = ["source_pos", "supplier", "order_code", "first_pos", "best_activity"]
    return (
        materialize(descriptors.select(*columns, "drug_like"))
        .where("drug_like")
        .select(columns)
    )


def matched_pair_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the activity change for each substituent replacement across all cores."""
    output_dir = resolve_output_dir(spark, output, "matched_pairs")
    entries = inputs.entries(spark, data_dir)
    labelled = label_join(spark, data_dir).join(entries, "source_pos")
    cuts = materialize(matched_pairs.single_cuts(labelled))
    pairs = write_table(matched_pairs.matched_pairs(cuts), output_dir, "pairs")
    exchanges = write_table(
        matched_pairs.exchange_effects(pairs), output_dir, "exchanges"
    )
    return exchanges.drop("mean_change")
