"""Jobs that filter and summarise a stored descriptor table."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.functions.rules import CRITERIA, RULE_COLUMNS, get_flag_column
from ligandry.models import space
from ligandry.operators import profiling
from ligandry.operators.fingerprints import normalise_fingerprints
from ligandry.plans import inputs
from ligandry.session import resolve_output_dir
from ligandry.sources.storage import write_table
from ligandry.sources.tables import read_table


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule of five, Veber's rule and the lead-like rule to every compound."""
    return inputs.read_flagged_collection(spark, data_dir).select(
        "compound_id", *RULE_COLUMNS
    )


def filter_by_rule(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    criteria: str = ",".join(CRITERIA),
) -> DataFrame:
    """Write the subset that passes each listed rule, with descriptors and fingerprints."""
    flag_cols = {name: get_flag_column(name) for name in criteria.split(",")}
    passed_rules_sql = ", ".join(
        f"IF({flag}, '{name}', NULL)" for name, flag in flag_cols.items()
    )
    fingerprints = read_table(spark, data_dir, "external_fingerprints").dropDuplicates(
        ["compound_id"]
    )
    subsets = (
        inputs.read_flagged_collection(spark, data_dir)
        .where(" OR ".join(flag_cols.values()))
        .join(normalise_fingerprints(fingerprints), "compound_id", "left")
        .selectExpr(
            "*",
            "array_size(on_bits) AS n_on",
            f"explode(array({passed_rules_sql})) AS criteria",
        )
        .where("criteria IS NOT NULL")
    )
    saved_subsets = write_table(
        subsets, resolve_output_dir(spark, output, "subsets"), "subsets", "criteria"
    )
    return saved_subsets.select("criteria", "compound_id", "compound_name", "n_on")


def rule_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate of each rule per sublibrary."""
    return profiling.pass_rates(
        inputs.read_flagged_collection(spark, data_dir), "sublibrary"
    )


def violation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compounds by number of rule-of-five violations."""
    return profiling.violation_counts(inputs.read_flagged_collection(spark, data_dir))


def descriptor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the six key descriptors, with exact quartiles."""
    return profiling.summary_statistics(inputs.read_collection(spark, data_dir))


def approx_descriptor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all descriptors per sublibrary in a single scan."""
    return profiling.approximate_quantiles(
        inputs.read_collection(spark, data_dir), "sublibrary"
    )


def molwt_histogram(spark: SparkSession, data_dir: str, n_bins: int = 30) -> DataFrame:
    """Build a molecular weight histogram with equal-width bins over the observed range."""
    return profiling.histogram(inputs.read_collection(spark, data_dir), "molwt", n_bins)


def descriptor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between five main descriptors."""
    return profiling.correlations(inputs.read_collection(spark, data_dir))


def chemical_space_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compounds per logP/TPSA grid cell, for collections too large to plot directly."""
    return profiling.space_grid(inputs.read_flagged_collection(spark, data_dir))


def complexity_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise molecular complexity by heavy atom count."""
    return profiling.complexity_profile(inputs.read_collection(spark, data_dir))


def chemical_space_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each compound onto the first two principal components of the descriptors."""
    return space.compute_pca_projection(inputs.read_collection(spark, data_dir))


def descriptor_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Cluster compounds by their descriptors and write the per-cluster means."""
    assignments, profiles = space.cluster_by_properties(
        inputs.read_collection(spark, data_dir), k
    )
    write_table(
        profiles.coalesce(1),
        resolve_output_dir(spark, output, "clusters"),
        "cluster_profiles",
    )
    return assignments
