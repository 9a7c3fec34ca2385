"""Jobs that compute descriptors and fingerprints from the library's structures."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.functions.rules import RULE_COLUMNS, get_flag_column
from ligandry.operators import profiling, reporting
from ligandry.operators.descriptors import ALL_COLUMNS, DescriptorCalculator
from ligandry.operators.fingerprints import Fingerprinter
from ligandry.operators.library import load_compounds
from ligandry.operators.scaffolds import scaffold_frequencies
from ligandry.plans import inputs
from ligandry.projects.fingerprint_sets import FingerprintSet
from ligandry.projects.steps import write_passing
from ligandry.session import materialize, resolve_output_dir
from ligandry.sources.storage import write_table
from ligandry.sources.tables import read_table


def descriptor_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the library and write compound identifiers, 15 descriptors and four rule columns."""
    entries = read_table(spark, data_dir, "smiles_list").select(
        "source_pos", "input_smiles"
    )
    library = load_compounds(
        spark, entries, describer=inputs.load_descriptor_calculator(spark, data_dir)
    )
    descriptors = library.compounds.selectExpr(
        "compound_id", "compound_name", "smiles", *ALL_COLUMNS
    )
    output_dir = resolve_output_dir(spark, output, "descriptors")
    write_table(library.rejects, output_dir, "rejects")
    return write_table(descriptors, output_dir, "descriptors")


def drug_like_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    criteria: str = "lipinski",
) -> DataFrame:
    """Write the compounds that pass a drug-likeness rule, preserving their full-library ids."""
    output_columns = ["molwt", "lipinski_violations"]
    calculator = inputs.load_descriptor_calculator(
        spark, data_dir, [*output_columns, get_flag_column(criteria)]
    )
    entries = read_table(spark, data_dir, "smiles_list").select(
        "source_pos", "input_smiles"
    )
    library = load_compounds(spark, entries, describer=calculator)
    output_dir = resolve_output_dir(spark, output, "filter")
    write_table(library.rejects, output_dir, "rejects")
    subset = write_passing(library.compounds, criteria, output_dir)
    return subset.select(
        "compound_id", "source_pos", "compound_name", "smiles", *output_columns
    )


def _compute_descriptors(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        DescriptorCalculator(columns=columns)
        .describe(inputs.entries(spark, data_dir))
        .drop("input_smiles")
    )


def _compute_descriptors_with_atom_types(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    calculator = inputs.load_descriptor_calculator(spark, data_dir, columns)
    return calculator.describe(inputs.entries(spark, data_dir)).drop("input_smiles")


def descriptor_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute molecular weight, atom counts and the fraction of sp3 carbons."""
    return _compute_descriptors(
        spark, data_dir, "molwt", "heavyatomcount", "numheteroatoms", "fractioncsp3"
    )


def descriptor_logp_mr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logP and molar refractivity from the contributions in the ``atom_types`` table."""
    return _compute_descriptors_with_atom_types(spark, data_dir, "logp", "molmr")


def descriptor_published_logp_mr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wildman-Crippen logP and molar refractivity, comparable with other tools."""
    return _compute_descriptors(spark, data_dir, "logp", "molmr")


def descriptor_hbond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hydrogen bond donors and acceptors."""
    return _compute_descriptors(spark, data_dir, "numhdonors", "numhacceptors")


def descriptor_tpsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topological polar surface area (TPSA), an indicator of membrane permeability."""
    return _compute_descriptors(spark, data_dir, "tpsa")


def descriptor_rotatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rotatable bonds, a measure of flexibility."""
    return _compute_descriptors(spark, data_dir, "numrotatablebonds")


def descriptor_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, aromatic and aliphatic ring counts."""
    return _compute_descriptors(
        spark, data_dir, "ringcount", "numaromaticrings", "numaliphaticrings"
    )


def descriptor_balaban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Balaban's J index, a measure of compactness and branching."""
    return _compute_descriptors(spark, data_dir, "balabanj")


def descriptor_bertz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bertz structural complexity index."""
    return _compute_descriptors(spark, data_dir, "bertzct")


def _write_fingerprints(
    spark: SparkSession, data_dir: str, output: str | None, fingerprinter: Fingerprinter
) -> DataFrame:
    fingerprints = fingerprinter.fingerprint(
        inputs.entries(spark, data_dir), "source_pos"
    )
    output_dir = resolve_output_dir(spark, output, "fingerprints")
    return FingerprintSet(fingerprints, fingerprinter).save(output_dir).prints


def fp_circular(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: int = 2,
    n_bits: int = 2048,
) -> DataFrame:
    """Write circular (Morgan) fingerprints, the usual choice for similarity."""
    fingerprints = _write_fingerprints(
        spark, data_dir, output, Fingerprinter("circular", radius, n_bits)
    )
    return fingerprints.drop("fp_spec")


def fp_path(
    spark: SparkSession, data_dir: str, output: str | None = None, n_bits: int = 2048
) -> DataFrame:
    """Write subgraph fingerprints, in which a fragment's bits are a subset of its parent's."""
    fingerprints = _write_fingerprints(
        spark, data_dir, output, Fingerprinter("path", n_bits=n_bits)
    )
    return fingerprints.drop("fp_spec")


def fp_keys(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write structural key fingerprints for the substructure patterns in ``key_patterns``."""
    fingerprints = _write_fingerprints(
        spark, data_dir, output, inputs.load_key_fingerprinter(spark, data_dir)
    )
    return fingerprints.selectExpr(
        "source_pos", "on_bits AS key_bits", "size(on_bits) AS n_on"
    )


def fp_published_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write MACCS keys using the published numbering, comparable with other tools."""
    fingerprints = _write_fingerprints(spark, data_dir, output, Fingerprinter("maccs"))
    return fingerprints.selectExpr(
        "source_pos", "on_bits AS key_bits", "size(on_bits) AS n_on"
    )


def library_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = "library",
    file_name: str | None = None,
) -> DataFrame:
    """Write a text report on the library's size, drug-likeness, descriptors and scaffolds."""
    calculator = inputs.load_descriptor_calculator(
        spark, data_dir, [*profiling.KEY_DESCRIPTORS, *RULE_COLUMNS]
    )
    descriptors = calculator.describe(inputs.entries(spark, data_dir), "scaffold")
    descriptors = materialize(descriptors.drop("input_smiles"))
    output_dir = resolve_output_dir(spark, output, "report")
    frequencies = materialize(scaffold_frequencies(descriptors))
    return reporting.write_report(
        descriptors, frequencies, output_dir, project, file_name
    )


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = "library",
) -> DataFrame:
    """Write the six tables that back the library dashboard, for use with any plotting tool."""
    extra_columns = ["bertzct", "heavyatomcount", "lipinski_violations", "drug_like"]
    descriptors = _compute_descriptors_with_atom_types(
        spark, data_dir, *profiling.CORRELATED_DESCRIPTORS, *extra_columns
    )
    output_dir = resolve_output_dir(spark, output, "dashboard")
    return reporting.write_dashboard(
        materialize(descriptors), "source_pos", output_dir, project
    )
