"""Input table readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ligandry.functions.sql import is_present
from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.descriptors import (
    ALL_COLUMNS,
    DescriptorCalculator,
    with_rule_flags,
)
from ligandry.operators.fingerprints import Fingerprinter, deduplicate_fingerprints
from ligandry.sources.tables import read_table_for_compute, read_table


def entries(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``source_pos``, ``input_smiles`` and extra columns from the SMILES list for decoding."""
    table = read_table_for_compute(spark, data_dir, "smiles_list")
    return table.select("source_pos", "input_smiles", *extra_columns)


def compounds(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return ``source_pos`` and the requested decoded fields for each valid entry."""
    return decode_valid_structures(entries(spark, data_dir), *fields).drop(
        "input_smiles"
    )


def load_descriptor_calculator(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ALL_COLUMNS
) -> DescriptorCalculator:
    return DescriptorCalculator(read_table(spark, data_dir, "atom_types"), columns)


def load_key_fingerprinter(spark: SparkSession, data_dir: str) -> Fingerprinter:
    return Fingerprinter(
        "keys", key_patterns=read_table(spark, data_dir, "key_patterns")
    )


def read_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external collection's precomputed descriptor table."""
    return read_table(spark, data_dir, "external_descriptors")


def read_flagged_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_flags(read_collection(spark, data_dir))


def read_collection_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection's fingerprints, deduplicated to one row per compound."""
    return deduplicate_fingerprints(
        read_table(spark, data_dir, "external_fingerprints")
    )


def read_fingerprints_with_activity(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    """Like ``read_collection_fingerprints``, with an 'inner' or 'left' join to finite activities."""
    labels = read_collection(spark, data_dir).select("compound_id", "activity")
    fingerprints = read_table(spark, data_dir, "external_fingerprints")
    return deduplicate_fingerprints(
        fingerprints, labels.where(is_present("activity")), how
    )
