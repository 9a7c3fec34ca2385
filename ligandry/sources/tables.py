"""Schemas and readers for the input tables, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.session import repartition_for_compute
from ligandry.sources import storage

SCHEMAS = {
    "smiles_list": """source_pos bigint, input_smiles string, supplier string, order_code string,
        listed_at timestamp""",
    "smiles_lines": "line_id bigint, file_name string, supplier string, line_text string",
    "sdf_records": "record_id bigint, file_name string, supplier string, record_text string",
    "library_changes": """change_id bigint, source_pos bigint, change_kind string,
        input_smiles string, supplier string, changed_at timestamp""",
    "activities": """measurement_id bigint, smiles string, activity double, lab string,
        measured_at timestamp""",
    "candidates": "candidate_id bigint, input_smiles string, submitted_at timestamp",
    "external_descriptors": """compound_id bigint, compound_name string, sublibrary string,
        molwt double, logp double, numhdonors int, numhacceptors int, tpsa double,
        numrotatablebonds int, numaromaticrings int, numaliphaticrings int, numheteroatoms int,
        fractioncsp3 double, heavyatomcount int, ringcount int, molmr double, balabanj double,
        bertzct double, activity double, registered_at timestamp""",
    "external_fingerprints": "compound_id bigint, fp_spec string, on_bits array<int>",
    "screen_queries": "query_id bigint, query_name string, input_smiles string",
    "external_queries": "query_id bigint, query_name string, fp_spec string, on_bits array<int>",
    "atom_types": """type_id bigint, symbol string, aromatic boolean, charge int, h_count int,
        min_hetero int, unsaturated boolean, logp_share double, mr_share double""",
    "key_patterns": """key_bit bigint, atom_symbols array<string>, bond_types array<string>,
        min_count int""",
}

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_for_compute(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-bound per-row work, such as decoding.

    Repartition the table if its size suggests fewer row groups than cores. Larger tables already
    have enough parallelism and are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        storage.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        < n_cores * _ROW_GROUP_BYTES
    ):
        return repartition_for_compute(df)
    return df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files added to its directory."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
