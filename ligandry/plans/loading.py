"""Jobs that ingest, validate and deduplicate chemical structures."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.operators import parents, registry, sourcing
from ligandry.operators.changes import StoredLibrary
from ligandry.operators.decoding import (
    explode_atoms,
    explode_bonds,
    decode_smiles,
    decode_valid_structures,
)
from ligandry.operators.descriptors import DescriptorCalculator
from ligandry.operators.library import load_compounds
from ligandry.operators.skew import salted_join
from ligandry.plans import inputs
from ligandry.projects.steps import write_invalid
from ligandry.session import materialize, resolve_output_dir, repartition_for_compute
from ligandry.sources.storage import write_table
from ligandry.sources.structure_files import read_sdf_files
from ligandry.sources.tables import read_table_for_compute, read_table


def load_smiles_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the SMILES list, assign compound IDs and names, and quarantine invalid entries."""
    library = load_compounds(spark, read_table(spark, data_dir, "smiles_list"))
    compounds = library.write(
        resolve_output_dir(spark, output, "smiles_list")
    ).compounds
    return compounds.select(
        "compound_id", "source_pos", "compound_name", "input_smiles", "smiles"
    )


def load_smiles_folder(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load a directory of tab-separated SMILES files, recording source file and line number."""
    descriptor_cols = ["heavyatomcount"]
    library = load_compounds(
        spark, path, "smiles", DescriptorCalculator(columns=descriptor_cols)
    )
    compounds = library.write(
        resolve_output_dir(spark, output, "smiles_files")
    ).compounds
    return compounds.select(
        "compound_id",
        "file_name",
        "line_no",
        "compound_name",
        *descriptor_cols,
        "smiles",
    )


def load_sdf_folder(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load a directory of SDF files, recording source file and record number."""
    descriptor_cols = ["heavyatomcount", "n_hydrogens", "net_charge"]
    library = load_compounds(
        spark, path, "sdf", DescriptorCalculator(columns=descriptor_cols)
    )
    compounds = library.write(resolve_output_dir(spark, output, "sdf_files")).compounds
    return compounds.select(
        "compound_id",
        "file_name",
        "record_no",
        "compound_name",
        *descriptor_cols,
        "smiles",
    )


def _decode_all_sources(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    table_names = ("smiles_list", "smiles_lines", "sdf_records")
    return registry.decode_sources(
        *[read_table_for_compute(spark, data_dir, name) for name in table_names], *parts
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows from all three sources, with the rejection reason."""
    rejects = _decode_all_sources(spark, data_dir).where("error IS NOT NULL")
    output_dir = resolve_output_dir(spark, output, "rejects")
    quarantined = write_table(
        rejects.withColumnRenamed("error", "reason"), output_dir, "quarantine"
    )
    return quarantined.drop("original_text")


def merged_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the three sources into one deduplicated structure registry.

    Stereochemistry is ignored because the SDF source lacks it. The ``links`` table maps each valid
    source row to its registry entry, with ``smiles`` as the join key.
    """
    output_dir = resolve_output_dir(spark, output, "registry")
    valid_rows = _decode_all_sources(spark, data_dir, "flat_smiles").where(
        "error IS NULL"
    )
    links = valid_rows.selectExpr(
        "source_table", "row_id", "supplier", "flat_smiles AS smiles"
    )
    merged = registry.merge_origins(write_table(links, output_dir, "links"))
    return write_table(merged, output_dir, "registry")


def library_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the library with descriptors, then upsert changes, recomputing only changed rows."""
    output_dir = resolve_output_dir(spark, output, "upsert")
    library = StoredLibrary(
        spark,
        f"{output_dir}/library",
        inputs.load_descriptor_calculator(spark, data_dir),
    )
    library.start_from(inputs.entries(spark, data_dir, "supplier"))
    write_table(
        library.apply(read_table(spark, data_dir, "library_changes")),
        output_dir,
        "quarantine",
    )
    library.table.compact()
    columns = [
        "source_pos",
        "input_smiles",
        "supplier",
        "change_id",
        "molwt",
        "drug_like",
    ]
    return library.entries().select(columns)


def parent_library(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Strip counter-ions and solvents so salt forms are grouped and evaluated as one compound.

    Writes ``rejects``, ``parents`` with descriptors, and ``links`` mapping entries to parents.
    """
    output_dir = resolve_output_dir(spark, output, "parents")
    entries = read_table(spark, data_dir, "smiles_list").select(
        "source_pos", "input_smiles"
    )
    library = load_compounds(spark, entries, keys=parents.PARTS)
    write_table(library.rejects, output_dir, "rejects")
    desalted = materialize(parents.with_parents(library.compounds))
    distinct_parents = repartition_for_compute(parents.distinct_parents(desalted))
    descriptors = inputs.load_descriptor_calculator(spark, data_dir).describe(
        distinct_parents, text="parent_smiles"
    )
    parent_cols = ["parent_smiles", "parent_pos", "n_forms", "molwt", "drug_like"]
    descriptors = write_table(descriptors, output_dir, "parents").select(parent_cols)
    links = salted_join(desalted, descriptors, ["parent_smiles"], "source_pos").select(
        *["source_pos", "parent_pos", "parent_smiles", "n_removed", "n_neutralised"],
        *parent_cols[2:],
    )
    return write_table(links, output_dir, "links")


def atom_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per atom, with hydrogen count, charge, ring membership and aromaticity."""
    return explode_atoms(inputs.entries(spark, data_dir), "source_pos")


def bond_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bond, with bond type and ring membership."""
    return explode_bonds(inputs.entries(spark, data_dir), "source_pos")


def structure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries by canonical SMILES to identify duplicate structures."""
    groups = registry.group_structures(
        decode_valid_structures(inputs.entries(spark, data_dir), "smiles")
    )
    return groups.select("first_pos", "n_compounds", "n_spellings", "smiles")


def candidate_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate by whether its structure or scaffold is already in the library."""
    keys = ("smiles", "scaffold")
    candidates = decode_smiles(
        read_table_for_compute(spark, data_dir, "candidates"), *keys
    )
    return registry.classify_novelty(
        materialize(candidates.select("candidate_id", *keys)),
        materialize(inputs.compounds(spark, data_dir, *keys)),
    )


def candidate_sourcing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalogues: str | None = None,
) -> DataFrame:
    """Match candidates to in-stock offers using the data fields of supplier SDF files.

    ``catalogues`` is the SDF directory and defaults to ``<data_dir>/catalogues``. Writes
    ``data_fields``, ``order_list``, ``unavailable`` (valid candidates with no offer),
    ``rejected_records`` and ``rejected_candidates``.
    """
    output_dir = resolve_output_dir(spark, output, "sourcing")
    records = read_sdf_files(
        spark, catalogues or f"{data_dir}/catalogues", with_fields=True
    )
    catalogue = materialize(sourcing.decode_catalogue(records))
    write_invalid(catalogue, records.columns, output_dir, "rejected_records")
    write_table(sourcing.explode_fields(catalogue), output_dir, "data_fields")

    raw_candidates = read_table_for_compute(spark, data_dir, "candidates").select(
        "candidate_id", "input_smiles"
    )
    candidates = materialize(decode_smiles(raw_candidates, "flat_smiles"))
    write_invalid(candidates, raw_candidates.columns, output_dir, "rejected_candidates")
    in_stock_offers = sourcing.extract_in_stock_offers(catalogue)
    with_offers = materialize(
        sourcing.attach_best_offers(candidates.drop("error"), in_stock_offers)
    )
    write_table(with_offers.where("n_offers > 0"), output_dir, "order_list")
    write_table(
        with_offers.where("n_offers = 0").select(raw_candidates.columns),
        output_dir,
        "unavailable",
    )
    offer_cols = ["file_name", "record_no", "stock_mg", "order_code"]
    return with_offers.select("candidate_id", "n_offers", *offer_cols)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by invalid entries, drug-likeness, scaffolds and exclusive structures."""
    entries = inputs.entries(spark, data_dir, "supplier")
    calculator = inputs.load_descriptor_calculator(spark, data_dir, ["drug_like"])
    descriptors = calculator.describe_all(entries, "smiles", "scaffold")
    return registry.score_suppliers(
        materialize(descriptors.select("supplier", "smiles", "scaffold", "drug_like"))
    )


def supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue overlap for each pair of suppliers."""
    entries = inputs.entries(spark, data_dir, "supplier").where("supplier IS NOT NULL")
    return registry.catalogue_overlaps(decode_valid_structures(entries, "smiles"))


def approx_library_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct structure and scaffold counts by listing month."""
    dated_entries = inputs.entries(spark, data_dir, "listed_at").where(
        "listed_at IS NOT NULL"
    )
    return registry.estimate_monthly_growth(
        decode_valid_structures(dated_entries, "smiles", "scaffold")
    )
