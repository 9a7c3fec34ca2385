"""Streaming jobs that maintain summary tables. Each ``track_`` job has a matching table getter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ligandry.functions.sql import finite_or_null, utc_date
from ligandry.operators.decoding import decode_valid_structures
from ligandry.operators.descriptors import with_rule_flags
from ligandry.operators.labels import get_valid_measurements
from ligandry.operators.scaffolds import scaffold_frequencies
from ligandry.operators.screening import LOOSE_THRESHOLD, TOP_N, screen, top_hits
from ligandry.operators.skew import Lookup
from ligandry.session import repartition_for_compute
from ligandry.sources.keyed_table import KeyedTable
from ligandry.streaming.progress import each_batch


def _upsert_changes(
    aggregate: DataFrame, table: KeyedTable, output_dir: str
) -> DataStreamWriter:
    return each_batch(aggregate, output_dir, lambda batch_df, _: table.upsert(batch_df))


def get_structure_registry_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = """source_pos bigint, supplier string, listed_at timestamp, n_entries bigint,
        smiles string"""
    return KeyedTable(spark, f"{output_dir}/registry", ["smiles"], schema=schema)


def track_structures(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Track each distinct structure's entry count and earliest entry; null timestamps sort last."""
    earliest = (
        "min(struct(listed_at IS NULL AS undated, listed_at, source_pos, supplier))"
    )
    structures = (
        decode_valid_structures(repartition_for_compute(entries), "smiles")
        .groupBy("smiles")
        .agg(F.expr(f"{earliest} AS first"), F.expr("count(*) AS n_entries"))
        .select(
            "first.source_pos",
            "first.supplier",
            "first.listed_at",
            "n_entries",
            "smiles",
        )
    )
    return _upsert_changes(
        structures,
        get_structure_registry_table(entries.sparkSession, output_dir),
        output_dir,
    )


def get_scaffold_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "scaffold string, n_compounds bigint, first_pos bigint"
    return KeyedTable(
        spark, f"{output_dir}/scaffold_counts", ["scaffold"], schema=schema
    )


def track_scaffolds(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Track the compound count and minimum source position of each scaffold."""
    counts = scaffold_frequencies(
        decode_valid_structures(repartition_for_compute(entries), "scaffold")
    )
    return _upsert_changes(
        counts, get_scaffold_counts_table(entries.sparkSession, output_dir), output_dir
    )


def get_daily_rule_rates_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = """registered_on date, n_compounds bigint, n_drug_like bigint, n_veber bigint,
        n_lead_like bigint, mean_molwt double"""
    return KeyedTable(
        spark, f"{output_dir}/daily_rule_rates", ["registered_on"], schema=schema
    )


def track_rule_rates(descriptors: DataFrame, output_dir: str) -> DataStreamWriter:
    """Track rule pass counts and mean molecular weight per UTC day of ``registered_at``."""
    daily_stats = (
        with_rule_flags(descriptors.where("registered_at IS NOT NULL"))
        .groupBy(F.expr(f"{utc_date('registered_at')} AS registered_on"))
        .agg(
            F.expr("count(*) AS n_compounds"),
            F.expr("count_if(drug_like) AS n_drug_like"),
            F.expr("count_if(veber_compliant) AS n_veber"),
            F.expr("count_if(lead_like) AS n_lead_like"),
            F.expr(f"avg({finite_or_null('molwt')}) AS mean_molwt"),
        )
    )
    return _upsert_changes(
        daily_stats,
        get_daily_rule_rates_table(descriptors.sparkSession, output_dir),
        output_dir,
    )


def get_labels_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "source_pos bigint, n_measurements bigint, activity double, last_measured_at timestamp"
    return KeyedTable(spark, f"{output_dir}/labels", ["source_pos"], schema=schema)


def track_labels(
    activities: DataFrame, structures: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Track the mean activity of each measured library structure, counting each measurement once.

    ``structures`` is a static table with one ``source_pos`` per canonical ``smiles``.
    """
    table = get_labels_table(activities.sparkSession, output_dir)
    mean_activities = (
        get_valid_measurements(activities)
        .groupBy("smiles")
        .agg(
            F.expr("count(*) AS n_measurements"),
            F.expr("avg(activity) AS activity"),
            F.expr("max(measured_at) AS last_measured_at"),
        )
    )

    def upsert_labels(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            Lookup.store(batch_df).join_to(structures, ["smiles"]).drop("smiles")
        )

    return each_batch(mean_activities, output_dir, upsert_labels)


def get_hits_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "query_id bigint, compound_id bigint, similarity double, hit_rank int"
    return KeyedTable(
        spark, f"{output_dir}/hits", ["query_id", "compound_id"], schema=schema
    )


def track_hits(
    fingerprints: DataFrame,
    queries: DataFrame,
    output_dir: str,
    threshold: float = LOOSE_THRESHOLD,
    top_n: int = TOP_N,
) -> DataStreamWriter:
    """Track the top hits for a fixed set of queries. The hits table is the only state required."""
    table = get_hits_table(fingerprints.sparkSession, output_dir)

    def merge_hits(batch_df: DataFrame, _: int) -> None:
        existing_hits = table.read().drop("hit_rank")
        new_hits = screen(batch_df, queries, threshold).select(existing_hits.columns)
        table.replace(top_hits(existing_hits.union(new_hits).distinct(), top_n))

    return each_batch(fingerprints, output_dir, merge_hits)
