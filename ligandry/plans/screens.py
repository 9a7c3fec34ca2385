"""Jobs that search a library or a stored collection with a table of queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.operators import screening
from ligandry.operators.containment import join_on_substructure, build_query_patterns
from ligandry.operators.decoding import decode_smiles, decode_valid_structures
from ligandry.operators.fingerprints import Fingerprinter, normalise_fingerprints
from ligandry.operators.scaffolds import best_hops
from ligandry.operators.screening import LOOSE_THRESHOLD, STRICT_THRESHOLD, TOP_N
from ligandry.operators.similarity_joins import similarity_join
from ligandry.operators.skew import salted_join
from ligandry.plans import inputs
from ligandry.projects.fingerprint_sets import FingerprintSet
from ligandry.projects.steps import write_invalid, write_screen
from ligandry.session import (
    materialize,
    resolve_output_dir,
    repartition_for_compute,
    union_all,
)
from ligandry.sources.storage import write_table
from ligandry.sources.tables import read_table_for_compute, read_table


def store_fingerprints(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str = "circular",
    radius: int = Fingerprinter.radius,
    n_bits: int = Fingerprinter.n_bits,
) -> DataFrame:
    """Compute and save library fingerprints so later screens need not read the structures."""
    patterns = read_table(spark, data_dir, "key_patterns") if kind == "keys" else None
    fingerprinter = Fingerprinter(kind, radius, n_bits, patterns)
    fingerprints = fingerprinter.fingerprint(
        inputs.entries(spark, data_dir), "source_pos"
    )
    output_dir = resolve_output_dir(spark, output, "fingerprints")
    return FingerprintSet(fingerprints, fingerprinter).save(output_dir).prints


def virtual_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = STRICT_THRESHOLD,
    top_n: int = TOP_N,
    kind: str = "circular",
    radius: int = Fingerprinter.radius,
    n_bits: int = Fingerprinter.n_bits,
    fingerprints: str | None = None,
) -> DataFrame:
    """Fingerprint raw SMILES and rank the compounds most similar to each query molecule.

    If ``fingerprints`` is the directory of a saved set, that set is screened with its own kind and
    settings, and the library's structures are not read.
    """
    output_dir = resolve_output_dir(spark, output, "screen")
    if fingerprints is None:
        store_fingerprints(spark, data_dir, output_dir, kind, radius, n_bits)
    fingerprint_set = FingerprintSet.load(spark, fingerprints or output_dir)
    queries = read_table(spark, data_dir, "screen_queries")
    return write_screen(
        fingerprint_set.rows,
        queries,
        fingerprint_set.fingerprinter,
        output_dir,
        threshold,
        top_n,
    )


def stored_fingerprint_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = LOOSE_THRESHOLD,
    top_n: int = TOP_N,
) -> DataFrame:
    """Save wide circular, path and structural key fingerprints, then screen each saved set."""
    output_dir = resolve_output_dir(spark, output, "fingerprint_sets")
    hit_dfs = []
    settings_by_kind = {
        "circular": {"radius": 3, "n_bits": 4096},
        "path": {"n_bits": 16384},
        "keys": {},
    }
    for kind, settings in settings_by_kind.items():
        store_fingerprints(spark, data_dir, f"{output_dir}/{kind}", kind, **settings)
    for kind in settings_by_kind:
        results_dir = f"{output_dir}/{kind}_screen"
        fingerprint_dir = f"{output_dir}/{kind}"
        hits = virtual_screen(
            spark, data_dir, results_dir, threshold, top_n, fingerprints=fingerprint_dir
        )
        hit_dfs.append(hits.selectExpr(f"'{kind}' AS fp_kind", "* EXCEPT (query_name)"))
    return union_all(hit_dfs)


def substructure_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find every compound that contains a query molecule or its scaffold."""
    output_dir = resolve_output_dir(spark, output, "substructures")
    queries = read_table(spark, data_dir, "screen_queries")
    write_invalid(
        decode_smiles(queries), queries.columns, output_dir, "invalid_queries"
    )
    hits = join_on_substructure(
        inputs.entries(spark, data_dir), build_query_patterns(queries)
    )
    saved_hits = write_table(hits, output_dir, "hits")
    return saved_hits.select("query_id", "pattern_kind", "source_pos", "extra_atoms")


def _compute_structural_keys(
    spark: SparkSession, data_dir: str, *parts: str
) -> tuple[DataFrame, DataFrame]:
    """Compute structural keys and decoded ``parts`` for the library and queries in one pass."""
    fingerprinter = inputs.load_key_fingerprinter(spark, data_dir)
    compounds = inputs.entries(spark, data_dir).toDF("id", "input_smiles")
    queries = read_table(spark, data_dir, "screen_queries").select(
        "query_id", "input_smiles"
    )
    combined = compounds.selectExpr("*", "false AS is_query").union(
        queries.selectExpr("*", "true")
    )
    decoded = decode_valid_structures(
        combined, *fingerprinter.parts, *parts, settled=True
    )
    fingerprints = materialize(
        fingerprinter.fingerprint_decoded(decoded, ["id", "is_query", *parts])
    )
    return (
        fingerprints.where("NOT is_query")
        .withColumnRenamed("id", "source_pos")
        .drop("is_query"),
        fingerprints.where("is_query")
        .withColumnRenamed("id", "query_id")
        .drop("is_query"),
    )


def key_screen(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRICT_THRESHOLD,
    top_n: int = TOP_N,
) -> DataFrame:
    """Rank the library against each query molecule by shared structural keys."""
    hits = screening.screen(
        *_compute_structural_keys(spark, data_dir), threshold, "source_pos"
    )
    return screening.top_hits(hits, top_n, "source_pos").drop("n_shared")


def scaffold_hops(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Find each query's best hit per scaffold, excluding the query's own scaffold."""
    library, queries = _compute_structural_keys(spark, data_dir, "scaffold")
    hops = best_hops(
        screening.screen(library, queries, threshold, "source_pos"), queries, library
    )
    return hops.select("query_id", "first_pos", "n_hops", "source_pos", "similarity")


def candidate_analogues(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRICT_THRESHOLD,
    top_n: int = 5,
) -> DataFrame:
    """Find each candidate's closest analogues in the existing library.

    Each library structure is identified by its first entry. Candidates are deduplicated so each
    distinct structure is screened once.
    """
    fingerprinter = Fingerprinter()

    def fingerprint_and_deduplicate(
        entries: DataFrame, id_col: str
    ) -> tuple[DataFrame, DataFrame]:
        decoded = decode_valid_structures(entries, "smiles", *fingerprinter.parts)
        fingerprints = materialize(
            fingerprinter.fingerprint_decoded(decoded, [id_col, "smiles"])
        )
        min_id = F.min(id_col).alias("compound_id")
        return fingerprints, materialize(
            repartition_for_compute(
                fingerprints.groupBy("smiles", "fp_spec", "on_bits").agg(min_id)
            )
        )

    _, library = fingerprint_and_deduplicate(
        inputs.entries(spark, data_dir), "source_pos"
    )
    candidates, queries = fingerprint_and_deduplicate(
        read_table_for_compute(spark, data_dir, "candidates"), "candidate_id"
    )
    hits = similarity_join(queries, library, threshold)
    hits = hits.selectExpr(
        "probe_id AS query_id", "target_id AS source_pos", "similarity"
    )
    queries = queries.selectExpr("compound_id AS query_id", "smiles")
    top_hits = screening.top_hits(hits, top_n, "source_pos").join(queries, "query_id")
    hit_cols = ["source_pos", "similarity", "hit_rank"]
    candidate_smiles = candidates.select("candidate_id", "smiles")
    candidate_hits = salted_join(
        candidate_smiles,
        top_hits.select("smiles", *hit_cols),
        ["smiles"],
        "candidate_id",
    )
    return candidate_hits.select("candidate_id", *hit_cols)


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_fingerprints(read_table(spark, data_dir, "external_queries"))


def similarity_screen(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Find all stored fingerprints whose similarity to a query is at least ``threshold``."""
    fingerprints = normalise_fingerprints(
        read_table_for_compute(spark, data_dir, "external_fingerprints")
    )
    return screening.screen(fingerprints, _read_queries(spark, data_dir), threshold)


def screen_top_hits(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LOOSE_THRESHOLD,
    top_n: int = TOP_N,
) -> DataFrame:
    """Rank the most similar stored compounds for each query."""
    return screening.top_hits(
        similarity_screen(spark, data_dir, threshold), top_n
    ).drop("n_shared")


def screen_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per query at the loose and strict thresholds, before and after the top-N limit."""
    hits = similarity_screen(spark, data_dir, LOOSE_THRESHOLD)
    counts = screening.count_hits(
        hits, _read_queries(spark, data_dir), (LOOSE_THRESHOLD, STRICT_THRESHOLD)
    )
    percent_sql = "int(round(100 * threshold)) AS threshold_percent"
    return counts.selectExpr(
        "query_id", percent_sql, "query_name", "n_hits", "n_returned"
    )


def drug_like_fused_screen(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LOOSE_THRESHOLD,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the top drug-like compounds, ranked by maximum similarity to any query."""
    best_matches = screening.best_query_per_compound(
        similarity_screen(spark, data_dir, threshold)
    )
    rank_sql = "row_number() OVER (ORDER BY similarity DESC, compound_id) AS hit_rank"
    return (
        best_matches.join(
            inputs.read_flagged_collection(spark, data_dir).where("drug_like"),
            "compound_id",
        )
        .select("compound_id", "compound_name", "query_id", "similarity")
        .orderBy(F.desc("similarity"), "compound_id")
        .limit(top_n)
        .selectExpr("*", rank_sql)
    )


def screen_enrichment(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Compute the enrichment of actives in each query's hits relative to all labelled compounds."""
    labelled = inputs.read_fingerprints_with_activity(spark, data_dir, "inner")
    return screening.compute_enrichment(
        labelled, _read_queries(spark, data_dir), threshold
    )
