"""Compound deduplication and matching within a library, across sources, and between suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import utc_date
from ligandry.operators.decoding import decode_lines, decode_records, decode_smiles
from ligandry.operators.skew import salted_join

# 2 ** 14 HyperLogLog registers give distinct counts a standard error below one percent.
_SKETCH_BITS = 14


def decode_sources(
    smiles_list: DataFrame,
    smiles_lines: DataFrame,
    sdf_records: DataFrame,
    *fields: str,
) -> DataFrame:
    """Decode and union the three source tables, adding ``error`` and the requested ``fields``."""

    def decode_source(
        table_name: str, df: DataFrame, id_col: str, text_col: str, decode
    ) -> DataFrame:
        rows = df.selectExpr(
            f"'{table_name}' AS source_table",
            f"{id_col} AS row_id",
            "supplier",
            f"{text_col} AS original_text",
        )
        return decode(rows, *fields, text="original_text")

    return (
        decode_source(
            "smiles_list", smiles_list, "source_pos", "input_smiles", decode_smiles
        )
        .union(
            decode_source(
                "smiles_lines", smiles_lines, "line_id", "line_text", decode_lines
            )
        )
        .union(
            decode_source(
                "sdf_records", sdf_records, "record_id", "record_text", decode_records
            )
        )
    )


def merge_origins(source_rows: DataFrame) -> DataFrame:
    """Aggregate rows of source_table, row_id and supplier into one registry entry per ``smiles``."""
    sources = {"smiles_list": "list", "smiles_lines": "lines", "sdf_records": "sdf"}
    agg_exprs = ["count(DISTINCT supplier) AS n_suppliers"]
    for table, suffix in sources.items():
        agg_exprs.append(f"count_if(source_table = '{table}') AS n_{suffix}")
        agg_exprs.append(
            f"min(IF(source_table = '{table}', row_id, NULL)) AS first_{suffix}"
        )
    first_table = " ".join(
        f"WHEN n_{suffix} > 0 THEN '{table}'" for table, suffix in sources.items()
    )
    return (
        source_rows.groupBy("smiles")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            f"CASE {first_table} END AS first_table",
            "coalesce(first_list, first_lines, first_sdf) AS first_id",
            *["n_list", "n_lines", "n_sdf", "n_suppliers", "smiles"],
        )
    )


def group_structures(compounds: DataFrame) -> DataFrame:
    """Return the first position, entry count and distinct input count per canonical ``smiles``."""
    return compounds.groupBy("smiles").agg(
        F.expr("min(source_pos) AS first_pos"),
        F.expr("count(*) AS n_compounds"),
        F.expr("count(DISTINCT input_smiles) AS n_spellings"),
    )


def classify_novelty(candidates: DataFrame, compounds: DataFrame) -> DataFrame:
    """Classify each candidate by whether ``compounds`` has its structure, its scaffold, or neither.

    Both inputs are stored tables with ``smiles`` and ``scaffold``, null for an invalid candidate.
    """
    matched = candidates
    for join_key in "smiles", "scaffold":
        known = compounds.groupBy(join_key).agg(
            F.expr(f"min(source_pos) AS {join_key}_pos"),
            F.expr(f"count(*) AS {join_key}_matches"),
        )
        matched = salted_join(
            matched, known, [join_key], "candidate_id", "left", like=candidates
        )
    return matched.selectExpr(
        "candidate_id",
        """CASE WHEN smiles IS NULL THEN 'invalid'
            WHEN smiles_pos IS NOT NULL THEN 'known_structure'
            WHEN scaffold_pos IS NOT NULL THEN 'known_scaffold'
            ELSE 'new_scaffold' END AS novelty""",
        "coalesce(smiles_pos, scaffold_pos) AS match_pos",
        "coalesce(smiles_matches, scaffold_matches, 0) AS n_matches",
    )


def score_suppliers(entries: DataFrame) -> DataFrame:
    """Compute quality and diversity metrics per supplier from smiles, scaffold and drug_like.

    Invalid entries have a null ``smiles``. Entries with a null supplier form their own group.
    """
    per_scaffold = entries.groupBy("supplier", "scaffold").agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count_if(smiles IS NULL) AS n_invalid"),
        F.expr("count_if(drug_like) AS n_drug_like"),
        F.expr("int(scaffold IS NOT NULL) AS n_scaffolds"),
    )
    # After deduplication, a structure has at most one row per supplier, however often it is listed.
    per_structure = _distinct_supplier_structures(entries).selectExpr(
        "supplier",
        "1 AS n_structures",
        "int(count(*) OVER (PARTITION BY smiles) = 1) AS n_exclusive",
    )
    metrics = [
        "n_entries",
        "n_invalid",
        "n_drug_like",
        "n_structures",
        "n_exclusive",
        "n_scaffolds",
    ]
    return (
        per_scaffold.unionByName(per_structure, allowMissingColumns=True)
        .groupBy("supplier")
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics])
    )


def catalogue_overlaps(entries: DataFrame) -> DataFrame:
    """Return the shared structure count and Jaccard overlap for each pair of suppliers.

    Structures are first counted per set of suppliers. Pairs are then generated once per distinct
    set rather than between entries, so a set yields no more pairs than the result has rows.
    """
    pair_counts = (
        _distinct_supplier_structures(entries.where("supplier IS NOT NULL"))
        .groupBy("smiles")
        .agg(F.expr("sort_array(collect_list(supplier)) AS suppliers"))
        .groupBy("suppliers")
        .agg(F.expr("count(*) AS n_structures"))
        .selectExpr("*", "posexplode(suppliers) AS (place, supplier_b)")
        .selectExpr("*", "explode(slice(suppliers, 1, place + 1)) AS supplier_a")
        .groupBy("supplier_a", "supplier_b")
        .agg(F.expr("sum(n_structures) AS n_shared"))
    )
    catalogue_size = "max(IF(supplier_a = supplier_b, n_shared, NULL))"
    total_size = f"{catalogue_size} OVER (PARTITION BY supplier_a) + {catalogue_size} OVER (PARTITION BY supplier_b)"
    overlaps = pair_counts.selectExpr(
        "*", f"n_shared / ({total_size} - n_shared) AS overlap"
    )
    return overlaps.where("supplier_a != supplier_b")


def _distinct_supplier_structures(entries: DataFrame) -> DataFrame:
    return entries.where("smiles IS NOT NULL").select("smiles", "supplier").distinct()


def estimate_monthly_growth(compounds: DataFrame) -> DataFrame:
    """Return cumulative entry counts and approximate distinct counts per UTC month of ``listed_at``.

    Only HyperLogLog sketches are shuffled, and the window processes one row per month.
    """
    cumulative_window = "OVER (ORDER BY month_start)"
    return (
        compounds.where("listed_at IS NOT NULL")
        .groupBy(F.expr(f"trunc({utc_date('listed_at')}, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n_new"),
            F.expr(f"hll_sketch_agg(xxhash64(smiles), {_SKETCH_BITS}) AS structures"),
            F.expr(f"hll_sketch_agg(xxhash64(scaffold), {_SKETCH_BITS}) AS scaffolds"),
        )
        .selectExpr(
            "month_start",
            f"sum(n_new) {cumulative_window} AS n_entries",
            f"hll_sketch_estimate(hll_union_agg(structures) {cumulative_window}) AS est_structures",
            f"hll_sketch_estimate(hll_union_agg(scaffolds) {cumulative_window}) AS est_scaffolds",
        )
    )
