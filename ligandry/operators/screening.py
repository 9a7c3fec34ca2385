"""Similarity screening of a table of query fingerprints against a library of any size."""

import math
from collections.abc import Iterable
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions import bitsets
from ligandry.functions.sql import double
from ligandry.operators.labels import is_active
from ligandry.operators.similarity_joins import with_similarity
from ligandry.operators.skew import MAX_BROADCAST_BYTES, Lookup, top_per_group
from ligandry.session import materialize, distribute_package, union_all

STRICT_THRESHOLD = 0.7
LOOSE_THRESHOLD = 0.3
TOP_N = 100

QUERY_NAME_SQL = "coalesce(query_name, 'Query') AS query_name"
INDEX_COLUMNS = ("set_size", "sketch")

_RANGE_MERGE_RATIO = 1.05
# Above this allowed Hamming distance, sketches prune few pairs and the rest are expensive to verify.
_MAX_SKETCHED_DIFFERENCE = 256


def with_index_columns(fingerprints: DataFrame, n_words: int) -> DataFrame:
    """Add the ``INDEX_COLUMNS``: each set's size, and its bits folded into ``n_words`` words.

    Write the result sorted by size. Screens can then skip sizes that cannot match and prune most
    remaining rows by sketch, without running a Python UDF on the library.
    """
    distribute_package(fingerprints.sparkSession)
    columns = F.size("on_bits"), bitsets.sketch("on_bits", n_words)
    return fingerprints.withColumns(dict(zip(INDEX_COLUMNS, columns)))


def candidate_size_ranges(sizes: Iterable[int], threshold: float) -> list[list[int]]:
    """Return the ranges of set sizes that could match any of ``sizes`` at a positive ``threshold``.

    Similarity is bounded by the ratio of the two sizes (Swamidass and Baldi 2007). Nearly adjacent
    ranges are merged, so their number grows only logarithmically.
    """
    ranges = []
    for size in sorted(sizes):
        low = math.ceil(size * threshold - 1e-6)
        high = math.floor(min(size / threshold + 1e-6, 2**31 - 1))
        if ranges and low <= _RANGE_MERGE_RATIO * ranges[-1][1] + 1:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return ranges


def screen(
    library: DataFrame,
    queries: DataFrame,
    threshold: float = STRICT_THRESHOLD,
    key: str = "compound_id",
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return library rows that meet the similarity ``threshold`` for a query of the same ``fp_spec``.

    The result has ``query_id``, ``n_shared``, ``similarity`` and the library's columns other than
    the fingerprint. Duplicate library rows count once, and a query can match itself. A library
    without index columns is indexed on the fly using ``with_index_columns``.

    The queries are broadcast in blocks of ``block_bytes``. The library is scanned once per block,
    and only hits are shuffled. To join two large tables, use ``similarity_joins.similarity_join``.
    """
    passthrough_cols = library.drop("fp_spec", "on_bits", *INDEX_COLUMNS).columns
    queries = queries.select("query_id", "fp_spec", "on_bits")
    size_counts = dict(queries.groupBy(F.size("on_bits")).count().dropna().collect())
    max_distance_ratio = (1 - threshold) / (
        1 + threshold
    )  # Hamming distance / sum of both sizes
    mean_max_distance = (
        max_distance_ratio
        * 2
        * (fmean(size_counts, size_counts.values()) if size_counts else 0)
    )
    if is_indexed := set(INDEX_COLUMNS) <= set(library.columns):
        n_words = len(library.schema["sketch"].dataType)
    else:
        library = with_index_columns(
            library, n_words := bitsets.sketch_size(mean_max_distance)
        )
    if is_indexed and threshold > 0:
        size_filters = [
            f"set_size BETWEEN {a} AND {b}"
            for a, b in candidate_size_ranges(size_counts, threshold)
        ]
        library = library.where(" OR ".join(size_filters) or "false")
    query_cols = ["query_id", "fp_spec", "query_bits", "query_size", "query_sketch"]
    blocks = Lookup.store(
        with_index_columns(queries, n_words).toDF(*query_cols)
    ).broadcast_blocks(block_bytes)
    library = materialize(library) if len(blocks) > 1 and not is_indexed else library
    max_distance = (
        f"{double(max_distance_ratio + 1e-12)} * (double(set_size) + query_size)"
    )
    is_candidate = f"""abs(double(set_size) - query_size) <= {max_distance}
        AND {bitsets.hamming_lower_bound("sketch", "query_sketch", n_words)} <= {max_distance}"""
    if threshold > 0 and mean_max_distance > _MAX_SKETCHED_DIFFERENCE:
        pairs = [_join_matching_queries(library, block, threshold) for block in blocks]
    else:
        pairs = [library.join(block, "fp_spec") for block in blocks]
    return (
        union_all(pairs)
        .where(f"({is_candidate}) IS NOT false")
        .transform(with_similarity, "on_bits", "query_bits", threshold)
        .select("query_id", *passthrough_cols, "n_shared", "similarity")
        .distinct()
    )


def _join_matching_queries(
    library: DataFrame, block: DataFrame, threshold: float
) -> DataFrame:
    """Join each library row only to its matching queries, found by matrix multiplication."""
    block = block.withColumn("query_key", F.xxhash64("query_bits"))
    queries = (
        block.selectExpr("query_key", "fp_spec", "query_bits AS on_bits")
        .dropna()
        .distinct()
    )
    broadcast_queries = library.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )

    @F.arrow_udf("array<bigint>")
    def find_query_keys(specs: pa.Array, sets: pa.Array) -> pa.Array:
        rows = pa.table({"fp_spec": specs, "on_bits": sets})
        match_idx = bitsets.find_similar_sets(rows, broadcast_queries.value, threshold)
        keys = (
            broadcast_queries.value["query_key"].take(match_idx.values).combine_chunks()
        )
        return pa.ListArray.from_arrays(match_idx.offsets, keys)

    # Mark the UDF nondeterministic so Spark does not duplicate the call in a filter on its result.
    keys = F.explode(find_query_keys.asNondeterministic()("fp_spec", "on_bits"))
    rows = library.dropna(subset=["fp_spec", "on_bits"]).withColumn("query_key", keys)
    return rows.join(block, ["fp_spec", "query_key"])


def top_hits(
    hits: DataFrame, top_n: int = TOP_N, key: str = "compound_id"
) -> DataFrame:
    """Return each query's ``top_n`` hits with their ``hit_rank``, breaking ties by ascending key."""
    return top_per_group(hits, "query_id", f"similarity DESC, {key}", top_n, "hit_rank")


def count_hits(
    hits: DataFrame,
    queries: DataFrame,
    thresholds: tuple[float, ...],
    top_n: int = TOP_N,
) -> DataFrame:
    """Count hits per query and threshold, before and after the ``top_n`` limit (0 if none)."""
    count_exprs = ", ".join(
        f"count_if(similarity >= {double(threshold)})" for threshold in thresholds
    )
    per_query = hits.groupBy("query_id").agg(F.expr(f"array({count_exprs}) AS counts"))
    thresholds_sql = f"array({', '.join(map(double, thresholds))})"
    return (
        queries.join(per_query, "query_id", "left")
        .selectExpr(
            "query_id",
            QUERY_NAME_SQL,
            "counts",
            f"posexplode({thresholds_sql}) AS (place, threshold)",
        )
        .selectExpr(
            "query_id", "query_name", "threshold", "nvl(counts[place], 0) AS n_hits"
        )
        .selectExpr("*", f"least(n_hits, {top_n}) AS n_returned")
    )


def best_query_per_compound(hits: DataFrame) -> DataFrame:
    """Return each compound's highest similarity and the query that produced it (MAX fusion)."""
    return hits.groupBy("compound_id").agg(
        F.expr("min_by(query_id, struct(-similarity, query_id)) AS query_id"),
        F.expr("max(similarity) AS similarity"),
    )


def compute_enrichment(
    assayed: DataFrame, queries: DataFrame, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Compute the recall of actives and the enrichment factor for each query.

    ``assayed`` has one row per compound, with its fingerprint and a finite ``activity``.
    """
    n_assayed, n_active = assayed.selectExpr(
        "count(*)", f"count_if({is_active()})"
    ).first()
    per_query = (
        screen(assayed, queries, threshold)
        .groupBy("query_id")
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr(f"count_if({is_active()}) AS n_active_hits"),
        )
    )
    base_rate = f"try_divide({double(n_active)}, {double(n_assayed)})"
    return (
        queries.select("query_id")
        .join(per_query, "query_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"try_divide(n_active_hits, {double(n_active)}) AS recall",
            f"try_divide(try_divide(n_active_hits, n_hits), {base_rate}) AS enrichment",
        )
    )
