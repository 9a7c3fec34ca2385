"""Batch k-nearest-neighbour search over a whole collection.

The approximate search sorts the fingerprints by several MinHash keys and compares those in the same
fixed-size window of each sort order. Its cost does not depend on the density of chemical space.
The exact search starts from that result: the worst neighbour found so far gives each compound a
lower bound on similarity, and an exact join then finds the best matches that meet the bound.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions import gap_codes
from ligandry.functions.bitsets import minhash_keys, similarity_matrix
from ligandry.operators.fingerprints import with_representatives
from ligandry.operators.ordering import number_rows
from ligandry.operators.screening import LOOSE_THRESHOLD
from ligandry.operators.similarity_joins import similarity_join
from ligandry.operators.skew import salted_join, top_per_group
from ligandry.session import materialize, repartition_for_compute, distribute_package

_WINDOW_ROWS = 192
# Enough sort orders to give useful lower bounds. Any number gives the same exact neighbours.
_SORT_ORDERS_FOR_BOUNDS = 6


def find_nearest_neighbours(
    prints: DataFrame,
    k: int = 5,
    threshold: float = LOOSE_THRESHOLD,
    exact: bool = True,
    asks: str = "true",
    answers: str = "true",
) -> DataFrame:
    """Return ``compound_id``, ``neighbour_rank``, ``neighbour_id`` and ``similarity`` per neighbour.

    ``prints`` must be materialized, with one row per compound. Rows matching the predicate ``asks``
    get up to ``k`` neighbours from the other rows matching ``answers``. Ties go to the lower id.
    """
    flagged = prints.where("size(on_bits) > 0").selectExpr(
        "compound_id", "fp_spec", "on_bits", f"{asks} AS asks", f"{answers} AS answers"
    )
    members = with_representatives(flagged, "asks", "answers")
    # Each duplicate group is probed once, through its representative. That may match itself, so
    # fetch k + 1 matches. At most that many duplicates of a fingerprint can appear among them.
    n_matches = k + 1
    duplicates = top_per_group(
        members.where("n_copies > 1"), "node", "compound_id", n_matches, "copy_no"
    )
    rows = members.where("n_copies = 1").unionByName(duplicates.drop("copy_no"))
    rows = rows.withColumn("asks", F.expr("asks AND compound_id = node")).where(
        "asks OR answers"
    )
    rows = _with_sort_keys(rows, members.count(), exact)

    top_matches = _top_matches_per_probe(
        _match_in_sorted_windows(rows, n_matches, threshold), n_matches
    )
    if exact:
        lower_bounds = top_matches.where(f"place = {n_matches}").selectExpr(
            "probe_id AS compound_id", "similarity AS bar", "target_id AS last_id"
        )
        probes = materialize(
            rows.where("asks")
            .drop("sort_keys")
            .join(lower_bounds, "compound_id", "left")
        )
        top_matches = _top_matches_per_probe(
            similarity_join(probes, rows.where("answers"), threshold, wanted=n_matches),
            n_matches,
        )

    match_lists = top_matches.groupBy(F.expr("probe_id AS node")).agg(
        F.expr(
            "sort_array(collect_list(struct(place, target_id, similarity))) AS found"
        )
    )
    neighbours_sql = (
        f"slice(filter(found, match -> match.target_id != compound_id), 1, {k})"
    )
    queries = members.where("asks").select("compound_id", "node")
    return (
        salted_join(queries, match_lists, ["node"], "compound_id")
        .selectExpr("compound_id", f"posexplode({neighbours_sql}) AS (n_before, match)")
        .selectExpr(
            "compound_id",
            "n_before + 1 AS neighbour_rank",
            "match.target_id AS neighbour_id",
            "match.similarity",
        )
    )


def estimate_from_neighbours(
    prints: DataFrame, k: int = 5, threshold: float = LOOSE_THRESHOLD
) -> DataFrame:
    """Estimate a null ``activity`` as the similarity-weighted mean of the nearest labelled rows."""
    is_unlabelled = "activity IS NULL"
    is_labelled = "activity IS NOT NULL"
    labels = prints.where(is_labelled).selectExpr(
        "compound_id AS neighbour_id", "activity"
    )
    neighbours = materialize(
        find_nearest_neighbours(
            prints, k, threshold, asks=is_unlabelled, answers=is_labelled
        )
    )
    estimates = (
        salted_join(neighbours, labels, ["neighbour_id"], "compound_id")
        .groupBy("compound_id")
        .agg(
            F.expr("int(count(*)) AS n_neighbours"),
            F.expr("min_by(neighbour_id, neighbour_rank) AS nearest_id"),
            F.expr("max(similarity) AS nearest_similarity"),
            F.expr("sum(similarity * activity) / sum(similarity) AS estimate"),
        )
    )
    unlabelled_ids = prints.where(is_unlabelled).select("compound_id")
    return unlabelled_ids.join(estimates, "compound_id", "left").fillna(
        {"n_neighbours": 0}
    )


def _top_matches_per_probe(matches: DataFrame, n_matches: int) -> DataFrame:
    return top_per_group(
        matches, "probe_id", "similarity DESC, target_id", n_matches, "place"
    )


def _with_sort_keys(rows: DataFrame, n_rows: int, for_bounds: bool) -> DataFrame:
    """Add MinHash ``sort_keys``, one per sort order.

    In a larger table a window shares a longer key prefix, so more orders are needed to maintain recall.
    The exponent is log 0.5 / log 0.08: the similarity of a good neighbour against a random pair's.
    """
    distribute_package(rows.sparkSession)
    n_orders = 2 + math.ceil(2 * (n_rows / _WINDOW_ROWS) ** 0.27)
    n_orders = min(n_orders, _SORT_ORDERS_FOR_BOUNDS) if for_bounds else n_orders
    keyed = rows.withColumn("sort_keys", minhash_keys("on_bits", n_orders))
    return materialize(keyed.drop("node", "n_copies"))


def _match_in_sorted_windows(
    rows: DataFrame, n_matches: int, threshold: float
) -> DataFrame:
    """Find each probe's top matches within its fixed-size window of each sort order."""

    def match_window(window: pa.Table) -> pa.Table:
        ids, first_idx = np.unique(window["compound_id"].to_numpy(), return_index=True)
        window = window.take(first_idx)
        window = window.append_column("on_bits", gap_codes.decode(window["coded"]))
        similarity = similarity_matrix(window, window)
        eligible = window["asks"].to_numpy()[:, None] & window["answers"].to_numpy()
        probe, target = np.nonzero(eligible & (similarity >= threshold))
        sorted_idx = np.lexsort([-similarity[probe, target], probe])
        top_idx = sorted_idx[
            np.arange(len(probe)) - probe.searchsorted(probe) < n_matches
        ]
        columns = [
            ids[probe[top_idx]],
            ids[target[top_idx]],
            similarity[probe[top_idx], target[top_idx]],
        ]
        return pa.table(columns, ["probe_id", "target_id", "similarity"])

    keys = rows.selectExpr(
        "compound_id", "fp_spec", "posexplode(sort_keys) AS (order_no, key)"
    )
    order = ["order_no", "fp_spec", "key", F.xxhash64("order_no", "compound_id")]
    numbered = number_rows(keys, order, "place")
    windows = numbered.selectExpr(
        "compound_id", f"(place - 1) DIV {_WINDOW_ROWS} AS stretch_no"
    )
    encoded = rows.withColumn("coded", gap_codes.gap_encode("on_bits")).drop(
        "on_bits", "sort_keys"
    )
    return (
        repartition_for_compute(
            windows.join(encoded.hint("merge"), "compound_id"), "stretch_no"
        )
        .groupBy("stretch_no")
        .applyInArrow(
            match_window, "probe_id bigint, target_id bigint, similarity double"
        )
        .distinct()
    )
