"""Tests for the similarity join on large tables of sparse fingerprints, checked against brute force."""

from functools import partial
from unittest.mock import Mock

import pytest

from ligandry.operators import analogues, prefix_cells, similarity_joins
from ligandry.operators.fingerprints import deduplicate_fingerprints
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests.brute_force.collection import ReferenceCollection
from tests.helpers import assert_same_rows
from tests.test_shuffle_sizes import random_fingerprints, measure_shuffle_ratio
from tests.test_similarity import make_edge_case_fingerprints

FINGERPRINT_ROWS = make_edge_case_fingerprints()


@pytest.fixture(scope="module")
def prints(spark):
    return deduplicate_fingerprints(
        create_small_dataframe(
            spark, FINGERPRINT_ROWS, SCHEMAS["external_fingerprints"]
        )
    )


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    """Force the large-table join strategy and fail on any attempt to shuffle signatures."""
    monkeypatch.setattr(similarity_joins, "MAX_SIGNED_BITS", 0)
    monkeypatch.setattr(similarity_joins, "_MAX_DIFFERING_FOR_PAIRS", 1000)
    monkeypatch.setattr(
        similarity_joins, "_candidates", Mock(side_effect=AssertionError)
    )


@pytest.mark.parametrize(
    ("threshold", "stripe_bits"), [(0.7, 20_000), (0.3, 1 << 23), (1, 5000)]
)
def test_each_pair_is_found_once_regardless_of_cell_partitioning(
    prints, monkeypatch, threshold, stripe_bits
):
    monkeypatch.setattr(prefix_cells, "STRIPE_BITS", stripe_bits)
    monkeypatch.setattr(prefix_cells, "_CELL_ROWS", 500)
    pairs_df = similarity_joins.find_similar_pairs(prints, threshold)
    assert_same_rows(pairs_df, ReferenceCollection(FINGERPRINT_ROWS).pairs(threshold))


def test_excludes_pairs_below_min_difference_or_with_null_values(prints):
    with_values_df = prints.selectExpr("*", "nullif(pmod(compound_id, 5), 0) AS value")
    pairs_df = similarity_joins.find_similar_pairs(
        with_values_df, 0.7, differing_by={"value": 2}
    )
    non_null_pairs = [
        pair
        for pair in ReferenceCollection(FINGERPRINT_ROWS).pairs(0.7)
        if pair[0] % 5 and pair[1] % 5
    ]
    assert_same_rows(
        pairs_df,
        [pair for pair in non_null_pairs if abs(pair[0] % 5 - pair[1] % 5) >= 2],
    )


def test_probes_find_smaller_and_larger_targets_in_another_table(prints):
    probes_df, targets_df = (
        prints.where(f"pmod(compound_id, 2) = {parity}") for parity in (0, 1)
    )
    matches_df = similarity_joins.similarity_join(probes_df, targets_df, 0.7).drop(
        "n_shared"
    )
    cross_table_pairs = [
        pair
        for pair in ReferenceCollection(FINGERPRINT_ROWS).pairs(0.7)
        if (pair[0] + pair[1]) % 2
    ]
    assert_same_rows(
        matches_df, [(b, a, s) if a % 2 else (a, b, s) for a, b, s in cross_table_pairs]
    )


def test_clustering_shuffles_compact_fingerprints(spark):
    """Each of these fingerprints is replicated to 22 cells."""
    assert (
        measure_shuffle_ratio(random_fingerprints(spark), analogues.sphere_exclusion)
        < 5.8
    )


def test_hit_expansion_shuffles_compact_fingerprints(spark):
    expand_hits = partial(analogues.expand_hits, starts="compound_id < 9")
    assert measure_shuffle_ratio(random_fingerprints(spark), expand_hits) < 5.8


def test_analogue_series_shuffles_compact_fingerprints(spark):
    assert (
        measure_shuffle_ratio(random_fingerprints(spark), analogues.analogue_series)
        < 5.8
    )
