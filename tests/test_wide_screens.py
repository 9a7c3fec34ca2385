"""Tests for low-threshold screening of fingerprints with a large radius or many bits."""

import random
from unittest.mock import patch

import pytest

from ligandry.functions import bitsets
from ligandry.operators import screening
from ligandry.session import materialize
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of
from tests.odd_rows import ASPIRIN


def make_clustered_fingerprints(n_sets: int, seed: int) -> list[tuple]:
    """Generate synthetic fingerprints with 600 on bits each, across 20 clusters and two specs."""
    rng, rows = random.Random(seed), []
    for row_id in range(n_sets):
        cluster_bits = random.Random(row_id % 20).sample(range(16384), 1300)
        rows.append((row_id, rng.choice("aab"), sorted(rng.sample(cluster_bits, 600))))
    return rows


def compute_expected_hits(compounds: list[tuple], queries: list[tuple]) -> list[tuple]:
    hits = []
    for query_id, query_spec, query_bits in queries:
        for compound_id, spec, bits in compounds:
            if spec and spec == query_spec and bits and query_bits:
                n_shared = len({*bits} & {*query_bits})
                n_union = len({*bits, *query_bits})
                hits.append((query_id, compound_id, n_shared, n_shared / n_union))
    return [hit for hit in hits if hit[-1] >= screening.LOOSE_THRESHOLD]


@pytest.mark.parametrize("block_bytes", [1 << 18, 1 << 25])
def test_large_sets_are_intersected_only_for_matching_pairs(spark, block_bytes):
    compounds = make_clustered_fingerprints(100, 1)
    queries = make_clustered_fingerprints(70, 2)
    edge_cases = [
        (None, *queries[0][1:]),
        (900, None, queries[0][2]),
        (901, "a", None),
        (902, "a", []),
    ]
    compounds = compounds + edge_cases + compounds[:2]
    queries = queries + edge_cases + queries[:2]
    library_df = create_small_dataframe(
        spark, compounds, "compound_id long, fp_spec string, on_bits array<int>"
    )
    queries_df = create_small_dataframe(
        spark, queries, "query_id long, fp_spec string, on_bits array<int>"
    )
    with patch.object(
        screening, "with_similarity", wraps=screening.with_similarity
    ) as similarity_spy:
        actual_df = screening.screen(
            library_df, queries_df, screening.LOOSE_THRESHOLD, block_bytes=block_bytes
        )
    expected_hits = compute_expected_hits(compounds, queries)
    assert_same_rows(actual_df, set(expected_hits))
    assert similarity_spy.call_args.args[0].count() == len(expected_hits) > 50


def test_find_similar_sets_is_independent_of_tile_size(spark, monkeypatch):
    monkeypatch.setattr(bitsets, "_TILE_CELLS", 50_000)
    compounds = make_clustered_fingerprints(40, 1)
    queries = make_clustered_fingerprints(70, 2)
    schema = "id long, fp_spec string, on_bits array<int>"
    tables = [
        create_small_dataframe(spark, rows, schema).toArrow()
        for rows in (compounds, queries)
    ]
    matches = bitsets.find_similar_sets(*tables, screening.LOOSE_THRESHOLD).to_pylist()
    pairs = [
        (query, compound)
        for compound, matched_queries in enumerate(matches)
        for query in matched_queries
    ]
    assert sorted(pairs) == [
        hit[:2] for hit in compute_expected_hits(compounds, queries)
    ]
