"""Tests for similarity joins and the searches built on them, checked against brute force."""

import random
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from ligandry.operators import analogues, diversity, graphs, screening, similarity_joins
from ligandry.operators.fingerprints import deduplicate_fingerprints
from ligandry.operators.neighbours import (
    estimate_from_neighbours,
    find_nearest_neighbours,
)
from ligandry.plans import neighbourhoods
from ligandry.session import materialize
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests.brute_force.collection import ReferenceCollection
from tests.brute_force.library import is_finite_number
from tests.helpers import assert_same_rows, get_query_plan, rows_of


def make_edge_case_fingerprints() -> list[tuple]:
    """Generate fingerprint rows with similarity chains, ties, and tiny, huge and empty bit sets.

    About a third of the rows share the same bit set.
    """
    rng, bit_sets = random.Random(7), [
        None,
        [],
        [None],
        [-1, 2**31 - 1],
        [-1, 2**31 - 1, 5],
    ]
    bit_sets += [list(range(100, 120))] * 130 + [list(range(101, 121))] * 3
    bit_sets += [list(range(start, start + 20)) for start in range(102, 130, 2)]
    bit_sets += [[*range(300, 312), 400 + offset] for offset in range(25)]
    bit_sets += [rng.sample(range(9), rng.randint(1, 8)) for _ in range(70)]
    for _ in range(14):
        size = rng.choice([10, 13, 40, 300])
        base_bits = rng.sample(range(9000), size)
        for _ in range(10):
            bit_sets.append(
                [bit for bit in base_bits if rng.random() < 0.85] + [rng.randrange(50)]
            )
    ids = rng.sample(range(-50, 5000), len(bit_sets))
    return [
        (compound_id, rng.choice("aaaaaaab"), bits)
        for compound_id, bits in zip(ids, bit_sets)
    ]


@pytest.fixture(scope="module")
def collection() -> ReferenceCollection:
    return ReferenceCollection(make_edge_case_fingerprints())


@pytest.fixture(scope="module")
def prints(spark):
    rows = make_edge_case_fingerprints()
    return deduplicate_fingerprints(
        create_small_dataframe(
            spark, rows + rows[::9], SCHEMAS["external_fingerprints"]
        )
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"),
    [(0.7, 40), (0.3, 40), (0.6, 4096), (1, 4096), (0.1, 40)],
)
def test_finds_all_pairs_regardless_of_tile_size(
    prints, collection, threshold, tile_rows
):
    pairs_df = similarity_joins.find_similar_pairs(prints, threshold, tile_rows)
    assert_same_rows(pairs_df, collection.pairs(threshold))


def test_dense_fingerprints_are_joined_and_screened_exactly(spark):
    rng = random.Random(11)
    base_bit_sets = [rng.sample(range(2048), 900) for _ in range(6)]
    rows = [
        (n, "a", [bit for bit in base_bit_sets[n % 6] if rng.random() < 0.82])
        for n in range(60)
    ]
    dense_df = deduplicate_fingerprints(
        create_small_dataframe(spark, rows, SCHEMAS["external_fingerprints"])
    )
    assert 0 < len(expected_pairs := ReferenceCollection(rows).pairs(0.7)) < 6 * 45
    assert_same_rows(similarity_joins.find_similar_pairs(dense_df, 0.7), expected_pairs)
    hits_df = screening.screen(
        dense_df, dense_df.withColumnRenamed("compound_id", "query_id"), 0.7
    )
    assert_same_rows(
        hits_df.where("query_id < compound_id").drop("n_shared"), expected_pairs
    )


def test_join_requires_positive_threshold(prints):
    with pytest.raises(ValueError):
        similarity_joins.find_similar_pairs(prints, 0)


@pytest.mark.parametrize("threshold", [0, 0.3, 0.7])
def test_hits_do_not_depend_on_query_or_block_count(spark, prints, threshold):
    bits_expr = "sequence(int(id % 130), int(id % 130 + 19)) AS on_bits"
    queries_df = spark.range(1001).selectExpr(
        "id AS query_id", "'a' AS fp_spec", bits_expr
    )
    library_df = prints.where("compound_id % 9 = 0")
    subset_hits = rows_of(
        screening.screen(library_df, queries_df.where("query_id < 1000"), threshold)
    )
    all_hits_df = screening.screen(
        library_df, queries_df, threshold, block_bytes=100_000
    )
    assert subset_hits
    assert_same_rows(all_hits_df.where("query_id < 1000"), subset_hits)


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_similarity_join_matches_broadcast_screen(prints, threshold):
    queries_df = prints.where("compound_id % 7 = 0").withColumnRenamed(
        "compound_id", "query_id"
    )
    broadcast_hits = rows_of(screening.screen(prints, queries_df, threshold))
    assert broadcast_hits
    probes_df = queries_df.withColumnRenamed("query_id", "compound_id")
    assert_same_rows(
        similarity_joins.similarity_join(probes_df, prints, threshold), broadcast_hits
    )


@pytest.mark.parametrize(
    ("threshold", "sizes"), [(0.7, range(2, 30)), (0.3, range(30, 36))]
)
def test_extending_frequent_signatures_preserves_all_pairs(
    spark, monkeypatch, threshold, sizes
):
    rng = random.Random(3)
    extend_signatures = similarity_joins._lengthened
    calls = []
    rows = [
        (n, "a", rng.sample(range(4 * sizes[-1]), rng.choice(sizes)))
        for n in range(450)
    ]
    rows += [(-1 - n, "a", bits[: len(bits) * 3 // 4 + 1]) for n, _, bits in rows[:150]]
    monkeypatch.setattr(similarity_joins, "_PAIRS_PER_ROW", 0.3)
    monkeypatch.setattr(
        similarity_joins,
        "_lengthened",
        lambda r: calls.append(r) or extend_signatures(r),
    )
    fingerprints_df = deduplicate_fingerprints(
        create_small_dataframe(spark, rows, SCHEMAS["external_fingerprints"])
    )
    pairs_df = similarity_joins.find_similar_pairs(fingerprints_df, threshold)
    assert len(calls) >= 4
    assert_same_rows(pairs_df, ReferenceCollection(rows).pairs(threshold))


def test_nearest_neighbours_with_duplicates_and_ties(prints, collection):
    assert_same_rows(find_nearest_neighbours(prints, 3), collection.neighbours(3, 0.3))


def test_low_threshold_join_is_exact_in_small_blocks_without_shuffling_pairs(
    prints, collection
):
    matches_df = similarity_joins.similarity_join(prints, prints, 0.3, block_bits=2000)
    assert "Exchange" not in get_query_plan(matches_df)
    assert_same_rows(
        matches_df.where("probe_id < target_id").drop("n_shared"), collection.pairs(0.3)
    )


def test_block_of_duplicates_returns_only_top_k_matches(spark):
    columns = ["id AS compound_id", "'a' AS fp_spec", "array(1) AS on_bits"]
    duplicates_df = spark.range(600).selectExpr(*columns)
    matches = rows_of(
        similarity_joins.similarity_join(duplicates_df, duplicates_df, 0.3, wanted=2)
    )
    assert {(probe, target, 1, 1) for probe in range(600) for target in (0, 1)} <= set(
        matches
    )
    assert len(matches) < 600 * 20


def test_approximate_neighbours_do_not_depend_on_partitioning(prints):
    baseline_rows = rows_of(find_nearest_neighbours(prints, exact=False))
    assert_same_rows(
        find_nearest_neighbours(prints.repartition(3), exact=False), baseline_rows
    )


def test_nearest_neighbours_respect_query_and_target_filters(prints, collection):
    neighbours_df = find_nearest_neighbours(
        prints, asks="compound_id > 2000", answers="compound_id < 2500"
    )
    assert_same_rows(
        neighbours_df,
        collection.neighbours(5, 0.3, range(2001, 5000), range(-50, 2500)),
    )


def test_neighbour_estimation_does_not_use_prefix_signatures(
    prints, collection, monkeypatch
):
    monkeypatch.setattr(similarity_joins, "_prefix_signatures", None)
    labelled_df = prints.selectExpr("*", "IF(compound_id < 2500, 5D, NULL) AS activity")
    neighbours_df = (
        estimate_from_neighbours(labelled_df, 1)
        .where("estimate IS NOT NULL")
        .drop("estimate")
    )
    assert_same_rows(
        neighbours_df,
        collection.neighbours(1, 0.3, range(2500, 5000), range(-50, 2500)),
    )


def test_analogue_series_match_connected_components(prints, collection):
    assert_same_rows(analogues.analogue_series(prints), collection.series(0.7))


def test_sphere_exclusion_matches_sequential_reference(prints, collection):
    assert_same_rows(
        analogues.sphere_exclusion(prints, block_edges=60), collection.spheres(0.7)
    )


def test_hit_expansion_picks_nearest_seed_and_breaks_ties_by_lowest_id(
    prints, collection
):
    seed_ids = [compound_id for compound_id in collection.sets if compound_id % 23 == 0]
    expanded_df = analogues.expand_hits(prints, "compound_id % 23 = 0", block_edges=60)
    assert_same_rows(expanded_df, collection.expansion(seed_ids, 0.7))


def test_long_path_graph_is_traversed_without_a_job_per_edge(spark):
    edges_df = materialize(spark.range(5000).selectExpr("id AS a", "id + 1 AS b"))
    sources_df = create_small_dataframe(
        spark, [(0, 70), (5000, 60)], "node bigint, origin bigint"
    )
    assert_same_rows(
        graphs.find_nearest_sources(edges_df, sources_df),
        [
            (node, 70 if node < 2500 else 60, min(node, 5000 - node))
            for node in range(5001)
        ],
    )


@pytest.mark.parametrize(("n_picks", "shortlist"), [(30, 60), (1000, 1000)])
def test_diverse_picks_do_not_depend_on_shortlist_size(
    prints, collection, n_picks, shortlist
):
    picks_df = diversity.pick_diverse(prints, n_picks, shortlist)
    assert_same_rows(picks_df, collection.diverse(n_picks))


def test_graph_jobs_match_reference_on_sample_collection(spark, data_dir, tables):
    reference = ReferenceCollection(rows_of(tables["external_fingerprints"]))
    labels = rows_of(tables["external_descriptors"].select(["compound_id", "activity"]))
    active_ids = {
        compound_id
        for compound_id, activity in labels
        if is_finite_number(activity) and activity >= 7
    } & reference.sets.keys()
    assert_same_rows(
        neighbourhoods.hit_expansion(spark, data_dir),
        reference.expansion(active_ids, 0.7),
    )
    assert_same_rows(
        neighbourhoods.sphere_exclusion_clusters(spark, data_dir),
        reference.spheres(0.7),
    )
    assert_same_rows(
        neighbourhoods.diverse_subset(spark, data_dir), reference.diverse(50)
    )


@pytest.fixture(scope="module")
def medium(medium_dir) -> tuple[list[int], np.ndarray]:
    """Return the medium collection's IDs and Tanimoto similarity matrix, with the diagonal zeroed."""
    bit_sets = ReferenceCollection(
        rows_of(pq.read_table(f"{medium_dir}/external_fingerprints.parquet"))
    ).sets
    column_by_bit = {
        bit: index for index, bit in enumerate(set().union(*bit_sets.values()))
    }
    bit_matrix = np.zeros((len(bit_sets), len(column_by_bit)))
    for row, bits in zip(bit_matrix, bit_sets.values()):
        row[[column_by_bit[bit] for bit in bits]] = 1
    n_shared = bit_matrix @ bit_matrix.T
    bit_counts = bit_matrix.sum(axis=1)
    similarity = n_shared / np.maximum(bit_counts[:, None] + bit_counts - n_shared, 1)
    np.fill_diagonal(similarity, 0)
    return list(bit_sets), similarity


def test_approximate_pairs_have_high_recall_and_no_false_positives(
    spark, medium_dir, medium
):
    ids, similarity = medium
    exact_pairs = {
        (ids[a], ids[b], similarity[a, b])
        for a, b in np.argwhere(np.triu(similarity) >= 0.7)
    }
    approx_pairs = rows_of(neighbourhoods.approx_similar_pairs(spark, medium_dir))
    assert (
        {pair for pair in exact_pairs if pair[2] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.97 * len(exact_pairs)


@pytest.mark.parametrize("block_bits", [1500, similarity_joins.BLOCK_BITS])
def test_approximate_pairs_are_unique_and_use_single_shuffle(
    prints, collection, block_bits
):
    pairs_df = similarity_joins.find_approx_similar_pairs(
        prints, 0.7, block_bits=block_bits
    )
    plan = get_query_plan(pairs_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert_same_rows(pairs_df, collection.pairs(0.7))


def test_approximate_neighbour_similarities_are_close_to_exact(
    spark, medium_dir, medium
):
    ids, similarity = medium
    index_by_id = {compound_id: n for n, compound_id in enumerate(ids)}
    approx_scores = np.zeros((len(ids), 5))
    for a, b, rank, score in rows_of(
        neighbourhoods.approx_nearest_neighbours(spark, medium_dir)
    ):
        assert score == similarity[index_by_id[a], index_by_id[b]] >= 0.3
        approx_scores[index_by_id[a], rank - 1] = score
    exact_scores = -np.sort(-similarity)[:, :5]
    assert (np.diff(approx_scores) <= 0).all()
    assert (approx_scores >= exact_scores - 0.05)[exact_scores >= 0.5].mean() >= 0.95


def test_mean_similarity_is_exact_for_small_sublibraries(spark, medium_dir, medium):
    ids, similarity = medium
    table = pq.read_table(f"{medium_dir}/external_descriptors.parquet")
    sublibrary_by_id = dict(rows_of(table.select(["compound_id", "sublibrary"])))
    rows = rows_of(neighbourhoods.approx_sublibrary_diversity(spark, medium_dir))
    assert {row[0] for row in rows} == {
        sublibrary_by_id[compound_id]
        for compound_id in ids
        if compound_id in sublibrary_by_id
    }
    for sublibrary, n_compounds, mean_similarity in rows:
        member_indices = [
            n
            for n, compound_id in enumerate(ids)
            if sublibrary_by_id.get(compound_id, 0) == sublibrary
        ]
        assert n_compounds == len(member_indices)
        assert mean_similarity == pytest.approx(
            fmean(similarity[pair] for pair in combinations(member_indices, 2))
        )


def test_mean_similarity_estimate_is_within_tolerance_for_large_group(
    spark, medium_dir, medium
):
    ids, similarity = medium
    fingerprints_df = deduplicate_fingerprints(
        spark.read.parquet(f"{medium_dir}/external_fingerprints.parquet")
    )
    grouped_df = fingerprints_df.selectExpr(
        "*", f"IF(compound_id = {ids[0]}, 'alone', NULL) AS origin"
    )
    stats_by_group = {
        row[0]: row[1:]
        for row in rows_of(diversity.estimate_mean_similarity(grouped_df, "origin"))
    }
    n = len(ids) - 1
    exact_mean = similarity[1:, 1:].sum() / (n * (n - 1))
    assert stats_by_group == {
        "alone": (1, None),
        None: (n, pytest.approx(exact_mean, abs=0.002)),
    }
