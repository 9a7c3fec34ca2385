import math
from dataclasses import replace
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ligandry.llm import embedding_dedup, queries
from ligandry.llm.collision_index import CollisionIndex
from ligandry.llm.embedding_dedup import find_near_duplicates
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import read_sample_rows

HIGH_RECALL_INDEX = CollisionIndex(recall=1 - 1e-9, cell_rows=64)
CONFLICTING_COLUMNS = "ball block cell component_id kept key label lowest n_links node part vector".split()


def make_embeddings_df(spark, rows):
    df = create_small_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random vectors with exactly this cosine similarity to the given unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vector_cluster(rng, n_rows, cosine):
    return make_vectors_at_cosine(
        rng,
        normalize_vectors(rng.standard_normal((1, 32))).repeat(n_rows, axis=0),
        cosine,
    )


def deduplicate_brute_force(rows):
    def normalize_if_valid(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = {
        i: u
        for i, (_, vector) in enumerate(rows)
        if (u := normalize_if_valid(vector)) is not None
    }
    neighbours = {
        i: [
            j
            for j, v in unit_vectors.items()
            if i != j and len(u) == len(v) and u @ v >= 0.95
        ]
        for i, u in unit_vectors.items()
    }
    for i, (vec_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {k for j in frontier for k in neighbours.get(j, [])} - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield vec_id, len(
            neighbours.get(i, [])
        ), component_id, vec_id is not None and vec_id == component_id


@pytest.mark.parametrize(
    ("either_join", "block_rows"),
    [("shuffled", 30), ("broadcast", 512)],
    indirect=["either_join"],
)
def test_clusters_chains_and_duplicates_match_brute_force(
    spark, either_join, block_rows
):
    rng = np.random.default_rng(1)
    chain = [normalize_vectors(rng.standard_normal((1, 32)))]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    dense_cluster = make_vector_cluster(rng, 120, 0.997)
    loose_cluster = make_vector_cluster(rng, 80, 0.975)
    border_vectors = make_vectors_at_cosine(rng, dense_cluster[:20], 0.955)
    parts = [
        *chain,
        dense_cluster,
        loose_cluster,
        border_vectors,
        dense_cluster[:9],
        loose_cluster[:9] * 4,
        rng.standard_normal((99, 32)),
    ]
    rows = list(enumerate(rng.permutation(np.vstack(parts)).tolist()))
    result_df = find_near_duplicates(
        make_embeddings_df(spark, rows), HIGH_RECALL_INDEX, block_rows
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows))


def test_edge_case_rows_match_brute_force(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    extreme_vectors = [
        [1.0],
        [2.0],
        [-1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0] * 9000,
        [2.0] * 9000,
    ]
    rows = [
        *enumerate(
            [
                *invalid_vectors,
                *invalid_vectors,
                *extreme_vectors,
                [0.0, 1.0],
                [-0.0, 1.0],
            ]
        )
    ]
    rows += [
        (None, [3.0]),
        (None, [5.0, -5.0]),
        (None, None),
        rows[14],
        (15, [-1.0, 0.0]),
    ]
    assert_same_rows(
        find_near_duplicates(make_embeddings_df(spark, rows)),
        deduplicate_brute_force(rows),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0, 0, 0, 0]),
        (2, [19.0, 5, 3, 2, 1]),
        (3, [19.0, -5, -3, -2, -1.000001]),
    ]
    result_df = find_near_duplicates(make_embeddings_df(spark, rows), HIGH_RECALL_INDEX)
    assert sorted(rows_of(result_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize(("recall", "least_found"), [(0.999, 0.99), (0.9, 0.88)])
def test_calibrated_recall_holds_at_threshold(spark, recall, least_found):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.standard_normal((3000, 64)))
    above_threshold = make_vectors_at_cosine(rng, originals[:2000], 0.9501)
    below_threshold = make_vectors_at_cosine(rng, originals[2000:], 0.9499)
    rows = enumerate(np.vstack([originals, above_threshold, below_threshold]).tolist())
    result_df = find_near_duplicates(
        make_embeddings_df(spark, rows), CollisionIndex(recall=recall)
    )
    duplicates = rows_of(result_df.where("NOT kept").select("vec_id", "component_id"))
    assert all(
        vec_id == 3000 + component_id < 5000 for vec_id, component_id in duplicates
    )
    assert len(duplicates) >= least_found * 2000


@pytest.mark.parametrize("n_rows", [1, 255, 256, 400])
def test_collision_counts_match_brute_force_and_random_pairs_are_rarely_candidates(
    n_rows,
):
    index = CollisionIndex()
    vectors = np.random.default_rng(3).standard_normal((n_rows, 64))
    signatures = np.array(
        index.sketch(pa.array(vectors.tolist())).field("marks").to_pylist()
    )
    counts = index.collisions(signatures, signatures)
    assert (
        counts == (abs(signatures[:, None] - signatures) <= index.reach).sum(axis=2)
    ).all()
    assert (counts >= index.min_collisions).sum() <= n_rows + n_rows**2 / 1000


def test_work_is_linear_in_dense_cluster_size(spark, monkeypatch):
    tiled_row_counts = []
    original_in_tiles = embedding_dedup._in_tiles

    def spy_in_tiles(*args):
        tiled_row_counts.append((tiled_df := original_in_tiles(*args)).count())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    rng = np.random.default_rng(4)
    rows = enumerate(
        [*make_vector_cluster(rng, 6000, 0.998).tolist(), *np.eye(32).tolist()]
    )
    result_df = find_near_duplicates(make_embeddings_df(spark, rows), block_rows=50)
    assert {row[1:3] for row in rows_of(result_df) if row[0] < 6000} == {(5999, 0)}
    assert tiled_row_counts[0] < 2 * 6000 * CollisionIndex(n_vectors=6032).n_layouts


def test_sketch_size_is_bounded_and_pairs_are_deduplicated_across_layouts(
    spark, monkeypatch
):
    tile_stats = []
    original_in_tiles = embedding_dedup._in_tiles

    def spy_in_tiles(*args):
        tiled_df = original_in_tiles(*args)
        tile_stats.extend(
            tiled_df.selectExpr("max(layout)", "max(size(earlier_cells))").first()
        )
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    rng = np.random.default_rng(5)
    originals = normalize_vectors(rng.standard_normal((100, 32)))
    rows = list(
        enumerate(
            np.vstack(
                [originals, make_vectors_at_cosine(rng, originals, 0.951)]
            ).tolist()
        )
    )
    result_df = find_near_duplicates(
        make_embeddings_df(spark, rows), replace(HIGH_RECALL_INDEX, cell_rows=4)
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows))
    max_layout, max_earlier_cells = tile_stats
    assert max_layout > 25 and max_earlier_cells == 4


def test_empty_table(spark):
    assert find_near_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_embedding_groups_report_matches_brute_force_on_sample_table(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.embedding_groups(spark, medium_dir), deduplicate_brute_force(rows)
    )
