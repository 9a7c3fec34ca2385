import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ligandry.llm import queries
from ligandry.llm.gray_index import GrayIndex, gray_rank
from ligandry.llm.simhash import drop_near_duplicates, near_duplicates
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def cluster_brute_force(fingerprints, max_distance):
    edges = (
        p
        for p in combinations(set(fingerprints), 2)
        if (p[0] ^ p[1]).bit_count() <= max_distance
    )
    return groups(fingerprints, edges)


def expected_rows(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = cluster_brute_force([fp for _, fp in fingerprints], 2)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


@pytest.mark.parametrize(
    "index", [GrayIndex(2), GrayIndex(2, 7, 8), GrayIndex(4, 1, 16)]
)
def test_gray_index_components_match_brute_force(spark, index):
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, 2**63, 2**63 - 1]
    while len(fingerprints) < 900:
        mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
        fingerprints += [
            rng.choice(fingerprints) ^ mask,
            fingerprints[1] ^ mask,
            rng.getrandbits(64),
        ]
    signed = np.array(list(set(fingerprints)), np.uint64).view(np.int64).tolist()
    result = index.links(
        create_small_dataframe(
            spark, [(value,) for value in signed], "fingerprint bigint"
        )
    )
    edges = [(a % 2**64, b % 2**64) for a, b in rows_of(result)]
    assert groups(fingerprints, edges) == cluster_brute_force(
        fingerprints, index.max_distance
    )


def test_dense_cluster_produces_few_edges_per_node(spark):
    edges = rows_of(GrayIndex().links(spark.range(2**13).toDF("fingerprint")))
    assert {node for edge in edges for node in edge} == set(range(2**13))
    assert len(edges) <= 6 * 2**13


def test_gray_rank_inverts_gray_code(spark):
    ranks = spark.range(-300, 300).selectExpr("xxhash64(id) AS rank")
    assert ranks.where(
        f"rank != {gray_rank('rank ^ shiftrightunsigned(rank, 1)')}"
    ).isEmpty()


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark, either_join):
    long_text = generate_text(1, 20_000)
    texts = [
        long_text,
        generate_text(2, 50),
        long_text + " more",
        long_text.upper(),
        "two words",
        "É b",
        "é b",
    ]
    rows = with_edge_case_rows(texts)
    documents = make_documents_df(spark, rows)
    clustered = near_duplicates(documents)
    assert_same_rows(
        clustered.selectExpr(
            "doc_id", "format_string('%016x', fingerprint)", "component_id"
        ),
        expected_rows(rows),
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(n for n, *_ in rows_of(deduplicated)) == [
        -(2**63),
        0,
        0,
        4,
        5,
        6,
        7,
        11,
        12,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dir), expected_rows(rows)
    )
