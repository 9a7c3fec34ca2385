"""Tests for screening stored fingerprints: size-based pruning and accuracy against exact similarity."""

import random

import pyarrow.parquet as pq
import pytest

from ligandry.operators.fingerprints import Fingerprinter
from ligandry.operators.screening import screen, candidate_size_ranges
from ligandry.plans import screens
from ligandry.sources.storage import create_small_dataframe
from tests.brute_force.library import group_rows
from tests.brute_force.properties import circular_features, subgraph_shapes, tanimoto
from tests.helpers import make_table_like, write_tables

# Synthetic bit sets with 0 to 199 on bits. Sets of similar size overlap heavily.
BIT_SETS = [
    sorted(random.Random(n).sample(range(n % 200 * 9 // 8), n % 200))
    for n in range(6000)
]


def make_fingerprints_df(spark, id_col: str, ids):
    rows = [(n, Fingerprinter().spec, BIT_SETS[n]) for n in ids]
    return create_small_dataframe(
        spark, rows, f"{id_col} bigint, fp_spec string, on_bits array<int>"
    )


@pytest.mark.parametrize("threshold", [1e-300, 0.1, 0.3, 0.7, 0.9, 1])
def test_size_ranges_cover_all_candidate_sizes_with_bounded_range_count(threshold):
    for size in range(1, 200):
        ((low, high),) = candidate_size_ranges([size], threshold)
        candidate_sizes = [
            n for n in range(1, 2100) if min(n, size) / max(n, size) >= threshold
        ]
        assert low <= candidate_sizes[0] and candidate_sizes[-1] <= high
    assert len(candidate_size_ranges(range(0, 10**6, 7), threshold)) < 30


def test_hashed_similarities_approximate_exact_feature_similarities(
    spark, tables, expected, tmp_path
):
    library = [rows[0] for rows in group_rows(expected.compounds, "smiles").values()][
        :250
    ]
    entries = [(row["source_pos"], row["input_smiles"]) for row in library]
    input_tables = tables | {
        "smiles_list": make_table_like(tables["smiles_list"], entries)
    }
    hits = screens.stored_fingerprint_screen(
        spark, write_tables(tmp_path, input_tables)
    ).collect()
    extractors = {
        "circular": lambda structure: circular_features(structure, 3),
        "path": subgraph_shapes,
    }
    for kind, extract_features in extractors.items():
        library_features = {
            row["source_pos"]: extract_features(row["structure"]) for row in library
        }
        errors, recall_flags = [], []
        for query in expected.queries:
            query_features = extract_features(query["structure"])
            exact = {
                position: tanimoto(query_features, features)
                for position, features in library_features.items()
            }
            actual = {
                h.source_pos: h.similarity
                for h in hits
                if h[:2] == (kind, query["query_id"])
            }
            errors += [
                abs(score - exact[position]) for position, score in actual.items()
            ]
            cutoff = max(0.3, sorted(exact.values())[-100]) + 0.05
            recall_flags += [
                position in actual for position in exact if exact[position] > cutoff
            ]
        assert sum(error <= 0.05 for error in errors) >= 0.9 * len(errors) > 0, kind
        assert sum(recall_flags) >= 0.95 * len(recall_flags) > 0, kind
