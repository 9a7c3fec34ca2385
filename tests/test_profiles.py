"""Tests for descriptor summaries and projections that SQL cannot express, including edge cases."""

import numpy as np
import pandas as pd
import pytest

from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.models import space
from ligandry.plans import profiles
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def frame(medium_dir) -> pd.DataFrame:
    descriptors_pdf = pd.read_parquet(
        f"{medium_dir}/external_descriptors.parquet"
    ).set_index("compound_id")
    return descriptors_pdf.replace([np.inf, -np.inf], np.nan).sort_index()


@pytest.fixture(scope="module")
def standardised(frame) -> pd.DataFrame:
    complete_pdf = frame[list(DESCRIPTORS)].dropna()
    return (complete_pdf - complete_pdf.mean()) / complete_pdf.std()


def make_descriptors_df(spark, mol_weights):
    schema = "compound_id bigint, " + ", ".join(
        f"{name} double" for name in DESCRIPTORS
    )
    return create_small_dataframe(
        spark, [(n, w, *[0.1] * 14) for n, w in enumerate(mol_weights)], schema
    )


def test_subsets_are_written_per_rule_with_their_fingerprints(
    spark, data_dir, tmp_path
):
    profiles.filter_by_rule(spark, data_dir, str(tmp_path), "lead_like")
    subset_df = spark.read.parquet(str(tmp_path / "subsets" / "criteria=lead_like"))
    assert {"on_bits", *DESCRIPTORS} <= set(subset_df.columns)
    assert rows_of(subset_df.select("drug_like", "veber_compliant").distinct()) == [
        (True, True)
    ]
    with pytest.raises(ValueError, match="ghose"):
        profiles.filter_by_rule(spark, data_dir, criteria="veber,ghose")


def test_approximate_quantile_rank_error_is_within_one_percent(
    spark, medium_dir, frame
):
    rows = rows_of(profiles.approx_descriptor_quantiles(spark, medium_dir))
    groups = frame.groupby(frame.sublibrary.fillna("(none)"))
    assert len(rows) == (groups[list(DESCRIPTORS)].count() > 0).sum().sum()
    for group, descriptor, n, *quantiles in rows:
        values = groups.get_group(group or "(none)")[descriptor].dropna()
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            assert (values < quantile).sum() <= (probability + 0.01) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * n - 1


def test_chemical_space_projection_matches_svd(spark, medium_dir, standardised):
    components = np.linalg.svd(standardised, full_matrices=False)[2][:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    projection_df = profiles.chemical_space_projection(spark, medium_dir)
    assert_same_rows(projection_df, (standardised @ components.T).itertuples())


def test_clusters_are_compact_and_report_distance_to_centroid(
    spark, medium_dir, frame, standardised, tmp_path
):
    assignments_pdf = (
        profiles.descriptor_clusters(spark, medium_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assignments_pdf = assignments_pdf.set_index("compound_id").sort_index()
    centroids = standardised.groupby(assignments_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        standardised.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    centroid_indices = centroids.index.searchsorted(assignments_pdf.cluster_id)
    assert (
        list(centroids.index)
        == list(assignments_pdf.drop_duplicates("cluster_id").index)
        and len(centroids) == 10
    )
    assert assignments_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments_pdf)), centroid_indices], abs=1e-9
    )
    assert (distances.argmin(axis=1) == centroid_indices).mean() >= 0.95
    assert (assignments_pdf.distance**2).sum() <= 0.45 * (standardised**2).sum().sum()
    profiles_pdf = (
        pd.read_parquet(tmp_path / "cluster_profiles")
        .set_index("cluster_id")
        .sort_index()
    )
    molwt_by_cluster = frame.molwt.groupby(assignments_pdf.cluster_id)
    assert list(profiles_pdf.n_compounds) == list(molwt_by_cluster.count())
    assert list(profiles_pdf.mean_molwt) == pytest.approx(list(molwt_by_cluster.mean()))


@pytest.mark.parametrize(
    ("weights", "n_clusters"),
    [
        ([1.0], 1),
        ([1.0, 2.0, 1.0, 3.0], 3),
        ([0.0] * 200 + [4.0**n for n in range(9)], 10),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_rows(
    spark, weights, n_clusters
):
    assignments_df, _ = space.cluster_by_properties(make_descriptors_df(spark, weights))
    assert len({row.cluster_id for row in assignments_df.collect()}) == n_clusters
