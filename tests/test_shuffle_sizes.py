"""Tests for the shuffle size of fingerprint searches, measured from physical plan metrics."""

import random
from unittest.mock import patch

import pytest

from ligandry.operators import neighbours, skew
from ligandry.operators.fingerprints import (
    deduplicate_fingerprints,
    with_representatives,
)
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

N_FINGERPRINTS = 1500
N_DUPLICATES = 20


def bytes_written(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return bytes_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return bytes_written(plan.plan())
    children = plan.children()
    is_shuffle = plan.nodeName() == "Exchange"
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value() if is_shuffle else 0
    )
    return node_bytes + sum(
        bytes_written(children.apply(n)) for n in range(children.size())
    )


def measure_shuffle_ratio(df, transform) -> float:
    """Return the bytes ``transform`` shuffles across all checkpoints, relative to one shuffle of ``df``."""
    df_class = type(df)
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        df.repartition(4).checkpoint()
        transform(df).checkpoint()
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan()
        for call in checkpoint_spy.call_args_list
    ]
    baseline_bytes, *transform_bytes = map(bytes_written, plans)
    return sum(transform_bytes) / baseline_bytes


def random_fingerprints(spark):
    """Generate synthetic fingerprints in which the last ``N_DUPLICATES`` duplicate the first ones."""
    rng = random.Random(3)
    bit_sets = [rng.sample(range(2048), 70) for _ in range(N_FINGERPRINTS)]
    rows = [
        (compound_id, "a", bits)
        for compound_id, bits in enumerate(bit_sets + bit_sets[:N_DUPLICATES])
    ]
    return deduplicate_fingerprints(
        create_small_dataframe(spark, rows, SCHEMAS["external_fingerprints"])
    )


@pytest.fixture(scope="module")
def prints(spark):
    return random_fingerprints(spark)


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_duplicates_are_found_without_shuffling_unique_fingerprints(
    prints, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert measure_shuffle_ratio(prints, with_representatives) < 0.5
    keys = range(N_FINGERPRINTS + N_DUPLICATES)
    expected_rows = [
        (key, key % N_FINGERPRINTS, 1 + (key % N_FINGERPRINTS < N_DUPLICATES))
        for key in keys
    ]
    assert_same_rows(
        with_representatives(prints).select("compound_id", "node", "n_copies"),
        expected_rows,
    )


def test_neighbour_estimation_shuffles_compact_fingerprints(prints):
    labelled_df = prints.selectExpr(
        "*", "IF(compound_id % 2 = 0, 5D, NULL) AS activity"
    )
    assert measure_shuffle_ratio(labelled_df, neighbours.estimate_from_neighbours) < 3.9
