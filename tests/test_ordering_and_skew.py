"""Tests for distributed global ordering and data skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from ligandry.operators import ordering, skew
from ligandry.sources.keyed_table import KeyedTable
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, get_query_plan, rows_of, settings


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 3000, 3, 7), [F.desc("id")], "place"
    )
    assert_same_rows(
        numbered_df,
        [(3000 - 3 * row_number, row_number) for row_number in range(1, 1001)],
    )


@pytest.mark.parametrize("n_values", [1, 2, 30_000])
def test_order_statistics_are_exact_with_and_without_ties(spark, monkeypatch, n_values):
    monkeypatch.setattr(ordering, "_MAX_LISTED", 20)
    rng = random.Random(n_values)
    values = [
        rng.choice([5.0, rng.lognormvariate(0, 3), rng.gauss()])
        for _ in range(n_values)
    ]
    ranks = [0, n_values - 1, *[rng.randrange(n_values) for _ in range(12)]]
    ranked = ordering.RankedValues(
        create_small_dataframe(spark, [(value,) for value in values], "x double"), "x"
    )
    assert ranked.count == n_values
    assert ranked.at(*ranks) == [sorted(values)[rank] for rank in ranks]


@pytest.mark.parametrize("n_values", [7, 1200])
def test_order_statistics_preserve_64_bit_precision(spark, n_values):
    hashes_df = spark.range(n_values).selectExpr("xxhash64(id) AS x")
    ranks = range(0, n_values, 1 + n_values // 100)
    sorted_hashes = sorted(row.x for row in hashes_df.collect())
    assert ordering.RankedValues(hashes_df, "x").at(*ranks) == [
        sorted_hashes[rank] for rank in ranks
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    expected_rows = rows_of(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], "id", how), expected_rows
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "id")
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_for_small_and_large_limits(spark, limit):
    df = spark.range(0, 8000, 1, 4).selectExpr("id", "id % 2 AS side")
    top_df = skew.top_per_group(df, "side", "id", limit, "place")
    assert_same_rows(top_df, [(n, n % 2, n // 2 + 1) for n in range(2 * limit)])


@pytest.mark.parametrize("key_length, is_broadcast", [(10, True), (2000, False)])
def test_changed_keys_are_broadcast_based_on_byte_size_not_row_count(
    spark, tmp_path, monkeypatch, key_length, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    table = KeyedTable(spark, str(tmp_path), ["smiles"], n_buckets=2)
    smiles_expr = f"repeat('C', int({key_length} + id)) AS smiles"
    table.replace(spark.range(0, 4, 1, 1).selectExpr(smiles_expr, "'old' AS state"))
    table.upsert(spark.range(2, 6, 1, 1).selectExpr(smiles_expr, "'new' AS state"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "Broadcast" in get_query_plan(current_df := table.read())
        ) == is_broadcast
    expected_rows = [
        ("C" * (key_length + n), "old" if n < 2 else "new") for n in range(6)
    ]
    assert_same_rows(current_df, expected_rows)
