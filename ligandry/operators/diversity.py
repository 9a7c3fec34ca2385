"""Diversity metrics and diverse subset selection for compound collections."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.functions.bitsets import similarity_matrix
from ligandry.operators.skew import salted_join
from ligandry.session import repartition_for_compute, distribute_package
from ligandry.sources.storage import create_small_dataframe

_CELL_ROWS = 384
_FIXED_POINT_SCALE = 1 << 40


def pick_diverse(
    fingerprints: DataFrame, n_picks: int = 50, shortlist_size: int = 1024
) -> DataFrame:
    """Select a diverse subset with MaxMin: each pick is the compound least similar to earlier picks.

    The result is identical to scanning once per pick, but needs far fewer scans. Each scan collects
    only the ``shortlist_size`` most distant compounds. Maximum similarity to the picks never
    decreases, so picking can continue while the best candidate is within the shortlist's cutoff.
    """
    distribute_package(fingerprints.sparkSession)
    candidates = fingerprints.where("size(on_bits) > 0").select(
        "compound_id", "fp_spec", "on_bits"
    )
    scored, picked_batches, picks = candidates.withColumn("closest", F.lit(0.0)), [], []
    while len(picks) < n_picks:
        shortlist = (
            scored.orderBy("closest", "compound_id").limit(shortlist_size).toArrow()
        )
        if not len(shortlist):
            break
        selected = _pick_from_shortlist(
            shortlist,
            n_picks - len(picks),
            is_everything=len(shortlist) < shortlist_size,
        )
        picked_batches.append(
            shortlist.drop_columns("closest").take([index for index, _ in selected])
        )
        picks += zip(
            picked_batches[-1]["compound_id"].to_pylist(),
            [similarity for _, similarity in selected],
        )
        remaining = candidates.where(
            f"compound_id NOT IN ({', '.join(str(compound_id) for compound_id, _ in picks)})"
        )
        scored = remaining.withColumn(
            "closest", _max_similarity_to_picks(pa.concat_tables(picked_batches))
        )
    rows = [
        (n, compound_id, similarity if n > 1 else None)
        for n, (compound_id, similarity) in enumerate(picks, 1)
    ]
    schema = "pick_no int, compound_id bigint, closest_similarity double"
    return create_small_dataframe(fingerprints.sparkSession, rows, schema)


def _pick_from_shortlist(
    shortlist: pa.Table, max_picks: int, is_everything: bool
) -> list[tuple[int, float]]:
    """Return (row index, similarity when picked) pairs from the sorted shortlist, in pick order."""
    ids = shortlist["compound_id"].to_numpy()
    max_similarity = shortlist["closest"].to_numpy()
    cutoff = (1.0, np.inf) if is_everything else (max_similarity[-1], ids[-1])
    selected = []
    while len(selected) < max_picks:
        index = np.lexsort([ids, max_similarity])[0]
        if (max_similarity[index], ids[index]) > cutoff:
            break
        selected.append((int(index), float(max_similarity[index])))
        max_similarity = np.maximum(
            max_similarity,
            similarity_matrix(shortlist, shortlist.slice(index, 1))[:, 0],
        )
        max_similarity[index] = np.inf
    return selected


def _max_similarity_to_picks(picks: pa.Table) -> Column:
    @F.arrow_udf("double")
    def compute_max_similarity(specs: pa.Array, on_bits: pa.Array) -> pa.Array:
        batch = pa.table({"fp_spec": specs, "on_bits": on_bits})
        return pa.array(similarity_matrix(batch, picks).max(axis=1))

    return compute_max_similarity("fp_spec", "on_bits")


def estimate_mean_similarity(fingerprints: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_compounds`` and the estimated pairwise ``mean_similarity`` for each group.

    Each group is hashed into buckets of a few hundred compounds, and similarities are summed per
    bucket. Pairs within buckets are an unbiased sample of all pairs, with a standard error below
    0.003. The result is exact for a group that fits in one bucket. Sums use fixed-point arithmetic
    so that they do not depend on row order.
    """

    def sum_bucket_similarities(bucket: pa.Table) -> pa.Table:
        scaled = np.rint(
            np.triu(similarity_matrix(bucket, bucket), 1) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        return pa.table(
            {
                group_col: bucket[group_col][:1],
                "n": [len(bucket)],
                "total": [scaled.sum()],
            }
        )

    distribute_package(fingerprints.sparkSession)
    # Wrap the group key in a struct to make the join null-safe.
    keyed = fingerprints.selectExpr(
        "compound_id", "fp_spec", "on_bits", f"struct({group_col}) AS wrapped"
    )
    bucket_counts = keyed.groupBy("wrapped").agg(
        F.expr(f"ceil(count(*) / {_CELL_ROWS}) AS n_cells")
    )
    bucketed = salted_join(keyed, bucket_counts, ["wrapped"], "compound_id").selectExpr(
        f"wrapped.{group_col}",
        "pmod(xxhash64(compound_id), n_cells) AS cell",
        "fp_spec",
        "on_bits",
    )
    schema = f"{group_col} {fingerprints.schema[group_col].dataType.simpleString()}, n bigint, total bigint"
    similarity_sum = f"double(sum(CAST(total AS DECIMAL(20)))) / {_FIXED_POINT_SCALE}"
    return (
        repartition_for_compute(bucketed, group_col, "cell")
        .groupBy(group_col, "cell")
        .applyInArrow(sum_bucket_similarities, schema)
        .groupBy(group_col)
        .agg(
            F.expr("sum(n) AS n_compounds"),
            F.expr(
                f"try_divide({similarity_sum}, sum(n * (n - 1) DIV 2)) AS mean_similarity"
            ),
        )
    )
