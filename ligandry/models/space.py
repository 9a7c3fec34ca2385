"""PCA and clustering on standardised descriptors. Rows with missing descriptors are excluded."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.functions.sql import all_finite, double
from ligandry.models.splits import SEED
from ligandry.session import materialize

_AXES = range(len(DESCRIPTORS))


def _standardise(df: DataFrame) -> tuple[DataFrame, int]:
    """Return complete rows with z-scores in ``point``, and their count. Constant columns become 0."""
    complete_df = df.where(all_finite(DESCRIPTORS)).selectExpr(
        "compound_id", *DESCRIPTORS
    )
    stat_exprs = [
        f"array(avg({n}), IF(min({n}) < max({n}), std({n}), NULL))" for n in DESCRIPTORS
    ]
    n_rows, *stats = complete_df.selectExpr("count(*)", *stat_exprs).first()
    z_scores = [
        f"({name} - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(DESCRIPTORS, stats)
    ]
    return complete_df.selectExpr("*", f"array({', '.join(z_scores)}) AS point"), n_rows


def compute_pca_projection(df: DataFrame) -> DataFrame:
    """Return ``pc1`` and ``pc2`` per compound, each oriented so its largest loading is positive."""
    scaled_df, n_rows = _standardise(df)
    if n_rows < 3:
        return scaled_df.limit(0).selectExpr("compound_id", "0D AS pc1", "0D AS pc2")
    vectors_df = scaled_df.select(array_to_vector("point").alias("vector"))
    projection_exprs = []
    for pc_no, component in enumerate(
        PCA(k=2, inputCol="vector").fit(vectors_df).pc.toArray().T, 1
    ):
        largest_idx = np.flatnonzero(
            np.abs(component) >= np.abs(component).max() - 1e-12
        )[0]
        loadings = component * np.sign(component[largest_idx])
        terms = " + ".join(f"point[{i}] * {double(loadings[i])}" for i in _AXES)
        projection_exprs.append(f"{terms} AS pc{pc_no}")
    return scaled_df.selectExpr("compound_id", *projection_exprs)


def cluster_by_properties(df: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return each compound's ``cluster_id`` and ``distance``, plus cluster profiles.

    A cluster's id is its lowest compound id. There are fewer than ``k`` clusters only if there are
    fewer than ``k`` distinct points.
    """
    points_df, n_rows = _standardise(df)
    if n_rows > 1:
        vectors_df = points_df.withColumn("features", array_to_vector("point"))
        kmeans = KMeans(
            k=k,
            seed=SEED,
            solver="row",
            initSteps=5,
            maxIter=40,
            tol=0.01,
            predictionCol="region",
        )
        points_df = materialize(
            kmeans.fit(vectors_df).transform(vectors_df).drop("features")
        )
    else:
        points_df = points_df.withColumn("region", F.lit(0))
    members_df, profiles_df, n_clusters = _summarise_clusters(points_df)
    # k-means can leave a cluster empty. Start a new one from the farthest point and its duplicates.
    while 0 < n_clusters < k:
        farthest = members_df.orderBy(F.desc("distance"), "compound_id").first()
        if farthest.distance < 1e-9:
            break
        is_farthest = f"point = array({', '.join(map(double, farthest.point))})"
        points_df = points_df.withColumn(
            "region", F.expr(f"IF({is_farthest}, {k + n_clusters}, region)")
        )
        members_df, profiles_df, n_clusters = _summarise_clusters(points_df)
    return members_df.select("compound_id", "cluster_id", "distance"), profiles_df


def _summarise_clusters(df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    summary_df = df.groupBy("region").agg(
        F.expr("min(compound_id) AS cluster_id"),
        F.expr("count(*) AS n_compounds"),
        F.expr(f"array({', '.join(f'avg(point[{i}])' for i in _AXES)}) AS centre"),
        *[F.expr(f"avg({name}) AS mean_{name}") for name in DESCRIPTORS],
    )
    summary_table = summary_df.toArrow()
    clusters_df = df.sparkSession.createDataFrame(summary_table)
    distance_sql = (
        f"sqrt({' + '.join(f'pow(point[{i}] - centre[{i}], 2)' for i in _AXES)})"
    )
    members_df = df.join(F.broadcast(clusters_df), "region").selectExpr(
        "*", f"{distance_sql} AS distance"
    )
    return members_df, clusters_df.drop("region", "centre"), len(summary_table)
