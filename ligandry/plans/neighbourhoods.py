"""Jobs that analyse pairwise similarity within a stored fingerprint collection."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.operators import analogues, diversity, neighbours, similarity_joins
from ligandry.operators.fingerprints import deduplicate_fingerprints
from ligandry.operators.labels import is_active
from ligandry.operators.screening import STRICT_THRESHOLD
from ligandry.plans import inputs
from ligandry.sources.tables import read_table


def similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Find all compound pairs with similarity at or above ``threshold``."""
    return similarity_joins.find_similar_pairs(
        inputs.read_collection_fingerprints(spark, data_dir), threshold
    )


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Find similar pairs by hashing, with about 99% recall and no false positives."""
    return similarity_joins.find_approx_similar_pairs(
        inputs.read_collection_fingerprints(spark, data_dir), threshold
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each compound's ``k`` nearest neighbours, excluding the compound itself."""
    return neighbours.find_nearest_neighbours(
        inputs.read_collection_fingerprints(spark, data_dir), k
    )


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each compound's approximate nearest neighbours, at roughly the cost of a few sorts."""
    neighbour_pairs = neighbours.find_nearest_neighbours(
        inputs.read_collection_fingerprints(spark, data_dir), k, exact=False
    )
    return neighbour_pairs.select(
        "compound_id", "neighbour_id", "neighbour_rank", "similarity"
    )


def neighbour_activity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Estimate each unlabelled compound's activity from its ``k`` nearest labelled neighbours."""
    fingerprints = inputs.read_fingerprints_with_activity(spark, data_dir, "left")
    return neighbours.estimate_from_neighbours(fingerprints, k)


def activity_cliffs(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Find pairs of structurally similar compounds with a large activity difference."""
    labelled = inputs.read_fingerprints_with_activity(spark, data_dir, "inner")
    return analogues.find_activity_cliffs(labelled, threshold)


def similarity_components(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Group compounds into analogue series, the connected components of the similarity graph."""
    return analogues.analogue_series(
        inputs.read_collection_fingerprints(spark, data_dir), threshold
    )


def sphere_exclusion_clusters(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Cluster compounds so each member's similarity to its centre is at least ``threshold``."""
    return analogues.sphere_exclusion(
        inputs.read_collection_fingerprints(spark, data_dir), threshold
    )


def hit_expansion(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Screen with the known actives, then iteratively with their hits, until no new hits appear."""
    fingerprints = inputs.read_fingerprints_with_activity(spark, data_dir, "left")
    return analogues.expand_hits(fingerprints, is_active(), threshold)


def diverse_subset(spark: SparkSession, data_dir: str, n_picks: int = 50) -> DataFrame:
    """Select mutually dissimilar compounds from the whole collection for an initial screen."""
    return diversity.pick_diverse(
        inputs.read_collection_fingerprints(spark, data_dir), n_picks
    )


def approx_sublibrary_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean pairwise similarity within each sublibrary."""
    sublibraries = inputs.read_collection(spark, data_dir).select(
        "compound_id", "sublibrary"
    )
    fingerprints = deduplicate_fingerprints(
        read_table(spark, data_dir, "external_fingerprints"), sublibraries
    )
    return diversity.estimate_mean_similarity(fingerprints, "sublibrary")
