"""The activity model: a random forest regressor stored as a node table rather than in memory.

MLlib builds its trees on the Spark driver, and deep trees have about one node per training row. It
is therefore used only for forests of bounded size, trained in subforests (groves) of a few trees
that are each saved and released as soon as they finish. Larger forests are trained on the executors
by ``branches``. All other operations read the stored nodes.
"""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.functions.sql import double
from ligandry.models import branches, node_table
from ligandry.models.features import VECTOR_COLUMN, Features
from ligandry.models.histograms import TreeParams
from ligandry.models.node_table import TRAVERSAL_COLUMN, NodeTable
from ligandry.models.splits import SEED
from ligandry.session import materialize, resolve_output_dir
from ligandry.sources import storage

MIN_ROWS = 5
TOP_FEATURES = 5

# A forest that could have more nodes than this is not built on the driver.
MAX_DRIVER_NODES = 1_000_000
# Subforests train concurrently as long as their combined node count cannot exceed this limit.
MAX_GROWING_NODES = 1_000_000

_MAX_CONCURRENT_SUBFORESTS = 7
_SMALL_SUBFOREST_NODES = 200_000
_ROWS_PER_PARTITION = 250_000
# MLlib adds the partition index to the seed, so subforest seeds are spaced far apart.
_SEED_STRIDE = 1 << 32

# The columns of MLlib's saved forests needed to build the node table.
_MLLIB_NODE_SCHEMA = """treeID int, nodeData struct<id int, prediction double,
    impurityStats array<double>, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""
_IMPORTANCE_SCHEMA = """feature string, feature_no int, importance double, importance_rank int,
    top_five boolean"""


class NoModelError(ValueError):
    """Predictions were requested, but no model has been trained."""


class IncompleteModelError(NoModelError):
    """A model's node table is missing or does not match its saved metadata."""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters, which fully determine the subforests and their seeds.

    The default depth is the maximum that MLlib allows.
    """

    n_trees: int = 100
    max_depth: int = 30
    min_leaf_rows: int = 1
    max_bins: int = 32
    features_per_split: str = "all"
    seed: int = SEED
    trees_per_grove: int = 8

    @property
    def grove_size(self) -> int:
        """Trees per subforest, increased when ``max_depth`` alone keeps the trees small."""
        return max(
            self.trees_per_grove, _SMALL_SUBFOREST_NODES // 2 ** (self.max_depth + 1)
        )

    @property
    def n_groves(self) -> int:
        return math.ceil(self.n_trees / self.grove_size)

    def grove(self, index: int) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=VECTOR_COLUMN,
            labelCol="activity",
            numTrees=min(self.grove_size, self.n_trees - index * self.grove_size),
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed + index * _SEED_STRIDE,
            maxMemoryInMB=64,
            cacheNodeIds=True,  # Avoid sending the partial trees to every task on every pass
        )

    def rules(self, features: Features) -> TreeParams:
        """Build equivalent parameters for ``branches``. ``features_per_split`` follows MLlib."""
        n = len(features.names)
        strategy = self.features_per_split.lower()
        presets = {
            "all": n,
            "auto": n / 3,
            "onethird": n / 3,
            "sqrt": n**0.5,
            "log2": math.log2(n),
        }
        subset_size = (
            presets[strategy]
            if strategy in presets
            else float(strategy) * (1 if strategy.isdigit() else n)
        )
        n_bins = 2 if features.are_bits else self.max_bins
        n_candidates = min(math.ceil(subset_size) or 1, n)
        return TreeParams(
            features.are_bits,
            n,
            n_bins,
            n_candidates,
            self.max_depth,
            self.min_leaf_rows,
        )

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the number of nodes in one tree."""
        return 2 * min(math.ceil(n_rows / self.min_leaf_rows), 2**self.max_depth)

    def groves_at_once(self, n_rows: int) -> int:
        """Return how many subforests can train concurrently. This affects speed, not results."""
        n_within_budget = MAX_GROWING_NODES // (
            self.most_nodes(n_rows) * self.grove_size
        )
        return max(min(n_within_budget, _MAX_CONCURRENT_SUBFORESTS), 1)


@dataclass(frozen=True)
class ActivityModel:
    """A forest's nodes and the features it was fitted on. Missing values are treated as 0."""

    nodes: NodeTable
    features: Features
    settings: ForestSettings
    label_range: Sequence[float]
    saved_in: str | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column: the mean of each row's leaf values across all trees."""
        return self._with_prediction(self.nodes.walk(rows, self.features)).drop(
            TRAVERSAL_COLUMN
        )

    def explain(self, rows: DataFrame, key: str) -> DataFrame:
        """Return ``feature_value`` and ``contribution`` per ``key`` and ``feature`` (Saabas 2014).

        Along each decision path, every change in node value is attributed to the split feature.
        The ``prediction`` therefore equals ``baseline``, the mean root value, plus all contributions.
        """
        if self.features.are_bits:
            raise ValueError("Only a model on descriptors can be explained")
        n_trees = self.settings.n_trees
        roots = self.nodes.rows.where("node_id = 0").select("node_value").collect()
        per_feature = F.arrays_zip(
            F.lit(list(self.features.names)).alias("feature"),
            self.features.values().alias("feature_value"),
            F.col(f"{TRAVERSAL_COLUMN}.credits").alias("credit"),
        )
        return (
            self._with_prediction(self.nodes.walk(rows, self.features, explains=True))
            .select(key, "prediction", F.inline(per_feature))
            .selectExpr(
                *[
                    key,
                    "feature",
                    "feature_value",
                    f"credit / {n_trees} AS contribution",
                ],
                f"{double(math.fsum(root.node_value for root in roots) / n_trees)} AS baseline",
                "prediction",
            )
        )

    def _with_prediction(self, traversed_df: DataFrame) -> DataFrame:
        # Clamp the result, since rounding can push a mean of leaf means outside the label range.
        low, high = map(double, self.label_range)
        clamped_sql = f"greatest({low}, least({high}, {TRAVERSAL_COLUMN}.total / {self.settings.n_trees}))"
        return traversed_df.withColumn("prediction", F.expr(clamped_sql))


def fit_model(
    rows: DataFrame,
    key: str,
    features: Features = Features(),
    settings: ForestSettings = ForestSettings(),
) -> ActivityModel:
    """Fit a forest to ``activity``. The result is independent of row order and partitioning."""
    n_rows, *label_range = rows.selectExpr(
        "count(*)", "min(activity)", "max(activity)"
    ).first()
    label_scale = compute_label_scale(label_range)
    scaled_df = rows.withColumn("activity", F.col("activity") / label_scale)
    if settings.n_trees * settings.most_nodes(n_rows) <= MAX_DRIVER_NODES:
        raw_nodes_df = _fit_mllib_subforests(scaled_df, key, features, settings, n_rows)
    else:
        params = settings.rules(features)
        raw_nodes_df = branches.fit_forest(
            scaled_df, key, features, params, settings.n_trees, settings.seed
        )
    nodes = _to_node_table(raw_nodes_df, features, label_scale)
    return ActivityModel(
        NodeTable(nodes, _count_nodes_per_tree(nodes)), features, settings, label_range
    )


def compute_label_scale(label_range: Sequence[float]) -> float:
    """Return the power-of-two divisor that brings all label magnitudes below 0.25 for MLlib.

    MLlib stops splitting a node once its variance is below a fixed epsilon. With larger labels,
    rounding errors would send half the leaves through another pass; with tiny ones, no node would split.
    """
    return 2.0 ** min(math.frexp(max(map(abs, label_range)))[1] + 2, 500)


def _fit_mllib_subforests(
    rows: DataFrame, key: str, features: Features, settings: ForestSettings, n_rows: int
) -> DataFrame:
    """Fit subforests with MLlib and return nodes in the same schema as ``branches.fit_forest``."""
    spark = rows.sparkSession
    # MLlib samples in row order within each partition, so that order must depend only on the data.
    partitioned_df = rows.repartition(
        math.ceil(n_rows / _ROWS_PER_PARTITION), key
    ).sortWithinPartitions(key)
    train_df = materialize(
        features.assemble(partitioned_df).select(VECTOR_COLUMN, "activity")
    )
    folder = resolve_output_dir(spark, None, "groves")

    def fit_subforest(index: int) -> None:
        settings.grove(index).fit(train_df).save(f"{folder}/{index}")

    with ThreadPoolExecutor(settings.groves_at_once(n_rows)) as pool:
        list(
            pool.map(
                inheritable_thread_target(spark)(fit_subforest),
                range(settings.n_groves),
            )
        )
    saved_df = spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(f"{folder}/*/data")
    subforest_col = F.expr(
        "int(element_at(split(_metadata.file_path, '/'), -3)) AS grove"
    )
    return saved_df.select(subforest_col, "treeID", "nodeData.*").selectExpr(
        f"grove * {settings.grove_size} + treeID + 1 AS tree_no",
        "bigint(id) AS node_id",
        "IF(leftChild < 0, NULL, bigint(leftChild)) AS left_id",
        "bigint(rightChild) AS right_id",
        "split.featureIndex AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "impurityStats[0] AS n_draws",
        "prediction AS mean",
        "gain * impurityStats[0] AS error",
    )


def _to_node_table(
    raw_nodes_df: DataFrame, features: Features, label_scale: float
) -> DataFrame:
    def null_if_leaf(expr: str, alias: str) -> str:
        return f"IF(left_id IS NULL, NULL, {expr}) AS {alias}"

    return raw_nodes_df.withColumn(
        "names", F.split(F.lit("\n".join(features.names)), "\n")
    ).selectExpr(
        "tree_no",
        "node_id",
        null_if_leaf("names[feature]", "feature"),
        null_if_leaf("threshold", "threshold"),
        "left_id",
        null_if_leaf("right_id", "right_id"),
        "bigint(n_draws)",
        f"mean * {double(label_scale)} AS node_value",
        null_if_leaf("feature + 1", "feature_no"),
        null_if_leaf(f"error * {double(label_scale**2)}", "error_removed"),
    )


def _count_nodes_per_tree(nodes: DataFrame) -> list[int]:
    return [
        n_nodes for _, n_nodes in sorted(nodes.groupBy("tree_no").count().collect())
    ]


def save_model(spark: SparkSession, model: ActivityModel | None, folder: str) -> None:
    """Write the ``nodes`` table, then ``model.json`` with the feature order and settings.

    Passing None marks the folder as having no model, regardless of its previous contents.
    """
    if model is not None and model.saved_in == storage.qualify_path(spark, folder):
        return
    storage.write_json(spark, f"{folder}/model.json", {})
    if model is not None:
        storage.write_table(model.nodes.rows, folder, "nodes")
        metadata = {
            "features": asdict(model.features),
            "settings": asdict(model.settings),
            "label_range": model.label_range,
            "tree_sizes": model.nodes.tree_sizes,
        }
        storage.write_json(spark, f"{folder}/model.json", metadata)


def has_model(spark: SparkSession, folder: str) -> bool:
    return bool(storage.read_json(spark, f"{folder}/model.json"))


def load_model(
    spark: SparkSession, folder: str, block_bytes: int = node_table.BLOCK_BYTES
) -> ActivityModel:
    """Load a saved model and validate its node table. Scoring reads blocks of ``block_bytes``."""
    if not (metadata := storage.read_json(spark, f"{folder}/model.json")):
        raise NoModelError(
            f"No trained model in {folder}; training needs at least {MIN_ROWS} labelled compounds"
        )
    if not storage.exists(spark, f"{folder}/nodes"):
        raise IncompleteModelError(f"The model in {folder} lacks its table of nodes")
    nodes = spark.read.schema(node_table.SCHEMA).parquet(f"{folder}/nodes")
    if (tree_sizes := _count_nodes_per_tree(nodes)) != metadata["tree_sizes"]:
        raise IncompleteModelError(
            f"The nodes in {folder} are not those that were saved"
        )
    return ActivityModel(
        NodeTable(nodes, tree_sizes, block_bytes),
        Features(**metadata["features"]),
        ForestSettings(**metadata["settings"]),
        metadata["label_range"],
        storage.qualify_path(spark, folder),
    )


def importances(spark: SparkSession, model: ActivityModel | None) -> DataFrame:
    """Rank features by their share of the total split gain. Return no rows if there is no model."""
    rows = []
    if model is not None:
        splits_df = model.nodes.rows.where("error_removed > 0")
        gains = dict(splits_df.groupBy("feature_no").sum("error_removed").collect())
        names = dict(enumerate(model.features.names, 1))
        total_gain = math.fsum(gains.values()) or 1
        for rank, feature_no in enumerate(
            sorted(names, key=lambda n: -gains.get(n, 0)), 1
        ):
            importance = gains.get(feature_no, 0) / total_gain
            rows.append(
                (names[feature_no], feature_no, importance, rank, rank <= TOP_FEATURES)
            )
    return storage.create_small_dataframe(spark, rows, _IMPORTANCE_SCHEMA).coalesce(1)
