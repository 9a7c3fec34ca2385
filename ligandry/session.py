"""Spark session setup, shared storage for intermediate results, and partitioning helpers."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Sequence
from functools import reduce
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from ligandry.sources import storage

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark underestimates decoded and exploded table sizes, so broadcast only on AQE runtime stats.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_contexts_with_package = WeakSet()


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build a session with the project defaults. All jobs also accept externally built sessions."""
    builder = SparkSession.builder.appName("ligandry").config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ligandry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared directory."""
    output_dir = output or f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    storage.logger.info("Writing %s to %s", label, output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop they
    # grow to millions of digits and stall the planner, so rebuild the DataFrame without one.
    return _dataframe_from_internal_rdd(
        checkpointed._jdf.queryExecution().logical().rdd(), like=checkpointed
    )


def with_shuffle_reuse(rows: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle output is reused by all later queries.

    Nothing is persisted, and partitions on a lost executor are recomputed as usual.
    """
    return _dataframe_from_internal_rdd(rows._jdf.queryExecution().toRdd(), like=rows)


def _dataframe_from_internal_rdd(internal_rdd, like: DataFrame) -> DataFrame:
    spark = like.sparkSession
    schema = like._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, schema, False), spark
    )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, where data size understates the cost."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before CPU-bound work: round-robin, or by ``keys``, which must not be skewed."""
    return rows.repartition(get_compute_partition_count(rows.sparkSession), *keys)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), tables)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if (
        package_dir.is_dir()
    ):  # Otherwise it is in an archive that Spark has already distributed.
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{resolve_output_dir(spark, None, package_dir.name)}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)
