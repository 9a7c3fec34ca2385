"""Table and small-file I/O on any Hadoop-compatible file system. Write errors always propagate."""

import json
import logging
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger("ligandry")

# Spark's readers skip directories whose names start with an underscore.
BACKUP_DIR = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path (mounted disk, HDFS, S3 or GCS) for PyArrow on Python workers."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_file_names(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> Iterator[str]:
    """Iterate lazily over the matching names in a directory, in descending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    sorted_statuses = file_system.globStatus(hadoop_path) or []
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths matching a glob. An existing literal path takes precedence."""
    if exists(spark, pattern):
        return [qualify_path(spark, pattern)]
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as '128MB', in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a JSON file, returning None if it is missing or invalid JSON (e.g. truncated)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into the sibling ``BACKUP_DIR`` directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    name = f"{hadoop_path.getName()}-{uuid.uuid4().hex}"
    _, backup_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/{BACKUP_DIR}/{name}"
    )
    if not (
        file_system.mkdirs(backup_path.getParent())
        and file_system.rename(hadoop_path, backup_path)
    ):
        raise OSError(f"Could not move {path} to {backup_path.toString()}")
    logger.info("The earlier %s is kept as %s", path, backup_path.toString())


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    *partition_by: str,
    options: dict | None = None,
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``output_dir`` and return the stored table.

    An existing table is backed up first. A non-table directory is left intact and raises an error.
    """
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    if not exists(spark, f"{path}/_SUCCESS"):
        table_prefixes = ("part-", "_", ".", *[f"{column}=" for column in partition_by])
        if unexpected := [
            entry
            for entry in iter_file_names(spark, path)
            if not entry.startswith(table_prefixes)
        ]:
            raise FileExistsError(
                f"{path} holds {unexpected[0]!r}, which is no part of a table"
            )
    move_to_backup(spark, path)
    df.write.options(**options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(df.schema).parquet(path)


def report_metrics(spark: SparkSession, output_dir: str, name: str, **metrics) -> None:
    """Log a job's summary metrics and write them to ``<name>.json`` alongside its tables."""
    logger.info(
        "%s: %s", name, ", ".join(f"{key}={value}" for key, value in metrics.items())
    )
    write_json(spark, f"{output_dir}/{name}.json", metrics)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of constants or metrics that Spark can read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
