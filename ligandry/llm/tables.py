"""Corpus table readers and the key for joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.session import repartition_for_compute
from ligandry.sources import storage

# Ids may be null or duplicated, so documents are identified by a composite key of id and text.
DOCUMENT_KEY = ("id_key", "text_key")

_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``. The following columns are used:

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (0 or 1), toxic (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to give each core a file split."""
    table = read_table(spark, data_dir, name)
    n_bytes = storage.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
    is_small = n_bytes < spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    return repartition_for_compute(table) if is_small else table


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> list[Column]:
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def pack_document(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid column name collisions in joins."""
    return documents.select(*extra_columns, F.struct("*").alias("document"))


def unpack_document(rows: DataFrame, **columns: Column) -> DataFrame:
    """Unpack rows produced by ``pack_document``, adding or replacing the given columns."""
    document = F.col("document")
    for name, value in columns.items():
        document = document.withField(name, F.col(f"new.{name}"))
    if columns:
        rows = rows.withColumn(
            "new", F.struct(*[v.alias(name) for name, v in columns.items()])
        )
    return rows.select(document.alias("document")).select("document.*")
