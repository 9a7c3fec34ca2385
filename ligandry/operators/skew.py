"""Joins and rankings that keep tasks balanced when keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ligandry.operators.bloom import BloomFilter
from ligandry.session import materialize, get_compute_partition_count

MAX_BROADCAST_BYTES = 32 << 20

_MIN_TASK_BYTES = 1 << 20
_MAX_SALTS = 1024
_MAX_HOT_KEYS = 4096


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has only a few rows per key, but may be just as large.

    Hot keys are detected in one pass with a bounded frequent-items sketch. Their rows are salted by
    ``row_id``, and their lookup rows are replicated for every salt. The detection pass scans
    ``rows``, or ``like`` if given: a table with the same keys that is cheaper to read.

    ``how`` is 'inner', 'left', 'semi' or 'anti'.
    """
    n_partitions = get_compute_partition_count(rows.sparkSession)
    n_salts = min(n_partitions, _MAX_SALTS)
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = (rows if like is None else like).selectExpr(f"{key_hash} AS key_hash")
    hot_hashes = hashes.freqItems(
        ["key_hash"], 1 / min(4 * n_partitions, _MAX_HOT_KEYS)
    ).first()[0]
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    row_salt = f"IF({is_hot}, pmod(hash({row_id}), {n_salts}), 0)"
    lookup_salts = f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"
    return (
        rows.withColumn("salt", F.expr(row_salt))
        .join(lookup.withColumn("salt", F.expr(lookup_salts)), [*keys, "salt"], how)
        .drop("salt")
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(16),
        )
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("bigint")
    if not isinstance(kind, ArrayType):
        return F.lit(8)
    if isinstance(kind.elementType, StructType | ArrayType | StringType | BinaryType):
        sizes = F.transform(
            value, lambda element: _estimate_value_bytes(element, kind.elementType)
        )
        return 24 + F.zeroifnull(
            F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
    return 24 + 8 * F.zeroifnull(F.array_size(value)).cast("bigint")


def _count_rows_and_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size in bytes."""
    n_bytes = F.zeroifnull(F.sum(_estimate_value_bytes(F.col("row"), rows.schema)))
    return tuple(
        rows.select(F.struct("*").alias("row")).agg(F.count("*"), n_bytes).first()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics and few rows per key.

    Joins to larger tables broadcast it if its estimated size is at most ``MAX_BROADCAST_BYTES``,
    and fall back to a shuffle join otherwise. Both strategies return the same rows.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def store(cls, rows: DataFrame) -> "Lookup":
        materialized = materialize(rows)
        n_rows, n_bytes = _count_rows_and_bytes(materialized)
        return cls(
            materialized.coalesce(1 + n_bytes // _MIN_TASK_BYTES), n_rows, n_bytes
        )

    @classmethod
    def distinct_of(cls, materialized: DataFrame) -> "Lookup":
        """Deduplicate an already materialized table, using its size as an upper bound."""
        return cls(materialized.distinct(), *_count_rows_and_bytes(materialized))

    def select(self, *expressions: str) -> "Lookup":
        """Project or rename columns. The size estimate is reused, so rows must not get wider."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def broadcast_blocks(self, max_bytes: int = MAX_BROADCAST_BYTES) -> list[DataFrame]:
        """Split the table into blocks of about ``max_bytes``, each with a broadcast hint."""
        n_blocks = 1 + self.n_bytes // max_bytes
        block_id = F.pmod(F.xxhash64(F.struct("*")), F.lit(n_blocks))
        return [F.broadcast(self.rows.where(block_id == i)) for i in range(n_blocks)]

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt_by: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table. Pass ``salt_by`` to salt hot keys; see ``salted_join``."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        if salt_by:
            return salted_join(rows, self.rows, keys, salt_by, how)
        return rows.join(self.rows, list(keys), how)

    def join_to_few(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt_by: str | None = None,
        needed_by: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``join_to``, but optimized for wide ``rows`` that mostly have no match.

        If this table is too large to broadcast, ``rows`` is prefiltered with a Bloom filter of the
        join keys so that only possible matches are shuffled. The rest are rescanned without a
        shuffle. ``needed_by`` supplies more selective keys for the filter; rows it does not cover
        may be left unmatched.
        """
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return self.join_to(rows, keys, how)
        bloom_filter = BloomFilter.of(
            self.rows.select(*keys) if needed_by is None else needed_by
        )
        joined = self.join_to(bloom_filter.admitted(rows), keys, how, salt_by)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(bloom_filter.refused(rows), allowMissingColumns=True)


def top_per_group(
    rows: DataFrame, group: str, order: str, limit: int, rank: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, numbered from 1 in column ``rank``.

    Only each partition's top rows reach the final ranking. Spark applies this optimization itself
    for small limits; larger limits need an explicit first ranking within each input partition.
    """

    def select_top_rows(candidates: DataFrame, partition_by: str) -> DataFrame:
        row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})"
        return candidates.withColumn(rank, F.expr(row_number)).where(
            f"{rank} <= {limit}"
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("origin", F.spark_partition_id())
        rows = select_top_rows(with_partition_id, f"{group}, origin").drop("origin")
    return select_top_rows(rows, group)
