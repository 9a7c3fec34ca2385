"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.operators.skew import Lookup
from ligandry.sources import storage


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per ``key``, stored in numbered folders.

    Rows are hashed by key into ``n_buckets`` buckets. An upsert appends a ``<n>-changes`` folder,
    so its cost scales with the changes rather than the table. Periodic compaction writes a
    ``<n>-merged`` folder with new versions of only the affected buckets. Uncommitted folders are
    ignored and upserts are idempotent, so an interrupted writer can safely be rerun.

    Duplicate keys are resolved by the highest ``precedence`` values, then by the latest write.
    If ``schema`` is set, reading before the first write returns an empty DataFrame.
    """

    spark: SparkSession
    path: str
    key: list[str]
    precedence: tuple[str, ...] = ()
    schema: str | None = None
    max_change_folders: int = 32
    n_buckets: int = 32

    def replace(self, rows: DataFrame) -> None:
        self._write_buckets(rows, "full")

    def upsert(self, rows: DataFrame) -> None:
        rows.write.parquet(self._next_folder("changes"))
        if len(self._current_folders()[1]) > self.max_change_folders:
            self.compact()

    def compact(self) -> None:
        buckets, changes = self._current_folders()
        if changes:
            affected_buckets = (
                self._scan(changes).select(self._bucket()).distinct().collect()
            )
            merged = self._merged(
                [buckets[n] for (n,) in affected_buckets if n in buckets], changes
            )
            self._write_buckets(merged, "merged")

    def is_written(self) -> bool:
        return any(self._current_folders())

    def read(self) -> DataFrame:
        buckets, changes = self._current_folders()
        if buckets or changes:
            return self._merged(list(buckets.values()), changes)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return storage.create_small_dataframe(self.spark, [], self.schema)

    def superseded_folders(self) -> list[str]:
        """Return obsolete folders that can be deleted once in-flight reads have finished."""
        buckets, changes = self._current_folders()
        in_use = {*changes, *[bucket.rpartition("/")[0] for bucket in buckets.values()]}
        return [folder for folder in self._finished_folders() if folder not in in_use]

    def _merged(self, buckets: list[str], changes: list[str]) -> DataFrame:
        if not changes:
            return self._scan(buckets).drop("written_in")
        updates = self._scan(changes)
        if not buckets:
            return self._winners(updates)
        # Deduplicate only the changed keys. If that key set is small, other rows avoid a shuffle.
        base = self._scan(buckets)
        changed_keys = Lookup.distinct_of(updates.select(self.key))
        upserted = self._winners(
            changed_keys.join_to(base, self.key, "semi").unionByName(updates)
        )
        unchanged = changed_keys.join_to(base, self.key, "anti").drop("written_in")
        return upserted.unionByName(unchanged).select(base.columns[:-1])

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders).selectExpr(
            "*", "_metadata.file_path AS written_in"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        columns = ", ".join(name for name in rows.columns if name != "written_in")
        order_by = ", ".join([*self.precedence, "written_in"])
        current_row = F.expr(f"max_by(struct({columns}), struct({order_by})) AS winner")
        return rows.groupBy(self.key).agg(current_row).select("winner.*")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets))

    @property
    def _bucket_name(self) -> str:
        return f"bucket_of_{self.n_buckets}"

    def _current_folders(self) -> tuple[dict[int, str], list[str]]:
        """Return the latest path of each bucket and the change folders not yet compacted."""
        buckets, changes, seen_compaction = {}, [], False
        for folder in self._finished_folders():
            if folder.endswith("-changes"):
                changes += [] if seen_compaction else [folder]
                continue
            for entry in storage.iter_file_names(self.spark, folder, "bucket_of_*"):
                bucket_col, _, bucket_id = entry.partition("=")
                if bucket_col != self._bucket_name:
                    raise ValueError(
                        f"{self.path} was written with another number of buckets"
                    )
                buckets.setdefault(int(bucket_id), f"{folder}/{entry}")
            if folder.endswith("-full") or len(buckets) == self.n_buckets:
                break
            seen_compaction = True
        return buckets, changes

    def _finished_folders(self) -> Iterator[str]:
        folders = (f"{self.path}/{name}" for name in self._newest_first())
        return (
            folder
            for folder in folders
            if storage.exists(self.spark, f"{folder}/_SUCCESS")
        )

    def _newest_first(self) -> Iterator[str]:
        return storage.iter_file_names(self.spark, self.path, "[0-9]*-*")

    def _next_folder(self, kind: str) -> str:
        version = 1 + int(next(self._newest_first(), "0").partition("-")[0])
        return f"{self.path}/{version:010}-{kind}"

    def _write_buckets(self, rows: DataFrame, kind: str) -> None:
        bucket_col = self._bucket_name
        folder = self._next_folder(kind)
        bucketed = rows.withColumn(bucket_col, self._bucket()).hint(
            "rebalance", bucket_col
        )
        bucketed.write.partitionBy(bucket_col).parquet(folder)
        if not any(storage.iter_file_names(self.spark, folder, f"{bucket_col}=*")):
            # No partitions were written, so write an empty file to preserve the schema.
            rows.limit(0).write.parquet(self._next_folder("changes"))
