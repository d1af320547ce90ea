"""A partitioned Parquet table that supports upserts by rewriting only the affected partitions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.dates import month_key
from marketmill.functions.numbers import coalesce_zero
from marketmill.operators.joins import splittable_join
from marketmill.session import run_concurrently
from marketmill.sources import files
from marketmill.sources.tables import TableFolder

# Hash-partitioned tables have at least MIN_BUCKETS buckets, and more only if they average MIN_BUCKET_ROWS rows or more.
MIN_BUCKETS = 8
MIN_BUCKET_ROWS = 2_000

_METADATA_END_MARKER = "end"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table, partitioned by a non-null integer derived from each row.

    Overwriting partitions in place could lose their unchanged rows if the job failed midway. Changes are therefore
    written to a staging directory, with a manifest of the partitions they replace, and then moved into place.
    The next writer completes any commit that is still pending.
    """

    spark: SparkSession
    path: str
    partition: str
    partition_of_row: Column
    hashed_key: str | None = None

    @classmethod
    def by_purchase_month(cls, folder: TableFolder, table: str) -> "PartitionedTable":
        """Partition orders or items by purchase month. Most updates are to recent orders, so old months rarely change."""
        month = coalesce_zero(month_key(F.col("order_purchase_timestamp")))
        return cls(folder.spark, folder.location(table), "purchase_month", month)

    @classmethod
    def by_hash(cls, folder: TableFolder, table: str, key: str) -> "PartitionedTable":
        """Partition by key hash, for updates with no time locality. Each `replace` picks and saves the bucket count."""
        return cls(folder.spark, folder.location(table), "bucket", F.hash(key), key)

    def exists(self) -> bool:
        """Return whether the table has any partitions."""
        return bool(self._partitions_at(self.path))

    def is_complete(self) -> bool:
        """Return whether the last `replace` completed."""
        return files.exists(self.spark, self._pending_note)

    def read(
        self, schema: StructType | None = None, between: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read all partitions or an inclusive range, dropping the partition column. Pass `schema` to skip inference."""
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )
        return (
            df.where(F.col(self.partition).between(*between)) if between else df
        ).drop(self.partition)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        num_buckets = _choose_bucket_count(rows.count()) if self.hashed_key else 0
        if num_buckets:
            files.write_note(self.spark, self._buckets_note, str(num_buckets))
        self._write_all(self._placed(rows, num_buckets), self.path)
        self._mark_complete()

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        keys: DataFrame | None = None,
        homes: DataFrame | None = None,
    ) -> None:
        """Insert `rows`, replacing existing rows with the same key. Key matching is null-safe.

        If given, `keys` lists all keys whose existing rows are deleted, and may include keys with no new rows. The
        table is scanned to find their partitions, unless `homes` lists them or the table is hash-partitioned on `key`.
        The input DataFrames are evaluated more than once. The operation is idempotent.
        """
        self.finish_pending()
        if not self.exists():
            self.replace(rows)
            return
        keys = (rows if keys is None else keys).select(key)
        changed_keys = keys.toDF("changed_key").distinct()
        same_key = F.col(key).eqNullSafe(F.col("changed_key"))
        existing = self.spark.read.parquet(self.path)
        num_buckets = (
            int(files.read_text(self.spark, self._buckets_note) or MIN_BUCKETS)
            if self.hashed_key
            else 0
        )
        incoming = self._placed(rows, num_buckets)

        if key == self.hashed_key:
            homes = self._placed(keys, num_buckets)
        elif homes is None:
            homes = splittable_join(existing, changed_keys, same_key, "semi")
        partitions = (
            homes.select(self.partition)
            .union(incoming.select(self.partition))
            .distinct()
        )
        affected = sorted(row[0] for row in partitions.collect())
        if not affected:
            return
        retained = splittable_join(
            existing.where(F.col(self.partition).isin(affected)),
            changed_keys,
            same_key,
            "anti",
        )
        self._write_all(retained.unionByName(incoming), self._pending_rows)
        files.write_note(
            self.spark,
            self._pending_note,
            " ".join([*map(str, affected), _METADATA_END_MARKER]),
        )
        self.finish_pending()

    def finish_pending(self) -> None:
        """Commit the staged change, if any. Call this before deriving a change from existing rows."""
        *values, end_marker = files.read_text(self.spark, self._pending_note).split(" ")
        if end_marker != _METADATA_END_MARKER:
            return
        # Truncate the target partitions only once, or a retry would delete files that were already moved in.
        cleared_marker = f"{self._pending_rows}/_cleared"
        if not files.exists(self.spark, cleared_marker):
            staged = self.spark.read.parquet(self._pending_rows)
            run_concurrently(
                self.spark,
                lambda value: self._write_empty_partition(staged, self.path, value),
                values,
            )
            files.write_note(self.spark, cleared_marker, "")
        for partition_dir in (f"{self.partition}={value}" for value in values):
            files.move_files(
                self.spark,
                f"{self._pending_rows}/{partition_dir}",
                f"{self.path}/{partition_dir}",
            )
        self._mark_complete()

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending/partitions.txt"

    @property
    def _buckets_note(self) -> str:
        return f"{self.path}.buckets"

    def _mark_complete(self) -> None:
        files.write_note(self.spark, self._pending_note, "")
        files.invalidate_file_listings(self.spark)

    def _placed(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        partition_value = (
            F.pmod(self.partition_of_row, F.lit(num_buckets))
            if num_buckets
            else self.partition_of_row
        )
        return rows.withColumn(self.partition, partition_value)

    def _partitions_at(self, path: str) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        }

    def _write_all(self, rows: DataFrame, path: str) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        writer = rows.hint("rebalance", self.partition).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            self.partition
        ).parquet(path)
        if not self._partitions_at(path):
            self._write_empty_partition(rows, path, "0")

    def _write_empty_partition(
        self, schema_df: DataFrame, path: str, value: str
    ) -> None:
        """Overwrite a partition with an empty Parquet file that preserves the table's schema."""
        schema_df.drop(self.partition).limit(0).write.mode("overwrite").parquet(
            f"{path}/{self.partition}={value}"
        )


def _choose_bucket_count(rows: int) -> int:
    """Choose a bucket count so that both the count and the bucket size scale with the square root of the row count."""
    return max(min(rows // MIN_BUCKET_ROWS, math.isqrt(rows) // 2), MIN_BUCKETS)
