"""Table sources and the layered data lake that the jobs write to."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketmill.session import create_work_dir
from marketmill.sources import files
from marketmill.sources.schemas import TABLE_SCHEMAS

_SUFFIX = ".parquet"

# Streaming jobs do point lookups on order_id. The IDs are random, so min/max statistics can't prune row groups.
_WRITE_OPTIONS = {
    "raw_orders": {
        "parquet.bloom.filter.enabled#order_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
}


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by `TableFolder`, `CatalogDatabase` and `DatabaseSchema`."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class CatalogDatabase:
    """A table source backed by a database in the session catalog."""

    spark: SparkSession
    name: str

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")


def read_or_defer_error(source: TableSource, table: str) -> DataFrame:
    """Read a table with a declared schema, deferring a missing-path error until a query needs its rows."""
    try:
        return source.read(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        failure = F.raise_error(
            F.lit(
                f"This query needs {error.getMessageParameters()['path']}, which doesn't exist"
            )
        )
        return source.spark.range(1, numPartitions=1).select(
            F.inline(failure.cast(ArrayType(TABLE_SCHEMAS[table])))
        )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    structs = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema_ddl}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema_ddl}>>"))
    )


@dataclass(frozen=True)
class TableFolder:
    """A folder in which each table is a Parquet file or directory called `<table>.parquet`."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path.rstrip('/')}/{table}{_SUFFIX}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        files.make_folder(self.spark, self.path)

    def tables(self) -> list[str]:
        """List the names of the tables in this folder."""
        names = files.list_names(self.spark, self.path)
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def read(self, table: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        reader = self.spark.read
        if table in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[table])
        return reader.parquet(self.location(table))

    def stream(self, table: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream with its declared schema, in micro-batches of about `batch_bytes`."""
        if not files.exists(self.spark, self.location(table)):
            raise FileNotFoundError(self.location(table))
        # A single-name glob matches either a file or a directory, whereas a plain path must be a directory.
        pattern = f"{self.path.rstrip('/')}/{{{table}{_SUFFIX}}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        return (
            reader.option("maxBytesPerTrigger", batch_bytes)
            .option("maxFileAge", "36500d")
            .parquet(pattern)
        )

    def replace(
        self, table: str, rows: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back from storage. `compression` defaults to the session's codec."""
        writer = rows.write.mode("overwrite").options(**_WRITE_OPTIONS.get(table, {}))
        writer.parquet(self.location(table), compression=compression)
        files.invalidate_file_listings(self.spark)
        return self.spark.read.schema(rows.schema).parquet(self.location(table))


class Lake:
    """The data lake layers under one root folder, from raw tables to dashboard datasets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = self._layer("raw")
        self.bronze = self._layer("bronze")
        self.silver = self._layer("silver")
        self.gold = self._layer("gold")
        self.checked = self._layer("checked")
        self.quarantine = self._layer("quarantine")
        self.reports = self._layer("reports")
        self.dashboard = self._layer("dashboard")
        self.live = self._layer("live")

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> "Lake":
        """Create a scratch lake in the cluster's shared folder, for callers that only need a job's result."""
        return cls(spark, create_work_dir(spark, "lake"))

    def _layer(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.root}/{name}")
