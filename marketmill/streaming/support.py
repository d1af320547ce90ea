"""Shared helpers for starting streaming queries, deduplicating streams and updating output tables.

No job sets a watermark, because late data must never be dropped. State therefore grows with the
number of keys, so on a cluster it is kept in RocksDB rather than on the executors' heaps.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from marketmill.session import is_local, set_defaults
from marketmill.sources import files
from marketmill.sources.tables import TableFolder

CLUSTER_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Destination:
    """A streaming query's output table. A restarted query resumes from the checkpoint stored alongside it.

    `every` is the trigger interval, e.g. "1 minute". If set, the query runs until stopped; otherwise it
    processes the available data and terminates.
    """

    folder: TableFolder
    table: str
    every: str | None = None

    @property
    def location(self) -> str:
        return self.folder.location(self.table)

    @property
    def checkpoint(self) -> str:
        return f"{self.folder.path}/{self.table}.checkpoint"


@dataclass(frozen=True)
class LiveTable:
    """A handle to a started streaming query and its output table."""

    query: StreamingQuery
    destination: Destination
    schema: StructType

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        reader = self.destination.folder.spark.read.schema(self.schema)
        return reader.parquet(self.destination.location).select(*self.schema.names)

    def when_finished(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a row would go to one task.
    Deduplicating within each Arrow batch first leaves only a few to shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates()


def start_appending(df: DataFrame, destination: Destination) -> LiveTable:
    """Append a stream to a table. Spark's file sink commits each micro-batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", destination.location)
    return LiveTable(_start(writer, destination), destination, df.schema)


def start_updating(
    changes: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    destination: Destination,
    schema: StructType,
) -> LiveTable:
    """Call `process_batch` with each micro-batch of changes and its ID. A restart may replay the last batch.

    Each batch is materialized first, so `process_batch` can scan it repeatedly without re-running the stateful
    operators, and can use adaptive query execution, which is disabled in a stateful query's own session.
    """
    staging = TableFolder(destination.folder.spark, destination.checkpoint)

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(staging.replace("latest_batch", batch_df), batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(stage_and_process)
    return LiveTable(_start(writer, destination), destination, schema)


def _start(writer: DataStreamWriter, destination: Destination) -> StreamingQuery:
    spark = destination.folder.spark
    if not is_local(spark):
        set_defaults(spark, CLUSTER_STATE_SETTINGS)
    files.make_folder(spark, destination.location)
    trigger = (
        {"processingTime": destination.every}
        if destination.every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", destination.checkpoint)
        .trigger(**trigger)
        .start()
    )
