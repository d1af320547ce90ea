"""Running aggregates and lag/lead over a sequence too large for a single task.

A window function processes each window partition in one task. To avoid that, the sequence is range-partitioned
into blocks. The window runs within each block, and one summary row per block carries the result across block
boundaries. Only those summaries, one per partition, are processed in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketmill.functions.numbers import coalesce_zero
from marketmill.session import checkpoint

# Each block summary holds only a few values, so this limit keeps the broadcast to a few megabytes.
MAX_BROADCAST_BLOCKS = 100_000

MergeFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class BlockedSequence:
    """Rows range-partitioned into `blocks` by ascending `order` (no ties allowed), indexed by a `block` column."""

    rows: DataFrame
    order: Sequence[Column]
    blocks: int
    is_partitioned_by_block: bool = False

    @classmethod
    def of(cls, df: DataFrame, *order: Column) -> "BlockedSequence":
        """Range-partition rows into blocks of roughly equal size.

        Spark picks range boundaries by sampling, so the result is checkpointed before anything depends on them.
        """
        partitioned_df = checkpoint(
            df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
        )
        return cls(partitioned_df, order, _get_shuffle_partitions(df))

    def where(self, condition: Column) -> "BlockedSequence":
        """Filter the sequence to rows that satisfy `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_running_totals(self, **values: Column) -> "BlockedSequence":
        """Add a running sum of each value, including the current row."""
        return self._running(
            F.sum,
            values,
            lambda local, carry: coalesce_zero(local) + coalesce_zero(carry),
        )

    def with_running_maxima(self, **values: Column) -> "BlockedSequence":
        """Add a running maximum of each value, including the current row."""
        return self._running(F.max, values, F.greatest)

    def with_previous(self, name: str, *columns: str) -> "BlockedSequence":
        """Add the previous row's columns as a struct, null for the first row."""
        row = F.struct(*columns)
        carry = F.lag(F.max_by(row, F.struct(*self.order))).over(
            Window.orderBy("block")
        )
        return self._combine(
            {name: (F.lag(row).over(self._inside()), carry)}, F.coalesce
        )

    def with_next(self, name: str, *columns: str) -> "BlockedSequence":
        """Add the next row's columns as a struct, null for the last row."""
        row = F.struct(*columns)
        carry = F.lead(F.min_by(row, F.struct(*self.order))).over(
            Window.orderBy("block")
        )
        return self._combine(
            {name: (F.lead(row).over(self._inside()), carry)}, F.coalesce
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy("block").orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._inside().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _running(
        self,
        agg_fn: Callable[[Column], Column],
        values: Mapping[str, Column],
        merge_fn: MergeFn,
    ) -> "BlockedSequence":
        def build_exprs(value: Column) -> tuple[Column, Column]:
            return agg_fn(value).over(self._so_far()), agg_fn(agg_fn(value)).over(
                _preceding_blocks_window()
            )

        return self._combine(
            {name: build_exprs(value) for name, value in values.items()}, merge_fn
        )

    def _combine(
        self, columns: Mapping[str, tuple[Column, Column]], merge_fn: MergeFn
    ) -> "BlockedSequence":
        """Add columns by merging each block-local window result with an aggregate carried over from other blocks."""
        carry = F.struct(*[exprs[1].alias(name) for name, exprs in columns.items()])
        summaries = self.rows.groupBy("block").agg(carry.alias("_carried"))
        if self.blocks <= MAX_BROADCAST_BLOCKS:
            summaries = F.broadcast(summaries)
        df = self.rows
        if not self.is_partitioned_by_block:
            # Partitioning by block ID gives each block its own task; hash partitioning would cause collisions.
            df = df.repartitionById(_get_shuffle_partitions(df), "block")
        joined = df.withColumns(
            {name: exprs[0] for name, exprs in columns.items()}
        ).join(summaries, "block", "left")
        merged = joined.withColumns(
            {name: merge_fn(F.col(name), F.col("_carried")[name]) for name in columns}
        )
        return replace(self, rows=merged.drop("_carried"), is_partitioned_by_block=True)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _preceding_blocks_window() -> WindowSpec:
    return Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
