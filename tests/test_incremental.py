"""Tests for upserts into partitioned tables: partition rewrites and crash recovery without data loss."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from marketmill.sources import files
from marketmill.sources.partitioned import PartitionedTable
from marketmill.sources.tables import literal_table
from tests.comparison import assert_same_rows

INITIAL_ROWS = [
    ("a", 1, "old"),
    ("a", 2, "old"),
    ("b", 2, "old"),
    ("c", 3, "old"),
    (None, 4, "old"),
]
UPSERT_ROWS = [("a", 5, "new"), (None, 4, "new"), ("d", 2, "new")]
MERGED_ROWS = [("b", 2, "old"), ("c", 3, "old"), *UPSERT_ROWS]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_) -> None:
    raise SimulatedCrash


def rows_of(spark, rows: list[tuple]) -> DataFrame:
    return literal_table(spark, rows, "key string, month int, value string")


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), "part", F.col("month")
    )
    partitioned_table.replace(rows_of(spark, INITIAL_ROWS))
    return partitioned_table


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = set(Path(table.path, "part=3").iterdir())
    for _ in range(2):
        table.upsert(rows_of(spark, UPSERT_ROWS), "key")
        assert_same_rows(table.read().collect(), MERGED_ROWS)
    assert set(Path(table.path, "part=3").iterdir()) == unaffected_files


def test_table_is_readable_after_deleting_all_rows(spark, table):
    table.upsert(rows_of(spark, []), "key", keys=rows_of(spark, INITIAL_ROWS))
    assert table.read().columns == ["key", "month", "value"] and table.read().isEmpty()


def test_crash_before_commit_marker_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_note", stop)
        table.upsert(rows_of(spark, UPSERT_ROWS), "key")
    table.finish_pending()
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


@pytest.mark.parametrize("moved", [0, 3])
def test_retry_after_partial_overwrite_recovers_unchanged_rows(
    spark, table, monkeypatch, moved
):
    side_effects = iter([files.move_files] * moved + [stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_files", lambda *args: next(side_effects)(*args))
        table.upsert(rows_of(spark, UPSERT_ROWS), "key")
    assert (
        table.read().where("key = 'b'").count() == (moved > 0)
        and table.read().where("key = 'a'").isEmpty()
    )

    table.upsert(rows_of(spark, UPSERT_ROWS), "key")
    assert_same_rows(table.read().collect(), MERGED_ROWS)


def test_small_upsert_into_large_table_has_bounded_write_amplification(spark, lake):
    table = PartitionedTable.by_hash(lake.gold, "accounts", "id")
    table.replace(spark.range(500_000).withColumn("value", F.lit(0)))
    old_files = set(Path(table.path).rglob("*.parquet"))
    table.upsert(spark.range(30).withColumn("value", F.lit(1)), "id")
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(table.path).rglob("*.parquet")) - old_files
    )
    assert rows_written < 0.13 * 500_000 and table.read().agg(
        F.count("*"), F.sum("value")
    ).first() == (500_000, 30)


def test_upsert_with_known_partitions_skips_scanning_others(spark, table):
    # Add a corrupt file so that any scan of this partition fails.
    Path(table.path, "part=3", "unreadable.parquet").write_text("not Parquet")
    table.upsert(
        rows_of(spark, [("b", 5, "new")]),
        "key",
        homes=literal_table(spark, [(2,)], "part int"),
    )
    assert (
        table.read(between=(2, 2)).collect() == [("a", 2, "old")]
        and table.read(between=(5, 5)).count() == 1
    )
