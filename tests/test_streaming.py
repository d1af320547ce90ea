"""Tests that streams converge to their batch results regardless of arrival order, micro-batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmill.sources.tables import TableFolder
from marketmill.streaming import items, queries
from marketmill.streaming.support import CLUSTER_STATE_SETTINGS, Destination
from tests import marketplaces

NUM_BATCHES = 3

STREAMED_TABLES = {
    "stream_ingest_order_items": ["export_records"],
    "stream_daily_sales": ["raw_order_items"],
    "stream_seller_tiers": ["raw_order_items"],
    "stream_order_tracker": ["order_updates"],
    "stream_late_review_alerts": ["raw_orders", "raw_order_reviews"],
}


@pytest.fixture(autouse=True)
def few_state_stores_of_the_kind_used_on_a_cluster(configure):
    configure({"spark.sql.shuffle.partitions": "2", **CLUSTER_STATE_SETTINGS})


def write_input_file(
    input_dir: Path, table_name: str, file_index: int, arrow_table
) -> None:
    """Add a Parquet file to a table with an atomic rename, so the stream never reads a partial file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{file_index}.parquet")


def delete_checkpoint_commit(destination: Destination, batch_id: int) -> None:
    """Delete a commit log entry to simulate a crash between writing a micro-batch and committing it."""
    for commit_file in Path(destination.checkpoint, "commits").iterdir():
        if commit_file.name in (str(batch_id), f".{batch_id}.crc"):
            commit_file.unlink()


def test_running_stream_updates_output_table(spark, tmp_path, lake):
    def write_sale(item_id: int, price: float) -> None:
        sale = marketplaces.arrow_table(
            "raw_order_items", [("o1", item_id, "p1", "s1", None, price, 0)]
        )
        write_input_file(tmp_path, "raw_order_items", item_id, sale)

    write_sale(1, 999)
    items_stream = TableFolder(spark, str(tmp_path)).stream("raw_order_items")
    live_table = items.seller_tiers(
        items_stream, Destination(lake.live, "tiers", every="100 milliseconds")
    )
    try:
        live_table.query.processAllAvailable()
        assert [row.seller_tier for row in live_table.read().collect()] == ["Bronze"]
        write_sale(2, 1)
        live_table.query.processAllAvailable()
        assert [row.seller_tier for row in live_table.read().collect()] == ["Silver"]
    finally:
        live_table.query.stop()


def test_daily_sales_includes_orders_written_after_stream_start(spark, tmp_path, lake):
    def write_sale(order_number: int) -> None:
        order = (f"o{order_number}", "c1", "created", "2018-01-01")
        item = (f"o{order_number}", 1, "p1", "s1", None, 10, 1)
        write_input_file(
            tmp_path,
            "raw_orders",
            order_number,
            marketplaces.arrow_table("raw_orders", [order]),
        )
        write_input_file(
            tmp_path,
            "raw_order_items",
            order_number,
            marketplaces.arrow_table("raw_order_items", [item]),
        )

    write_sale(1)
    source = TableFolder(spark, str(tmp_path))
    live_table = items.daily_sales(
        source.stream("raw_order_items"),
        source,
        Destination(lake.live, "days", "100 milliseconds"),
    )
    try:
        live_table.query.processAllAvailable()
        write_sale(2)
        live_table.query.processAllAvailable()
        assert [row[1:] for row in live_table.read().collect()] == [(2, 2, 20, 2)]
    finally:
        live_table.query.stop()
