"""Entry points that run each streaming job over the files available in `data_dir` and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.tables import Lake, TableFolder
from marketmill.streaming import items, orders
from marketmill.streaming.support import Destination


def stream_ingest_order_items(
    spark: SparkSession, data_dir: str, *, into: Destination | None = None
) -> DataFrame:
    """Clean and deduplicate order item records, and return the resulting bronze table."""
    records = TableFolder(spark, data_dir).stream("export_records")
    return items.ingest_order_items(
        records, into or _create_destination(spark, "brz_order_items")
    ).when_finished()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, *, into: Destination | None = None
) -> DataFrame:
    """Return order count, item count, revenue and freight per purchase date."""
    source = TableFolder(spark, data_dir)
    raw_items = source.stream("raw_order_items")
    return items.daily_sales(
        raw_items, source, into or _create_destination(spark, "daily_sales")
    ).when_finished()


def stream_seller_tiers(
    spark: SparkSession, data_dir: str, *, into: Destination | None = None
) -> DataFrame:
    """Return each seller's revenue and tier."""
    raw_items = TableFolder(spark, data_dir).stream("raw_order_items")
    return items.seller_tiers(
        raw_items, into or _create_destination(spark, "seller_tiers")
    ).when_finished()


def stream_order_tracker(
    spark: SparkSession, data_dir: str, *, into: Destination | None = None
) -> DataFrame:
    """Return each order's latest status and delivery outcome."""
    updates = TableFolder(spark, data_dir).stream("order_updates")
    return orders.order_tracker(
        updates, into or _create_destination(spark, "order_tracker")
    ).when_finished()


def stream_late_review_alerts(
    spark: SparkSession, data_dir: str, *, into: Destination | None = None
) -> DataFrame:
    """Return an alert for each poor review of a late delivery."""
    source = TableFolder(spark, data_dir)
    streams = source.stream("raw_orders"), source.stream("raw_order_reviews")
    return orders.late_review_alerts(
        *streams, into or _create_destination(spark, "late_review_alerts")
    ).when_finished()


def _create_destination(spark: SparkSession, table: str) -> Destination:
    return Destination(Lake.for_one_run(spark).live, table)
