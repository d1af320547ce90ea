"""Streaming jobs that maintain tables derived from order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.numbers import MONEY, money_total, coalesce_zero, rounded_mean
from marketmill.functions.rules import seller_tier
from marketmill.operators.cleaning import select_accepted_rows, parse_records
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint
from marketmill.sources.exports import from_record_table
from marketmill.sources.partitioned import PartitionedTable
from marketmill.sources.schemas import ORDER_ITEMS, ORDERS
from marketmill.sources.tables import TableSource
from marketmill.streaming.support import (
    Destination,
    LiveTable,
    deduplicate_stream,
    start_appending,
    start_updating,
)
from marketmill.warehouse import bronze

DAILY_SALES_SCHEMA = (
    "order_date date, total_orders bigint, total_items_sold bigint, "
    "total_revenue decimal(20,2), total_freight decimal(20,2)"
)

# Batches with at most this many orders push their IDs down to the scan, so Bloom filters can skip most row groups.
MAX_PUSHDOWN_ORDER_IDS = 500


def ingest_order_items(
    export_records: DataFrame, destination: Destination
) -> LiveTable:
    """Append incoming item records to a bronze table, using the same cleaning rules as batch ingestion."""
    records = parse_records(from_record_table(export_records, ORDER_ITEMS))
    cleaned_items = select_accepted_rows(
        deduplicate_stream(records.drop("record_no")), ORDER_ITEMS.schema
    )
    return start_appending(bronze.order_items(cleaned_items), destination)


def seller_tiers(raw_items: DataFrame, destination: Destination) -> LiveTable:
    """Upsert each seller's revenue and tier. A micro-batch rewrites only the buckets of sellers with new sales."""
    revenue = coalesce_zero(money_total("price"))
    sellers = summarize(
        filter_not_null(bronze.order_items(raw_items), "seller_id"),
        "seller_id",
        total_items_sold=F.count("*"),
        total_revenue=revenue,
        avg_item_price=coalesce_zero(rounded_mean("price", MONEY), MONEY),
        seller_tier=seller_tier(revenue),
    )
    table = PartitionedTable.by_hash(destination.folder, destination.table, "seller_id")
    return start_updating(
        sellers,
        lambda batch_df, _: table.upsert(batch_df, "seller_id"),
        destination,
        sellers.schema,
    )


def daily_sales(
    raw_items: DataFrame, raw: TableSource, destination: Destination
) -> LiveTable:
    """Maintain sales totals per purchase date, joining each micro-batch to the current orders in `raw`.

    Orders must be written before their items arrive, because items with no matching order are dropped.

    Streaming doesn't support exact distinct counts, so order IDs are deduplicated into one event per new order.
    This makes the order count additive like the other metrics, so each batch only increments the stored totals.
    """
    items = bronze.order_items(raw_items).select("order_id", "price", "freight_value")
    new_orders = deduplicate_stream(items.select("order_id")).withColumn(
        "is_item", F.lit(False)
    )
    events = items.withColumn("is_item", F.lit(True)).unionByName(
        new_orders, allowMissingColumns=True
    )
    table = PartitionedTable(
        destination.folder.spark,
        destination.location,
        "year",
        coalesce_zero(F.year("order_date")),
    )

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_batch_idempotently(
            table,
            _aggregate_daily_sales(
                batch_df, bronze.orders(raw.read(ORDERS.table_name))
            ),
            batch_id,
        )

    return start_updating(
        events, add_batch, destination, StructType.fromDDL(DAILY_SALES_SCHEMA)
    )


def _aggregate_daily_sales(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute a micro-batch's daily sales increments, pre-aggregating by order before joining to `orders`."""
    order_totals = summarize(
        events,
        "order_id",
        is_new=F.bool_or(~F.col("is_item")),
        items=F.count_if("is_item"),
        revenue=F.sum("price"),
        freight=F.sum("freight_value"),
    )
    order_ids = [
        row.order_id
        for row in order_totals.select("order_id").take(MAX_PUSHDOWN_ORDER_IDS + 1)
    ]
    if len(order_ids) <= MAX_PUSHDOWN_ORDER_IDS:
        orders = orders.where(F.col("order_id").isin(order_ids))
    return summarize(
        splittable_join(orders, order_totals, "order_id", "inner"),
        F.to_date("order_purchase_timestamp").alias("order_date"),
        total_orders=F.count_distinct(F.when(F.col("is_new"), F.col("order_id"))),
        total_items_sold=F.sum("items"),
        total_revenue=money_total("revenue"),
        total_freight=money_total("freight"),
    )


def _add_batch_idempotently(
    table: PartitionedTable, increments: DataFrame, batch_id: int
) -> None:
    """Add `increments` to the stored daily totals. Each row records its last batch ID, so a replay adds nothing."""
    sales = increments.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
    table.finish_pending()
    if table.exists():
        existing = table.read()
        applied_dates = existing.where(F.col("last_batch") >= batch_id).select(
            F.col("order_date").alias("taken")
        )
        sales = sales.join(
            applied_dates, F.col("order_date").eqNullSafe(F.col("taken")), "anti"
        ).unionByName(existing)
    totals = summarize(
        sales,
        "order_date",
        total_orders=F.sum("total_orders"),
        total_items_sold=F.sum("total_items_sold"),
        total_revenue=money_total("total_revenue"),
        total_freight=money_total("total_freight"),
        last_batch=F.max("last_batch"),
    )
    table.upsert(
        checkpoint(totals.where(F.col("last_batch") == batch_id)), "order_date"
    )
