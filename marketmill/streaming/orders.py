"""Streaming jobs that maintain tables derived from order headers and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.dates import elapsed_days
from marketmill.functions.rules import arrived_late, is_poor_review
from marketmill.plans.incremental import latest_versions
from marketmill.sources.partitioned import PartitionedTable
from marketmill.streaming.support import (
    Destination,
    LiveTable,
    deduplicate_stream,
    start_appending,
    start_updating,
)
from marketmill.warehouse import bronze
from marketmill.warehouse.silver import with_delivery_metrics

TRACKED_COLUMNS = (
    "order_id",
    "update_id",
    "updated_at",
    "order_status",
    "delivery_days",
    "is_delivered_on_time",
)

# Number of salt values used to spread an order's reviews across join keys. The streaming state depends on it,
# so don't change it when resuming from an existing checkpoint.
REVIEW_SALTS = 8


def order_tracker(updates: DataFrame, destination: Destination) -> LiveTable:
    """Upsert each order's latest status and delivery outcome, ignoring stale updates that arrive out of order.

    The streaming state tracks every month partition an order has belonged to, so a micro-batch reads only those.
    """
    table = PartitionedTable.by_purchase_month(destination.folder, destination.table)
    enriched_updates = with_delivery_metrics(updates).select(
        *TRACKED_COLUMNS, "order_purchase_timestamp"
    )
    latest_orders = latest_versions(
        enriched_updates, months=F.collect_set(table.partition_of_row)
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = batch_df.select(
            F.explode("months").alias(table.partition)
        )
        table.upsert(batch_df.drop("months"), "order_id", homes=affected_partitions)

    return start_updating(
        latest_orders,
        upsert_batch,
        destination,
        latest_orders.select(*TRACKED_COLUMNS).schema,
    )


def late_review_alerts(
    raw_orders: DataFrame, raw_reviews: DataFrame, destination: Destination
) -> LiveTable:
    """Append one alert per poor review of a late delivery, regardless of which record arrives first.

    Only deduplicated late deliveries and poor reviews are kept in the stream-stream join state.
    """
    days_late = elapsed_days(
        F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
    )
    late_orders = (
        bronze.orders(raw_orders)
        .where(arrived_late())
        .select("order_id", days_late.alias("days_late"))
    )
    reviews = (
        bronze.order_reviews(raw_reviews)
        .where(is_poor_review())
        .select("order_id", "review_id", "review_score")
    )

    salted_reviews = deduplicate_stream(reviews).withColumn(
        "salt", F.pmod(F.hash("review_id"), F.lit(REVIEW_SALTS))
    )
    replicated_orders = deduplicate_stream(late_orders).withColumn(
        "salt", F.explode(F.lit(list(range(REVIEW_SALTS))))
    )
    return start_appending(
        salted_reviews.join(replicated_orders, ["order_id", "salt"]).drop("salt"),
        destination,
    )
