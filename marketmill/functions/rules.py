"""Marketplace business rules for customer segments, seller tiers and on-time delivery."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum order count for each customer segment, in descending order.
SEGMENT_MIN_ORDERS = {"Loyal": 4, "Repeat": 2, "One-Time": 1}

# Minimum revenue for each seller tier above Bronze, in descending order.
TIER_MIN_REVENUE = {"Platinum": 50_000, "Gold": 10_000, "Silver": 1_000}

# Inclusive upper bound in days for each delivery bucket. Longer deliveries fall into LAST_BUCKET.
BUCKET_MAX_DAYS = {
    "01. 0-5 days": 5,
    "02. 6-10 days": 10,
    "03. 11-15 days": 15,
    "04. 16-20 days": 20,
    "05. 21-30 days": 30,
}
LAST_BUCKET = "06. 30+ days"

# Start and end timestamp columns for each order fulfillment stage.
DELIVERY_STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, or `default` if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in cases.items()],
        F.lit(default),
    )


def customer_segment(
    orders: Column, thresholds: Mapping[str, int] = SEGMENT_MIN_ORDERS
) -> Column:
    """Map an order count to a customer segment."""
    return first_match(
        {segment: orders >= threshold for segment, threshold in thresholds.items()},
        "No Orders",
    )


def seller_tier(
    revenue: Column, thresholds: Mapping[str, int] = TIER_MIN_REVENUE
) -> Column:
    """Map revenue to a seller tier. Only zero or null revenue is Inactive; negative revenue is Bronze."""
    tier_conditions = {
        tier: revenue >= threshold for tier, threshold in thresholds.items()
    }
    return first_match({**tier_conditions, "Bronze": revenue != 0}, "Inactive")


def delivery_bucket(days: Column) -> Column:
    """Map delivery days to a bucket, or null if `days` is null. Negative values fall into the first bucket."""
    bucket_conditions = {
        bucket: days <= max_days for bucket, max_days in BUCKET_MAX_DAYS.items()
    }
    return first_match({**bucket_conditions, LAST_BUCKET: days.isNotNull()})


def is_delivered() -> Column:
    """Return whether the order status is `delivered`."""
    return F.col("order_status") == "delivered"


def arrived_late() -> Column:
    """Return whether the delivery timestamp is after the estimated one, or null if either is missing."""
    return F.col("order_delivered_customer_date") > F.col(
        "order_estimated_delivery_date"
    )


def arrived_on_time() -> Column:
    """Return whether an order is known to have arrived by its estimate. False for undelivered orders."""
    return F.coalesce(~arrived_late(), F.lit(False))


def is_poor_review() -> Column:
    """Return whether the review score is 1 or 2."""
    return F.col("review_score").isin(1, 2)
