"""Silver models: orders and products enriched with data from related tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.dates import elapsed_days
from marketmill.functions.numbers import (
    MONEY_TOTAL,
    SCORE,
    money_total,
    coalesce_zero,
    rounded_mean,
)
from marketmill.functions.rules import arrived_on_time
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import splittable_join

UNKNOWN_CATEGORY = "unknown"

PRODUCT_ATTRIBUTES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_ZERO_FILL_COLUMNS = (
    "item_count",
    "total_price",
    "total_freight",
    "total_order_value",
    "total_payment_value",
    "review_count",
)


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the delivery time in days, the days ahead of the estimate, and an on-time flag."""
    delivered_at = F.col("order_delivered_customer_date")
    return orders.withColumns(
        {
            "delivery_days": elapsed_days(
                F.col("order_purchase_timestamp"), delivered_at
            ),
            "delivery_vs_estimate_days": elapsed_days(
                delivered_at, F.col("order_estimated_delivery_date")
            ),
            "is_delivered_on_time": arrived_on_time(),
        }
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item counts and amounts per order. The minimum seller and product IDs may come from different rows."""
    return summarize(
        items,
        "order_id",
        item_count=F.count("*"),
        total_price=money_total("price"),
        total_freight=money_total("freight_value"),
        total_order_value=(F.sum("price") + F.sum("freight_value")).cast(MONEY_TOTAL),
        primary_seller_id=F.min("seller_id"),
        primary_product_id=F.min("product_id"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total value, distinct type count, maximum installments and primary type."""
    return summarize(
        payments,
        "order_id",
        total_payment_value=money_total("payment_value"),
        payment_type_count=F.count_distinct("payment_type"),
        max_installments=F.max("payment_installments"),
        primary_payment_type=_type_of_largest_payment(),
    )


def _type_of_largest_payment() -> Column:
    """Aggregate to the largest payment's type. Null amounts rank highest; ties break on lowest sequence, then type."""
    value, seq, pay_type = map(
        F.col, ("payment_value", "payment_sequential", "payment_type")
    )
    return F.min_by(
        pay_type, F.struct(-value, seq.isNull(), seq, pay_type.isNull(), pay_type)
    )


def review_totals(reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate reviews per order: mean score and review count. The count includes reviews with a null score."""
    return summarize(
        reviews,
        "order_id",
        *extra_keys,
        avg_review_score=rounded_mean("review_score", SCORE),
        review_count=F.count("*"),
    )


def orders_enriched(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Enrich each order header with delivery metrics and item, payment and review totals.

    The totals have one row per order, so the joins never fan out, and Spark prunes the scan of any table
    whose totals a query doesn't use.
    """
    enriched = with_delivery_metrics(orders)
    for totals in (
        item_totals(items),
        payment_totals(payments),
        review_totals(reviews),
    ):
        enriched = splittable_join(enriched, totals, "order_id")
    return enriched.withColumns(
        {name: coalesce_zero(name) for name in _ZERO_FILL_COLUMNS}
    )


def products_translated(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate product categories to English, falling back to the original name if there is no translation."""
    original_name = F.col("product_category_name")
    # Deduplicate the small, manually maintained lookup table so a repeated join key can't duplicate products.
    english_col = "product_category_name_english"
    lookup = translation.groupBy("product_category_name").agg(
        F.min(english_col).alias(english_col)
    )
    return products.join(lookup, "product_category_name", "left").select(
        "product_id",
        original_name.alias("product_category_portuguese"),
        F.coalesce(english_col, original_name, F.lit(UNKNOWN_CATEGORY)).alias(
            "product_category"
        ),
        *PRODUCT_ATTRIBUTES,
    )
