"""Gold models: the fact table of order items and its customer, product and seller dimensions.

The fact table contains only items with a matching order, while product and seller metrics include every item.
`marketmill.quality.reconciliation` accounts for the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.dates import date_key
from marketmill.functions.numbers import (
    MONEY,
    SCORE,
    money_total,
    coalesce_zero,
    rounded_mean,
)
from marketmill.functions.rules import customer_segment, seller_tier
from marketmill.functions.text import surrogate_key
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import salted_join, splittable_join
from marketmill.operators.skew import HotKeys, add_salt
from marketmill.warehouse.silver import PRODUCT_ATTRIBUTES, review_totals


def fact_orders(
    items: DataFrame, enriched_orders: DataFrame, hot_orders: HotKeys | None = None
) -> DataFrame:
    """Build one fact row per item and matching order header, for all statuses. Order-level values repeat per item."""
    return salted_join(items, enriched_orders, "order_id", "inner", hot_orders).select(
        surrogate_key(F.col("order_id"), F.col("order_item_id")).alias(
            "order_item_key"
        ),
        "order_id",
        "order_item_id",
        F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        date_key(F.col("order_purchase_timestamp")).alias("date_key"),
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
        "delivery_days",
        "delivery_vs_estimate_days",
        "is_delivered_on_time",
        F.col("avg_review_score").alias("review_score"),
        "primary_payment_type",
        "max_installments",
    )


def customer_metrics(
    enriched_orders: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Aggregate lifetime metrics by `customer_col` (account or person ID), including freight and canceled orders."""
    return summarize(
        enriched_orders,
        customer_col,
        total_orders=F.count_distinct("order_id"),
        lifetime_value=money_total("total_order_value"),
        avg_order_value=rounded_mean("total_order_value", MONEY),
        first_order_date=F.min("order_purchase_timestamp"),
        last_order_date=F.max("order_purchase_timestamp"),
        avg_review_score=rounded_mean("avg_review_score", SCORE),
    )


def dim_customers(customers: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Build the customer dimension with lifetime metrics and segments, including accounts with no orders."""
    has_no_orders = F.col("total_orders").isNull()
    return splittable_join(
        customers, customer_metrics(enriched_orders), "customer_id"
    ).select(
        F.col("customer_id").alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip",
        coalesce_zero("total_orders").alias("total_orders"),
        coalesce_zero("lifetime_value").alias("lifetime_value"),
        F.when(has_no_orders, F.lit(0).cast(MONEY))
        .otherwise(F.col("avg_order_value"))
        .alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "avg_review_score",
        customer_segment(F.col("total_orders")).alias("customer_segment"),
    )


def product_metrics(items: DataFrame) -> DataFrame:
    """Aggregate sales per product. Revenue excludes freight."""
    return summarize(
        items,
        "product_id",
        times_ordered=F.count_distinct("order_id"),
        total_revenue=money_total("price"),
        avg_price=rounded_mean("price", MONEY),
    )


def dim_products(translated_products: DataFrame, items: DataFrame) -> DataFrame:
    """Build the product dimension with categories and sales metrics, including products with no sales."""
    return splittable_join(
        translated_products, product_metrics(items), "product_id"
    ).select(
        F.col("product_id").alias("product_key"),
        "product_id",
        "product_category",
        "product_category_portuguese",
        *PRODUCT_ATTRIBUTES,
        coalesce_zero("times_ordered").alias("times_ordered"),
        coalesce_zero("total_revenue").alias("total_revenue"),
        coalesce_zero("avg_price", MONEY).alias("avg_price"),
    )


def seller_metrics(
    items: DataFrame, reviews: DataFrame, hot_orders: HotKeys | None = None
) -> DataFrame:
    """Aggregate sales and ratings per seller, weighting each order's score by the seller's item count in that order."""
    # Salt reviews before aggregating so they stay unique per join key, letting Spark eliminate the join when unused.
    salt_cols = ["_salt"] if hot_orders else []
    if hot_orders:
        items, reviews = add_salt(items, reviews, "order_id", hot_orders, *salt_cols)
    return summarize(
        splittable_join(
            items, review_totals(reviews, *salt_cols), ["order_id", *salt_cols]
        ),
        "seller_id",
        total_orders=F.count_distinct("order_id"),
        total_items_sold=F.count("*"),
        total_revenue=money_total("price"),
        avg_item_price=rounded_mean("price", MONEY),
        avg_review_score=rounded_mean("avg_review_score", SCORE),
    )


def dim_sellers(
    sellers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    hot_orders: HotKeys | None = None,
) -> DataFrame:
    """Build the seller dimension with sales metrics, ratings and revenue tiers, including sellers with no sales."""
    return splittable_join(
        sellers, seller_metrics(items, reviews, hot_orders), "seller_id"
    ).select(
        F.col("seller_id").alias("seller_key"),
        "seller_id",
        "seller_city",
        "seller_state",
        "seller_zip",
        coalesce_zero("total_orders").alias("total_orders"),
        coalesce_zero("total_items_sold").alias("total_items_sold"),
        coalesce_zero("total_revenue").alias("total_revenue"),
        coalesce_zero("avg_item_price", MONEY).alias("avg_item_price"),
        "avg_review_score",
        seller_tier(F.col("total_revenue")).alias("seller_tier"),
    )
