"""The six standard business reports. Revenue is the sum of item prices, excluding freight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import (
    DAYS,
    MONEY,
    MONEY_TOTAL,
    SCORE,
    money_total,
    percent,
    rounded_mean,
    rounded_weighted_mean,
)
from marketmill.functions.rules import delivery_bucket, is_delivered
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import splittable_join
from marketmill.warehouse.calendar import join_date_dimension
from marketmill.warehouse.models import Warehouse


def category_revenue(fact: DataFrame, products: DataFrame, top: int = 15) -> DataFrame:
    """Return the top product categories by revenue. Categories with only null prices sort first.

    A duplicated product has its sales counted once per product row. The row count is applied as a weight
    because joining the duplicates directly would fan out the fact rows of high-volume products.
    """
    product_counts = summarize(
        products, "product_key", "product_category", copies=F.count("*")
    )
    price, weight = F.col("price"), F.col("copies")
    category_metrics = summarize(
        splittable_join(fact, product_counts, "product_key", "inner"),
        "product_category",
        total_orders=F.count_distinct("order_id"),
        total_revenue=money_total(price * weight),
        avg_price=rounded_weighted_mean(price, weight, MONEY),
        avg_review=rounded_weighted_mean(F.col("review_score"), weight, SCORE),
    )
    return category_metrics.orderBy(
        F.desc_nulls_first("total_revenue"), "product_category"
    ).limit(top)


def monthly_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return order count, revenue and average item price for each calendar month with sales."""
    return summarize(
        join_date_dimension(fact, dates, "year", "month", "month_name"),
        "year",
        "month",
        "month_name",
        total_orders=F.count_distinct("order_id"),
        total_revenue=money_total("price"),
        avg_item_price=rounded_mean("price", MONEY),
    ).orderBy("year", "month")


def segment_order_value(customers: DataFrame, top: int = 20) -> DataFrame:
    """Return the top (segment, state) groups by average order value, excluding customers with no orders."""
    segment_metrics = summarize(
        customers.where(F.col("total_orders") > 0),
        "customer_segment",
        "customer_state",
        customer_count=F.count_distinct("customer_key"),
        avg_order_value=rounded_mean("avg_order_value", MONEY),
        avg_lifetime_value=rounded_mean("lifetime_value", MONEY_TOTAL),
        avg_review=rounded_mean("avg_review_score", SCORE),
    )
    sort_order = [
        F.desc_nulls_first("avg_order_value"),
        "customer_segment",
        F.asc_nulls_last("customer_state"),
    ]
    return segment_metrics.orderBy(*sort_order).limit(top)


def delivery_review_buckets(fact: DataFrame) -> DataFrame:
    """Aggregate review scores of delivered orders by delivery time bucket. Averages are weighted by item count."""
    return summarize(
        filter_not_null(fact, "delivery_days", "review_score").where(is_delivered()),
        delivery_bucket(F.col("delivery_days")).alias("delivery_bucket"),
        total_orders=F.count_distinct("order_id"),
        avg_review_score=rounded_mean("review_score", SCORE),
        avg_delivery_days=rounded_mean("delivery_days", DAYS),
    ).orderBy("delivery_bucket")


def top_sellers(sellers: DataFrame, top: int = 25) -> DataFrame:
    """Return the top sellers by revenue, with their sales volume and average review score."""
    seller_cols = ("seller_key", "seller_city", "seller_state")
    return (
        sellers.where(F.col("total_orders") > 0)
        .orderBy(F.desc("total_revenue"), *map(F.asc_nulls_last, seller_cols))
        .limit(top)
        .select(
            *seller_cols,
            "seller_tier",
            "total_orders",
            "total_revenue",
            "avg_review_score",
            "total_items_sold"
        )
    )


def monthly_on_time_rate(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the percentage of delivered orders that arrived on time, by purchase month."""
    delivered_items = join_date_dimension(
        fact.where(is_delivered()), dates, "year_month"
    )
    orders = summarize(
        delivered_items,
        "year_month",
        "order_id",
        on_time=F.bool_or("is_delivered_on_time"),
    )
    return summarize(
        orders,
        "year_month",
        total_orders=F.count("*"),
        on_time_orders=F.count_if("on_time"),
        on_time_rate_pct=percent(F.count_if("on_time"), F.count("*")),
    ).orderBy("year_month")


def standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return all six reports, keyed by name."""
    return {
        "category_revenue": category_revenue(warehouse.fact, warehouse.dim_products),
        "monthly_sales": monthly_sales(warehouse.fact, warehouse.dim_date),
        "segment_order_value": segment_order_value(warehouse.dim_customers),
        "delivery_review_buckets": delivery_review_buckets(warehouse.fact),
        "top_sellers": top_sellers(warehouse.dim_sellers),
        "monthly_on_time_rate": monthly_on_time_rate(
            warehouse.fact, warehouse.dim_date
        ),
    }
