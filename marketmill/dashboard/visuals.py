"""Datasets for the dashboard's 18 visuals. Pass a filtered star schema to apply a page's slicers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard import measures as m
from marketmill.dashboard.star import CUSTOMER_DIM, SELLER_DIM, Star
from marketmill.functions.numbers import percent
from marketmill.functions.rules import delivery_bucket
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import summarize

TOP_CATEGORIES = 10
TOP_SELLERS = 20

EXECUTIVE_CARDS = (
    m.total_revenue,
    m.total_orders,
    m.average_order_value,
    m.average_review_score,
)
DELIVERY_CARDS = (
    m.on_time_delivery_rate,
    m.average_delivery_days,
    m.late_delivery_avg_review,
    m.on_time_delivery_avg_review,
)


def revenue_sort_order(tiebreak_col: str) -> list[Column]:
    """Return sort expressions for revenue descending, then `tiebreak_col` ascending, with nulls last."""
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_last(tiebreak_col)]


def executive_kpis(star: Star) -> DataFrame:
    """Return the four executive KPIs as a single row."""
    return star.measure(EXECUTIVE_CARDS)


def revenue_trend(star: Star) -> DataFrame:
    """Return total revenue per month."""
    return star.measure([m.total_revenue], ["year_month"])


def orders_by_status(star: Star) -> DataFrame:
    """Return the order count and share per status. An order with two statuses is counted in both."""
    status_counts = star.measure([m.total_orders], ["order_status"])
    grand_total = status_counts.select(F.sum("total_orders")).scalar()
    return status_counts.withColumn("order_share", F.col("total_orders") / grand_total)


def category_details(star: Star) -> DataFrame:
    """Return revenue, order count and average review score per category. Unmatched products have a null category."""
    return star.measure(
        [m.total_revenue, m.total_orders, m.average_review_score], ["product_category"]
    )


def category_revenue_vs_volume(details: DataFrame) -> DataFrame:
    """Select revenue and order count per category from `category_details`."""
    return details.select("product_category", "total_revenue", "total_orders")


def top_categories(details: DataFrame) -> DataFrame:
    """Return the top categories by revenue from `category_details`."""
    ranked = details.orderBy(*revenue_sort_order("product_category"))
    return ranked.limit(TOP_CATEGORIES).select("product_category", "total_revenue")


def customers_by_state(star: Star) -> DataFrame:
    """Count customer dimension rows per state, including customers with no orders."""
    return summarize(
        star.rows_of(CUSTOMER_DIM), "customer_state", customers=F.count("*")
    )


def customer_segment_breakdown(star: Star) -> DataFrame:
    """Count customer dimension rows per segment."""
    return summarize(
        star.rows_of(CUSTOMER_DIM), "customer_segment", customers=F.count("*")
    )


def order_value_by_state(star: Star) -> DataFrame:
    """Return the average order value per customer state."""
    return star.measure([m.average_order_value], ["customer_state"])


def customer_kpis(star: Star) -> DataFrame:
    """Return the number of customers with orders, and the count and percentage with more than one order."""
    buyers = (
        filter_not_null(star.facts(), "customer_key").select("customer_key").distinct()
    )
    order_counts = summarize(
        star.warehouse.dim_customers, "customer_key", orders=F.max("total_orders")
    )
    repeat_customer_count = F.count_if(F.col("orders") >= 2)
    return summarize(
        buyers.join(order_counts, "customer_key", "left"),
        total_customers=F.count("*"),
        repeat_customers=repeat_customer_count,
        repeat_customer_pct=percent(repeat_customer_count, F.count("*")),
    )


def delivery_days_histogram(star: Star) -> DataFrame:
    """Count orders by the number of days from purchase to delivery."""
    return m.evaluate_measures(
        filter_not_null(star.facts(), "delivery_days"),
        [m.total_orders],
        ["delivery_days"],
    )


def delivery_vs_review(star: Star) -> DataFrame:
    """Return average delivery days and average review score per delivery bucket."""
    return m.evaluate_measures(
        filter_not_null(star.facts(), "delivery_days"),
        [m.average_delivery_days, m.average_review_score],
        [delivery_bucket(F.col("delivery_days")).alias("delivery_bucket")],
    )


def delivery_kpis(star: Star) -> DataFrame:
    """Return the four delivery KPIs as a single row."""
    return star.measure(DELIVERY_CARDS)


def on_time_vs_late_by_month(star: Star) -> DataFrame:
    """Count on-time and late orders per month."""
    return star.measure([m.on_time_orders, m.late_orders], ["year_month"])


def seller_revenue_vs_review(star: Star) -> DataFrame:
    """Return revenue and average review score per seller. Unmatched sellers are grouped under a null ID."""
    return star.measure([m.total_revenue, m.average_review_score], ["seller_id"])


def top_sellers_by_revenue(sellers: DataFrame) -> DataFrame:
    """Return the top sellers by revenue from `seller_revenue_vs_review`."""
    return (
        sellers.orderBy(*revenue_sort_order("seller_id"))
        .limit(TOP_SELLERS)
        .select("seller_id", "total_revenue")
    )


def sellers_by_tier(star: Star) -> DataFrame:
    """Count seller dimension rows per tier."""
    return summarize(star.rows_of(SELLER_DIM), "seller_tier", sellers=F.count("*"))


def seller_scorecard(star: Star) -> DataFrame:
    """Select location, order count, revenue, average review score and tier from the seller dimension."""
    return star.rows_of(SELLER_DIM).select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "seller_tier",
    )


@dataclass(frozen=True)
class Visual:
    """A dashboard dataset: `build` computes it from the star schema, and `excerpts` derive subsets of it."""

    page: int
    build: Callable[[Star], DataFrame]
    excerpts: tuple[Callable[[DataFrame], DataFrame], ...] = ()


VISUALS = (
    Visual(1, executive_kpis),
    Visual(1, revenue_trend),
    Visual(1, orders_by_status),
    Visual(2, category_details, (category_revenue_vs_volume, top_categories)),
    Visual(3, customers_by_state),
    Visual(3, customer_segment_breakdown),
    Visual(3, order_value_by_state),
    Visual(3, customer_kpis),
    Visual(4, delivery_days_histogram),
    Visual(4, delivery_vs_review),
    Visual(4, delivery_kpis),
    Visual(4, on_time_vs_late_by_month),
    Visual(5, seller_revenue_vs_review, (top_sellers_by_revenue,)),
    Visual(5, sellers_by_tier),
    Visual(5, seller_scorecard),
)
