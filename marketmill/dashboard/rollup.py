"""Approximate distinct order and customer counts, rolled up from HLL sketches without rescanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard.star import Star
from marketmill.functions.sketches import distinct_sketch
from marketmill.operators.grouping import expand_grouping_sets, summarize

BASE_GRAIN = ("year_month", "product_category")
GRAINS = {
    "month_category": BASE_GRAIN,
    "month": ["year_month"],
    "category": ["product_category"],
    "all": [],
}


def build_base_aggregates(star: Star) -> DataFrame:
    """Compute item counts and mergeable HLL sketches of orders and customers by month and category."""
    return summarize(
        star.facts(*BASE_GRAIN),
        *BASE_GRAIN,
        items=F.count("*"),
        orders=distinct_sketch(F.col("order_id")),
        customers=distinct_sketch(F.col("customer_key")),
    )


def roll_up(base_aggregates: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts by month, by category, by both and overall.

    An order or customer that appears in several merged groups is counted once.
    """
    return summarize(
        expand_grouping_sets(base_aggregates, GRAINS),
        "grain",
        *BASE_GRAIN,
        total_items_sold=F.sum("items"),
        orders_estimate=F.hll_sketch_estimate(F.hll_union_agg("orders")),
        customers_estimate=F.hll_sketch_estimate(F.hll_union_agg("customers")),
    )
