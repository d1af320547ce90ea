"""Measures: aggregate expressions over the fact table that work with any grouping.

Measures include all order statuses and are not rounded. Averages are computed over item rows, so larger orders carry
more weight. Each measure is defined using `Totals`, so it supports both a single grouping and multi-grain rollups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from marketmill.dashboard.totals import Grains, RolledUpTotals, Totals
from marketmill.functions.numbers import MONEY_TOTAL, coalesce_zero, safe_divide

Measure = Callable[[Totals], Column]


def evaluate_measures(
    facts: DataFrame, measures: Sequence[Measure], by: Sequence[str | Column] = ()
) -> DataFrame:
    """Aggregate the facts to one row per group, with a column named after each measure."""
    return facts.groupBy(*by).agg(*_build_measure_columns(measures, Totals(facts)))


def evaluate_measures_by_grain(
    facts: DataFrame, measures: Sequence[Measure], grains: Grains
) -> DataFrame:
    """Evaluate measures at each named `grain`. Grouping columns that a grain doesn't use are null."""
    totals = RolledUpTotals(facts, grains)
    measure_columns = _build_measure_columns(measures, totals)
    return totals.partial_rows().groupBy("grain", *totals.columns).agg(*measure_columns)


def _build_measure_columns(measures: Sequence[Measure], totals: Totals) -> list[Column]:
    return [measure(totals).alias(measure.__name__) for measure in measures]


def total_revenue(totals: Totals) -> Column:
    """Sum item prices."""
    return totals.sum("price").cast(MONEY_TOTAL)


def total_freight(totals: Totals) -> Column:
    """Sum freight charges."""
    return totals.sum("freight_value").cast(MONEY_TOTAL)


def total_order_value(totals: Totals) -> Column:
    """Sum price plus freight for items where both are non-null."""
    return totals.sum("total_item_value").cast(MONEY_TOTAL)


def average_order_value(totals: Totals) -> Column:
    """Return revenue per order, excluding freight, or 0 if there is no revenue or there are no orders."""
    return coalesce_zero(safe_divide(total_revenue(totals), total_orders(totals)))


def total_orders(totals: Totals) -> Column:
    """Count distinct orders with at least one item."""
    return totals.distinct("order_id")


def total_items_sold(totals: Totals) -> Column:
    """Count items sold (one per fact row)."""
    return coalesce_zero(totals.sum("1"))


def total_customers(totals: Totals) -> Column:
    """Count distinct customer accounts that bought at least one item."""
    return totals.distinct("customer_key")


def average_delivery_days(totals: Totals) -> Column:
    """Return the average number of days from purchase to delivery."""
    return totals.mean("delivery_days")


def on_time_orders(totals: Totals) -> Column:
    """Count distinct orders delivered on time."""
    return totals.distinct("order_id", "is_delivered_on_time")


def late_orders(totals: Totals) -> Column:
    """Count distinct late or undelivered orders."""
    return totals.distinct("order_id", "NOT is_delivered_on_time")


def on_time_delivery_rate(totals: Totals) -> Column:
    """Return the fraction of all orders delivered on time, from 0 to 1."""
    return coalesce_zero(safe_divide(on_time_orders(totals), total_orders(totals)))


def average_review_score(totals: Totals) -> Column:
    """Return the average review score."""
    return totals.mean("review_score")


def late_delivery_avg_review(totals: Totals) -> Column:
    """Return the average review score for late or undelivered items."""
    return totals.mean("if(NOT is_delivered_on_time, review_score, NULL)")


def on_time_delivery_avg_review(totals: Totals) -> Column:
    """Return the average review score for items delivered on time."""
    return totals.mean("if(is_delivered_on_time, review_score, NULL)")


def previous_revenue(totals: Totals) -> Column:
    """Return revenue for the same dates one calendar month earlier, even if date slicers exclude them."""
    return totals.sum("price", months_ago=1).cast(MONEY_TOTAL)


def revenue_mom(totals: Totals) -> Column:
    """Return month-over-month revenue growth as a fraction, or 0 if the prior period had no revenue."""
    return coalesce_zero(
        safe_divide(
            coalesce_zero(total_revenue(totals)) - previous_revenue(totals),
            previous_revenue(totals),
        )
    )


STANDARD_MEASURES = (
    total_revenue,
    total_freight,
    total_order_value,
    average_order_value,
    total_orders,
    total_items_sold,
    total_customers,
    average_delivery_days,
    on_time_delivery_rate,
    average_review_score,
    late_delivery_avg_review,
    on_time_delivery_avg_review,
)

# Measures that also require the prior month's fact rows.
PRIOR_PERIOD_MEASURES = (previous_revenue, revenue_mom)

MEASURES_BY_NAME = {
    measure.__name__: measure
    for measure in (
        *STANDARD_MEASURES,
        on_time_orders,
        late_orders,
        *PRIOR_PERIOD_MEASURES,
    )
}
