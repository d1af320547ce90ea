"""Dashboard datasets computed directly from the raw tables in `data_dir`."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from marketmill.dashboard import pages, rollup, visuals
from marketmill.dashboard.measures import (
    PRIOR_PERIOD_MEASURES,
    STANDARD_MEASURES,
    Measure,
    total_orders,
    total_revenue,
)
from marketmill.dashboard.star import Star
from marketmill.sources.tables import Lake
from marketmill.warehouse.models import Warehouse

ESTABLISHED_SELLERS_IN_2018 = MappingProxyType(
    {"year": (2018,), "seller_tier": ("Silver", "Gold", "Platinum")}
)


def sliced_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[Measure] = STANDARD_MEASURES,
    by: Sequence[str] = ("product_category", "customer_segment"),
    slicers: Mapping[str, Sequence[object]] = ESTABLISHED_SELLERS_IN_2018,
) -> DataFrame:
    """Evaluate measures with the given grouping and slicers. Defaults to 2018 and seller tiers Silver and above."""
    return _build_star_schema(spark, data_dir).sliced(**slicers).measure(measures, by)


def measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twelve standard measures overall and for each value of each slicer."""
    return pages.measures_by_slicer(_build_star_schema(spark, data_dir))


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and month-over-month growth, overall and by category."""
    return pages.revenue_month_over_month(
        _build_star_schema(spark, data_dir),
        {"all": [], "category": ["product_category"]},
    )


def month_over_month_measure(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[Measure] = (total_orders,),
    grains: Sequence[str] = ("year", "quarter", "month"),
    by: Sequence[str] = ("customer_state",),
    slicers: Mapping[str, Sequence[object]] = ESTABLISHED_SELLERS_IN_2018,
) -> DataFrame:
    """Compare each period's revenue with the same period one month earlier, alongside any additional measures.

    Rows where both current and previous revenue are null are dropped.
    """
    star = _build_star_schema(spark, data_dir).sliced(**slicers)
    periods_df = pages.measures_by_period(
        star,
        list(dict.fromkeys([*measures, total_revenue, *PRIOR_PERIOD_MEASURES])),
        grains,
        by,
    )
    comparison_df = periods_df.withColumnRenamed("total_revenue", "revenue")
    return comparison_df.dropna(how="all", subset=["revenue", "previous_revenue"])


def executive_kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four executive KPIs for each combination of the year and quarter slicers."""
    return pages.executive_kpis_by_period(_build_star_schema(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders by status."""
    return visuals.orders_by_status(_build_star_schema(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and rating for each category, flagging the top ten."""
    return pages.category_performance(_build_star_schema(spark, data_dir))


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer accounts by state, by segment and by both."""
    return pages.customer_distribution(_build_star_schema(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of accounts with a purchase and the repeat customer percentage."""
    return visuals.customer_kpis(_build_star_schema(spark, data_dir))


def geography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value, delivery and review metrics by customer state."""
    return pages.geography_summary(_build_star_schema(spark, data_dir))


def delivery_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by number of days from purchase to delivery."""
    return visuals.delivery_days_histogram(_build_star_schema(spark, data_dir))


def delivery_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delivery days and average review score by delivery bucket."""
    return visuals.delivery_vs_review(_build_star_schema(spark, data_dir))


def delivery_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and late order counts and delivery KPIs, overall and by month."""
    return pages.delivery_kpis_by_month(_build_star_schema(spark, data_dir))


def seller_revenue_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and rating for each seller, flagging the top twenty."""
    return pages.seller_performance(_build_star_schema(spark, data_dir))


def sellers_by_tier_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers by tier, both overall and per state."""
    return pages.sellers_by_tier_and_state(_build_star_schema(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address, order count, revenue, rating and tier for each seller in the seller dimension."""
    return visuals.seller_scorecard(_build_star_schema(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by month and category by rolling up stored sketches."""
    base_aggregates = rollup.build_base_aggregates(_build_star_schema(spark, data_dir))
    return rollup.roll_up(
        Lake.for_one_run(spark).dashboard.replace("distinct_summaries", base_aggregates)
    )


def _build_star_schema(spark: SparkSession, data_dir: str) -> Star:
    return Star(Warehouse.over(spark, data_dir))
