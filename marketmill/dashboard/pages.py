"""Page-level aggregates, precomputed for each slicer selection so the dashboard only needs a row lookup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard import measures as m
from marketmill.dashboard import visuals
from marketmill.dashboard.star import CUSTOMER_DIM, DATE_DIM, SELLER_DIM, Star
from marketmill.dashboard.totals import Grains, get_grain_columns
from marketmill.functions.dates import year_month
from marketmill.functions.numbers import money_total, coalesce_zero, safe_divide
from marketmill.operators.grouping import expand_grouping_sets, alias_columns, summarize
from marketmill.operators.sequences import BlockedSequence
from marketmill.session import checkpoint

# Attributes available as slicers on the dashboard pages.
SLICERS = (
    "year",
    "quarter",
    "year_month",
    "product_category",
    "customer_segment",
    "seller_tier",
    "seller_state",
)

# Maps each time grain to the date attribute that identifies its periods.
PERIODS = {
    "year": "year",
    "quarter": "year_quarter",
    "month": "year_month",
    "day": "order_date",
}


def measures_by_slicer(
    star: Star,
    measures: Sequence[m.Measure] = m.STANDARD_MEASURES,
    slicers: Sequence[str] = SLICERS,
) -> DataFrame:
    """Evaluate measures for each value of each slicer, plus a grand total labeled `all`."""
    grains = {"all": [], **{name: [name] for name in slicers}}
    slicer_value = F.coalesce(
        *[F.col(name).cast("string") for name in slicers],
        F.when(F.col("grain") == "all", "all"),
    )
    slicer_columns = alias_columns(slicer=F.col("grain"), slicer_value=slicer_value)
    return star.measure_at(measures, grains).select(
        *slicer_columns, *[measure.__name__ for measure in measures]
    )


def measures_by_period(
    star: Star,
    measures: Sequence[m.Measure],
    grains: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate measures by `period` and the `by` attributes, for each requested time grain in `PERIODS`."""
    aggregated_df = star.measure_at(
        measures, {grain: [PERIODS[grain], *by] for grain in grains}
    )
    period = F.coalesce(
        *[
            F.when(F.col("grain") == grain, F.col(PERIODS[grain]).cast("string"))
            for grain in grains
        ]
    )
    return aggregated_df.select(
        "grain",
        period.alias("period"),
        *by,
        *[measure.__name__ for measure in measures],
    )


def revenue_month_over_month(star: Star, scopes: Grains) -> DataFrame:
    """Compute monthly revenue and month-over-month growth for each group in each scope.

    A month with no sales that follows a month with sales has a growth of -1; `lag` would skip it. Date slicers filter
    the output months but don't exclude the prior month from the comparison.
    """
    group_columns = get_grain_columns(scopes)
    monthly_df = star.unsliced(DATE_DIM).measure(
        [m.total_revenue], [*group_columns, "year_month"]
    )
    next_month = year_month(F.add_months(F.to_date("year_month", "yyyy-MM"), 1))
    # Emit each month's revenue twice: as its own revenue and as the next month's previous revenue.
    exploded_df = expand_grouping_sets(monthly_df, scopes).select(
        F.col("grain").alias("scope"),
        *group_columns,
        "total_revenue",
        F.posexplode(F.array("year_month", next_month)).alias(
            "months_ago", "year_month"
        ),
    )
    filtered_df = exploded_df.join(
        F.broadcast(star.rows_of(DATE_DIM).select("year_month")), "year_month", "semi"
    )
    revenue, previous_revenue = (
        money_total(F.when(F.col("months_ago") == offset, F.col("total_revenue")))
        for offset in (0, 1)
    )
    return summarize(
        filtered_df.where(F.col("total_revenue").isNotNull()),
        "scope",
        *group_columns,
        "year_month",
        revenue=revenue,
        previous_revenue=previous_revenue,
        revenue_mom=coalesce_zero(
            safe_divide(coalesce_zero(revenue) - previous_revenue, previous_revenue)
        ),
    )


def executive_kpis_by_period(star: Star) -> DataFrame:
    """Compute the executive KPIs overall, by year, by quarter across years, and by year and quarter."""
    grains = {
        "all": [],
        "year": ["year"],
        "quarter": ["quarter"],
        "year_quarter": ["year", "quarter"],
    }
    return star.measure_at(visuals.EXECUTIVE_CARDS, grains)


def category_performance(star: Star) -> DataFrame:
    """Return revenue, order count, rating and revenue rank for each category."""
    revenue = F.col("total_revenue")
    category = F.col("product_category")
    details_df = visuals.category_details(star)
    ranking = BlockedSequence.of(
        details_df, revenue.isNull(), -revenue, category.isNull(), category
    )
    rank = F.col("position").cast("int")
    return ranking.with_running_totals(position=F.lit(1)).rows.select(
        *details_df.columns,
        rank.alias("revenue_position"),
        (rank <= visuals.TOP_CATEGORIES).alias("in_top_ten"),
    )


def customer_distribution(star: Star) -> DataFrame:
    """Count accounts in the customer dimension by state, by segment and by both."""
    state = "customer_state"
    segment = "customer_segment"
    grains = {"state": [state], "segment": [segment], "state_segment": [state, segment]}
    return _count_by_grain(star.rows_of(CUSTOMER_DIM), grains, "customers")


def geography_summary(star: Star) -> DataFrame:
    """Compute order value, delivery and review metrics by customer state."""
    measures = [
        m.total_orders,
        m.average_order_value,
        m.average_delivery_days,
        m.on_time_delivery_rate,
        m.average_review_score,
    ]
    return star.measure(measures, ["customer_state"])


def delivery_kpis_by_month(star: Star) -> DataFrame:
    """Compute on-time and late order counts and delivery KPIs by month, plus a grand total labeled `all`."""
    measures = [m.on_time_orders, m.late_orders, *visuals.DELIVERY_CARDS]
    kpis_df = star.measure_at(measures, {"all": [], "month": ["year_month"]})
    label = F.when(F.col("grain") == "all", "all").otherwise(F.col("year_month"))
    return kpis_df.withColumn("year_month", label).drop("grain")


def seller_performance(star: Star) -> DataFrame:
    """Return revenue and rating for each seller, flagging the top sellers without a global ranking."""
    sellers_df = checkpoint(visuals.seller_revenue_vs_review(star))
    top_sellers_df = visuals.top_sellers_by_revenue(sellers_df).select(
        F.col("seller_id").alias("top_id"), F.lit(1).alias("found")
    )
    joined_df = sellers_df.join(
        F.broadcast(top_sellers_df),
        F.col("seller_id").eqNullSafe(F.col("top_id")),
        "left",
    )
    return joined_df.select(
        *sellers_df.columns, F.col("found").isNotNull().alias("in_top_twenty")
    )


def sellers_by_tier_and_state(star: Star) -> DataFrame:
    """Count sellers in the seller dimension by tier, both overall and per state."""
    grains = {"tier": ["seller_tier"], "tier_state": ["seller_tier", "seller_state"]}
    return _count_by_grain(star.rows_of(SELLER_DIM), grains, "sellers")


def _count_by_grain(df: DataFrame, grains: Grains, count_column: str) -> DataFrame:
    """Count rows at each grain. Counts are additive, so they are rolled up from the finest grain."""
    group_columns = get_grain_columns(grains)
    base_counts_df = df.groupBy(*group_columns).count()
    return (
        expand_grouping_sets(base_counts_df, grains)
        .groupBy("grain", *group_columns)
        .agg(F.sum("count").alias(count_column))
    )
