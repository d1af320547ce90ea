"""Reports on seller performance and how it changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.dates import month_start
from marketmill.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    coalesce_zero,
    safe_divide,
)
from marketmill.functions.rules import arrived_late, seller_tier
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import salted_join
from marketmill.operators.sequences import BlockedSequence
from marketmill.operators.skew import HotKeys


def revenue_concentration(dim_sellers: DataFrame) -> DataFrame:
    """Return the revenue share of each decile of active sellers, where decile 1 holds the top sellers."""
    active_sellers = (
        dim_sellers.where(F.col("total_items_sold") > 0)
        .select("seller_key", "total_revenue")
        .distinct()
    )
    ranking = BlockedSequence.of(
        active_sellers, -F.col("total_revenue"), F.col("seller_key")
    )
    deciles = summarize(
        ranking.with_running_totals(position=F.lit(1)).rows,
        _ntile(F.col("position"), ranking.rows.count(), tiles=10).alias("decile"),
        sellers=F.count("*"),
        total_revenue=money_total("total_revenue"),
    )
    window = Window.orderBy("decile")
    grand_total = F.sum("total_revenue").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return deciles.withColumns(
        {
            "revenue_share": safe_divide(F.col("total_revenue"), grand_total),
            "cumulative_share": safe_divide(
                F.sum("total_revenue").over(window), grand_total
            ),
        }
    )


def _ntile(row_number: Column, row_count: int, tiles: int) -> Column:
    """Compute `ntile` from a row number. If rows don't divide evenly, the first tiles each get one extra row."""
    tile_size, remainder = divmod(row_count, tiles)
    upper_bounds = [tile * tile_size + min(tile, remainder) for tile in range(1, tiles)]
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), F.lit(1))


def tier_history(fact: DataFrame) -> DataFrame:
    """Return each seller's tier validity periods (SCD Type 2), based on cumulative revenue at month end."""
    # Aggregate to one row per seller and month to bound window partition size, regardless of sales volume.
    monthly_revenue = summarize(
        filter_not_null(fact, "seller_key", "order_purchase_timestamp"),
        "seller_key",
        month_start(F.col("order_purchase_timestamp")).alias("valid_from"),
        revenue=coalesce_zero(money_total("price")),
    )
    seller_window = Window.partitionBy("seller_key").orderBy("valid_from")
    return (
        monthly_revenue.withColumn(
            "revenue_at_entry", F.sum("revenue").over(seller_window).cast(MONEY_TOTAL)
        )
        .withColumn("seller_tier", seller_tier(F.col("revenue_at_entry")))
        .withColumn("tier_before", F.lag("seller_tier").over(seller_window))
        .where(~F.col("seller_tier").eqNullSafe(F.col("tier_before")))
        .withColumn("valid_to", F.lead("valid_from").over(seller_window))
        .select(
            "seller_key", "valid_from", "valid_to", "seller_tier", "revenue_at_entry"
        )
    )


def dispatch_delays(
    items: DataFrame, orders: DataFrame, hot_orders: HotKeys | None = None
) -> DataFrame:
    """Return each seller's late dispatch rate and how many late dispatches were also delivered late."""
    dispatched_items = salted_join(
        filter_not_null(items, "seller_id", "shipping_limit_date"),
        filter_not_null(orders, "order_delivered_carrier_date"),
        "order_id",
        "inner",
        hot_orders,
    )
    missed_deadline = F.col("order_delivered_carrier_date") > F.col(
        "shipping_limit_date"
    )
    return summarize(
        dispatched_items,
        "seller_id",
        dispatched_items=F.count("*"),
        late_dispatches=F.count_if(missed_deadline),
        late_dispatch_rate=safe_divide(F.count_if(missed_deadline), F.count("*")),
        late_to_customer=F.count_if(missed_deadline & arrived_late()),
    )
