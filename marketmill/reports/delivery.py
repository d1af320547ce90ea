"""Reports on delivery time, shipping distance and their relationship to review scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.dates import fractional_days, year_month
from marketmill.functions.geo import great_circle_km, place
from marketmill.functions.numbers import mean, coalesce_zero, safe_divide
from marketmill.functions.rules import DELIVERY_STAGES, arrived_late, is_delivered
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.intervals import daily_changes
from marketmill.operators.joins import splittable_join
from marketmill.warehouse.calendar import Calendar

# Statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def late_review_impact(fact: DataFrame, min_days_late: int = 10) -> DataFrame:
    """Compare the average review score of orders at least `min_days_late` days late with that of on-time orders."""
    orders = summarize(
        filter_not_null(fact, "review_score"),
        "order_id",
        "review_score",
        late=F.bool_or(F.col("delivery_vs_estimate_days") <= -min_days_late),
        on_time=F.bool_or("is_delivered_on_time"),
    )
    late_score, on_time_score = (
        mean(F.when(F.col(flag), F.col("review_score"))) for flag in ("late", "on_time")
    )
    return summarize(
        orders,
        late_orders=F.count_if("late"),
        on_time_orders=F.count_if("on_time"),
        late_avg_review=late_score,
        on_time_avg_review=on_time_score,
        score_ratio=safe_divide(late_score, on_time_score),
    )


def review_correlation(fact: DataFrame) -> DataFrame:
    """Compute the order-level Pearson correlation of delivery days and review score; null if either is constant."""
    columns = ("order_id", "delivery_days", "review_score")
    # Detect constant columns with min/max: merging partial aggregates can leave floating-point error in stddev.
    has_variance = (F.min("delivery_days") < F.max("delivery_days")) & (
        F.min("review_score") < F.max("review_score")
    )
    stddev_product = F.when(
        has_variance, F.stddev_pop("delivery_days") * F.stddev_pop("review_score")
    )
    return summarize(
        filter_not_null(fact, *columns).select(*columns).distinct(),
        observations=F.count("*"),
        avg_delivery_days=mean("delivery_days"),
        avg_review_score=mean("review_score"),
        correlation=safe_divide(
            F.covar_pop("delivery_days", "review_score"), stddev_product
        ),
    )


def fulfilment_stages(orders: DataFrame) -> DataFrame:
    """Compute average fulfilment stage durations by purchase month, split by late and on-time deliveries.

    Orders with missing timestamps are excluded, so the three stage averages sum to the average delivery time.
    """
    timestamp_cols = dict.fromkeys(
        column for stage in DELIVERY_STAGES.values() for column in stage
    )
    delivered_orders = filter_not_null(
        orders, *timestamp_cols, "order_estimated_delivery_date"
    ).where(is_delivered())
    return summarize(
        delivered_orders,
        *alias_columns(
            year_month=year_month(F.col("order_purchase_timestamp")),
            was_late=arrived_late(),
        ),
        deliveries=F.count("*"),
        **{
            f"avg_{name}_days": F.avg(fractional_days(*map(F.col, stage)))
            for name, stage in DELIVERY_STAGES.items()
        },
    )


def distance_bands(
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate freight, delivery time and review score by seller-to-customer distance band (null if unknown).

    `geolocation` must have one row per zip prefix. Customers and sellers are geocoded before the join to the
    fact table, which avoids shuffling the fact table by zip prefix.
    """
    zip_locations = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        place(F.col("geolocation_lat"), F.col("geolocation_lng")).alias("place"),
    )
    shipments = fact
    for entity, entity_df in (("seller", sellers), ("customer", customers)):
        join_key = f"{entity}_key"
        zips = summarize(
            entity_df, F.col(f"{entity}_id").alias(join_key), zip=F.min(f"{entity}_zip")
        )
        geocoded = splittable_join(zips, zip_locations, "zip", "inner").select(
            join_key, F.col("place").alias(entity)
        )
        shipments = splittable_join(shipments, geocoded, join_key)
    return summarize(
        shipments.withColumn("km", great_circle_km(F.col("seller"), F.col("customer"))),
        (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_start_km"),
        items=F.count("*"),
        avg_distance_km=F.avg("km"),
        avg_freight=mean("freight_value"),
        avg_delivery_days=mean("delivery_days"),
        avg_review_score=mean("review_score"),
    )


def open_order_backlog(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, at the end of each calendar day."""
    eligible_orders = filter_not_null(orders, "order_purchase_timestamp").where(
        F.col("order_status").isNull()
        | ~F.col("order_status").isin(*ABANDONED_STATUSES)
    )
    estimated_date = F.to_date("order_estimated_delivery_date")
    open_date = F.greatest(
        F.to_date("order_purchase_timestamp"), F.lit(calendar.first_day)
    )
    overdue_date = F.when(
        estimated_date.isNotNull(), F.greatest(open_date, F.date_add(estimated_date, 1))
    )
    close_date = F.least(
        F.to_date("order_delivered_customer_date"),
        F.date_add(F.lit(calendar.last_day), 1),
    )
    intervals = eligible_orders.select(
        "order_id",
        F.stack(
            F.lit(2),
            F.lit("open_orders"),
            open_date,
            F.lit("overdue_orders"),
            overdue_date,
        ).alias("series", "start"),
        close_date.alias("stop"),
    )
    series = ("open_orders", "overdue_orders")
    daily_deltas = summarize(
        daily_changes(intervals, "series", "order_id"),
        F.col("day").alias("order_date"),
        **{
            name: F.sum(F.when(F.col("series") == name, F.col("change")))
            for name in series
        },
    )
    days = calendar.days(orders.sparkSession).join(daily_deltas, "order_date", "left")
    running_window = Window.orderBy("order_date")
    return days.select(
        "order_date",
        *[
            coalesce_zero(F.sum(name).over(running_window)).alias(name)
            for name in series
        ],
    )


def percentiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 delivery times per customer state using mergeable sketches."""
    purchase_col = "order_purchase_timestamp"
    delivery_col = "order_delivered_customer_date"
    customer_states = summarize(
        customers, "customer_id", customer_state=F.min("customer_state")
    )
    deliveries = filter_not_null(orders, purchase_col, delivery_col).where(
        is_delivered()
    )
    durations = deliveries.select(
        "customer_id",
        *alias_columns(days=fractional_days(F.col(purchase_col), F.col(delivery_col))),
    )
    state_percentiles = summarize(
        splittable_join(durations, customer_states, "customer_id"),
        "customer_state",
        deliveries=F.count("*"),
        days=F.percentile_approx(
            "days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ),
    )
    return state_percentiles.select(
        "customer_state",
        "deliveries",
        *[F.col("days")[i].alias(name) for i, name in enumerate(PERCENTILES)],
    )
