"""Sales trend and payment mix reports. Window functions run on daily or monthly aggregates, never on orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.dates import date_key
from marketmill.functions.numbers import mean, money_total, coalesce_zero, safe_divide
from marketmill.operators.grouping import summarize
from marketmill.warehouse.calendar import join_date_dimension


def seasonality(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return revenue share and rank for each month of the year, aggregated across all years."""
    monthly_sales = summarize(
        join_date_dimension(fact, dim_date, "month"),
        "month",
        total_orders=F.count_distinct("order_id"),
        total_revenue=coalesce_zero(money_total("price")),
    )
    rank_window = Window.orderBy(F.desc("total_revenue"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_sales.withColumns(
        {
            "revenue_share": safe_divide(
                F.col("total_revenue"), F.sum("total_revenue").over(total_window)
            ),
            "revenue_rank": F.rank().over(rank_window),
        }
    ).orderBy("month")


def peak_days(
    fact: DataFrame, dim_date: DataFrame, baseline_days: int = 28, peak_factor: int = 2
) -> DataFrame:
    """Return sales for every calendar day, flagging revenue of at least `peak_factor` times the trailing average."""
    sales = summarize(
        fact,
        "date_key",
        total_orders=F.count_distinct("order_id"),
        revenue=money_total("price"),
    )
    daily_sales = dim_date.join(sales, "date_key", "left").select(
        "order_date",
        coalesce_zero("total_orders").alias("total_orders"),
        coalesce_zero("revenue").alias("revenue"),
    )
    trailing_window = Window.orderBy("order_date").rowsBetween(-baseline_days, -1)
    trailing_sum = F.when(
        F.count("*").over(trailing_window) == baseline_days,
        F.sum("revenue").over(trailing_window),
    )
    is_peak = (trailing_sum > 0) & (
        F.col("revenue") * baseline_days >= trailing_sum * peak_factor
    )
    return daily_sales.withColumns(
        {
            "baseline_revenue": safe_divide(trailing_sum, F.lit(baseline_days)),
            "is_peak": F.coalesce(is_peak, F.lit(False)),
        }
    )


def payment_mix_by_month(enriched_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Break down monthly orders by the type of their largest payment. Unpaid orders have no payment type."""
    dated_orders = enriched_orders.withColumn(
        "date_key", date_key(F.col("order_purchase_timestamp"))
    )
    return summarize(
        join_date_dimension(dated_orders, dim_date, "year_month"),
        "year_month",
        "primary_payment_type",
        order_rows=F.count("*"),
        order_share=safe_divide(
            F.count("*"), F.sum(F.count("*")).over(Window.partitionBy("year_month"))
        ),
        total_payment_value=money_total("total_payment_value"),
        avg_installments=mean("max_installments"),
    )
