"""Reconciliation checks for revenue, payments, order timestamps and category translations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import MONEY_TOTAL, money_total, coalesce_zero
from marketmill.functions.rules import DELIVERY_STAGES, first_match
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import salted_join, splittable_join
from marketmill.operators.skew import HotKeys


def revenue_by_matches(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    hot_orders: HotKeys | None = None,
) -> DataFrame:
    """Aggregate item revenue by the number of order, product and seller rows each item matches.

    An unmatched item is dropped from the gold table that joins on that key, and an item with two matches is
    duplicated. This accounts for all revenue differences between the items, the fact table and the dimensions.
    """

    def count_by_key(df: DataFrame, entity: str) -> DataFrame:
        return df.groupBy(f"{entity}_id").agg(F.count("*").alias(f"{entity}_matches"))

    sales = summarize(
        salted_join(
            items, count_by_key(orders, "order"), "order_id", "left", hot_orders
        ),
        "order_matches",
        "product_id",
        "seller_id",
        items=F.count("*"),
        revenue=F.sum("price"),
    )
    sales = splittable_join(sales, count_by_key(products, "product"), "product_id")
    sales = splittable_join(sales, count_by_key(sellers, "seller"), "seller_id")
    match_counts = [
        coalesce_zero(name).alias(name)
        for name in ("order_matches", "product_matches", "seller_matches")
    ]
    return summarize(
        sales,
        *match_counts,
        items=F.sum("items"),
        revenue=coalesce_zero(money_total("revenue")),
    )


def payment_differences(enriched_orders: DataFrame) -> DataFrame:
    """Return orders whose payment total differs from item prices plus freight, classified by `finding`."""
    amount_paid = F.col("total_payment_value")
    difference = (amount_paid - F.col("total_order_value")).cast(MONEY_TOTAL)
    finding_conditions = {
        "no_items": F.col("item_count") == 0,
        "unpaid": amount_paid == 0,
        "underpaid": difference < 0,
    }
    return (
        enriched_orders.where(difference != 0)
        .select(
            "order_id",
            "total_order_value",
            "total_payment_value",
            difference.alias("difference"),
            first_match(finding_conditions, "overpaid").alias("finding"),
        )
        .distinct()
    )


def timeline_conflicts(orders: DataFrame) -> DataFrame:
    """Return orders whose timestamps are out of sequence or inconsistent with the status, once per `conflict`."""
    status = F.col("order_status")
    has_delivery_date = F.isnotnull("order_delivered_customer_date")
    conflict_conditions = {
        **{
            f"negative_{name}_time": F.col(end) < F.col(start)
            for name, (start, end) in DELIVERY_STAGES.items()
        },
        "delivered_without_time": (status == "delivered") & ~has_delivery_date,
        "arrived_but_not_delivered": (status != "delivered") & has_delivery_date,
    }
    conflict = F.explode(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in conflict_conditions.items()
            ]
        )
    )
    return filter_not_null(
        orders.select("order_id", conflict.alias("conflict")), "conflict"
    ).distinct()


def translation_gaps(dim_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return `untranslated` categories, with their product count and revenue, and `unused` lookup entries."""
    category_col = "product_category_name"
    products = dim_products.select(
        F.col("product_category_portuguese").alias(category_col),
        "product_key",
        "total_revenue",
    )
    category_totals = summarize(
        filter_not_null(products, category_col).distinct(),
        category_col,
        products=F.count("*"),
        revenue=money_total("total_revenue"),
    )
    gap_conditions = {
        "untranslated": F.isnull("product_category_name_english"),
        "unused": F.isnull("products"),
    }
    joined = category_totals.join(translation, category_col, "full").select(
        category_col,
        *alias_columns(
            finding=first_match(gap_conditions),
            products=coalesce_zero("products"),
            revenue=coalesce_zero("revenue"),
        ),
    )
    return filter_not_null(joined, "finding")
