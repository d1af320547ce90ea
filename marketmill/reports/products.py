"""Product reports: revenue rankings, freight costs and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import safe_divide
from marketmill.operators.cooccurrence import find_cooccurring_pairs
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize, top_per_key
from marketmill.session import checkpoint

# Volumetric weight divisor: the volume that parcel carriers bill as one kilogram.
CUBIC_CM_PER_KG = 6_000


def top_per_category(dim_products: DataFrame, top: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, with their share of total category revenue."""
    sold_products = checkpoint(
        dim_products.where(F.col("times_ordered") > 0)
        .select("product_category", "product_key", "times_ordered", "total_revenue")
        .distinct()
    )
    top_products = top_per_key(
        sold_products,
        "product_category",
        [F.desc("total_revenue"), "product_key"],
        top,
        "revenue_position",
    )
    category_totals = summarize(
        sold_products, "product_category", category_revenue=F.sum("total_revenue")
    )
    return top_products.join(category_totals, "product_category").select(
        "product_category",
        "revenue_position",
        "product_key",
        "times_ordered",
        "total_revenue",
        safe_divide(F.col("total_revenue"), F.col("category_revenue")).alias(
            "category_share"
        ),
    )


def freight_by_weight(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate freight cost by billable weight, the greater of actual and volumetric weight.

    Band upper bounds double: `up_to_kg` is 1, 2, 4 and so on, or null for products with no valid weight.
    """
    volume = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    weights_kg = (F.col("product_weight_g") / 1000, volume / CUBIC_CM_PER_KG)
    billable_kg = F.max(
        F.greatest(*[F.when((kg > 0) & (kg < float("inf")), kg) for kg in weights_kg])
    )
    weight_band = F.when(billable_kg <= 1, 1).otherwise(
        F.pow(2, F.ceil(F.log2(billable_kg)))
    )
    priced_items = filter_not_null(items, "price", "freight_value")
    sales = summarize(
        priced_items,
        "product_id",
        items=F.count("*"),
        price=F.sum("price"),
        freight=F.sum("freight_value"),
    )
    return summarize(
        sales.join(
            summarize(products, "product_id", up_to_kg=weight_band),
            "product_id",
            "left",
        ),
        "up_to_kg",
        items_sold=F.sum("items"),
        avg_freight=safe_divide(F.sum("freight"), F.sum("items")),
        freight_to_price=safe_divide(F.sum("freight"), F.sum("price")),
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders. `lift` is observed over expected co-occurrence."""
    baskets = checkpoint(
        items.select(
            *alias_columns(group=F.col("order_id"), member=F.col("product_id"))
        ).distinct()
    )
    total_orders = baskets.select(F.count_distinct("group")).scalar()
    lift_denominator = F.col("groups_a").cast("double") * F.col("groups_b")
    return find_cooccurring_pairs(baskets).select(
        *alias_columns(
            product_a=F.col("member_a"),
            product_b=F.col("member_b"),
            orders_together=F.col("shared_groups"),
            orders_a=F.col("groups_a"),
            orders_b=F.col("groups_b"),
            lift=F.col("shared_groups").cast("double")
            * total_orders
            / lift_denominator,
        )
    )
