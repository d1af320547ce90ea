"""Report queries computed directly from the raw tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators.cleaning import first_reading_per_zip
from marketmill.reports import business, customers, delivery, products, sales, sellers
from marketmill.warehouse.models import Warehouse


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 product categories by revenue."""
    warehouse = Warehouse.over(spark, data_dir)
    return business.category_revenue(warehouse.fact, warehouse.dim_products)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average item price per month."""
    warehouse = Warehouse.over(spark, data_dir)
    return business.monthly_sales(warehouse.fact, warehouse.dim_date)


def segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (customer segment, state) pairs by average order value."""
    return business.segment_order_value(Warehouse.over(spark, data_dir).dim_customers)


def delivery_review_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores for delivered orders, bucketed by delivery time."""
    return business.delivery_review_buckets(Warehouse.over(spark, data_dir).fact)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 sellers by revenue."""
    return business.top_sellers(Warehouse.over(spark, data_dir).dim_sellers)


def monthly_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of delivered orders that arrived on time, per month."""
    warehouse = Warehouse.over(spark, data_dir)
    return business.monthly_on_time_rate(warehouse.fact, warehouse.dim_date)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue share and rank for each month of the year."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.seasonality(warehouse.fact, warehouse.dim_date)


def sales_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales with a trailing four-week baseline and flag peak days."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.peak_days(warehouse.fact, warehouse.dim_date)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and average installments by primary payment type."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.payment_mix_by_month(warehouse.enriched_orders, warehouse.dim_date)


def repeat_order_value_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order value of repeat customers relative to one-time customers."""
    return customers.repeat_order_value_uplift(
        Warehouse.over(spark, data_dir).dim_customers
    )


def person_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime metrics and segment per person, across all their accounts."""
    warehouse = Warehouse.over(spark, data_dir)
    return customers.person_segments(warehouse.customers, warehouse.enriched_orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of first-time buyers who buy again in later months."""
    warehouse = Warehouse.over(spark, data_dir)
    return customers.cohort_retention(warehouse.customers, warehouse.orders)


def order_value_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value and days between orders for each person's first, second and later orders."""
    warehouse = Warehouse.over(spark, data_dir)
    return customers.order_sequence(warehouse.customers, warehouse.enriched_orders)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer, linked transitively by shared person IDs."""
    return customers.identity_groups(Warehouse.over(spark, data_dir).customers)


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of each seller decile."""
    return sellers.revenue_concentration(Warehouse.over(spark, data_dir).dim_sellers)


def seller_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of tier changes for each seller."""
    return sellers.tier_history(Warehouse.over(spark, data_dir).fact)


def seller_dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's late dispatch rate and how many late dispatches were also delivered late."""
    warehouse = Warehouse.over(spark, data_dir)
    return sellers.dispatch_delays(
        warehouse.items, warehouse.orders, warehouse.hot_orders
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each category."""
    return products.top_per_category(Warehouse.over(spark, data_dir).dim_products)


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight per item and the freight-to-price ratio by billable weight."""
    warehouse = Warehouse.over(spark, data_dir)
    return products.freight_by_weight(warehouse.items, warehouse.products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return products.bought_together(Warehouse.over(spark, data_dir).items)


def late_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores of orders at least 10 days late with those of on-time orders."""
    return delivery.late_review_impact(Warehouse.over(spark, data_dir).fact)


def delivery_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between delivery time and review score."""
    return delivery.review_correlation(Warehouse.over(spark, data_dir).fact)


def order_fulfilment_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average approval, handling and transit days per month, for late and on-time orders."""
    return delivery.fulfilment_stages(Warehouse.over(spark, data_dir).orders)


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, delivery time and review score per 250 km band of seller-to-customer distance."""
    warehouse = Warehouse.over(spark, data_dir)
    geolocation = first_reading_per_zip(warehouse.raw.read("geolocation_points"))
    return delivery.distance_bands(
        warehouse.fact, warehouse.customers, warehouse.sellers, geolocation
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and overdue order counts at the end of each day."""
    warehouse = Warehouse.over(spark, data_dir)
    return delivery.open_order_backlog(warehouse.orders, warehouse.calendar)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of delivery time per customer state."""
    warehouse = Warehouse.over(spark, data_dir)
    return delivery.percentiles_by_state(warehouse.orders, warehouse.customers)
