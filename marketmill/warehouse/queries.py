"""Entry points that build individual models from the raw tables in `data_dir`.

Bronze and silver models are registered as temp views. Gold models are written to a scratch lake and read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.sources.tables import Lake
from marketmill.warehouse.calendar import date_dimension, days_spanning
from marketmill.warehouse.models import Warehouse


def brz_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with a non-null order ID."""
    return Warehouse.over(spark, data_dir).publish("brz_orders")


def brz_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with non-null order and product IDs, casting amounts to decimals."""
    return Warehouse.over(spark, data_dir).publish("brz_order_items")


def brz_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a non-null order ID, rounding installments to integers and casting amounts to decimals."""
    return Warehouse.over(spark, data_dir).publish("brz_order_payments")


def brz_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with non-null review and order IDs, rounding scores to integers."""
    return Warehouse.over(spark, data_dir).publish("brz_order_reviews")


def brz_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with standardized city and state casing."""
    return Warehouse.over(spark, data_dir).publish("brz_customers")


def brz_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with corrected column names."""
    return Warehouse.over(spark, data_dir).publish("brz_products")


def brz_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with standardized city and state casing."""
    return Warehouse.over(spark, data_dir).publish("brz_sellers")


def slv_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders enriched with delivery metrics and item, payment and review aggregates."""
    return Warehouse.over(spark, data_dir).publish("slv_orders_enriched")


def slv_products_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with category names translated to English."""
    return Warehouse.over(spark, data_dir).publish("slv_products_translated")


def gld_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table with dimension keys, amounts, and delivery, review and payment details."""
    return Warehouse.over(spark, data_dir).store(
        "gld_fact_orders", Lake.for_one_run(spark)
    )


def gld_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with lifetime metrics and segments."""
    return Warehouse.over(spark, data_dir).store(
        "gld_dim_customers", Lake.for_one_run(spark)
    )


def gld_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with categories and sales metrics."""
    return Warehouse.over(spark, data_dir).store(
        "gld_dim_products", Lake.for_one_run(spark)
    )


def gld_dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with sales metrics, ratings and revenue tiers."""
    return Warehouse.over(spark, data_dir).store(
        "gld_dim_sellers", Lake.for_one_run(spark)
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the earliest to the latest purchase date, so it covers every order."""
    return date_dimension(
        days_spanning(
            Warehouse.over(spark, data_dir).orders, F.col("order_purchase_timestamp")
        )
    )
