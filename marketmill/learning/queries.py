"""Entry points that fit each model on the raw tables in `data_dir`.

Predictive models train only on data before a cutoff date, leaving later months as a holdout set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.dashboard.star import Star
from marketmill.learning import (
    clusters,
    complaints,
    delivery_risk,
    forecast,
    ratings,
    recommendations,
)
from marketmill.warehouse.models import Warehouse

LAST_HALF_YEAR_START = date(2018, 7, 1)
LAST_QUARTER_START = date(2018, 10, 1)


def seller_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller ratings adjusted for small sample sizes and customer rating bias."""
    return ratings.seller_adjusted_rating(Warehouse.over(spark, data_dir).fact)


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of delivery days, late delivery and item count on review score."""
    return ratings.fit_review_score_regression(
        Warehouse.over(spark, data_dir).enriched_orders
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after the cutoff."""
    warehouse = Warehouse.over(spark, data_dir)
    return delivery_risk.predict_late_delivery_risk(
        warehouse.orders,
        warehouse.items,
        warehouse.customers,
        warehouse.sellers,
        cutoff,
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.cluster_customers(Warehouse.over(spark, data_dir).dim_customers)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Return forecast and actual revenue per category for the three months starting at the cutoff."""
    return forecast.forecast_category_revenue(
        Star(Warehouse.over(spark, data_dir)), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before the cutoff."""
    return recommendations.product_recommendations(
        Warehouse.over(spark, data_dir).fact, cutoff
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of poor reviews and each topic's association with late delivery."""
    warehouse = Warehouse.over(spark, data_dir)
    return complaints.complaint_topics(warehouse.reviews, warehouse.orders)
