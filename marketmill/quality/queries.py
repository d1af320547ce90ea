"""Data quality queries over the tables in `data_dir`. A check passes if it returns no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmill.quality import checks, reconciliation, suite
from marketmill.sources import schemas
from marketmill.sources.exports import open_record_table
from marketmill.sources.tables import TableFolder
from marketmill.warehouse.models import FACT_TABLE, LOOKUP_TABLE, RAW_TABLES, Warehouse


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the raw tables and the fact table."""
    raw_and_fact_checks = [
        check for check in suite.UNIQUE_KEYS if check.table in (*RAW_TABLES, FACT_TABLE)
    ]
    return _find_failing_values(
        spark, data_dir, raw_and_fact_checks, value="key_value", rows="occurrences"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses and payment types that are not among the accepted values."""
    return _find_failing_values(
        spark, data_dir, suite.ACCEPTED_VALUES, value="bad_value", rows="occurrences"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's customer, product, seller and date keys that have no matching dimension row."""
    orphan_keys = _find_failing_values(
        spark, data_dir, suite.RELATIONSHIPS, value="missing_key", rows="fact_rows"
    )
    return orphan_keys.drop("table_name")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null key or price, once per failing column."""
    rules = [check for check in suite.NOT_NULL if check.table == FACT_TABLE]
    return _find_failing_fact_rows(spark, data_dir, rules).select(
        "column_name", "order_item_key", "order_id"
    )


def check_non_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a negative price or freight value."""
    failing_rows = _find_failing_fact_rows(
        spark, data_dir, [suite.NON_NEGATIVE_AMOUNTS]
    )
    return failing_rows.select("order_item_key", "order_id", "price", "freight_value")


def check_review_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose order has an average review score outside the range 1 to 5."""
    failing_rows = _find_failing_fact_rows(spark, data_dir, [suite.REVIEW_RANGE])
    return failing_rows.select("order_item_key", "order_id", "review_score")


def check_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for delivered orders whose delivery precedes the purchase by at least a day."""
    failing_rows = _find_failing_fact_rows(spark, data_dir, [suite.DELIVERY_DAYS])
    return failing_rows.select(
        "order_item_key", "order_id", "delivery_days", "order_status"
    )


def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose timestamps are out of sequence or inconsistent with the order status."""
    return reconciliation.timeline_conflicts(Warehouse.over(spark, data_dir).orders)


def category_translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories missing from the translation lookup, with their revenue, and unused lookup entries."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.translation_gaps(
        warehouse.dim_products, warehouse.lookups.read(LOOKUP_TABLE)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across order items, the fact table, and the product and seller dimensions."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.revenue_by_matches(
        warehouse.items,
        warehouse.orders,
        warehouse.products,
        warehouse.sellers,
        warehouse.hot_orders,
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total differs from the sum of item prices and freight."""
    return reconciliation.payment_differences(
        Warehouse.over(spark, data_dir).enriched_orders
    )


def _find_failing_values(
    spark: SparkSession,
    data_dir: str,
    value_checks: Sequence[checks.Check],
    **renames: str
) -> DataFrame:
    failing_values = checks.find_failing_values(
        Warehouse.over(spark, data_dir).table, value_checks
    )
    return failing_values.drop("check_name").withColumnsRenamed(renames)


def _find_failing_fact_rows(
    spark: SparkSession, data_dir: str, rules: Sequence[checks.Check]
) -> DataFrame:
    return checks.find_failing_rows(Warehouse.over(spark, data_dir).fact, rules)
