"""The suite of 51 data quality checks run against the warehouse."""

from pyspark.sql import functions as F

from marketmill.functions.rules import is_delivered
from marketmill.quality.checks import (
    accepted_values,
    not_null,
    relationship,
    row_rule,
    unique,
)
from marketmill.warehouse.models import FACT_TABLE

# Accepted values for order status and payment type.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Primary key column of each table.
PRIMARY_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "brz_orders": "order_id",
    "brz_customers": "customer_id",
    "brz_products": "product_id",
    "brz_sellers": "seller_id",
    "slv_orders_enriched": "order_id",
    "slv_products_translated": "product_id",
    FACT_TABLE: "order_item_key",
    "gld_dim_customers": "customer_key",
    "gld_dim_products": "product_key",
    "gld_dim_sellers": "seller_key",
    "gld_dim_date": "date_key",
}

# Columns that must not be null, in addition to the primary keys.
REQUIRED_COLUMNS = {
    "brz_orders": ("customer_id",),
    "brz_order_items": ("order_id", "product_id"),
    "brz_order_payments": ("order_id",),
    "brz_order_reviews": ("review_id", "review_score"),
    FACT_TABLE: (
        "order_id",
        "customer_key",
        "product_key",
        "seller_key",
        "date_key",
        "price",
    ),
}

UNIQUE_KEYS = tuple(unique(table, key) for table, key in PRIMARY_KEYS.items())

NOT_NULL = (
    *(not_null(table, key) for table, key in PRIMARY_KEYS.items()),
    *(
        not_null(table, column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
)

ACCEPTED_VALUES = (
    accepted_values("brz_orders", "order_status", ORDER_STATUSES),
    accepted_values("brz_order_payments", "payment_type", PAYMENT_TYPES),
)

RELATIONSHIPS = tuple(
    relationship(FACT_TABLE, key, table, key)
    for table, key in PRIMARY_KEYS.items()
    if table.startswith("gld_dim")
)

NON_NEGATIVE_AMOUNTS = row_rule(
    FACT_TABLE,
    "price",
    "check_non_negative_amounts",
    lambda price: (price < 0) | (F.col("freight_value") < 0),
)
REVIEW_RANGE = row_rule(
    FACT_TABLE, "review_score", "check_review_range", lambda score: ~score.between(1, 5)
)
DELIVERY_DAYS = row_rule(
    FACT_TABLE,
    "delivery_days",
    "check_delivery_days",
    lambda days: is_delivered() & (days < 0),
)

SUITE = (
    *UNIQUE_KEYS,
    *NOT_NULL,
    *ACCEPTED_VALUES,
    *RELATIONSHIPS,
    NON_NEGATIVE_AMOUNTS,
    REVIEW_RANGE,
    DELIVERY_DAYS,
)
