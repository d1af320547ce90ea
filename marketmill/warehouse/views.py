"""Spark SQL definitions of the bronze and silver models, since persistent catalog views can only be defined in SQL.

The tests compare each view with its DataFrame model.
"""

from marketmill.sources.schemas import ORDERS
from marketmill.warehouse.silver import PRODUCT_ATTRIBUTES, UNKNOWN_CATEGORY


def bronze_views(namespace: str, orders_table: str) -> dict[str, str]:
    """Return each bronze model's SQL, reading raw tables from `namespace` and order headers from `orders_table`."""
    attributes = ", ".join(
        f"{_source_column_name(name)} AS {name}" for name in PRODUCT_ATTRIBUTES
    )
    return {
        "brz_orders": f"SELECT {', '.join(ORDERS.schema.names)} FROM {orders_table} WHERE order_id IS NOT NULL",
        "brz_order_items": f"""
            SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
                try_cast(price AS DECIMAL(10, 2)) AS price, try_cast(freight_value AS DECIMAL(10, 2)) AS freight_value
            FROM {namespace}.raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL""",
        "brz_order_payments": f"""
            SELECT order_id, payment_sequential, payment_type,
                try_cast(rint(payment_installments) AS INT) AS payment_installments,
                try_cast(payment_value AS DECIMAL(10, 2)) AS payment_value
            FROM {namespace}.raw_order_payments WHERE order_id IS NOT NULL""",
        "brz_order_reviews": f"""
            SELECT review_id, order_id, try_cast(rint(review_score) AS INT) AS review_score,
                review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
            FROM {namespace}.raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL""",
        "brz_customers": f"""
            SELECT customer_id, customer_unique_id, {_standardize_address_sql("customer")}
            FROM {namespace}.raw_customers WHERE customer_id IS NOT NULL""",
        "brz_products": f"""
            SELECT product_id, product_category_name, {attributes}
            FROM {namespace}.raw_products WHERE product_id IS NOT NULL""",
        "brz_sellers": f"""
            SELECT seller_id, {_standardize_address_sql("seller")}
            FROM {namespace}.raw_sellers WHERE seller_id IS NOT NULL""",
    }


def silver_views(namespace: str) -> dict[str, str]:
    """Return each silver model's SQL, reading the bronze models from `namespace`."""
    return {
        "slv_orders_enriched": f"""
            WITH items AS (
                SELECT order_id, count(*) AS items, sum(price) AS price, sum(freight_value) AS freight,
                    min(seller_id) AS primary_seller_id, min(product_id) AS primary_product_id
                FROM {namespace}.brz_order_items GROUP BY order_id
            ), payments AS (
                SELECT order_id, sum(payment_value) AS paid, count(DISTINCT payment_type) AS payment_type_count,
                    max(payment_installments) AS max_installments,
                    min_by(payment_type, struct(
                        -payment_value, isnull(payment_sequential), payment_sequential,
                        isnull(payment_type), payment_type
                    )) AS primary_payment_type
                FROM {namespace}.brz_order_payments GROUP BY order_id
            ), reviews AS (
                SELECT order_id, count(*) AS reviews,
                    try_divide(sum(review_score)::DECIMAL(22, 2), count(review_score)) AS score
                FROM {namespace}.brz_order_reviews GROUP BY order_id
            )
            SELECT {", ".join(ORDERS.schema.names)},
                extract(DAY FROM order_delivered_customer_date - order_purchase_timestamp) AS delivery_days,
                extract(DAY FROM order_estimated_delivery_date - order_delivered_customer_date)
                    AS delivery_vs_estimate_days,
                coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS is_delivered_on_time,
                coalesce(items, 0) AS item_count,
                coalesce(price, 0)::DECIMAL(20, 2) AS total_price,
                coalesce(freight, 0)::DECIMAL(20, 2) AS total_freight,
                coalesce(price + freight, 0)::DECIMAL(20, 2) AS total_order_value,
                primary_seller_id, primary_product_id,
                coalesce(paid, 0)::DECIMAL(20, 2) AS total_payment_value,
                payment_type_count, max_installments, primary_payment_type,
                try_cast(score AS DECIMAL(3, 2)) AS avg_review_score,
                coalesce(reviews, 0) AS review_count
            FROM {namespace}.brz_orders
            LEFT JOIN items USING (order_id)
            LEFT JOIN payments USING (order_id)
            LEFT JOIN reviews USING (order_id)""",
        "slv_products_translated": f"""
            SELECT product_id, product_category_name AS product_category_portuguese,
                coalesce(english, product_category_name, '{UNKNOWN_CATEGORY}') AS product_category,
                {", ".join(PRODUCT_ATTRIBUTES)}
            FROM {namespace}.brz_products
            LEFT JOIN (
                SELECT product_category_name, min(product_category_name_english) AS english
                FROM {namespace}.category_translation GROUP BY product_category_name
            ) USING (product_category_name)""",
    }


def _source_column_name(attribute: str) -> str:
    return (
        attribute.removesuffix("_length") + "_lenght"
        if attribute.endswith("_length")
        else attribute
    )


def _standardize_address_sql(entity: str) -> str:
    tokens = rf"regexp_extract_all({entity}_city, r'([\pL\pN]+|[^\pL\pN]+)')"
    capitalize = r"run -> if(run RLIKE r'\A[\pL\pN]', upper(left(run, 1)) || lower(substr(run, 2)), run)"
    return (
        f"{entity}_zip_code_prefix AS {entity}_zip, array_join(transform({tokens}, {capitalize}), '') AS {entity}_city, "
        f"upper({entity}_state) AS {entity}_state"
    )
