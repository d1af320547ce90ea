"""Bronze models: raw rows with non-null IDs, exact types and standardized names.

Nothing is validated or merged here. Duplicates and unexpected values are left for the data quality checks.
Each model is a filter and a projection, so it also works on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import to_money, to_nearest_int
from marketmill.functions.text import title_case
from marketmill.operators.filters import filter_not_null
from marketmill.sources import schemas
from marketmill.sources.schemas import FileLayout


def orders(raw_df: DataFrame) -> DataFrame:
    """Return order headers with a non-null order ID."""
    return _select_rows_with_ids(raw_df, schemas.ORDERS, "order_id")


def order_items(raw_df: DataFrame) -> DataFrame:
    """Return items with non-null order and product IDs, casting price and freight to two-place decimals."""
    items = _select_rows_with_ids(raw_df, schemas.ORDER_ITEMS, "order_id", "product_id")
    return items.withColumns(
        {name: to_money(F.col(name)) for name in ("price", "freight_value")}
    )


def order_payments(raw_df: DataFrame) -> DataFrame:
    """Return payments with a non-null order ID, rounding installments to integers and amounts to two-place decimals."""
    return _select_rows_with_ids(
        raw_df, schemas.ORDER_PAYMENTS, "order_id"
    ).withColumns(
        {
            "payment_installments": to_nearest_int(F.col("payment_installments")),
            "payment_value": to_money(F.col("payment_value")),
        }
    )


def order_reviews(raw_df: DataFrame) -> DataFrame:
    """Return reviews with non-null review and order IDs, rounding scores to integers."""
    reviews = _select_rows_with_ids(
        raw_df, schemas.ORDER_REVIEWS, "review_id", "order_id"
    )
    return reviews.withColumn("review_score", to_nearest_int(F.col("review_score")))


def products(raw_df: DataFrame) -> DataFrame:
    """Return products with a non-null ID, correcting the export's misspelled column names."""
    catalog = _select_rows_with_ids(raw_df, schemas.PRODUCTS, "product_id")
    return catalog.toDF(
        *[name.replace("_lenght", "_length") for name in catalog.columns]
    )


def customers(raw_df: DataFrame) -> DataFrame:
    """Return customer accounts with a non-null ID, standardizing their addresses."""
    return _standardize_address(
        _select_rows_with_ids(raw_df, schemas.CUSTOMERS, "customer_id"), "customer"
    )


def sellers(raw_df: DataFrame) -> DataFrame:
    """Return sellers with a non-null ID, standardizing their addresses."""
    return _standardize_address(
        _select_rows_with_ids(raw_df, schemas.SELLERS, "seller_id"), "seller"
    )


def _select_rows_with_ids(
    raw_df: DataFrame, layout: FileLayout, *id_cols: str
) -> DataFrame:
    """Drop rows with a null in any of `id_cols`, then select the layout's columns cast to their declared types."""
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in layout.schema
    ]
    return filter_not_null(raw_df, *id_cols).selectExpr(*cast_exprs)


def _standardize_address(df: DataFrame, entity: str) -> DataFrame:
    """Title-case the city, uppercase the state and rename the zip code prefix column to `<entity>_zip`."""
    city_col = f"{entity}_city"
    state_col = f"{entity}_state"
    standardized = df.withColumns(
        {city_col: title_case(F.col(city_col)), state_col: F.upper(state_col)}
    )
    return standardized.withColumnRenamed(f"{entity}_zip_code_prefix", f"{entity}_zip")
