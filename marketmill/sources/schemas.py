"""Schema definitions for the export files and input tables. All columns are nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class FileLayout:
    """The layout of an export file and the raw table it is loaded into.

    `optional` lists the columns that may be missing from the file. If `one_row_per` is set, records are deduplicated
    on that column, keeping the first; otherwise only exact duplicates are removed.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    one_row_per: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"


ORDERS = FileLayout(
    "orders",
    _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
)

ORDER_ITEMS = FileLayout(
    "order_items",
    _build_schema(
        order_id=TEXT,
        order_item_id=WHOLE,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=NUMBER,
        freight_value=NUMBER,
    ),
)

ORDER_PAYMENTS = FileLayout(
    "order_payments",
    _build_schema(
        order_id=TEXT,
        payment_sequential=WHOLE,
        payment_type=TEXT,
        payment_installments=NUMBER,
        payment_value=NUMBER,
    ),
)

ORDER_REVIEWS = FileLayout(
    "order_reviews",
    _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=NUMBER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
)

CUSTOMERS = FileLayout(
    "customers",
    _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=WHOLE,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
)

# The export misspells "length" in the first two column names. The bronze layer corrects them.
_PRODUCT_ATTRIBUTES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS = FileLayout(
    "products",
    _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(_PRODUCT_ATTRIBUTES, NUMBER),
    ),
    optional=_PRODUCT_ATTRIBUTES,
)

SELLERS = FileLayout(
    "sellers",
    _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=WHOLE,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
)

GEOLOCATION = FileLayout(
    "geolocation",
    _build_schema(
        geolocation_zip_code_prefix=WHOLE,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    one_row_per="geolocation_zip_code_prefix",
)

CATEGORY_TRANSLATION = FileLayout(
    "product_category_translation",
    _build_schema(product_category_name=TEXT, product_category_name_english=TEXT),
)

EXPORT_LAYOUTS = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)

TABLE_SCHEMAS = {
    **{layout.table_name: layout.schema for layout in EXPORT_LAYOUTS},
    # Manually maintained lookup table of English category names.
    "category_translation": CATEGORY_TRANSLATION.schema,
    # Geolocation points with their line number in the source file.
    "geolocation_points": StructType(
        [*_build_schema(line_no=WHOLE), *GEOLOCATION.schema]
    ),
    # CDC log in which each row is the full after-image of an order header.
    "order_updates": StructType(
        [*_build_schema(update_id=WHOLE, updated_at=TIME), *ORDERS.schema]
    ),
    # An export delivered as a single table, with one row per CSV record and no header rows.
    "export_records": _build_schema(record_no=WHOLE, file_name=TEXT, record_text=TEXT),
}
