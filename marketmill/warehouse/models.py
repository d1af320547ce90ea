"""The fourteen warehouse models and their upstream dependencies."""

from datetime import date, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators.skew import HotKeys, find_hot_keys
from marketmill.sources.partitioned import PartitionedTable
from marketmill.sources.schemas import ORDERS, TIME
from marketmill.sources.tables import (
    Lake,
    TableFolder,
    TableSource,
    read_or_defer_error,
)
from marketmill.warehouse import bronze, gold, silver
from marketmill.warehouse.calendar import Calendar, date_dimension

FACT_TABLE = "gld_fact_orders"
LOOKUP_TABLE = "category_translation"

RAW_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_customers",
    "raw_products",
    "raw_sellers",
)

# Maps each model's published name to its `Warehouse` attribute, grouped by layer.
LAYERS = {
    "bronze": {
        "brz_orders": "orders",
        "brz_order_items": "items",
        "brz_order_payments": "payments",
        "brz_order_reviews": "reviews",
        "brz_customers": "customers",
        "brz_products": "products",
        "brz_sellers": "sellers",
    },
    "silver": {
        "slv_orders_enriched": "enriched_orders",
        "slv_products_translated": "translated_products",
    },
    "gold": {
        FACT_TABLE: "fact",
        "gld_dim_customers": "dim_customers",
        "gld_dim_products": "dim_products",
        "gld_dim_sellers": "dim_sellers",
        "gld_dim_date": "dim_date",
    },
}
_MODEL_ATTRIBUTES = {
    model: attribute
    for models in LAYERS.values()
    for model, attribute in models.items()
}

_PUBLISH_LOCK = Lock()


def fact_table(lake: Lake) -> PartitionedTable:
    """Return the stored fact table, partitioned by purchase month."""
    return PartitionedTable.by_purchase_month(lake.gold, FACT_TABLE)


def customer_table(lake: Lake) -> PartitionedTable:
    """Return the stored customer dimension, hash-partitioned by `customer_key`."""
    return PartitionedTable.by_hash(lake.gold, "gld_dim_customers", "customer_key")


def orders_table(lake: Lake) -> PartitionedTable:
    """Return the order header table that updates are merged into."""
    return PartitionedTable.by_purchase_month(lake.silver, "current_orders")


def store_gold(lake: Lake, model: str, df: DataFrame) -> DataFrame:
    """Overwrite a gold table and read it back. Tables that receive incremental updates are partitioned."""
    partitioned_tables = {FACT_TABLE: fact_table, "gld_dim_customers": customer_table}
    if model not in partitioned_tables:
        return lake.gold.replace(model, df)
    table = partitioned_tables[model](lake)
    table.replace(df)
    return table.read(df.schema)


class Warehouse:
    """Exposes each model as a lazy DataFrame over the raw tables.

    Nothing is materialized. A query on a model reads only the raw tables and columns it needs, so the other
    tables may be missing. The category lookup table is read from `lookup_source`, which defaults to `raw`.
    """

    def __init__(
        self,
        raw: TableSource,
        lookup_source: TableSource | None = None,
        calendar: Calendar = Calendar(),
    ):
        self.spark = raw.spark
        self.raw = raw
        self.lookups = lookup_source or raw
        self.calendar = calendar
        self.published: dict[str, DataFrame] = {}

    @staticmethod
    def over(spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse from a folder containing the raw tables and the category lookup table."""
        return Warehouse(TableFolder(spark, data_dir))

    def table(self, name: str) -> DataFrame:
        """Return a model by its published name, falling back to the raw table of that name."""
        return (
            getattr(self, _MODEL_ATTRIBUTES[name])
            if name in _MODEL_ATTRIBUTES
            else self.raw.read(name)
        )

    def publish(self, model: str, df: DataFrame | None = None) -> DataFrame:
        """Register a model, or `df` if given, as a temp view named `model` and return the view.

        The resolved view is kept in `published`, since another warehouse may register a view with the same name.
        """
        df = self.table(model) if df is None else df
        with _PUBLISH_LOCK:
            df.createOrReplaceTempView(model)
            self.published[model] = self.spark.table(model)
        return self.published[model]

    def publish_all(self) -> None:
        """Register all models as temp views. On a built warehouse this reads no rows, so it suits session startup."""
        for model in _MODEL_ATTRIBUTES:
            self.publish(model)

    def store(self, model: str, lake: Lake) -> DataFrame:
        """Write a gold model to the lake and read it back."""
        return store_gold(lake, model, self.table(model))

    def fact_between(self, first_day: date, last_day: date) -> DataFrame:
        """Return fact rows in an inclusive purchase date range, using a filter that can be pushed down to the scans."""
        purchased_at = F.col("order_purchase_timestamp")
        end = last_day + timedelta(days=1)
        return self.fact.where(
            (purchased_at >= F.lit(first_day).cast(TIME))
            & (purchased_at < F.lit(end).cast(TIME))
        )

    @cached_property
    def hot_orders(self) -> HotKeys:
        """Order IDs with enough items to require salted joins. Detecting them scans a large table's order IDs."""
        return find_hot_keys(
            read_or_defer_error(self.raw, "raw_order_items"), "order_id"
        )

    @cached_property
    def orders(self) -> DataFrame:
        return bronze.orders(read_or_defer_error(self.raw, "raw_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return bronze.order_items(read_or_defer_error(self.raw, "raw_order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return bronze.order_payments(
            read_or_defer_error(self.raw, "raw_order_payments")
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return bronze.order_reviews(read_or_defer_error(self.raw, "raw_order_reviews"))

    @cached_property
    def customers(self) -> DataFrame:
        return bronze.customers(read_or_defer_error(self.raw, "raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        return bronze.products(read_or_defer_error(self.raw, "raw_products"))

    @cached_property
    def sellers(self) -> DataFrame:
        return bronze.sellers(read_or_defer_error(self.raw, "raw_sellers"))

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return silver.orders_enriched(
            self.orders, self.items, self.payments, self.reviews
        )

    @cached_property
    def translated_products(self) -> DataFrame:
        return silver.products_translated(
            self.products, read_or_defer_error(self.lookups, LOOKUP_TABLE)
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_orders(self.items, self.enriched_orders, self.hot_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.enriched_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.translated_products, self.items)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return gold.dim_sellers(self.sellers, self.items, self.reviews, self.hot_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.calendar.days(self.spark))


class StoredWarehouse(Warehouse):
    """A warehouse that reads materialized gold tables from the lake. Bronze and silver remain views of the raw tables.

    Once updates have been applied, orders are read from the merged table to keep all layers consistent. File
    listings are cached per table, so create a new instance after a build or an update.
    """

    def __init__(
        self,
        lake: Lake,
        raw: TableSource | None = None,
        calendar: Calendar = Calendar(),
    ):
        super().__init__(raw or lake.raw, lake.bronze, calendar)
        self.lake = lake

    def fact_between(self, first_day: date, last_day: date) -> DataFrame:
        first_key, last_key = (
            day.year * 10_000 + day.month * 100 + day.day
            for day in (first_day, last_day)
        )
        pruned_fact = fact_table(self.lake).read(
            between=(first_key // 100, last_key // 100)
        )
        return pruned_fact.where(F.col("date_key").between(first_key, last_key))

    @cached_property
    def orders(self) -> DataFrame:
        merged = orders_table(self.lake)
        return bronze.orders(
            merged.read()
            if merged.is_complete()
            else read_or_defer_error(self.raw, ORDERS.table_name)
        )

    @cached_property
    def fact(self) -> DataFrame:
        return fact_table(self.lake).read()

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customer_table(self.lake).read()

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.lake.gold.read("gld_dim_products")

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self.lake.gold.read("gld_dim_sellers")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.lake.gold.read("gld_dim_date")
