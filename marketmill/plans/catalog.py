"""Publish a built warehouse to the session catalog so other sessions and BI tools can query it by qualified name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators.grouping import alias_columns
from marketmill.operators.joins import union_all
from marketmill.sources import files
from marketmill.sources.tables import TableFolder
from marketmill.warehouse.models import (
    LAYERS,
    LOOKUP_TABLE,
    RAW_TABLES,
    StoredWarehouse,
    orders_table,
)
from marketmill.warehouse.views import bronze_views, silver_views

RELATIONS = {
    "raw": RAW_TABLES,
    "bronze": (LOOKUP_TABLE, *LAYERS["bronze"]),
    "silver": tuple(LAYERS["silver"]),
    "gold": tuple(LAYERS["gold"]),
}


def publish_layers(warehouse: StoredWarehouse, prefix: str = "") -> None:
    """Create or replace all `RELATIONS`, using one namespace per layer, named `<prefix><layer>`.

    The raw, lookup and gold tables are external tables over the stored files. Bronze and silver are views, so they
    reflect the raw tables. A session that has read a table needs `REFRESH TABLE` to see another session's changes.
    """
    spark = warehouse.spark
    lake = warehouse.lake
    raw = warehouse.raw
    if not isinstance(raw, TableFolder):
        raise TypeError("Only raw tables in a folder can be published")
    namespaces = _quote_namespaces(prefix)
    for namespace in namespaces.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")

    for table in RAW_TABLES:
        _register_external_table(
            f"{namespaces['raw']}.{table}", raw.location(table), raw.read(table)
        )
    _register_external_table(
        f"{namespaces['bronze']}.{LOOKUP_TABLE}",
        lake.bronze.location(LOOKUP_TABLE),
        lake.bronze.read(LOOKUP_TABLE),
    )
    for model in LAYERS["gold"]:
        _register_external_table(
            f"{namespaces['gold']}.{model}",
            lake.gold.location(model),
            warehouse.table(model),
        )
    orders_name = f"{namespaces['raw']}.raw_orders"
    merged_orders = orders_table(lake)
    if merged_orders.is_complete():
        orders_name = f"{namespaces['silver']}.current_orders"
        _register_external_table(orders_name, merged_orders.path, merged_orders.read())

    for layer, views in ("bronze", bronze_views(namespaces["raw"], orders_name)), (
        "silver",
        silver_views(namespaces["bronze"]),
    ):
        for model, statement in views.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {namespaces[layer]}.{model} AS {statement}"
            )
    files.invalidate_file_listings(spark)


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the data type, row count and null count of every published column, as read from a new session."""
    new_session = spark.newSession()
    namespaces = _quote_namespaces(prefix)

    def profile_table(layer: str, table: str) -> DataFrame:
        qualified_name = f"{namespaces[layer]}.{table}"
        df = new_session.table(qualified_name)
        materialization = (
            "view"
            if new_session.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        column_exprs = ", ".join(
            f"struct('{column}' AS column_name, {position} AS column_position, '{data_type}' AS data_type, "
            f"'{materialization}' AS materialized, count(*) AS row_count, count_if({column} IS NULL) AS null_count)"
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        )
        stats_df = df.selectExpr(f"array({column_exprs}) AS columns")
        return stats_df.select(
            *alias_columns(layer=F.lit(layer), table_name=F.lit(table)),
            F.inline("columns"),
        )

    dictionary_df = union_all(
        profile_table(layer, table)
        for layer, tables in RELATIONS.items()
        for table in tables
    )
    return spark.createDataFrame(dictionary_df.toArrow())


def _quote_namespaces(prefix: str) -> dict[str, str]:
    return {
        layer: "`" + f"{prefix}{layer}".replace("`", "``") + "`" for layer in RELATIONS
    }


def _register_external_table(name: str, location: str, template_df: DataFrame) -> None:
    spark = template_df.sparkSession
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, and replacing it would delete its data"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
    # Recursive file lookup disables partition discovery, which keeps the partition column out of the table.
    spark.catalog.createTable(
        name,
        files.absolute(spark, location),
        "parquet",
        template_df.schema,
        recursiveFileLookup="true",
    )
