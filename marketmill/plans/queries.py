"""Batch job entry points. Each reads the tables in `data_dir`, writes to a new lake and returns its result."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from marketmill.dashboard.star import Star
from marketmill.operators.cleaning import first_reading_per_zip
from marketmill.plans import catalog, checked_star, refresh
from marketmill.session import checkpoint
from marketmill.sources.exports import open_record_table
from marketmill.sources.schemas import GEOLOCATION
from marketmill.sources.tables import Lake, TableFolder
from marketmill.warehouse.models import (
    LOOKUP_TABLE,
    StoredWarehouse,
    Warehouse,
    customer_table,
    fact_table,
)


def geolocation_first_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw geolocation table with the first record for each zip prefix."""
    geolocation_points = TableFolder(spark, data_dir).read("geolocation_points")
    return Lake.for_one_run(spark).raw.replace(
        GEOLOCATION.table_name, first_reading_per_zip(geolocation_points)
    )


def publish_checked_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema that passes all gold checks, quarantine invalid rows, and return row counts by outcome."""
    return checked_star.publish_checked_star(
        Warehouse.over(spark, data_dir), Lake.for_one_run(spark)
    )


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 51 data quality checks and return the failure count for each."""
    return refresh.run_quality_suite(
        Warehouse.over(spark, data_dir), Lake.for_one_run(spark).reports
    ).report
