"""Tests for the physical plan properties that let queries scale to large, skewed inputs."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard import measures, pages
from marketmill.dashboard.star import Star
from marketmill.operators import skew
from marketmill.operators.grouping import top_per_key
from marketmill.operators.joins import salted_join, splittable_join
from marketmill.reports import queries
from marketmill.streaming.items import _aggregate_daily_sales
from marketmill.warehouse import gold, silver
from marketmill.warehouse.models import FACT_TABLE, StoredWarehouse
from tests.comparison import assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_skew_join(df: DataFrame) -> bool:
    digest = df.select(F.max(F.xxhash64(*df.columns)))
    digest.collect()
    return "skew=true" in get_executed_plan(digest)


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with one order ID in a third of its rows, and lower AQE size thresholds to kilobytes."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    order_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    return spark.range(60_000, numPartitions=8).select(
        order_id.alias("order_id"), F.md5(F.hex("id")).alias("noise")
    )


def test_splittable_join_splits_hot_key_unlike_plain_join(skewed):
    counts = skewed.groupBy("order_id").count()
    assert uses_skew_join(splittable_join(skewed, counts, "order_id"))
    assert not uses_skew_join(skewed.join(counts, "order_id", "left"))


def test_fact_orders_uses_skew_join_for_hot_key(tidy, skewed):
    def union_with_base(base_df: DataFrame, df: DataFrame) -> DataFrame:
        return base_df.unionByName(df, allowMissingColumns=True)

    items = union_with_base(tidy.items, skewed.withColumnRenamed("noise", "product_id"))
    orders = union_with_base(tidy.orders, skewed.select("order_id").distinct())
    enriched = silver.orders_enriched(orders, items, tidy.payments, tidy.reviews)
    assert uses_skew_join(gold.fact_orders(items, enriched))


def test_finds_hot_keys_by_row_count(skewed):
    assert skew.find_hot_keys(skewed, "order_id") == {"0": 22}
    assert skew.find_hot_keys(skewed, "noise") == {}
    assert skew.find_hot_keys(skewed.where("noise = 'none'"), "noise") == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(400, numPartitions=8).selectExpr(
        "nullif(id % 5, 4) AS key", "id % 3 AS value"
    )
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (9, "d"), (None, "e")], "key bigint, name string"
    )
    joined = salted_join(df, lookup, "key", how, {0: 5, 2: 3})
    assert_same_rows(joined.collect(), df.join(lookup, "key", how).collect())


def test_top_per_key_limits_rows_before_shuffle(skewed):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(top_per_key(skewed, "order_id", ["noise"], 10, "place")),
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (queries.monthly_sales, {"raw_orders", "raw_order_items"}),
        (queries.payment_mix_by_month, {"raw_orders", "raw_order_payments"}),
        (queries.top_sellers, {"raw_sellers", "raw_order_items", "raw_order_reviews"}),
        (
            queries.category_revenue,
            {"raw_orders", "raw_order_items", "raw_order_reviews", "raw_products"},
        ),
    ],
)
def test_report_scans_only_required_tables_once(spark, tidy_dir, query, tables):
    plan = get_executed_plan(query(spark, tidy_dir))
    assert sorted(re.findall(r"(raw_\w+)\.parquet", plan)) == sorted(tables)
    assert "review_comment_message" not in plan


def test_status_filter_is_pushed_down(spark, tidy_dir):
    assert "EqualTo(order_status,delivered)" in get_executed_plan(
        queries.monthly_on_time_rate(spark, tidy_dir)
    )


def test_date_slicer_is_pushed_down_to_stored_fact_table(tidy, lake):
    for model in (FACT_TABLE, "gld_dim_date"):
        tidy.store(model, lake)
    revenue = (
        Star(StoredWarehouse(lake))
        .sliced(year=[2018], quarter=[1])
        .measure([measures.total_revenue])
    )
    assert (
        "GreaterThanOrEqual(date_key,20180101), LessThanOrEqual(date_key,20180331)"
        in get_executed_plan(revenue)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*purchase_month#\d+ >= 201801[^]]*<= 201803",
        get_executed_plan(revenue),
    )


def test_date_slicer_is_pushed_down_to_raw_orders(tidy):
    revenue = (
        Star(tidy)
        .sliced(year_month=["2018-03"])
        .measure([measures.total_revenue], ["customer_segment"])
    )
    pushed = "OrEqual(order_purchase_timestamp,2018-03-01T00:00), LessThan(order_purchase_timestamp,2018-04-01T00:00)"
    assert (
        get_executed_plan(revenue).count(pushed) == 1
        and get_executed_plan(revenue).count("raw_orders.parquet") == 2
    )


def test_multi_grain_measures_do_not_expand_fact_rows(tidy):
    plan = get_executed_plan(pages.measures_by_slicer(Star(tidy)))
    operators_above_scans = [
        re.findall("Generate|Aggregate", part)[-1]
        for part in plan.split("Scan ExistingRDD")[:-1]
    ]
    assert "Expand" not in plan and operators_above_scans == ["Aggregate"] * 3


def test_small_sales_batch_pushes_down_order_ids_for_bloom_filter_skipping(tidy, lake):
    orders = lake.raw.replace("raw_orders", tidy.raw.read("raw_orders"))
    batch = tidy.items.where("order_id < 'o3'").withColumn("is_item", F.lit(True))
    assert re.search(
        r"PushedFilters: \[In\(order_id, \[o[12],o[12]\]",
        get_executed_plan(_aggregate_daily_sales(batch, orders)),
    )
    probe = f"parquet_bloom_probe('{lake.raw.location('raw_orders')}/*.parquet', 'order_id', 'o25')"
    assert duckdb.sql(
        f"SELECT bool_and(bloom_filter_excludes) FROM {probe}"
    ).fetchall() == [(True,)]
