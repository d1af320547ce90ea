"""Tests for warehouse models and reports against hand-calculated results."""

import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrame

from marketmill.plans import catalog
from marketmill.reports import business
from marketmill.warehouse import silver
from marketmill.warehouse.calendar import Calendar
from marketmill.warehouse.models import LOOKUP_TABLE, Warehouse
from tests.comparison import assert_matches_spec, assert_same_rows


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as space-separated strings, preserving row order."""
    return [
        " ".join(map(str, row)) for row in df.select(*columns or df.columns).collect()
    ]


def test_delivery_metrics(tidy):
    columns = (
        "order_id",
        "delivery_days",
        "delivery_vs_estimate_days",
        "is_delivered_on_time",
    )
    expected = [
        "o1 1 6 True",
        "o2 10 0 False",
        "o3 None None False",
        "o4 None None False",
    ]
    assert sorted(format_rows(tidy.enriched_orders, *columns)) == expected


def test_order_totals(tidy):
    columns = (
        "total_order_value",
        "primary_seller_id",
        "primary_product_id",
        "primary_payment_type",
    )
    assert sorted(
        format_rows(
            tidy.enriched_orders,
            "order_id",
            *columns,
            "payment_type_count",
            "avg_review_score",
        )
    ) == [
        "o1 165.01 s1 p1 credit_card 2 4.33",
        "o2 920.00 s1 p1 voucher 2 1.00",
        "o3 30.00 s2 p3 None None None",
        "o4 0.00 None None None None None",
    ]


def test_fact_table_excludes_orphan_items_and_orders_without_items(tidy):
    assert sorted(
        format_rows(
            tidy.fact, "order_id", "order_item_id", "date_key", "total_item_value"
        )
    ) == [
        "o1 1 20180101 110.00",
        "o1 2 20180101 55.01",
        "o2 1 20180115 920.00",
        "o3 1 20180305 30.00",
    ]


def test_customer_dimension_includes_canceled_orders_and_averages_rounded_scores(tidy):
    columns = (
        "customer_key",
        "customer_segment",
        "lifetime_value",
        "avg_order_value",
        "avg_review_score",
    )
    assert sorted(format_rows(tidy.dim_customers, *columns)) == [
        "c1 Repeat 1085.01 542.51 2.67",
        "c2 One-Time 30.00 30.00 None",
        "c3 One-Time 0.00 0.00 None",
        "c4 No Orders 0.00 0.00 None",
    ]


def test_product_and_seller_dimensions_include_orphan_items(tidy):
    columns = (
        "product_key",
        "product_category",
        "times_ordered",
        "total_revenue",
        "avg_price",
    )
    assert sorted(format_rows(tidy.dim_products, *columns)) == [
        "p1 alpha 3 955.01 318.34",
        "p2 cat_b 1 100.00 100.00",
        "p3 unknown 1 30.00 30.00",
        "p4 alpha 0 0.00 0.00",
    ]
    columns = (
        "seller_key",
        "seller_city",
        "total_orders",
        "total_revenue",
        "seller_tier",
        "avg_review_score",
    )
    assert sorted(format_rows(tidy.dim_sellers, *columns)) == [
        "s1 Vila Nova 2 1000.00 Silver 2.67",
        "s2 Porto 3 85.01 Bronze 4.33",
        "s3 Porto 0 0.00 Inactive None",
    ]


def test_reports_return_rows_in_expected_order(tidy):
    assert format_rows(business.category_revenue(tidy.fact, tidy.dim_products)) == [
        "alpha 2 950.01 475.01 2.67",
        "cat_b 1 100.00 100.00 4.33",
        "unknown 1 30.00 30.00 None",
    ]
    assert format_rows(business.monthly_sales(tidy.fact, tidy.dim_date)) == [
        "2018 1 January   2 1050.01 350.00",
        "2018 3 March     1 30.00 30.00",
    ]
    assert format_rows(business.monthly_on_time_rate(tidy.fact, tidy.dim_date)) == [
        "2018-01 2 1 50.00"
    ]
    assert format_rows(business.delivery_review_buckets(tidy.fact)) == [
        "01. 0-5 days 1 4.33 1.0",
        "02. 6-10 days 1 1.00 10.0",
    ]
    assert format_rows(business.top_sellers(tidy.dim_sellers), "seller_key") == [
        "s1",
        "s2",
    ]
    assert format_rows(business.segment_order_value(tidy.dim_customers, top=1)) == [
        "Repeat AA 1 542.51 1085.01 2.67"
    ]


def test_date_dimension(tidy, tidy_dir):
    assert_matches_spec(tidy.dim_date, "gld_dim_date", tidy_dir)
    boundary_dates = tidy.dim_date.where("date_key IN (20160101, 20170101, 20181231)")
    assert format_rows(boundary_dates, "week", "day_of_week", "year_quarter") == [
        "53 5 2016-1",
        "52 7 2017-1",
        "1 1 2018-4",
    ]


def test_date_dimension_labels_date_skipped_by_session_time_zone(tidy, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    warehouse = Warehouse(
        tidy.raw, calendar=Calendar(date(1994, 12, 31), date(1994, 12, 31))
    )
    assert format_rows(
        warehouse.dim_date, "month_name", "day_name", "year_quarter"
    ) == ["December  Saturday  1994-4"]


def test_calendar_range_limits_reported_months(tidy):
    warehouse = Warehouse(
        tidy.raw, calendar=Calendar(date(2018, 3, 1), date(2018, 5, 31))
    )
    assert format_rows(
        business.monthly_sales(warehouse.fact, warehouse.dim_date), "month"
    ) == ["3"]
    with pytest.raises(ValueError):
        Calendar(date(2018, 1, 2), date(2018, 1, 1))


def test_missing_table_fails_only_dependent_queries(spark, tidy_dir, tmp_path):
    for table in ("raw_orders", "raw_order_items"):
        shutil.copy(f"{tidy_dir}/{table}.parquet", tmp_path)
    warehouse = Warehouse.over(spark, str(tmp_path))
    assert format_rows(
        business.monthly_sales(warehouse.fact, warehouse.dim_date), "total_revenue"
    ) == ["1050.01", "30.00"]
    for dependent_df in (
        business.delivery_review_buckets(warehouse.fact),
        warehouse.reviews.groupBy().count(),
    ):
        with pytest.raises(Exception, match="needs .*raw_order_reviews.parquet"):
            dependent_df.collect()


def test_duplicate_lookup_keys_do_not_duplicate_products(tidy):
    lookup = tidy.raw.read(LOOKUP_TABLE)
    result = silver.products_translated(tidy.products, lookup.union(lookup))
    assert_same_rows(result.collect(), tidy.translated_products.collect())
