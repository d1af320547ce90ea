from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketmill.plans.refresh import run_quality_suite
from marketmill.quality import queries
from marketmill.quality.suite import SUITE
from marketmill.warehouse.models import Warehouse
from tests import marketplaces


def test_suite_has_51_distinct_checks():
    assert (
        len({(check.table, check.column, check.name) for check in SUITE})
        == len(SUITE)
        == 51
    )
    check_counts = Counter(check.name for check in SUITE)
    assert [
        check_counts[name]
        for name in ("unique", "not_null", "accepted_values", "relationships")
    ] == [15, 27, 2, 4]


def test_clean_data_passes_all_checks(tidy, lake):
    result = run_quality_suite(tidy, lake.reports)
    assert result.failed == []
    assert result.report.where("passed AND failures = 0").count() == 51


def test_invalid_rows_fail_only_expected_checks(spark, tmp_path, lake):
    invalid_tables = marketplaces.with_rows(
        marketplaces.CLEAN_TABLES,
        raw_orders=[
            (None,),
            ("o5", "c1", "lost"),
            ("o6", "c1", "lost"),
            (
                "o7",
                "c1",
                "delivered",
                "2019-01-02 12:00",
                None,
                None,
                "2019-01-01 11:00",
            ),
        ],
        raw_order_items=[
            ("o7", 1, "unlisted", "s1", None, -1, 0),
            ("o7", 2, "unlisted", None, None, 1, 0),
        ],
        raw_order_reviews=[("r5", "o3", 6)],
        raw_sellers=[("s3",), ("s3",)],
    )
    result = run_quality_suite(
        Warehouse.over(spark, marketplaces.write(tmp_path, invalid_tables)),
        lake.reports,
    )
    assert {row[:3]: row.failures for row in result.failed} == {
        ("raw_orders", "order_id", "not_null"): 1,
        ("raw_sellers", "seller_id", "unique"): 1,
        ("brz_sellers", "seller_id", "unique"): 1,
        ("gld_dim_sellers", "seller_key", "unique"): 1,
        ("brz_orders", "order_status", "accepted_values"): 1,
        ("gld_fact_orders", "seller_key", "not_null"): 1,
        ("gld_fact_orders", "product_key", "relationships"): 2,
        ("gld_fact_orders", "date_key", "relationships"): 2,
        ("gld_fact_orders", "price", "check_non_negative_amounts"): 1,
        ("gld_fact_orders", "review_score", "check_review_range"): 1,
        ("gld_fact_orders", "delivery_days", "check_delivery_days"): 2,
    }


def test_revenue_reconciliation_matches_gold_table_totals(spark, awkward_dir):
    warehouse = Warehouse.over(spark, awkward_dir)
    rows = queries.revenue_reconciliation(spark, awkward_dir).collect()
    for match_count_col, gold_df, amount_col in [
        ("order_matches", warehouse.fact, "price"),
        ("product_matches", warehouse.dim_products, "total_revenue"),
        ("seller_matches", warehouse.dim_sellers, "total_revenue"),
    ]:
        assert (
            sum(row.revenue * row[match_count_col] for row in rows)
            == gold_df.groupBy().sum(amount_col).first()[0]
        )
