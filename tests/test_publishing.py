"""Tests for publishing the warehouse to the catalog, to a SQL database and as a validated star schema."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marketmill.plans import catalog, checked_star, queries
from marketmill.warehouse.models import FACT_TABLE, Warehouse
from tests import marketplaces
from tests.comparison import assert_same_rows


def test_each_gold_row_is_published_or_quarantined_by_first_failed_check(
    spark, tmp_path, lake
):
    tables = marketplaces.with_rows(
        marketplaces.CLEAN_TABLES,
        raw_orders=[
            ("early", "c1", "delivered", "2018-01-05", None, None, "2018-01-01"),
            ("adored", "c1", "shipped", "2018-01-05"),
            ("ancient", "c1", "shipped", "2001-01-05"),
        ],
        raw_order_items=[
            *[("o1", 1, "p2", "s1", None, 100.00, 10.00)] * 2,
            ("o2", 1, "p1", None, None, 1.00, 0.00),
            ("o4", 1, "p1", "s3", None, -2.00, 0.00),
            ("o4", 2, "p1", "s1", None, 4.00, -1.00),
            *[
                (order, 1, "p1", "s1", None, 8.00, 0.00)
                for order in ("early", "adored", "ancient")
            ],
        ],
        raw_order_reviews=[("r5", "adored", 7)],
        raw_sellers=[("s1", 1, "vila nova", "aa"), ("s3", 9, "elsewhere", "cc")],
    )
    warehouse = Warehouse.over(spark, marketplaces.write(tmp_path / "tables", tables))
    assert_same_rows(
        checked_star.publish_checked_star(warehouse, lake).collect(),
        [
            (FACT_TABLE, "published", 3, Decimal("180.01")),
            (FACT_TABLE, "copy", 2, Decimal("200.00")),
            (FACT_TABLE, "not_null", 1, Decimal("1.00")),
            (FACT_TABLE, "unique", 1, Decimal("900.00")),
            (FACT_TABLE, "relationships", 2, Decimal("6.00")),
            (FACT_TABLE, "check_non_negative_amounts", 1, Decimal("4.00")),
            (FACT_TABLE, "check_review_range", 1, Decimal("8.00")),
            (FACT_TABLE, "check_delivery_days", 1, Decimal("8.00")),
            ("gld_dim_customers", "published", 4, None),
            ("gld_dim_products", "published", 4, None),
            ("gld_dim_sellers", "published", 2, None),
            ("gld_dim_sellers", "copy", 1, None),
            ("gld_dim_sellers", "unique", 2, None),
            ("gld_dim_date", "published", 1096, None),
        ],
    )
    combined_df = lake.checked.read(FACT_TABLE).union(
        lake.quarantine.read(FACT_TABLE).drop("outcome")
    )
    assert_same_rows(combined_df.collect(), warehouse.fact.collect())


@pytest.mark.parametrize(
    ("words", "joined_rows"), [(2**21, range(160, 170)), (1, range(800, 1_121))]
)
def test_joins_only_flagged_keys_and_hash_collisions_do_not_change_outcomes(
    spark, tmp_path, lake, monkeypatch, words, joined_rows
):
    def make_items(item_ids, product="p1", price=1.0):
        return [
            ("o1", item_id, product, "s1", None, price, 0.0) for item_id in item_ids
        ]

    invalid_items = [
        *make_items(range(40)),
        *make_items(range(40, 80), price=2.0),
        *make_items(range(2_000, 2_040), product="unlisted"),
    ]
    tables = {
        **marketplaces.CLEAN_TABLES,
        "raw_order_items": [*make_items(range(1_040)), *invalid_items],
    }
    join_input_sizes = []
    original_join = checked_star.splittable_join
    monkeypatch.setattr(
        checked_star,
        "splittable_join",
        lambda *args: join_input_sizes.append(args[0].count()) or original_join(*args),
    )
    monkeypatch.setattr(checked_star, "_MARK_WORDS", words, raising=False)
    counts_df = checked_star.publish_checked_star(
        Warehouse.over(spark, marketplaces.write(tmp_path / "in", tables)), lake
    )
    outcomes = {
        row.outcome: row.row_count
        for row in counts_df.collect()
        if row.table_name == FACT_TABLE
    }
    assert outcomes == {
        "published": 1_000,
        "copy": 40,
        "unique": 80,
        "relationships": 40,
    }
    assert max(join_input_sizes) in joined_rows


def test_failed_validation_publishes_no_tables(tidy, lake, monkeypatch):
    def duplicate_and_mark_published(df, *_):
        return df.union(df).selectExpr("*", "1 AS copies", "'published' AS outcome")

    monkeypatch.setattr(checked_star, "_judged", duplicate_and_mark_published)
    with pytest.raises(RuntimeError, match="unique"):
        checked_star.publish_checked_star(tidy, lake)
    assert lake.checked.tables() == lake.quarantine.tables() == []
