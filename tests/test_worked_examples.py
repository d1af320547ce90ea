"""Report tests on small synthetic datasets with hand-calculated results: ties, nulls, empty inputs and boundaries."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from marketmill.cli import QUERIES
from marketmill.dashboard import measures
from marketmill.dashboard.star import Star
from marketmill.reports import delivery
from tests import marketplaces
from tests.marketplaces import CLEAN_TABLES


def format_sorted_rows(df: DataFrame) -> list[str]:
    """Format rows as sorted strings, with `-` for null and floats rounded to four significant digits."""

    def format_value(value: object) -> str:
        return (
            "-"
            if value is None
            else f"{value:.4g}" if isinstance(value, float) else str(value)
        )

    return sorted(" ".join(map(format_value, row)) for row in df.collect())


def order(
    order_id,
    purchased,
    delivered=None,
    estimated=None,
    customer="c1",
    status="delivered",
    approved=None,
    sent=None,
):
    return order_id, customer, status, purchased, approved, sent, delivered, estimated


def item(order_id, price, seller="s1", product="p1", freight=0, deadline=None):
    return order_id, 1, product, seller, deadline, price, freight


def make_sales_tables(*days_and_prices) -> marketplaces.Tables:
    """Build order and item tables with one single-item order per (day, price) pair."""
    return {
        "raw_orders": [
            order(f"o{i}", day) for i, (day, _) in enumerate(days_and_prices)
        ],
        "raw_order_items": [
            item(f"o{i}", price) for i, (_, price) in enumerate(days_and_prices)
        ],
    }


@pytest.fixture
def run(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    return lambda name, **tables: QUERIES[name](
        spark, marketplaces.write(tmp_path_factory.mktemp(name), tables)
    )


def test_seasonality(run):
    sales = [
        ("2016-01-01", 30),
        ("2018-01-31", 10),
        ("2018-12-31 23:59", 40),
        ("2017-05-01", 20),
        ("2017-06-01", None),
    ]
    result = run(
        "seasonality", **make_sales_tables(*sales, ("2019-01-01", 99), (None, 99))
    )
    assert format_sorted_rows(result) == [
        "1 2 40.00 0.4 1",
        "12 1 40.00 0.4 1",
        "5 1 20.00 0.2 3",
        "6 1 0.00 0 4",
    ]


def test_sales_peak_days(run):
    tables = make_sales_tables(
        ("2016-01-01", 28),
        ("2016-01-29", 2),
        ("2017-01-01", 28),
        ("2017-01-02", 1.99),
        ("2018-06-01", 5),
    )
    result = run("sales_peak_days", **tables)
    assert result.count() == 1096
    assert format_sorted_rows(result.where("total_orders > 0")) == [
        "2016-01-01 1 28.00 - False",
        "2016-01-29 1 2.00 1 True",
        "2017-01-01 1 28.00 0 False",
        "2017-01-02 1 1.99 1 False",
        "2018-06-01 1 5.00 0 False",
    ]


def test_repeat_order_value_uplift(run):
    # The one-time customers spent 30 and 0; the repeat customer's two orders were 165.01 and 920.
    assert format_sorted_rows(run("repeat_order_value_uplift", **CLEAN_TABLES)) == [
        "2 1 15 542.5 36.17"
    ]
    duplicate_customer_tables = {
        **make_sales_tables(("2018-01-01", 7)),
        "raw_customers": [("c1", "u1"), ("c1", "u2")],
    }
    assert format_sorted_rows(
        run("repeat_order_value_uplift", **duplicate_customer_tables)
    ) == ["1 0 7 - -"]


def test_late_review_impact(run):
    deliveries = {
        "late": "2018-01-20",
        "nearly": "2018-01-19 23:59",
        "just": "2018-01-10",
        "early": "2018-01-05",
    }
    deliveries["never"] = None
    tables = {
        "raw_orders": [
            order(order_id, "2018-01-01", delivered, "2018-01-10")
            for order_id, delivered in deliveries.items()
        ],
        "raw_order_items": [
            item(order_id, 1) for order_id in (*deliveries, "early", "early")
        ],
    }
    reviews = [
        ("r", order_id, score) for order_id, score in zip(deliveries, (1, 2, 3, 5, 1))
    ]
    assert format_sorted_rows(
        run("late_review_impact", **tables, raw_order_reviews=reviews)
    ) == ["1 2 1 4 0.25"]
    assert format_sorted_rows(
        run("late_review_impact", **tables, raw_order_reviews=reviews[1:])
    ) == ["0 2 - 4 -"]


def test_delivery_review_correlation(run):
    # For days 1, 2, 3 and scores 5, 3, 4, the products of deviations sum to -1 and each sum of squared deviations is 2.
    result = run(
        "delivery_review_correlation",
        raw_orders=[
            order(order_id, "2018-01-01", f"2018-01-0{2 + i}")
            for i, order_id in enumerate("abcd")
        ],
        raw_order_items=[item(order_id, 1) for order_id in "aaabcd"],
        raw_order_reviews=[("r", "a", 5), ("r", "b", 3), ("r", "c", 4)],
    )
    assert format_sorted_rows(result) == ["3 2 4 -0.5"]


@pytest.mark.parametrize("days, score", [("id % 37", "5"), ("7", "id % 5 + 1")])
def test_correlation_is_null_for_constant_column_regardless_of_partition_count(
    spark, configure, days, score
):
    fact = spark.range(40_000).selectExpr(
        "id AS order_id", f"{days} AS delivery_days", f"{score} AS review_score"
    )
    for num_partitions in range(2, 21):
        configure(
            {
                "spark.sql.shuffle.partitions": str(num_partitions),
                "spark.sql.adaptive.enabled": "false",
            }
        )
        assert delivery.review_correlation(fact).first().correlation is None


def test_seller_concentration(run):
    result = run(
        "seller_concentration",
        raw_sellers=[(f"s{i}",) for i in (*range(12), 0)],
        raw_order_items=[
            item("o", price, f"s{i}") for i, price in enumerate([30, 25, *[5] * 9])
        ]
        + [item("o", 9, "x")],
    )
    other_deciles = [
        f"{decile} 1 5.00 0.05 {0.5 + decile / 20:.4g}" for decile in range(2, 11)
    ]
    assert format_sorted_rows(result) == sorted(["1 2 55.00 0.55 0.55", *other_deciles])
    assert format_sorted_rows(
        run(
            "seller_concentration",
            raw_sellers=[("s1",)],
            raw_order_items=[item("o", 0)],
        )
    ) == ["1 1 0.00 - -"]


def test_seller_tier_history(run):
    sales = [
        ("2015-12-31", None),
        ("2016-02-10", 999.99),
        ("2016-03-01", 0.01),
        ("2016-05-01", 5),
        ("2016-06-30", -6),
    ]
    assert format_sorted_rows(
        run("seller_tier_history", **make_sales_tables(*sales, (None, 50_000)))
    ) == [
        "s1 2015-12-01 2016-02-01 Inactive 0.00",
        "s1 2016-02-01 2016-03-01 Bronze 999.99",
        "s1 2016-03-01 2016-06-01 Silver 1000.00",
        "s1 2016-06-01 - Bronze 999.00",
    ]


def test_seller_dispatch_delays(run):
    orders = [
        order("exact", None, "2018-01-11", "2018-01-10", sent="2018-01-03"),
        order("late", None, "2018-01-11", "2018-01-10", sent="2018-01-03 00:00:01"),
        order("underway", None, None, "2018-01-10", sent="2018-01-04"),
        order("unsent", None),
    ]
    items = [
        item(order_id, 1, deadline="2018-01-03")
        for order_id in ("exact", "late", "late", "underway", "unsent")
    ]
    items += [item("late", 1, "s2"), item("late", 1, None, deadline="2018-01-03")]
    assert format_sorted_rows(
        run("seller_dispatch_delays", raw_orders=orders, raw_order_items=items)
    ) == ["s1 4 3 0.75 2"]


def test_cohort_retention(run):
    purchases = [
        ("a", "2017-12-31"),
        ("b", "2018-01-01"),
        ("b", "2018-01-31"),
        ("c", "2017-12-01"),
        ("c", None),
    ]
    purchases += [("d", "2018-01-15"), ("d", "2019-01-01"), ("nobody", "2016-01-01")]
    result = run(
        "cohort_retention",
        raw_customers=[
            ("a", "u1"),
            ("b", "u1"),
            ("b", "u9"),
            ("c", "u2"),
            ("d", "u3"),
            ("nobody", None),
        ],
        raw_orders=[
            order(f"o{i}", day, customer=customer_id)
            for i, (customer_id, day) in enumerate(purchases)
        ],
    )
    assert format_sorted_rows(result) == [
        "2017-12 0 2 2 1",
        "2017-12 1 1 2 0.5",
        "2018-01 0 1 1 1",
        "2018-01 12 1 1 1",
    ]


def test_geography_summary(run):
    orphan_rows = {
        "raw_orders": [order("o5", "2018-01-01", customer="unlisted")],
        "raw_order_items": [item("o5", None)],
    }
    tables = marketplaces.with_rows(
        CLEAN_TABLES, **orphan_rows, raw_customers=[("c1", "u1", 1, "moved", "zz")]
    )
    result = run("geography_summary", **tables)
    assert format_sorted_rows(result) == [
        "- 1 0 - 0 -",
        "AA 2 525 4 0.5 3.22",
        "BB 1 30 - 0 -",
    ]


def test_measures_by_slicer(run):
    orphan_rows = {
        "raw_orders": [order("o5", None, customer=None)],
        "raw_order_items": [item("o5", None, "unlisted")],
    }
    result = run(
        "measures_by_slicer", **marketplaces.with_rows(CLEAN_TABLES, **orphan_rows)
    )
    columns = (
        "total_revenue",
        "total_orders",
        "total_items_sold",
        "total_customers",
        "on_time_delivery_rate",
    )
    assert format_sorted_rows(
        result.where("slicer IN ('all', 'year_month', 'seller_tier')").select(
            "slicer_value", *columns
        )
    ) == [
        "- - 1 1 0 0",
        "- - 1 1 0 0",
        "2018-01 1050.01 2 3 1 0.5",
        "2018-03 30.00 1 1 1 0",
        "Bronze 80.01 2 2 2 0.5",
        "Silver 1000.00 2 2 1 0.5",
        "all 1080.01 4 5 2 0.25",
    ]


def test_month_over_month_measure(run):
    result = run(
        "month_over_month_measure",
        **make_sales_tables(("2017-12-31", 800), ("2018-03-31", 400)),
        raw_sellers=[("s1",)],
    )
    assert format_sorted_rows(result.drop("customer_state")) == [
        "month 2018-01 0 - 800.00 -1",
        "month 2018-03 1 400.00 - 0",
        "month 2018-04 0 - 400.00 -1",
        "quarter 2018-1 1 400.00 800.00 -0.5",
        "quarter 2018-2 0 - 400.00 -1",
        "year 2018 1 400.00 1200.00 -0.6667",
    ]


def test_prior_period_measures_apply_only_non_date_slicers(tidy):
    star = Star(tidy).sliced(month=[2, 3], seller_tier=["Bronze"])
    result = star.measure(
        [
            measures.total_items_sold,
            measures.total_revenue,
            *measures.PRIOR_PERIOD_MEASURES,
        ]
    )
    assert format_sorted_rows(result) == ["1 30.00 50.01 -0.4001"]


def test_payment_reconciliation(run):
    payments = {"exact": 11, "short": 10.99, "over": 11.01, "empty": 3, "unknown": 5}
    result = run(
        "payment_reconciliation",
        raw_orders=[
            order(order_id, None)
            for order_id in (
                "exact",
                "short",
                "short",
                "over",
                "empty",
                "unpaid",
                "nothing",
            )
        ],
        raw_order_items=[
            item(order_id, 10, freight=1)
            for order_id in ("exact", "short", "over", "unpaid")
        ],
        raw_order_payments=[
            (order_id, 1, "voucher", 1, amount) for order_id, amount in payments.items()
        ],
    )
    assert format_sorted_rows(result) == [
        "empty 0.00 3.00 3.00 no_items",
        "over 11.00 11.01 0.01 overpaid",
        "short 11.00 10.99 -0.01 underpaid",
        "unpaid 11.00 0.00 -11.00 unpaid",
    ]


def test_freight_by_weight(run):
    sizes = {"kilo": (1000,), "over": (1001,), "bulky": (10, 30, 30, 40), "zero": (0,)}
    result = run(
        "freight_by_weight",
        raw_products=[
            (product_id, None, None, None, None, *size)
            for product_id, size in sizes.items()
        ],
        raw_order_items=[
            item("o", 10, product=product_id, freight=i + 1)
            for i, product_id in enumerate([*sizes, "unlisted"])
        ]
        + [item("o", None, product="kilo", freight=9)],
    )
    assert format_sorted_rows(result) == [
        "- 2 4.5 0.45",
        "1 1 1 0.1",
        "2 1 2 0.2",
        "8 1 3 0.3",
    ]


def test_order_fulfilment_stages(run):
    def make_order(order_id, delivered, status="delivered"):
        return order(
            order_id,
            "2018-01-01",
            delivered,
            "2018-01-10",
            "c1",
            status,
            "2018-01-01 12:00",
            "2018-01-03",
        )

    orders = [
        make_order("a", "2018-01-05"),
        make_order("b", "2018-01-10"),
        make_order("c", "2018-02-03"),
        make_order("d", None),
    ]
    result = run(
        "order_fulfilment_stages",
        raw_orders=[*orders, make_order("e", "2018-01-04", "canceled")],
    )
    assert format_sorted_rows(result) == [
        "2018-01 False 2 0.5 1.5 4.5",
        "2018-01 True 1 0.5 1.5 31",
    ]


def test_check_order_timeline(run):
    day, previous_day = "2018-01-02", "2018-01-01"
    orders = [
        order("instant", day, day, approved=day, sent=day),
        *[order("backward", day, previous_day, approved=previous_day, sent=day)] * 2,
        order("lost", day),
        order("found", day, day, status="shipped"),
        order("unknown", day, day, status=None),
    ]
    assert format_sorted_rows(run("check_order_timeline", raw_orders=orders)) == [
        "backward negative_approval_time",
        "backward negative_transit_time",
        "found arrived_but_not_delivered",
        "lost delivered_without_time",
    ]


def test_category_translation_gaps(run):
    extra_rows = {
        "raw_products": [("p2", "cat_b"), ("p5", "CAT_A")],
        "category_translation": [("cat_z", "omega")],
    }
    result = run(
        "category_translation_gaps",
        **marketplaces.with_rows(CLEAN_TABLES, **extra_rows),
    )
    assert format_sorted_rows(result) == [
        "CAT_A untranslated 1 0.00",
        "cat_b untranslated 1 100.00",
        "cat_z unused 0 0.00",
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "executive_kpis_by_period",
            "grain year quarter total_revenue total_orders",
            [
                "all - - 1080.01 3",
                "quarter - 1 1080.01 3",
                "year 2018 - 1080.01 3",
                "year_quarter 2018 1 1080.01 3",
            ],
        ),
        (
            "delivery_kpis_by_month",
            "year_month on_time_orders late_orders average_delivery_days late_delivery_avg_review",
            ["2018-01 1 1 4 1", "2018-03 0 1 - -", "all 1 2 4 1"],
        ),
        (
            "category_performance",
            "revenue_position product_category total_revenue total_orders average_review_score",
            ["1 alpha 950.01 2 2.665", "2 cat_b 100.00 1 4.33", "3 unknown 30.00 1 -"],
        ),
        (
            "customer_distribution",
            "customer_state customer_segment customers",
            [
                "- No Orders 1",
                "- One-Time 2",
                "- Repeat 1",
                "AA - 2",
                "AA No Orders 1",
                "AA Repeat 1",
            ]
            + ["BB - 2", "BB One-Time 2"],
        ),
        (
            "sellers_by_tier_and_state",
            "seller_tier seller_state sellers",
            [
                "Bronze - 1",
                "Bronze BB 1",
                "Inactive - 1",
                "Inactive BB 1",
                "Silver - 1",
                "Silver AA 1",
            ],
        ),
        (
            "top_products_per_category",
            "product_category product_key times_ordered total_revenue category_share",
            ["alpha p1 3 955.01 1", "cat_b p2 1 100.00 1", "unknown p3 1 30.00 1"],
        ),
    ],
)
def test_dashboard_pages_on_clean_dataset(spark, tidy_dir, name, columns, expected):
    assert (
        format_sorted_rows(QUERIES[name](spark, tidy_dir).select(*columns.split()))
        == expected
    )
