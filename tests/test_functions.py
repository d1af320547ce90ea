from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.functions import dates, geo, numbers, rules, text
from marketmill.sources.tables import literal_table


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper that tests a column function against `cases`, a map of input (value or tuple) to output."""

    def assert_cases(
        column_fn: Callable[..., Column], input_type: str, cases: dict
    ) -> None:
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = literal_table(
            spark, rows, ", ".join(f"c{i} {input_type}" for i in range(len(rows[0])))
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    cases = {
        "\t a  b\xa0\n": "a  b",
        "a\u3000": "a",
        "\u2003a": "a",
        " ": "",
        "": "",
        None: None,
        "~ ": "~",
    }
    check(text.strip, "string", {**cases, "voilà": "voilà", "\u200ba": "\u200ba"})


def test_is_blank(check):
    check(
        text.is_blank,
        "string",
        {None: True, "": True, " \t\xa0": True, ",": False, " é": False},
    )


def test_title_case_capitalizes_after_non_alphanumeric_characters(check):
    cases = {
        "santa barbara d'oeste": "Santa Barbara D'Oeste",
        "d'alu-MIR 2A": "D'Alu-Mir 2a",
        " ÉLIO  ágil_x": " Élio  Ágil_X",
        "": "",
        None: None,
    }
    check(text.title_case, "string", cases)


def test_surrogate_key_is_md5_of_concatenated_columns(check):
    check(
        text.surrogate_key, "string", {("o1", "1"): "d6deb0c4ae1b1259b4e11dd05bf8d397"}
    )


def test_to_money_rounds_decimal_representation_half_up(check):
    cases = {
        10.125: Decimal("10.13"),
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        1e8: None,
        float("inf"): None,
    }
    check(numbers.to_money, "double", cases)


def test_to_nearest_int_rounds_half_to_even(check):
    check(
        numbers.to_nearest_int, "double", {1.5: 2, 2.5: 2, -0.5: 0, 4.6: 5, 3e9: None}
    )


def test_rounded_mean_avoids_double_rounding(spark):
    price = F.when(F.col("id") < 10_000, 1.01).otherwise(1.0).cast(numbers.MONEY)
    assert spark.range(20_001).select(
        numbers.rounded_mean(price, numbers.MONEY)
    ).first()[0] == Decimal("1.00")


def test_percent(check):
    check(
        numbers.percent,
        "bigint",
        {(1, 800): Decimal("0.13"), (2, 3): Decimal("66.67"), (0, 0): None},
    )


def test_elapsed_days_counts_24_hour_periods(check):
    cases = {
        ("2018-01-01 23:00:00", "2018-01-03 01:00:00"): 1,
        ("2017-10-15 00:10:00", "2017-10-16 00:30:00"): 1,
        ("2018-01-02 12:00:00", "2018-01-02 02:00:00"): 0,
        ("2018-01-02 12:00:00", "2018-01-01 11:00:00"): -1,
        ("2018-01-02 12:00:00", None): None,
    }
    check(dates.elapsed_days, "timestamp_ntz", cases)
    check(
        dates.fractional_days,
        "timestamp_ntz",
        {("2017-10-14 18:00:00", "2017-10-16 00:00:00"): 1.25},
    )


def test_segment_tier_and_bucket_boundaries(check):
    segments = {
        None: "No Orders",
        0: "No Orders",
        1: "One-Time",
        2: "Repeat",
        3: "Repeat",
        4: "Loyal",
    }
    check(rules.customer_segment, "bigint", segments)
    tiers = {
        None: "Inactive",
        0: "Inactive",
        -1: "Bronze",
        999.99: "Bronze",
        1e3: "Silver",
        1e4: "Gold",
    }
    check(rules.seller_tier, "decimal(20,2)", {**tiers, 5e4: "Platinum"})
    buckets = {
        None: None,
        -1: "01. 0-5 days",
        5: "01. 0-5 days",
        6: "02. 6-10 days",
        30: "05. 21-30 days",
    }
    check(rules.delivery_bucket, "int", {**buckets, 31: "06. 30+ days"})


def test_great_circle_distance(check):
    cases = {
        (0, 0, 0, 90): 10_008,
        (9, 9, 9, 9): 0,
        (10, 20, -10, -160): 20_015,
        (91, 0, 0, 0): None,
    }
    check(
        lambda a, b, c, d: F.round(
            geo.great_circle_km(geo.place(a, b), geo.place(c, d))
        ),
        "double",
        cases,
    )
