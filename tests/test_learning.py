"""Test estimates and fitted models against brute-force results, holdout months and synthetic patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmill.dashboard.star import Star
from marketmill.learning import (
    complaints,
    delivery_risk,
    forecast,
    queries,
    recommendations,
)
from marketmill.reports.queries import approx_delivery_percentiles
from marketmill.warehouse.calendar import Calendar
from marketmill.warehouse.models import Warehouse
from tests import marketplaces
from tests.comparison import assert_same_rows, run_spec

CUTOFF = datetime(2018, 7, 1)


@pytest.fixture(scope="module")
def large_dir(sample_dir) -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> Warehouse:
    return Warehouse.over(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        approx_delivery_percentiles,
        queries.seller_adjusted_rating,
        queries.late_delivery_risk,
        queries.customer_clusters,
        queries.category_revenue_forecast,
        queries.product_recommendations,
        queries.review_complaint_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_percentile_rank_error_is_within_half_a_percent(spark, large_dir, awkward_dir):
    for data_dir in (large_dir, awkward_dir):
        durations = defaultdict(list)
        for state, days in run_spec("delivery_durations_by_state", data_dir):
            durations[state].append(days)
        estimates = approx_delivery_percentiles(spark, data_dir).collect()
        assert {row.customer_state: row.deliveries for row in estimates} == {
            k: len(v) for k, v in durations.items()
        }
        for state, n, *values in estimates:
            sorted_durations = sorted(durations[state])
            for q, value in zip((0.5, 0.9, 0.99), values):
                low = max(math.floor((q - 0.005) * n), 1)
                high = min(math.ceil((q + 0.005) * n), n)
                assert (
                    sorted_durations[low - 1] - 1e-9
                    <= value
                    <= sorted_durations[high - 1] + 1e-9
                )


def test_adjusted_ratings_match_pandas_reference(spark, awkward, awkward_dir):
    columns = (
        "order_id",
        "seller_key",
        "customer_key",
        F.col("review_score").cast("double"),
    )
    ratings = awkward.fact.select(*columns).toPandas().dropna().drop_duplicates()
    global_mean = ratings.review_score.mean()
    customer_effect = 0

    def estimate_effect(group_key: str, other_effect) -> pd.Series:
        groups = (ratings.review_score - global_mean - other_effect).groupby(
            ratings[group_key]
        )
        return groups.transform("sum") / (groups.transform("size") + 5)

    for _ in range(10):
        ratings["adjusted"] = global_mean + estimate_effect(
            "seller_key", customer_effect
        )
        customer_effect = estimate_effect(
            "customer_key", ratings.adjusted - global_mean
        )
    expected = ratings.groupby("seller_key").agg(
        {"order_id": "size", "review_score": "mean", "adjusted": "first"}
    )
    assert_same_rows(
        queries.seller_adjusted_rating(spark, awkward_dir).collect(),
        expected.itertuples(),
    )


def test_regression_matches_numpy_least_squares(spark, awkward, awkward_dir):
    columns = (
        "1",
        "delivery_days",
        "int(NOT is_delivered_on_time)",
        "item_count",
        "avg_review_score",
    )
    delivered_df = awkward.enriched_orders.where(
        "order_status = 'delivered' AND delivery_vs_estimate_days IS NOT NULL"
    )
    rows = np.array(delivered_df.selectExpr(*columns).dropna().collect(), dtype=float)
    expected = np.linalg.lstsq(rows[:, :4], rows[:, 4])[0]
    actual = queries.review_score_drivers(spark, awkward_dir).collect()
    assert [row.coefficient for row in actual] == pytest.approx(expected, rel=1e-9)
    assert {row.rows_used for row in actual} == {len(rows)}


def test_rank_deficient_regression_returns_null_coefficients(
    spark, tidy_dir, empty_dir
):
    for data_dir, rows_used in ((tidy_dir, 2), (empty_dir, 0)):
        assert [
            row[1:] for row in queries.review_score_drivers(spark, data_dir).collect()
        ] == [(None, rows_used)] * 4


def test_delivery_risk_holdout_auc_exceeds_threshold(spark, large_dir):
    predictions = queries.late_delivery_risk(spark, large_dir).toPandas()
    assert (
        predictions.order_id.is_unique
        and predictions.late_probability.between(0, 1).all()
    )
    labeled = predictions.dropna()
    is_late = labeled.was_late.astype(bool)
    area_under_roc = (
        labeled.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert area_under_roc > 0.7


def test_delivery_risk_does_not_leak_post_cutoff_outcomes(awkward):
    def predict_risks(orders_df) -> dict:
        feature_dfs = (awkward.items, awkward.customers, awkward.sellers)
        predictions_df = delivery_risk.predict_late_delivery_risk(
            orders_df, *feature_dfs, CUTOFF.date()
        )
        return {row.order_id: row.late_probability for row in predictions_df.collect()}

    delivered_at = F.col("order_delivered_customer_date")
    masked_df = awkward.orders.withColumn(
        "order_delivered_customer_date",
        F.when(delivered_at < CUTOFF.date(), delivered_at),
    )
    baseline_risks = predict_risks(awkward.orders)
    assert (
        predict_risks(
            masked_df.drop(
                "order_status", "order_approved_at", "order_delivered_carrier_date"
            )
        )
        == baseline_risks
    )
    holdout_df = awkward.orders.where(
        F.col("order_purchase_timestamp") >= CUTOFF.date()
    )
    assert baseline_risks.keys() == {row.order_id for row in holdout_df.collect()}
    assert all(0 <= risk <= 1 for risk in baseline_risks.values())


def test_delivery_risk_is_constant_without_training_data(spark, tidy_dir):
    predictions_df = queries.late_delivery_risk(
        spark, tidy_dir, cutoff=CUTOFF.date().replace(year=2017)
    )
    assert_same_rows(
        predictions_df.collect(),
        [("o1", 0.5, False), ("o2", 0.5, True), ("o3", 0.5, None), ("o4", 0.5, None)],
    )


def test_clusters_are_compact_and_converged(spark, sample_dir):
    customers = queries.customer_clusters(spark, sample_dir("sf0.01")).toPandas()
    lifetime_value = customers.lifetime_value.astype(float).clip(lower=0)
    points = np.column_stack(
        [
            customers.recency_days,
            np.log1p(customers.total_orders),
            np.log1p(lifetime_value),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(set(customers.cluster)) == [0, 1, 2, 3, 4]
    centers = np.array(
        [points[customers.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((points - centers[customers.cluster]) ** 2).sum() < 0.4 * (points**2).sum()
    assert (
        ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        == customers.cluster
    ).mean() > 0.98


def test_each_customer_with_order_date_is_clustered_once(spark, awkward, awkward_dir):
    columns = ("customer_key", "total_orders", "lifetime_value")
    clustered_df = (
        queries.customer_clusters(spark, awkward_dir)
        .where("cluster BETWEEN 0 AND 4")
        .select(*columns)
    )
    expected_df = awkward.dim_customers.where("last_order_date IS NOT NULL").select(
        *columns
    )
    assert_same_rows(clustered_df.collect(), set(expected_df.collect()))


def test_fewer_customers_than_clusters(spark, tidy_dir):
    customers = queries.customer_clusters(spark, tidy_dir).collect()
    assert {row.customer_key: row.recency_days for row in customers} == {
        "c1": 50,
        "c2": 1,
        "c3": 0,
    }


def test_forecast_does_not_leak_holdout_months(awkward):
    truncated_warehouse = Warehouse(
        awkward.raw, calendar=Calendar(last_day=datetime(2018, 9, 30).date())
    )
    full_forecast, truncated_forecast = (
        forecast.forecast_category_revenue(Star(warehouse), queries.LAST_QUARTER_START)
        .drop("actual_revenue")
        .collect()
        for warehouse in (awkward, truncated_warehouse)
    )
    assert_same_rows(full_forecast, truncated_forecast)
    assert all(0 <= row.forecast_revenue < math.inf for row in full_forecast)


def collect_purchases_and_recommendations(
    spark, data_dir: str
) -> tuple[dict, dict, dict]:
    """Return pre-cutoff purchases, holdout purchases and recommended products, each keyed by customer."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    fact_df = Warehouse.over(spark, data_dir).fact.select(
        "customer_key", "product_key", "order_purchase_timestamp"
    )
    for customer, product, purchased_at in fact_df.dropna().collect():
        (train if purchased_at < CUTOFF else holdout)[customer].add(product)
    for customer, rank, product in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return train, holdout, recommended


def test_recommends_up_to_ten_unpurchased_products(spark, awkward_dir, tidy_dir):
    for data_dir in (awkward_dir, tidy_dir):
        train, _, recommended = collect_purchases_and_recommendations(spark, data_dir)
        catalog = set().union(*train.values())
        assert recommended.keys() <= train.keys()
        for customer, purchased in train.items():
            candidates = catalog - purchased
            assert (
                len(candidates.intersection(recommended[customer]))
                == len(recommended[customer])
                == min(10, len(candidates))
            )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    train, holdout, recommended = collect_purchases_and_recommendations(
        spark, large_dir
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train.keys() & holdout.keys():
        hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(
            islice((p for p in ranking if p not in train[customer]), 10)
        )
    assert hits > 1.3 * baseline_hits


def test_top_k_pruning_does_not_change_recommendations(spark):
    rng = random.Random(6)
    baskets = {
        f"c{i}": list(
            dict.fromkeys(f"p{int(60 ** rng.random())}" for _ in range(i % 7))
        )
        for i in range(400)
    }
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for seq in (basket, basket[::-1])
        for pair in pairwise(seq)
    )

    def score(basket: list[str], product: str) -> float:
        confidence = max(
            pair_counts[antecedent, product]
            / (buyer_counts[antecedent] + recommendations.PRIOR_BUYERS)
            for antecedent in basket
        )
        return confidence + buyer_counts[product] * (
            recommendations.POPULARITY_WEIGHT / buyer_counts.total()
        )

    expected, purchases = [], []
    for customer, basket in baskets.items():
        ranked = sorted(
            buyer_counts.keys() - set(basket) if basket else [],
            key=lambda p: (-score(basket, p), p),
        )
        expected += [
            (customer, rank, product) for rank, product in enumerate(ranked[:10], 1)
        ]
        purchases += [
            (customer, product, datetime(2018, 1, 1), item_id)
            for item_id, product in enumerate(basket)
        ]
    schema = "customer_key string, product_key string, order_purchase_timestamp timestamp_ntz, order_item_id long"
    actual_df = recommendations.product_recommendations(
        spark.createDataFrame(purchases, schema), CUTOFF.date()
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_recommendations_bound_join_size_and_are_exact_for_large_baskets(
    spark, configure, monkeypatch
):
    rng = random.Random(7)
    catalog = [f"p{i}" for i in range(1_300)]
    baskets = {f"c{i}": rng.sample(catalog[:80], 20) for i in range(200)}
    baskets |= {"large": rng.sample(catalog, 300), "huge": catalog[:1_100]}
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for seq in (basket, basket[::-1])
        for pair in pairwise(seq)
    )
    expected = []
    purchases = []
    weight = recommendations.POPULARITY_WEIGHT / buyer_counts.total()
    for customer, basket in baskets.items():
        purchased, confidence = set(basket), defaultdict(float)
        for (antecedent, product), count in pair_counts.items():
            if antecedent in purchased:
                confidence[product] = max(
                    confidence[product],
                    count / (buyer_counts[antecedent] + recommendations.PRIOR_BUYERS),
                )
        ranked = sorted(
            buyer_counts.keys() - purchased,
            key=lambda p: (-(confidence[p] + buyer_counts[p] * weight), p),
        )
        expected += [
            (customer, rank, product) for rank, product in enumerate(ranked[:10], 1)
        ]
        purchases += [
            (customer, product, datetime(2018, 1, 1), item_id)
            for item_id, product in enumerate(basket)
        ]

    def spy_join(df, *args, original_join=recommendations.splittable_join):
        join_input_sizes.append(df.count())
        return original_join(df, *args)

    join_input_sizes = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(recommendations, "splittable_join", spy_join)
    schema = "customer_key string, product_key string, order_purchase_timestamp timestamp_ntz, order_item_id long"
    actual_df = recommendations.product_recommendations(
        spark.createDataFrame(purchases, schema), CUTOFF.date()
    )
    assert sorted(actual_df.collect()) == sorted(expected)
    assert max(join_input_sizes) <= 2 * len(purchases)


def test_recommendations_scale_when_two_customers_buy_entire_catalog(spark):
    fact_df = spark.range(60_001).selectExpr(
        "string(id div 30000) AS customer_key",
        "string(id % 30000) AS product_key",
        "TIMESTAMP_NTZ '2018-01-01' AS order_purchase_timestamp",
        "id AS order_item_id",
    )
    actual = sorted(
        recommendations.product_recommendations(fact_df, CUTOFF.date()).collect()
    )
    assert len(actual) == 10 and actual[0] == ("2", 1, "1")


def test_recovers_synthetic_complaint_topics_and_late_delivery_lift(spark, tmp_path):
    # Synthetic reviews: each profile has its own vocabulary, plus words common to all profiles.
    review_profiles = [
        (1, "2018-01-20", ["atraso", "prazo", "espera", "demora"]),
        (2, "2018-01-05", ["quebrado", "defeito", "peça", "troca"]),
        (5, "2018-01-05", ["ótimo", "perfeito", "adorei", "lindo"]),
    ]
    rng, orders = random.Random(2), []
    reviews = [("terse", "unlisted", 1, None, "produto"), ("mute", "o0", 1, "", "!")]
    for i in range(180):
        score, delivered_at, words = review_profiles[i % 3]
        orders.append(
            (
                f"o{i}",
                "c",
                "delivered",
                "2018-01-01",
                None,
                None,
                delivered_at,
                "2018-01-10",
            )
        )
        reviews.append(
            (
                f"r{i}",
                f"o{i}",
                score,
                "Produto",
                "o meu " + ", ".join(rng.sample(words, 3)),
            )
        )
    tables = {"raw_orders": orders, "raw_order_reviews": reviews + reviews[:9]}
    warehouse = Warehouse.over(spark, marketplaces.write(tmp_path, tables))

    topics = complaints.complaint_topics(
        warehouse.reviews, warehouse.orders, topics=2
    ).collect()
    assert [row.reviews for row in topics if row.topic is None] == [1]
    on_time, late = sorted(
        (row for row in topics if row.topic is not None), key=lambda row: row.late_share
    )
    assert (
        late.reviews,
        late.late_share,
        late.late_lift,
        on_time.reviews,
        on_time.late_share,
    ) == (60, 1, 2, 60, 0)
    assert set(late.top_words.split()[:4]) == set(review_profiles[0][2])
    assert set(on_time.top_words.split()[:4]) == set(review_profiles[1][2])


def test_assigns_topic_to_every_complaint_with_large_vocabulary(spark, tidy):
    reviews_df = spark.range(76_000).selectExpr(
        "string(id) AS review_id",
        "'o1' AS order_id",
        "if(id < 75000, 1, 5) AS review_score",
        "'produto' AS review_comment_title",
        "translate(string(id div 3), '0123456789', 'abcdefghij') AS review_comment_message",
    )
    topics = complaints.complaint_topics(reviews_df, tidy.orders).collect()
    assert sum(row.reviews for row in topics if row.topic is not None) == 75_000


def test_topics_are_distinct_and_independent_of_partitioning(
    spark, large_dir, configure
):
    topics = sorted(
        queries.review_complaint_topics(spark, large_dir).collect(), key=str
    )
    word_sets = [set(row.top_words.split()) for row in topics if row.top_words]
    assert len(word_sets) > 1 and all(
        2 * len(left & right) < len(left) for left, right in combinations(word_sets, 2)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        sorted(queries.review_complaint_topics(spark, large_dir).collect(), key=str)
        == topics
    )
