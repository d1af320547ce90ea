"""Revenue forecasts per category.

A single category's monthly revenue is too noisy to estimate seasonality. Trend and seasonality are therefore
fitted on total marketplace revenue, then allocated top-down using each category's share and its drift over time.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard import measures as m
from marketmill.dashboard.star import Star
from marketmill.functions.numbers import money_total, coalesce_zero, safe_divide
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.session import checkpoint

# Drift shrinkage: a category that has sold this many items gets half of its estimated drift.
DRIFT_PRIOR_ITEMS = 5_000

# Seasonal factors are smoothed with an on-trend pseudo-observation worth this fraction of average monthly revenue.
SEASON_PRIOR_MONTHS = 0.25


def forecast_category_revenue(
    star: Star, first_month: date, num_months: int = 3
) -> DataFrame:
    """Return forecast and actual category revenue for `num_months` from `first_month`, fitted on earlier months."""
    start = first_month.year * 12 + first_month.month - 1
    horizon = range(start, start + num_months)
    sales = filter_not_null(star.facts("product_category", "year", "month"), "year")
    month = (F.col("year") * 12 + F.col("month") - 1).alias("t")
    monthly = checkpoint(
        m.evaluate_measures(
            sales, [m.total_revenue, m.total_items_sold], ["product_category", month]
        )
    )

    # Collect one row per calendar month. Months with no sales are treated as outages rather than zero demand.
    t, revenue = F.col("t"), F.col("total_revenue")
    totals = summarize(
        monthly.where(t < start), "t", total=F.sum(revenue).cast("double")
    ).where(F.col("total") > 0)
    history = dict(sorted(totals.collect()))
    t_mean = (
        float(np.average(list(history), weights=list(history.values())))
        if history
        else 0.0
    )
    sum_squares = sum(total * (month - t_mean) ** 2 for month, total in history.items())

    # Fit each category's monthly share by weighted least squares, weighting months by total marketplace revenue.
    past_revenue = F.when(t.isin(list(history)), revenue)
    past_items = coalesce_zero(F.sum(F.when(t < start, F.col("total_items_sold"))))
    share = coalesce_zero(
        safe_divide(F.sum(past_revenue), F.lit(sum(history.values())))
    )
    slope = coalesce_zero(
        safe_divide(
            F.sum(past_revenue * t) - F.sum(past_revenue) * t_mean, F.lit(sum_squares)
        )
    )
    drift = (
        slope * past_items / (past_items + DRIFT_PRIOR_ITEMS)
        if len(history) > 1
        else F.lit(0.0)
    )
    forecasts = [
        F.struct(
            *alias_columns(
                year_month=F.lit(f"{month // 12:04d}-{month % 12 + 1:02d}"),
                forecast_revenue=F.greatest(
                    (share + drift * (month - t_mean)) * total, F.lit(0.0)
                ),
                actual_revenue=coalesce_zero(money_total(F.when(t == month, revenue))),
            )
        )
        for month, total in zip(horizon, _forecast_total_revenue(history, horizon))
    ]
    categories = summarize(
        monthly,
        "product_category",
        past_items=past_items,
        forecasts=F.array(*forecasts),
    )
    return categories.where(F.col("past_items") > 0).select(
        "product_category", F.inline("forecasts")
    )


def _forecast_total_revenue(
    history: Mapping[int, float], horizon: Sequence[int]
) -> list[float]:
    """Forecast total monthly revenue as a linear trend multiplied by a month-of-year seasonal factor."""
    if len(history) < 2:
        return [sum(history.values(), 0.0)] * len(horizon)
    months = np.array(list(history))
    totals = np.array(list(history.values()))
    trend = np.polynomial.Polynomial.fit(months, totals, 1)

    def estimate_seasonal_factor(month: int) -> float:
        same_month_mask = months % 12 == month % 12
        expected = trend(months[same_month_mask]).clip(0).sum()
        prior = SEASON_PRIOR_MONTHS * totals.mean()
        return (totals[same_month_mask].sum() + prior) / (expected + prior)

    return [
        max(float(trend(month) * estimate_seasonal_factor(month)), 0.0)
        for month in horizon
    ]
