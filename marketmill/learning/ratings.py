"""Models of seller, customer and delivery effects on review scores."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import safe_divide
from marketmill.functions.rules import is_delivered
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint
from marketmill.sources.tables import literal_table

# Iterations between checkpoints reuse the same shuffles of the observations.
CHECKPOINT_INTERVAL = 3

REGRESSION_TERMS = ("intercept", "delivery_days", "is_late", "item_count")


def seller_adjusted_rating(
    fact: DataFrame, num_iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Return seller ratings adjusted for customer bias and shrunk toward the global mean when reviews are few.

    A score is modeled as the global mean plus a seller effect and a customer effect. Each iteration refits the
    seller effects, then the customer effects, regularizing each with `damping` zero-effect pseudo-observations.
    This is the baseline predictor from Koren, "Factor in the Neighbors" (TKDD 2010).
    """
    columns = ("order_id", "seller_key", "customer_key", "review_score")
    observations = filter_not_null(fact, *columns).select(*columns).distinct()
    score_sum = F.sum("review_score").cast("double")
    pairs = checkpoint(
        summarize(
            observations, "seller_key", "customer_key", n=F.count("*"), points=score_sum
        )
    )
    global_mean = (
        pairs.select(safe_divide(F.sum("points"), F.sum("n"))).first()[0] or 0.0
    )
    residual = F.col("points") - F.col("n") * (global_mean + F.col("effect"))
    updated_effect = F.sum(residual) / (F.sum("n") + damping)

    def fit_effects(key: str, with_other_effect: DataFrame) -> DataFrame:
        return summarize(with_other_effect, key, effect=updated_effect)

    with_customer_effect = pairs.withColumn("effect", F.lit(0.0))
    for iteration in range(1, num_iterations):
        seller_effects = fit_effects("seller_key", with_customer_effect)
        customer_effects = fit_effects(
            "customer_key",
            splittable_join(pairs, seller_effects, "seller_key", "inner"),
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            customer_effects = checkpoint(customer_effects)
        with_customer_effect = splittable_join(
            pairs, customer_effects, "customer_key", "inner"
        )
    return summarize(
        with_customer_effect,
        "seller_key",
        observations=F.sum("n"),
        raw_score=safe_divide(F.sum("points"), F.sum("n")),
        adjusted_score=global_mean + updated_effect,
    )


def fit_review_score_regression(enriched_orders: DataFrame) -> DataFrame:
    """Regress the review score of delivered orders on delivery days, late delivery and item count.

    Uses ordinary least squares with exact arithmetic, so the coefficients are independent of row order and
    singular systems are detected reliably. If there is no unique solution, all coefficients are null.
    """
    valid_orders = filter_not_null(
        enriched_orders,
        "delivery_days",
        "delivery_vs_estimate_days",
        "avg_review_score",
    )
    group_stats = summarize(
        valid_orders.where(is_delivered()),
        *alias_columns(
            intercept=F.lit(1), is_late=(~F.col("is_delivered_on_time")).cast("int")
        ),
        "delivery_days",
        "item_count",
        n=F.count("*"),
        points=F.sum("avg_review_score"),
    )
    terms = [F.col(term).cast("decimal(14,0)") for term in REGRESSION_TERMS]
    normal_equations = group_stats.select(
        *[
            F.array(
                *[F.sum(x * y * F.col("n")) for y in terms],
                F.sum(x * F.col("points") * 100),
            )
            for x in terms
        ]
    ).first()
    equations = [
        [Fraction(value or 0) for value in equation] for equation in normal_equations
    ]
    scaled_coefs = _solve_normal_equations(equations)
    rows_used = int(equations[0][0])
    return literal_table(
        enriched_orders.sparkSession,
        [
            (term, scaled_coefs and float(scaled_coefs[i] / 100), rows_used)
            for i, term in enumerate(REGRESSION_TERMS)
        ],
        "term string, coefficient double, rows_used bigint",
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations by Gauss-Jordan elimination. Return None on a zero pivot (no unique solution)."""
    for i in range(len(equations)):
        if equations[i][i] == 0:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [value - row[i] * pivot_entry for value, pivot_entry in zip(row, pivot_row)]
            for row in equations
        ]
        equations[i] = pivot_row
    return [equation[-1] for equation in equations]
