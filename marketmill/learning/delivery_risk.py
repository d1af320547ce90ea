"""Late delivery risk prediction from features available at purchase time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.dates import fractional_days
from marketmill.functions.numbers import coalesce_zero
from marketmill.functions.rules import arrived_late
from marketmill.operators.grouping import summarize
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint

FEATURES = (
    "log_promised_days",
    "log_items",
    "log_freight",
    "out_of_state",
    "seller_risk",
    "state_risk",
    "month_risk",
)

# Target encoding smoothing: at this many orders, a seller, state or month's late rate weighs as much as the prior.
PRIOR_ORDERS = 10


def predict_late_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Fit a logistic regression on orders due and delivered before `cutoff`, and score those placed on or after it.

    Returns `late_probability` for each scored order, along with `was_late` if the outcome is known.
    """
    dataset = checkpoint(_select_train_and_score_orders(orders, customers, cutoff))
    labeled_count, late_count = dataset.select(
        F.count("label"), coalesce_zero(F.sum("label"))
    ).first()
    prior = (late_count + 1) / (labeled_count + 2)
    if 0 < late_count < labeled_count:
        dataset = checkpoint(_with_features(dataset, items, sellers, prior))
        probability = _fit_logistic_regression(dataset.where("NOT is_scored"))
    else:
        probability = F.lit(prior)
    return dataset.where("is_scored").select(
        "order_id", probability.alias("late_probability"), "was_late"
    )


def _select_train_and_score_orders(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per training or scoring order. Only training orders have a `label`.

    Orders due on or after the cutoff are excluded from training, since only on-time outcomes are observable by then.
    """
    purchased_at, delivered_at, due_at = map(
        F.col,
        (
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    )
    is_scored = purchased_at >= cutoff
    is_training = (purchased_at < cutoff) & (delivered_at < cutoff) & (due_at < cutoff)
    order_header = F.max(
        F.struct(purchased_at.alias("bought"), due_at.alias("promised"), "customer_id")
    )
    promised_days = fractional_days(order_header["bought"], order_header["promised"])
    dataset = summarize(
        orders.where(is_scored | is_training),
        "order_id",
        is_scored=F.bool_or(is_scored),
        was_late=F.bool_or(F.when(is_scored, arrived_late())),
        label=F.when(~F.bool_or(is_scored), F.bool_or(arrived_late()).cast("int")),
        customer_id=order_header["customer_id"],
        month=F.month(order_header["bought"]),
        # A signed log transform keeps outliers, such as due dates mistyped by years, without letting them dominate.
        log_promised_days=F.signum(promised_days) * F.log1p(F.abs(promised_days)),
    )
    return splittable_join(
        dataset,
        summarize(customers, "customer_id", state=F.min("customer_state")),
        "customer_id",
    )


def _with_features(
    dataset: DataFrame, items: DataFrame, sellers: DataFrame, prior: float
) -> DataFrame:
    """Add purchase-time features to each order. A feature is null if its source data is missing."""
    shipments = summarize(
        items,
        "order_id",
        "seller_id",
        items=F.count("*"),
        freight=F.max("freight_value"),
    )
    shipments = checkpoint(
        splittable_join(
            shipments, dataset.select("order_id", "state", "label"), "order_id", "inner"
        )
    )
    origins = summarize(sellers, "seller_id", origin=F.min("seller_state"))
    order_features = summarize(
        splittable_join(
            _with_target_encoding(shipments, shipments, "seller_id", "risk", prior),
            origins,
            "seller_id",
        ),
        "order_id",
        log_items=F.log(F.sum("items")),
        log_freight=F.log1p(F.max("freight")),
        out_of_state=F.bool_or(F.col("origin") != F.col("state")).cast("double"),
        seller_risk=F.max("risk"),
    )
    features = dataset.join(order_features, "order_id", "left")
    for key in ("state", "month"):
        features = _with_target_encoding(features, dataset, key, f"{key}_risk", prior)
    return features.select("order_id", "is_scored", "was_late", "label", *FEATURES)


def _with_target_encoding(
    df: DataFrame, labeled: DataFrame, key: str, output_col: str, prior: float
) -> DataFrame:
    """Target-encode `key` as the log odds of late delivery in `labeled`, smoothed toward the overall rate `prior`.

    Each row's own label is excluded (leave-one-out) to prevent target leakage.
    """
    counts = summarize(
        labeled, key, settled=F.count("label"), late=coalesce_zero(F.sum("label"))
    )
    late = F.col("late") - coalesce_zero("label") + PRIOR_ORDERS * prior
    total = F.col("settled") - F.col("label").isNotNull().cast("int") + PRIOR_ORDERS
    return (
        splittable_join(df, counts, key)
        .withColumn(output_col, F.log(late / (total - late)))
        .drop("settled", "late")
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression. Null features are mean-imputed."""
    averages = training.select(
        *[coalesce_zero(F.avg(name)) for name in FEATURES]
    ).first()
    features = [
        F.coalesce(name, F.lit(round(average, 4)))
        for name, average in zip(FEATURES, averages)
    ]
    examples = training.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(examples)
    # Round the weights for reproducibility, since their last digits vary with task completion order.
    terms = [
        round(float(weight), 4) * feature
        for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))
