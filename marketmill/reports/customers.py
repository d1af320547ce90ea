"""Customer and retention reports. A person (`customer_unique_id`) may have multiple accounts (`customer_id`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.dates import (
    fractional_days,
    month_number,
    month_start,
    year_month,
)
from marketmill.functions.numbers import mean, coalesce_zero, safe_divide
from marketmill.functions.rules import customer_segment
from marketmill.operators.components import connected_components
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join
from marketmill.operators.sequences import BlockedSequence
from marketmill.session import checkpoint
from marketmill.warehouse.gold import customer_metrics

PERSON_KEY = "customer_unique_id"


def repeat_order_value_uplift(dim_customers: DataFrame) -> DataFrame:
    """Compare the average order value of repeat and one-time buyers at the account level."""
    buyers = dim_customers.where(F.col("total_orders") > 0)
    is_one_time = F.col("total_orders") == 1
    is_repeat = F.col("total_orders") >= 2
    one_time_avg, repeat_avg = (
        mean(F.when(condition, F.col("avg_order_value")))
        for condition in (is_one_time, is_repeat)
    )
    return summarize(
        buyers.select("customer_key", "total_orders", "avg_order_value").distinct(),
        one_time_customers=F.count_if(is_one_time),
        repeat_customers=F.count_if(is_repeat),
        one_time_avg_order_value=one_time_avg,
        repeat_avg_order_value=repeat_avg,
        value_ratio=safe_divide(repeat_avg, one_time_avg),
    )


def account_owners(customers: DataFrame) -> DataFrame:
    """Map each account to its lowest person ID, excluding accounts that have none."""
    return (
        filter_not_null(customers, PERSON_KEY)
        .groupBy("customer_id")
        .agg(F.min(PERSON_KEY).alias(PERSON_KEY))
    )


def person_segments(customers: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Compute lifetime metrics and segment per person, identifying repeat buyers across multiple accounts."""
    owners = account_owners(customers)
    metrics = customer_metrics(
        splittable_join(enriched_orders, owners, "customer_id", "inner"), PERSON_KEY
    )
    account_counts = summarize(owners, PERSON_KEY, accounts=F.count("*"))
    return account_counts.join(metrics, PERSON_KEY, "left").select(
        PERSON_KEY,
        "accounts",
        coalesce_zero("total_orders").alias("total_orders"),
        coalesce_zero("lifetime_value").alias("lifetime_value"),
        "first_order_date",
        "last_order_date",
        customer_segment(F.col("total_orders")).alias("customer_segment"),
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping persons into cohorts by the month of their first purchase."""
    purchases = filter_not_null(orders, "order_purchase_timestamp")
    # Deduplicate to one row per person and month to bound the window partition size, regardless of order count.
    active_months = (
        splittable_join(purchases, account_owners(customers), "customer_id", "inner")
        .select(
            PERSON_KEY, month_start(F.col("order_purchase_timestamp")).alias("month")
        )
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy(PERSON_KEY)))
    )
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort"))
    return summarize(
        active_months, "cohort", "month", active_persons=F.count("*")
    ).select(
        *alias_columns(
            cohort_month=year_month(F.col("cohort")),
            months_since=month_number(F.col("month")) - month_number(F.col("cohort")),
            active_persons=F.col("active_persons"),
            cohort_size=cohort_size,
            retention_rate=safe_divide(F.col("active_persons"), cohort_size),
        )
    )


def order_sequence(customers: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Return person count, average order value and average days since the previous order, by order number.

    Comparing repeat and one-time buyers confounds customer mix with purchase frequency. This report shows
    whether spending grows from one order to the next. Duplicate orders use the earliest purchase timestamp.
    """
    purchases = filter_not_null(enriched_orders, "order_purchase_timestamp")
    orders = summarize(
        splittable_join(purchases, account_owners(customers), "customer_id", "inner"),
        PERSON_KEY,
        "order_id",
        bought=F.min("order_purchase_timestamp"),
        value=F.max("total_order_value"),
    )
    is_first = ~F.col("previous")[PERSON_KEY].eqNullSafe(F.col(PERSON_KEY))
    numbered_orders = (
        BlockedSequence.of(orders, *map(F.col, (PERSON_KEY, "bought", "order_id")))
        .with_previous("previous", PERSON_KEY, "bought")
        .with_running_totals(position=F.lit(1))
        .with_running_maxima(first_position=F.when(is_first, F.col("position")))
    )
    return summarize(
        numbered_orders.rows,
        (F.col("position") - F.col("first_position") + 1).alias("order_number"),
        persons=F.count("*"),
        avg_order_value=mean("value"),
        avg_days_since_previous=F.avg(
            F.when(
                ~is_first, fractional_days(F.col("previous.bought"), F.col("bought"))
            )
        ),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared person IDs.

    Only accounts with multiple person IDs create edges, so the iterative connected components search runs on
    that small subset rather than on all accounts. The group ID is the lowest account ID in the group.
    """
    accounts = checkpoint(
        summarize(
            customers,
            "customer_id",
            owner=F.min(PERSON_KEY),
            last_owner=F.max(PERSON_KEY),
        )
    )
    shared_accounts = accounts.where(F.col("owner") != F.col("last_owner"))
    components = connected_components(
        splittable_join(customers, shared_accounts, "customer_id", "inner"),
        PERSON_KEY,
        "owner",
    )

    account_roots = splittable_join(
        accounts, components.withColumnRenamed("node", "owner"), "owner"
    ).select("customer_id", F.coalesce("root", "owner").alias("root"))
    groups = summarize(
        filter_not_null(account_roots, "root"),
        "root",
        lowest=F.min("customer_id"),
        accounts=F.count("*"),
    )
    group_sizes = groups.join(
        summarize(components, "root", other_persons=F.count("*")), "root", "left"
    )
    return splittable_join(account_roots, group_sizes, "root").select(
        "customer_id",
        *alias_columns(
            group_id=F.coalesce("lowest", "customer_id"),
            group_accounts=F.coalesce("accounts", F.lit(1)),
            group_persons=F.col("root").isNotNull().cast("bigint")
            + coalesce_zero("other_persons"),
        ),
    )
