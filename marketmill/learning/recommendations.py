"""Product recommendations based on sequential purchases and product popularity.

The model is an undirected first-order Markov chain over products. Each purchase is linked only to the same
customer's previous one, so the cost is linear in the number of purchases even if a customer bought half the catalog.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import alias_columns, summarize, top_per_key
from marketmill.operators.joins import splittable_join
from marketmill.operators.sequences import BlockedSequence
from marketmill.session import checkpoint

# Smoothing term added to the antecedent product's buyer count when computing a rule's confidence.
PRIOR_BUYERS = 5

# Weight of a product's share of all purchases, relative to rule confidence.
POPULARITY_WEIGHT = 30

# Rankings are packed into buckets of this many entries before they are joined.
_RANKS_PER_ROW = 1_000

# A customer's candidates get one shard per this many purchases, which spreads heavy buyers across tasks to limit skew.
_PURCHASES_PER_SHARD = 100


def product_recommendations(
    fact: DataFrame, cutoff: date, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products not yet purchased as of `cutoff`, for each customer with an earlier purchase.

    A product's score is its popularity plus the highest confidence of any rule from one of the customer's purchases
    to it; ties go to the lower key. This gives one ranking per purchased product, plus one by popularity alone.
    Only the first `top_n` unpurchased products in a ranking can affect the result, so only the top of each is read.
    """
    first_purchases = checkpoint(_get_first_purchases(fact, cutoff))
    products = _index_products(first_purchases)
    product_keys = products.select("product_key", "product")
    indexed_purchases = splittable_join(
        first_purchases, product_keys, "product_key", "inner"
    ).drop("product_key")
    history = BlockedSequence.of(
        indexed_purchases, *map(F.col, ("customer_key", "moment", "product"))
    )

    # Concatenate all rankings under one global rank. The popularity ranking has a null `bought`, so it sorts first.
    entries = _mine_association_rules(history, products).union(
        products.select(F.lit(None), "product", "popularity")
    )
    sorted_entries = BlockedSequence.of(
        entries, F.col("bought"), -F.col("score"), F.col("product")
    )
    rankings = checkpoint(
        sorted_entries.with_running_totals(rank=F.lit(1)).rows.drop("block")
    )
    rank_ranges = summarize(
        filter_not_null(rankings, "bought"),
        "bought",
        first=F.min("rank"),
        last=F.max("rank"),
    )

    depths = summarize(history.rows, "customer_key", depth=F.count("*") + top_n)
    purchased = filter_not_null(history.rows, "product").select(
        "customer_key", "product"
    )
    purchased = splittable_join(purchased, depths, "customer_key", "inner")
    purchase_ranges = splittable_join(
        purchased.withColumnRenamed("product", "bought"), rank_ranges, "bought", "inner"
    )
    popularity_ranges = depths.withColumns(
        {"first": F.lit(1), "last": F.lit(products.count())}
    )
    candidates = _generate_candidates(purchase_ranges, popularity_ranges, rankings)
    evidence = candidates.unionByName(
        purchased.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
    )
    top_products = _select_top_unpurchased_products(evidence, top_n, history.blocks)
    return splittable_join(top_products, product_keys, "product", "inner").select(
        "customer_key", "list_position", "product_key"
    )


def _get_first_purchases(fact: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per customer and product, with the `moment` of the first purchase before `cutoff`."""
    purchases = filter_not_null(fact, "customer_key", "product_key").where(
        F.col("order_purchase_timestamp") < cutoff
    )
    sort_key = F.struct("order_purchase_timestamp", "order_item_id")
    return summarize(purchases, "customer_key", "product_key", moment=F.min(sort_key))


def _index_products(first_purchases: DataFrame) -> DataFrame:
    """Compute `buyers` and `popularity`, and add a `product` index that sorts like the key but is cheaper to shuffle."""
    popularity = F.count("*") * (POPULARITY_WEIGHT / max(first_purchases.count(), 1))
    products = summarize(
        first_purchases, "product_key", buyers=F.count("*"), popularity=popularity
    )
    sorted_products = BlockedSequence.of(products, F.col("product_key"))
    return checkpoint(
        sorted_products.with_running_totals(product=F.lit(1)).rows.drop("block")
    )


def _mine_association_rules(history: BlockedSequence, products: DataFrame) -> DataFrame:
    """Score a `bought` -> `product` rule in each direction for every pair of consecutively purchased products."""
    current = F.col("product")
    previous = F.col("previous.product")
    transitions = (
        history.with_previous("previous", "customer_key", "product")
        .rows.where(F.col("previous.customer_key") == F.col("customer_key"))
        .select(
            F.stack(F.lit(2), previous, current, current, previous).alias(
                "bought", "product"
            )
        )
    )
    rules = summarize(transitions, "bought", "product", steps=F.count("*"))
    rules = splittable_join(
        rules, products.select(current.alias("bought"), "buyers"), "bought", "inner"
    )
    rules = splittable_join(
        rules, products.select("product", "popularity"), "product", "inner"
    )
    confidence = F.col("steps") / (F.col("buyers") + PRIOR_BUYERS)
    return rules.select(
        "bought", "product", (confidence + F.col("popularity")).alias("score")
    )


def _generate_candidates(
    purchase_ranges: DataFrame, popularity_ranges: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return the `product` and `score` of the top `depth` entries in each customer's `first` to `last` rank ranges."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "product", "score")))
    buckets = summarize(
        rankings, *alias_columns(run=_rank_bucket("rank")), entries=sorted_entries
    )

    # Every customer joins to the first bucket, which holds the best sellers. Broadcast that row to avoid a hot key.
    popularity_buckets = _explode_rank_buckets(popularity_ranges)
    is_first = F.col("run") == 0
    joined = popularity_buckets.where(is_first).join(
        F.broadcast(buckets.where(is_first)), "run"
    )
    joined = joined.union(
        splittable_join(
            _explode_rank_buckets(purchase_ranges).union(
                popularity_buckets.where(~is_first)
            ),
            buckets,
            "run",
            "inner",
        )
    )

    bucket_offset = F.col("run") * _RANKS_PER_ROW
    start = F.greatest(F.col("first") - bucket_offset, F.lit(1))
    entries_in_range = F.slice(
        "entries",
        start.cast("int"),
        (F.col("last") - bucket_offset - start + 1).cast("int"),
    )
    return joined.select("customer_key", "depth", F.inline(entries_in_range)).drop(
        "rank"
    )


def _explode_rank_buckets(rank_ranges: DataFrame) -> DataFrame:
    """Truncate each rank range to `depth` entries and emit one row per bucket (`run`) that it overlaps."""
    truncated = rank_ranges.withColumn(
        "last", F.least("last", F.col("first") + F.col("depth") - 1)
    )
    bucket = F.explode(F.sequence(_rank_bucket("first"), _rank_bucket("last")))
    return truncated.select(
        "customer_key", "depth", "first", "last", bucket.alias("run")
    )


def _rank_bucket(rank: str) -> Column:
    return F.floor((F.col(rank) - 1) / _RANKS_PER_ROW)


def _select_top_unpurchased_products(
    evidence: DataFrame, top_n: int, num_partitions: int
) -> DataFrame:
    """Return each customer's top unpurchased products. The aggregation and the per-shard top-N share one shuffle."""
    shard = F.pmod(F.xxhash64("product"), F.ceil(F.col("depth") / _PURCHASES_PER_SHARD))
    partition_cols = ["customer_key", "shard"]
    order_by = [F.desc("score"), "product"]
    sharded = evidence.withColumn("shard", shard).repartition(
        num_partitions, *partition_cols
    )
    candidates = summarize(
        sharded,
        *partition_cols,
        "product",
        score=F.max("score"),
        is_new=F.count("is_owned") == 0,
    )
    top_per_shard = top_per_key(
        candidates.where("is_new"), partition_cols, order_by, top_n, "place"
    )
    return top_per_key(top_per_shard, "customer_key", order_by, top_n, "list_position")
