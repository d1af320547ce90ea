"""Hot key detection and salting for skewed joins."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.filters import filter_not_null

# Maps each hot key to the number of tasks to spread its rows across.
HotKeys = Mapping[object, int]

# Target sample size per shuffle partition, and the sample count a key must exceed to be considered hot.
SAMPLES_PER_PARTITION = 2_000
MIN_SAMPLE_COUNT = 20


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. There are fewer such keys than partitions.

    AQE detects skew by compressed size, so it can miss a heavily duplicated row. This function estimates row counts
    instead, in one scan of the key column. The estimate affects only partitioning, never results.
    Tables known to be small enough to broadcast are not scanned.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    keys = filter_not_null(df, key).select(key)
    n_partitions = sql_conf.numShufflePartitions()
    if (
        int(keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= sql_conf.autoBroadcastJoinThreshold()
    ):
        return {}

    rows_per_partition = max(df.count() / n_partitions, 1)
    samples_per_partition = min(rows_per_partition, SAMPLES_PER_PARTITION)
    sample_counts = (
        keys.sample(samples_per_partition / rows_per_partition, seed=0)
        .groupBy(key)
        .count()
    )
    hot_key_counts = sample_counts.where(
        F.col("count") > max(samples_per_partition, MIN_SAMPLE_COUNT)
    ).collect()
    return {
        value: 2 * math.ceil(count / samples_per_partition)
        for value, count in hot_key_counts
    }


def add_salt(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both join sides, spreading hot-key rows across salts and replicating their lookup rows.

    The salt is derived from the partition ID, so it spreads even exact duplicates and is stable across task retries.
    """
    n_salts = F.coalesce(
        F.map_from_arrays(F.lit(list(hot_keys)), F.lit(list(hot_keys.values())))[
            F.col(key)
        ],
        F.lit(1),
    )
    return (
        df.withColumn(salt_col, F.spark_partition_id() % n_salts),
        lookup.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
