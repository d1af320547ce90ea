"""Joins and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame

from marketmill.operators.skew import HotKeys, add_salt

_MAX_PARTITIONS = 2**31 - 1


def splittable_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key in `rows` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup that was just
    aggregated or joined on the join key needs no shuffle, so the hot key would stay in one task. A no-op
    `coalesce` discards the lookup's known partitioning, at the cost of one extra shuffle of that smaller
    side. Small lookups are still broadcast, and unused left joins are still optimized away.
    """
    return rows.join(lookup.coalesce(_MAX_PARTITIONS), on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Run an inner, left or semi `splittable_join`, salting the known hot keys in `rows` up front."""
    if not hot_keys:
        return splittable_join(rows, lookup, key, how)
    return splittable_join(
        *add_salt(rows, lookup, key, hot_keys, "_salt"), [key, "_salt"], how
    ).drop("_salt")


def semi_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose join key has a match in `lookup`."""
    return salted_join(
        rows, lookup.select(key).distinct(), key, "semi", hot_keys
    ).select(*rows.columns)


def anti_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key is null or has no match in `lookup`."""
    return splittable_join(rows, lookup.select(key).distinct(), key, "anti").select(
        *rows.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
