"""Aggregation helpers. Each reduces rows map-side before the shuffle, so a hot key costs no more than any other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def summarize(rows: DataFrame, /, *by: str | Column, **aggregates: Column) -> DataFrame:
    """Apply `groupBy(*by).agg(...)`, aliasing each aggregate to its keyword argument name."""
    return rows.groupBy(*by).agg(*alias_columns(**aggregates))


def first_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest `order_col` per key, replacing that column with the key's row count, `copies`."""
    row_struct = F.struct(*[name for name in rows.columns if name != order_col])
    first_rows = summarize(
        rows, *keys, first=F.min_by(row_struct, order_col), copies=F.count("*")
    )
    return first_rows.select("first.*", "copies")


def top_per_key(
    rows: DataFrame,
    key: str | list[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per key, with a 1-based row number in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle, so no task sends more than `k` rows
    per key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k)


def expand_grouping_sets(
    rows: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per grain, labeled in `grain`, with the grouping columns that grain doesn't use set to null.

    Grouping the result gives grouping sets in which the label distinguishes rollup nulls from nulls in the data.
    """
    grains_by_column: dict[str, list[str]] = {}
    for grain, columns in grains.items():
        for column in columns:
            grains_by_column.setdefault(column, []).append(grain)
    return rows.withColumn("grain", F.explode(F.lit(list(grains)))).withColumns(
        {
            column: F.when(F.col("grain").isin(names), F.col(column))
            for column, names in grains_by_column.items()
        }
    )
