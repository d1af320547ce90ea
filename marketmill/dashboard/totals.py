"""Aggregation primitives for measures: sums and distinct counts of SQL expressions over fact rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import coalesce_zero, safe_divide
from marketmill.operators.grouping import expand_grouping_sets, summarize
from marketmill.session import checkpoint

# Maps each grain name to its grouping columns.
Grains = Mapping[str, Sequence[str]]


def get_grain_columns(grains: Grains) -> list[str]:
    """Return the distinct grouping columns across all grains."""
    return list(
        dict.fromkeys(column for columns in grains.values() for column in columns)
    )


class Totals:
    """Builds aggregate expressions over fact rows. If `months_ago` is present, a value of 1 marks prior-month rows."""

    def __init__(self, facts: DataFrame):
        self.facts = facts
        self._looks_back = "months_ago" in facts.columns

    def sum(self, expr: str, months_ago: int = 0) -> Column:
        """Return the sum of an expression, or null if there are no non-null values."""
        return self._sum(
            f"if(months_ago = {months_ago}, {expr}, NULL)"
            if self._looks_back or months_ago
            else expr
        )

    def mean(self, expr: str) -> Column:
        """Return the unrounded mean of an exact numeric expression."""
        return safe_divide(self.sum(expr), self.sum(f"if(({expr}) IS NULL, 0, 1)"))

    def distinct(self, key: str, condition: str = "true") -> Column:
        """Count distinct values of `key` in rows matching `condition`."""
        return self._distinct(
            key, f"months_ago = 0 AND ({condition})" if self._looks_back else condition
        )

    def _sum(self, expr: str) -> Column:
        return F.expr(f"sum({expr})")

    def _distinct(self, key: str, condition: str) -> Column:
        # FILTER lets all counts on a key share one set of distinct values. Using `if` would shuffle one set per count.
        return F.expr(f"count(DISTINCT {key}) FILTER (WHERE {condition})")


class RolledUpTotals(Totals):
    """Computes the `Totals` aggregates at multiple grains by summing the partial aggregates from `partial_rows`.

    Replicating each fact row per grain and per distinct count would cause a row explosion. Instead, sums are
    pre-aggregated at the finest grain, and each key is deduplicated within its groups before being counted.
    """

    def __init__(self, facts: DataFrame, grains: Grains):
        super().__init__(facts)
        self.grains = grains
        self.columns = get_grain_columns(grains)
        # Alias of each requested aggregate, keyed by (key, condition) for distinct counts or (None, expression) for sums.
        self._names: dict[tuple[str | None, str], str] = {}

    def partial_rows(self) -> DataFrame:
        """Return partial aggregates for all totals requested so far, to be summed by `grain` and its columns."""
        aliases_by_key: dict[str | None, list[str]] = {}
        for (key, _), alias in self._names.items():
            aliases_by_key.setdefault(key, []).append(alias)
        input_columns = [
            F.expr(expr).alias(alias) for (_, expr), alias in self._names.items()
        ]
        df = self.facts.select(
            *dict.fromkeys([*self.columns, *filter(None, aliases_by_key)]),
            *input_columns,
        )
        if len(aliases_by_key) > 1:
            df = checkpoint(df)
        partial_dfs = [
            self._counts(df, key, aliases) if key else self._sums(df, aliases)
            for key, aliases in aliases_by_key.items()
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_dfs,
        )

    def _sum(self, expr: str) -> Column:
        return F.sum(self._names.setdefault((None, expr), f"total_{len(self._names)}"))

    def _distinct(self, key: str, condition: str) -> Column:
        return coalesce_zero(
            F.sum(self._names.setdefault((key, condition), f"total_{len(self._names)}"))
        )

    def _sums(self, df: DataFrame, aliases: Sequence[str]) -> DataFrame:
        return expand_grouping_sets(
            summarize(df, *self.columns, **{alias: F.sum(alias) for alias in aliases}),
            self.grains,
        )

    def _counts(self, df: DataFrame, key: str, aliases: Sequence[str]) -> DataFrame:
        # The size of each key's collected set is limited by the number of finest-grain groups, regardless of row count.
        cells_by_key_df = summarize(
            df, key, cells=F.collect_set(F.struct(*self.columns, *aliases))
        )

        def build_grain_groups(grain: str) -> Column:
            grain_columns = self.grains[grain]

            def get_group_key(cell: Column) -> Column:
                return F.struct(
                    *[cell[column].alias(column) for column in grain_columns]
                )

            def build_group_row(group_key: Column) -> Column:
                def matches_condition(alias: str) -> Column:
                    return F.exists(
                        "cells",
                        lambda cell: cell[alias] & (get_group_key(cell) == group_key),
                    ).alias(alias)

                group_values = [
                    (
                        group_key[column] if column in grain_columns else F.lit(None)
                    ).alias(column)
                    for column in self.columns
                ]
                return F.struct(
                    F.lit(grain).alias("grain"),
                    *group_values,
                    *map(matches_condition, aliases),
                )

            return F.transform(
                F.array_distinct(F.transform("cells", get_group_key)), build_group_row
            )

        groups_df = cells_by_key_df.select(
            F.isnotnull(key).alias("has_key"),
            F.inline(F.concat(*map(build_grain_groups, self.grains))),
        )
        count_exprs = {
            alias: F.count_if(F.col("has_key") & F.col(alias)) for alias in aliases
        }
        return summarize(groups_df, "grain", *self.columns, **count_exprs)
