"""Data quality checks, evaluated as a batch with one scan per table and one large shuffle.

Each check selects candidate rows from its table and a value to group them by. Candidates from all checks are
aggregated together, so a table with fifteen checks is read once rather than fifteen times.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import union_all

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on a column. Create instances with the factory functions below.

    The `suspect` predicate selects candidate rows, which are grouped by column value if `by_value` is set. A
    group fails if it has more than `allowed_rows` rows and its value is not in `parent`, a (table, column)
    pair. A failing group counts as one failure per row, or as a single failure if `fails_once` is set.
    """

    table: str
    column: str
    name: str
    suspect: Callable[[Column], Column]
    by_value: bool = False
    allowed_rows: int = 0
    fails_once: bool = False
    parent: tuple[str, str] | None = None

    def picks(self) -> Column:
        return self.suspect(F.col(self.column))


def row_rule(
    table: str, column: str, name: str, is_invalid: Callable[[Column], Column]
) -> Check:
    """Build a row-level check that counts one failure per row where `is_invalid(column)` is true."""
    return Check(table, column, name, is_invalid)


def not_null(table: str, column: str) -> Check:
    """Build a check that counts one failure per null. All other check types ignore nulls."""
    return row_rule(table, column, "not_null", F.isnull)


def unique(table: str, column: str) -> Check:
    """Build a uniqueness check that counts one failure per duplicated value."""
    return Check(
        table,
        column,
        "unique",
        F.isnotnull,
        by_value=True,
        allowed_rows=1,
        fails_once=True,
    )


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct value not in `values`."""
    return Check(
        table,
        column,
        "accepted_values",
        lambda value: ~value.isin(*values),
        by_value=True,
        fails_once=True,
    )


def relationship(
    table: str, column: str, parent_table: str, parent_column: str
) -> Check:
    """Build a referential integrity check that counts one failure per row with no match in the parent table."""
    return Check(
        table,
        column,
        "relationships",
        F.isnotnull,
        by_value=True,
        parent=(parent_table, parent_column),
    )


def report(resolve_table: TableResolver, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of `failures` and whether it `passed`."""
    failing_groups = _find_failing_groups(resolve_table, checks)
    fails_once = _lookup_by_check([check.fails_once for check in checks])
    failure_counts = failing_groups.select(
        "check", F.when(fails_once, 1).otherwise(F.col("rows")).alias("failures")
    )
    zero_counts = failing_groups.sparkSession.range(
        len(checks), numPartitions=1
    ).select(*alias_columns(check=F.col("id").cast("int"), failures=F.lit(0)))
    totals = summarize(
        failure_counts.unionByName(zero_counts), "check", failures=F.sum("failures")
    )
    return totals.select(
        *_check_label_columns(checks),
        "failures",
        (F.col("failures") == 0).alias("passed")
    )


def find_failing_values(
    resolve_table: TableResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return each `value` (as a string) failing a unique, accepted-values or relationship check, with its row count."""
    return _find_failing_groups(resolve_table, checks).select(
        *_check_label_columns(checks), "value", "rows"
    )


def find_failing_rows(df: DataFrame, rules: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level rule it violates, with that rule's `column_name`."""
    failed_cols = F.array_compact(
        F.array(*[F.when(rule.picks(), rule.column) for rule in rules])
    )
    return df.where(reduce(or_, [rule.picks() for rule in rules])).withColumn(
        "column_name", F.explode(failed_cols)
    )


def _find_failing_groups(
    resolve_table: TableResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return the `check` index, `value` and number of `rows` for each failing group."""
    entries_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        value = F.col(check.column) if check.by_value else F.lit(None)
        entries_by_table[check.table].append(
            _build_check_entry(index, check.picks(), value, in_parent=False)
        )
        if check.parent:
            table, key = check.parent
            entries_by_table[table].append(
                _build_check_entry(index, F.isnotnull(key), F.col(key), in_parent=True)
            )

    exploded = union_all(
        resolve_table(table).select(F.inline(F.array(*entries)))
        for table, entries in entries_by_table.items()
    )
    groups = summarize(
        exploded.where("picked"),
        "check",
        "value",
        rows=F.count("*"),
        in_parent=F.bool_or("in_parent"),
    )
    allowed_rows = _lookup_by_check([check.allowed_rows for check in checks])
    return groups.where(~F.col("in_parent") & (F.col("rows") > allowed_rows))


def _build_check_entry(
    index: int, predicate: Column, value: Column, in_parent: bool
) -> Column:
    return F.struct(
        *alias_columns(
            check=F.lit(index),
            picked=predicate,
            value=value.cast("string"),
            in_parent=F.lit(in_parent),
        )
    )


def _lookup_by_check(values: list) -> Column:
    """Look up the element of `values` at the row's `check` index."""
    return F.lit(values)[F.col("check")]


def _check_label_columns(checks: Sequence[Check]) -> list[Column]:
    return alias_columns(
        table_name=_lookup_by_check([check.table for check in checks]),
        column_name=_lookup_by_check([check.column for check in checks]),
        check_name=_lookup_by_check([check.name for check in checks]),
    )
