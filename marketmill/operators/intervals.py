"""Time interval operators: validity periods from a change log, and daily active counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.operators.grouping import summarize
from marketmill.operators.sequences import BlockedSequence


def validity_periods(
    change_log: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into one row with `valid_from` and `valid_to` (null if current).

    The change log must have one row per key and time. A key's history need not fit in a single task.
    """
    entries = BlockedSequence.of(change_log, F.col(key), F.col(time_col)).with_previous(
        "previous", key, value_col
    )
    changes = entries.where(
        ~F.col("previous").eqNullSafe(F.struct(key, value_col))
    ).with_next("next", key, time_col)
    valid_to = F.when(F.col("next")[key] == F.col(key), F.col("next")[time_col])
    return changes.rows.select(
        key, F.col(time_col).alias("valid_from"), valid_to.alias("valid_to"), value_col
    )


def daily_changes(intervals: DataFrame, series_col: str, key: str) -> DataFrame:
    """Return the net `change` in the number of distinct active keys per series and `day`.

    An interval covers the days from `start` (inclusive) to `stop` (exclusive). A running sum of the changes gives
    the daily count without exploding intervals into days. A key's intervals may overlap; the window partition that
    merges them holds at most one row per day.
    """
    start, stop = F.col("start"), F.col("stop")
    longest_per_start = summarize(
        intervals.where(start < stop), series_col, key, "start", stop=F.max(stop)
    )
    preceding_window = (
        Window.partitionBy(series_col, key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = longest_per_start.select(
        series_col,
        F.greatest(start, F.max(stop).over(preceding_window)).alias("start"),
        stop,
    )
    deltas = disjoint.where(start < stop).select(
        series_col,
        F.stack(F.lit(2), start, F.lit(1), stop, F.lit(-1)).alias("day", "change"),
    )
    return summarize(deltas, series_col, "day", change=F.sum("change"))
