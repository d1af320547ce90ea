"""Date expressions for TIMESTAMP_NTZ columns. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def elapsed_days(start: Column, end: Column) -> Column:
    """Return 24-hour days from `start` to `end`, truncated toward zero. `datediff` would count date boundaries."""
    return F.extract(F.lit("DAY"), end - start)


def fractional_days(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in fractional 24-hour days."""
    return (end - start).cast("decimal(20,6)").cast("double") / SECONDS_PER_DAY


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_key(timestamp: Column) -> Column:
    """Return the month as a YYYYMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_key(timestamp: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(timestamp) * 100 + F.dayofmonth(timestamp)


def year_month(timestamp: Column) -> Column:
    """Format the month as a string, e.g. `2018-01`."""
    return F.date_format(month_start(timestamp), "yyyy-MM")
