"""Exact arithmetic for money, means and ratios. Division by zero and overflow never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
SCORE = DecimalType(3, 2)
DAYS = DecimalType(5, 1)
PERCENT = DecimalType(5, 2)


def to_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half away from zero. NaN, infinite and out-of-range amounts become null."""
    return amount.try_cast(MONEY)


def to_nearest_int(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. NaN, infinite and out-of-range values become null."""
    return F.rint(value).try_cast("int")


def coalesce_zero(value: Column | str, data_type: DecimalType | None = None) -> Column:
    """Replace null with zero."""
    return F.coalesce(
        value, F.lit(0) if data_type is None else F.lit(0).cast(data_type)
    )


def money_total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if the divisor is zero or null."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_ratio(dividend: Column, count: Column, result_type: DecimalType) -> Column:
    """Divide an amount by a count, rounding half away from zero. Return null if it overflows `result_type`.

    The division keeps 18 decimal places, enough for the final rounding to match that of the exact quotient.
    """
    return F.try_divide(dividend.cast("decimal(22,2)"), count).try_cast(result_type)


def percent(part: Column, total: Column) -> Column:
    """Return the count `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, PERCENT)


def mean(value: Column | str) -> Column:
    """Aggregate function: return the unrounded mean of integer or decimal values, independent of row order."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_mean(value: Column | str, result_type: DecimalType) -> Column:
    """Aggregate function: return the mean, rounded once. `avg` first rounds to six places and can be a cent off."""
    return rounded_ratio(F.sum(value), F.count(value), result_type)


def rounded_weighted_mean(
    value: Column, weight: Column, result_type: DecimalType
) -> Column:
    """Aggregate function: return the frequency-weighted mean, rounded as in `rounded_mean`."""
    return rounded_ratio(
        F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)), result_type
    )
