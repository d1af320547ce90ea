"""The warehouse's reporting date range and date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.dates import date_key, year_month
from marketmill.operators.grouping import alias_columns

# Hardcoded because `date_format` uses the session time zone, and some zones have skipped a calendar day.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Month and day names are right-padded with spaces to the length of the longest name.
NAME_WIDTH = 9


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Its size is bounded by `first_day` and `last_day`, so it is safe to broadcast."""

    first_day: date = date(2016, 1, 1)
    last_day: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def covers(self, timestamp: Column) -> Column:
        """Return a boolean column indicating whether `timestamp` falls within the date range."""
        return timestamp.cast("date").between(self.first_day, self.last_day)

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one row per `order_date` in the date range."""
        offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        return offsets.select(
            F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias(
                "order_date"
            )
        )


def days_spanning(df: DataFrame, timestamp: Column) -> DataFrame:
    """Generate one row per `order_date` from the earliest to the latest `timestamp` in `df`."""
    date_range = df.agg(
        F.sequence(F.min(timestamp).cast("date"), F.max(timestamp).cast("date")).alias(
            "days"
        )
    )
    return date_range.select(F.explode("days").alias("order_date"))


def date_dimension(date_spine: DataFrame) -> DataFrame:
    """Build the date dimension. Weeks and weekdays follow ISO 8601: Monday is 1, and 2016-01-01 is in week 53."""
    day = F.col("order_date")
    day_of_week = F.weekday(day) + 1
    return date_spine.select(
        *alias_columns(
            date_key=date_key(day),
            order_date=day,
            year=F.year(day),
            quarter=F.quarter(day),
            month=F.month(day),
            month_name=_padded_name(MONTH_NAMES, F.month(day)),
            week=F.weekofyear(day),
            day_name=_padded_name(DAY_NAMES, day_of_week),
            day_of_week=day_of_week,
            is_weekend=day_of_week >= 6,
            year_quarter=F.format_string("%04d-%d", F.year(day), F.quarter(day)),
            year_month=year_month(day),
        )
    )


def _padded_name(names: list[str], position: Column) -> Column:
    return F.element_at(F.lit([name.ljust(NAME_WIDTH) for name in names]), position)


def join_date_dimension(
    fact: DataFrame, dim_date: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given date dimension attributes to `fact`, dropping rows with no matching date."""
    return fact.join(F.broadcast(dim_date.select("date_key", *attributes)), "date_key")
