"""Row filters."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.where(reduce(and_, [F.col(name).isNotNull() for name in columns]))
