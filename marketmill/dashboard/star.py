"""Star schema queries: apply slicers and join the fact table to the required dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.dashboard.measures import (
    PRIOR_PERIOD_MEASURES,
    Measure,
    evaluate_measures,
    evaluate_measures_by_grain,
)
from marketmill.dashboard.totals import Grains, get_grain_columns
from marketmill.functions.dates import date_key
from marketmill.operators.joins import splittable_join
from marketmill.warehouse.models import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A gold dimension table, its join key to the fact table, and its attributes for grouping and filtering."""

    table: str
    key: str
    attributes: tuple[str, ...]


DATE_DIM = Dimension(
    "gld_dim_date",
    "date_key",
    (
        "order_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "week",
        "day_name",
        "day_of_week",
        "is_weekend",
        "year_quarter",
        "year_month",
    ),
)
SELLER_DIM = Dimension(
    "gld_dim_sellers",
    "seller_key",
    ("seller_id", "seller_city", "seller_state", "seller_zip", "seller_tier"),
)
PRODUCT_DIM = Dimension(
    "gld_dim_products",
    "product_key",
    ("product_id", "product_category", "product_category_portuguese"),
)
CUSTOMER_DIM = Dimension(
    "gld_dim_customers",
    "customer_key",
    (
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip",
        "customer_segment",
    ),
)
DIMENSIONS = (DATE_DIM, SELLER_DIM, PRODUCT_DIM, CUSTOMER_DIM)


@dataclass(frozen=True)
class Star:
    """A view of the warehouse filtered by slicers, each of which lists an attribute's allowed values.

    A slicer filters its own dimension and the fact table, never other dimensions. Null values never match a slicer.
    """

    warehouse: Warehouse
    slicers: Mapping[str, Sequence[object]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, values in self.slicers.items():
            if isinstance(values, str):
                raise TypeError(
                    f"A slicer takes a list of values, such as {name}=[{values!r}]"
                )

    def sliced(self, **slicers: Sequence[object]) -> "Star":
        """Return a copy with additional slicers, such as `sliced(year=[2018])`. Fact columns are also supported."""
        return Star(self.warehouse, {**self.slicers, **slicers})

    def unsliced(self, dimension: Dimension) -> "Star":
        """Return a copy with the given dimension's slicers removed."""
        remaining_slicers = {
            name: values
            for name, values in self.slicers.items()
            if name not in dimension.attributes
        }
        return Star(self.warehouse, remaining_slicers)

    def measure(self, measures: Sequence[Measure], by: Sequence[str] = ()) -> DataFrame:
        """Evaluate measures grouped by dimension attributes or fact columns."""
        return evaluate_measures(self._facts_for(measures, by), measures, by)

    def measure_at(self, measures: Sequence[Measure], grains: Grains) -> DataFrame:
        """Evaluate measures at several named grains, each with its own attributes or fact columns."""
        return evaluate_measures_by_grain(
            self._facts_for(measures, get_grain_columns(grains)), measures, grains
        )

    def rows_of(self, dimension: Dimension) -> DataFrame:
        """Return the dimension table filtered by its own slicers."""
        return self._filter(
            self.warehouse.table(dimension.table), self._slicers_of(dimension)
        )

    def facts(self, *attributes: str, looking_back: bool = False) -> DataFrame:
        """Return each fact row matching the slicers once, with the requested attributes (null for unmatched keys).

        Only requested or filtered dimensions are joined. Filtered dimensions are joined first to drop rows early.
        If `looking_back` is set, each row is also emitted with its date key shifted one month later and `months_ago` = 1.
        """
        dimension_attributes = {
            name for dimension in DIMENSIONS for name in dimension.attributes
        }
        fact_slicers = [
            name for name in self.slicers if name not in dimension_attributes
        ]
        fact_df = self._filter(self._fact_in_sliced_dates(looking_back), fact_slicers)
        for dimension in sorted(
            DIMENSIONS, key=lambda dimension: not self._slicers_of(dimension)
        ):
            required_attributes = [
                name
                for name in dimension.attributes
                if name in attributes or name in self.slicers
            ]
            if required_attributes:
                fact_df = self._join(fact_df, dimension, required_attributes)
        return fact_df

    def _facts_for(
        self, measures: Sequence[Measure], attributes: Sequence[str]
    ) -> DataFrame:
        return self.facts(
            *attributes,
            looking_back=any(measure in PRIOR_PERIOD_MEASURES for measure in measures),
        )

    def _fact_in_sliced_dates(self, looking_back: bool) -> DataFrame:
        """Read the fact table, converting date slicers to a range predicate so scans can prune other months."""
        if not self._slicers_of(DATE_DIM) and not looking_back:
            return self.warehouse.fact
        start_date, end_date = (
            self.rows_of(DATE_DIM).agg(F.min("order_date"), F.max("order_date")).first()
        )
        if start_date and self._slicers_of(DATE_DIM):
            fact_df = self.warehouse.fact_between(
                start_date - timedelta(days=31 * looking_back), end_date
            )
        else:
            fact_df = self.warehouse.fact
        if not looking_back:
            return fact_df
        shifted_date = F.add_months(
            F.col("order_purchase_timestamp").cast("date"), F.col("months_ago")
        )
        exploded_df = fact_df.withColumn(
            "months_ago", F.explode(F.lit([0, 1]))
        ).withColumn(DATE_DIM.key, date_key(shifted_date))
        return exploded_df.where(
            (F.col("months_ago") == 0)
            | shifted_date.between(F.lit(start_date), F.lit(end_date))
        )

    def _join(
        self, fact_df: DataFrame, dimension: Dimension, attributes: Sequence[str]
    ) -> DataFrame:
        slicers = self._slicers_of(dimension)
        join_type = "inner" if slicers else "left"
        if dimension is DATE_DIM:
            return fact_df.join(
                F.broadcast(self.rows_of(DATE_DIM).select(DATE_DIM.key, *attributes)),
                DATE_DIM.key,
                join_type,
            )
        # Deduplicate dimension keys to prevent join fan-out, taking the minimum of each attribute.
        grouped = self.warehouse.table(dimension.table).groupBy(dimension.key)
        lookup_df = grouped.agg(*[F.min(name).alias(name) for name in attributes])
        return splittable_join(
            fact_df, self._filter(lookup_df, slicers), dimension.key, join_type
        )

    def _slicers_of(self, dimension: Dimension) -> list[str]:
        return [name for name in self.slicers if name in dimension.attributes]

    def _filter(self, df: DataFrame, slicers: Sequence[str]) -> DataFrame:
        for name in slicers:
            df = df.where(F.col(name).isin(list(self.slicers[name])))
        return df
