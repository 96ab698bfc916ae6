"""Running totals and lag/lead lookups within groups of any size.

A standard window sends a whole group to one task, which fails for skewed keys (the walk-in account, a best
seller) or a global ranking. Here the rows are first range-partitioned into slices of about equal size.
Windows run within each slice, and the carry-over from the group's preceding slices is merged in afterwards.
Only one group can span each slice boundary, so there are always fewer carry-over rows than slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions

SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-safe window operations over rows grouped by `keys` (empty for global) and sorted ascending by `order`.

    `keys` and `order` together must uniquely identify a row. Call `slice` once, then any of the other methods on
    its result, which may be filtered in between.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id. Range boundaries are sampled, so the result is materialized to keep ids stable."""
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        return materialize(partitioned.withColumn(SLICE, spark_partition_id()))

    def total_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named expression with its sum over the group's preceding rows, or 0 if there are none."""

        def add(within_slice: Column, carry_over: Column) -> Column:
            return coalesce(within_slice + carry_over, within_slice, carry_over, lit(0))

        return self._scan(sliced, values, F.sum, add, asc)

    def greatest_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named expression with its maximum over the group's preceding rows."""
        return self._scan(sliced, values, F.max, greatest, asc)

    def last_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named expression with its last non-null value in the group's preceding rows."""
        return self._nearest(sliced, values, F.max, asc)

    def first_after(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named expression with its first non-null value in the group's following rows."""
        return self._nearest(sliced, values, F.min, desc)

    def _nearest(
        self,
        sliced: DataFrame,
        values: dict[str, Column],
        aggregate: Callable,
        direction: Callable,
    ) -> DataFrame:
        sortable_values = {
            name: when(
                value.isNotNull(),
                struct(struct(*self.order).alias("place"), value.alias("value")),
            )
            for name, value in values.items()
        }
        scanned = self._scan(sliced, sortable_values, aggregate, coalesce, direction)
        return scanned.withColumns({name: col(name)["value"] for name in values})

    def _scan(
        self,
        sliced: DataFrame,
        values: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        frame = (Window.unboundedPreceding, -1)
        row_window = (
            Window.partitionBy(*self.keys, SLICE)
            .orderBy(*map(direction, self.order))
            .rowsBetween(*frame)
        )
        slice_window = (
            Window.partitionBy(*self.keys).orderBy(direction(SLICE)).rowsBetween(*frame)
        )
        slice_keys = [*self.keys, SLICE]

        slice_aggs = sliced.groupBy(*slice_keys).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        carry_cols = [
            aggregate(col(name)).over(slice_window).alias(name) for name in values
        ]
        carry_df = (
            slice_aggs.select(
                *slice_keys,
                *carry_cols,
                count(SLICE).over(slice_window).alias("_slices_passed")
            )
            .filter(col("_slices_passed") > 0)
            .select(struct(*slice_keys, *values).alias("_carry"))
        )

        carry = col("_carry")
        scanned = sliced.withColumns(
            {name: aggregate(value).over(row_window) for name, value in values.items()}
        )
        return (
            scanned.join(
                broadcast(carry_df),
                [col(name).eqNullSafe(carry[name]) for name in slice_keys],
                "left",
            )
            .withColumns({name: combine(col(name), carry[name]) for name in values})
            .drop("_carry")
        )
