"""Point-in-time join that looks up product or customer attributes as of each fact's date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def as_of_join(facts: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Join each fact to the latest state with the same key and a `day` on or before the fact's.

    State columns are null if there is no match. A state with a null `day` applies from the start of history.

    The inputs are unioned and sorted per key, then states are forward-filled, so each fact matches at most one.
    Reduce both inputs to one row per key and day first, so the date range bounds each window partition's size.
    """
    state = struct(*states.drop(key, "day").columns).alias("_state")
    timeline = states.select(key, "day", state).unionByName(
        facts, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("day", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_is_fact", col("_state").isNull())
        .withColumn("_state", last("_state", ignorenulls=True).over(fill_window))
        .filter("_is_fact")
        .select(*facts.columns, "_state.*")
    )
