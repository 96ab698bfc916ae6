"""Deduplicate rows by key.

These operators use aggregations rather than windows, so each task partially aggregates its rows before the
shuffle and a hot key with a billion duplicates costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

CONFLICTING = "conflicting"


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row that sorts highest by `order_by` for each key, plus any `extra_aggs`. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    original_cols = [
        col(name) if name in keys else col("_row")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(*original_cols, *grouped.drop(*keys, "_row").columns)


def max_by_precedence(value: Column, *order_by: str | Column) -> Column:
    """Return an aggregate for `value` in the row that sorts highest by `order_by`. Ties go to the largest value."""
    return F.max(struct(*order_by, value.alias("value")))["value"]


def differing_fields(new: Column, old: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two record versions, using null-safe equality."""
    return concat_ws(
        ",", *(when(~new[name].eqNullSafe(old[name]), name) for name in field_names)
    )


def get_latest_changes(change_feed: DataFrame) -> DataFrame:
    """Return the latest change per id by event time, regardless of late or duplicate delivery."""
    return get_max_row_per_key(change_feed, ["id"], ["changed_at", "update_id"])


def is_deletion() -> Column:
    """Return a condition that matches delete events in a change feed."""
    return col("change_type") == "delete"


def deduplicate_and_flag_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with `conflicting` set to true if the key's rows are not all identical."""
    record = struct(*df.drop(key).columns)
    min_max_df = df.groupBy(key).agg(
        F.min(record).alias("least"), F.max(record).alias("greatest")
    )
    return min_max_df.select(
        key, "least.*", (col("least") != col("greatest")).alias(CONFLICTING)
    )
