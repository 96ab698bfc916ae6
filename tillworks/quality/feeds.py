"""Check the feeds for missing, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    trunc,
    try_subtract,
    unix_micros,
)

from tillworks.functions.dates import utc_day
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.versions import is_deletion
from tillworks.sources.extracts import read_table

MICROS_PER_HOUR = 3_600_000_000


def find_id_gaps(df: DataFrame) -> DataFrame:
    """Return each gap between existing ids as an inclusive range from `first_missing` to `last_missing`."""
    id_order = OrderedGroups([], ["id"])
    ids_with_previous = id_order.last_before(
        id_order.slice(df.select("id").dropna().distinct()), previous=col("id")
    )
    candidate_gaps = ids_with_previous.dropna(subset=["previous"]).select(
        (col("previous") + 1).alias("first_missing"),
        try_subtract("id", lit(1)).alias("last_missing"),
    )
    return candidate_gaps.filter(col("first_missing") <= col("last_missing"))


def summarize_feed_anomalies(changes: DataFrame) -> DataFrame:
    """Count changes, deletions, redeliveries and out-of-order changes per `feed` and UTC event month.

    A change is out of order if one with a lower `update_id` has a later event time. `max_delay_hours` is the
    largest such delay, and therefore the minimum lateness that a consumer would have had to allow.
    """
    distinct_changes = changes.groupBy(
        "feed", "update_id", "changed_at", is_deletion().alias("deleted")
    ).count()
    arrival_order = OrderedGroups(["feed"], ["update_id"])
    event_micros = unix_micros("changed_at")
    delay_micros = greatest(col("newest_seen") - event_micros, lit(0))
    return (
        arrival_order.greatest_before(
            arrival_order.slice(distinct_changes), newest_seen=event_micros
        )
        .groupBy(
            "feed", trunc(utc_day(col("changed_at")), "month").alias("month_start")
        )
        .agg(
            count("*").alias("changes"),
            count_if("deleted").alias("deletions"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if(delay_micros > 0).alias("out_of_order"),
            (F.max(delay_micros) / MICROS_PER_HOUR).alias("max_delay_hours"),
        )
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order id ranges missing from the raw zone. A large gap suggests a missing file."""
    return find_id_gaps(read_table(spark, data_dir, "raw_orders"))


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order and customer change feeds for duplicate and late-arriving events."""
    order_updates, customer_updates = (
        read_table(spark, data_dir, name).select(
            lit(name).alias("feed"), "update_id", "changed_at", "change_type"
        )
        for name in ("order_updates", "customer_updates")
    )
    return summarize_feed_anomalies(order_updates.unionByName(customer_updates))
