"""Match undelivered orders with delivery notices from a second stream.

A stream-stream join is unsuitable: without a watermark it never emits unmatched orders, and it would pair every
version of a frequently resent order with every notice. Instead, both streams are written to one event table (the
timeline), and each micro-batch recomputes the orders it may have affected.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, nvl2, unix_micros, when

from tillworks.operators.lookup import lookup_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.versions import is_deletion
from tillworks.scratch import materialize
from tillworks.sources.tables import AggregateTable
from tillworks.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    create_empty_dataframe,
)

PERIOD = timedelta(days=28)


def delivery_events(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Union orders that landed undelivered and updates that report a delivery as `id`, `at` and `is_notice` rows."""
    undelivered_df = raw_orders.filter(
        raw_orders.id.isNotNull() & raw_orders.delivery_date.isNull()
    )
    notices_df = updates.filter(~is_deletion() & updates.delivery_date.isNotNull())
    return undelivered_df.select(
        "id", col("landed_at").alias("at"), lit(False).alias("is_notice")
    ).union(notices_df.select("id", "changed_at", lit(True)))


def match_delivery_confirmations(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Match each undelivered order to the first notice, if any, between its landing time and the deadline.

    `events` must already be deduplicated.
    """
    ordered_groups = OrderedGroups(["id"], ["at", "is_notice"])
    with_next_notice_df = ordered_groups.first_after(
        ordered_groups.slice(events), next_notice=when(col("is_notice"), col("at"))
    )
    is_within_deadline = unix_micros("next_notice") - unix_micros(
        "at"
    ) <= deadline // timedelta(microseconds=1)
    return with_next_notice_df.filter(~col("is_notice")).select(
        "id",
        col("at").alias("landed_at"),
        when(is_within_deadline, col("next_notice")).alias("confirmed_at"),
    )


def match_batch(
    batch: DataFrame,
    tag: str,
    timeline: AggregateTable,
    results: AggregateTable,
    deadline: timedelta,
) -> None:
    """Store a micro-batch of events and recompute matches for orders within the deadline of them. Idempotent.

    The timeline is partitioned into periods at least as long as the deadline, so only the batch's partitions and
    adjacent ones are read. Matching an order against only some of its notices is safe, because the results table
    keeps the earliest confirmation.
    """
    period = floor(
        unix_micros("at") / (max(deadline, PERIOD) // timedelta(microseconds=1))
    )
    new_events_df = materialize(batch.distinct().withColumn("period", period))
    batch_periods = new_events_df.agg(collect_set("period")).first()[0]
    if not batch_periods:
        return
    timeline.merge(new_events_df, tag)
    candidates_df = timeline.read().filter(
        col("period").isin(
            {
                batch_period + offset
                for batch_period in batch_periods
                for offset in (-1, 0, 1)
            }
        )
    )
    affected_df = lookup_join(
        candidates_df.drop("period"),
        new_events_df.select("id").distinct(),
        "id",
        "left_semi",
    )
    results.merge(match_delivery_confirmations(affected_df.distinct(), deadline), tag)


def earliest_confirmations(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("id", "landed_at").agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


def stream_delivery_confirmations(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions | None = None,
    deadline_hours: int = 14 * 24
) -> DataFrame:
    """Track whether each order that landed undelivered received a delivery notice within the deadline.

    Orders and notices may arrive in either order and arbitrarily late.
    """
    job = StreamingJob(spark, "delivery_confirmations", data_dir, options)
    deadline = timedelta(hours=deadline_hours)
    timeline = job.lake.folded_table("delivery_events", partition="period")
    results = job.lake.folded_table(job.name, fold=earliest_confirmations)
    events = delivery_events(job.follow("raw_orders"), job.follow("order_updates"))
    job.run_batches(
        events,
        partial(match_batch, timeline=timeline, results=results, deadline=deadline),
    )
    if not results.exists():
        results.replace(
            match_delivery_confirmations(
                create_empty_dataframe(spark, events.schema), deadline
            )
        )
    return results.read().withColumn(
        "status", nvl2("confirmed_at", lit("confirmed"), lit("unconfirmed"))
    )
