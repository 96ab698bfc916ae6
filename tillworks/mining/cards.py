"""Velocity checks for suspicious payment card usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from tillworks.functions.orders import normalise_card
from tillworks.operators.normalize import filter_dated_orders
from tillworks.scratch import materialize
from tillworks.session import scoped_shuffle_partitions
from tillworks.sources.extracts import read_orders

WINDOW_DAYS = 7


def compute_rolling_card_usage(orders: DataFrame) -> DataFrame:
    """Count distinct orders and customers over a trailing seven-day window, per card and day of use.

    To avoid collecting sets of ids, the distinct count is a running sum of entry and exit events. An id enters
    the window when it appears after a week's absence, and exits a week after it last appeared. Both window
    specs have at most one row per day in each partition, even for a heavily used placeholder card.
    """
    # Each order is unpivoted into two rows: one for its id and one for its customer.
    with scoped_shuffle_partitions(orders.sparkSession, 2 * orders.count()):
        return materialize(_compute_running_counts(orders))


def _compute_running_counts(orders: DataFrame) -> DataFrame:
    card_and_day = {
        "card": normalise_card(col("credit_card")),
        "day": unix_date("order_date"),
    }
    card_orders = (
        filter_dated_orders(orders).withColumns(card_and_day).dropna(subset=["card"])
    )
    occurrences = card_orders.unpivot(
        ["card", "day"], ["id", "customer_id"], "kind", "value"
    ).distinct()

    day = col("day")
    value_window = Window.partitionBy("card", "kind", "value").orderBy("day")
    is_entry = coalesce(day - lag(day).over(value_window) > WINDOW_DAYS, lit(True))
    is_exit = coalesce(lead(day).over(value_window) - day > WINDOW_DAYS, lit(True))

    def build_event(event_day: Column, delta: Column, is_use: bool) -> Column:
        return struct(
            event_day.alias("day"), delta.alias("step"), lit(is_use).alias("is_use")
        )

    def sum_deltas(kind: str) -> Column:
        return F.sum(
            when(
                (col("kind") == kind) & col("value").isNotNull(), col("step")
            ).otherwise(0)
        )

    events = array(
        build_event(day, col("enters").cast("int"), True),
        build_event(day + WINDOW_DAYS, -col("leaves").cast("int"), False),
    )
    daily_deltas = (
        occurrences.withColumns({"enters": is_entry, "leaves": is_exit})
        .select("card", "kind", "value", inline(events))
        .groupBy("card", "day")
        .agg(
            sum_deltas("id").alias("orders"),
            sum_deltas("customer_id").alias("customers"),
            F.max("is_use").alias("is_use"),
        )
    )
    running_window = Window.partitionBy("card").orderBy("day")
    return (
        daily_deltas.withColumns(
            {
                f"{name}_7d": F.sum(name).over(running_window)
                for name in ("orders", "customers")
            }
        )
        .filter("is_use")
        .select(
            "card",
            date_from_unix_date("day").alias("order_date"),
            "orders_7d",
            "customers_7d",
        )
    )


def card_velocity_alerts(
    spark: SparkSession, data_dir: str, *, min_orders: int = 10, min_customers: int = 3
) -> DataFrame:
    """Flag the days on which a card's seven-day usage reaches `min_orders` orders or `min_customers` customers."""
    usage = compute_rolling_card_usage(read_orders(spark, data_dir))
    return usage.filter(
        (usage.orders_7d >= min_orders) | (usage.customers_7d >= min_customers)
    )
