"""Delivery lead time and order backlog reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.sources.extracts import read_customers, read_orders


def lead_time_statistics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return total and undelivered order counts and mean, median and p95 lead time per country and order year.

    An order counts as `timed` if it has both dates and was not delivered before it was placed. Percentiles are
    exact, without interpolation, and are computed from a histogram of whole days to avoid sorting each
    group's orders.
    """
    orders_with_country = lookup_join(
        orders, customers.select("customer_id", "country"), "customer_id"
    )
    lead_time_days = datediff("delivery_date", "order_date")
    histogram = orders_with_country.groupBy(
        "country",
        year("order_date").alias("year"),
        when(lead_time_days >= 0, lead_time_days).alias("days"),
    ).agg(
        count("*").alias("orders"),
        count_if(col("is_delivered") == 0).alias("undelivered"),
        count_if(lead_time_days >= 0).alias("timed"),
    )
    country_year_window = Window.partitionBy("country", "year")
    cumulative_counts = histogram.withColumns(
        {
            "no_slower": F.sum("timed").over(country_year_window.orderBy("days")),
            "all_timed": F.sum("timed").over(country_year_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_slower") * 100 >= col("all_timed") * percent, col("days"))
        )

    return cumulative_counts.groupBy("country", "year").agg(
        *(F.sum(name).alias(name) for name in ("orders", "undelivered", "timed")),
        try_divide(F.sum(col("days") * col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
    )


def daily_backlog(
    orders: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count orders placed, delivered and open at end of day for each country and day in the period.

    Each order produces one placement event and at most one delivery event. The backlog is the running total
    of placements minus deliveries, which avoids exploding orders into one row per open day. Orders whose
    delivery date is unparseable or precedes the order date are excluded because their close date is unknown.
    """
    is_open_or_valid_delivery = (col("is_delivered") == 0) | (
        col("delivery_date") >= col("order_date")
    )
    customer_countries = customers.select("customer_id", "country")
    orders_with_country = lookup_join(
        filter_dated_orders(orders).filter(is_open_or_valid_delivery),
        customer_countries,
        "customer_id",
        profile=orders,
    )

    def build_event(day: Column, placed: int, delivered: int) -> Column:
        return struct(
            day.alias("day"),
            lit(placed).alias("placed"),
            lit(delivered).alias("delivered"),
        )

    # The zero-count event gives every country a row on `first_day`, so days without events can be forward-filled.
    events = array(
        build_event(col("order_date"), 1, 0),
        build_event(col("delivery_date"), 0, 1),
        build_event(lit(first_day), 0, 0),
    )
    country_window = Window.partitionBy("country").orderBy("day")
    backlog = (
        orders_with_country.select("country", inline(events))
        .filter(col("day") <= last_day)
        .groupBy("country", "day")
        .agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
        .withColumn(
            "open_orders", F.sum(col("placed") - col("delivered")).over(country_window)
        )
        .withColumn(
            "quiet_until", coalesce(lead("day").over(country_window) - 1, lit(last_day))
        )
        .filter(col("day") >= first_day)
        .withColumn("report_day", explode(sequence("day", "quiet_until")))
    )
    is_forward_filled = col("report_day") > col("day")
    count_cols = [
        when(is_forward_filled, 0).otherwise(col(name)).alias(name)
        for name in ("placed", "delivered")
    ]
    return backlog.select("country", "report_day", *count_cols, "open_orders")


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lead times and undelivered orders by country and year."""
    return lead_time_statistics(
        read_orders(spark, data_dir), read_customers(spark, data_dir)
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Report the daily open order backlog by country."""
    return daily_backlog(
        read_orders(spark, data_dir),
        read_customers(spark, data_dir),
        first_day,
        last_day,
    )
