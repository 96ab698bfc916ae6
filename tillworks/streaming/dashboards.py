"""Running aggregates over the order stream, each stored in a table for dashboards.

Each micro-batch is pre-aggregated by its join key before joining a dimension, avoiding skew even as hot keys change.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    window,
)

from tillworks.functions.dates import utc_day
from tillworks.operators.normalize import filter_dated_orders, to_typed_orders
from tillworks.reports.kpis import category_sales
from tillworks.schemas import ORDERS
from tillworks.sources.extracts import read_customers, read_table
from tillworks.streaming.runtime import StreamingJob, StreamOptions


def landing_quality(
    orders: DataFrame, late_after_days: int, alert_above_percent: int
) -> DataFrame:
    """Count total, invalid (missing a required value) and late rows per UTC landing day, and add an alert flag."""
    is_missing_required = array_contains(
        array(
            *(col(column.name).isNull() for column in ORDERS.columns if column.required)
        ),
        True,
    )
    lag_days = datediff("landing_day", "order_date")
    return (
        orders.withColumn("landing_day", utc_day(col("landed_at")))
        .groupBy("landing_day")
        .agg(
            count("*").alias("row_count"),
            count_if(is_missing_required).alias("invalid_rows"),
            count_if(lag_days > late_after_days).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
        )
        .withColumn(
            "alert", col("invalid_rows") * 100 > col("row_count") * alert_above_percent
        )
    )


def make_sum_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by `keys` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def weekly_orders(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Count orders and card orders per country and sliding seven-day window.

    Orders are pre-aggregated to at most one row per customer and day before the join.
    """
    counts = [count("*").alias("orders"), count("credit_card").alias("card_orders")]
    with_country_df = (
        filter_dated_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(*counts)
        .join(countries, "customer_id", "left")
    )
    daily_df = make_sum_aggregator("order_date", "country")(
        with_country_df.drop("customer_id")
    )
    weekly_window = window(col("order_date").cast("timestamp_ntz"), "7 days", "1 day")
    windowed_df = daily_df.select(
        weekly_window["start"].cast("date").alias("window_start"),
        "country",
        "orders",
        "card_orders",
    )
    return make_sum_aggregator("window_start", "country")(windowed_df)


def stream_category_sales(
    spark: SparkSession, data_dir: str, *, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain the yearly category sales KPI. Late orders update the year in which they were placed."""

    def aggregate_batch(orders: DataFrame) -> DataFrame:
        return category_sales(orders, products).withColumnRenamed("orders", "quantity")

    job = StreamingJob(spark, "live_category_sales", data_dir, options)
    products = read_table(spark, data_dir, "raw_products")
    totals_table = job.lake.folded_table(
        job.name, fold=make_sum_aggregator("year", "category")
    )
    return job.keep_current(
        totals_table, to_typed_orders(job.follow("raw_orders")), aggregate_batch
    )


def stream_weekly_orders_by_country(
    spark: SparkSession, data_dir: str, *, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain order and card order counts per country over a seven-day window that slides daily."""
    job = StreamingJob(spark, "weekly_orders_by_country", data_dir, options)
    countries = read_customers(spark, data_dir).select("customer_id", "country")
    totals_table = job.lake.folded_table(
        job.name, fold=make_sum_aggregator("window_start", "country")
    )
    return job.keep_current(
        totals_table,
        to_typed_orders(job.follow("raw_orders")),
        partial(weekly_orders, countries=countries),
    )


def stream_landing_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions | None = None,
    late_after_days: int = 30,
    alert_above_percent: int = 5,
) -> DataFrame:
    """Maintain a daily data quality report for the order feed, flagging days with a high share of invalid rows."""
    job = StreamingJob(spark, "landing_quality", data_dir, options)
    daily_metrics_df = landing_quality(
        to_typed_orders(job.follow("raw_orders"), "landed_at"),
        late_after_days,
        alert_above_percent,
    )
    return job.keep_current(
        job.lake.keyed_table(job.name, "landing_day"), daily_metrics_df
    )
