"""Forecast monthly demand with a linear trend and multiplicative seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    month,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillworks.functions.dates import month_index
from tillworks.operators.sales import aggregate_product_totals
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_orders

# Prior strength for seasonal smoothing. A category's own seasonality gets the same weight as the overall
# seasonality once the category has about this many historical orders in a calendar month.
SEASON_PRIOR_ORDERS = 500


def _count_monthly_orders(
    orders: DataFrame, catalogue: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count `actual_orders` per category and month, filling gaps with zero. `step` is the zero-based month index."""
    first_month = lit(date(first_year, 1, 1))
    num_months = 12 * (last_year - first_year + 1)
    step = (month_index(col("order_date")) - month_index(first_month)).alias("step")
    monthly_counts = (
        aggregate_product_totals(
            orders.select("*", step), catalogue.dropna(subset=["category"]), "step"
        )
        .filter(col("step").between(0, num_months - 1))
        .groupBy("category", "step")
        .agg(F.sum("orders").alias("orders"))
        .groupBy("category")
        .agg(map_from_entries(collect_list(struct("step", "orders"))).alias("series"))
    )
    return monthly_counts.withColumn(
        "step", explode(sequence(lit(0), lit(num_months - 1)))
    ).select(
        "category",
        "step",
        add_months(first_month, "step").alias("month_start"),
        coalesce(try_element_at("series", "step"), lit(0)).alias("actual_orders"),
    )


def forecast_monthly_orders(
    orders: DataFrame, catalogue: DataFrame, year: int, history_years: int
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` per category and month of `year`, fitted on the preceding years.

    Each category's trend is a linear fit to its yearly means, so seasonality cannot bias the slope. Its seasonal
    factors are the ratios of actual orders to the trend, shrunk towards the overall factors when data is sparse.
    """
    step = col("step")
    is_history = F.year("month_start") < year
    observed = when(is_history, col("actual_orders"))
    mid_year = when(is_history, step - step % 12 + 5.5)
    category_window = Window.partitionBy("category")
    slope = coalesce(regr_slope(observed, mid_year).over(category_window), lit(0.0))
    trend = avg(observed).over(category_window) + slope * (
        step - avg(mid_year).over(category_window)
    )
    with_trend = materialize(
        _count_monthly_orders(orders, catalogue, year - history_years, year)
        .withColumns(
            {
                "trend": greatest(trend, lit(0.0)),
                "history": F.sum(observed).over(category_window),
            }
        )
        .withColumn("month", month("month_start"))
        .filter(col("history") > 0)
    )

    expected = when(is_history, col("trend"))
    overall_factors = with_trend.groupBy("month").agg(
        (F.sum(observed) / F.sum(expected)).alias("shop_factor")
    )
    month_window = Window.partitionBy("category", "month")
    seasonal_factor = (
        F.sum(observed).over(month_window) + SEASON_PRIOR_ORDERS * col("shop_factor")
    ) / (F.sum(expected).over(month_window) + SEASON_PRIOR_ORDERS)
    forecast = with_trend.join(overall_factors, "month").withColumn(
        "forecast_orders", col("trend") * seasonal_factor
    )
    return forecast.filter(~is_history).select(
        "category", "month_start", "actual_orders", "forecast_orders"
    )


def forecast_category_orders(
    spark: SparkSession, data_dir: str, *, year: int = 2024, history_years: int = 3
) -> DataFrame:
    """Forecast a year's monthly orders for each category."""
    return forecast_monthly_orders(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        year,
        history_years,
    )
