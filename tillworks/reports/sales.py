"""Sales reports by period, country, category and customer demographics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    grouping_id,
    last_day,
    trunc,
    when,
    year,
)

from tillworks.functions.dates import completed_years, month_index, utc_day
from tillworks.functions.numbers import line_amount, money_or_zero, sum_quantities
from tillworks.operators.as_of import as_of_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.sales import (
    get_closing_prices,
    aggregate_product_totals,
    build_sales_lines,
)
from tillworks.sources.extracts import (
    read_catalogue,
    read_customers,
    read_orders,
    read_table,
)

CUBE_DIMENSIONS = ("year", "country", "category", "cash_or_card")
# Ages above this are assumed to come from a placeholder birth date.
MAX_AGE = 109


def cube(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping ID bitmask (8 for the first dimension down to 1 for the last), which distinguishes
    subtotals from actual nulls. Orders are pre-aggregated so that the 16x expansion applies only to aggregated rows.
    """
    countries = customers.select("customer_id", "country")
    pre_aggregated = (
        build_sales_lines(orders, catalogue, customers=countries)
        .withColumn("year", year("order_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("orders"),
            sum_quantities(col("quantity_product")).alias("units"),
            F.sum("amount").alias("sales"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", "units", "sales")]
    subtotals = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    return subtotals.select(
        "rolled_up", *CUBE_DIMENSIONS, "orders", col("units").cast("bigint"), "sales"
    )


def category_growth(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return sales, year-to-date sales and year-over-year growth for each category and month with sales.

    Growth is null unless sales in the same month of the prior year were positive.
    """
    orders_with_month = orders.withColumn("month_start", trunc("order_date", "month"))
    monthly_sales = (
        aggregate_product_totals(orders_with_month, catalogue, "month_start")
        .dropna(subset=["month_start", "sales"])
        .groupBy("category", "month_start")
        .agg(F.sum("sales").alias("sales"))
    )
    month = month_index(col("month_start"))
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(month)
    prior_year_window = (
        Window.partitionBy("category").orderBy(month).rangeBetween(-12, -12)
    )
    prior_sales = col("sales_prior_year")
    return monthly_sales.withColumn(
        "sales_prior_year", F.sum("sales").over(prior_year_window)
    ).select(
        "category",
        "month_start",
        "sales",
        F.sum("sales").over(ytd_window).alias("sales_year_to_date"),
        prior_sales,
        when(
            prior_sales > 0,
            (col("sales") - prior_sales).cast("double") / prior_sales.cast("double"),
        ).alias("growth"),
    )


def sales_by_demographics(
    orders: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers and sales by gender and ten-year `age_band` as of the order date.

    The band is null where the age is unknown or implausible.
    """
    demographics = customers.select("customer_id", "gender", "birthday")
    sales_lines = build_sales_lines(orders, catalogue, customers=demographics)
    age = col("age")
    return (
        sales_lines.withColumn(
            "age", completed_years(col("birthday"), col("order_date"))
        )
        .groupBy(
            "gender", when(age.between(0, MAX_AGE), age - age % 10).alias("age_band")
        )
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("amount").alias("sales"),
        )
    )


def sales_at_as_of_prices(orders: DataFrame, product_history: DataFrame) -> DataFrame:
    """Aggregate sales by product and year, using the price in effect at the end of each order date.

    Orders from before a product's first load have no price and are counted as `unpriced_orders`.
    """
    daily_totals = (
        filter_dated_orders(orders)
        .dropna(subset=["product_id"])
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(
            count("*").alias("orders"),
            sum_quantities(col("quantity_product")).alias("units"),
        )
    )
    priced = as_of_join(daily_totals, get_closing_prices(product_history), "product_id")
    return priced.groupBy("product_id", year("day").alias("year")).agg(
        F.sum("orders").alias("orders"),
        F.sum(when(col("price").isNull(), col("orders")).otherwise(0)).alias(
            "unpriced_orders"
        ),
        F.sum(line_amount(col("price"), col("units"))).alias("sales"),
    )


def compute_restatements(
    orders: DataFrame, catalogue: DataFrame, closing_days: int
) -> DataFrame:
    """Aggregate orders and sales by order month, split by whether they arrived before or after month-end close.

    A month closes at the end of the UTC day that falls `closing_days` after its last day.
    """
    is_late = datediff(utc_day(col("landed_at")), last_day("order_date")) > closing_days
    flagged_orders = orders.withColumns(
        {"month_start": trunc("order_date", "month"), "is_late": is_late}
    )
    totals = aggregate_product_totals(
        flagged_orders, catalogue, "month_start", "is_late"
    ).dropna(subset=["month_start"])

    def build_aggregates(condition: Column, suffix: str) -> list[Column]:
        return [
            F.sum(when(condition, col("orders")).otherwise(0)).alias(
                f"orders_{suffix}"
            ),
            money_or_zero(F.sum(when(condition, col("sales")))).alias(
                f"sales_{suffix}"
            ),
        ]

    late = col("is_late")
    return totals.groupBy("month_start").agg(
        *build_aggregates(~late, "at_close"), *build_aggregates(late, "after_close")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, country, category and payment method, including all subtotals."""
    return cube(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_customers(spark, data_dir),
    )


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and year-over-year growth for each category."""
    return category_growth(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir)
    )


def sales_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by customer gender and age band."""
    return sales_by_demographics(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_customers(spark, data_dir),
    )


def sales_at_order_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales using prices as of the order date rather than current prices."""
    return sales_at_as_of_prices(
        read_orders(spark, data_dir), read_table(spark, data_dir, "product_history")
    )


def late_sales_restatements(
    spark: SparkSession, data_dir: str, *, closing_days: int = 14
) -> DataFrame:
    """Report how much late-arriving orders have changed each month's sales since month-end close."""
    return compute_restatements(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir), closing_days
    )
