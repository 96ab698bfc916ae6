"""Customer reports: lifetime value, RFM scores, cohort retention and country at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    struct,
    trunc,
    when,
    year,
)

from tillworks.defaults import REPORT_DATE
from tillworks.functions.dates import month_index, utc_day
from tillworks.functions.numbers import MONEY_TYPE, money_or_zero
from tillworks.operators.as_of import as_of_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.sales import build_sales_lines
from tillworks.operators.versions import get_max_row_per_key, is_deletion
from tillworks.scratch import materialize
from tillworks.sources.extracts import (
    read_catalogue,
    read_customers,
    read_orders,
    read_table,
)

SCORE_LEVELS = 5


def summarize_customer_lifetimes(
    customers: DataFrame, orders: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each customer's order count, sales, first and last order dates, longest gap and top category.

    Includes customers with no orders. Sales are pre-aggregated by customer, day and category, which bounds
    the rows per customer by the number of days and categories, even for a hot key like the walk-in account.
    """
    daily_category_sales = (
        build_sales_lines(orders, catalogue)
        .dropna(subset=["customer_id"])
        .groupBy("customer_id", "order_date", "category")
        .agg(count("*").alias("orders"), F.sum("amount").alias("sales"))
    )
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("category_orders"), "category")
    )
    customer_stats = (
        daily_category_sales.withColumn(
            "gap", datediff("order_date", previous_order_date)
        )
        .withColumn(
            "category_orders",
            F.sum("orders").over(Window.partitionBy("customer_id", "category")),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("sales").alias("sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max(when(col("gap") > 0, col("gap"))).alias("longest_gap_days"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    return (
        customers.select("customer_id")
        .join(customer_stats, "customer_id", "left")
        .withColumns(
            {"orders": coalesce("orders", lit(0)), "sales": money_or_zero(col("sales"))}
        )
    )


def compute_rfm_scores(
    orders: DataFrame, catalogue: DataFrame, report_day: date
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using orders before `report_day`.

    A score is 1 plus the number of full quintiles of buyers with a strictly worse value, so ties get the same
    score. To avoid ranking every buyer, a small set of score thresholds is computed from a histogram and
    applied to all buyers.
    """
    rfm_df = materialize(
        filter_dated_orders(build_sales_lines(orders, catalogue))
        .dropna(subset=["customer_id", "amount"])
        .filter(col("order_date") < report_day)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_day), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = (
        rfm_df.select(
            *(
                metric.cast(MONEY_TYPE).alias(score_name)
                for score_name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    metric_order = OrderedGroups(["score"], ["merit"])
    thresholds = (
        metric_order.total_before(metric_order.slice(histogram), worse=col("count"))
        .withColumn("buyers", rfm_df.agg(count("*")).scalar())
        .groupBy(
            "score", expr(f"int(1 + {SCORE_LEVELS} * worse div buyers)").alias("level")
        )
        .agg(F.min("merit").alias("least_merit"))
    )
    rfm_with_thresholds = rfm_df.withColumn(
        "thresholds", thresholds.agg(collect_list(struct("*"))).scalar()
    )

    def assign_score(score_name: str, metric: Column) -> Column:
        thresholds_met = F.filter(
            "thresholds",
            lambda threshold: (threshold["score"] == score_name)
            & (threshold["least_merit"] <= metric),
        )
        return array_max(thresholds_met["level"]).alias(score_name)

    return rfm_with_thresholds.select(
        *rfm_df.columns,
        *(assign_score(score_name, metric) for score_name, metric in metrics.items()),
    )


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by first order month."""
    active_months = (
        filter_dated_orders(orders)
        .select("customer_id", trunc("order_date", "month").alias("month"))
        .dropna()
        .distinct()
    )
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    return (
        cohorts.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def orders_by_historical_country(
    orders: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count dated orders by year and the customer's country as of the end of the order date (UTC).

    Each customer's history starts with the country in the serving table and is updated from the change feed.
    The country is null while the customer is deleted. `relocated_orders` counts orders whose historical
    country differs from the customer's current one.
    """
    changes = updates.select(
        col("id").alias("customer_id"),
        utc_day(col("changed_at")).alias("day"),
        when(~is_deletion(), col("country")).alias("country"),
        "changed_at",
        "update_id",
    )
    country_history = (
        get_max_row_per_key(
            changes, ["customer_id", "day"], ["changed_at", "update_id"]
        )
        .select("customer_id", "day", "country")
        .unionByName(
            customers.select("customer_id", "country"), allowMissingColumns=True
        )
    )
    current_countries = get_max_row_per_key(
        country_history, ["customer_id"], ["day"]
    ).select("customer_id", col("country").alias("country_today"))
    daily_order_counts = (
        filter_dated_orders(orders)
        .groupBy("customer_id", col("order_date").alias("day"))
        .count()
    )
    country_changed = ~col("country").eqNullSafe(col("country_today"))
    return (
        as_of_join(daily_order_counts, country_history, "customer_id")
        .join(current_countries, "customer_id", "left")
        .groupBy(year("day").alias("year"), "country")
        .agg(
            F.sum("count").alias("orders"),
            F.sum(when(country_changed, col("count")).otherwise(0)).alias(
                "relocated_orders"
            ),
        )
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchase history of every customer in the serving table."""
    return summarize_customer_lifetimes(
        read_customers(spark, data_dir),
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, report_day: date = REPORT_DATE
) -> DataFrame:
    """Score buyers relative to each other on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir), report_day
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    return retention_by_cohort(read_orders(spark, data_dir))


def orders_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the customer's country at order time, so later address changes do not alter past results."""
    updates = read_table(spark, data_dir, "customer_updates")
    return orders_by_historical_country(
        read_orders(spark, data_dir), read_customers(spark, data_dir), updates
    )
