"""Approximate distinct buyer counts. Unlike exact counts, sketches can be merged without rescanning the orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.pairs import generate_pairs_within_groups
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_customers, read_orders
from tillworks.sources.lake import Lake

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# 2^13 retained hashes take about 64 KiB and give a standard error of 1.1%.
THETA_LOG_ENTRIES = 13
SKETCHES_PER_TILE = 16


def monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the exact `orders` count and a HyperLogLog `sketch` of buyers per country and `month` (yyyy-MM)."""
    valid_orders = filter_dated_orders(orders).dropna(subset=["customer_id"])
    return (
        lookup_join(
            valid_orders,
            customers.select("customer_id", "country"),
            "customer_id",
            profile=orders,
        )
        .groupBy("country", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("sketch"),
        )
        .withColumn("month", substring(col("month").cast("string"), 1, 7))
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into order counts and estimated buyers per country for each month, year and 'all'."""
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_category_overlap(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate the number of buyers in the intersection and union of each pair of categories.

    Orders are aggregated into one theta sketch per category, so pairs are built from sketches, not customer rows.
    """
    categories = catalogue.select("product_id", "category").dropna()
    sketches = materialize(
        lookup_join(
            orders.dropna(subset=["customer_id"]), categories, "product_id", "inner"
        )
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", THETA_LOG_ENTRIES).alias("buyers"))
    )
    pairs = generate_pairs_within_groups(
        sketches.withColumn("shop", lit(0)), ["shop"], "category", SKETCHES_PER_TILE
    )
    return pairs.select(
        col("a.category").alias("category_a"),
        col("b.category").alias("category_b"),
        theta_sketch_estimate(theta_intersection("a.buyers", "b.buyers")).alias(
            "shared_buyers"
        ),
        theta_sketch_estimate(
            theta_union("a.buyers", "b.buyers", THETA_LOG_ENTRIES)
        ).alias("either_buyers"),
    ).withColumn("shared_buyers", least("shared_buyers", "either_buyers"))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Store a buyer sketch per country and month, then estimate distinct buyers per period from the sketches."""
    table = Lake.open(spark, lake_root).table("monthly_buyer_sketches")
    table.replace(
        monthly_buyer_sketches(
            read_orders(spark, data_dir), read_customers(spark, data_dir)
        )
    )
    return estimate_buyers_by_period(table.read())


def approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate buyer overlap between categories for cross-selling."""
    return estimate_category_overlap(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir)
    )
