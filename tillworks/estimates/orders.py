"""Approximate quantiles and heavy hitters for the order feed, computed from bounded-size sketches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillworks.functions.numbers import MONEY_TYPE
from tillworks.operators.lookup import lookup_join
from tillworks.operators.sales import build_sales_lines
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_orders

JOIN_KEYS = ("customer_id", "product_id", "credit_card")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Amounts below this have at most 15 digits and round-trip through a double without losing precision.
MAX_EXACT_DOUBLE_AMOUNT = 1e13


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Return the exact count of priced sales and the approximate `QUANTILES` of their amounts per category.

    The sketch uses doubles. If an estimate is too large for a double to preserve cent precision, a second
    pass looks up the original decimal amount.
    """
    priced_sales = sales.select("category", "amount").dropna(subset=["amount"])
    double_amount = col("amount").cast("double")
    estimates = materialize(
        priced_sales.groupBy("category").agg(
            count("*").alias("orders"),
            percentile_approx(
                double_amount, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    quantiles = {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
    if estimates.filter(
        exists("estimates", lambda estimate: F.abs(estimate) >= MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        return estimates.select(
            "category",
            "orders",
            *(quantiles[name].cast(MONEY_TYPE).alias(name) for name in quantiles)
        )
    # Wrap the category in a struct to make the join null-safe.
    join_key = struct("category").alias("key")
    return (
        lookup_join(
            priced_sales.select(join_key, "amount"),
            estimates.select(join_key, "*"),
            "key",
            "inner",
        )
        .groupBy("category", "orders")
        .agg(
            *(
                F.min(when(double_amount == quantiles[name], col("amount"))).alias(name)
                for name in quantiles
            )
        )
    )


def find_heavy_hitters(df: DataFrame, column_name: str, min_share: float) -> DataFrame:
    """Return the values that account for at least `min_share` of a column's non-null rows.

    A Misra-Gries summary yields at most 1 / `min_share` candidates with no false negatives. A second pass
    counts each candidate, grouping all other values into one bucket, to filter out false positives.
    """
    values = df.select(column_name).dropna()
    candidates = values.freqItems([column_name], min_share).first()[0]
    candidate = when(col(column_name).isin(candidates), col(column_name).cast("string"))
    counts = values.groupBy(candidate.alias("key_value")).agg(
        count("*").alias("estimated_rows")
    )
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return (
        summary.select(
            lit(column_name).alias("column_name"), inline("counts"), "total_rows"
        )
        .dropna(subset=["key_value"])
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value of each category."""
    return estimate_amount_quantiles(
        build_sales_lines(read_orders(spark, data_dir), read_catalogue(spark, data_dir))
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find hot customer, product and card keys in the order feed that would cause join skew."""
    orders = read_orders(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (find_heavy_hitters(orders, key, min_share) for key in JOIN_KEYS),
    )
