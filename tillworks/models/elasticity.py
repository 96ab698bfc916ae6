"""Estimate price elasticity of demand per category, using Poisson regression with product fixed effects.

    expected orders = product fixed effect x daily seasonality x price ^ category elasticity

Demand is measured in orders, so bulk purchases and mistyped quantities carry no extra weight.
Seasonality is the shop-wide order count for the day, so it also captures growth. The fixed effects drop out of
the likelihood, leaving one parameter per category, identified only by within-product price changes.
Each Newton step updates all categories in a single aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from tillworks.functions.numbers import sum_quantities
from tillworks.operators.as_of import as_of_join
from tillworks.operators.lookup import KeyProfile, lookup_join
from tillworks.operators.normalize import filter_dated_orders, build_product_catalogue
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.sales import get_closing_prices
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_orders, read_table

# A weak prior with mean 0 and standard deviation 3 keeps the estimate finite when data is sparse.
PRIOR_PRECISION = 1 / 9
TOLERANCE = 1e-3
MAX_ITERATIONS = 100


def aggregate_demand_by_price(
    orders: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Aggregate `orders`, `units` and exposure (`season`) per product and `log_price`.

    Exposure is the shop-wide order count while the price was in effect, including days when the product did not
    sell. To avoid generating rows for those days, it is computed as the difference between the reverse cumulative
    order counts at the start of this price and at the start of the next.
    """
    valid_orders = (
        filter_dated_orders(orders)
        .dropna(subset=["product_id"])
        .filter(col("quantity_product") > 0)
    )
    aggregations = [
        count("*").cast("double").alias("orders"),
        sum_quantities(col("quantity_product")).alias("units"),
    ]
    daily_demand = materialize(
        valid_orders.groupBy("product_id", col("order_date").alias("day")).agg(
            *aggregations
        )
    )
    prices = materialize(get_closing_prices(product_history))

    daily_totals = (
        daily_demand.select("day", "orders")
        .union(prices.select("day", lit(0.0)))
        .groupBy("day", (-unix_date("day")).alias("age"))
        .agg(F.sum("orders").alias("orders"))
    )
    by_day_desc = OrderedGroups([], ["age"])
    remaining_orders = by_day_desc.total_before(
        by_day_desc.slice(daily_totals), later=col("orders")
    ).select("day", (col("orders") + col("later")).alias("yet_to_sell"))
    next_remaining = lead("yet_to_sell", default=0.0).over(
        Window.partitionBy("product_id").orderBy("day")
    )
    exposures = lookup_join(
        prices, materialize(remaining_orders), "day", "inner"
    ).withColumn("season", col("yet_to_sell") - next_remaining)
    return (
        as_of_join(daily_demand, prices, "product_id")
        .unionByName(exposures, allowMissingColumns=True)
        .filter(col("price") > 0)
        .groupBy("product_id", log("price").alias("log_price"))
        .agg(*(F.sum(name).alias(name) for name in ("orders", "units", "season")))
    )


def _newton_step(products: DataFrame, longest: float) -> DataFrame:
    """Update each category's `elasticity` by one Newton step, clipped to a magnitude of `longest`.

    `products` has one row per product with its array of price `levels`.
    """

    def weighted_sum(power: int) -> Column:
        def add_term(acc: Column, level: Column) -> Column:
            log_price_ratio = level["log_price"] - col("levels")[0]["log_price"]
            return (
                acc
                + level["season"]
                * exp(col("elasticity") * log_price_ratio)
                * log_price_ratio**power
            )

        return aggregate("levels", lit(0.0), add_term)

    moments = products.withColumns(
        {f"sum_{power}": weighted_sum(power) for power in range(3)}
    )
    mean = col("sum_1") / col("sum_0")
    gradient = col("orders") * (
        col("mean_log_price") - col("levels")[0]["log_price"] - mean
    )
    curvature = (
        F.sum(col("orders") * (col("sum_2") / col("sum_0") - mean**2)) + PRIOR_PRECISION
    )
    step = (F.sum(gradient) - PRIOR_PRECISION * col("elasticity")) / curvature
    return (
        moments.groupBy("category", "elasticity")
        .agg(
            count("*").alias("products"),
            F.sum("orders").cast("long").alias("orders"),
            F.sum("units").alias("units"),
            (sqrt(F.sum(gradient**2) + PRIOR_PRECISION) / curvature).alias(
                "standard_error"
            ),
            greatest(least(step, lit(longest)), lit(-longest)).alias("step"),
        )
        .withColumn("elasticity", col("elasticity") + col("step"))
    )


def fit_category_elasticities(
    orders: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Fit `elasticity` and `standard_error` per category, with counts of repriced `products`, their `orders` and `units`.

    An elasticity of -1.2 means that a 1% price increase reduces orders by 1.2%. The standard error is clustered
    by product, so it does not assume that orders are Poisson distributed.
    """
    price_levels = (
        aggregate_demand_by_price(orders, product_history)
        .groupBy("product_id")
        .agg(
            collect_list(struct("log_price", "season")).alias("levels"),
            F.sum("units").alias("units"),
            F.sum("orders").alias("orders"),
            try_divide(F.sum(col("orders") * col("log_price")), F.sum("orders")).alias(
                "mean_log_price"
            ),
        )
        .filter((size("levels") > 1) & (col("orders") > 0))
    )
    categories = (
        build_product_catalogue(product_history)
        .select("product_id", "category")
        .dropna()
    )
    products = materialize(price_levels.join(categories, "product_id"))
    estimates = products.withColumn("elasticity", lit(0.0))
    profile = KeyProfile(products, "category")
    for iteration in range(MAX_ITERATIONS):
        # Gradually decay the maximum step size to prevent endless oscillation around the optimum.
        fit = materialize(_newton_step(estimates, longest=20 / (10 + iteration)))
        if fit.filter(F.abs("step") > TOLERANCE).isEmpty():
            return fit.select(
                "category",
                "elasticity",
                "standard_error",
                "products",
                "orders",
                "units",
            )
        estimates = lookup_join(
            products,
            fit.select("category", "elasticity"),
            "category",
            "inner",
            profile=profile,
        )
    raise ArithmeticError(
        f"The elasticities have not converged after {MAX_ITERATIONS} steps."
    )


def estimate_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from historical price changes."""
    return fit_category_elasticities(
        read_orders(spark, data_dir), read_table(spark, data_dir, "product_history")
    )
