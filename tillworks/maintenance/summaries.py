"""Refresh the yearly category summary from order changes without re-aggregating all orders.

The stored state is the underlying demand: orders and units per product and year, as loaded. It excludes prices,
so the before and after totals value a repriced product at the same price. Each refresh recomputes the net effect
of the entire change feed from the orders it references, so no change is double-counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from tillworks.functions.numbers import line_amount, money_or_zero, sum_quantities
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import to_typed_orders
from tillworks.operators.versions import is_deletion, get_latest_changes
from tillworks.sources.extracts import read_catalogue, read_table
from tillworks.sources.lake import Lake
from tillworks.sources.tables import Table


def aggregate_demand(
    raw_orders: DataFrame, timestamp_col: str = "landed_at"
) -> DataFrame:
    """Aggregate `orders`, `units` and the `latest` timestamp per product and year."""
    return (
        to_typed_orders(raw_orders, timestamp_col)
        .groupBy("product_id", year("order_date").alias("year"))
        .agg(
            count("*").alias("orders"),
            sum_quantities(col("quantity_product")).alias("units"),
            F.max(timestamp_col).alias("latest"),
        )
    )


def update_demand_incrementally(demand_table: Table, raw_orders: DataFrame) -> None:
    """Append the demand from orders that landed after the table's high watermark."""
    watermark = (
        demand_table.read().agg(unix_micros(F.max("latest"))).first()[0]
        if demand_table.exists()
        else None
    )
    if watermark is None:
        demand_table.replace(aggregate_demand(raw_orders))
    elif not (
        new_orders := raw_orders.filter(
            col("landed_at") > timestamp_micros(lit(watermark))
        )
    ).isEmpty():
        demand_table.append(aggregate_demand(new_orders))


def summarize_with_changes(
    base_demand: DataFrame,
    raw_orders: DataFrame,
    updates: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return orders and sales per year and category, before and after applying the change feed to `base_demand`.

    All loaded rows of a changed order are retracted, and its latest version is added unless it was deleted.
    """
    retractions = aggregate_demand(
        lookup_join(raw_orders, updates.select("id").distinct(), "id", "left_semi")
    )
    additions = aggregate_demand(
        get_latest_changes(updates).filter(~is_deletion()), "changed_at"
    )

    def with_weights(demand: DataFrame, before: int, after: int) -> DataFrame:
        return demand.withColumns({"before": lit(before), "after": lit(after)})

    def sum_sales(state: str) -> Column:
        amount = line_amount(col("price"), col("units"))
        return money_or_zero(
            F.sum(when(col(state) > 0, amount).when(col(state) < 0, -amount))
        )

    weighted_demand = (
        with_weights(base_demand, 1, 1)
        .union(with_weights(retractions, 0, -1))
        .union(with_weights(additions, 0, 1))
    )
    return (
        weighted_demand.join(catalogue, "product_id")
        .groupBy("year", "category")
        .agg(
            *(
                F.sum(col("orders") * col(state)).alias(f"orders_{state}")
                for state in ("before", "after")
            ),
            *(
                sum_sales(state).alias(f"sales_{state}")
                for state in ("before", "after")
            ),
        )
    )


def refresh_category_sales(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Apply corrected, cancelled and new orders to the stored summary, and return the before and after totals."""
    raw_orders, updates = (
        read_table(spark, data_dir, name) for name in ("raw_orders", "order_updates")
    )
    lake = Lake.open(spark, lake_root)
    demand_table = lake.table("loaded_demand")
    summary_table = lake.table("category_sales")
    update_demand_incrementally(demand_table, raw_orders)
    summary_table.replace(
        summarize_with_changes(
            demand_table.read(), raw_orders, updates, read_catalogue(spark, data_dir)
        )
    )
    return summary_table.read()
