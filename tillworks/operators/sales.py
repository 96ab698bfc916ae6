"""Join orders to their dimensions and compute sales amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import line_amount, sum_quantities
from tillworks.operators.lookup import KeyProfile, lookup_join
from tillworks.operators.normalize import to_typed_products


def with_dimensions(
    orders: DataFrame, catalogue: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Join orders to products (with join type `how`) and to customers. Orders are profiled for hot keys only once."""
    profile = KeyProfile(orders, "product_id", "customer_id")
    orders_with_products = lookup_join(
        orders, catalogue, "product_id", how, profile=profile
    )
    return lookup_join(orders_with_products, customers, "customer_id", profile=profile)


def build_sales_lines(
    orders: DataFrame,
    catalogue: DataFrame,
    how: str = "inner",
    *,
    customers: DataFrame | None = None
) -> DataFrame:
    """Enrich each order with product attributes, customer attributes if `customers` is given, and its `amount`.

    An inner join keeps only orders whose product is in the catalogue.
    """
    if customers is None:
        lines = lookup_join(orders, catalogue, "product_id", how)
    else:
        lines = with_dimensions(orders, catalogue, customers, how)
    return lines.withColumn(
        "amount", line_amount(col("price"), col("quantity_product"))
    )


def aggregate_product_totals(
    orders: DataFrame, catalogue: DataFrame, *keys: str
) -> DataFrame:
    """Return product attributes, the `orders` count and total `sales` per catalogue product and `keys`.

    Orders are aggregated before the join, so a best seller contributes only a few rows and does not skew it.
    """
    totals = orders.groupBy("product_id", *keys).agg(
        count("*").alias("orders"),
        sum_quantities(col("quantity_product")).alias("units"),
    )
    return totals.join(catalogue, "product_id").withColumn(
        "sales", line_amount(col("price"), col("units"))
    )


def get_closing_prices(product_history: DataFrame) -> DataFrame:
    """Return each product's last `price` for each UTC `day` on which it was loaded. Ties go to the lowest price."""
    price_history = to_typed_products(product_history, "loaded_at").dropna(
        subset=["product_id", "price"]
    )
    latest_first = struct((-unix_micros("loaded_at")).alias("age"), "price")
    by_day = price_history.groupBy("product_id", utc_day(col("loaded_at")).alias("day"))
    return by_day.agg(F.min(latest_first)["price"].alias("price"))
