"""The three headline KPIs: orders by country, sales by category and sales by payment method.

The serving tables do not enforce key constraints, so the KPIs count an order once per matching customer or
product row. To avoid join fan-out, each side is pre-aggregated by its join key and the aggregates are
multiplied. This gives the same results and stays efficient when either or both sides are skewed.

`orders` may be typed or staged orders, and `products` is the catalogue with all columns as strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
)

from tillworks.functions.dates import year_of
from tillworks.functions.numbers import line_amount, sum_quantities
from tillworks.operators.normalize import to_typed_products
from tillworks.sources.extracts import read_orders, read_table


def aggregate_product_listings(products: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count (`listings`) and total price (`price_sum`) per product id and `group_cols`."""
    grouped_products = to_typed_products(products).groupBy("product_id", *group_cols)
    return grouped_products.agg(
        count("*").alias("listings"), F.sum("price").alias("price_sum")
    )


def count_customer_country_records(customers: DataFrame) -> DataFrame:
    """Return the row count (`records`) per customer id and country."""
    return customers.groupBy(col("id").alias("customer_id"), "country").agg(
        count("*").alias("records")
    )


def _aggregate_yearly_demand(orders: DataFrame, *group_cols: str) -> DataFrame:
    grouped_orders = orders.groupBy(
        "product_id", year_of(col("order_date")).alias("year"), *group_cols
    )
    return grouped_orders.agg(
        count("id").alias("orders"),
        sum_quantities(col("quantity_product")).alias("units"),
    )


def _aggregate_yearly_sales(
    demand: DataFrame, listings: DataFrame, group_col: str
) -> DataFrame:
    return (
        demand.join(listings, "product_id")
        .groupBy("year", group_col)
        .agg(
            F.sum(col("orders") * col("listings")).alias("orders"),
            F.sum(line_amount(col("price_sum"), col("units"))).alias("sales"),
        )
    )


def count_orders_by_customer(orders: DataFrame) -> DataFrame:
    """Count rows with a non-null order id per customer id."""
    return orders.groupBy("customer_id").agg(count("id").alias("orders"))


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders with a non-null id per customer country. Unmatched orders count under a null country."""
    joined_counts = count_orders_by_customer(orders).join(
        count_customer_country_records(customers), "customer_id", "left"
    )
    pair_count = col("orders") * coalesce("records", lit(1))
    return joined_counts.groupBy("country").agg(F.sum(pair_count).alias("orders"))


def category_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return `orders` and `sales` per year and category, excluding orders with no matching product."""
    return _aggregate_yearly_sales(
        _aggregate_yearly_demand(orders),
        aggregate_product_listings(products, "category"),
        "category",
    )


def payment_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return `orders` and `sales` per year and payment method, excluding orders with no matching product."""
    return _aggregate_yearly_sales(
        _aggregate_yearly_demand(orders, "cash_or_card"),
        aggregate_product_listings(products),
        "cash_or_card",
    )


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return `orders` and `sales` per year and catalogue product."""
    return _aggregate_yearly_sales(
        _aggregate_yearly_demand(orders),
        aggregate_product_listings(products),
        "product_id",
    )


def all_kpis(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Union the three KPIs into one DataFrame with columns `report`, `year`, `label`, `orders` and `sales`."""

    def format_kpi(report_name: str, kpi_df: DataFrame, label_col: str) -> DataFrame:
        return kpi_df.withColumnRenamed(label_col, "label").select(
            lit(report_name).alias("report"), "*"
        )

    return (
        format_kpi("category", category_sales(orders, products), "category")
        .unionByName(
            format_kpi("payment", payment_sales(orders, products), "cash_or_card")
        )
        .unionByName(
            format_kpi("country", orders_by_country(orders, customers), "country"),
            allowMissingColumns=True,
        )
    )


def country_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `country` and `orders`, sorted by order count, descending."""
    return orders_by_country(orders, customers).orderBy(
        desc("orders"), asc_nulls_last("country")
    )


def category_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return `year`, `category`, `quantity` and `sales`, earliest year first. `quantity` counts orders, not units."""
    kpi_df = category_sales(orders, products).withColumnRenamed("orders", "quantity")
    return kpi_df.orderBy(
        asc_nulls_last("year"), desc_nulls_first("sales"), asc_nulls_last("category")
    )


def payment_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return `year`, `cash_or_card` and `sales`, latest year first."""
    kpi_df = payment_sales(orders, products).drop("orders")
    return kpi_df.orderBy(
        desc_nulls_first("year"), desc_nulls_first("sales"), "cash_or_card"
    )


def kpi_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by order count."""
    return country_report(
        read_orders(spark, data_dir), read_table(spark, data_dir, "raw_customers")
    )


def kpi_category_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's categories by sales."""
    return category_report(
        read_orders(spark, data_dir), read_table(spark, data_dir, "raw_products")
    )


def kpi_payment_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's payment methods by sales."""
    return payment_report(
        read_orders(spark, data_dir), read_table(spark, data_dir, "raw_products")
    )
