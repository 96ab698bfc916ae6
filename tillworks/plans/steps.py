"""Individual load and KPI steps that run in isolation against the source tables.

Use these to debug a metric by comparing a transformation's input and output row by row. They use the same
expressions as the jobs and do not write any data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first

from tillworks.defaults import RUN_TIME
from tillworks.functions.dates import is_invalid_date, iso_day, year_of
from tillworks.functions.numbers import line_amount
from tillworks.operators.constraints import conform_to_schema, is_valid, with_defaults
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import (
    ORDER_DATES,
    to_customer_extract,
    flatten_orders,
    rename_product_columns,
    staged_orders,
    to_staged_products,
    to_typed_products,
)
from tillworks.reports.kpis import (
    count_customer_country_records,
    count_orders_by_customer,
    aggregate_product_listings,
    product_sales,
)
from tillworks.schemas import CUSTOMERS, PRODUCTS
from tillworks.sources.extracts import read_orders, read_table


def flatten_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's product id and quantity, flattened from the nested record."""
    return read_orders(spark, data_dir).select("id", "product_id", "quantity_product")


def payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's credit card and derived payment method."""
    return read_orders(spark, data_dir).select("id", "credit_card", "cash_or_card")


def delivery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw delivery date and derived `is_delivered` flag."""
    return flatten_orders(read_table(spark, data_dir, "raw_orders")).select(
        "id", "delivery_date", "is_delivered"
    )


def normalize_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw dates alongside the normalized dates used in staging."""
    raw_df = read_table(spark, data_dir, "raw_orders")
    raw_date_cols = [raw_df[name].alias(f"raw_{name}") for name in ORDER_DATES]
    return raw_df.select(
        "id",
        *raw_date_cols,
        *(iso_day(raw_df[name]).alias(name) for name in ORDER_DATES),
    )


def normalize_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw and normalized birthday, and whether the load rejects it."""
    raw_df = read_table(spark, data_dir, "raw_customers")
    return raw_df.select(
        "id",
        raw_df.birthday.alias("raw_birthday"),
        iso_day(raw_df.birthday).alias("birthday"),
        is_invalid_date(raw_df.birthday).alias("refused"),
    )


def project_orders(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the orders as staging would write them."""
    return staged_orders(read_table(spark, data_dir, "raw_orders"), run_time)


def project_customers(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the customers in the extract schema, before invalid rows are rejected."""
    return to_customer_extract(read_table(spark, data_dir, "raw_customers"), run_time)


def stamp_load_time(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the catalogue with its load timestamp, as staging would write it."""
    return to_staged_products(read_table(spark, data_dir, "raw_products"), run_time)


def apply_defaults(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add missing columns to the catalogue using the product table's defaults."""
    return with_defaults(
        rename_product_columns(read_table(spark, data_dir, "raw_products")),
        PRODUCTS,
        run_time,
    )


def conform_customers(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the valid customer rows, cast to the customer table's schema. Key constraints are not checked."""
    raw_df = read_table(spark, data_dir, "raw_customers")
    return conform_to_schema(
        to_customer_extract(raw_df.filter(is_valid(raw_df, CUSTOMERS)), run_time),
        CUSTOMERS,
    )


def order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order's date and KPI reporting year."""
    return project_orders(spark, data_dir).select(
        "id", "order_date", year_of(col("order_date")).alias("year")
    )


def cast_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's string id and the numeric key used to join it to orders."""
    return to_typed_products(read_table(spark, data_dir, "raw_products"), "id").select(
        "id", "product_id"
    )


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their customers' countries. The country KPI weights each row by `records`."""
    customer_countries = count_customer_country_records(
        read_table(spark, data_dir, "raw_customers")
    )
    return lookup_join(
        read_orders(spark, data_dir), customer_countries, "customer_id"
    ).select("id", *customer_countries.columns)


def join_orders_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to the catalogue, returning one row per match with its category and price."""
    listings = to_typed_products(read_table(spark, data_dir, "raw_products")).drop(
        "sub_category"
    )
    joined_df = lookup_join(
        read_orders(spark, data_dir), listings, "product_id", "inner"
    )
    return joined_df.select("id", *listings.columns, "quantity_product")


def line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sales per category, summed over its product's listings in that category."""
    listings = aggregate_product_listings(
        read_table(spark, data_dir, "raw_products"), "category"
    )
    order_lines = lookup_join(
        read_orders(spark, data_dir), listings, "product_id", "inner"
    )
    return order_lines.select(
        "id",
        "category",
        line_amount(order_lines.price_sum, order_lines.quantity_product).alias("sales"),
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a non-null id per customer. The country KPI aggregates these counts."""
    return count_orders_by_customer(read_orders(spark, data_dir))


def busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer ids sorted by order count, descending."""
    return orders_per_customer(spark, data_dir).orderBy(
        desc("orders"), asc_nulls_last("customer_id")
    )


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per year and product. These totals roll up to the sales KPIs."""
    return product_sales(
        read_orders(spark, data_dir), read_table(spark, data_dir, "raw_products")
    ).drop("orders")


def products_by_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by year, then descending sales, with the category KPI's null ordering."""
    sort_cols = asc_nulls_last("year"), desc_nulls_first("sales"), "product_id"
    return sales_per_product(spark, data_dir).orderBy(*sort_cols)
