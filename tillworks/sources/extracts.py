"""Readers for source extracts, stored as one Parquet file or directory per table named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.normalize import build_product_catalogue, to_typed_orders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_source(
    spark: SparkSession, data_dir: str, name: str, warehouse: str | None
) -> DataFrame:
    """Read a table from `warehouse` (`<catalog>.<schema>`) if given, otherwise from `data_dir`."""
    return (
        spark.table(f"{warehouse}.{name}")
        if warehouse
        else read_table(spark, data_dir, name)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw orders, flattened, with parsed dates and their `landed_at` timestamp."""
    return to_typed_orders(read_table(spark, data_dir, "raw_orders"), "landed_at")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current product catalogue, with one row per product ID."""
    return build_product_catalogue(read_table(spark, data_dir, "raw_products"))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer serving table, renaming `id` to `customer_id` to match the join key in orders."""
    return read_table(spark, data_dir, "served_customers").withColumnRenamed(
        "id", "customer_id"
    )
