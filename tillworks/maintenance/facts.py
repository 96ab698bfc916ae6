"""The denormalized order fact table used by reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from tillworks.operators.sales import build_sales_lines
from tillworks.sources.extracts import read_catalogue, read_customers, read_orders
from tillworks.sources.lake import Lake
from tillworks.sources.parquet import overwrite_folder


def order_facts(
    orders: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return exactly one row per order row, enriched with customer and product attributes where available."""
    product_dim = catalogue.select(
        "product_id", lit(True).alias("product_found"), "category", "price"
    )
    customer_dim = customers.select(
        "customer_id", lit(True).alias("customer_found"), "country", "city"
    )
    enriched = build_sales_lines(orders, product_dim, "left", customers=customer_dim)
    return enriched.fillna(False, ["customer_found", "product_found"]).select(
        "id",
        "order_date",
        year("order_date").alias("year"),
        "cash_or_card",
        *customer_dim.columns,
        *product_dim.columns,
        "quantity_product",
        "amount",
    )


def build_order_facts(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the order fact table, partitioned by year, and return it."""
    facts = order_facts(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_customers(spark, data_dir),
    )
    return overwrite_folder(
        facts, Lake.open(spark, lake_root).folder("facts", "orders"), ["year"]
    ).select(facts.columns)
