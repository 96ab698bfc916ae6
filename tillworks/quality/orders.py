"""Find orders that would silently distort reports through dropped rows, join fan-out or outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, struct, when, year

from tillworks.functions.numbers import line_amount, sum_quantities
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import to_typed_products
from tillworks.operators.sales import build_sales_lines
from tillworks.reports.kpis import aggregate_product_listings
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_orders, read_table


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer and product ids referenced by orders but missing from the sources.

    Includes the first and last landing times of those orders. Orders with a null foreign key are reported
    under a null `missing_id`.
    """

    def find_missing_ids(entity: str, known_ids: DataFrame) -> DataFrame:
        referenced_ids = orders.groupBy(col(f"{entity}_id").alias("missing_id")).agg(
            count("*").alias("order_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        orphan_ids = referenced_ids.join(
            known_ids.toDF("missing_id").distinct(), "missing_id", "left_anti"
        )
        return orphan_ids.select(lit(entity).alias("kind"), "*")

    return find_missing_ids("customer", customers.select("id")).unionByName(
        find_missing_ids("product", to_typed_products(products).select("product_id"))
    )


def summarize_kpi_outcomes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order row counts and sales per year, grouped by how the sales KPIs treat each row.

    A row is dropped (`no_product`, `unknown_product`), counted once per listing of its product (`multiplied`),
    counted without a sales amount (`no_amount`) or counted normally (`counted`).
    """
    demand = orders.groupBy(
        "product_id",
        year("order_date").alias("year"),
        col("quantity_product").isNull().alias("no_quantity"),
    ).agg(
        count("*").alias("order_rows"),
        sum_quantities(col("quantity_product")).alias("units"),
    )
    outcome = (
        when(col("product_id").isNull(), "no_product")
        .when(col("listings").isNull(), "unknown_product")
        .when(col("listings") > 1, "multiplied")
        .when(col("price_sum").isNull() | col("no_quantity"), "no_amount")
        .otherwise("counted")
    )
    return (
        demand.join(aggregate_product_listings(products), "product_id", "left")
        .groupBy("year", outcome.alias("outcome"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum(line_amount(col("price_sum"), col("units"))).alias("kpi_sales"),
        )
    )


def find_quantity_outliers(
    orders: DataFrame, catalogue: DataFrame, factor: int
) -> DataFrame:
    """Return orders and returns whose absolute quantity exceeds `factor` times their category's geometric mean.

    The geometric mean is robust to a few extreme values, even twelve-digit ones. It is always at least 1 here,
    so only orders of more than `factor` units need to be joined.
    """
    abs_quantity = F.abs(col("quantity_product").cast("double"))
    log_sums = (
        orders.filter(abs_quantity > 0)
        .groupBy("product_id")
        .agg(F.sum(log(abs_quantity)).alias("logs"), count("*").alias("n"))
    )
    # Wrap the category in a struct to make the join null-safe.
    category_means = materialize(
        log_sums.join(catalogue, "product_id")
        .groupBy(struct("category").alias("kind"))
        .agg(exp(F.sum("logs") / F.sum("n")).alias("typical_quantity"))
    )
    candidates = build_sales_lines(
        orders.filter(~col("quantity_product").between(-factor, factor)), catalogue
    )
    return (
        lookup_join(
            candidates.withColumn("kind", struct("category")),
            category_means,
            "kind",
            "inner",
        )
        .filter(abs_quantity > factor * col("typical_quantity"))
        .select(
            "id",
            "order_date",
            "product_id",
            "category",
            "quantity_product",
            "typical_quantity",
            "amount",
        )
    )


def check_order_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and product ids in orders that violate referential integrity."""
    return find_orphan_keys(
        read_orders(spark, data_dir),
        read_table(spark, data_dir, "raw_customers"),
        read_table(spark, data_dir, "raw_products"),
    )


def reconcile_orders_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw order count with the sales KPIs, accounting for every row."""
    return summarize_kpi_outcomes(
        read_orders(spark, data_dir), read_table(spark, data_dir, "raw_products")
    )


def implausible_order_quantities(
    spark: SparkSession, data_dir: str, *, factor: int = 100
) -> DataFrame:
    """List orders whose quantity is likely a data entry error. A single one can exceed a year's sales."""
    return find_quantity_outliers(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir), factor
    )
