"""Product reports: demand, best sellers, ABC classification, idle stock and stock allocation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from tillworks.defaults import REPORT_DATE
from tillworks.functions.numbers import line_amount
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.sales import aggregate_product_totals
from tillworks.sources.extracts import read_catalogue, read_orders, read_table

# Cumulative percentage of total sales covered by class A, and by classes A and B together.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def trailing_demand(orders: DataFrame) -> DataFrame:
    """Return units per product and order date, with rolling totals over the last 7 and 28 calendar days."""
    daily_units = (
        filter_dated_orders(orders)
        .dropna(subset=["product_id", "quantity_product"])
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity_product").alias("units"))
    )
    date_window = Window.partitionBy("product_id").orderBy(unix_date("order_date"))
    return daily_units.withColumns(
        {
            f"units_{days}d": F.sum("units").over(date_window.rangeBetween(1 - days, 0))
            for days in (7, 28)
        }
    )


def find_best_sellers(
    orders: DataFrame, catalogue: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` products by sales for each year and category, with the category's total sales.

    The rank filter directly follows its window so that Spark can apply a per-task top-N limit before the
    shuffle. Category totals are therefore joined afterwards rather than computed in the same window.
    """
    group_cols = ["year", "category"]
    totals = aggregate_product_totals(
        orders.withColumn("year", year("order_date")), catalogue, "year"
    )
    product_sales = totals.dropna(subset=["sales"]).select(
        *group_cols, "product_id", "sales"
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("sales"), "product_id")
    )
    top_products = product_sales.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top
    )
    category_totals = product_sales.groupBy(struct(*group_cols).alias("group")).agg(
        F.sum("sales").alias("category_sales")
    )
    return (
        top_products.withColumn("group", struct(*group_cols))
        .join(category_totals, "group")
        .select(*group_cols, "sales_rank", "product_id", "sales", "category_sales")
    )


def assign_abc_classes(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the sales rank, cumulative sales share and ABC class of each product with positive sales.

    The class depends on the cumulative share before the product, so the one that crosses 80% is still class A.
    """
    sales = col("sales")
    sales_before = col("sales_before")
    product_sales = (
        aggregate_product_totals(orders, catalogue)
        .filter(sales > 0)
        .select("product_id", sales, (-sales).alias("lead"))
    )
    ranking = OrderedGroups([], ["lead", "product_id"])
    sliced = ranking.slice(product_sales)
    total_sales = sliced.agg(F.sum("sales")).scalar()
    ranked = ranking.total_before(
        sliced, sales_before=sales, products_before=lit(1)
    ).withColumn("total", total_sales)
    return ranked.select(
        "product_id",
        sales,
        (col("products_before") + 1).alias("sales_rank"),
        ((sales_before + sales).cast("double") / col("total").cast("double")).alias(
            "cumulative_share"
        ),
        when(sales_before * 100 < col("total") * CLASS_A_PERCENT, "A")
        .when(sales_before * 100 < col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_idle_stock(
    products: DataFrame, orders: DataFrame, report_day: date, idle_days: int
) -> DataFrame:
    """Return in-stock products with no orders in the `idle_days` before `report_day`, with their stock value."""
    last_orders = (
        filter_dated_orders(orders)
        .filter(col("order_date") < report_day)
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    in_stock_products = products.filter(col("stock_quantity") > 0).select(
        col("id").alias("product_id"),
        "stock_quantity",
        line_amount(col("price"), col("stock_quantity")).alias("stock_value"),
    )
    last_order_date = col("last_order_date")
    is_idle = last_order_date.isNull() | (
        last_order_date < report_day - timedelta(days=idle_days)
    )
    return in_stock_products.join(last_orders, "product_id", "left").filter(is_idle)


def compute_stock_allocation(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate each product's stock to its undelivered orders in FIFO order, allowing a partial final fill.

    Multiple versions of an order are deduplicated using their earliest date and maximum quantity.
    """
    open_orders = (
        filter_dated_orders(orders)
        .filter((col("is_delivered") == 0) & (col("quantity_product") > 0))
        .dropna(subset=["id", "product_id"])
        .groupBy("product_id", col("id").alias("order_id"))
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("quantity_product").alias("wanted"),
        )
    )
    stock = products.select(col("id").alias("product_id"), "stock_quantity")
    with_stock = lookup_join(open_orders, stock, "product_id", profile=orders)
    with_stock = with_stock.withColumn(
        "stock_quantity", greatest("stock_quantity", lit(0))
    )

    # No order can receive more than the total stock, so cap quantities there to keep the running sum small.
    fifo = OrderedGroups(["product_id"], ["order_date", "order_id"])
    with_prior_demand = fifo.total_before(
        fifo.slice(with_stock), claimed=least("wanted", "stock_quantity")
    )
    allocated = least(
        "wanted", greatest(col("stock_quantity") - col("claimed"), lit(0))
    )
    return with_prior_demand.select(
        *open_orders.columns,
        allocated.alias("allocated"),
        (col("wanted") - allocated).alias("shortfall"),
    )


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily, rolling 7-day and rolling 28-day units for replenishment planning."""
    return trailing_demand(read_orders(spark, data_dir))


def top_products_by_category(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Report the best-selling products for each category and year."""
    return find_best_sellers(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir), top
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their contribution to total sales."""
    return assign_abc_classes(
        read_orders(spark, data_dir), read_catalogue(spark, data_dir)
    )


def dormant_products(
    spark: SparkSession,
    data_dir: str,
    *,
    report_day: date = REPORT_DATE,
    idle_days: int = 180,
) -> DataFrame:
    """Report the stock value of products with no recent orders."""
    products = read_table(spark, data_dir, "served_products")
    return find_idle_stock(
        products, read_orders(spark, data_dir), report_day, idle_days
    )


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the allocated stock and remaining shortfall for each open order."""
    return compute_stock_allocation(
        read_orders(spark, data_dir), read_table(spark, data_dir, "served_products")
    )
