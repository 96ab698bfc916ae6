"""Product price history as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead

from tillworks.operators.sales import get_closing_prices
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake


def build_price_periods(product_history: DataFrame) -> DataFrame:
    """Return one row per product and period of unchanged closing `price`, with the `previous_price`.

    A load with an unchanged price does not start a new period. `valid_to` is exclusive, and null for the current price.
    """
    product_window = Window.partitionBy("product_id").orderBy("day")
    return (
        get_closing_prices(product_history)
        .withColumn("previous_price", lag("price").over(product_window))
        .filter(~col("price").eqNullSafe(col("previous_price")))
        .select(
            "product_id",
            col("day").alias("valid_from"),
            lead("day").over(product_window).alias("valid_to"),
            "price",
            "previous_price",
        )
    )


def product_price_history(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the price history table from historical catalogue loads, and return it."""
    table = Lake.open(spark, lake_root).table("product_price_history")
    table.replace(build_price_periods(read_table(spark, data_dir, "product_history")))
    return table.read()
