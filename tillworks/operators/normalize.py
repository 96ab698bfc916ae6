"""Normalise raw orders, products and customers into the schemas used by loads and reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, explode, lit

from tillworks.functions.dates import iso_day, parse_date
from tillworks.functions.numbers import parse_integer, parse_price
from tillworks.functions.orders import cash_or_card, is_delivered
from tillworks.functions.text import empty_as_null
from tillworks.schemas import (
    CUSTOMER_COLUMNS,
    LOAD_DATE,
    RAW_PRODUCT_COLUMNS,
    STAGED_AT,
)

ORDER_DATES = ("order_date", "delivery_date")
ORDER_FLAGS = ("cash_or_card", "is_delivered")


def with_load_time(
    df: DataFrame, column_name: str, run_time: datetime | None
) -> DataFrame:
    """Add the same load timestamp to every row: `run_time` if given, otherwise the query execution time."""
    return df.withColumn(
        column_name, lit(run_time) if run_time else current_timestamp()
    )


def flatten_orders(raw: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Flatten the nested product fields and derive the payment and delivery flags. Dates remain raw strings."""
    return raw.select(
        "id",
        "customer_id",
        "credit_card",
        *ORDER_DATES,
        cash_or_card(raw.credit_card).alias("cash_or_card"),
        is_delivered(raw.delivery_date).alias("is_delivered"),
        raw.product["product_id"].alias("product_id"),
        raw.product["quantity"].alias("quantity_product"),
        *extra_columns,
    )


def with_parsed_dates(orders: DataFrame) -> DataFrame:
    """Parse the order and delivery dates. Unparseable dates become null."""
    return orders.withColumns({name: parse_date(col(name)) for name in ORDER_DATES})


def to_typed_orders(raw: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Flatten raw orders and parse their dates for use in reports and models."""
    return with_parsed_dates(flatten_orders(raw, *extra_columns))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the typed orders with a non-null order date.

    Predicate pushdown makes Spark re-parse the date for every filter condition. `explode` acts as a pushdown
    barrier, so the date is parsed once regardless of downstream filters.
    """
    return orders.withColumn("order_date", explode(array("order_date"))).dropna(
        subset=["order_date"]
    )


def staged_orders(
    raw: DataFrame, run_time: datetime | None, *extra_columns: str
) -> DataFrame:
    """Flatten orders for staging, format dates as yyyy-MM-dd strings and add the load timestamp."""
    normalised = flatten_orders(raw, *extra_columns).withColumns(
        {name: iso_day(col(name)) for name in ORDER_DATES}
    )
    return with_load_time(normalised, STAGED_AT, run_time)


def to_staged_products(raw: DataFrame, run_time: datetime | None) -> DataFrame:
    """Prepare catalogue rows for staging: replace empty strings with null and add the load timestamp.

    Source values remain strings. Extra columns are preserved after the five known columns.
    """
    column_names = [
        *RAW_PRODUCT_COLUMNS,
        *(name for name in raw.columns if name not in RAW_PRODUCT_COLUMNS),
    ]
    normalised = raw.select(
        *(empty_as_null(raw[f"`{name}`"]).alias(name) for name in column_names)
    )
    return with_load_time(normalised, STAGED_AT, run_time)


def rename_product_columns(raw: DataFrame) -> DataFrame:
    """Map catalogue columns to the product table's column names. Values remain strings; empty ones become null."""
    source_columns = {
        "id": "id",
        "name": "product",
        "category": "category",
        "price": "price",
    }
    return raw.select(
        *(
            empty_as_null(raw[source]).alias(target)
            for target, source in source_columns.items()
        )
    )


def to_typed_products(raw: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Parse a numeric `product_id` and `price` for every catalogue row. Unparseable values become null."""
    return raw.select(
        parse_integer(raw.id).alias("product_id"),
        "category",
        "sub_category",
        parse_price(raw.price).alias("price"),
        *extra_columns,
    )


def build_product_catalogue(raw: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by product ID to prevent fan-out when joining it to orders.

    Duplicates are resolved by taking the minimum value of each attribute.
    """
    products = to_typed_products(raw).dropna(subset=["product_id"])
    min_attributes = [
        F.min(name).alias(name) for name in ("category", "sub_category", "price")
    ]
    return products.groupBy("product_id").agg(*min_attributes)


def to_customer_extract(raw: DataFrame, run_time: datetime | None) -> DataFrame:
    """Select the twelve customer columns, format `birthday` as yyyy-MM-dd and add the load timestamp."""
    normalised = raw.select(*CUSTOMER_COLUMNS).withColumn(
        "birthday", iso_day(col("birthday"))
    )
    return with_load_time(normalised, LOAD_DATE, run_time)
