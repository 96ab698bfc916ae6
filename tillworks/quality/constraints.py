"""Validate the raw sources against the serving tables' constraints without loading them.

The constraints are declared in `tillworks.schemas` and are the same ones that the typed loads enforce.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillworks.functions.numbers import PRICE_TYPE
from tillworks.operators.constraints import (
    try_cast_column,
    violates_column_type,
    get_supplied_columns,
)
from tillworks.operators.normalize import (
    ORDER_FLAGS,
    flatten_orders,
    rename_product_columns,
)
from tillworks.schemas import CUSTOMERS, ORDERS, PRODUCTS, ColumnSpec, TableSpec
from tillworks.sources.extracts import read_table

# Maps each narrow declared type to the widest type used to parse its values.
WIDEST_TYPES = {"int": "bigint", "decimal(10,2)": PRICE_TYPE}


def find_key_violations(
    rows: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return keys that are null or unparseable (grouped into one row), duplicated, or already in `existing_df`."""
    key_column = next(column for column in spec.columns if column.name == spec.key)
    key_counts = rows.groupBy(try_cast_column(rows, key_column).alias(spec.key)).agg(
        count("*").alias("row_count")
    )
    if existing_df is None:
        key_counts = key_counts.withColumn("already_loaded", lit(False))
    else:
        existing_keys = existing_df.select(
            spec.key, lit(True).alias("already_loaded")
        ).distinct()
        key_counts = key_counts.join(existing_keys, spec.key, "left").fillna(
            False, "already_loaded"
        )
    return key_counts.filter(
        col(spec.key).isNull() | (col("row_count") > 1) | col("already_loaded")
    )


def null_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the null and unparseable values in each required column in a single pass.

    Values that parse but exceed a length or range limit are reported by `bound_violations` instead.
    """

    def count_violations(column: ColumnSpec) -> Column:
        widened_column = replace(
            column, type=WIDEST_TYPES.get(column.type, column.type), max_length=None
        )
        return struct(
            lit(column.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(column.name).isNull()).alias("missing_count"),
            count_if(violates_column_type(rows, widened_column)).alias(
                "unreadable_count"
            ),
        )

    column_stats = array(
        *(
            count_violations(column)
            for column in get_supplied_columns(rows, spec)
            if column.required
        )
    )
    counts = rows.agg(column_stats.alias("tallies")).select(inline("tallies"))
    return counts.withColumn(
        "passed", col("missing_count") + col("unreadable_count") == 0
    )


def bound_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows per column and distinct value that violates the declared type, in a single pass."""
    violations = rows.select(
        *(
            when(
                violates_column_type(rows, column), col(column.name).cast("string")
            ).alias(column.name)
            for column in get_supplied_columns(rows, spec)
        )
    )
    invalid_values = violations.unpivot(
        [], violations.columns, "column_name", "bad_value"
    ).dropna()
    return invalid_values.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def _check_sources(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    sources = {
        ORDERS: flatten_orders(read_table(spark, data_dir, "raw_orders")).drop(
            *ORDER_FLAGS
        ),
        PRODUCTS: rename_product_columns(read_table(spark, data_dir, "raw_products")),
        CUSTOMERS: read_table(spark, data_dir, "raw_customers"),
    }
    results = [
        check(df, spec).select(lit(spec.name).alias("table_name"), "*")
        for spec, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, results)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order, product and customer ids that would violate a primary key constraint."""
    existing_dfs = {
        PRODUCTS: read_table(spark, data_dir, "served_products"),
        CUSTOMERS: read_table(spark, data_dir, "served_customers"),
    }
    return _check_sources(
        spark,
        data_dir,
        lambda df, spec: find_key_violations(df, spec, existing_dfs.get(spec)),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate a NOT NULL constraint."""
    return _check_sources(spark, data_dir, null_violations)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that are too long, out of range or unparseable for their serving column."""
    return _check_sources(spark, data_dir, bound_violations)
