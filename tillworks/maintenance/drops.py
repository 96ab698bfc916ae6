"""Incrementally update the product table from partial CSV drops between full catalogue loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, when

from tillworks.defaults import RUN_TIME
from tillworks.operators.constraints import (
    REASONS,
    try_cast_column,
    default_value,
    validation_errors,
    is_valid,
)
from tillworks.operators.versions import max_by_precedence
from tillworks.schemas import (
    LOAD_DATE,
    OPTIONAL_PRODUCT_COLUMNS,
    PRODUCTS,
    RAW_PRODUCT_COLUMNS,
    ColumnSpec,
)
from tillworks.scratch import materialize, temporary_intermediates
from tillworks.sources import csv_drops
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake


def parse_product_records(drops: DataFrame) -> DataFrame:
    """Parse usable drops into string records with the product table's column names, source file and `header`."""
    drops_with_headers = csv_drops.with_headers(drops, RAW_PRODUCT_COLUMNS)
    records = csv_drops.records(
        drops_with_headers,
        (*RAW_PRODUCT_COLUMNS, *OPTIONAL_PRODUCT_COLUMNS),
        "header",
        "landed_at",
    )
    return records.withColumnsRenamed({"product": "name", "landed_at": LOAD_DATE})


def build_product_upserts(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Build one upsert row per product in the validated `updates`, resolving each column independently.

    The latest value across the updates and the stored row is used, so late or replayed drops are safe to apply.
    A drop that omits an optional column does not affect it. If no version supplies the column, it takes its default.
    """
    typed = updates.withColumns(
        {column.name: try_cast_column(updates, column) for column in PRODUCTS.columns}
    )
    existing = stored.join(typed.select("id").distinct(), "id", "left_semi")
    is_stored = col("file_name").isNull()

    def get_latest_value(column: ColumnSpec) -> Column:
        is_optional = column.name in OPTIONAL_PRODUCT_COLUMNS
        has_column = (
            is_stored | array_contains("header", column.name)
            if is_optional
            else lit(True)
        )
        value = when(has_column, col(column.name)).otherwise(default_value(column))
        return max_by_precedence(value, has_column, LOAD_DATE, "file_name").alias(
            column.name
        )

    versions = typed.unionByName(existing, allowMissingColumns=True)
    return versions.groupBy("id").agg(
        *(
            get_latest_value(column)
            for column in PRODUCTS.columns
            if column.name != "id"
        )
    )


def merge_product_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the archived product drops into the served products in the order they landed, and return the table.

    Records that fail validation are quarantined in `product_offers` with their rejection reasons.
    """
    lake = Lake.open(spark, lake_root)
    table = lake.keyed_table("products", "id")
    table.create_if_missing(
        read_table(spark, data_dir, "served_products").select(PRODUCTS.column_names)
    )
    with temporary_intermediates():
        updates = materialize(
            parse_product_records(read_table(spark, data_dir, "product_files"))
        )
        is_valid_row = is_valid(updates, PRODUCTS)
        lake.quarantine(
            "product_offers",
            updates.filter(~is_valid_row).withColumn(
                REASONS, validation_errors(updates, PRODUCTS)
            ),
            run_time,
        )
        table.merge(build_product_upserts(updates.filter(is_valid_row), table.read()))
    return table.read()
