"""Compare full customer and product extracts with the stored tables, and upsert the changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillworks.defaults import RUN_TIME
from tillworks.functions.dates import parse_date
from tillworks.operators.constraints import default_value, validate_rows
from tillworks.operators.normalize import rename_product_columns, with_load_time
from tillworks.operators.versions import (
    CONFLICTING,
    deduplicate_and_flag_conflicts,
    differing_fields,
)
from tillworks.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    LOAD_DATE,
    PRODUCTS,
    TableSpec,
)
from tillworks.scratch import temporary_intermediates
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake
from tillworks.sources.tables import KeyedTable


def diff_snapshots(
    extract: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Classify each id that differs as 'conflicting' (within the extract), 'added', 'removed' or 'changed'.

    For changed rows, `changed_columns` lists which of `columns` differ. Comparisons are null-safe.
    """
    deduplicated = deduplicate_and_flag_conflicts(
        extract.dropna(subset=["id"]).select("id", *columns), "id"
    )
    joined = deduplicated.select("id", CONFLICTING, struct(*columns).alias("new")).join(
        stored.select("id", struct(*columns).alias("old")), "id", "full"
    )
    new, old = col("new"), col("old")
    change_type = (
        when(col(CONFLICTING), "conflicting")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new != old, "changed")
    )
    changed_columns = differing_fields(new, old, columns)
    return joined.select(
        "id",
        change_type.alias("difference"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    ).dropna(subset=["difference"])


def get_changed_rows(
    accepted: DataFrame, stored: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Return the new or changed rows of `accepted` in the full table schema, with `run_time` as their load time.

    A column missing from the extract keeps its stored value, or takes its default for a new key.
    """
    old = col("old")
    joined = accepted.join(
        stored.select(spec.key, struct(*stored.columns).alias("old")), spec.key, "left"
    )
    is_changed = old.isNull() | (
        struct(*accepted.columns) != struct(*(old[name] for name in accepted.columns))
    )
    missing_columns = {
        column.name: when(old.isNull(), default_value(column)).otherwise(
            old[column.name]
        )
        for column in spec.columns
        if column.name not in (*accepted.columns, LOAD_DATE)
    }
    return with_load_time(
        joined.filter(is_changed).withColumns(missing_columns), LOAD_DATE, run_time
    ).select(spec.column_names)


def merge_extract(
    extract: DataFrame,
    spec: TableSpec,
    table: KeyedTable,
    lake: Lake,
    run_time: datetime,
) -> None:
    """Upsert a full raw extract into a table. No rows are deleted, and unchanged rows keep their load time.

    Invalid and conflicting rows are quarantined in `merged_<table>` with their rejection reasons. String length
    limits are not enforced.
    """
    with temporary_intermediates():
        accepted, rejected = validate_rows(extract, spec.without_length_limits())
        lake.quarantine(f"merged_{spec.name}", rejected, run_time)
        table.merge(get_changed_rows(accepted, table.read(), spec, run_time))


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the differences between the current customer extract and the served customers."""
    extract = read_table(spark, data_dir, "raw_customers").withColumn(
        "birthday", parse_date(col("birthday"))
    )
    return diff_snapshots(
        extract, read_table(spark, data_dir, "served_customers"), CUSTOMER_ATTRIBUTES
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the customer extract into the served customers. Reruns do not create duplicates."""
    lake = Lake.open(spark, lake_root)
    table = lake.keyed_table("customers", "id")
    table.create_if_missing(
        read_table(spark, data_dir, "served_customers").select(CUSTOMERS.column_names)
    )
    extract = read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS)
    merge_extract(extract, CUSTOMERS, table, lake, run_time)
    return table.read()


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the catalogue's names, categories and prices into the served products, preserving their stock."""
    lake = Lake.open(spark, lake_root)
    table = lake.keyed_table("products", "id")
    table.create_if_missing(
        read_table(spark, data_dir, "served_products").select(PRODUCTS.column_names)
    )
    merge_extract(
        rename_product_columns(read_table(spark, data_dir, "raw_products")),
        PRODUCTS,
        table,
        lake,
        run_time,
    )
    return table.read()
