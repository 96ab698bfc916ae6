"""Deduplicate orders, upsert their changes, and build the order change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from tillworks.defaults import RUN_TIME
from tillworks.operators.normalize import (
    ORDER_FLAGS,
    flatten_orders,
    to_typed_orders,
    with_parsed_dates,
)
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.versions import (
    differing_fields,
    get_max_row_per_key,
    is_deletion,
    get_latest_changes,
)
from tillworks.schemas import FLAT_ORDER_COLUMNS
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake
from tillworks.sources.tables import DELETED_COLUMN, KeyedTable

# The latest `landed_at` takes precedence. The other columns are deterministic tie-breakers.
VERSION_PRECEDENCE = (
    "landed_at",
    "quantity_product",
    "product_id",
    "customer_id",
    "order_date",
    "delivery_date",
    "credit_card",
)


def get_latest_versions(raw_orders: DataFrame) -> DataFrame:
    """Return the latest flattened row for each order id, with the number of rows received as `copies`."""
    orders = flatten_orders(raw_orders, "landed_at").dropna(subset=["id"])
    return get_max_row_per_key(
        orders, ["id"], VERSION_PRECEDENCE, count("*").alias("copies")
    )


def merge_order_changes(table: KeyedTable, updates: DataFrame) -> None:
    """Merge each order's latest change into the table, applying deletions and upserting all other changes."""
    table.merge(
        to_typed_orders(
            get_latest_changes(updates), is_deletion().alias(DELETED_COLUMN)
        )
    )


def classify_order_changes(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each distinct change with its `effect` on the previous version and, for updates, its `changed_columns`.

    The latest raw version of an order is the baseline, and its changes follow in chronological order. The
    effect is 'created' if the order did not exist, 'cancelled', 'delivered' if only a missing delivery date was
    filled in, 'amended', or 'none'.
    """
    record = struct(*FLAT_ORDER_COLUMNS)
    changes = flatten_orders(updates, "update_id", "changed_at", "change_type").select(
        "id", "changed_at", "update_id", when(~is_deletion(), record).alias("record")
    )
    base_versions = get_latest_versions(raw_orders).select("id", record.alias("record"))
    versions = changes.distinct().unionByName(
        base_versions.join(updates.select("id").distinct(), "id"),
        allowMissingColumns=True,
    )
    history = OrderedGroups(["id"], ["changed_at", "update_id"])
    with_previous = history.last_before(
        history.slice(versions), previous=struct("record")
    )

    new = col("record")
    old = col("previous.record")
    changed_columns = when(new != old, differing_fields(new, old, FLAT_ORDER_COLUMNS))
    effect = (
        when(new.eqNullSafe(old), "none")
        .when(old.isNull(), "created")
        .when(new.isNull(), "cancelled")
        .when(
            (changed_columns == "delivery_date") & old["delivery_date"].isNull(),
            "delivered",
        )
        .otherwise("amended")
    )
    return with_previous.dropna(subset=["update_id"]).select(
        "update_id",
        "id",
        "changed_at",
        effect.alias("effect"),
        changed_columns.alias("changed_columns"),
    )


def dedupe_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate resent and amended orders, keeping the latest version. Rows without an id are quarantined."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    Lake.open(spark, lake_root).quarantine(
        "orders_without_id", raw_orders.filter(raw_orders.id.isNull()), run_time
    )
    return get_latest_versions(raw_orders).drop(*ORDER_FLAGS)


def upsert_orders(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Merge the change feed into the orders table without a full reload, and return the table.

    The first run initializes the table from the latest version of each raw order.
    """
    table = Lake.open(spark, lake_root).keyed_table("orders", "id")
    initial_load = get_latest_versions(read_table(spark, data_dir, "raw_orders")).drop(
        "landed_at", "copies"
    )
    table.create_if_missing(with_parsed_dates(initial_load))
    merge_order_changes(table, read_table(spark, data_dir, "order_updates"))
    return table.read()


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the effect of each change on its order, since the feed sends full records without a change reason."""
    return classify_order_changes(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "order_updates"),
    )
