"""Process customer erasure requests and mask personal data in analyst exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when, year

from tillworks.functions.orders import masked_card
from tillworks.functions.text import pseudonymise
from tillworks.maintenance.order_months import MONTH, partition_by_month
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import flatten_orders
from tillworks.operators.versions import is_deletion, get_latest_changes
from tillworks.schemas import FLAT_ORDER_COLUMNS
from tillworks.scratch import materialize, temporary_intermediates
from tillworks.sources.extracts import read_customers, read_orders, read_table
from tillworks.sources.lake import Lake
from tillworks.sources.parquet import (
    rebalance_by_partition,
    create_parquet_writer,
    overwrite_folder,
    overwrite_partitions,
    read_or_initialize_folder,
)

# Stored customers are partitioned by id bucket, so an erasure rewrites only the affected partitions.
BUCKET = "id_bucket"
NUM_BUCKETS = 32


def get_deleted_customer_ids(updates: DataFrame) -> DataFrame:
    """Return each `customer_id` whose latest change is a deletion. A later change supersedes a deletion."""
    changes = get_latest_changes(
        updates.select("id", "changed_at", "update_id", "change_type")
    )
    return changes.filter(is_deletion()).select(col("id").alias("customer_id"))


def erase_from_customers(
    customers: DataFrame, folder: str, deleted_ids: DataFrame
) -> None:
    """Remove deleted customers by rewriting the affected buckets of `folder`, the source of `customers`."""
    join_condition = customers.id == deleted_ids.customer_id
    by_bucket = customers.join(deleted_ids, join_condition, "left").groupBy(BUCKET)
    bucket_counts = (
        by_bucket.agg(count("customer_id").alias("erased"), count("*").alias("held"))
        .filter("erased > 0")
        .collect()
    )
    affected_bucket_rows = customers.filter(
        col(BUCKET).isin([row[BUCKET] for row in bucket_counts])
    )
    retained_customers = affected_bucket_rows.join(
        deleted_ids, join_condition, "left_anti"
    )
    if any(row.erased < row.held for row in bucket_counts):
        overwrite_partitions(retained_customers, folder, [BUCKET])
    # The partition overwrite skips buckets with no remaining rows, so empty those explicitly.
    for bucket in (row[BUCKET] for row in bucket_counts if row.erased == row.held):
        create_parquet_writer(retained_customers.drop(BUCKET).limit(0)).mode(
            "overwrite"
        ).save(f"{folder}/{BUCKET}={bucket}")


def erase_from_orders(orders: DataFrame, folder: str, deleted_ids: DataFrame) -> None:
    """Null out the customer id and card on deleted customers' orders in `folder`, the source of `orders`.

    Only affected month partitions are rewritten. Months have low cardinality, so collecting them is safe.
    """
    affected_orders = lookup_join(
        orders.select("customer_id", MONTH), deleted_ids, "customer_id", "left_semi"
    )
    months = affected_orders.agg(collect_set(MONTH)).first()[0]
    if not months:
        return
    flagged = lookup_join(
        orders.filter(col(MONTH).isin(months)),
        deleted_ids.withColumn("due", lit(True)),
        "customer_id",
    )
    is_retained = col("due").isNull()
    redacted = flagged.withColumns(
        {
            "customer_id": when(is_retained, col("customer_id")),
            "credit_card": when(is_retained, col("credit_card")),
            "erased": col("erased") | ~is_retained,
        }
    )
    overwrite_partitions(redacted.select(orders.columns), folder, [MONTH])


def masked_orders(orders: DataFrame, customers: DataFrame, salt: str) -> DataFrame:
    """Return orders with a pseudonymised customer id, a masked card, and only the customer's country and birth decade."""
    birth_year = year("birthday")
    demographics = customers.select(
        "customer_id",
        "country",
        (birth_year - pmod(birth_year, lit(10))).alias("birth_decade"),
    )
    return lookup_join(orders, demographics, "customer_id").select(
        "id",
        pseudonymise(col("customer_id"), salt).alias("customer_key"),
        masked_card(col("credit_card")).alias("masked_card"),
        "country",
        "birth_decade",
        "order_date",
        "product_id",
        "quantity_product",
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Remove deleted customers and their cards from the stored tables, and return the stored orders.

    Their orders and payment methods are retained to preserve counts and totals. The tables are plain Parquet
    folders rewritten in place, since a versioned table would retain the erased data in its history.
    The first run initializes them from the served customers and the raw orders.
    """
    lake = Lake.open(spark, lake_root)
    customer_folder = lake.folder("stored", "customers")
    order_folder = lake.folder("stored", "orders")
    initial_orders = flatten_orders(read_table(spark, data_dir, "raw_orders")).select(
        *FLAT_ORDER_COLUMNS, "cash_or_card"
    )
    initial_customers = read_table(spark, data_dir, "served_customers").withColumn(
        BUCKET, pmod("id", lit(NUM_BUCKETS))
    )
    customers = read_or_initialize_folder(
        rebalance_by_partition(initial_customers, BUCKET), customer_folder, [BUCKET]
    )
    orders = read_or_initialize_folder(
        partition_by_month(initial_orders.withColumn("erased", lit(False))),
        order_folder,
        [MONTH],
    )
    with temporary_intermediates():
        deleted_ids = materialize(
            get_deleted_customer_ids(read_table(spark, data_dir, "customer_updates"))
        )
        erase_from_orders(orders, order_folder, deleted_ids)
        erase_from_customers(customers, customer_folder, deleted_ids)
    return spark.read.schema(orders.schema).parquet(order_folder).drop(MONTH)


def export_masked_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    salt: str = "demo-salt",
    lake_root: str | None = None,
) -> DataFrame:
    """Overwrite the masked order export for analysts and return it.

    Pass your own secret salt: customer ids are easy to enumerate, so anyone with the salt can reverse the pseudonyms.
    """
    export = masked_orders(
        read_orders(spark, data_dir), read_customers(spark, data_dir), salt
    )
    return overwrite_folder(
        export, Lake.open(spark, lake_root).folder("exports", "masked_orders")
    )
