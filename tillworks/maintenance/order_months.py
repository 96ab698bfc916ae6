"""A store of full order rows, partitioned by order month, that supports backfilling late-arriving orders."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, substring

from tillworks.functions.dates import iso_day
from tillworks.schemas import FEED_SCHEMAS
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake, run_id
from tillworks.sources.parquet import (
    rebalance_by_partition,
    overwrite_partitions,
    read_or_initialize_folder,
)

MONTH = "order_month"
BATCH = "batch"


def partition_by_month(orders: DataFrame) -> DataFrame:
    """Add `order_month` (yyyy-MM, or 'unknown' if the raw date cannot be parsed) and rebalance by it for writing."""
    month = coalesce(substring(iso_day(col("order_date")), 1, 7), lit("unknown"))
    return rebalance_by_partition(orders.withColumn(MONTH, month), MONTH)


class MonthlyOrderStore:
    """Orders partitioned as `order_month=<yyyy-MM>/batch=<name>`.

    Each batch has its own subpartition in the months it affects, so adding a batch neither reads nor rewrites
    existing rows, and rerunning it overwrites only its own files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, raw_orders: DataFrame) -> None:
        """Write the initial load, unless the store is already initialized."""
        read_or_initialize_folder(
            partition_by_month(raw_orders).withColumn(BATCH, lit("initial")),
            self.folder,
            [MONTH, BATCH],
        )

    def add(self, raw_orders: DataFrame, batch_id: str) -> None:
        overwrite_partitions(
            partition_by_month(raw_orders).withColumn(BATCH, lit(batch_id)),
            self.folder,
            [MONTH, BATCH],
        )

    def read(self) -> DataFrame:
        schema = f"{FEED_SCHEMAS['raw_orders']}, {MONTH} STRING, {BATCH} STRING"
        return self.spark.read.schema(schema).parquet(self.folder)

    def effect_of(self, batch_id: str) -> DataFrame:
        """Count each month's rows in the stored files: excluding the batch, in the batch and in total."""
        rows_added = count_if(col(BATCH) == batch_id)
        return (
            self.read()
            .groupBy(MONTH)
            .agg(
                (count("*") - rows_added).alias("rows_before"),
                rows_added.alias("rows_added"),
                count("*").alias("rows_after"),
                (rows_added > 0).alias("touched"),
            )
        )


def backfill_order_months(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 7, 1, tzinfo=UTC),
    until: datetime | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Backfill orders that landed at or after `cutoff`, and return each month's row counts before and after.

    The first run initializes the store with earlier orders. The batch id is derived from `cutoff`, so reruns
    are idempotent. For scheduled runs, set `until` to the next run's cutoff.
    """
    orders = read_table(spark, data_dir, "raw_orders")
    landed_at = col("landed_at")
    store = MonthlyOrderStore(
        spark, Lake.open(spark, lake_root).folder("stored", "order_months")
    )
    store.start(orders.filter(landed_at < cutoff))
    batch_id = f"since-{run_id(cutoff)}"
    new_orders = orders.filter(landed_at >= cutoff)
    store.add(new_orders.filter(landed_at < until) if until else new_orders, batch_id)
    return store.effect_of(batch_id)
