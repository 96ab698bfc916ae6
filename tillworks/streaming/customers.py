"""Customer streaming jobs: upsert records from the change feed and build purchase sessions from orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from tillworks.functions.dates import parse_date
from tillworks.operators.normalize import to_typed_orders
from tillworks.operators.versions import is_deletion, get_latest_changes
from tillworks.schemas import CUSTOMERS, LOAD_DATE
from tillworks.sources.extracts import read_table
from tillworks.sources.tables import DELETED_COLUMN
from tillworks.streaming.runtime import StreamingJob, StreamOptions


def build_single_day_sessions(orders: DataFrame) -> DataFrame:
    """Build one purchase session per customer and order date."""
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", col("order_date").alias("first_order_date"))
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("orders"),
            coalesce(F.sum("quantity_product"), lit(0)).alias("units"),
        )
    )


def united_spells(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `max_gap_days` apart.

    Sessions per customer are bounded by the number of calendar days, which limits skew.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_order_date", "last_order_date"
    )
    max_previous_end = F.max("last_order_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_pause", datediff("first_order_date", max_previous_end) > max_gap_days
        )
        .withColumn("spell", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
        )
        .drop("spell")
    )


def stream_customer_purchase_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions | None = None,
    max_gap_days: int = 30
) -> DataFrame:
    """Maintain each customer's purchase sessions: sequences of orders at most `max_gap_days` apart.

    Spark finalizes session windows at the watermark, but a late order can bridge two old sessions. Each micro-batch
    therefore writes its sessions independently, and the table merges those that overlap or fall within the gap.
    """
    job = StreamingJob(spark, "buying_spells", data_dir, options)
    merge_sessions = partial(united_spells, max_gap_days=max_gap_days)
    orders = to_typed_orders(job.follow("raw_orders"))
    return job.keep_current(
        job.lake.folded_table(job.name, fold=merge_sessions),
        orders,
        lambda batch: merge_sessions(build_single_day_sessions(batch)),
    )


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, *, options: StreamOptions | None = None
) -> DataFrame:
    """Apply the customer change feed to a table seeded from `served_customers`, and return the table.

    The streaming state holds each customer's latest change, including deletes. Older changes that arrive out of
    order are ignored, so they cannot overwrite a record or restore a deleted one.
    """
    job = StreamingJob(spark, "live_customers", data_dir, options)
    table = job.lake.keyed_table(job.name, "id")
    table.create_if_missing(
        read_table(spark, data_dir, "served_customers").select(CUSTOMERS.column_names)
    )
    changes_df = (
        get_latest_changes(job.follow("customer_updates"))
        .withColumns(
            {"birthday": parse_date(col("birthday")), LOAD_DATE: col("changed_at")}
        )
        .select(*CUSTOMERS.column_names, is_deletion().alias(DELETED_COLUMN))
    )
    return job.keep_current(table, changes_df)
