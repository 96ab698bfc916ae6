"""Incrementally extract customer changes from the warehouse, using a high-water mark."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.defaults import RUN_TIME
from tillworks.functions.dates import iso_day
from tillworks.operators.normalize import with_load_time
from tillworks.schemas import CUSTOMER_COLUMNS, LOAD_DATE
from tillworks.scratch import materialize, temporary_intermediates
from tillworks.sources.extracts import read_source
from tillworks.sources.lake import Lake
from tillworks.sources.tables import AggregateTable


def extract_increment(
    changes: DataFrame, extract_table: AggregateTable, run_time: datetime
) -> None:
    """Deduplicate and append the changes whose `update_id` is above the high-water mark of `extract_table`.

    The high-water mark is committed atomically with the rows, so an interruption cannot skip or duplicate any. The
    filter is pushed down to the warehouse. Change timestamps would not work, as a change may be recorded weeks late.
    """
    if high_water_mark := extract_table.last_tag():
        changes = changes.filter(col("update_id") > int(high_water_mark))
    new_changes = changes.select(
        "update_id", "changed_at", "change_type", *CUSTOMER_COLUMNS
    ).distinct()
    with temporary_intermediates():
        increment = materialize(
            with_load_time(
                new_changes.withColumn("birthday", iso_day(col("birthday"))),
                LOAD_DATE,
                run_time,
            )
        )
        max_update_id = increment.agg(F.max("update_id")).first()[0]
        if max_update_id is None:
            extract_table.create_if_missing(increment)
        else:
            extract_table.merge(increment, str(max_update_id))


def extract_warehouse_increments(
    spark: SparkSession,
    data_dir: str,
    *,
    source_table: str = "customer_updates",
    warehouse: str | None = None,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the warehouse's new customer changes to the stored extract, and return the extract.

    `source_table` is read from `warehouse`, a schema in a Spark or JDBC catalog, or from `data_dir` if none is given.
    """
    extract_table = Lake.open(spark, lake_root).folded_table("customer_changes")
    extract_increment(
        read_source(spark, data_dir, source_table, warehouse), extract_table, run_time
    )
    return extract_table.read()
