"""Load customers from the warehouse into the serving table."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.defaults import RUN_TIME
from tillworks.functions.dates import is_invalid_date
from tillworks.operators.constraints import REASONS
from tillworks.operators.normalize import to_customer_extract
from tillworks.schemas import CUSTOMER_COLUMNS, LOAD_DATE, SOURCE_CUSTOMERS
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_source
from tillworks.sources.lake import Lake
from tillworks.sources.tables import Table, align_columns


class DuplicateKeyError(RuntimeError):
    """The extract contains customers loaded by an earlier run. Appending them would double-count their orders."""

    def __init__(self, ids: int) -> None:
        super().__init__(
            f"{ids} customer ids are already served. Replace the customers instead of appending them."
        )
        self.ids = ids


def extract_customers(source: DataFrame, lake: Lake, run_time: datetime) -> DataFrame:
    """Return the source's customers, ready to load. Rows with an invalid birthday are quarantined instead."""
    customers = source.select(*CUSTOMER_COLUMNS)
    has_invalid_birthday = is_invalid_date(col("birthday"))
    rejected = customers.filter(has_invalid_birthday).withColumn(
        REASONS, lit(["birthday: not a valid date"])
    )
    lake.quarantine("customers", rejected, run_time)
    return to_customer_extract(customers.filter(~has_invalid_birthday), run_time)


def append_with_key_check(
    customers: DataFrame, table: Table, run_time: datetime
) -> None:
    """Append idempotently after a primary key check. Raise `DuplicateKeyError` if another run loaded any of the ids."""
    if table.exists():
        existing_ids = (
            table.read()
            .filter(~col(LOAD_DATE).eqNullSafe(run_time))
            .select("id")
            .distinct()
        )
        if (
            duplicate_count := customers.select("id")
            .distinct()
            .join(existing_ids, "id")
            .count()
        ):
            raise DuplicateKeyError(duplicate_count)
    append_idempotently(customers, table, run_time)


def append_idempotently(customers: DataFrame, table: Table, run_time: datetime) -> None:
    """Append a run's customers, skipping rows already written by an interrupted attempt of the same run.

    The run's rows are identified by their load time. A multiset difference preserves duplicates in the source.
    A database can end up with rows written twice if a task is lost just after its commit. That cannot be
    repaired here, so it raises an error.
    """
    if table.exists():
        written = table.read().filter(col(LOAD_DATE) == run_time)
        if not written.isEmpty():
            customers = align_columns(customers, written)
            if not written.exceptAll(customers).intersect(customers).isEmpty():
                raise RuntimeError(
                    f"Customers were written twice. Delete those with {LOAD_DATE} {run_time} and rerun."
                )
            customers = materialize(customers.exceptAll(written))
    table.append(customers)


def populate_source_table(lake: Lake, batches: Iterable[DataFrame]) -> DataFrame:
    """Declare the warehouse's customer table, insert each batch by column name, and return the table."""
    table = lake.declared_table(SOURCE_CUSTOMERS)
    for batch in batches:
        table.insert(batch)
    return table.read()


def etl_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    source_table: str = "raw_customers",
    warehouse: str | None = None,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the warehouse's customers to the serving table, which has no primary key, and return that table.

    `source_table` is read from `warehouse`, a schema in a Spark or JDBC catalog, or from `data_dir` if none is given.
    Every run appends the full extract again. Use the `upsert_customers` job to keep one row per customer.
    """
    lake = Lake.open(spark, lake_root)
    table = lake.table("customers")
    table.append(
        extract_customers(
            read_source(spark, data_dir, source_table, warehouse), lake, run_time
        )
    )
    return table.read()
