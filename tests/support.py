"""Helpers for building source tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillworks.plain_sql import with_shared_ctes
from tillworks.schemas import CUSTOMER_ATTRIBUTES, RAW_PRODUCT_COLUMNS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ORDER_FIELDS = [
    ("id", pa.int64()),
    ("customer_id", pa.int64()),
    ("credit_card", pa.string()),
    ("order_date", pa.string()),
    ("delivery_date", pa.string()),
    ("product", pa.struct([("product_id", pa.int64()), ("quantity", pa.int64())])),
]
_PRODUCT_FIELDS = [(name, pa.string()) for name in RAW_PRODUCT_COLUMNS]
_CUSTOMER_FIELDS = [
    ("id", pa.int64()),
    *((name, pa.string()) for name in CUSTOMER_ATTRIBUTES),
]
_CHANGE_FIELDS = [
    ("update_id", pa.int64()),
    ("changed_at", UTC_TIMESTAMP),
    ("change_type", pa.string()),
]
_FILE_FIELDS = [
    ("file_name", pa.string()),
    ("landed_at", UTC_TIMESTAMP),
    ("file_text", pa.string()),
]
SCHEMAS = {
    "raw_orders": pa.schema([*_ORDER_FIELDS, ("landed_at", UTC_TIMESTAMP)]),
    "raw_products": pa.schema(_PRODUCT_FIELDS),
    "raw_customers": pa.schema(_CUSTOMER_FIELDS),
    "order_files": pa.schema(_FILE_FIELDS),
    "product_files": pa.schema(_FILE_FIELDS),
    "order_updates": pa.schema([*_CHANGE_FIELDS, *_ORDER_FIELDS]),
    "customer_updates": pa.schema([*_CHANGE_FIELDS, *_CUSTOMER_FIELDS]),
    "product_history": pa.schema([*_PRODUCT_FIELDS, ("loaded_at", UTC_TIMESTAMP)]),
    "served_customers": pa.schema(
        [
            *(
                (name, pa.date32() if name == "birthday" else dtype)
                for name, dtype in _CUSTOMER_FIELDS
            ),
            ("load_date", UTC_TIMESTAMP),
        ]
    ),
    "served_products": pa.schema(
        [
            ("id", pa.int64()),
            ("name", pa.string()),
            ("category", pa.string()),
            ("price", pa.decimal128(10, 2)),
            ("stock_quantity", pa.int32()),
            ("description", pa.string()),
            ("load_date", UTC_TIMESTAMP),
        ]
    ),
}

# Simulate a cluster: no table is small enough to broadcast, and the session time zone is not UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Apia",
}


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(
    id=1,
    customer=1,
    product=1,
    quantity=1,
    day="1/2/2024",
    delivered=None,
    card=None,
    **overrides,
) -> dict:
    """Build a raw order record, using defaults for any unspecified fields."""
    return {
        "id": id,
        "customer_id": customer,
        "credit_card": card,
        "order_date": day,
        "delivery_date": delivered,
        "product": {"product_id": product, "quantity": quantity},
        "landed_at": utc_timestamp("2024-02-01"),
        **overrides,
    }


def format_date(day) -> str:
    return f"{day.month}/{day.day}/{day.year}"


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all source tables to `folder` as Parquet. Tables with no rows given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return collect_rows(run_sql(data_dir, with_shared_ctes(query)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(UTC_TIMESTAMP) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (value is None, str(type(value)), 0 if value is None else value)
        for value in floats_last
    ]


def assert_rows_equal(actual, expected, *, ordered: bool = False) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-12)
                if both_floats
                else left == right
            )
            assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, *, ordered: bool = False
) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected, ordered=ordered)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the completed task count of each stage run in the block."""
    sc = spark.sparkContext

    def probe_stage_id() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    task_counts, start_stage_id = [], probe_stage_id()
    yield task_counts
    end_stage_id = probe_stage_id()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, end_stage_id)
    )
    task_counts.extend(stage.numCompletedTasks for stage in stages if stage)
