"""Tests for staging, publishing and the end-to-end load. All records and corrupt files are synthetic."""

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    arrow_table,
    assert_rows_equal,
    utc_timestamp,
    order,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillworks.defaults import RUN_TIME
from tillworks.operators.constraints import conform_to_schema
from tillworks.operators.normalize import to_customer_extract
from tillworks.plans.customers import (
    append_idempotently,
    etl_customers,
    populate_source_table,
)
from tillworks.plans.increments import extract_warehouse_increments
from tillworks.plans.load import (
    RunJournal,
    LoadFailedError,
    run_load,
    compute_serving_kpis,
    summarize_serving_tables,
)
from tillworks.plans.publish import get_serving_database
from tillworks.schemas import CUSTOMERS
from tillworks.sources import files
from tillworks.sources.raw import read_json_arrays

HEADER = "id,category,sub_category,product,price\n"
ORDERS = [
    order(
        1,
        customer=1,
        product=7,
        quantity=3,
        day="8/2/2023",
        delivered="2/30/2023",
        card="",
    ),
    order(2, customer=9, product=7, quantity=1, day="soon"),
    order(
        3,
        customer=2,
        product=8,
        quantity=1,
        day="08/03/2023",
        card=12345678901234567890,
    ),
]
CUSTOMER_ROWS = [
    {"id": 1, "country": "Aland", "birthday": "8/2/1981"},
    {"id": 1, "country": "Aland", "birthday": "8/2/1981"},
    {"id": 2, "country": "Borduria", "birthday": "2/30/1990"},
]
EXPECTED_SUMMARY = [
    (*counts, RUN_TIME, RUN_TIME)
    for counts in [("customers", 2, 1), ("products", 1, 1), ("orders", 3, 3)]
]


def drop(lake, entity: str, name: str, text: str) -> None:
    Path(lake.raw(entity)).mkdir(parents=True, exist_ok=True)
    Path(lake.raw(entity), name).write_bytes(text.encode())


@pytest.fixture
def filled(lake):
    drop(lake, "products", "a.csv", HEADER + "007,Tea,,Green tea,12.99\n")
    drop(lake, "orders", "a.json", json.dumps(ORDERS[:1], indent=1, default=str))
    drop(lake, "orders", "b.json", json.dumps(ORDERS[1:], indent=1, default=str))
    return lake


@pytest.fixture
def customers(spark):
    return spark.createDataFrame(arrow_table("raw_customers", CUSTOMER_ROWS))


class SimulatedCrash(BaseException):
    """Simulates abrupt termination of the process."""


class FaultyTarget:
    """Target wrapper that injects a failure into one method of one table a given number of times."""

    def __init__(
        self,
        target,
        table: str,
        method: str,
        error: type[BaseException],
        *,
        times=1,
        after=False,
    ):
        self.target = target
        self.table = table
        self.method = method
        self.error = error
        self.times = times
        self.after = after

    def __call__(self, name: str):
        table = self.target(name)
        if name == self.table and self.times:
            self.times -= 1
            original_method = getattr(table, self.method)

            def fail(df):
                if self.after:
                    original_method(df)
                raise self.error

            setattr(table, self.method, fail)
        return table


def test_json_schema_can_be_inferred(spark, filled):
    assert (
        "landed_at"
        in read_json_arrays(spark, filled.raw("orders"), schema=None).columns
    )


@pytest.mark.parametrize("store", ["lake", "database"])
def test_load_resumes_after_crashes_and_produces_expected_kpis(
    filled, customers, store
):
    target = filled.table if store == "lake" else get_serving_database(filled).table
    with pytest.raises(SimulatedCrash):
        run_load(
            customers,
            filled,
            FaultyTarget(target, "customers", "append", SimulatedCrash, after=True),
            RUN_TIME,
        )
    with pytest.raises(SimulatedCrash):
        run_load(
            customers,
            filled,
            FaultyTarget(target, "orders", "replace", SimulatedCrash),
            RUN_TIME,
        )
    staged_files = sorted(Path(filled.staged("orders")).iterdir())
    run_load(customers, filled, target, RUN_TIME)

    assert sorted(Path(filled.staged("orders")).iterdir()) == staged_files
    assert RunJournal(filled, RUN_TIME).read().count() == 5
    assert_rows_equal(summarize_serving_tables(target), EXPECTED_SUMMARY)
    assert_rows_equal(
        filled.quarantined("customers").select("id", "reasons"),
        [(2, ["birthday: not a valid date"])],
    )
    assert_rows_equal(
        compute_serving_kpis(target),
        [
            ("country", None, "Aland", 2, None),
            ("country", None, None, 2, None),
            ("category", 2023, "Tea", 1, Decimal("38.97")),
            ("category", None, "Tea", 1, Decimal("12.99")),
            ("payment", 2023, "card", 1, Decimal("38.97")),
            ("payment", None, "cash", 1, Decimal("12.99")),
        ],
    )


def test_later_load_fails_on_existing_ids_unless_replacing_customers(filled, customers):
    run_load(customers, filled, filled.table, RUN_TIME)
    kpis = collect_rows(compute_serving_kpis(filled.table))
    tomorrow = RUN_TIME + timedelta(days=1)
    with pytest.raises(LoadFailedError) as exc_info:
        run_load(customers, filled, filled.table, tomorrow)
    assert exc_info.value.__cause__.ids == 1
    assert_rows_equal(summarize_serving_tables(filled.table), EXPECTED_SUMMARY)
    run_load(customers, filled, filled.table, tomorrow, replace_customers=True)
    assert_rows_equal(compute_serving_kpis(filled.table), kpis)
    assert_rows_equal(
        summarize_serving_tables(filled.table),
        [(*row[:3], tomorrow, tomorrow) for row in EXPECTED_SUMMARY],
    )


def test_empty_upload_fails_load_before_orders_are_truncated(filled, customers):
    run_load(customers, filled, filled.table, RUN_TIME)
    drop(filled, "orders", "b.json", "")
    with pytest.raises(LoadFailedError, match="stage_orders"):
        run_load(customers.limit(0), filled, filled.table, RUN_TIME + timedelta(days=1))
    assert_rows_equal(summarize_serving_tables(filled.table), EXPECTED_SUMMARY)


def test_failed_task_is_retried_once(filled, customers):
    run_load(
        customers,
        filled,
        FaultyTarget(filled.table, "customers", "append", OSError, after=True),
        RUN_TIME,
    )
    attempts_df = (
        RunJournal(filled, RUN_TIME).read().filter("task = 'append_customers'")
    )
    assert_rows_equal(
        attempts_df.select("attempt", "outcome"), [(1, "failed"), (2, "succeeded")]
    )
    assert_rows_equal(summarize_serving_tables(filled.table), EXPECTED_SUMMARY)


def test_load_aborts_when_task_fails_twice(filled, customers):
    with pytest.raises(LoadFailedError, match="publish_products"):
        run_load(
            customers,
            filled,
            FaultyTarget(filled.table, "products", "replace", OSError, times=2),
            RUN_TIME,
        )
    assert not filled.table("orders").exists()


def test_partial_append_is_completed_and_later_run_appends_again(lake, customers):
    table = lake.table("customers")
    extract_df = to_customer_extract(customers, RUN_TIME)
    table.append(extract_df.filter("id = 1").limit(1))
    append_idempotently(extract_df, table, RUN_TIME)
    assert_rows_equal(table.read(), extract_df)
    tomorrow = RUN_TIME + timedelta(days=1)
    append_idempotently(to_customer_extract(customers, tomorrow), table, tomorrow)
    assert table.read().count() == 6


def test_append_raises_when_rows_were_written_twice(lake, customers):
    table = lake.table("customers")
    extract_df = to_customer_extract(customers, RUN_TIME)
    table.append(extract_df.union(extract_df.filter("id = 2")))
    with pytest.raises(RuntimeError, match="written twice"):
        append_idempotently(extract_df, table, RUN_TIME)


def test_append_is_idempotent_for_declared_table_with_date_column(lake, customers):
    table = lake.declared_table(CUSTOMERS)
    for _ in range(2):
        append_idempotently(to_customer_extract(customers, RUN_TIME), table, RUN_TIME)
    assert_rows_equal(
        table.read().select("id", "birthday"),
        [(1, date(1981, 8, 2)), (1, date(1981, 8, 2)), (2, None)],
    )


def test_loaded_and_quarantined_customer_counts_reconcile_and_rerun_appends(
    spark, lake, awkward_dir
):
    loaded_count = etl_customers(spark, awkward_dir, lake_root=lake.root).count()
    assert loaded_count + lake.quarantined("customers").count() == len(
        read_table_rows(awkward_dir, "raw_customers")
    )
    assert (
        etl_customers(spark, awkward_dir, lake_root=lake.root).count()
        == 2 * loaded_count
    )


def test_customers_are_extracted_from_a_warehouse_table(spark, lake, customers):
    warehouse = get_serving_database(lake)
    warehouse.table("people").replace(customers)
    loaded_df = etl_customers(
        spark, "unused", source_table="PEOPLE", warehouse=warehouse.name
    )
    assert_rows_equal(loaded_df.select("id", "birthday"), [(1, "1981-08-02")] * 2)


def test_incremental_extract_loads_rows_exactly_once_after_crash(
    spark, lake, tmp_path, monkeypatch
):
    def run_extract(day: int, *update_ids: int):
        changes = [
            {
                "update_id": id,
                "changed_at": utc_timestamp(f"2024-0{9 - id}-01"),
                "id": 1,
            }
            for id in update_ids
        ]
        data_dir = write_tables(tmp_path / str(day), customer_updates=changes)
        df = extract_warehouse_increments(
            spark,
            data_dir,
            lake_root=lake.root,
            run_time=utc_timestamp(f"2025-01-0{day}"),
        )
        return df.select("update_id", F.day("load_date"))

    assert_rows_equal(run_extract(1), [])
    assert_rows_equal(run_extract(2, 1, 2, 2), [(1, 2), (2, 2)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "write_text", None)
        run_extract(3, 1, 2, 3)
    assert_rows_equal(run_extract(4, 1, 1, 2, 3, 4), [(1, 2), (2, 2), (3, 4), (4, 4)])
    assert run_extract(5, 1, 2, 3, 4).count() == 4


def test_source_table_matches_batch_columns_by_name(lake, customers):
    reordered_df = customers.select(customers.columns[::-1])
    assert_rows_equal(
        populate_source_table(lake, [customers, reordered_df]),
        customers.union(customers),
    )
    with pytest.raises(ValueError, match="nickname"):
        populate_source_table(lake, [customers.withColumn("nickname", lit("Al"))])


def test_conform_to_schema_casts_by_name_and_raises_on_invalid_values(customers):
    staged_df = to_customer_extract(customers, RUN_TIME)
    conformed_df = conform_to_schema(
        staged_df.select(staged_df.columns[::-1]), CUSTOMERS
    )
    assert conformed_df.columns == CUSTOMERS.column_names
    assert conformed_df.first().birthday == date(1981, 8, 2)
    with pytest.raises(Exception, match="customers.gender"):
        conform_to_schema(
            staged_df.withColumn("gender", lit("x" * 51)), CUSTOMERS
        ).collect()
