"""Tests for how the maintenance jobs modify stored tables. Job results are compared with SQL elsewhere."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.dataset as ds
import pytest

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
from tillworks.maintenance.compaction import compact_order_store
from tillworks.maintenance.dimensions import upsert_customers, upsert_products
from tillworks.maintenance.drops import merge_product_files
from tillworks.maintenance.facts import build_order_facts
from tillworks.maintenance.order_months import MonthlyOrderStore, backfill_order_months
from tillworks.maintenance.orders import dedupe_orders, upsert_orders
from tillworks.maintenance.privacy import erase_deleted_customers, export_masked_orders
from tillworks.maintenance.summaries import refresh_category_sales
from tillworks.sources import files


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.mark.parametrize(
    "job",
    [
        upsert_orders,
        refresh_category_sales,
        erase_deleted_customers,
        export_masked_orders,
        build_order_facts,
    ],
)
def test_job_is_idempotent(spark, lake, awkward_dir, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, lake_root=lake.root))
    assert_rows_equal(job(spark, awkward_dir, lake_root=lake.root), first_run_rows)


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [(upsert_customers, "merged_customers"), (upsert_products, "merged_products")],
)
def test_upserting_unchanged_extract_preserves_load_timestamps(
    spark, lake, awkward_dir, job, quarantine
):
    first_run_rows = collect_rows(job(spark, awkward_dir, lake_root=lake.root))
    assert_rows_equal(
        job(
            spark,
            awkward_dir,
            lake_root=lake.root,
            run_time=RUN_TIME + timedelta(days=1),
        ),
        first_run_rows,
    )
    reasons = {
        reason
        for (reasons,) in collect_rows(lake.quarantined(quarantine).select("reasons"))
        for reason in reasons
    }
    assert {"id: missing", "id: conflicting rows"} <= reasons


def test_incremental_refresh_matches_full_recompute_as_inputs_change(
    spark, lake, tmp_path
):
    def make_change(update_id: int, change_type: str, record: dict) -> dict:
        return {
            **record,
            "update_id": update_id,
            "changed_at": utc_timestamp(f"2024-03-0{update_id}"),
            "change_type": change_type,
        }

    change_feed = [
        make_change(1, "upsert", order(2, day="1/1/2023")),
        make_change(2, "delete", {"id": 1}),
        make_change(3, "delete", {"id": 2}),
    ]
    late_order = order(3, quantity=2, landed_at=utc_timestamp("2024-04-01"))
    daily_runs = [
        (
            [order(1)],
            change_feed[:1],
            "Tea",
            "10",
            [(2023, "Tea", 0, 1, 0, 10), (2024, "Tea", 1, 1, 10, 10)],
        ),
        ([order(1)], change_feed, "Tea", "15", [(2024, "Tea", 1, 0, 15, 0)]),
        (
            [order(1), late_order],
            change_feed,
            "Drinks",
            "15",
            [(2024, "Drinks", 2, 1, 45, 30)],
        ),
    ]
    for day, (orders, updates, category, price, expected) in enumerate(daily_runs):
        products = [{"id": "1", "category": category, "price": price}]
        data_dir = write_tables(
            tmp_path / str(day),
            raw_orders=orders,
            order_updates=updates,
            raw_products=products,
        )
        assert_rows_equal(
            refresh_category_sales(spark, data_dir, lake_root=lake.root), expected
        )


def test_compaction_recovers_from_crash_and_skips_compact_partitions(
    spark, lake, tmp_path, monkeypatch
):
    days = [
        *(f"2024-{month:02d}-{day:02d}" for month in (1, 2) for day in range(1, 11)),
        "2024-03-31T23:59",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order(7, landed_at=utc_timestamp(day)) for day in days] * 20,
    )
    store_dir = lake.folder("stored", "landed_orders")
    compact_order_store(spark, data_dir, lake_root=lake.root, target_bytes=1)
    march_files = list_data_files(f"{store_dir}/landing_month=2024-03")
    allowed_moves = iter([files.move] * 2)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(allowed_moves)(*args))
        compact_order_store(spark, data_dir, lake_root=lake.root, target_bytes=15_000)
    report_df = compact_order_store(
        spark, data_dir, lake_root=lake.root, target_bytes=15_000
    )
    expected = [
        ("2024-01", 200, 1, 10, 200),
        ("2024-02", 200, 1, 10, 200),
        ("2024-03", 20, 1, 1, 20),
    ]
    assert_rows_equal(
        report_df.drop("files_before", "bytes_before", "files_after"), expected
    )
    # The partition compacted by the interrupted run shrank enough to fit in a single file.
    assert_rows_equal(
        report_df.select("files_before", "files_after"), [(2, 1), (10, 2), (1, 1)]
    )
    assert list_data_files(f"{store_dir}/landing_month=2024-03") == march_files


def test_product_files_are_merged_per_column_in_landing_order(spark, lake, tmp_path):
    # The product files, including the malformed ones, are synthetic.
    header = "id,category,sub_category,product,price"
    march, april, may, june = (
        utc_timestamp(f"2024-0{month}-01") for month in range(3, 7)
    )
    csv_by_landing_time = {
        june: f"{header}\n001,Tea,,Green tea,3.005\n4,,,Jug,7\n2,Tea,,Black tea,free\n",
        may: f"{header},stock_quantity\n1,Tea,,Tea,2,40\n3,Toys,,Kite,5,\n",
        march: f"{header},description\n2,Old,,Stale name,1,stale\n",
        april: "id;price\n1;9\n",
    }
    existing_product = {
        "name": "Served",
        "price": Decimal(9),
        "stock_quantity": 6,
        "description": "kept",
        "load_date": april,
    }
    data_dir = write_tables(
        tmp_path / "data",
        served_products=[{"id": id, **existing_product} for id in (1, 2, 9)],
        product_files=[
            {"file_name": str(ts.month), "landed_at": ts, "file_text": text}
            for ts, text in csv_by_landing_time.items()
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            merge_product_files(spark, data_dir, lake_root=lake.root),
            [
                (1, "Green tea", "Tea", Decimal("3.01"), 40, "kept", june),
                (2, "Served", None, 9, 6, "kept", april),
                (3, "Kite", "Toys", 5, None, None, may),
                (4, "Jug", None, 7, 0, None, june),
                (9, "Served", None, 9, 6, "kept", april),
            ],
        )
    quarantined_df = lake.quarantined("product_offers").select("id", "reasons")
    assert_rows_equal(quarantined_df, [("2", ["price: not a valid decimal(10,2)"])])


def test_deduplication_accounts_for_every_row(spark, lake, awkward_dir):
    total_copies = sum(
        row[-1]
        for row in collect_rows(dedupe_orders(spark, awkward_dir, lake_root=lake.root))
    )
    assert total_copies + lake.quarantined("orders_without_id").count() == len(
        read_table_rows(awkward_dir, "raw_orders")
    )


def test_backfill_is_idempotent_and_preserves_existing_files(spark, lake, tmp_path):
    july = utc_timestamp("2024-07-01")
    august = utc_timestamp("2024-08-01")
    rows = [
        order(day="1/5/2024"),
        order(day="2/5/2024"),
        *[order(day="2/6/2024", landed_at=july)] * 2,
        order(day="soon", landed_at=july),
        order(day="1/6/2024", landed_at=august),
    ]
    data_dir = write_tables(tmp_path / "data", raw_orders=rows)
    store = MonthlyOrderStore(spark, lake.folder("stored", "order_months"))
    january_files = []
    for _ in range(2):
        assert_rows_equal(
            backfill_order_months(
                spark, data_dir, cutoff=july, until=august, lake_root=lake.root
            ),
            [
                ("2024-01", 1, 0, 1, False),
                ("2024-02", 1, 2, 3, True),
                ("unknown", 0, 1, 1, True),
            ],
        )
        january_files.append(list_data_files(Path(store.folder, "order_month=2024-01")))
    assert january_files[0] == january_files[1]

    existing_files = list_data_files(store.folder)
    backfill_order_months(spark, data_dir, cutoff=august, lake_root=lake.root)
    assert existing_files < list_data_files(store.folder)
    orders_df = spark.createDataFrame(arrow_table("raw_orders", rows))
    to_json_expr = "to_json(struct(*))"
    assert_rows_equal(
        store.read().select(orders_df.columns).selectExpr(to_json_expr),
        orders_df.selectExpr(to_json_expr),
    )


def test_erasure_removes_pii_from_lake_and_skips_unaffected_partitions(
    spark, lake, tmp_path
):
    # The customer and card data is synthetic.
    tables = {
        "served_customers": [
            {"id": 1, "email": "gone@mail.example"},
            {"id": 2, "email": "kept@mail.example"},
        ],
        "raw_orders": [
            order(1, customer=1, card="tok_gone"),
            order(2, customer=2, card="tok_kept", day="3/1/2024"),
        ],
    }
    erase_deleted_customers(
        spark, write_tables(tmp_path / "before", **tables), lake_root=lake.root
    )
    march_files = list_data_files(
        Path(lake.folder("stored", "orders"), "order_month=2024-03")
    )

    deletion = {
        "update_id": 1,
        "changed_at": utc_timestamp("2024-05-01"),
        "change_type": "delete",
        "id": 1,
    }
    data_dir = write_tables(tmp_path / "after", customer_updates=[deletion], **tables)
    orders_df = erase_deleted_customers(spark, data_dir, lake_root=lake.root)
    expected = [(1, None, "card", True), (2, 2, "card", False)]
    assert_rows_equal(
        orders_df.select("id", "customer_id", "cash_or_card", "erased"), expected
    )
    lake_contents = str(
        [ds.dataset(path).to_table().to_pylist() for path in list_data_files(lake.root)]
    )
    assert "gone" not in lake_contents and "kept@" in lake_contents
    assert march_files and march_files <= list_data_files(lake.root)


def test_facts_are_partitioned_by_year(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order(day=day) for day in ("1/1/2023", "1/1/2024", None)],
    )
    build_order_facts(spark, data_dir, lake_root=lake.root)
    partitions = {
        path.parent.name for path in list_data_files(lake.folder("facts", "orders"))
    }
    assert partitions == {"year=2023", "year=2024", "year=__HIVE_DEFAULT_PARTITION__"}
