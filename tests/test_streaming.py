"""Test that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    utc_timestamp,
    order,
    read_table_rows,
    tasks_per_stage,
)
from tillworks.jobs import JOBS
from tillworks.plain_sql import get_plain_sql
from tillworks.sources.tables import AggregateTable
from tillworks.streaming import orders
from tillworks.streaming.customers import (
    stream_customer_purchase_sessions,
    stream_upsert_customers,
)
from tillworks.streaming.deliveries import stream_delivery_confirmations
from tillworks.streaming.runtime import StreamOptions

STREAMED_TABLES = ("raw_orders", "order_updates", "customer_updates")
STREAMING_JOBS = [
    name for name in JOBS if name.startswith("stream_") and get_plain_sql(JOBS[name])
]


class LandingZone:
    """A landing directory where tests write streaming input files."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder / "landing"
        self.options = StreamOptions(
            lake_root=str(folder / "lake"),
            landing_dir=str(self.folder),
            max_batch_bytes=1,
        )
        self.files = 0

    def place(self, folder: str, file_name: str) -> Path:
        (self.folder / folder).mkdir(parents=True, exist_ok=True)
        return self.folder / folder / file_name

    def deliver(self, table: str, rows: list[dict]) -> None:
        self.files += 1
        pq.write_table(
            arrow_table(table, rows),
            self.place(f"{table}.parquet", f"{self.files}.parquet"),
        )
        if table == "raw_orders":
            self.place("orders", f"{self.files}.json").write_text(
                json.dumps(rows, indent=1, default=str)
            )

    def deliver_share(self, data_dir: str, shard_index: int, num_shards: int) -> None:
        for table in STREAMED_TABLES:
            rows = read_table_rows(data_dir, table)
            random.Random(3).shuffle(rows)
            self.deliver(table, rows[shard_index::num_shards])


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path)


def crash_after_merge(monkeypatch) -> None:
    """Patch `merge` to raise after writing, leaving the batch fully or partially written but uncommitted."""
    original_merge = AggregateTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("crashed after writing")

    monkeypatch.setattr(AggregateTable, "merge", merge_then_fail)


def delete_last_commit(lake_root: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = Path(lake_root).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_sql_after_empty_start_shuffled_batches_and_crash(
    spark, awkward_dir, landing, monkeypatch, name
):
    job = JOBS[name]
    job(spark, awkward_dir, options=landing.options)
    landing.deliver_share(awkward_dir, 0, 3)
    job(spark, awkward_dir, options=landing.options)
    landing.deliver_share(awkward_dir, 1, 3)
    if job in (orders.stream_stage_orders, orders.stream_dedupe_orders):
        job(spark, awkward_dir, options=landing.options)
        delete_last_commit(landing.options.lake_root)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed after writing"
        ):
            crash_after_merge(patch)
            job(spark, awkward_dir, options=landing.options)
    landing.deliver_share(awkward_dir, 2, 3)
    assert_matches_sql(
        job(spark, awkward_dir, options=landing.options),
        awkward_dir,
        get_plain_sql(job),
    )


def test_serves_last_record_of_latest_file_regardless_of_arrival_order(
    spark, lake, empty_dir, landing, monkeypatch
):
    def ingest_files(records_by_file: dict[str, list[tuple]]):
        for file_name, records in records_by_file.items():
            payload = json.dumps(
                [order(id, quantity=quantity) for id, quantity in records], default=str
            )
            landing.place("orders", file_name).write_text(payload)
        return orders.stream_files_to_serving(
            spark, empty_dir, options=landing.options
        ).select("id", "quantity_product")

    monkeypatch.setattr(orders, "WHOLE_DROP_BYTES", 600)
    assert_rows_equal(ingest_files({}), [])
    assert_rows_equal(
        ingest_files(
            {"10~a": [(1, 9), (1, 2), (2, 9), (None, 9)], "11~bad": [(1, "many")]}
        ),
        [(1, 2), (2, 9)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed after writing"
    ):
        crash_after_merge(patch)
        ingest_files({"9~z": [(1, 7), (3, 7)], "10~b": [(2, 1)]})
    assert_rows_equal(ingest_files({}), [(1, 2), (2, 1), (3, 7)])
    assert lake.read("transformed_data", "order_versions").count() == 7
    assert_rows_equal(
        orders.get_quarantine_table(lake, "order_versions").read().select("file_name"),
        [("11~bad",)],
    )


def test_small_files_are_coalesced_into_fewer_tasks(spark, empty_dir, landing):
    ids = range(20 * spark.sparkContext.defaultParallelism + 40)
    for id in ids:
        landing.place("orders", f"{id}.json").write_text(
            json.dumps([order(id)], default=str)
        )
    options = StreamOptions(
        lake_root=landing.options.lake_root, landing_dir=landing.options.landing_dir
    )
    with tasks_per_stage(spark) as task_counts:
        serving_df = orders.stream_files_to_serving(spark, empty_dir, options=options)
    assert_rows_equal(serving_df.select("id"), [(id,) for id in ids])
    assert max(task_counts) < len(ids) / 2


def test_late_order_merges_two_sessions(spark, empty_dir, landing):
    def run_stream():
        return stream_customer_purchase_sessions(
            spark, empty_dir, options=landing.options
        ).select("orders", "units")

    landing.deliver(
        "raw_orders",
        [order(day="1/1/2024", quantity=None), order(day="3/1/2024", quantity=2)],
    )
    assert_rows_equal(run_stream(), [(1, 0), (1, 2)])
    landing.deliver(
        "raw_orders", [order(day="1/31/2024", quantity=3), order(day="4/1/2024")]
    )
    assert_rows_equal(run_stream(), [(3, 5), (1, 1)])


def test_stale_upsert_does_not_restore_deleted_customer(spark, empty_dir, landing):
    for update_id, day, change_type in [
        (1, "2024-05-02", "delete"),
        (2, "2024-05-01", "upsert"),
    ]:
        change = {
            "update_id": update_id,
            "changed_at": utc_timestamp(day),
            "change_type": change_type,
            "id": 1,
        }
        landing.deliver("customer_updates", [change])
        assert stream_upsert_customers(
            spark, empty_dir, options=landing.options
        ).isEmpty()


def test_delivery_update_within_deadline_confirms_order_regardless_of_arrival_order(
    spark, empty_dir, landing
):
    def make_update(id: int, changed_at: str) -> dict:
        return order(
            id,
            delivered="garbled",
            update_id=id,
            changed_at=utc_timestamp(changed_at),
            change_type="upsert",
        )

    def run_stream():
        return stream_delivery_confirmations(
            spark, empty_dir, options=landing.options
        ).select("id", "status")

    landing.deliver(
        "order_updates",
        [make_update(1, "2024-02-15"), make_update(2, "2024-02-15T00:00:00.000001")],
    )
    assert_rows_equal(run_stream(), [])
    landing.deliver(
        "raw_orders",
        [order(id, landed_at=utc_timestamp("2024-02-01")) for id in (1, 2, 3)],
    )
    assert_rows_equal(
        run_stream(), [(1, "confirmed"), (2, "unconfirmed"), (3, "unconfirmed")]
    )
    landing.deliver("order_updates", [make_update(3, "2024-02-01")])
    assert_rows_equal(
        run_stream(), [(1, "confirmed"), (2, "unconfirmed"), (3, "confirmed")]
    )
