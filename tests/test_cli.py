from datetime import date
from pathlib import Path

import pytest

from tests.support import utc_timestamp
from tillworks.cli import parse_job_arguments, main
from tillworks.jobs import JOBS
from tillworks.streaming.runtime import StreamOptions


def test_lists_jobs_with_parameters(capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    assert all(f"{name}: " in output for name in JOBS)
    assert "--set idle_days=180" in output


def test_parses_job_arguments_by_parameter_type():
    assert parse_job_arguments(
        JOBS["dormant_products"], ["report_day=2024-03-01", "idle_days=7"]
    ) == {
        "report_day": date(2024, 3, 1),
        "idle_days": 7,
    }
    assert parse_job_arguments(
        JOBS["stream_stage_orders"], ["interval=1 minute", "run_time=2024-03-01"]
    ) == {
        "options": StreamOptions(interval="1 minute"),
        "run_time": utc_timestamp("2024-03-01"),
    }
    with pytest.raises(SystemExit):
        main(["run", "sales_cube", "--data", "nowhere", "--set", "colour=red"])


def test_run_writes_job_output(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "top_products_by_category",
            "--data",
            small_dir,
            "--set",
            "top=1",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert {
        row.sales_rank for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1}


def test_partial_then_full_load_populates_serving_tables_for_kpis(
    lake, small_dir, capsys
):
    raw_files = {
        "products": "id,category,sub_category,product,price\n1,Tea,b,c,2.50\n",
        "orders": '[{"id": 1, "order_date": "3/1/2024", "product": {"product_id": 1, "quantity": 3}}]',
    }
    for entity, text in raw_files.items():
        Path(lake.raw(entity)).mkdir(parents=True)
        Path(lake.raw(entity), "drop").write_text(text)
    customers_path = f"{small_dir}/raw_customers.parquet"
    load_args = [
        "load",
        "--lake",
        lake.root,
        "--customers-path",
        customers_path,
        "--run-time",
        "2025-01-01",
    ]

    main([*load_args, "--through", "stage_orders"])
    customer_count = lake.table("customers").read().count()
    assert customer_count > 100 and not lake.table("products").exists()
    main(["staged", "--lake", lake.root])
    assert "|orders|present|1|1|" in capsys.readouterr().out.replace(" ", "")
    main(load_args)
    assert (
        lake.table("orders").read().count()
        == lake.table("products").read().count()
        == 1
    )
    assert lake.table("customers").read().count() == customer_count

    main(["kpi", "category", "--lake", lake.root])
    assert "|2024|Tea|1|7.50|" in capsys.readouterr().out.replace(" ", "")
