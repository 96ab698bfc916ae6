"""Verify that every job with an exact result matches its plain SQL equivalent."""

import json
import re

import pytest

from tests.support import assert_matches_sql, physical_plan, read_table_rows
from tillworks.jobs import JOBS
from tillworks.plain_sql import get_plain_sql
from tillworks.streaming.orders import stream_stage_orders

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_plain_sql(job)]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
ORDERED_JOBS = {
    "kpi_orders_by_country",
    "kpi_category_sales_by_year",
    "kpi_payment_sales_by_year",
    "busiest_customers",
    "products_by_yearly_sales",
}


@pytest.fixture
def check(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget

    def get_checked_writer(df):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(df))
        return original_write_getter(df)

    # Jobs that write return only a scan of their output, so check their transformation plans at write time.
    monkeypatch.setattr(dataframe_cls, "write", property(get_checked_writer))

    def assert_job_matches_sql(name: str, data_dir: str) -> None:
        job, source_dir = JOBS[name], data_dir
        if job is stream_stage_orders:
            (tmp_path / "orders").mkdir()
            (tmp_path / "orders" / "all.json").write_text(
                json.dumps(read_table_rows(data_dir, "raw_orders"), default=str)
            )
            source_dir = str(tmp_path)
        result_df = job(spark, source_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result_df))
        assert_matches_sql(
            result_df, data_dir, get_plain_sql(job), ordered=name in ORDERED_JOBS
        )

    return assert_job_matches_sql


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_data(check, small_dir, name):
    check(name, small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    check, cluster_like, awkward_dir, name
):
    check(name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, check, empty_dir, name):
    if name in JOBS_WITH_SQL:
        check(name, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).collect() == []
