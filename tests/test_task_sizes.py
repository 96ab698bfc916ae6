"""Test that high fan-out jobs scale their task count with row count, regardless of the shuffle partition setting."""

import pytest

from tests.support import assert_rows_equal, order, tasks_per_stage, write_tables
from tillworks import session
from tillworks.jobs import JOBS


@pytest.fixture
def most_tasks(spark, tmp_path, monkeypatch):
    """Run a job with a low `ROWS_PER_TASK`, check its result is unchanged and return its maximum tasks per stage."""

    def run(job_name: str, orders: list[dict], rows_per_task: int) -> int:
        data_dir = write_tables(tmp_path, raw_orders=orders)
        expected = JOBS[job_name](spark, data_dir).toArrow()
        monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task, raising=False)
        original_partitions = session.get_shuffle_partitions(spark)
        with tasks_per_stage(spark) as task_counts:
            assert_rows_equal(JOBS[job_name](spark, data_dir), expected)
        assert (
            expected.num_rows
            and session.get_shuffle_partitions(spark) == original_partitions
        )
        return max(task_counts)

    return run


def test_recommendation_tasks_scale_with_candidate_count(most_tasks):
    """Each of the 56 purchases generates 7 candidate recommendations."""
    orders = [
        order(customer=i, product=j) for i in range(8) for j in range(8) if i != j
    ]
    assert most_tasks("recommend_products", orders, 14) >= 56 * 7 / 14


def test_card_velocity_tasks_scale_with_order_count(most_tasks):
    orders = [
        order(
            id, customer=id % 7, card=f"made-up-{id % 3}", day=f"1/{id % 28 + 1}/2024"
        )
        for id in range(100)
    ]
    assert most_tasks("card_velocity_alerts", orders, 10) >= 2 * 100 / 10


def test_suspicious_order_scoring_tasks_scale_with_order_count(most_tasks):
    orders = [
        order(id, customer=id % 7, quantity=id, card=f"made-up-{id % 3}")
        for id in range(100)
    ]
    assert most_tasks("score_suspicious_orders", orders, 10) >= 2 * 100 / 10
