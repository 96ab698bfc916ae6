"""Verify that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import (
    query_rows,
    assert_rows_equal,
    order,
    collect_rows,
    write_tables,
)
from tillworks.estimates.buyers import (
    approx_category_buyer_overlap,
    approx_distinct_buyers,
)
from tillworks.estimates.orders import QUANTILES, approx_order_value_quantiles


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_tolerance(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """
        SELECT country, period, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([left(order_date::VARCHAR, 7), left(order_date::VARCHAR, 4), 'all']) AS period
            FROM located_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    approx_counts = {
        row[:3]: row[3] for row in collect_rows(approx_distinct_buyers(spark, data_dir))
    }
    assert set(approx_counts) == {row[:3] for row in exact_rows}
    assert all(
        abs(approx_counts[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_rows
    )


def test_approx_category_buyer_overlap_within_tolerance(spark, data_dir):
    query = """
        SELECT category, list(customer_id) FROM sale_rows
        WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
    """
    buyers = {
        category: set(customer_ids)
        for category, customer_ids in query_rows(data_dir, query)
    }
    approx_rows = collect_rows(approx_category_buyer_overlap(spark, data_dir))
    assert sorted(row[:2] for row in approx_rows) == list(
        combinations(sorted(buyers), 2)
    )
    for category_a, category_b, intersection_count, union_count in approx_rows:
        tolerance = max(2, 0.05 * len(buyers[category_a] | buyers[category_b]))
        assert 0 <= intersection_count <= union_count
        assert (
            abs(intersection_count - len(buyers[category_a] & buyers[category_b]))
            <= tolerance
        )
        assert (
            abs(union_count - len(buyers[category_a] | buyers[category_b])) <= tolerance
        )


def test_approx_order_value_quantiles_within_rank_tolerance(spark, data_dir):
    query = "SELECT category, list(amount ORDER BY amount) FROM sale_rows WHERE amount IS NOT NULL GROUP BY ALL"
    amounts = dict(query_rows(data_dir, query))
    approx_rows = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in approx_rows} == {
        (category, len(values)) for category, values in amounts.items()
    }
    for category, count, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            lower_rank = bisect_left(amounts[category], estimate)
            upper_rank = bisect_right(amounts[category], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * count + 1
                and upper_rank >= (quantile - 0.005) * count - 1
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(quantity=999_999_999_999)],
        raw_products=[{"id": "1", "price": "123456789012.37"}],
    )
    amount = Decimal("123456789012.37") * 999_999_999_999
    assert_rows_equal(
        approx_order_value_quantiles(spark, data_dir),
        [(None, 1, amount, amount, amount)],
    )
