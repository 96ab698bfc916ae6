"""Tests that compare the graph and similarity jobs with brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from tests.brute_force import find_components, edit_distance, exact_pagerank
from tests.support import query_rows, assert_rows_equal, utc_timestamp, read_table_rows
from tillworks.mining.identities import (
    customer_identity_clusters,
    duplicate_customer_pairs,
    golden_customer_records,
    shared_card_groups,
)
from tillworks.mining.products import product_journey_rank
from tillworks.schemas import CUSTOMER_ATTRIBUTES


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def brute_force_similar_pairs(customers: list[dict]) -> list[tuple]:
    blocks = defaultdict(list)
    for row in customers:
        if all(
            row[column] is not None
            for column in ("first_name", "last_name", "birthday", "city")
        ):
            full_name = (
                f"{row['first_name'].strip(' ')} {row['last_name'].strip(' ')}".lower()
            )
            blocks[row["birthday"], row["city"]].append((row["id"], full_name))
    return [
        (id_a, id_b, distance)
        for block in blocks.values()
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(block), 2)
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]


def test_duplicate_customer_pairs(spark, data_dir):
    expected = brute_force_similar_pairs(read_table_rows(data_dir, "served_customers"))
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert_rows_equal(duplicate_customer_pairs(spark, data_dir), expected)


def test_golden_customer_records(spark, data_dir):
    customers = {
        row["id"]: row for row in read_table_rows(data_dir, "served_customers")
    }
    pairs = brute_force_similar_pairs(
        [row for row in customers.values() if row["birthday"] != date(1900, 1, 1)]
    )
    expected = []
    for ids in find_components(
        [*((id, id) for id in customers), *(pair[:2] for pair in pairs)]
    ):
        ids_by_recency = sorted(
            ids,
            key=lambda id: (
                customers[id]["load_date"] or utc_timestamp("0001-01-01"),
                id,
            ),
            reverse=True,
        )
        column_values = [
            [customers[id][column] for id in ids_by_recency]
            for column in CUSTOMER_ATTRIBUTES
        ]
        expected.append(
            (
                min(ids),
                len(ids),
                *(next(filter(None, values), values[0]) for values in column_values),
            )
        )
    assert len(expected) < len(customers)
    assert_rows_equal(golden_customer_records(spark, data_dir), expected)


def test_customer_identity_clusters(spark, data_dir):
    edges = []
    for id, email, phone in query_rows(
        data_dir, "SELECT id, email, phone FROM raw_customers WHERE id IS NOT NULL"
    ):
        edges.append((id, id))
        if "@" in (email or ""):
            edges.append((id, email.strip(" ").encode().lower()))
        if len(digits := re.sub("[^0-9]", "", phone or "")) >= 7:
            edges.append((id, digits))
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in find_components(edges)
    ]
    expected = [
        (id, min(cluster), len(cluster)) for cluster in clusters for id in cluster
    ]
    assert_rows_equal(customer_identity_clusters(spark, data_dir), expected)


def test_shared_card_groups(spark, data_dir):
    card_edges = query_rows(
        data_dir,
        "SELECT customer_id, trim(credit_card, ' ') AS card FROM raw_orders WHERE card <> ''",
    )
    card_edges = [edge for edge in card_edges if edge[0] is not None]
    order_counts = Counter(customer for customer, _ in card_edges)
    expected = []
    for component in find_components(card_edges):
        customers = [node for node in component if isinstance(node, int)]
        if len(customers) > 1:
            card_count = len(component) - len(customers)
            expected.append(
                (
                    min(customers),
                    len(customers),
                    card_count,
                    sum(map(order_counts.get, customers)),
                )
            )
    assert_rows_equal(shared_card_groups(spark, data_dir), expected)


def test_product_journey_rank(spark, data_dir):
    rows = query_rows(
        data_dir,
        "SELECT DISTINCT customer_id, order_date, id, product_id FROM order_rows",
    )
    purchases = sorted(row for row in rows if None not in row)
    edges = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(purchases)
        if prev[0] == curr[0] and prev[3] != curr[3]
    )
    products = sorted({purchase[3] for purchase in purchases})
    expected = list(
        zip(products, exact_pagerank(products, edges, 0.85).tolist(), strict=True)
    )
    assert_rows_equal(product_journey_rank(spark, data_dir), expected)
