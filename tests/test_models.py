"""Tests that evaluate the models on held-out data or on synthetic data with known patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import (
    query_rows,
    assert_rows_equal,
    format_date,
    utc_timestamp,
    order,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillworks.models.categories import classify_product_category
from tillworks.models.delivery_days import predict_delivery_days
from tillworks.models.elasticity import estimate_price_elasticity
from tillworks.models.forecast import forecast_category_orders
from tillworks.models.recommendations import recommend_products
from tillworks.models.repeat_purchase import (
    predict_repeat_purchase,
    predict_repeat_probabilities,
)
from tillworks.models.segments import FEATURE_COLUMNS, segment_customers
from tillworks.models.suspicion import score_suspicious_orders
from tillworks.sources.extracts import read_orders


@pytest.fixture(params=["large_dir", "medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    result = segment_customers(spark, data_dir).toArrow()
    features_query = """
        SELECT customer_id, DATE '2025-01-01' - max(order_date), count(DISTINCT order_date), count(DISTINCT product_id)
        FROM order_rows WHERE customer_id IS NOT NULL AND order_date < '2025-01-01' GROUP BY ALL
    """
    assert_rows_equal(
        result.drop_columns("segment"), query_rows(data_dir, features_query)
    )

    customers = result.to_pandas()
    log_features = np.log1p(customers[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), customers.segment].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_recommends_top_k_unpurchased_products_and_beats_popularity_baseline(
    spark, data_dir, large_dir, medium_dir
):
    purchases_by_split = {False: defaultdict(set), True: defaultdict(set)}
    for row in query_rows(
        data_dir,
        "SELECT customer_id, product_id, order_date >= '2024-07-01' FROM order_rows",
    ):
        if None not in row:
            purchases_by_split[row[2]][row[0]].add(row[1])
    train = purchases_by_split[False]
    holdout = purchases_by_split[True]
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, rank, product, score in sorted(
        collect_rows(recommend_products(spark, data_dir))
    ):
        assert rank == len(recommendations[customer]) + 1
        assert math.isfinite(score) and all(
            score <= prev_score for _, prev_score in recommendations[customer]
        )
        recommendations[customer].append((product, score))
    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        recommended = {product for product, _ in recommendations[customer]}
        assert (
            len(recommended)
            == len(recommendations[customer])
            == min(10, len(buyer_counts) - len(purchased))
        )
        assert not recommended & purchased and all(
            product in buyer_counts for product in recommended
        )
        hits += bool(recommended & holdout[customer])
        baseline_hits += bool(
            holdout[customer].intersection(
                islice((p for p in bestsellers if p not in purchased), 10)
            )
        )
    if data_dir == large_dir:
        assert hits > 1.2 * baseline_hits
    if data_dir == medium_dir:
        assert hits > baseline_hits


def test_delivery_predictions_beat_median_baseline(
    spark, data_dir, large_dir, medium_dir
):
    lead_time_query = """
        SELECT id, order_date, if(delivery_date >= order_date, delivery_date - order_date, NULL) AS days FROM order_rows
    """
    result = predict_delivery_days(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("predicted_days"),
        query_rows(data_dir, f"{lead_time_query} WHERE order_date >= '2024-01-01'"),
    )
    orders = result.to_pandas()
    assert (
        np.isfinite(orders.predicted_days).all() and (orders.predicted_days >= 0).all()
    )
    if max_error_ratio := {large_dir: 0.6, medium_dir: 0.8}.get(data_dir):
        [(median,)] = query_rows(
            data_dir,
            f"SELECT median(days) FROM ({lead_time_query} WHERE order_date < '2024-01-01')",
        )
        mae = (orders.predicted_days - orders.actual_days).abs().mean()
        assert mae < max_error_ratio * (median - orders.actual_days).abs().mean()


def test_delivery_model_learns_slow_country_and_ignores_placeholder_date(
    spark, tmp_path
):
    rng = random.Random(2)
    orders = [
        order(customer=0, day="1/1/1970", delivered="1/5/2023"),
        order(1, customer=1),
        order(9, customer=9),
    ]
    for customer in rng.choices(range(1, 10), k=2000):
        order_date = date(2023, 1, 1) + timedelta(rng.randrange(365))
        lead_time = timedelta((60 if customer == 9 else 4) + rng.randint(-1, 1))
        orders.append(
            order(
                customer=customer,
                day=format_date(order_date),
                delivered=format_date(order_date + lead_time),
            )
        )
    customers = [{"id": id, "country": f"Country {id}"} for id in range(10)]
    predictions_df = predict_delivery_days(
        spark, write_tables(tmp_path, raw_orders=orders, served_customers=customers)
    )
    assert dict(
        predictions_df.select("id", "predicted_days").collect()
    ) == pytest.approx({1: 4, 9: 60}, abs=1)


def test_repeat_probabilities_meet_auc_and_brier_score_thresholds(
    spark, data_dir, awkward_dir
):
    labels_query = """
        SELECT customer_id, bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM order_rows WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(order_date) < '2024-07-01'
    """
    result = predict_repeat_purchase(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("probability"), query_rows(data_dir, labels_query)
    )
    customers = result.to_pandas()
    assert customers.probability.between(0, 1).all()
    if data_dir != awkward_dir:
        labels = customers.ordered_again
        positive_count = customers.ordered_again.sum()
        auc = (
            customers.probability.rank()[labels].sum()
            - positive_count * (positive_count + 1) / 2
        ) / (positive_count * (~labels).sum())
        assert auc >= 0.75
        assert ((customers.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_probabilities_do_not_leak_future_data(spark, small_dir):
    orders_df = read_orders(spark, small_dir)
    cutoff = date(2024, 7, 1)
    end_date = date(2024, 12, 31)
    assert_rows_equal(
        predict_repeat_probabilities(orders_df, cutoff, end_date).drop("ordered_again"),
        predict_repeat_probabilities(
            orders_df.where(orders_df.order_date < cutoff), cutoff, end_date
        ).drop("ordered_again"),
    )


def test_forecast_beats_prior_year_mean_baseline(
    spark, data_dir, large_dir, medium_dir
):
    query = """
        SELECT category, date_trunc('month', order_date)::DATE, count(*)
        FROM sale_rows WHERE category IS NOT NULL AND year BETWEEN 2021 AND 2024 GROUP BY ALL
    """
    counts = Counter({row[:2]: row[2] for row in query_rows(data_dir, query)})
    train_categories = {category for category, month in counts if month.year < 2024}
    forecast_keys = [
        (category, date(2024, month, 1))
        for category in train_categories
        for month in range(1, 13)
    ]
    result = collect_rows(forecast_category_orders(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result], [(*key, counts[key]) for key in forecast_keys]
    )
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in result)
    if max_error_ratio := {large_dir: 0.5, medium_dir: 1}.get(data_dir):
        prior_year_means = {
            name: sum(counts[name, date(2023, month, 1)] for month in range(1, 13)) / 12
            for name in train_categories
        }
        total_abs_error = sum(abs(row[3] - row[2]) for row in result)
        assert total_abs_error < max_error_ratio * sum(
            abs(prior_year_means[row[0]] - row[2]) for row in result
        )


def test_classifies_unseen_product_names(spark, data_dir, large_dir, medium_dir):
    unseen_products_query = """
        SELECT DISTINCT product, category FROM raw_products
        WHERE product <> '' AND product NOT IN (SELECT name FROM served_products)
    """
    train_categories = {
        row["category"] for row in read_table_rows(data_dir, "served_products")
    } - {None}
    result = collect_rows(classify_product_category(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result], query_rows(data_dir, unseen_products_query)
    )
    assert {row[2] for row in result} <= train_categories
    assert len({(row[0], row[2]) for row in result}) == len({row[0] for row in result})
    if min_accuracy := {large_dir: 0.8, medium_dir: 0.45}.get(data_dir):
        assert (
            np.mean(
                [
                    category == predicted
                    for _, category, predicted in result
                    if category in train_categories
                ]
            )
            >= min_accuracy
        )


def test_recovers_known_elasticities(spark, tmp_path):
    rng = np.random.default_rng(5)
    true_elasticities = {"Tea": -2.0, "Tools": -0.5, "Toys": 0.0}
    history = [
        {"id": "SKU-1", "price": "free", "loaded_at": utc_timestamp("2024-01-01")}
    ]
    orders = []
    for product, category in enumerate(list(true_elasticities) * 12):
        base_price = rng.uniform(2, 200)
        base_demand = rng.uniform(10, 40)
        for month in range(1, 13):
            price_ratio = rng.uniform(0.7, 1.3)
            price = f"{base_price * price_ratio:.2f}"
            loaded_at = utc_timestamp(f"2024-{month:02d}-01")
            history.append(
                {
                    "id": str(product),
                    "category": category,
                    "price": price,
                    "loaded_at": loaded_at,
                }
            )
            order_count = rng.poisson(
                base_demand
                * (3 if month == 12 else 1)
                * price_ratio ** true_elasticities[category]
            )
            orders += [order(product=product, day=f"{month}/20/2024")] * order_count
    orders += [
        order(quantity=10**12),
        order(quantity=-5),
        order(quantity=None),
        order(product=None),
        order(day="soon"),
    ]
    data_dir = write_tables(tmp_path, raw_orders=orders, product_history=history)
    estimates = estimate_price_elasticity(spark, data_dir).collect()
    assert {row.category for row in estimates} == set(true_elasticities)
    for row in estimates:
        assert row.standard_error < 0.15
        assert row.units == row.orders + (10**12 - 1 if row.category == "Tools" else 0)
        assert row.elasticity == pytest.approx(
            true_elasticities[row.category], abs=0.25
        )


def test_injected_anomalies_score_highest(spark, tmp_path):
    # The card data and fraud patterns are synthetic.
    rng = random.Random(5)
    days = [format_date(date(2024, 1, 1) + timedelta(offset)) for offset in range(360)]
    normal_orders = [
        order(
            id, customer, 1, rng.randint(1, 4), rng.choice(days), card=f"tok_{customer}"
        )
        for id, customer in enumerate(rng.choices(range(200), k=4000))
    ]
    anomalies_by_reason = {
        "amount": [order(-1, customer=3, quantity=5000)],
        "card": [
            order(-10 - customer, customer, day="5/5/2024", card="tok_shared")
            for customer in range(3)
        ],
        "timing": [order(-20 - i, customer=9, day="6/6/2024") for i in range(8)],
    }
    invalid_orders = [order(None, None, None, None, None), order(5000, product=99)]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            *normal_orders,
            *invalid_orders,
            *(row for rows in anomalies_by_reason.values() for row in rows),
        ],
        raw_products=[{"id": "1", "category": "Tea", "price": "4.50"}],
        served_customers=[{"id": id, "country": "Aland"} for id in range(200)],
    )
    scores = score_suspicious_orders(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == 4014 and np.isfinite(scores.score).all()
    top_scores = scores.nlargest(40, "score")
    expected_anomalies = {
        (row["id"], reason)
        for reason, rows in anomalies_by_reason.items()
        for row in rows
    }
    assert expected_anomalies <= set(
        zip(top_scores.id, top_scores.main_reason, strict=True)
    )


def test_scores_and_elasticities_are_finite_on_edge_case_data(
    spark, cluster_like, awkward_dir
):
    scores = score_suspicious_orders(spark, awkward_dir).toArrow()
    assert scores.num_rows == len(read_table_rows(awkward_dir, "raw_orders"))
    assert np.isfinite(scores["score"].to_numpy()).all()
    estimates = estimate_price_elasticity(spark, awkward_dir).collect()
    assert estimates and all(
        math.isfinite(row.elasticity) and math.isfinite(row.standard_error)
        for row in estimates
    )


def test_repeat_purchase_prediction_works_after_session_uses_observation(
    spark, tmp_path
):
    spark.range(1).observe(Observation(), count("*")).collect()
    repeat_orders = [
        order(customer=n, day=f"{month}/5/{year}")
        for n in range(5)
        for year in (2023, 2024)
        for month in (6, 9)
    ]
    churned_orders = [order(customer=n, day="1/5/2022") for n in range(5, 10)]
    rows = predict_repeat_purchase(
        spark, write_tables(tmp_path, raw_orders=[*repeat_orders, *churned_orders])
    ).collect()
    assert sorted((row.customer_id, row.probability > 0.5) for row in rows) == [
        (n, n < 5) for n in range(10)
    ]
