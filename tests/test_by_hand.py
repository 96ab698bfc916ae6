"""Test data quality checks, reports and history jobs against hand-computed results, mostly for boundary cases.

All customers, cards and malformed values are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, utc_timestamp, order, write_tables
from tillworks.jobs import JOBS

LANDED_AT = utc_timestamp("2024-02-01")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path / job_name, **tables)
    )


def product(id, price="1", category="Tea", name="Leaf", **other) -> dict:
    return {
        "id": id if id is None else str(id),
        "category": category,
        "product": name,
        "price": price,
        **other,
    }


def make_change_event(update_id: int, day: str, kind: str = "upsert", **record) -> dict:
    return {
        "update_id": update_id,
        "changed_at": utc_timestamp(day),
        "change_type": kind,
        "id": 1,
        **record,
    }


def test_reports_primary_key_violations(run):
    result_df = run(
        "check_primary_key",
        raw_orders=[order(1), order(1), order(2), order(None)],
        raw_products=[
            product("007"),
            product(" 7 "),
            product("SKU-7"),
            product(None),
            product(8),
            product(9),
        ],
        raw_customers=[{"id": 1}, {"id": 2}, {"id": 2}, {"id": 3}],
        served_products=[{"id": 8}, {"id": 1}],
        served_customers=[{"id": 2}, {"id": 4}],
    )
    product_violations = [
        ("products", 7, 2, False),
        ("products", None, 2, False),
        ("products", 8, 1, True),
    ]
    assert_rows_equal(
        result_df,
        [
            ("orders", 1, 2, False),
            ("orders", None, 1, False),
            *product_violations,
            ("customers", 2, 2, True),
        ],
    )


def test_not_null_check_distinguishes_missing_from_unparseable_values(run):
    result_df = run(
        "check_not_null",
        raw_orders=[
            order(day=None),
            order(day=""),
            order(None, day="2/29/2023") | {"product": None},
            order(quantity=None),
        ],
        raw_products=[
            product("", "$5", name=""),
            product("x", None),
            product(1, " 1.005 "),
        ],
        raw_customers=[{"id": 1}],
    )
    assert_rows_equal(
        result_df,
        [
            ("orders", "id", 4, 1, 0, False),
            ("orders", "customer_id", 4, 0, 0, True),
            ("orders", "order_date", 4, 1, 2, False),
            ("orders", "product_id", 4, 1, 0, False),
            ("orders", "quantity_product", 4, 2, 0, False),
            ("products", "id", 3, 1, 1, False),
            ("products", "name", 3, 1, 0, False),
            ("products", "price", 3, 1, 1, False),
            ("customers", "id", 1, 0, 0, True),
        ],
    )


def test_type_bounds_check_at_boundary_values(run):
    result_df = run(
        "check_type_bounds",
        raw_orders=[
            order(card="😀" * 20 + "  ", quantity=-(2**31)),
            *[order(card=" " + "x" * 20, quantity=2**31, delivered="")] * 2,
        ],
        raw_products=[
            product(2**63 - 1, "99999999.994"),
            product(2**63, "99999999.995"),
            product("", ""),
        ],
        raw_customers=[
            {"gender": "x" * 50, "birthday": "2/29/2000"},
            {"gender": "x" * 51, "birthday": "2/29/1900"},
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("orders", "credit_card", " " + "x" * 20, 2),
            ("orders", "quantity_product", "2147483648", 2),
            ("orders", "delivery_date", "", 2),
            ("products", "id", "9223372036854775808", 1),
            ("products", "price", "99999999.995", 1),
            ("customers", "gender", "x" * 51, 1),
            ("customers", "birthday", "2/29/1900", 1),
        ],
    )


def test_country_kpi_counts_joined_rows_and_breaks_ties_by_name_nulls_last(run):
    result_df = run(
        "kpi_orders_by_country",
        raw_orders=[
            order(customer=1),
            order(customer=2),
            order(customer=3),
            order(customer=9),
            order(None, customer=4),
        ],
        raw_customers=[
            {"id": id, "country": country}
            for id, country in [(1, "B"), (2, "A"), (3, "C"), (3, "C"), (4, "D")]
        ],
    )
    assert_rows_equal(
        result_df, [("C", 2), ("A", 1), ("B", 1), (None, 1), ("D", 0)], ordered=True
    )


def test_category_kpi_sorts_null_years_last_and_null_sales_first(run):
    result_df = run(
        "kpi_category_sales_by_year",
        raw_orders=[
            order(day="soon"),
            *(order(product=id, quantity=3) for id in range(1, 6)),
            order(None, day="1/1/2023"),
        ],
        raw_products=[
            product(1, "0.125", "B"),
            product(2, "0.13", "A"),
            product(3, "free", "Z"),
            product(4, "0.13", None),
        ],
    )
    tied_rows = [(2024, category, 1, Decimal("0.39")) for category in ("A", "B", None)]
    expected = [
        (2023, "B", 0, Decimal("0.13")),
        (2024, "Z", 1, None),
        *tied_rows,
        (None, "B", 1, Decimal("0.13")),
    ]
    assert_rows_equal(result_df, expected, ordered=True)


def test_payment_kpi_sorts_null_years_first(run):
    orders = [
        order(day="1/1/2023"),
        order(day="1/1/2023", card=""),
        order(card="x"),
        order(quantity=None),
        order(day=None),
    ]
    result_df = run(
        "kpi_payment_sales_by_year", raw_orders=orders, raw_products=[product(1, "2")]
    )
    expected = [
        (None, "cash", 2),
        (2024, "cash", None),
        (2024, "card", 2),
        (2023, "card", 2),
        (2023, "cash", 2),
    ]
    assert_rows_equal(result_df, expected, ordered=True)


def test_reports_orphaned_references_and_kpi_reconciliation_outcomes(run):
    tables = {
        "raw_orders": [
            order(product=None, customer=None),
            order(product=9),
            order(product=2, quantity=2),
            order(quantity=None),
            order(),
        ],
        "raw_products": [
            product(" 01", "5"),
            product(2, "1"),
            product(2, "3"),
            product(None),
        ],
        "raw_customers": [{"id": 1}, {"id": None}],
    }
    orphans = [("customer", None), ("product", None), ("product", 9)]
    assert_rows_equal(
        run("check_order_references", **tables),
        [(*orphan, 1, LANDED_AT, LANDED_AT) for orphan in orphans],
    )
    sales_by_outcome = {
        "no_product": None,
        "unknown_product": None,
        "multiplied": 8,
        "no_amount": None,
        "counted": 5,
    }
    assert_rows_equal(
        run("reconcile_orders_to_kpis", **tables),
        [(2024, outcome, 1, sales) for outcome, sales in sales_by_outcome.items()],
    )


def test_profiles_customer_columns(run):
    result_df = run(
        "profile_customer_columns",
        raw_customers=[
            {"city": city} for city in ("b", "b", "B", "B", "", None, "😀😀")
        ],
    )
    assert_rows_equal(
        result_df.filter("column_name IN ('city', 'job')"),
        [("city", 1, 1, 4, 2, "B", 2), ("job", 7, 0, 0, None, None, 0)],
    )


def test_detects_order_id_gaps_and_change_feed_anomalies(run):
    assert_rows_equal(
        run("order_id_gaps", raw_orders=[order(id) for id in (9, 1, 2, 4, 4, None)]),
        [(3, 3), (5, 8)],
    )
    change_events = [
        make_change_event(1, "2024-03-05"),
        make_change_event(2, "2024-03-03", "delete"),
        make_change_event(3, "2024-03-05"),
        make_change_event(3, "2024-03-05"),
    ]
    assert_rows_equal(
        run("change_feed_audit", order_updates=change_events),
        [("order_updates", date(2024, 3, 1), 3, 1, 1, 1, 48.0)],
    )


def test_suggests_corrections_for_dates_and_label_spellings(run):
    date_formats = {
        "2024-01-31": "iso",
        "1/31/24": "two_digit_year",
        " 1/31/2024 9:30": "surrounding_text",
        "2024-02-02": None,
    }
    result_df = run(
        "recover_order_dates",
        raw_orders=[
            order(),
            order(day=None),
            *(order(day=text) for text in date_formats),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (1, LANDED_AT, text, fmt and date(2024, 1, 31), fmt)
            for text, fmt in date_formats.items()
        ],
    )
    result_df = run(
        "label_spelling_variants",
        raw_customers=[
            {"city": city} for city in ("La Paz", "La Paz", " la  PAZ", "Lapaz")
        ],
    )
    assert_rows_equal(result_df, [("city", " la  PAZ", 1, "La Paz", 2)])


def test_flags_quantities_above_100_times_geometric_mean(run):
    orders = [
        order(1, quantity=10_000),
        order(),
        order(),
        order(),
        order(2, product=2, quantity=10_000),
    ]
    result_df = run(
        "implausible_order_quantities",
        raw_orders=orders,
        raw_products=[product(1), product(2, category="Bulk")],
    )
    assert_rows_equal(
        result_df, [(1, date(2024, 1, 2), 1, "Tea", 10_000, 10.0, 10_000)]
    )


def test_abc_class_changes_at_exactly_80_and_95_percent(run):
    quantities = {1: 40, 2: 40, 3: 15, 4: 5, 5: 0, 6: -7}
    orders = [
        order(product=id, quantity=quantity) for id, quantity in quantities.items()
    ]
    result_df = run(
        "product_abc_classes",
        raw_orders=orders,
        raw_products=[*map(product, quantities)],
    )
    assert_rows_equal(
        result_df,
        [
            (1, 40, 1, 0.4, "A"),
            (2, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (4, 5, 4, 1.0, "C"),
        ],
    )


def test_tied_customers_get_equal_rfm_scores(run):
    orders = [
        order(customer=id, day="12/31/2024", quantity=quantity)
        for id, quantity in [(1, 5), (2, 5), (3, 1), (4, 5)]
    ]
    orders += [
        order(customer=4, day="12/1/2024"),
        order(customer=5, day="12/22/2024"),
        order(customer=5, day="1/1/2025"),
    ]
    result_df = run("customer_rfm_scores", raw_orders=orders, raw_products=[product(1)])
    tied_rows = [(id, 1, 1, 5, 2, 1, 3) for id in (1, 2)]
    assert_rows_equal(
        result_df,
        [
            *tied_rows,
            (3, 1, 1, 1, 2, 1, 1),
            (4, 1, 2, 6, 2, 5, 5),
            (5, 10, 1, 1, 1, 1, 1),
        ],
    )


def test_product_is_dormant_without_orders_in_lookback_window(run):
    result_df = run(
        "dormant_products",
        raw_orders=[
            order(product=1, day="7/4/2024"),
            order(product=2, day="7/5/2024"),
            order(product=3, day="1/1/2025"),
        ],
        served_products=[
            {"id": id, "price": Decimal("1.50"), "stock_quantity": 0 if id == 4 else 2}
            for id in range(1, 5)
        ],
    )
    assert_rows_equal(result_df, [(1, 2, 3, date(2024, 7, 4)), (3, 2, 3, None)])


def test_card_velocity_window_includes_day_7_and_excludes_day_8(run):
    usage_days_by_card = {"tok_a": (1, 4, 7), "tok_b": (1, 4, 8), " ": (1, 1, 1)}
    orders = [
        order(i, i, day=f"3/{day}/2024", card=card + " " * i)
        for card, days in usage_days_by_card.items()
        for i, day in enumerate(days)
    ]
    assert_rows_equal(
        run("card_velocity_alerts", raw_orders=orders * 2),
        [("tok_a", date(2024, 3, 7), 3, 3)],
    )


def test_rolling_demand_uses_calendar_day_windows(run):
    result_df = run(
        "rolling_product_demand",
        raw_orders=[
            order(day=f"1/{day}/2024", quantity=day) for day in (1, 7, 8, 28, 29)
        ],
    )
    rolling_totals = {1: (1, 1), 7: (8, 8), 8: (15, 16), 28: (28, 44), 29: (57, 72)}
    assert_rows_equal(
        result_df,
        [
            (1, date(2024, 1, day), day, *totals)
            for day, totals in rolling_totals.items()
        ],
    )


def test_prices_take_effect_on_utc_load_date_and_ties_use_lowest_price(run):
    price_loads = [
        ("2024-01-02T23:59", "5"),
        ("2024-01-02T23:59", "4"),
        ("2024-01-03", "4.00"),
        ("2024-01-04", "9"),
        ("2024-01-05", "?"),
    ]
    history = [
        product(1, price, loaded_at=utc_timestamp(loaded_at))
        for loaded_at, price in price_loads
    ]
    orders = [order(day=f"1/{day}/2024") for day in (1, 2, 5)]
    assert_rows_equal(
        run("sales_at_order_time_prices", raw_orders=orders, product_history=history),
        [(1, 2024, 3, 1, 13)],
    )
    expected_periods = [
        (1, date(2024, 1, 2), date(2024, 1, 4), 4, None),
        (1, date(2024, 1, 4), None, 9, 4),
    ]
    assert_rows_equal(
        run("product_price_history", product_history=history), expected_periods
    )


def test_cube_distinguishes_null_dimensions_from_subtotals(run):
    tables = {
        "raw_products": [product(1, "2"), product(1, "3")],
        "served_customers": [{"id": 1, "country": "A"}],
    }
    result_df = run(
        "sales_cube",
        raw_orders=[order(quantity=5), order(customer=2, quantity=None)],
        **tables,
    )
    assert result_df.count() == 24
    by_country_df = result_df.filter("rolled_up IN (11, 15)").select(
        "rolled_up", "country", "orders", "units", "sales"
    )
    assert_rows_equal(
        by_country_df,
        [(11, "A", 1, 5, 10), (11, None, 1, None, None), (15, None, 2, 5, 10)],
    )


def test_monthly_yoy_growth_requires_positive_prior_year_sales(run):
    quantity_by_date = {"1/31/2023": 4, "2/1/2023": -1, "1/1/2024": 5, "2/29/2024": 2}
    orders = [
        order(day=day, quantity=quantity) for day, quantity in quantity_by_date.items()
    ]
    result_df = run(
        "monthly_category_growth", raw_orders=orders, raw_products=[product(1)]
    ).orderBy("month_start")
    expected = [
        (4, 4, None, None),
        (-1, 3, None, None),
        (5, 5, 4, 0.25),
        (2, 7, -1, None),
    ]
    assert_rows_equal(result_df.drop("category", "month_start"), expected, ordered=True)


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(run):
    orders = [
        order(day=day)
        for day in ("2/28/2022", "3/1/2022", "2/28/1992", "2/28/2102", "3/1/2102")
    ]
    customers = [{"id": 1, "gender": "x", "birthday": date(1992, 2, 29)}]
    result_df = run(
        "sales_by_age_and_gender",
        raw_orders=orders,
        raw_products=[product(1)],
        served_customers=customers,
    )
    assert_rows_equal(
        result_df,
        [
            ("x", 20, 1, 1, 1),
            ("x", 30, 1, 1, 1),
            ("x", 100, 1, 1, 1),
            ("x", None, 2, 1, 2),
        ],
    )


def test_top_products_break_ties_by_id_and_total_includes_all_products(run):
    orders = [*(order(product=id) for id in range(1, 13)), order(product=12)]
    result_df = run(
        "top_products_by_category",
        raw_orders=orders,
        raw_products=[*map(product, range(1, 13))],
    )
    assert_rows_equal(
        result_df,
        [
            (2024, "Tea", 1, 12, 2, 13),
            *((2024, "Tea", id + 1, id, 1, 13) for id in range(1, 10)),
        ],
    )


def test_allocates_stock_fifo_with_partial_fulfillment(run):
    orders = [
        order(3, quantity=1, day="1/1/2024"),
        order(3, quantity=3),
        order(1, quantity=4),
        order(2),
        order(4, delivered=""),
    ]
    result_df = run(
        "allocate_stock",
        raw_orders=orders,
        served_products=[{"id": 1, "stock_quantity": 5}],
    )
    assert_rows_equal(
        result_df.drop("product_id", "order_date"),
        [(3, 3, 3, 0), (1, 4, 2, 2), (2, 1, 0, 1)],
    )


def test_lead_time_quantiles_are_discrete_and_backlog_reflects_deliveries(run):
    orders = [order(day="1/1/2024", delivered=f"1/{day}/2024") for day in range(1, 21)]
    orders += [order(), order(delivered="1/1/2024"), order(delivered="soon")]
    assert_rows_equal(
        run("delivery_lead_times", raw_orders=orders),
        [(None, 2024, 23, 1, 20, 9.5, 9, 18)],
    )
    backlog_df = run("open_order_backlog", raw_orders=orders)
    selected_days_df = backlog_df.filter(
        "report_day IN ('2023-12-31', '2024-01-01', '2024-01-02', '2024-12-31')"
    ).orderBy("report_day")
    assert backlog_df.count() == 1461
    assert_rows_equal(
        selected_days_df.drop("country", "report_day"),
        [(0, 0, 0), (20, 1, 19), (1, 1, 19), (0, 0, 1)],
        ordered=True,
    )


def test_customer_lifetime_summary_and_cohort_retention(run):
    orders = [
        order(day="1/31/2024"),
        order(day="2/1/2024", product=2),
        order(day="4/1/2024", product=3),
        order(customer=3),
    ]
    products = [product(1, "1", "B"), product(2, "2", "A"), product(3, "?", None)]
    result_df = run(
        "customer_lifetime_summary",
        raw_orders=orders,
        raw_products=products,
        served_customers=[{"id": 1}, {"id": 2}],
    )
    assert_rows_equal(
        result_df,
        [
            (1, 3, 3, date(2024, 1, 31), date(2024, 4, 1), 60, "A"),
            (2, 0, 0, None, None, None, None),
        ],
    )
    cohort_month = date(2024, 1, 1)
    expected = [
        (cohort_month, 0, 2, 2, 1.0),
        (cohort_month, 1, 1, 2, 0.5),
        (cohort_month, 3, 1, 2, 0.5),
    ]
    assert_rows_equal(run("cohort_retention", raw_orders=orders), expected)


def test_sales_landing_after_day_14_of_next_month_are_late(run):
    orders = [
        order(landed_at=utc_timestamp("2024-02-14T23:59:59")),
        order(quantity=5, landed_at=utc_timestamp("2024-02-15")),
    ]
    assert_rows_equal(
        run("late_sales_restatements", raw_orders=orders, raw_products=[product(1)]),
        [(date(2024, 1, 1), 1, 1, 1, 5)],
    )


def test_address_history_and_point_in_time_country_lookup(run):
    change_events = [
        make_change_event(9, "2024-02-01", country="A"),
        make_change_event(2, "2024-03-01", country="X"),
        make_change_event(3, "2024-03-01", country="B"),
        make_change_event(4, "2024-04-01", "delete"),
        make_change_event(1, "2024-05-01", country="B"),
    ]
    tables = {
        "served_customers": [{"id": 1, "country": "A"}],
        "customer_updates": change_events,
    }
    march, april, may = (utc_timestamp(f"2024-0{month}-01") for month in (3, 4, 5))
    expected_periods = [
        (1, "A", None, march, False),
        (2, "B", march, april, False),
        (3, "B", may, None, True),
    ]
    assert_rows_equal(
        run("customer_address_history", **tables).drop("id", "city"), expected_periods
    )
    orders = [order(day=day) for day in ("2/29/2024", "3/1/2024", "4/30/2024")]
    result_df = run("orders_by_country_at_order_time", raw_orders=orders, **tables)
    assert_rows_equal(
        result_df, [(2024, "A", 1, 1), (2024, "B", 1, 0), (2024, None, 1, 1)]
    )


def test_customer_snapshot_diff_classifies_changes(run):
    raw_customers = [
        {"id": 1, "birthday": birthday} for birthday in ("1/2/1990", "01/02/1990")
    ]
    raw_customers += [
        {"id": 2, "job": "", "city": "x"},
        {"id": 3, "job": "a"},
        {"id": 3, "job": "A"},
        {"id": 4},
        {"id": None},
    ]
    served_customers = [{"id": 1, "birthday": date(1990, 1, 2)}, {"id": 2}, {"id": 5}]
    result_df = run(
        "customer_snapshot_diff",
        raw_customers=raw_customers,
        served_customers=served_customers,
    )
    assert_rows_equal(
        result_df,
        [
            (2, "changed", "city,job"),
            (3, "conflicting", None),
            (4, "added", None),
            (5, "removed", None),
        ],
    )


def test_order_change_log_classifies_events(run):
    delivered_order = order(delivered="1/5/2024")
    amended_order = order(delivered="1/6/2024", quantity=2)
    records = [order(), delivered_order, amended_order, None, None, order()]
    change_events = [
        make_change_event(
            n, f"2024-03-0{n}", "upsert" if record else "delete", **record or {}
        )
        for n, record in enumerate(records, 1)
    ]
    result_df = run(
        "order_change_log", raw_orders=[order()], order_updates=change_events[::-1] * 2
    ).orderBy("update_id")
    expected = [
        ("none", None),
        ("delivered", "delivery_date"),
        ("amended", "delivery_date,quantity_product"),
    ]
    expected += [("cancelled", None), ("none", None), ("created", None)]
    assert_rows_equal(
        result_df.select("effect", "changed_columns"), expected, ordered=True
    )
