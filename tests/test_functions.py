from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import utc_timestamp
from tillworks.functions.dates import completed_years, iso_day, utc_day, year_of
from tillworks.functions.numbers import line_amount, parse_integer, parse_price
from tillworks.functions.orders import cash_or_card, is_delivered, masked_card
from tillworks.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Return a helper that asserts a column expression maps each input (dict key) to its expected value."""

    def assert_expression_results(
        column_fn, expected: dict, sql_type: str = "string"
    ) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {sql_type}"
        )
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            actual = [
                row[0] for row in input_df.select(column_fn(col("value"))).collect()
            ]
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_expression_results


def test_iso_day_parses_only_valid_dates_in_expected_format(check):
    valid_cases = {
        "8/2/1981": "1981-08-02",
        "08/02/1981": "1981-08-02",
        "2/29/2024": "2024-02-29",
        "1/1/0001": "0001-01-01",
    }
    invalid_inputs = [
        None,
        "",
        "2/30/2024",
        "2/29/1900",
        "1/1/0000",
        "8/2/81",
        "1981-08-02",
        " 8/2/1981",
        "8/2/1981\n",
    ]
    check(iso_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_extracts_year_from_iso_date_string(check):
    check(year_of, {"2024-02-29": 2024, None: None})


def test_utc_day_ignores_session_time_zone(check, cluster_like):
    expected_dates = {
        utc_timestamp("2024-03-01T23:59:59.999999"): date(2024, 3, 1),
        utc_timestamp("2024-03-02T00:00:00"): date(2024, 3, 2),
        utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    check(utc_day, expected_dates, "timestamp")


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(check):
    expected_ages = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        date(2000, 2, 28): -1,
    }
    check(
        lambda as_of_date: completed_years(lit(date(2000, 2, 29)), as_of_date),
        expected_ages,
        "date",
    )


def test_parse_integer_accepts_only_valid_bigint_strings(check):
    valid_cases = {"007": 7, " 7 ": 7, "+7": 7, str(-(2**63)): -(2**63)}
    check(
        parse_integer,
        valid_cases | dict.fromkeys(["", "SKU-7", "7.0", "\t7", str(2**63)]),
    )


def test_prices_round_half_away_from_zero(check):
    rounded_prices = {
        "12": "12.00",
        "2.345": "2.35",
        " -2.345": "-2.35",
        "2.3449": "2.34",
    }
    valid_cases = {text: Decimal(price) for text, price in rounded_prices.items()}
    check(
        parse_price,
        valid_cases | dict.fromkeys(["$5", "5,25", ".5", "5.", "1e2", "1" + "0" * 16]),
    )


def test_line_amount_preserves_decimal_precision(check):
    expected_amounts = {
        3: Decimal("38.97"),
        2**63 - 1: Decimal("119811602758743537732.93"),
        None: None,
    }
    check(
        lambda quantity: line_amount(parse_price(lit("12.99")), quantity),
        expected_amounts,
        "bigint",
    )


def test_payment_and_delivery_flags_only_check_for_null(check):
    check(cash_or_card, {None: "cash", "": "card", "tok_1": "card"})
    check(is_delivered, {None: 0, "": 1, "2/30/2024": 1})


def test_cards_are_masked(check):
    # These card values are synthetic.
    check(
        masked_card,
        {
            " tok_12345 ": "*****2345",
            "12345": "*2345",
            "1234": "****",
            "  ": "",
            None: None,
        },
    )
