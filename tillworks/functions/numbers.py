"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# Spark's `decimal` defaults to a scale of 0, so always specify precision and scale.
PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"

# Plain numbers with optional surrounding spaces. A cast alone would also accept tabs, exponents and ".5".
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is malformed or overflows `sql_type`."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_price(text: Column, sql_type: str = PRICE_TYPE) -> Column:
    """Parse a string as a decimal rounded half-up, returning null if it is malformed or overflows `sql_type`."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(sql_type))


def line_amount(price: Column, quantity: Column) -> Column:
    """Return price times quantity, rounded to two decimal places."""
    return (price * quantity).cast(MONEY_TYPE)


def sum_quantities(quantity: Column) -> Column:
    """Sum 64-bit quantities into an exact decimal, even if corrupt values would overflow a 64-bit total.

    The upper and lower 32 bits are summed separately as integers, which is twice as fast as summing decimals.
    """
    radix = lit(2**32)
    return F.sum(call_function("div", quantity, radix)).cast(
        "decimal(19,0)"
    ) * radix + F.sum(quantity % radix)


def money_or_zero(amount: Column) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)
