"""Column expressions for order fields."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, nvl2, repeat, right, trim, when

from tillworks.functions.text import empty_as_null

VISIBLE_CARD_CHARACTERS = 4


def cash_or_card(credit_card: Column) -> Column:
    """Return 'card' if `credit_card` is non-null, even if it is an empty string; otherwise 'cash'."""
    return nvl2(credit_card, lit("card"), lit("cash"))


def is_delivered(raw_delivery_date: Column) -> Column:
    """Return 1 if the raw delivery date is non-null, even if it is unparseable; otherwise 0."""
    return raw_delivery_date.isNotNull().cast("int")


def normalise_card(credit_card: Column) -> Column:
    """Trim a card number for comparison, returning null if the result is empty."""
    return empty_as_null(trim(credit_card))


def masked_card(credit_card: Column) -> Column:
    """Mask all but the last four characters of a card number, or all of them if it has four or fewer."""
    card = trim(credit_card)
    visible_length = when(
        length(card) > VISIBLE_CARD_CHARACTERS, VISIBLE_CARD_CHARACTERS
    ).otherwise(0)
    return concat(
        repeat(lit("*"), length(card) - visible_length), right(card, visible_length)
    )
