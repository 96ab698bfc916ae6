"""String expressions. Lengths are measured in code points, and only U+0020 is treated as a space."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, rtrim, sha2, translate, when


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exceeds_length(text: Column, max_length: int) -> Column:
    """Return true where `text` is too long for VARCHAR(max_length), which allows excess trailing spaces."""
    return length(rtrim(text)) > max_length


def pseudonymise(value: Column, salt: str) -> Column:
    """Return a salted SHA-256 digest that can replace the value as a join key. Nulls are preserved."""
    return sha2(concat(lit(f"{salt}:"), value.cast("string")), 256)
