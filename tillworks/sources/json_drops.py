"""Parsing for JSON order files, either with a schema or as VARIANT values when the data may not match the schema.

Spark's JSON parsers stop after the first value and ignore the rest, even in FAILFAST mode. For a JSON Lines file,
they would keep the first record and silently drop the others. To detect this, a file's text is always parsed as
the first element of a two-element array. The second element is a random sentinel, which appears in the expected
position only if the text is exactly one JSON value.
"""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillworks.functions.binding import let
from tillworks.session import session_settings

# Maps VARIANT type names to JSON type names. All other VARIANT types are numbers.
JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Disable Spark's non-standard JSON extensions and report schema mismatches in the corrupt record column.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def strip_byte_order_mark(text: Column | str) -> Column:
    return ltrim(text, lit("\ufeff"))


def parse_array(text: Column, schema: str) -> Column:
    """Parse a JSON array with `schema`, returning a struct of the parsed `records` and an `is_clean` flag.

    `is_clean` is true only if the text is exactly one array of objects whose values all conform to the schema.
    """
    envelope = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',[{{"{_END_SENTINEL}":true}}]]}}')
    )
    envelope_schema = f"{_END_SENTINEL} ARRAY<ARRAY<STRUCT<{schema}, {_END_SENTINEL} BOOLEAN>>>, corrupt STRING"

    def unwrap_envelope(parsed: Column) -> Column:
        records = get(parsed[_END_SENTINEL], 0)
        sentinel = get(get(parsed[_END_SENTINEL], 1), 0)
        is_clean = (
            sentinel[_END_SENTINEL]
            & parsed["corrupt"].isNull()
            & forall(records, isnotnull)
        )
        output_records = transform(
            records, lambda record: record.dropFields(_END_SENTINEL)
        )
        return struct(
            output_records.alias("records"), is_clean.eqNullSafe(True).alias("is_clean")
        )

    return let(
        from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS), unwrap_envelope
    )


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate object keys, keeping the last value. Spark otherwise rejects such input."""
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def array_elements(text: Column) -> Column:
    """Parse `text` into an array of variants, or return null unless it is exactly one JSON array.

    Each element is a separate variant, so the variant size limit applies per element rather than per file.
    """
    envelope = from_json(
        concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]')),
        "ARRAY<ARRAY<VARIANT>>",
        STRICT_JSON_OPTIONS,
    )
    return let(
        envelope,
        lambda parsed: when(
            get(get(parsed, 1), 0).try_cast("string") == _END_SENTINEL, get(parsed, 0)
        ),
    )


def object_members(value: Column) -> Column:
    """Return a JSON object's members as a map from key to variant, or null if the value is not an object."""
    return value.try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null for a missing value."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *(lit(type_name) for entry in JSON_TYPES.items() for type_name in entry)
    )
    return when(
        value.isNotNull(),
        coalesce(try_element_at(type_map, variant_type), lit("number")),
    )
