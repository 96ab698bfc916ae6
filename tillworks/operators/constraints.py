"""Enforce a declared table's types, lengths, required columns, defaults and key before anything is written."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    left,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType

from tillworks.functions.dates import parse_date
from tillworks.functions.numbers import parse_integer, parse_price
from tillworks.functions.text import exceeds_length
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import with_load_time
from tillworks.operators.versions import CONFLICTING, deduplicate_and_flag_conflicts
from tillworks.schemas import LOAD_DATE, ColumnSpec, TableSpec
from tillworks.scratch import materialize

REASONS = "reasons"


class ValidationResult(NamedTuple):
    """`accepted` has the declared types and one row per key. `refused` has rows as offered, with `reasons`."""

    accepted: DataFrame
    refused: DataFrame


def get_supplied_columns(rows: DataFrame, spec: TableSpec) -> list[ColumnSpec]:
    """The declared columns that `rows` supply, in table order."""
    return [column for column in spec.columns if column.name in rows.columns]


def try_cast_column(rows: DataFrame, column: ColumnSpec) -> Column:
    """A raw column in its declared type; null where the value does not fit."""
    value = col(column.name)
    if column.max_length:
        return when(
            ~exceeds_length(value, column.max_length),
            left(value, lit(column.max_length)),
        )
    if column.type == "string" or rows.schema[column.name].dataType != StringType():
        return value.try_cast(column.type)
    if column.type == "date":
        return parse_date(value)
    parse = parse_price if column.type.startswith("decimal") else parse_integer
    return parse(value, column.type)


def violates_column_type(rows: DataFrame, column: ColumnSpec) -> Column:
    """True where a raw value is present but too long, too large or unreadable."""
    return col(column.name).isNotNull() & try_cast_column(rows, column).isNull()


def _column_errors(rows: DataFrame, spec: TableSpec) -> list[Column]:
    """Per checked column, what is wrong with a raw row's value, such as 'price: missing'; null if nothing."""

    def fault(column: ColumnSpec) -> Column:
        misfit = (
            f"longer than {column.max_length}"
            if column.max_length
            else f"not a valid {column.type}"
        )
        found = when(violates_column_type(rows, column), f"{column.name}: {misfit}")
        return (
            found.when(col(column.name).isNull(), f"{column.name}: missing")
            if column.required
            else found
        )

    return [
        fault(column)
        for column in get_supplied_columns(rows, spec)
        if not column.lenient
    ]


def validation_errors(rows: DataFrame, spec: TableSpec) -> Column:
    """Everything that is wrong with a raw row on its own, as an array."""
    return array_compact(array(*_column_errors(rows, spec)))


def is_valid(rows: DataFrame, spec: TableSpec) -> Column:
    """True for the raw rows that fit the table, leaving aside whether their key is unique."""
    return coalesce(*_column_errors(rows, spec)).isNull()


def validate_rows(
    rows: DataFrame, spec: TableSpec, loaded: DataFrame | None = None
) -> ValidationResult:
    """Split raw rows into those that the keyed table can take and those that it must refuse.

    Valid rows that convert to the same values count once. A key whose valid rows still differ is refused
    altogether, as there is no telling which is right; so is a key that `loaded` already holds.
    """
    valid = is_valid(rows, spec)
    typed = {
        column.name: try_cast_column(rows, column)
        for column in get_supplied_columns(rows, spec)
    }
    candidates = deduplicate_and_flag_conflicts(
        rows.filter(valid).withColumns(typed).select(*typed), spec.key
    )
    clash = when(col(CONFLICTING), f"{spec.key}: conflicting rows")
    if loaded is not None:
        candidates = candidates.join(
            loaded.select(spec.key, lit(True).alias("_loaded")), spec.key, "left"
        )
        clash = clash.when(col("_loaded"), f"{spec.key}: already loaded")
    candidates = materialize(candidates.select(*typed, clash.alias("_clash")))

    # Clashing keys are few. Stored apart, they show their true size, and the raw rows seldom need a shuffle.
    has_clash = col("_clash").isNotNull()
    clashes = materialize(
        candidates.filter(has_clash).select(col(spec.key).alias("_key"), "_clash")
    )
    refused = lookup_join(
        rows.withColumn("_key", typed[spec.key]), clashes, "_key"
    ).filter(has_clash | ~valid)
    reasons = when(valid, array("_clash")).otherwise(validation_errors(rows, spec))
    return ValidationResult(
        accepted=candidates.filter(~has_clash).drop("_clash"),
        refused=refused.select(*rows.columns, reasons.alias(REASONS)),
    )


def with_defaults(
    rows: DataFrame, spec: TableSpec, run_time: datetime | None
) -> DataFrame:
    """The table's columns in order, with defaults for those that `rows` omit. A given null stays null."""
    if LOAD_DATE not in rows.columns:
        rows = with_load_time(rows, LOAD_DATE, run_time)
    omitted = [column for column in spec.columns if column.name not in rows.columns]
    return rows.withColumns(
        {column.name: default_value(column) for column in omitted}
    ).select(spec.column_names)


def default_value(column: ColumnSpec) -> Column:
    return expr(column.default or "NULL").cast(column.type)


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast staged rows to the declared types, matching columns by name.

    This is the strict counterpart of `screen`, for data that is already clean: as in a database, the first
    value that does not fit fails the job.
    """

    def cast(column: ColumnSpec) -> Column:
        value = col(column.name)
        result = (
            try_cast_column(rows, column)
            if column.max_length
            else value.try_cast(column.type)
        )
        lost = (
            result.isNull() if column.required else value.isNotNull() & result.isNull()
        )
        error = raise_error(lit(f"A value does not fit {spec.name}.{column.name}"))
        return when(lost, error).otherwise(result).alias(column.name)

    return rows.select(*map(cast, spec.columns))
