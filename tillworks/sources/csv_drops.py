"""Parsing for CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files. Here each file is a row of `file_name` and `file_text`, and
is parsed using its own header. Records must be single-line; quotes inside quoted fields are escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tillworks.functions.text import empty_as_null

LINE_END_PATTERN = r"\r?\n"
# A byte order mark and blank lines may come before the header.
HEADER_LINE_PATTERN = r"\A\uFEFF?(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid backtracking, so long fields are safe.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    content = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def with_headers(csv_files: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add each file's `header`, and a rejection `reason` if a required column is missing or duplicated."""
    header = transform(
        split_fields(regexp_extract("file_text", HEADER_LINE_PATTERN, 1)), unquoted
    )

    def get_header_error(name: str) -> Column:
        count = size("header") - size(array_remove("header", name))
        return when(count == 0, f"the header lacks {name}").when(
            count > 1, f"the header repeats {name}"
        )

    reason = empty_as_null(concat_ws("; ", *map(get_header_error, required_cols)))
    return csv_files.withColumn("header", header).withColumn("reason", reason)


def records(
    csv_files: DataFrame, field_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Parse the files accepted by `with_headers` into one row per record: `file_name`, then the requested fields.

    A field is null if it is empty, if its line is too short, or if its file has no such column.
    """
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in field_names)
    )
    body = regexp_replace("file_text", HEADER_LINE_PATTERN, "")
    valid_files = csv_files.filter(col("reason").isNull()).select(
        "file_name", *passthrough_cols, positions.alias("places"), "file_text"
    )
    lines = valid_files.withColumn(
        "line", explode(split(body, LINE_END_PATTERN))
    ).filter(col("line") != "")
    fields = [
        empty_as_null(unquoted(get("fields", col("places")[index]))).alias(name)
        for index, name in enumerate(field_names)
    ]
    return lines.withColumn("fields", split_fields(col("line"))).select(
        "file_name", *fields, *passthrough_cols
    )
