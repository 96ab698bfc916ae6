"""Read JSON arrays that are too large for one task.

The fast path splits each file on the export's record separator during the scan. The separator is inferred and may also
occur inside records, so a file is accepted only if all its chunks parse. Other files fall back to an exact method:
split on every opening brace, then reassemble the records by tracking quotes and nesting depth.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    every,
    greatest,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import materialize
from tillworks.sources.landing import read_file_chunks, file_path_filter

WHITESPACE = " \t\r\n"
OBJECT_SEPARATOR_PATTERN = r"\}\s*(,[ \t\r\n]*)\z"
OBJECT_SAMPLE_SIZE = 100
BYTE_ORDER_MARK_BYTES = 3

# Takes rows with a JSON array in `file_text` and adds the parsed `records` and a rejection `reason` (null if valid).
ChunkValidator = Callable[[DataFrame], DataFrame]


class ChunkedReadResult(NamedTuple):
    """Chunks of valid files as rows of `file_path`, `place` (position) and `records`, plus paths of invalid files."""

    sound: DataFrame
    unsound_paths: list[str]


def read_in_chunks(
    spark: SparkSession,
    folder: str,
    file_filter: Column,
    validate: ChunkValidator,
    *,
    allow_byte_order_mark: bool = True
) -> ChunkedReadResult:
    """Read the files whose metadata matches `file_filter`.

    A file is valid if it holds a single array and every chunk passes validation.
    """

    def validate_chunks(chunks_df: DataFrame, separator: str) -> ChunkedReadResult:
        return _build_read_result(
            materialize(validate(chunks_df).drop("file_text")),
            separator,
            allow_byte_order_mark,
        )

    separator = _infer_separator(read_file_chunks(spark, folder, file_filter, "{"))
    fast_result = validate_chunks(
        _wrap_chunks_as_arrays(read_file_chunks(spark, folder, file_filter, separator)),
        separator,
    )
    if not fast_result.unsound_paths:
        return fast_result
    fallback_result = validate_chunks(
        _wrap_records_as_arrays(
            _reassemble_records(
                read_file_chunks(
                    spark, folder, file_path_filter(fast_result.unsound_paths), "{"
                )
            )
        ),
        "{",
    )
    return ChunkedReadResult(
        fast_result.sound.union(fallback_result.sound), fallback_result.unsound_paths
    )


def _infer_separator(brace_chunks_df: DataFrame) -> str:
    """Infer the record separator from a sample.

    Prefer separators with a line break, which cannot occur inside a JSON string, and then the least indented.
    """
    candidates = brace_chunks_df.select(
        regexp_extract("value", OBJECT_SEPARATOR_PATTERN, 1)
    ).head(OBJECT_SAMPLE_SIZE)
    return (
        min(
            (sep for (sep,) in candidates if sep),
            key=lambda sep: ("\n" not in sep, len(sep)),
            default=",",
        )
        + "{"
    )


def _wrap_chunks_as_arrays(chunks_df: DataFrame) -> DataFrame:
    """Make each chunk a standalone JSON array, and flag whether it `opens` or `closes` the file's own array."""
    text = trim("value", lit(WHITESPACE))
    opens_array = text.startswith("[")
    closes_array = text.endswith("]")
    json_array = concat(
        when(opens_array, "").otherwise("[{"),
        "value",
        when(closes_array, "").otherwise("]"),
    )
    return chunks_df.withColumns(
        {"file_text": json_array, "opens": opens_array, "closes": closes_array}
    ).drop("value")


def _wrap_records_as_arrays(records_df: DataFrame) -> DataFrame:
    """Like `_wrap_chunks_as_arrays`, but for reassembled records that still have their trailing comma."""
    text = rtrim("value", lit(WHITESPACE))
    record_number = col("record")
    json_array = concat(
        when(record_number == 1, "").otherwise("["), regexp_replace(text, r",\z", "]")
    )
    position = array(record_number, lit(0))
    columns = {
        "place": position,
        "file_text": json_array,
        "opens": record_number == 1,
        "closes": ~text.endswith(","),
    }
    return records_df.withColumns(columns).drop("value")


def _build_read_result(
    validated_df: DataFrame, separator: str, allow_byte_order_mark: bool
) -> ChunkedReadResult:
    has_records_or_is_whole_array = (size("records") > 0) | (
        col("opens") & col("closes")
    )
    # The scan drops both a byte order mark and a trailing separator, so detect them from the byte counts.
    skipped_bytes = col("file_size") - F.sum("bytes") + len(separator)
    is_valid = (
        every(isnull("reason") & has_records_or_is_whole_array)
        & (F.max(when(col("opens"), col("place"))) == F.min("place"))
        & (F.min(when(col("closes"), col("place"))) == F.max("place"))
        & (skipped_bytes != len(separator))
        & (skipped_bytes <= (BYTE_ORDER_MARK_BYTES if allow_byte_order_mark else 0))
    )
    file_status_df = validated_df.groupBy("file_path", "file_size").agg(
        is_valid.eqNullSafe(True).alias("is_sound")
    )
    invalid_paths = [
        row.file_path for row in file_status_df.filter("NOT is_sound").collect()
    ]
    return ChunkedReadResult(
        validated_df.filter(~col("file_path").isin(invalid_paths)).select(
            "file_path", "place", "records"
        ),
        invalid_paths,
    )


def _reassemble_records(brace_chunks_df: DataFrame) -> DataFrame:
    """Concatenate chunks into records, each running from its opening brace to the start of the next record.

    Any text before the first record is included in that record.
    """
    ordered_groups = OrderedGroups(["file_path"], ["place"])
    without_escapes = regexp_replace("value", r"(?s)\\.", "")
    counts_df = ordered_groups.total_before(
        ordered_groups.slice(brace_chunks_df),
        quotes=regexp_count(without_escapes, lit('"')),
        pieces=lit(1),
    )
    with_braces_df = counts_df.withColumn(
        "value", concat(when(col("pieces") > 0, "{").otherwise(""), "value")
    )

    in_string = col("quotes") % 2 == 1
    without_strings = regexp_replace(
        concat(when(in_string, '"').otherwise(""), without_escapes), '"[^"]*+"?', ""
    )
    depth_delta = regexp_count(without_strings, lit(r"[\[{]")) - regexp_count(
        without_strings, lit(r"[\]}]")
    )
    with_depth_df = ordered_groups.total_before(
        materialize(with_braces_df), depth=depth_delta
    )

    is_record_start = (~in_string & (col("depth") == 1)).cast("int")
    numbered_df = ordered_groups.total_before(
        materialize(with_depth_df), records=is_record_start
    )
    text = array_join(sort_array(collect_list(struct("pieces", "value")))["value"], "")
    record_number = greatest(col("records") + is_record_start, lit(1)).alias("record")
    return numbered_df.groupBy("file_path", "file_size", record_number).agg(
        F.sum("bytes").alias("bytes"), text.alias("value")
    )
