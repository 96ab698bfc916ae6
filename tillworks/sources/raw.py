"""Strict raw zone readers: a malformed file raises an error naming it, rather than causing missing or spurious rows.

Records are validated as they are read, so a job that writes them commits only if every file is valid.
Large files are split across tasks, which affects performance but never the result.
"""

import csv
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    from_csv,
    inline,
    isnull,
    lit,
    raise_error,
    regexp_count,
    when,
)

from tillworks.schemas import RAW_ORDER_SCHEMA
from tillworks.sources.json_drops import parse_array, strip_byte_order_mark
from tillworks.sources.landing import (
    count_input_files,
    list_empty_files,
    scan_binary_files,
)
from tillworks.sources.large_json import read_in_chunks

# Comma-separated, with a header, and with quotes doubled inside quoted fields.
CSV_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}
# Matches any number of complete fields followed by a quoted field that is not closed on the same line.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
SPLIT_THRESHOLD_BYTES = 32 * 2**20
INVALID_JSON_ARRAY_MESSAGE = "is not one JSON array of records with the declared types"


class MalformedFileError(ValueError):
    """Raised when a raw file does not match the format expected for its folder."""


def read_csv(
    spark: SparkSession, folder: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files as string columns named by the header, which must be identical in every file.

    An empty file or an unclosed quote raises an error. Quoted fields may contain line breaks only with `multi_line`,
    in which case each file is read by a single task after an extra pass to count its quotes.
    """
    _largest_file_size(spark, folder)
    if multi_line:
        quote_count = F.sum(regexp_count("value", lit('"'))).alias("quotes")
        if (
            malformed_file := spark.read.text(folder)
            .groupBy("_metadata.file_path")
            .agg(quote_count)
            .filter("quotes % 2 = 1")
            .first()
        ):
            raise MalformedFileError(
                f"{malformed_file.file_path} has a quote that is never closed."
            )
        return spark.read.options(
            **CSV_DIALECT, enforceSchema=False, multiLine=True
        ).csv(folder)

    # Use a delimiter that never occurs, so the scan checks that headers match but leaves the data lines unsplit.
    lines_df = spark.read.csv(
        folder,
        header=True,
        enforceSchema=False,
        sep=f"\x01{uuid.uuid4().hex}",
        quote="",
    )
    column_names = [
        name or f"_c{index}"
        for index, name in enumerate(next(csv.reader(lines_df.columns)))
    ]
    fields = from_csv(
        "line",
        ", ".join(f"_c{index} STRING" for index in range(len(column_names))),
        CSV_DIALECT,
    )
    quote_check = when(
        col("line").rlike(UNCLOSED_QUOTE_PATTERN),
        _raise_file_error("has a quote that its line never closes"),
    )
    with_path_df = lines_df.select("*", "_metadata.file_path").toDF("line", "file_path")
    return with_path_df.select(inline(array(quote_check.otherwise(fields)))).toDF(
        *column_names
    )


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    schema: str | None = RAW_ORDER_SCHEMA,
    *,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read one row per element of each file's top-level array. If `schema` is None, an extra pass infers it.

    Raises an error if the folder has no files, or if a file is empty or is not a single array of matching records.
    Files larger than `split_above` bytes are split and read in parallel.
    """
    has_large_files = _largest_file_size(spark, folder) > split_above
    schema = (
        schema
        or spark.read.json(folder, multiLine=True, mode="FAILFAST").schema.toDDL()
    )
    is_large = col("_metadata.file_size") > split_above

    def validate_arrays(arrays_df: DataFrame) -> DataFrame:
        parsed_df = arrays_df.withColumn(
            "parsed", parse_array(col("file_text"), schema)
        )
        reason = when(~col("parsed.is_clean"), INVALID_JSON_ARRAY_MESSAGE).alias(
            "reason"
        )
        return parsed_df.select(*arrays_df.columns, "parsed.records", reason)

    small_files_df = spark.read.text(folder, wholetext=True).filter(~is_large)
    validated_df = validate_arrays(
        small_files_df.select(
            "_metadata.file_path", strip_byte_order_mark("value").alias("file_text")
        )
    )
    records_df = validated_df.select(
        inline(
            when(isnull("reason"), col("records")).otherwise(
                _raise_file_error(INVALID_JSON_ARRAY_MESSAGE)
            )
        )
    )
    if not has_large_files:
        return records_df
    chunked_result = read_in_chunks(spark, folder, is_large, validate_arrays)
    if chunked_result.unsound_paths:
        raise MalformedFileError(
            f"{chunked_result.unsound_paths[0]} {INVALID_JSON_ARRAY_MESSAGE}"
        )
    return records_df.union(chunked_result.sound.select(inline("records")))


def _largest_file_size(spark: SparkSession, folder: str) -> int:
    """Return the largest file size in bytes, raising an error if there are no files or any file is empty.

    An empty file indicates a failed upload, which a scan would silently skip.
    """
    scan = scan_binary_files(spark, folder)
    if not count_input_files(scan):
        raise FileNotFoundError(f"There are no files in {folder}.")
    non_empty_count, max_size = scan.agg(count("*"), F.max("length")).first()
    if non_empty_count < count_input_files(scan):
        raise MalformedFileError(
            f"{folder}/{list_empty_files(scan).first().file_name} is empty."
        )
    return max_size


def _raise_file_error(message: str) -> Column:
    return raise_error(concat("file_path", lit(f" {message}")))
