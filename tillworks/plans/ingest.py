"""Fault-tolerant ingestion: read the valid files in a landing folder and quarantine invalid files in full."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    get,
    inline,
    isnull,
    lit,
    min_by,
    schema_of_variant,
    try_variant_get,
    when,
    zip_with,
)

from tillworks.defaults import RUN_TIME
from tillworks.operators.constraints import try_cast_column, default_value
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import flatten_orders, with_load_time
from tillworks.schemas import (
    FLAT_ORDER_COLUMNS,
    LOAD_DATE,
    OPTIONAL_PRODUCT_COLUMNS,
    PRODUCTS,
    RAW_ORDER_SCHEMA,
    RAW_PRODUCT_COLUMNS,
)
from tillworks.scratch import materialize
from tillworks.sources import csv_drops, json_drops
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake
from tillworks.sources.landing import (
    WHOLE_DROP_BYTES,
    read_file_chunks,
    file_path_filter,
    land_files,
    read_landed_files,
    build_file_manifest,
    with_large_file_text,
)
from tillworks.sources.large_json import read_in_chunks

INVALID_ORDER_ARRAY_REASON = "the text is not exactly one JSON array of order records"
INTEGER_FIELDS = ("id", "customer_id", "product.product_id", "product.quantity")
TEXT_FIELDS = ("credit_card", "order_date", "delivery_date")
# The order schema coerces any JSON value in a text field to a string. A match may not have been a string or integer.
POSSIBLE_NON_STRING_PATTERN = r'\A([\[{"]|true|false|-?[0-9]+[.eE])'


def _record_error(element: Column, order: Column) -> Column:
    """Return an array element's validation error, or null. `order` is the element parsed with the order schema."""

    def get_field(path: str) -> Column:
        return try_variant_get(element, f"$.{path}", "variant")

    def has_invalid_type(path: str, *allowed_types: str) -> Column:
        return ~schema_of_variant(get_field(path)).isin("VOID", *allowed_types)

    error = when(
        json_drops.object_members(element).isNull(), "an element is not an object"
    )
    error = error.when(
        ~json_drops.json_type(get_field("product")).isin("null", "object"),
        "product is not an object",
    )
    for path in INTEGER_FIELDS:
        error = error.when(
            has_invalid_type(path, "BIGINT"), f"{path} is not a 64-bit integer"
        )
    for name in TEXT_FIELDS:
        # An integer wider than 64 bits is not a BIGINT, but the order schema preserves its digits.
        is_type_mismatch = has_invalid_type(name, "STRING", "BIGINT") & ~order[
            name
        ].rlike(r"\A-?[0-9]+\z")
        error = error.when(is_type_mismatch, f"{name} is neither text nor an integer")
    return error


def _validate_order_files(drops: DataFrame) -> DataFrame:
    """Add each file's parsed `records`, and a rejection `reason` if it is invalid.

    One pass with the order schema validates nearly all files. Only suspect files are parsed again as VARIANT,
    which is much slower but exposes each value's original type.
    """

    def may_have_type_mismatch(order: Column) -> Column:
        return reduce(
            or_,
            (order[name].rlike(POSSIBLE_NON_STRING_PATTERN) for name in TEXT_FIELDS),
        )

    text, parsed = col("file_text"), col("parsed")
    errors = zip_with("elements", coalesce(parsed["records"], array()), _record_error)
    reason = coalesce(
        when(col("elements").isNull(), "the text is not exactly one JSON array"),
        get(array_compact(errors), 0),
        when(parsed["records"].isNull(), "the order schema cannot read the records"),
    )
    return (
        drops.withColumn("parsed", json_drops.parse_array(text, RAW_ORDER_SCHEMA))
        .withColumn(
            "doubtful",
            ~parsed["is_clean"] | exists(parsed["records"], may_have_type_mismatch),
        )
        .withColumn("elements", when(col("doubtful"), json_drops.array_elements(text)))
        .select(
            *drops.columns,
            "parsed.records",
            when(col("doubtful"), reason).alias("reason"),
        )
    )


def parse_order_files(
    drops: DataFrame, folder: str, *, allow_byte_order_mark: bool = False
) -> DataFrame:
    """Parse a folder's order files into a row of `records` and position (`place`) per chunk of each valid file.

    An invalid file yields one row with its `file_text` and a `reason`. A small file is a single chunk, and a large
    one is validated record by record.
    """
    spark = drops.sparkSession
    is_valid = isnull("reason")
    if allow_byte_order_mark:
        drops = drops.withColumn(
            "file_text", json_drops.strip_byte_order_mark("file_text")
        )
    output_cols = {
        "records": when(is_valid, col("records")),
        "place": lit([0, 0]).cast("array<long>"),
        "file_text": when(~is_valid, col("file_text")),
    }
    with json_drops.allow_duplicate_json_keys(spark):
        parsed_files = materialize(
            _validate_order_files(drops).withColumns(output_cols)
        )
        if not (paths := _collect_large_file_paths(parsed_files)):
            return parsed_files
        chunks = read_in_chunks(
            spark,
            folder,
            file_path_filter(paths),
            _validate_order_files,
            allow_byte_order_mark=allow_byte_order_mark,
        )
    large_files = parsed_files.select("file_path", "file_name", "landed_at")
    invalid_files = large_files.filter(
        col("file_path").isin(chunks.unsound_paths)
    ).withColumn("reason", lit(INVALID_ORDER_ARRAY_REASON))
    return (
        parsed_files.filter(isnull("file_path"))
        .unionByName(
            lookup_join(chunks.sound, large_files, "file_path", "inner"),
            allowMissingColumns=True,
        )
        .unionByName(
            with_large_file_text(invalid_files, folder, chunks.unsound_paths),
            allowMissingColumns=True,
        )
    )


def parse_product_files(drops: DataFrame, folder: str) -> DataFrame:
    """Parse and validate the headers of a folder's product files. A valid large file is split into one CSV per line."""
    small_files = csv_drops.with_headers(
        drops.filter(isnull("file_path")), RAW_PRODUCT_COLUMNS
    )
    if not (paths := _collect_large_file_paths(drops)):
        return small_files
    lines = read_file_chunks(
        drops.sparkSession, folder, file_path_filter(paths), "\n"
    ).filter(~col("value").isin("", "\r"))
    lines = materialize(
        lines.select("file_path", "place", concat("value", lit("\n")).alias("line"))
    )
    first_lines = lines.groupBy("file_path").agg(
        F.min("place").alias("top"), min_by("line", "place").alias("file_text")
    )
    headers = materialize(
        csv_drops.with_headers(
            drops.drop("file_text").join(first_lines, "file_path"), RAW_PRODUCT_COLUMNS
        )
    )
    data_lines = lookup_join(
        lines, headers.filter(isnull("reason")), "file_path", "inner"
    ).filter(col("place") > col("top"))
    invalid_files = headers.dropna(subset=["reason"])
    large_file_dfs = [
        data_lines.withColumn("file_text", concat("file_text", "line")),
        with_large_file_text(
            invalid_files, folder, _collect_large_file_paths(invalid_files)
        ),
    ]
    return reduce(
        DataFrame.union,
        (df.select(small_files.columns) for df in large_file_dfs),
        small_files,
    )


def _collect_large_file_paths(drops: DataFrame) -> list[str]:
    return [row.file_path for row in drops.select("file_path").dropna().collect()]


def _build_ingest_report(records: DataFrame, rejected: DataFrame) -> DataFrame:
    accepted = records.select(
        "file_name", lit("read").alias("status"), *records.drop("file_name").columns
    )
    return accepted.unionByName(
        rejected.select("file_name", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.dropna(subset=["reason"]).select(
        "file_name", "reason", "file_text"
    )


def ingest_orders(
    lake: Lake, folder: str, run_time: datetime, split_above: int = WHOLE_DROP_BYTES
) -> DataFrame:
    """Return one row per record of each valid JSON file in `folder`, and one 'rejected' row per invalid file.

    A file is valid if it is exactly one array of objects whose known fields have the declared types. Missing
    fields are null and unknown ones are ignored. Rejected files are quarantined with their text and a reason.
    """
    parsed_files = parse_order_files(
        read_landed_files(lake.spark, folder, split_above), folder
    )
    rejected = lake.quarantine(
        "order_files", get_rejected_files(parsed_files), run_time
    )
    records = flatten_orders(
        parsed_files.select("file_name", inline("records")), "file_name"
    )
    return _build_ingest_report(
        records.select("file_name", *FLAT_ORDER_COLUMNS), rejected
    )


def ingest_products(
    lake: Lake, folder: str, run_time: datetime, split_above: int = WHOLE_DROP_BYTES
) -> DataFrame:
    """Return one row per record of each valid CSV file in `folder`, and one 'rejected' row per invalid file.

    A file is valid if its header contains each catalogue column once, in any order. Rejected files are
    quarantined with their text and a reason.
    """
    parsed_files = parse_product_files(
        read_landed_files(lake.spark, folder, split_above), folder
    )
    rejected = lake.quarantine(
        "product_files", get_rejected_files(parsed_files), run_time
    )
    return _build_ingest_report(
        csv_drops.records(parsed_files, RAW_PRODUCT_COLUMNS), rejected
    )


def extract_optional_product_columns(drops: DataFrame, run_time: datetime) -> DataFrame:
    """Return the stock, description and load time for each record in the valid files.

    As in a SQL insert, a default applies only if the file lacks the column. An empty or malformed field is
    null, because unknown stock is not the same as zero stock.
    """
    parsed_files = csv_drops.with_headers(drops, RAW_PRODUCT_COLUMNS)
    records = csv_drops.records(
        parsed_files, ("id", *OPTIONAL_PRODUCT_COLUMNS), "header"
    )
    optional_cols = [
        when(array_contains("header", column.name), try_cast_column(records, column))
        .otherwise(default_value(column))
        .alias(column.name)
        for column in PRODUCTS.columns
        if column.name in OPTIONAL_PRODUCT_COLUMNS
    ]
    return with_load_time(
        records.select("file_name", "id", *optional_cols), LOAD_DATE, run_time
    )


def _land_archive(lake: Lake, data_dir: str, name: str) -> str:
    folder = lake.raw(name)
    land_files(read_table(lake.spark, data_dir, name), folder)
    return folder


def land_raw_files(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Upload the archived order and product files to the raw zone byte for byte, and return its file manifest.

    A rerun uploads only missing or changed files.
    """
    lake = Lake.open(spark, lake_root)

    def land_dataset(dataset: str, archive: str) -> DataFrame:
        land_files(read_table(spark, data_dir, archive), lake.raw(dataset))
        return build_file_manifest(spark, lake.raw(dataset)).select(
            lit(dataset).alias("dataset"), "*"
        )

    return land_dataset("orders", "order_files").union(
        land_dataset("products", "product_files")
    )


def ingest_order_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Unpack the archived JSON order files into the raw zone and ingest them."""
    lake = Lake.open(spark, lake_root)
    return ingest_orders(lake, _land_archive(lake, data_dir, "order_files"), run_time)


def ingest_product_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Unpack the archived CSV product files into the raw zone and ingest them."""
    lake = Lake.open(spark, lake_root)
    return ingest_products(
        lake, _land_archive(lake, data_dir, "product_files"), run_time
    )


def apply_product_defaults(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stock and description that each record in the archived product files would be loaded with."""
    return extract_optional_product_columns(
        read_table(spark, data_dir, "product_files"), run_time
    )
