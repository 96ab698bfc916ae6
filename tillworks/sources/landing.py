"""Read files as rows, whole or in chunks, and write rows of `file_name` and `file_text` as files."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    substring_index,
    try_url_decode,
)

from tillworks.session import get_shuffle_partitions
from tillworks.sources import files
from tillworks.sources.stores import open_filesystem

# Spark skips files whose name begins with a dot or an underscore, or ends in "._COPYING_".
HIDDEN_FILE_PATTERN = r"\A[._]|(?<=\._COPYING)_\Z"
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# Landed files up to this size are validated as one value. Larger ones are split and validated record by record.
WHOLE_DROP_BYTES = 8 * 2**20
# Rejected files above this size are quarantined by name only and must be inspected in the raw zone.
MAX_QUARANTINED_TEXT_BYTES = 64 * 2**20


def land_files(archive: DataFrame, folder: str) -> None:
    """Unpack an archive table into a folder, one file per row, written by the executors to the session's storage.

    Files that already exist with identical content are skipped. Names are percent-encoded to prevent path traversal
    and to keep Spark from treating them as hidden. Each file is written to a temporary path and then renamed, so a
    failed or retried task never exposes a partial file.
    """
    spark = archive.sparkSession
    pending_df = archive.select("file_name", "file_text")
    if files.exists(spark, folder):
        pending_df = pending_df.withColumn("sha256", sha2("file_text", 256)).join(
            build_file_manifest(spark, folder), ["file_name", "sha256"], "left_anti"
        )
    files.make_folder(spark, folder)
    filesystem, root = open_filesystem(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{root}/.landing-{uuid.uuid4().hex}"
        for batch in batches:
            for name, text in zip(
                batch["file_name"].to_pylist(), batch["file_text"], strict=True
            ):
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                safe_name = re.sub(
                    HIDDEN_FILE_PATTERN,
                    lambda match: f"%{ord(match[0]):X}",
                    quote(name, safe=""),
                )
                filesystem.move(temp_path, f"{root}/{safe_name}")
            yield batch.select(["file_name"])

    repartitioned_df = pending_df.repartition(
        get_shuffle_partitions(spark), "file_name"
    )
    repartitioned_df.mapInArrow(write_files, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def build_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name`, `size_bytes` and `sha256` of every file in a folder, computed from its stored content."""
    scan = scan_binary_files(spark, folder)
    contents_df = scan.select(source_file_name(), "content").union(
        list_empty_files(scan).select("*", lit(b""))
    )
    size = length("content").cast("long").alias("size_bytes")
    return contents_df.select("file_name", size, sha2("content", 256).alias("sha256"))


def read_landed_files(
    spark: SparkSession, folder: str, split_above: int = WHOLE_DROP_BYTES
) -> DataFrame:
    """Read every file in a folder, including empty ones, in the format of `to_landed_files`."""
    scan = scan_binary_files(spark, folder)
    # Spark's 4 MiB open cost per file would otherwise produce one task and one output file per 32 small files.
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    empty_files_df = list_empty_files(scan).withColumn("file_text", lit(""))
    return to_landed_files(scan, split_above, num_partitions).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def to_landed_files(
    scan: DataFrame, split_above: int, num_partitions: int
) -> DataFrame:
    """Return each file's `file_name`, `landed_at` and UTF-8 `file_text`.

    Files larger than `split_above` bytes get a `file_path` instead of their text.
    """
    metadata_cols = [source_file_name(), col("modificationTime").alias("landed_at")]
    is_large = col("length") > split_above
    small_df = (
        scan.filter(~is_large)
        .select(*metadata_cols, col("content").cast("string").alias("file_text"))
        .coalesce(num_partitions)
    )
    large_df = (
        scan.filter(is_large)
        .select(*metadata_cols, "_metadata.file_path")
        .coalesce(num_partitions)
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def with_large_file_text(
    rejected_df: DataFrame, folder: str, paths: list[str]
) -> DataFrame:
    """Populate `file_text` for the given large files so their content can be quarantined."""
    scan = scan_binary_files(rejected_df.sparkSession, folder).filter(
        file_path_filter(paths) & (col("length") <= MAX_QUARANTINED_TEXT_BYTES)
    )
    texts_df = scan.select(
        "_metadata.file_path", col("content").cast("string").alias("file_text")
    )
    return rejected_df.drop("file_text").join(texts_df, "file_path", "left")


def read_file_chunks(
    spark: SparkSession, folder: str, file_filter: Column, separator: str
) -> DataFrame:
    """Read files in parallel as chunks split on `separator`.

    Each row holds the chunk's text (`value`), sort position in the file (`place`) and size including one separator
    (`bytes`).
    """
    position = array("_metadata.file_block_start", monotonically_increasing_id()).alias(
        "place"
    )
    size = (octet_length("value") + len(separator)).alias("bytes")
    scan = spark.read.text(folder, lineSep=separator).filter(file_filter)
    return scan.select(
        "_metadata.file_path", "_metadata.file_size", position, size, "value"
    )


def file_path_filter(paths: list[str]) -> Column:
    """Return a predicate that prunes a file scan to `paths`, so no other file is opened."""
    return col("_metadata.file_path").isin(paths)


def scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty file. Files are opened only if `content` is selected."""
    return spark.read.format("binaryFile").load(folder)


def list_empty_files(scan: DataFrame) -> DataFrame:
    """Return the `file_name` of each zero-byte file. Spark lists these files but produces no rows for them."""
    return list_input_files(scan).exceptAll(scan.select(source_file_name()))


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of a scan, without transferring the listing out of the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).select(_decode_file_name(col("value")))


def count_input_files(scan: DataFrame) -> int:
    return len(scan._jdf.inputFiles())


def source_file_name() -> Column:
    """Return the source `file_name` of each row in a file scan."""
    return _decode_file_name(col("_metadata.file_path"))


def _decode_file_name(uri: Column) -> Column:
    """Extract the file name and percent-decode it twice: once for the URI, then for the encoding in `land_files`."""

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return percent_decode(percent_decode(substring_index(uri, "/", -1))).alias(
        "file_name"
    )
