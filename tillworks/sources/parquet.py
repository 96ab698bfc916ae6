"""Read and write plain Parquet folders that other tools can consume: the staged zone, exports and fact tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillworks.sources import files

DATA_FILE_GLOB = "*.parquet"
COMPLETION_MARKER = "_SUCCESS"
# Streaming jobs write each micro-batch to a subfolder of the staged folder with this name.
BATCH_FOLDER = "batch={}"
# Matches the output of a Spark write: data files, markers, checksums and partition folders.
SPARK_OUTPUT_GLOB = "{part-*.parquet,_*,.*,*=*}"


class StagedDataError(RuntimeError):
    """Raised when a staged folder is missing, has no Parquet files, or is only partially written."""


def create_parquet_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a Snappy Parquet writer that adds a `_SUCCESS` marker on completion.

    There is no shuffle, so each task writes a file to every partition it has rows for. See `rebalance_by_partition`.
    """
    return (
        df.write.format("parquet")
        .option("compression", "snappy")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
    )


def rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows before a partitioned write, so small partitions get one file and large ones are split.

    Requires adaptive query execution (AQE). If it is disabled, `df` is returned unchanged.
    """
    is_aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", partition_col) if is_aqe_enabled else df


def overwrite_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet folder with `df`, which may be derived from it, and return the stored data.

    The data is written once to a temporary folder and then swapped in. If this is interrupted, either the old or the
    new data remains readable. Old data is moved under a sibling `.retired` folder for a retention policy to expire.
    A folder containing anything other than Spark's Parquet output is rejected, as the path is probably wrong.
    """
    spark = df.sparkSession
    if files.count_glob_matches(spark, f"{folder}/*") > files.count_glob_matches(
        spark, f"{folder}/{SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(
            f"{folder} holds files that are not Parquet output, and will not be replaced."
        )
    temp_folder = make_temp_folder_path(folder)
    create_parquet_writer(df, partition_by).save(temp_folder)
    swap_folder(spark, temp_folder, folder)
    return spark.read.schema(df.schema).parquet(folder)


def make_temp_folder_path(folder: str) -> str:
    """Return a unique hidden path next to `folder` for writing its replacement."""
    return f"{_hidden_sibling_path(folder, 'incoming')}-{uuid.uuid4().hex}"


def swap_folder(spark: SparkSession, temp_folder: str, folder: str) -> None:
    """Replace `folder` with a fully written one, marking it as ready first so an interrupted swap can be recovered."""
    _finish_swap(spark, folder)
    files.move(spark, temp_folder, _hidden_sibling_path(folder, "ready"))
    _finish_swap(spark, folder)


def recover_interrupted_swaps(spark: SparkSession, parent: str) -> None:
    for ready_path in files.list_matches(
        spark, _hidden_sibling_path(f"{parent}/*", "ready")
    ):
        _finish_swap(spark, f"{parent}/{ready_path.rpartition('/')[2]}")


def _finish_swap(spark: SparkSession, folder: str) -> None:
    if files.exists(spark, _hidden_sibling_path(folder, "ready")):
        if files.exists(spark, folder):
            files.move(
                spark,
                folder,
                f"{_hidden_sibling_path(folder, 'retired')}-{uuid.uuid4().hex}",
            )
        files.move(spark, _hidden_sibling_path(folder, "ready"), folder)


def _recover_if_missing(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, folder):
        _finish_swap(spark, folder)


def _hidden_sibling_path(folder: str, purpose: str) -> str:
    parent, slash, name = folder.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{purpose}/{name}"


def read_or_initialize_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet folder, first initializing it with `df` if no earlier write has completed."""
    if is_complete(df.sparkSession, folder):
        return df.sparkSession.read.schema(df.schema).parquet(folder)
    return overwrite_folder(df, folder, partition_by)


def overwrite_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

    Spark commits the new partitions only after all of them are written, so `df` may read from the same folder.
    """
    create_parquet_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").save(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to the folder has completed."""
    _recover_if_missing(spark, folder)
    return files.exists(spark, f"{folder}/{COMPLETION_MARKER}")


def count_data_files(spark: SparkSession, folder: str) -> int:
    _recover_if_missing(spark, folder)
    return sum(
        files.count_glob_matches(spark, f"{path}/{DATA_FILE_GLOB}")
        for path in (folder, f"{folder}/{BATCH_FOLDER.format('*')}")
    )


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet files in a staged folder.

    An empty or partially written folder raises an error, because publishing an incomplete table would wipe out
    existing data in the target.
    """
    if count_data_files(spark, folder) == 0:
        raise StagedDataError(f"{folder} holds no Parquet files.")
    if not is_complete(spark, folder):
        raise StagedDataError(
            f"{folder} is half written: it has no {COMPLETION_MARKER} marker."
        )
    return read_data_files(spark, folder)


def read_data_files(spark: SparkSession, *folders: str) -> DataFrame:
    return spark.read.parquet(
        *folders, pathGlobFilter=DATA_FILE_GLOB, recursiveFileLookup=True
    )
