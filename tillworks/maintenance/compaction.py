"""Compact the small files that daily loads leave in a partitioned Parquet folder."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    pmod,
    regexp_extract,
    size,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import sum_quantities
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake
from tillworks.sources.parquet import (
    DATA_FILE_GLOB,
    recover_interrupted_swaps,
    make_temp_folder_path,
    is_complete,
    create_parquet_writer,
    read_data_files,
    swap_folder,
)

MONTH = "landing_month"


def _with_partition_column(df: DataFrame, partition_col: str) -> DataFrame:
    """Add `partition_col` to a recursive file scan by parsing its value from each row's file path."""
    value = regexp_extract("_metadata.file_path", f".*/{partition_col}=([^/]*)/", 1)
    return df.withColumn(partition_col, value)


def get_partition_file_stats(
    spark: SparkSession, folder: str, partition_col: str
) -> DataFrame:
    """Return each partition's data file count (`files`) and total size (`bytes`)."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=DATA_FILE_GLOB, recursiveFileLookup=True
    )
    return (
        _with_partition_column(files, partition_col)
        .groupBy(partition_col)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact_partitions(
    spark: SparkSession, folder: str, partition_col: str, target_bytes: int
) -> DataFrame:
    """Rewrite partitions with more files than their size requires, and return the prior `get_partition_file_stats`.

    Assumes few partitions, such as months. All are rewritten in one job and verified by checksum, then each is
    swapped in, so an interruption neither loses nor duplicates rows. Replaced files move to a hidden `.retired` folder.
    """
    recover_interrupted_swaps(spark, folder)
    stats_before = materialize(get_partition_file_stats(spark, folder, partition_col))
    target_files = ceil(col("bytes") / target_bytes)
    to_compact = dict(
        stats_before.filter(col("files") > target_files)
        .select(partition_col, target_files)
        .collect()
    )
    if to_compact:
        source = _with_partition_column(
            read_data_files(
                spark, *(f"{folder}/{partition_col}={value}" for value in to_compact)
            ),
            partition_col,
        )
        staging_path = make_temp_folder_path(f"{folder}/{partition_col}")
        create_parquet_writer(
            _repartition_by_file_counts(source, partition_col, to_compact),
            [partition_col],
        ).save(staging_path)
        if _compute_partition_checksums(
            source, partition_col
        ) != _compute_partition_checksums(
            _with_partition_column(read_data_files(spark, staging_path), partition_col),
            partition_col,
        ):
            raise RuntimeError(
                f"The rows in {staging_path} differ from those they were to replace."
            )
        for value in to_compact:
            swap_folder(
                spark,
                f"{staging_path}/{partition_col}={value}",
                f"{folder}/{partition_col}={value}",
            )
    return stats_before


def _repartition_by_file_counts(
    df: DataFrame, partition_col: str, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, hashing file path and row index so that duplicate rows spread too."""
    partition_index = (
        array_position(lit(list(file_counts)), col(partition_col)).cast("int") - 1
    )
    first_task = lit([0, *accumulate(file_counts.values())])[partition_index]
    num_tasks = lit([*file_counts.values()])[partition_index]
    task_offset = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), num_tasks
    ).cast("int")
    return df.repartitionById(sum(file_counts.values()), first_task + task_offset)


def _compute_partition_checksums(df: DataFrame, partition_col: str) -> set[tuple]:
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return set(df.groupBy(partition_col).agg(count("*"), F.sum(row_hash)).collect())


def compact_order_store(
    spark: SparkSession,
    data_dir: str,
    *,
    target_bytes: int = 128 * 2**20,
    lake_root: str | None = None,
) -> DataFrame:
    """Compact the order store by landing month, and return file and row statistics for each month.

    The first run initializes the store with separate files for each landing day, simulating daily loads.
    """
    folder = Lake.open(spark, lake_root).folder("stored", "landed_orders")
    orders = read_table(spark, data_dir, "raw_orders")
    day = utc_day(col("landed_at"))
    if not is_complete(spark, folder):
        daily_orders = orders.withColumns(
            {MONTH: substring(day.cast("string"), 1, 7), "landing_day": day}
        )
        staging_path = make_temp_folder_path(folder)
        create_parquet_writer(
            daily_orders.repartition(get_shuffle_partitions(spark), "landing_day"),
            [MONTH, "landing_day"],
        ).save(staging_path)
        swap_folder(spark, staging_path, folder)

    stats_before = compact_partitions(spark, folder, MONTH, target_bytes).toDF(
        MONTH, "files_before", "bytes_before"
    )
    stored = _with_partition_column(
        spark.read.schema(orders.schema).parquet(folder, recursiveFileLookup=True),
        MONTH,
    )
    stats_after = get_partition_file_stats(spark, folder, MONTH).select(
        MONTH, col("files").alias("files_after")
    )
    row_stats = stored.groupBy(MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        size(collect_set(day)).cast("long").alias("landing_days"),
        coalesce(sum_quantities(col("product.quantity")), lit(0))
        .cast("decimal(38,0)")
        .alias("units"),
    )
    return stats_before.join(stats_after, MONTH).join(row_stats, MONTH)
