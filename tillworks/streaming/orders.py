"""Streaming jobs that stage, deduplicate and publish incoming orders."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    posexplode,
    regexp_extract,
    timestamp_micros,
)

from tillworks.operators.normalize import ORDER_DATES, flatten_orders, staged_orders
from tillworks.operators.versions import get_max_row_per_key
from tillworks.plans.ingest import parse_order_files, get_rejected_files
from tillworks.schemas import FLAT_ORDER_COLUMNS, STAGED_AT
from tillworks.scratch import materialize, temporary_intermediates
from tillworks.session import get_shuffle_partitions
from tillworks.sources import files
from tillworks.sources.lake import Lake
from tillworks.sources.landing import (
    FILE_SCHEMA,
    WHOLE_DROP_BYTES,
    to_landed_files,
    list_empty_files,
    scan_binary_files,
)
from tillworks.sources.parquet import (
    BATCH_FOLDER,
    COMPLETION_MARKER,
    DATA_FILE_GLOB,
    is_complete,
    read_staged,
    overwrite_folder,
)
from tillworks.sources.tables import KeyedTable
from tillworks.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    create_empty_dataframe,
)

# Optional file name prefix: the send time in microseconds since the Unix epoch, followed by a tilde.
SENT_AT_PREFIX_PATTERN = r"\A(-?[0-9]{1,18})~"
# Ordering columns used to select the latest record for each order.
RECENCY_COLUMNS = ("landed_at", "file_name", "place", "record_number")


def get_quarantine_table(lake: Lake, dataset: str = "orders") -> KeyedTable:
    """Return a staging stream's quarantine table, which holds each file's name, rejection reason and full text."""
    return KeyedTable(
        lake.spark, lake.folder("quarantine", f"streamed_{dataset}"), ["file_name"]
    )


def stage_incoming_files(
    job: StreamingJob,
    dataset: str,
    transform: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame, str], None] = lambda staged_df, batch_tag: None,
    *,
    allow_byte_order_mark: bool = False,
) -> None:
    """Stage each valid JSON file in the `orders` landing folder exactly once and quarantine invalid files.

    `transform` converts a micro-batch's parsed files to rows, which are staged and then passed to `publish`.
    Each batch overwrites its own folder in the staged dataset, so replays are idempotent.
    """
    spark = job.spark
    source_dir = f"{job.landing_dir}/orders"
    staged_dir = job.lake.staged(dataset)
    if files.count_glob_matches(spark, f"{staged_dir}/{DATA_FILE_GLOB}"):
        raise FileExistsError(
            f"{staged_dir} was filled by a batch load, and a stream would stage its orders again."
        )
    quarantine_table = get_quarantine_table(job.lake, dataset)

    def quarantine_files(rejected_df: DataFrame) -> None:
        if not (rejected_df := materialize(rejected_df)).isEmpty():
            quarantine_table.merge(rejected_df)

    def find_new_empty_files() -> DataFrame:
        names_df = (
            list_empty_files(scan_binary_files(spark, source_dir))
            if files.exists(spark, source_dir)
            else empty_batch_df.select("file_name")
        )
        names_df = (
            names_df.join(quarantine_table.read(), "file_name", "left_anti")
            if quarantine_table.exists()
            else names_df
        )
        return names_df.select(
            "file_name",
            lit("the file is empty").alias("reason"),
            lit("").alias("file_text"),
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        parsed_df = parse_order_files(
            batch_df, source_dir, allow_byte_order_mark=allow_byte_order_mark
        )
        quarantine_files(get_rejected_files(parsed_df).union(find_new_empty_files()))
        publish(
            overwrite_folder(
                transform(parsed_df), f"{staged_dir}/{BATCH_FOLDER.format(batch_tag)}"
            ),
            batch_tag,
        )
        if not is_complete(spark, staged_dir):
            files.write_text(spark, f"{staged_dir}/{COMPLETION_MARKER}", "")

    binary_files_df = job.reader().load(
        f"{job.landing_dir}/{{orders}}", "binaryFile", FILE_SCHEMA
    )
    landed_files_df = to_landed_files(
        binary_files_df, WHOLE_DROP_BYTES, get_shuffle_partitions(spark)
    )
    empty_batch_df = create_empty_dataframe(spark, landed_files_df.schema)
    job.run_batches(landed_files_df, process_batch)
    if not is_complete(spark, staged_dir):
        with temporary_intermediates():
            process_batch(empty_batch_df, "none")


def deduplicate_stream(records: DataFrame) -> DataFrame:
    """Emit each distinct record once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` sends all duplicates of a record to one task, whereas an aggregation combines them before
    the shuffle. A record is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = records.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*records.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").select(records.columns)


def stream_stage_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Stage each JSON file in the `orders` landing folder exactly once and return all rows staged so far.

    The rows can be published like those from a batch load. Empty or malformed files are quarantined (see
    `get_quarantine_table`). The load timestamp (`run_time`, or the micro-batch time if unset) is stored but not returned.
    """

    def to_staged_rows(parsed_df: DataFrame) -> DataFrame:
        return staged_orders(parsed_df.select(inline("records")), run_time)

    job = StreamingJob(spark, "staged_orders", data_dir, options)
    stage_incoming_files(job, "orders", to_staged_rows, allow_byte_order_mark=True)
    return read_staged(spark, job.lake.staged("orders")).drop(STAGED_AT)


def stream_files_to_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert orders from JSON files in the `orders` landing folder into the serving table and return the table.

    For each order, keep its last record in the latest file, regardless of processing order. A file's timestamp comes
    from its name (`<microseconds>~<name>`), falling back to its modification time. Invalid files are quarantined (see
    `get_quarantine_table`).
    """

    def to_staged_rows(parsed_df: DataFrame) -> DataFrame:
        sent_at = timestamp_micros(
            regexp_extract("file_name", SENT_AT_PREFIX_PATTERN, 1).try_cast("long")
        )
        timestamped_df = parsed_df.withColumn(
            "landed_at", coalesce(sent_at, "landed_at")
        )
        records_df = timestamped_df.select(
            "landed_at",
            "file_name",
            "place",
            posexplode("records").alias("record_number", "order"),
        )
        return staged_orders(
            records_df.select("order.*", *RECENCY_COLUMNS), run_time, *RECENCY_COLUMNS
        )

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        return get_max_row_per_key(versions_df, ["id"], RECENCY_COLUMNS)

    def upsert_orders(staged_df: DataFrame, batch_tag: str) -> None:
        typed_df = staged_df.dropna(subset=["id"]).withColumns(
            {name: col(name).cast("date") for name in ORDER_DATES}
        )
        serving_table.merge(get_latest_versions(typed_df), batch_tag)

    job = StreamingJob(spark, "live_orders", data_dir, options)
    serving_table = job.lake.folded_table(job.name, fold=get_latest_versions)
    stage_incoming_files(job, "order_versions", to_staged_rows, upsert_orders)
    return serving_table.read().drop(*RECENCY_COLUMNS, STAGED_AT)


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, *, options: StreamOptions | None = None
) -> DataFrame:
    """Append each distinct order record to the output table once and return the table.

    Duplicates are dropped no matter how late they arrive. Records are compared on their raw values, excluding the
    landing time, so an amended order counts as a new record.
    """
    job = StreamingJob(spark, "distinct_orders", data_dir, options)
    records_df = flatten_orders(job.follow("raw_orders")).select(*FLAT_ORDER_COLUMNS)
    return job.keep_current(
        job.lake.folded_table(job.name), deduplicate_stream(records_df)
    )
