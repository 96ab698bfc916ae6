"""Shared runtime for streaming jobs: sources, query execution and checkpoint recovery.

No job uses a watermark. Orders can arrive weeks late and must still be processed, so state is kept on disk indefinitely.
A job's checkpoint and tables are stored in the same lake and must be retained or deleted together.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tillworks.schemas import FEED_SCHEMAS
from tillworks.scratch import temporary_intermediates
from tillworks.session import session_settings
from tillworks.sources.lake import Lake
from tillworks.sources.tables import AggregateTable

# Applied unless already set on the session. Spark's default state store keeps all state on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark lists a micro-batch's files again before reading them, by default with one task per file, up to 10,000 tasks.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    lake_root: root directory for the checkpoint and tables. Restarting a job on the same lake resumes it.
    landing_dir: directory of the streaming source tables, if different from that of the static tables.
    interval: trigger interval, e.g. "1 minute". If set, the job runs until stopped; otherwise it exits once caught up.
    max_batch_bytes: approximate input size limit per micro-batch. Remaining input is deferred to the next batch.
    """

    lake_root: str | None = None
    landing_dir: str | None = None
    interval: str | None = None
    max_batch_bytes: int = 256 * 2**30


class StreamingJob:
    """A named streaming query with its sources, lake and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        options: StreamOptions | None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = options or StreamOptions()
        self.landing_dir = self.options.landing_dir or data_dir
        self.lake = Lake.open(spark, self.options.lake_root)

    def reader(self) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
        return self.spark.readStream.options(
            maxBytesPerTrigger=self.options.max_batch_bytes, maxFileAge="36500d"
        )

    def follow(self, table_name: str) -> DataFrame:
        """Read a source table's Parquet files as a stream."""
        # A streaming file source requires a directory or a glob. This glob also matches single-file tables.
        return (
            self.reader()
            .schema(FEED_SCHEMAS[table_name])
            .parquet(f"{self.landing_dir}/{{{table_name}.parquet}}")
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query, resuming from its checkpoint, and block until it terminates."""
        interval = self.options.interval
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        state_store_defaults = {
            key: value
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
            if not self.spark.conf.get(key, None)
        }
        listing_parallelism = self.spark.conf.get(LISTING_PARALLELISM_KEY, None) or str(
            2 * self.spark.sparkContext.defaultParallelism
        )
        # A file source reads this setting from the caller's session on every batch, not from the query's cloned session.
        with session_settings(
            self.spark, {LISTING_PARALLELISM_KEY: listing_parallelism}
        ):
            with session_settings(self.spark, state_store_defaults):
                query = writer.option(
                    "checkpointLocation", self.lake.folder("checkpoints", self.name)
                ).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def run_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and a tag that is stable across replays."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_intermediates():
                process_batch(batch_df, str(batch_id))

        self.run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                process_batch_with_cleanup
            )
        )

    def keep_current(
        self,
        table: AggregateTable,
        stream_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Apply `summarize` to each micro-batch, merge the result into `table` exactly once, and return the table."""

        def merge_batch(batch_df: DataFrame, batch_tag: str) -> None:
            if table.last_tag() == batch_tag:
                # This batch is already merged, but it must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.merge(summarize(batch_df), batch_tag)

        self.run_batches(stream_df, merge_batch)
        if not table.exists():
            table.replace(
                summarize(create_empty_dataframe(self.spark, stream_df.schema))
            )
        return table.read()


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
