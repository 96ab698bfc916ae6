"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to use the available cores with at most `ROWS_PER_TASK` rows each."""
    return max(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        -(-rows // ROWS_PER_TASK),
    )


def scoped_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count to `estimate_task_count(spark, rows)` and disable coalescing.

    Adaptive execution sizes partitions by compressed input bytes rather than by the rows a task produces, and it
    never splits aggregation or window partitions.
    """
    num_partitions = str(estimate_task_count(spark, rows))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)
