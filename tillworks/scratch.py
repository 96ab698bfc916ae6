"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike cached blocks, they survive
executor loss and give the optimizer accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillworks.session import session_settings
from tillworks.sources.files import resolve_hadoop_path

# Shuffle files are not needed once the result is written. Spark would otherwise keep them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_intermediates: ContextVar[list["Intermediate"] | None] = ContextVar(
    "written_in_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/tillworks/{label}-{uuid.uuid4().hex}"


class Intermediate:
    """A DataFrame materialized to a unique scratch path. The `rows` attribute reads it back from that path."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, "intermediate")
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(self._folder, mode="errorifexists")
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        if (intermediates := _scoped_intermediates.get()) is not None:
            intermediates.append(self)

    def remove(self) -> None:
        file_system, path = resolve_hadoop_path(self.rows.sparkSession, self._folder)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, truncating their lineage."""
    return Intermediate(rows).rows


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """Delete the intermediates materialized in this context when it exits successfully.

    On failure, they are kept for debugging and recovery.
    """
    intermediates: list[Intermediate] = []
    token = _scoped_intermediates.set(intermediates)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
    for intermediate in intermediates:
        intermediate.remove()


def materialize_with_cleanup(compute: Callable[..., DataFrame], *args) -> Intermediate:
    """Materialize the result of `compute`, then delete the intermediates created while computing it."""
    parent_scope = _scoped_intermediates.get()
    with temporary_intermediates():
        result = Intermediate(compute(*args))
        _scoped_intermediates.get().remove(result)
    if parent_scope is not None:
        parent_scope.append(result)
    return result


def compute_in_passes(
    compute: Callable[[Column], DataFrame], key: str, num_passes: int
) -> DataFrame:
    """Call `compute` with a filter predicate for each hash bucket of `key` and union the results.

    Useful when shuffle and intermediate data are larger than the result, as they stay on disk for only one pass.
    """
    bucket = pmod(xxhash64(key), lit(num_passes))
    return reduce(
        DataFrame.union,
        [
            materialize_with_cleanup(compute, bucket == i).rows
            for i in range(num_passes)
        ],
    )
