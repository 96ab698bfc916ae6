"""The layout of the data lake."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import TableSpec
from tillworks.scratch import new_scratch_path
from tillworks.sources import files
from tillworks.sources.catalog import CatalogTable
from tillworks.sources.parquet import read_staged, overwrite_folder
from tillworks.sources.raw import read_csv, read_json_arrays
from tillworks.sources.tables import AggregateTable, KeyedTable, LakeTable

# Directory names of the landing zone and the staging zone.
RAW_ZONE = "raw_data"
STAGED_ZONE = "transformed_data"


def run_id(run_time: datetime) -> str:
    """Return the run ID used in paths. Attempts with the same run time share the same ID."""
    return run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%S%fZ")


@dataclass(frozen=True)
class Lake:
    """A data lake organized into zones under one root directory, on any file system that Spark supports.

    Set `multi_line_csv` if the source CSV files contain line breaks inside quoted fields.
    """

    spark: SparkSession
    root: str
    multi_line_csv: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str | None = None,
        *,
        multi_line_csv: bool = False,
    ) -> "Lake":
        """Open the lake at `root`, or a new empty lake in shared scratch space if no root is given."""
        return cls(
            spark,
            root.rstrip("/") if root else new_scratch_path(spark, "lake"),
            multi_line_csv,
        )

    def folder(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def raw(self, entity: str) -> str:
        return self.folder(RAW_ZONE, entity)

    def staged(self, entity: str) -> str:
        return self.folder(STAGED_ZONE, entity)

    def read(self, zone: str, name: str, file_format: str = "parquet") -> DataFrame:
        """Read a directory of raw 'csv' files, 'json' order files or staged 'parquet' with its strict reader."""
        csv_reader = partial(read_csv, multi_line=self.multi_line_csv)
        readers = {"csv": csv_reader, "json": read_json_arrays, "parquet": read_staged}
        return readers[file_format](self.spark, self.folder(zone, name))

    def table(self, name: str) -> LakeTable:
        return LakeTable(self.spark, self.folder("serving", name))

    def keyed_table(self, name: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.spark, self.folder("merged", name), key_cols)

    def folded_table(self, name: str, **table_options) -> AggregateTable:
        return AggregateTable(self.spark, self.folder("merged", name), **table_options)

    def catalog_table(self, name: str) -> CatalogTable:
        """Return a table in this lake's session catalog database, creating the database if needed."""
        database = "tillworks_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        location = f"{self.root}/catalog"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :location",
            {"location": location},
        )
        return CatalogTable(self.spark, f"{database}.{name}")

    def declared_table(self, spec: TableSpec) -> CatalogTable:
        """Return the catalog table defined by `spec`, creating it if it does not exist."""
        table = self.catalog_table(spec.name)
        location = self.folder("declared", spec.name)
        files.make_folder(self.spark, location)
        table.declare(spec, location)
        return table

    def quarantine(
        self, name: str, rejected_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Quarantine a run's rejected records and return them as stored. Retrying a run overwrites its partition."""
        return overwrite_folder(
            rejected_df, f"{self.folder('quarantine', name)}/run={run_id(run_time)}"
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the quarantined records from all runs, with the run ID in the `run` partition column."""
        return self.spark.read.parquet(self.folder("quarantine", name))
