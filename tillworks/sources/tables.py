"""Serving tables stored in the data lake.

A table is a folder of numbered Parquet writes. Each write commits by adding a small state file listing the table's
active writes, and readers use the latest state file. As a result, a failed write leaves the table unchanged, writes
never affect running readers, and past writes never need to be listed. Each table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, raise_error, struct, when
from pyspark.sql.types import StructType

from tillworks.sources import files
from tillworks.sources.parquet import rebalance_by_partition, create_parquet_writer

# Tombstone flag: marks a change as a delete rather than an upsert.
DELETED_COLUMN = "_deleted"
_WRITE_NUMBER_COLUMN = "_write_number"
_STATE_FILE = "_table.json"


class Table(Protocol):
    """The interface that the load step requires of a serving table, regardless of storage backend."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with `rows`."""

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name, creating the table if it does not exist."""


def align_columns(rows: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reorder and cast `rows` to match the target schema, e.g. yyyy-MM-dd strings to DATE.

    Raises an error if the column names differ or a value cannot be cast to its target type.
    """
    if sorted(rows.columns) != sorted(target_df.columns):
        raise ValueError(
            f"The table has the columns {target_df.columns}, but the rows have {rows.columns}."
        )

    def cast_column(name: str, sql_type: str) -> Column:
        value = rows[f"`{name}`"]
        if (name, sql_type) in rows.dtypes:
            return value
        cast_error = when(
            value.isNotNull(),
            raise_error(lit(f"A value of {name} is not a valid {sql_type}")),
        )
        return coalesce(value.try_cast(sql_type), cast_error).alias(name)

    return rows.select(
        *(cast_column(name, sql_type) for name, sql_type in target_df.dtypes)
    )


class _TableState(NamedTuple):
    """A table's active writes (oldest first), their sizes in bytes, the schema, and the last merge's tag."""

    writes: list[int]
    sizes: list[int]
    schema: dict
    tag: str


class _BaseLakeTable:
    """State tracking and commit logic shared by all lake tables."""

    def __init__(
        self, spark: SparkSession, folder: str, partition: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partition = partition

    def exists(self) -> bool:
        return self._find_state() is not None

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with `rows`, which may be derived from the table itself."""
        self._write(rows)

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not already exist."""
        if not self.exists():
            self.replace(rows)

    def superseded_folders(self) -> list[str]:
        """List write folders no longer visible to new readers. Retention may expire only their Parquet files."""
        active_writes = self._state().writes
        return [
            self._folder_of(number)
            for number in range(1, active_writes[-1])
            if number not in active_writes
        ]

    def _folder_of(self, write_number: int) -> str:
        return f"{self.folder}/{write_number:06d}"

    def _last_begun(self) -> int:
        """Find the number of the last started write by exponential search. Write numbers have no gaps."""

        def is_unused(write_number: int) -> bool:
            return not files.exists(self.spark, self._folder_of(write_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _find_state(self) -> _TableState | None:
        for write_number in range(self._last_begun(), 0, -1):
            if files.exists(
                self.spark, path := f"{self._folder_of(write_number)}/{_STATE_FILE}"
            ):
                return _TableState(**json.loads(files.read_text(self.spark, path)))
        return None

    def _state(self) -> _TableState:
        if state := self._find_state():
            return state
        raise FileNotFoundError(f"There is no table in {self.folder}.")

    def _read(self, state: _TableState, *write_numbers: int) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        rows = self.spark.read.schema(schema).parquet(
            *map(self._folder_of, write_numbers)
        )
        return rows.select(schema.names) if self.partition else rows

    def _write(
        self, rows: DataFrame, base_state: _TableState | None = None, tag: str = ""
    ) -> _TableState:
        """Write `rows` and commit a state listing the writes in `base_state`, if any, followed by the new one."""
        write_number = self._last_begun() + 1
        folder = self._folder_of(write_number)
        if self.partition:
            create_parquet_writer(
                rebalance_by_partition(rows, self.partition), [self.partition]
            ).save(folder)
        else:
            create_parquet_writer(rows).save(folder)
        base_state = base_state or _TableState([], [], rows.schema.jsonValue(), "")
        state = _TableState(
            [*base_state.writes, write_number],
            [*base_state.sizes, files.size(self.spark, folder)],
            base_state.schema,
            tag,
        )
        files.write_text(
            self.spark, f"{folder}/{_STATE_FILE}", json.dumps(state._asdict())
        )
        return state


class LakeTable(_BaseLakeTable):
    """A table without a key that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        state = self._state()
        return self._read(state, *state.writes)

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name, creating the table if it does not exist."""
        if self.exists():
            self._write(align_columns(rows, self.read()), self._state())
        else:
            self.replace(rows)


class AggregateTable(_BaseLakeTable):
    """A merge-on-read table that aggregates all merged rows with `fold`, e.g. a sum by key.

    `fold` must be safe to reapply to its own output. A merge writes only the new rows and reads no existing data.
    Once there are more than `compact_every` writes, compaction finds the oldest write no larger than all later writes
    combined and compacts it together with them. A row is therefore rewritten only when its write doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        partition: str | None = None,
        compact_every: int = 20,
    ) -> None:
        super().__init__(spark, folder, partition)
        self.fold = fold
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        state = self._state()
        return self._folded(state, state.writes)

    def merge(self, rows: DataFrame, tag: str = "") -> None:
        """Merge `rows` into the table. A merge that repeats the previous merge's tag is a replay and is skipped."""
        if tag and tag == self.last_tag():
            return
        state = self._write(rows, self._find_state(), tag)
        is_compactable = [
            size <= sum(state.sizes[next_index:])
            for next_index, size in enumerate(state.sizes[:-1], 1)
        ]
        if len(state.writes) > self.compact_every and any(is_compactable):
            compact_from = is_compactable.index(True)
            base_state = state._replace(
                writes=state.writes[:compact_from], sizes=state.sizes[:compact_from]
            )
            self._write(
                self._folded(state, state.writes[compact_from:]).hint("rebalance"),
                base_state,
                tag,
            )

    def last_tag(self) -> str:
        state = self._find_state()
        return state.tag if state else ""

    def _folded(self, state: _TableState, write_numbers: list[int]) -> DataFrame:
        return self.fold(
            reduce(
                DataFrame.union, (self._read(state, number) for number in write_numbers)
            )
        )


class KeyedTable(AggregateTable):
    """An upsert table that keeps the last merged row per key. A row with `_deleted` set to true deletes its key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        super().__init__(spark, folder, compact_every=compact_every)
        self.key = list(key)

    def read(self) -> DataFrame:
        return super().read().filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def _write(
        self, rows: DataFrame, base_state: _TableState | None = None, tag: str = ""
    ) -> _TableState:
        return super()._write(
            (
                rows
                if DELETED_COLUMN in rows.columns
                else rows.withColumn(DELETED_COLUMN, lit(False))
            ),
            base_state,
            tag,
        )

    def _folded(self, state: _TableState, write_numbers: list[int]) -> DataFrame:
        """Return the latest row per key across the given writes.

        The oldest write is the largest and its rows can only be superseded, so it is anti-joined, not aggregated.
        """
        base_df = self._read(state, write_numbers[0])
        if len(write_numbers) == 1:
            return base_df
        later_dfs = (
            self._read(state, number).withColumn(_WRITE_NUMBER_COLUMN, lit(number))
            for number in write_numbers[1:]
        )
        changes_df = reduce(DataFrame.union, later_dfs)
        unchanged_df = base_df.join(
            changes_df,
            [base_df[name].eqNullSafe(changes_df[name]) for name in self.key],
            "left_anti",
        )
        if len(write_numbers) > 2:
            latest_change = max_by(
                struct(*changes_df.drop(*self.key).columns), _WRITE_NUMBER_COLUMN
            )
            changes_df = (
                changes_df.groupBy(*self.key)
                .agg(latest_change.alias("newest"))
                .select(*self.key, "newest.*")
            )
        return unchanged_df.unionByName(changes_df.drop(_WRITE_NUMBER_COLUMN))
