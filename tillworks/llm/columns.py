"""Column expressions that the corpus operators share."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    lit,
    log2,
    nullif,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworks.functions.binding import let

ROW_COLUMN = "row"
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """The column `text`, with null read as empty."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Identifies a document even if its id is null or reused. Keys sort by id, nulls last; repeated rows share one."""
    place = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    # With the very type that a key has when read back from Parquet, joins need no cast and reuse a partitioning.
    return struct(place, xxhash64(text_or_empty())).cast(
        "struct<place: long, digest: long>"
    )


def doc_id_from_key(key: Column) -> Column:
    return nullif(key["place"], lit(_NULL_ID_SENTINEL))


def wrap_rows(rows: DataFrame, **working: Column) -> DataFrame:
    """Working columns beside one struct, `row`, that keeps the caller's columns out of their way."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(value.alias(name) for name, value in working.items()),
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """The columns that `wrapped` put away, and the results, which replace columns of the same name."""
    unused = {name: f"{name}_{uuid.uuid4().hex}" for name in results}
    both = rows.select(
        f"{ROW_COLUMN}.*",
        *(value.alias(unused[name]) for name, value in results.items()),
    )
    return both.withColumns({name: col(unused[name]) for name in results}).drop(
        *unused.values()
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or other associative fold of an array, in log n passes of doubling stride."""

    def one_pass(partial: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            partial,
            lambda own, place: when(place < stride, own).otherwise(
                combine(partial[place - stride], own)
            ),
        )

    def all_passes(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, one_pass
        )

    return let(values, all_passes)


def row_wise_arrow_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """A function of one row's values as a UDF that exchanges Arrow batches and unpacks one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def over_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                function(*(cell.as_py() for cell in row))
                for row in zip(*columns, strict=True)
            ],
            arrow_type,
        )

    over_batch.__name__ = function.__name__
    # The flag keeps Spark from calling the function once more for every field that is read from its result.
    return arrow_udf(over_batch, result_type).asNondeterministic()
