"""Generate pairs within groups, for operators that have already pruned as many candidates as they can."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions

LARGE_GROUP_SIZE = "crowd"


def with_large_group_size(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Add a `crowd` column with the size of the row's group if it exceeds `threshold`, and null otherwise.

    Groups are identified by a hash. A collision overstates the size, but equally for all rows of a group.
    """
    hashed = df.withColumn("_group", xxhash64(*keys))
    large_groups = (
        hashed.groupBy("_group")
        .agg(count("*").alias(LARGE_GROUP_SIZE))
        .filter(col(LARGE_GROUP_SIZE) > threshold)
    )
    return lookup_join(hashed, materialize(large_groups), "_group").drop("_group")


def generate_pairs_within_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, tile: int = 500
) -> DataFrame:
    """Return `keys` and structs `a` and `b` for each pair of rows in a group, with the smaller `id_col` in `a`.

    A group of more than `tile` rows is hashed into buckets of about that size, and each pair of buckets gets its
    own join key, so no single task has to hold a large group or produce all of its pairs.
    """
    num_buckets = coalesce(ceil(col(LARGE_GROUP_SIZE) / tile), lit(1)).cast("int")
    row_bucket = pmod(xxhash64(id_col), num_buckets).cast("int")
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    payload = struct(*df.drop(*keys).columns)
    sized = with_large_group_size(df, keys, tile)
    join_keys = [*keys, "_part_a", "_part_b"]
    left = sized.select(
        *keys,
        row_bucket.alias("_part_a"),
        all_buckets.alias("_part_b"),
        payload.alias("a")
    )
    right = sized.select(
        *keys,
        all_buckets.alias("_part_a"),
        row_bucket.alias("_part_b"),
        payload.alias("b")
    )
    # The self-join multiplies rows, so repartition even when the input would fit in one task.
    partitioned = left.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
    return (
        partitioned.join(right, join_keys)
        .filter(col("a")[id_col] < col("b")[id_col])
        .select(*keys, "a", "b")
    )
