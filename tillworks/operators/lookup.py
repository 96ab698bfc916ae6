"""Skew-aware fact-to-dimension joins. One key, such as the walk-in account, may cover a third of the fact rows."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillworks.session import get_shuffle_partitions

# A key is hot if it covers at least this fraction of the rows. Adaptive query execution handles milder skew.
HOT_KEY_THRESHOLD = 0.01
SALT = "_salt"


class KeyProfile:
    """Hot values for one or more join keys of a DataFrame, computed lazily in a single pass."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]) -> None:
        self.rows = rows
        self.keys = [_as_column_names(key) for key in keys]

    def hot(self, key: str | Sequence[str]) -> list[int]:
        """Return up to 1 / HOT_KEY_THRESHOLD hashes covering every hot value of `key`. May include false positives."""
        return [
            value
            for value in self._frequent[self.keys.index(_as_column_names(key))]
            if value is not None
        ]

    @cached_property
    def _frequent(self) -> Sequence[list[int | None]]:
        def hash_key(columns: list[str]) -> Column:
            return when(~reduce(or_, map(isnull, columns)), xxhash64(*columns))

        hashes = self.rows.select(
            *(
                hash_key(columns).alias(f"key_{i}")
                for i, columns in enumerate(self.keys)
            )
        )
        return hashes.freqItems(hashes.columns, HOT_KEY_THRESHOLD).first()


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Run a skew-aware `facts.join(dimension, on, how)` for a left, inner or left semi join.

    A dimension within the session's broadcast threshold is broadcast to avoid shuffling the facts. A larger one
    uses a shuffle join, with hot keys salted across all tasks. Hot keys are detected in one pass over `profile`,
    which defaults to `facts`. Pass the source table if the facts are expensive to compute, or reuse one
    `KeyProfile` across all joins on the same facts.
    """
    keys = _as_column_names(on)
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    if not isinstance(profile, KeyProfile):
        profile = KeyProfile(facts if profile is None else profile, keys)
    return salted_join(facts, dimension, keys, profile.hot(keys), how)


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for the rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int],
    how: str,
) -> DataFrame:
    """Join on `keys`, salting facts with hot or null keys and replicating hot dimension rows for each salt.

    The salt is derived from the fact's source partition ID. This distributes even identical rows, and a
    retried task assigns each row the same salt as the first attempt.
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, or their hashes would differ."
        )
    if how != "left":
        facts = facts.dropna(subset=list(keys))
    num_salts = get_shuffle_partitions(facts.sparkSession)
    replicated = replicate_dimension(dimension, keys, hot_hashes, num_salts)
    return (
        salt_facts(facts, keys, hot_hashes, num_salts)
        .join(replicated, [*keys, SALT], how)
        .drop(SALT)
    )


def salt_facts(
    facts: DataFrame, keys: Sequence[str], hot_hashes: list[int], num_salts: int
) -> DataFrame:
    """Add a salt column derived from the partition ID for hot or null keys. All other rows get salt 0."""
    needs_salt = reduce(or_, map(isnull, keys), xxhash64(*keys).isin(hot_hashes))
    return facts.withColumn(
        SALT, when(needs_salt, pmod(spark_partition_id(), lit(num_salts))).otherwise(0)
    )


def replicate_dimension(
    dimension: DataFrame, keys: Sequence[str], hot_hashes: list[int], num_salts: int
) -> DataFrame:
    """Drop null keys and replicate hot dimension rows once per salt. All other rows get salt 0."""
    salt_values = sequence(
        lit(0), when(xxhash64(*keys).isin(hot_hashes), num_salts - 1).otherwise(0)
    )
    return dimension.dropna(subset=list(keys)).withColumn(SALT, explode(salt_values))


def _as_column_names(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
