"""An exact set-similarity join of items that share enough groups, such as products that share baskets or buyers.

A large group, like everything the walk-in account bought, has quadratically many pairs. They are avoided by
prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Groups are bucketed into tiers by size. An item's
prefix excludes the top tiers in which it has too few groups to qualify with any other item, because every
qualifying pair must then share a group in a lower tier. The excluded groups (the suffix) are looked up only for
candidate pairs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from tillworks.operators.lookup import lookup_join
from tillworks.operators.pairs import (
    LARGE_GROUP_SIZE,
    generate_pairs_within_groups,
    with_large_group_size,
)
from tillworks.scratch import materialize
from tillworks.session import scoped_shuffle_partitions

PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")

# Takes `shared`, `size_a` and `size_b`. It must be symmetric in the sizes and monotonic: it must stay true when
# `shared` increases or a size decreases.
PairPredicate = Callable[[Column, Column, Column], Column]


def find_overlapping_pairs(
    memberships: DataFrame,
    keys: Sequence[str],
    min_size: int,
    predicate: PairPredicate,
    tier_threshold: int = 128,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that satisfy `predicate`, with group counts (`size_*`) and overlap (`shared`).

    `memberships` has distinct rows of the group `keys` and `item`, and is read several times. Items in fewer
    than `min_size` groups are excluded. Groups of up to `tier_threshold` items form the lowest tier, and
    each doubling in size beyond that forms another.
    """
    tier = coalesce(ceil(log2(LARGE_GROUP_SIZE)), lit(0))
    tiered = with_large_group_size(memberships, keys, tier_threshold).select(
        *keys, "item", tier.alias("tier")
    )
    items = materialize(_build_prefixes(tiered, min_size, predicate))
    members = materialize(
        lookup_join(tiered, items, "item", "inner", profile=memberships)
    )
    in_prefix = col("tier") <= col("reach")
    with scoped_shuffle_partitions(
        members.sparkSession, _count_rows_and_pairs(members.filter(in_prefix), keys)
    ):
        candidates = materialize(
            _generate_candidate_pairs(members.filter(in_prefix), keys, predicate)
        )

    suffixes = members.filter(~in_prefix).select(*keys, col("item").alias("absent"))
    large_group_members = members.filter(col("tier") > 0).select(
        *keys, col("item").alias("partner")
    )
    suffix_matches = candidates.join(suffixes, "absent").join(
        large_group_members, [*keys, "partner"], "left_semi"
    )
    return (
        candidates.select(*PAIR_COLUMNS, "shared")
        .union(suffix_matches.select(*PAIR_COLUMNS, lit(1)))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(predicate(col("shared"), col("size_a"), col("size_b")))
    )


def _build_prefixes(
    tiered: DataFrame, min_size: int, predicate: PairPredicate
) -> DataFrame:
    """Return each item's `size`, the highest tier in its prefix (`reach`), and its group count `above` that tier."""
    group_count = count("*")
    item_window = Window.partitionBy("item")
    tier_counts = tiered.groupBy("item", "tier").agg(
        group_count.alias("groups"),
        F.sum(group_count).over(item_window).alias("size"),
        F.sum(group_count)
        .over(item_window.orderBy(desc("tier")))
        .alias("from_here_up"),
    )
    size = col("size")
    groups_at_or_above = col("from_here_up")
    can_qualify = predicate(
        groups_at_or_above, size, greatest(groups_at_or_above, lit(min_size))
    )
    return (
        tier_counts.filter((size >= min_size) & can_qualify)
        .groupBy("item", "size")
        .agg(
            F.max("tier").alias("reach"),
            F.min(groups_at_or_above - col("groups")).alias("above"),
        )
    )


def _count_rows_and_pairs(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count plus the number of within-group pairs."""
    size = col("count")
    return (
        df.groupBy(*keys).count().agg(F.sum(size * (size + 1))).first()[0] or 0
    ) // 2


def _generate_candidate_pairs(
    prefixes: DataFrame, keys: Sequence[str], predicate: PairPredicate
) -> DataFrame:
    """Return the pairs that can still qualify, with the number of groups `shared` by their prefixes.

    Any other shared groups are in the suffix of the item with the lower `reach`, which is returned as `absent`.
    """
    a, b = col("a"), col("b")
    prefix_bounds = [
        struct(side["reach"], side["above"], side["item"]) for side in (a, b)
    ]
    return (
        generate_pairs_within_groups(prefixes.drop("tier"), keys, "item")
        .filter(predicate(least(a["size"], b["size"]), a["size"], b["size"]))
        .groupBy(
            a["item"].alias("item_a"),
            b["item"].alias("item_b"),
            a["size"].alias("size_a"),
            b["size"].alias("size_b"),
            least(*prefix_bounds)["item"].alias("absent"),
            least(*prefix_bounds)["above"].alias("uncounted"),
        )
        .agg(count("*").alias("shared"))
        .filter(
            predicate(col("shared") + col("uncounted"), col("size_a"), col("size_b"))
        )
        .withColumn(
            "partner",
            when(col("absent") == col("item_a"), col("item_b")).otherwise(
                col("item_a")
            ),
        )
    )
