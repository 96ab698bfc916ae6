"""Level-wise (Apriori-style) frequent itemset mining.

Each level is a regular aggregation that can spill to disk. FP-growth would instead build a tree of all baskets
containing a popular item in a single task's memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    posexplode,
    size,
    sort_array,
)

from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions


def find_frequent_itemsets(
    basket_items: DataFrame, basket_keys: Sequence[str], min_support: int
) -> DataFrame:
    """Return itemsets found in at least `min_support` baskets, as sorted `items` with a `baskets` count.

    `basket_items` must have distinct rows of `basket_keys` and `item`. Infrequent items are dropped first to
    bound basket size, and identical baskets are collapsed into one weighted row. Only frequent itemsets are
    extended, and only with items that sort after them in a basket.
    """
    is_frequent = col("baskets") >= min_support
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    baskets = (
        lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
    )
    weighted_baskets = materialize(
        baskets.groupBy("rest").agg(count("*").alias("baskets"))
    )
    repartitioned = weighted_baskets.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "rest"
    )

    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    candidates = _extend_itemsets(
        repartitioned.withColumn("items", F.slice("rest", 1, 0))
    )
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(
            candidates.join(levels[-1].select("items"), "items", "left_semi")
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(is_frequent)))
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one row per item in `rest`, appending it to `items` and keeping only the later items in `rest`."""
    return candidates.select("*", posexplode("rest").alias("place", "next")).select(
        array_append("items", col("next")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "baskets",
    )
