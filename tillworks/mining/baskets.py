"""Market basket analysis. A basket is the set of items one customer orders on one day."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.lookup import lookup_join
from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_orders

BASKET_KEYS = ("customer_id", "order_date")


def _build_baskets(orders: DataFrame, item_col: str) -> tuple[DataFrame, int]:
    """Return the distinct items of each basket and the number of baskets."""
    basket_items = materialize(
        filter_dated_orders(orders)
        .select(*BASKET_KEYS, col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    return basket_items, basket_items.select(*BASKET_KEYS).distinct().count()


def _min_support_count(num_baskets: int, min_baskets: int, min_support: float) -> int:
    # Parse the support as an exact decimal to avoid floating-point error: 0.0001 of 30,000 must be exactly 3.
    return max(min_baskets, ceil(num_baskets * Fraction(str(min_support))))


def find_frequent_product_pairs(
    orders: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets and a fraction `min_support` of all baskets.

    `lift` is the ratio of observed co-occurrence to that expected by chance.
    """
    basket_items, num_baskets = _build_baskets(orders, "product_id")
    min_count = _min_support_count(num_baskets, min_baskets, min_support)
    pairs = find_overlapping_pairs(
        basket_items, BASKET_KEYS, min_count, lambda shared, *_: shared >= min_count
    )
    return pairs.select(
        pairs.item_a.alias("product_a"),
        pairs.item_b.alias("product_b"),
        pairs.shared.alias("baskets"),
        pairs.size_a.alias("baskets_a"),
        pairs.size_b.alias("baskets_b"),
        (
            pairs.shared
            * float(num_baskets)
            / (pairs.size_a.cast("double") * pairs.size_b)
        ).alias("lift"),
    )


def find_sub_category_itemsets(
    orders: DataFrame, catalogue: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Return sub-category itemsets of any size that meet both the `min_baskets` and `min_support` thresholds."""
    categorized_orders = lookup_join(
        orders, catalogue.select("product_id", "sub_category"), "product_id", "inner"
    )
    basket_items, num_baskets = _build_baskets(categorized_orders, "sub_category")
    return find_frequent_itemsets(
        basket_items,
        BASKET_KEYS,
        _min_support_count(num_baskets, min_baskets, min_support),
    ).select(
        array_join("items", " | ").alias("itemset"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / num_baskets).alias("support"),
    )


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 3,
    min_support: float = 0.0001
) -> DataFrame:
    """Find product pairs that are frequently bought together."""
    return find_frequent_product_pairs(
        read_orders(spark, data_dir), min_baskets, min_support
    )


def frequent_basket_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_support: float = 0.002
) -> DataFrame:
    """Find combinations of sub-categories that are frequently bought together."""
    return find_sub_category_itemsets(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        min_baskets,
        min_support,
    )
