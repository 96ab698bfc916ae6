"""Product similarity and ranking based on customer purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.operators.pagerank import pagerank
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_orders


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return distinct (`customer_id`, `product_id`) pairs, materialized for reuse."""
    return materialize(orders.select("customer_id", "product_id").dropna().distinct())


def _jaccard(shared: Column, size_a: Column, size_b: Column) -> Column:
    return shared / greatest(size_a + size_b - shared, lit(1))


def find_similar_products(
    purchases: DataFrame, min_buyers: int, min_similarity: float, min_shared: int = 1
) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least `min_similarity`.

    Each product needs at least `min_buyers` buyers, and each pair at least `min_shared` in common. `purchases` must
    have distinct (`customer_id`, `product_id`) rows. The search is exact, so no qualifying pair is missed.
    """

    def meets_thresholds(shared: Column, size_a: Column, size_b: Column) -> Column:
        return (shared >= min_shared) & (
            _jaccard(shared, size_a, size_b) >= min_similarity
        )

    pairs = find_overlapping_pairs(
        purchases.withColumnRenamed("product_id", "item"),
        ["customer_id"],
        min_buyers,
        meets_thresholds,
    )
    return pairs.select(
        pairs.item_a.alias("product_a"),
        pairs.item_b.alias("product_b"),
        pairs.size_a.alias("buyers_a"),
        pairs.size_b.alias("buyers_b"),
        pairs.shared.alias("shared_buyers"),
        _jaccard(pairs.shared, pairs.size_a, pairs.size_b).alias("similarity"),
    )


def compute_product_pagerank(orders: DataFrame, damping: float) -> DataFrame:
    """Compute each product's PageRank in the purchase transition graph.

    Each customer's orders are sorted by date, id and product. Each transition from one product to another adds
    1 to the weight of that edge.
    """
    journey = OrderedGroups(["customer_id"], ["order_date", "id", "product_id"])
    purchases = journey.slice(
        filter_dated_orders(orders)
        .select(*journey.keys, *journey.order)
        .dropna()
        .distinct()
    )
    edges = (
        journey.last_before(purchases, source=col("product_id"))
        .filter(col("source") != col("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    products = purchases.select(col("product_id").alias("node")).distinct()
    return pagerank(products, materialize(edges), damping).withColumnRenamed(
        "node", "product_id"
    )


def similar_products_by_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buyers: int = 10,
    min_similarity: float = 0.2
) -> DataFrame:
    """Find product pairs with similar sets of buyers."""
    purchases = get_distinct_purchases(read_orders(spark, data_dir))
    return find_similar_products(purchases, min_buyers, min_similarity).drop(
        "buyers_a", "buyers_b"
    )


def product_journey_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank over customers' purchase sequences."""
    return compute_product_pagerank(read_orders(spark, data_dir), damping)
