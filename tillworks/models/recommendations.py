"""Product recommendations based on association rules.

Rules link products that have buyers in common. A product's score for a customer is the total confidence of the
rules from their purchases to that product, plus a popularity prior. The score is defined for every product, and
each customer's exact top k is computed without scoring every customer-product pair.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tillworks.mining.products import get_distinct_purchases, find_similar_products
from tillworks.operators.lookup import lookup_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions, scoped_shuffle_partitions
from tillworks.sources.extracts import read_orders

# Two products are related if at least this many customers, and this fraction of their combined buyers, bought both.
MIN_SHARED_BUYERS = 4
MIN_SIMILARITY = 0.03
# Smoothing term added to a product's buyer count to reduce rule confidence for rarely purchased products.
PRIOR_BUYERS = 20
# Weight of a product's share of all purchases, relative to rule confidence.
POPULARITY_WEIGHT = 20
RANKS_PER_TASK = 10_000


def mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Return association rules from `product_id` to `suggestion`.

    `confidence` is the smoothed fraction of the first product's buyers who bought both.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            col(f"product_{antecedent}").alias("product_id"),
            col(f"product_{consequent}").alias("suggestion"),
            (col("shared_buyers") / (col(f"buyers_{antecedent}") + PRIOR_BUYERS)).alias(
                "confidence"
            ),
        )

    similar_pairs = find_similar_products(
        purchases, MIN_SHARED_BUYERS, MIN_SIMILARITY, min_shared=MIN_SHARED_BUYERS
    )
    return similar_pairs.select(
        inline(array(build_rule("a", "b"), build_rule("b", "a")))
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `share` of all purchases and its zero-based popularity `rank`."""
    ranking = OrderedGroups([], ["lead", "product_id"])
    sliced = ranking.slice(
        purchases.groupBy("product_id").agg((-count("*")).alias("lead"))
    )
    share = col("lead") / sliced.agg(F.sum("lead")).scalar()
    return ranking.total_before(sliced, rank=lit(1)).select(
        "product_id", "rank", share.alias("share")
    )


def _generate_candidate_ranks(purchase_counts: DataFrame, top_k: int) -> DataFrame:
    """Generate the first n + `top_k` ranks for a customer who bought n products, leaving at least `top_k` new ones."""
    last_rank = col("products") + top_k - 1
    chunks = purchase_counts.withColumn(
        "first", explode(sequence(lit(0), last_rank, lit(RANKS_PER_TASK)))
    )
    ranks = sequence("first", least(col("first") + RANKS_PER_TASK - 1, last_rank))
    return chunks.repartition("customer_id", "first").select(
        "customer_id", explode(ranks).alias("rank")
    )


def generate_recommendations(orders: DataFrame, cutoff: date, top_k: int) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased products for each customer who ordered before `cutoff`."""
    purchases = get_distinct_purchases(orders.filter(col("order_date") < cutoff))
    popularity = materialize(_rank_by_popularity(purchases))
    rules = materialize(mine_association_rules(purchases))
    with scoped_shuffle_partitions(
        orders.sparkSession, _estimate_candidate_count(purchases, rules, top_k)
    ):
        return materialize(
            _select_top_recommendations(purchases, rules, popularity, top_k)
        )


def _estimate_candidate_count(
    purchases: DataFrame, rules: DataFrame, top_k: int
) -> int:
    """Estimate the number of rule-based and popularity-based candidates, which far exceeds the purchase count."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    num_rule_candidates = (
        rules.join(buyer_counts.hint("merge"), "product_id")
        .agg(F.sum("buyers"))
        .first()[0]
        or 0
    )
    return (
        num_rule_candidates
        + purchases.agg(
            count("*") + top_k * approx_count_distinct("customer_id")
        ).first()[0]
    )


def _select_top_recommendations(
    purchases: DataFrame, rules: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    keys = ["customer_id", "product_id"]
    purchase_counts = purchases.groupBy("customer_id").agg(count("*").alias("products"))
    repartitioned = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), *keys
    )
    rule_candidates = lookup_join(
        repartitioned, rules, "product_id", "inner", profile=purchases
    )
    rule_candidates = rule_candidates.select("customer_id", "suggestion", "confidence")
    popular_candidates = lookup_join(
        _generate_candidate_ranks(purchase_counts, top_k), popularity, "rank", "inner"
    ).select(*keys, lit(0.0))
    candidates = (
        rule_candidates.union(popular_candidates)
        .toDF(*keys, "confidence")
        .groupBy(*keys)
        .agg(F.sum("confidence").alias("confidence"))
        .join(purchases, keys, "left_anti")
    )
    with_popularity = lookup_join(
        candidates, popularity, "product_id", "inner", profile=popular_candidates
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        with_popularity.withColumn(
            "score", col("confidence") + POPULARITY_WEIGHT * col("share")
        )
        .select(
            "customer_id",
            row_number().over(score_window).alias("pick"),
            "product_id",
            "score",
        )
        .filter(col("pick") <= top_k)
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 7, 1),
    picks: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not ordered yet."""
    return generate_recommendations(read_orders(spark, data_dir), cutoff, picks)
