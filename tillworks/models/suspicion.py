"""Compute anomaly scores to prioritise orders for review.

There are no fraud labels, so scoring uses the empirical distribution of the orders. Each signal is converted to
its surprisal, -log2 of the fraction of orders at least as extreme: 10 bits means about one order in a thousand.
Surprisals share a common scale, so they can be summed into a score without weights or thresholds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    map_from_entries,
    percentile_approx,
    signum,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillworks.functions.orders import normalise_card
from tillworks.mining.cards import compute_rolling_card_usage
from tillworks.operators.lookup import KeyProfile, lookup_join
from tillworks.operators.sales import build_sales_lines
from tillworks.scratch import materialize
from tillworks.session import scoped_shuffle_partitions
from tillworks.sources.extracts import read_catalogue, read_customers, read_orders

# Signals grouped by score component. Each group's score is the highest surprisal among its signals.
SIGNAL_GROUPS = {
    "amount": ("amount_deviation", "quantity_size"),
    "card": ("card_customers", "card_abroad"),
    "timing": ("card_orders", "customer_burst"),
}
SIGNALS = [signal for signals in SIGNAL_GROUPS.values() for signal in signals]
ORDER_COLUMNS = ("id", "customer_id", "order_date", "amount")
# Signals are log-scaled and binned at this width, so a histogram has at most a few thousand bins.
BIN_WIDTH = 0.1


def compute_order_signals(
    orders: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute binned anomaly signals for each order. Higher bins are more extreme; null means not applicable.

    amount_deviation: deviation of the amount from the category median.
    quantity_size: number of units ordered or returned.
    card_customers, card_orders: the card's customer and order counts over a rolling 7-day window.
    card_abroad: rarity of the customer's country among the card's orders.
    customer_burst: the customer's order count that day, relative to their average per active day.
    """
    sales = build_sales_lines(
        orders, catalogue, "left", customers=customers.select("customer_id", "country")
    )
    detail_columns = [
        "quantity_product",
        "category",
        "country",
        normalise_card(col("credit_card")).alias("card"),
    ]
    lines = materialize(sales.select(*ORDER_COLUMNS, *detail_columns))
    log_amount = signum("amount") * log1p(F.abs("amount"))
    by_category = lines.groupBy("category").agg(
        percentile_approx(log_amount, 0.5, 1000).alias("typical_amount")
    )
    row_count = count("*")
    # Few cards are used from multiple countries. Keeping only those usually avoids shuffling the orders.
    by_card_country = materialize(
        lines.dropna(subset=["card", "country"])
        .groupBy("card", "country")
        .agg(
            (F.sum(row_count).over(Window.partitionBy("card")) / row_count).alias(
                "country_rarity"
            )
        )
        .filter(col("country_rarity") > 1)
    )
    by_customer_day = lines.groupBy("customer_id", "order_date").agg(
        (row_count / avg(row_count).over(Window.partitionBy("customer_id"))).alias(
            "times_usual"
        )
    )

    feature_tables = {
        ("category",): materialize(by_category),
        ("card", "country"): by_card_country,
        ("card", "order_date"): compute_rolling_card_usage(
            lines.withColumnRenamed("card", "credit_card")
        ),
        ("customer_id", "order_date"): by_customer_day,
    }
    enriched = lines
    profile = KeyProfile(lines, *feature_tables)
    for join_key, feature_table in feature_tables.items():
        enriched = lookup_join(enriched, feature_table, join_key, profile=profile)
    signals = {
        "amount_deviation": F.abs(log_amount - col("typical_amount")),
        "quantity_size": log1p(F.abs(col("quantity_product").cast("double"))),
        "card_customers": log1p("customers_7d"),
        "card_abroad": when(
            col("card").isNotNull(), log(coalesce("country_rarity", lit(1)))
        ),
        "card_orders": log1p("orders_7d"),
        "customer_burst": log("times_usual"),
    }
    return enriched.select(
        *ORDER_COLUMNS,
        *(floor(signals[name] / BIN_WIDTH).alias(name) for name in SIGNALS),
    )


def fit_signal_surprisal(signals: DataFrame) -> DataFrame:
    """Return one row per signal, with a `bits` map from each bin to the surprisal of its upper-tail probability."""
    histogram = (
        signals.unpivot([], SIGNALS, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    signal_window = Window.partitionBy("signal")
    bits = log2(
        F.sum("count").over(signal_window)
        / F.sum("count").over(signal_window.orderBy(desc("bin")))
    )
    entries = histogram.select("signal", struct("bin", bits).alias("entry"))
    return entries.groupBy("signal").agg(
        map_from_entries(sort_array(collect_list("entry"))).alias("bits")
    )


def compute_anomaly_scores(
    orders: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order row's amount, card and timing scores in bits, their sum, and the highest-scoring group."""
    with scoped_shuffle_partitions(orders.sparkSession, orders.count()):
        signals = materialize(compute_order_signals(orders, catalogue, customers))
    surprisals = materialize(fit_signal_surprisal(signals))

    def get_surprisal(signal: str) -> Column:
        return try_element_at(
            surprisals.filter(col("signal") == signal).select("bits").scalar(),
            col(signal),
        )

    group_scores = [
        greatest(*map(get_surprisal, names), lit(0.0)).alias(f"{group}_score")
        for group, names in SIGNAL_GROUPS.items()
    ]
    top_group = greatest(
        *(
            struct(col(f"{group}_score").alias("bits"), lit(group).alias("part"))
            for group in SIGNAL_GROUPS
        )
    )
    return signals.select(*ORDER_COLUMNS, *group_scores).withColumns(
        {
            "score": sum(col(f"{group}_score") for group in SIGNAL_GROUPS),
            "main_reason": top_group["part"],
        }
    )


def score_suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order for amount, card and timing anomalies so the most unusual can be reviewed first."""
    return compute_anomaly_scores(
        read_orders(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_customers(spark, data_dir),
    )
