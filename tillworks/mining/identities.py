"""Entity resolution: link customer ids that belong to the same person, household or fraud ring."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from tillworks.functions.orders import normalise_card
from tillworks.functions.text import ascii_lower
from tillworks.operators.components import (
    connected_components,
    components_by_shared_token,
)
from tillworks.operators.lookup import lookup_join
from tillworks.operators.near_texts import find_similar_text_pairs
from tillworks.operators.pairs import generate_pairs_within_groups
from tillworks.operators.versions import max_by_precedence
from tillworks.schemas import CUSTOMER_ATTRIBUTES, LOAD_DATE
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_orders, read_table

# Phone numbers with fewer digits are treated as placeholders, such as "0".
MIN_PHONE_DIGITS = 7
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)
# Names are compared only among customers who match on these columns.
BLOCKING_KEYS = ["birthday", "city"]


def _prepare_for_matching(customers: DataFrame) -> DataFrame:
    """Select `id`, the blocking keys and the lower-cased full name as `text`, dropping rows with nulls."""
    full_name = lower(concat(trim("first_name"), lit(" "), trim("last_name")))
    return materialize(
        customers.select("id", *BLOCKING_KEYS, full_name.alias("text")).dropna()
    )


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Return all customer pairs with the same birthday and city whose lower-cased names are within edit distance 2.

    Each distinct name is compared once, regardless of how many customers share it.
    """
    candidates = _prepare_for_matching(customers)
    exact_matches = generate_pairs_within_groups(
        candidates, [*BLOCKING_KEYS, "text"], "id"
    ).select("a.id", "b.id", lit(0))
    fuzzy_matches = (
        find_similar_text_pairs(candidates.drop("id").distinct(), BLOCKING_KEYS)
        .join(
            candidates.toDF("one", *BLOCKING_KEYS, "text_a"), [*BLOCKING_KEYS, "text_a"]
        )
        .join(
            candidates.toDF("other", *BLOCKING_KEYS, "text_b"),
            [*BLOCKING_KEYS, "text_b"],
        )
        .select(least("one", "other"), greatest("one", "other"), "distance")
    )
    return exact_matches.union(fuzzy_matches).toDF("id_a", "id_b", "distance")


def merge_duplicates(customers: DataFrame) -> DataFrame:
    """Merge each connected component of duplicates into one record, with its minimum id and a count of `records`.

    Matching follows `find_likely_duplicates`, except that customers with a placeholder birthday are never merged.
    Unmatched customers keep their own record. Each attribute takes its most recently loaded non-null, non-empty
    value. Exact name matches are linked to their minimum id rather than pairwise.
    """
    candidates = _prepare_for_matching(
        customers.filter(col("birthday") != PLACEHOLDER_BIRTHDAY)
    )
    names = materialize(
        candidates.groupBy(*BLOCKING_KEYS, "text").agg(F.min("id").alias("other"))
    )
    fuzzy_matches = (
        find_similar_text_pairs(names.drop("other"), BLOCKING_KEYS)
        .join(names.toDF(*BLOCKING_KEYS, "text_a", "node"), [*BLOCKING_KEYS, "text_a"])
        .join(names.toDF(*BLOCKING_KEYS, "text_b", "other"), [*BLOCKING_KEYS, "text_b"])
    )
    exact_matches = lookup_join(candidates, names, [*BLOCKING_KEYS, "text"], "inner")
    components = connected_components(
        fuzzy_matches.select("node", "other").union(exact_matches.select("id", "other"))
    )

    def pick_latest_non_empty(col_name: str) -> Column:
        is_populated = (col(col_name).cast("string") != "").eqNullSafe(True)
        return max_by_precedence(col(col_name), is_populated, LOAD_DATE, "id").alias(
            col_name
        )

    return (
        customers.join(components, customers.id == components.node, "left")
        .groupBy(coalesce("component", "id").alias("person"))
        .agg(
            F.min("id").alias("id"),
            count("*").alias("records"),
            *map(pick_latest_non_empty, CUSTOMER_ATTRIBUTES)
        )
        .drop("person")
    )


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster ids transitively by shared email or phone, and return each id with its cluster's minimum id and size.

    Emails must contain '@' and are compared after trimming and ASCII lower-casing. Phones are compared by
    their digits. A phone therefore never equals an email, so both can share one token column.
    """
    valid_customers = customers.dropna(subset=["id"])
    digits = regexp_replace("phone", "[^0-9]", "")
    contacts = array(
        when(col("email").contains("@"), ascii_lower(trim("email"))),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    members = components_by_shared_token(
        valid_customers.select(
            col("id").alias("node"), explode(contacts).alias("token")
        ).dropna()
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = lookup_join(
        members, clusters, "component", "inner"
    ).withColumnRenamed("node", "id")
    return (
        valid_customers.select("id")
        .distinct()
        .join(assignments, "id", "left")
        .select(
            "id",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def find_card_groups(orders: DataFrame) -> DataFrame:
    """Count customers, cards and orders per group of two or more customers transitively linked by shared cards."""
    card_usage = materialize(
        orders.select(
            col("customer_id").alias("node"),
            normalise_card(col("credit_card")).alias("token"),
        )
        .dropna()
        .groupBy("node", "token")
        .count()
    )
    return (
        lookup_join(card_usage, components_by_shared_token(card_usage), "node", "inner")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count_distinct("node").alias("customers"),
            count_distinct("token").alias("cards"),
            F.sum("count").alias("order_rows"),
        )
        .drop("component")
    )


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of served customers that are likely duplicates."""
    return find_likely_duplicates(read_table(spark, data_dir, "served_customers"))


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate served customers into one golden record per person."""
    return merge_duplicates(read_table(spark, data_dir, "served_customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw customer ids into identity clusters by shared contact details."""
    return cluster_identities(read_table(spark, data_dir, "raw_customers"))


def shared_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect households and fraud rings from shared payment cards."""
    return find_card_groups(read_orders(spark, data_dir))
