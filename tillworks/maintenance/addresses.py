"""Customer address history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.versions import get_max_row_per_key, is_deletion
from tillworks.scratch import materialize, temporary_intermediates
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import Lake


def build_address_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one versioned row per period in which a customer's country and city were unchanged.

    A served customer's first period has a null `valid_from`. An address change closes a period and opens the next,
    a deletion only closes it, and other updates are ignored. `valid_to` is exclusive. If several changes
    share a timestamp, the last one in the feed is used.
    """
    changes = updates.select(
        "id",
        "changed_at",
        "update_id",
        is_deletion().alias("deleted"),
        "country",
        "city",
    )
    events = get_max_row_per_key(
        changes, ["id", "changed_at"], ["update_id"]
    ).unionByName(
        customers.select("id", lit(False).alias("deleted"), "country", "city"),
        allowMissingColumns=True,
    )
    timeline = OrderedGroups(["id"], ["changed_at"])
    state = struct("deleted", "country", "city")
    with_previous = timeline.last_before(
        timeline.slice(events.drop("update_id")), previous=state
    )
    transitions = materialize(
        with_previous.filter(~state.eqNullSafe(col("previous"))).drop("previous")
    )

    periods = timeline.first_after(transitions, valid_to=col("changed_at")).filter(
        ~col("deleted")
    )
    return timeline.total_before(periods, earlier=lit(1)).select(
        "id",
        (col("earlier") + 1).cast("int").alias("version"),
        "country",
        "city",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the address history table from the served customers and their change feed, and return it."""
    table = Lake.open(spark, lake_root).table("customer_address_history")
    customers = read_table(spark, data_dir, "served_customers")
    with temporary_intermediates():
        table.replace(
            build_address_history(
                customers, read_table(spark, data_dir, "customer_updates")
            )
        )
    return table.read()
