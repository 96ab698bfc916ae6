"""Overwrite serving tables with staged data."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.defaults import RUN_TIME
from tillworks.operators.normalize import staged_orders
from tillworks.plans.staging import stage
from tillworks.quality.profile import count_non_nulls
from tillworks.schemas import STAGED_AT
from tillworks.sources.database import Database, embedded_database
from tillworks.sources.extracts import read_table
from tillworks.sources.lake import STAGED_ZONE, Lake
from tillworks.sources.tables import Table

STAGED_DATASETS = ("products", "orders")
# Spark config key that identifies the serving database as `<JDBC catalog>.<schema>`.
DATABASE_SETTING = "spark.tillworks.database"

# Resolves a name to a serving table, e.g. `lake.table` or `database.table`.
Target = Callable[[str], Table]


def get_serving_database(lake: Lake, name: str | None = None) -> Database:
    """Return the named database, falling back to the configured one, then to an embedded one in the lake."""
    name = name or lake.spark.conf.get(DATABASE_SETTING, None)
    return (
        Database(lake.spark, name)
        if name
        else embedded_database(lake.spark, lake.folder("databases", "serving"))
    )


def publish(
    lake: Lake, target: Target, datasets: Sequence[str] = STAGED_DATASETS
) -> None:
    """Overwrite the data and schema of each serving table with its full staged dataset.

    Both staged datasets are checked before any write, so an order staging failure cannot leave new products
    published alongside stale orders. All errors propagate to the caller.
    """
    staged_dfs = {name: lake.read(STAGED_ZONE, name) for name in STAGED_DATASETS}
    for name in datasets:
        target(name).replace(staged_dfs[name])


def profile_serving_columns(
    target: Target, datasets: Sequence[str] = STAGED_DATASETS
) -> DataFrame:
    """Return the table's `row_count` and the non-null `filled_count` for each serving table and column."""
    counts = [
        count_non_nulls(target(name).read()).select(lit(name).alias("table_name"), "*")
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_orders_to_database(lake: Lake, database: Database) -> DataFrame:
    """Overwrite the database's orders table with the staged orders and read it back."""
    staged_df = lake.read(STAGED_ZONE, "orders")
    table = database.table("orders")
    table.replace(staged_df)
    return table.read(table.balanced_split_points(like=staged_df))


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    lake_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage the raw orders, publish them to a relational database and read them back without the load timestamp.

    `database` defaults to the `spark.tillworks.database` config value. If neither is set, a single-machine
    session uses an embedded database in the lake.
    """
    lake = Lake.open(spark, lake_root)
    serving_db = get_serving_database(lake, database)
    stage(
        lake,
        "orders",
        staged_orders(read_table(spark, data_dir, "raw_orders"), run_time),
    )
    return publish_orders_to_database(lake, serving_db).drop(STAGED_AT)
