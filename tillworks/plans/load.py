"""Entry point for the end-to-end load, which can be safely restarted after an interruption."""

import json
import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillworks.plans.customers import (
    DuplicateKeyError,
    append_with_key_check,
    extract_customers,
)
from tillworks.plans.publish import Target, publish
from tillworks.plans.staging import stage_orders, stage_products
from tillworks.reports.kpis import all_kpis
from tillworks.schemas import LOAD_DATE, STAGED_AT
from tillworks.sources import files
from tillworks.sources.lake import Lake, run_id

log = logging.getLogger(__name__)

TASKS = (
    "append_customers",
    "stage_products",
    "stage_orders",
    "publish_products",
    "publish_orders",
)
LOAD_TIME_COLUMNS = {"customers": LOAD_DATE, "products": STAGED_AT, "orders": STAGED_AT}


class LoadFailedError(RuntimeError):
    """A task failed on every attempt, and its downstream tasks were not started."""


class RunJournal:
    """A persistent log of a run, stored in the lake as one small JSON file per task attempt."""

    SCHEMA = (
        "task STRING, attempt INT, outcome STRING, error STRING, recorded_at TIMESTAMP"
    )

    def __init__(self, lake: Lake, run_time: datetime) -> None:
        self.spark = lake.spark
        self.folder = lake.folder("runs", run_id(run_time))

    def has_succeeded(self, task: str) -> bool:
        return (
            files.count_glob_matches(
                self.spark, f"{self.folder}/{task}.*.succeeded.json"
            )
            > 0
        )

    def record(self, task: str, error: Exception | None = None) -> None:
        attempt = (
            files.count_glob_matches(self.spark, f"{self.folder}/{task}.*.json") + 1
        )
        outcome = "failed" if error else "succeeded"
        entry = {
            "task": task,
            "attempt": attempt,
            "outcome": outcome,
            "error": f"{type(error).__name__}: {error}" if error else None,
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        files.write_text(
            self.spark,
            f"{self.folder}/{task}.{attempt}.{outcome}.json",
            json.dumps(entry),
        )

    def read(self) -> DataFrame:
        return self.spark.read.json(self.folder, schema=self.SCHEMA)


def run_load(
    customers: DataFrame,
    lake: Lake,
    target: Target,
    run_time: datetime,
    *,
    replace_customers: bool = False,
    through: str = TASKS[-1],
    retries: int = 1,
    retry_delay_seconds: float = 0,
) -> None:
    """Append the `customers` extract, stage the raw zone's products and orders, and publish both.

    Tasks run in that order. A failed task is retried, and `LoadFailedError` is raised if it keeps failing.
    `run_time` identifies the run: a restart with the same value skips the tasks the journal shows as succeeded.
    Every task is idempotent, which covers an interruption between finishing its work and writing its journal entry.

    If an earlier run has loaded any of the customer ids, the load fails before it changes staging or serving data.
    To reload a full extract, pass `replace_customers`.

    To schedule each task as a separate step, start the same run repeatedly with `through` set to the next task.
    """

    def load_customers() -> None:
        extract = extract_customers(customers, lake, run_time)
        if replace_customers:
            target("customers").replace(extract)
        else:
            append_with_key_check(extract, target("customers"), run_time)

    tasks = {
        "append_customers": load_customers,
        "stage_products": lambda: stage_products(lake, run_time),
        "stage_orders": lambda: stage_orders(lake, run_time),
        "publish_products": lambda: publish(lake, target, ["products"]),
        "publish_orders": lambda: publish(lake, target, ["orders"]),
    }
    journal = RunJournal(lake, run_time)
    for name in TASKS[: TASKS.index(through) + 1]:
        if journal.has_succeeded(name):
            log.info("Skipping %s, which an earlier start finished.", name)
        else:
            _run_with_retries(name, tasks[name], journal, retries, retry_delay_seconds)
    log.info("Load %s succeeded through %s.", run_id(run_time), through)


def _run_with_retries(
    name: str,
    task: Callable[[], object],
    journal: RunJournal,
    retries: int,
    delay: float,
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            task()
        except Exception as error:
            journal.record(name, error)
            if retries_left == 0 or isinstance(error, DuplicateKeyError):
                raise LoadFailedError(
                    f"The load stopped because {name} failed; see {journal.folder}."
                ) from error
            log.warning("%s failed and will be retried: %s", name, error)
            time.sleep(delay)
        else:
            journal.record(name)
            return


def compute_serving_kpis(target: Target) -> DataFrame:
    """Compute the three KPIs using only the serving tables."""
    return all_kpis(
        target("orders").read(), target("customers").read(), target("products").read()
    )


def summarize_serving_tables(target: Target) -> DataFrame:
    """Return the row count, distinct id count, and earliest and latest load time of each serving table."""

    def summarize_table(name: str, load_time_col: str) -> DataFrame:
        df = target(name).read()
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min(df[load_time_col]).alias("first_load"),
            F.max(df[load_time_col]).alias("last_load"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_table(name, column) for name, column in LOAD_TIME_COLUMNS.items()),
    )
