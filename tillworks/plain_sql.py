"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The query for job `name` is in `name.sql` next to its module. The queries are written independently of the
Spark code, and the tests compare the two. Shared CTEs over the raw tables are defined in `readings.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_plain_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the source tables, or None if it has no exact result."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a statement that defines the shared CTEs."""
    shared_ctes = Path(__file__).with_name("readings.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n) AS result"
