"""Registry of jobs by name. A job is any public function whose first parameters are `spark, data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tillworks import (
    estimates,
    maintenance,
    mining,
    models,
    plans,
    quality,
    reports,
    streaming,
)


def _discover_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (
        plans,
        quality,
        maintenance,
        reports,
        mining,
        streaming,
        estimates,
        models,
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    yield name, function


JOBS = dict(_discover_jobs())
