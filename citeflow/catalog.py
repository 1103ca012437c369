"""Job discovery. A job is a public function in a job module that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from citeflow import plans, streaming

Job = Callable[..., DataFrame]


def _is_job_function(name: str, function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not name.startswith("_") and leading_params == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by module and then by definition order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_defined_here = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_defined_here and _is_job_function(name, member):
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def options(job: Job) -> list[str]:
    """Return the names of a job's keyword arguments."""
    return list(inspect.signature(job).parameters)[2:]
