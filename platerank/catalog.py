"""Registry of jobs that can be run by name.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``out_dir``, and time-dependent jobs take ``now``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "changes learning places plans quality scoring search serving streaming".split()
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job. The first line of its docstring is shown to users."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name, sorted by module."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"platerank.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))


def get_job_summary(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]
