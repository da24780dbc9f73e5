"""Registry of jobs: functions that read a directory of input tables and return one DataFrame.

A job is a thin wrapper around the functions in its module, which take DataFrames and a `Warehouse`.
Jobs publish tables only to a scratch warehouse, so they never modify persistent data.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_J = TypeVar("_J", bound=Job)

_JOB_PACKAGES = (
    "cleaning",
    "incremental",
    "learning",
    "models",
    "patterns",
    "plans",
    "quality",
    "reports",
    "streaming",
)
_jobs: dict[str, Job] = {}


def job(function: _J) -> _J:
    """Register a function taking `(spark, data_dir)` as a job that the CLI can run by name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all incident jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"blotter.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
