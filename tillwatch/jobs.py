"""Job registry used by the CLI and workflow orchestrators to look up jobs by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from tillwatch import plans, streaming

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

_JOBS: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function taking ``(spark, data_dir)`` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
