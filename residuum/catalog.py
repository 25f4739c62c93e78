"""Registry of jobs that the CLI can run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("residuum.plans", "residuum.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job. It takes a session and a data directory; other arguments must be optional."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, ordered by module."""
    for name in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda item: item[1].__module__))
