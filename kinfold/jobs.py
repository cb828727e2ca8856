"""The ready-made jobs by name. A job takes a session and a folder of input tables and returns a DataFrame."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in map(
        import_module, ("kinfold.plans", "kinfold.streaming", "kinfold.learning")
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOBS.items()))
