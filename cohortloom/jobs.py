"""Discovery of jobs and their reference SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("cohortloom.plans", "cohortloom.streaming")


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return not func.__name__.startswith("_") and required == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return public job functions that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if func.__module__ == module.name and _is_job(func):
                    jobs[name] = func
    return jobs


def sql_definitions() -> dict[str, str]:
    """Map job names to equivalent DuckDB queries over views named after the input tables."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
