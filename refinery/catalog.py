"""Discovery of built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from refinery import models, plans
from refinery.streaming import ingest, jobs


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs and models that take a SparkSession and an input directory and produce a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def stream_jobs() -> dict[str, Callable[..., StreamingQuery]]:
    """Return all streaming jobs that take a SparkSession, input and output directories, and a trigger."""
    return {"json_ingest": ingest.ingest_files, **discover_jobs(jobs)}


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def options(job: Callable) -> dict[str, date | tuple[str, ...]]:
    """Return a job's configurable date and column-list parameters with their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: param.default
        for name, param in parameters.items()
        if isinstance(param.default, date | tuple)
    }


def discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
