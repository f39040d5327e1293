"""Check that every job with a reference SQL query matches it exactly on realistic, edge-case and empty input."""

import importlib
import itertools
import pkgutil

import pytest

from refinery import models, plans
from tests.support import assert_matches_sql


def discover_jobs_with_sql():
    """Yield each job ``some_name`` with its reference query ``SOME_NAME`` from the sibling ``*_sql`` module."""
    package_modules = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, models)
    )
    for module_info in itertools.chain(*package_modules):
        if module_info.name.endswith("_sql"):
            job_module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, statement in vars(
                importlib.import_module(module_info.name)
            ).items():
                job = (
                    getattr(job_module, name.lower(), None) if name.isupper() else None
                )
                if (
                    isinstance(statement, str)
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    yield pytest.param(job, statement, id=job.__name__)


JOBS = list(discover_jobs_with_sql())


def test_discovers_all_reference_queries():
    assert len(JOBS) >= 70


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)
