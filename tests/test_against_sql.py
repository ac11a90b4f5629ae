"""Tests that jobs match their reference SQL on typical, edge-case and empty tables."""

import importlib
import pkgutil
from itertools import chain

import pytest

from starcast import plans, streaming
from tests.support import assert_matches_sql, for_each


def get_job_sql_pairs():
    """Yield each job with the statement of the same name in its sibling ``_sql`` module."""
    module_listings = (
        pkgutil.iter_modules(p.__path__, f"{p.__name__}.") for p in (plans, streaming)
    )
    for module_info in chain.from_iterable(module_listings):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            jobs = vars(importlib.import_module(module_info.name.removesuffix("_sql")))
            for name, job in jobs.items():
                if callable(job) and name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize("job, statement", list(get_job_sql_pairs()))
def test_job_matches_reference_sql(spark, medium, odd, empty, job, statement):
    def check(input_dir):
        assert_matches_sql(job(spark, input_dir), input_dir, statement)

    for_each(spark, check, [medium, odd, empty])
