"""Check that every job with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

import tiedmix.jobs
from tests.compare import assert_matches_sql


def _jobs_with_statements():
    """Pair each job with the constant of the same name, uppercased, in its ``*_sql`` module."""
    module_names = {
        module.name for module in pkgutil.iter_modules(tiedmix.jobs.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        job_module = importlib.import_module(f"tiedmix.jobs.{name}")
        sql_module = importlib.import_module(f"tiedmix.jobs.{name}_sql")
        for job_name, job in vars(job_module).items():
            if callable(job) and hasattr(sql_module, job_name.upper()):
                yield pytest.param(
                    job, getattr(sql_module, job_name.upper()), id=job_name
                )


@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_statements()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
