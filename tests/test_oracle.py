"""Every job with reference SQL gives the same rows as DuckDB, on the clean
sample tables and on the small tables with nulls, repeats and repeated
keys."""

import os

import pytest

from basketlens.plans import jobs
from basketlens.plans.oracle_sql import oracle_queries
from compare import compare_job

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    ok, msg = compare_job(spark, getattr(jobs, name), oracle_queries()[name], base)
    assert ok, msg
