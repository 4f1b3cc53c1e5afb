"""Each job against its reference SQL (DuckDB) over the same tables.

The reference SQL states each result the direct way (count distinct, one
window per whole session); the jobs use the sliced, two-level plan.
"""

import os

import pytest

from landfall.plans import jobs, reference_sql
from tests import oracle

NAMES = sorted(reference_sql.QUERIES)
JOB = {"scan_date_shards": jobs.scan_date_shards_job, "scan_flat_range": jobs.scan_flat_range_job}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(root):
    return oracle.duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, root, con, name):
    job = JOB.get(name) or getattr(jobs, name)
    problem = oracle.diff(job(spark, root), con, reference_sql.QUERIES[name])
    assert not problem, problem


@pytest.mark.parametrize("name", ["attribution_mart", "mart_check_suite"])
def test_flagship_matches_at_larger_scale(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    problem = oracle.diff(getattr(jobs, name)(spark, root), oracle.duck(root), reference_sql.QUERIES[name])
    assert not problem, problem
