"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from carnet.plans import jobs
from carnet.plans.reference_sql import REFERENCE_SQL
from oracle import diff


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    source = f"{data_dir}/{tables}"
    problem = diff(getattr(jobs, name)(spark, source), source, REFERENCE_SQL[name])
    assert problem is None, problem
