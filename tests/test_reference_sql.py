"""Every job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest

from staycompare.plans import jobs
from staycompare.plans.reference_sql import BY_JOB
from tests.helpers import diff, duck_rows, spark_rows


@pytest.mark.parametrize("job", sorted(BY_JOB))
@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_job_matches_reference_sql(spark, request, folder, job):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, job)(spark, base)
    got = spark_rows(df)
    want = duck_rows(base, BY_JOB[job], df.columns)
    assert got == want, diff(got, want)
