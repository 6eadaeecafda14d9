"""Each job with a plain SQL statement returns exactly that statement's rows."""

import pytest

from roadweave.plans import matching_jobs, network_jobs, reference_sql
from tests.helpers import duckdb_rows, spark_rows

JOBS = {
    name: getattr(network_jobs, name, None) or getattr(matching_jobs, name)
    for name in reference_sql.load()
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = JOBS[name](spark, base)
    names, expected = duckdb_rows(reference_sql.load()[name], base)
    assert df.columns == names
    got = spark_rows(df)
    assert sum(got.values()) == sum(expected.values())
    assert got == expected
