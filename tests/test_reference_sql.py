"""Each job against its DuckDB reference SQL (written in the plain lag / rolling-window form)."""

import pytest

import compare
from adoptscope.plans import jobs, reference_sql

NAMES = sorted(reference_sql.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    cols, expected = compare.duckdb_rows(reference_sql.sql_for(name), sf01)
    got = df.collect()
    assert list(df.columns) == cols
    assert compare.same_multiset(got, expected), compare.diff(got, expected)
